"""Pages with marked main text, from which the extraction model learns.

The pages are made up for training.  Elements under ``data-main`` are main
text, those under ``data-rest`` are not; the nearest mark counts.  They cover
common layouts: semantic markup, class names only, comments and related links
inside the article, forms, notices and adverts.
"""

_SENTENCE = "The river rose slowly during the night, and by morning the lower fields were under water."
_LONG = " ".join([_SENTENCE, "Nobody had expected it.", _SENTENCE, "Work on the new bridge will begin in spring."])
_SHORT = "It was over by noon."

_MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">About us</a></li></ul>'
_RELATED = '<h3>Read more</h3><ul><li><a href="/x">Ten bridges to see this year</a></li><li><a href="/y">Floods</a></li></ul>'
_ARTICLE = f"<h1>High water</h1><p>{_LONG}</p><h2>What comes next</h2><p>{_SHORT}</p><p>{_LONG}</p><p>Soon</p>"
_QUOTE = f"<blockquote><p>{_SENTENCE}</p></blockquote><ul><li>{_SENTENCE}</li><li>Sand bags</li></ul>"
_REPLY = f"<h3>Comments</h3><div class=\"comment\"><p>{_SENTENCE}</p></div><div class=\"comment reply\"><p>Well said!</p></div>"
_TABLE = "<table><tr><th>Town</th><td>Level</td></tr><tr><td>Upper mill</td><td>4 m</td></tr></table>"

LABELLED_PAGES = (
    f"<body data-rest><nav>{_MENU}</nav><div class='ad'>{_SENTENCE}</div><article data-main>{_ARTICLE}</article>"
    f"<footer>&copy; The Gazette. {_SENTENCE}</footer></body>",
    f"<body data-rest><header><h1>The Gazette</h1><p>News since 1901</p></header><nav>{_MENU}</nav>"
    f"<main data-main><article>{_ARTICLE}{_QUOTE}<aside class='related' data-rest>{_RELATED}</aside></article></main>"
    f"<aside class='sidebar'>{_RELATED}<p>{_SENTENCE}</p></aside><footer><p>Imprint</p><p>{_SENTENCE}</p></footer></body>",
    f"<body data-rest><div id='header'><p>The Gazette</p></div><div class='menu nav'>{_MENU}</div>"
    f"<div id='content' data-main><div class='post entry'>{_ARTICLE}{_TABLE}</div></div>"
    f"<div id='comments' class='comments'>{_REPLY}</div><div id='footer' class='footer'><p>{_SENTENCE}</p></div></body>",
    f"<body data-rest><div class='cookie notice banner'><p>We use cookies. {_SENTENCE}</p></div>"
    f"<div class='wrapper container'><div class='article content' data-main>{_ARTICLE}"
    f"<div class='share social' data-rest><a href='/s'>Share</a></div>"
    f"<div class='advert promo sponsored ads' data-rest><p>{_LONG}</p></div><p>{_LONG}</p></div>"
    f"<div class='sidebar widget'>{_RELATED}</div></div>"
    f"<form class='newsletter subscribe'><label>Your address</label><p>{_SENTENCE}</p></form></body>",
    f"<body data-rest><main data-main><section><p>{_LONG}</p><figure><figcaption>{_SENTENCE}</figcaption></figure>{_QUOTE}"
    f"</section></main><section class='comments' id='comments'>{_REPLY}</section><form><p>Write a reply</p></form></body>",
    f"<body data-rest><div class='breadcrumb breadcrumbs'><a href='/'>Home</a></div><article data-main><div class='title'><h1>High water</h1>"
    f"</div><div class='body text story'><p>{_LONG}</p><p>{_SHORT}</p></div><footer data-rest><p>Tags</p></footer>"
    f"<section class='comments' data-rest>{_REPLY}</section></article><div class='popup modal newsletter'><p>{_SENTENCE}</p></div>"
    f"<div class='alert notice warning'><p>{_SENTENCE}</p></div><div class='pagination pager'><a href='/2'>Next</a></div></body>",
)
