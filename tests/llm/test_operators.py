"""Corpus operators against brute-force versions, on rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, keep_languages
from souk.llm import fingerprints, passages, repeated_bytes, words
from souk.llm.components import connected_components
from souk.llm.contamination import contaminated_documents, without_contamination
from souk.llm.fingerprints import compare_versions
from souk.llm.languages import identify_languages, learn_languages
from souk.llm.main_text import extract_main_text
from souk.llm.near_duplicates import _merged, near_duplicate_groups
from souk.llm.pseudonyms import pseudonymise
from souk.llm.queries import tokenizer_file
from souk.llm.repeated_bytes import remove_repeated_bytes
from souk.llm.repeated_phrases import _word_units, remove_repeated_phrases
from souk.llm.sharding import shard_documents
from souk.llm.subwords import encode_documents
from souk.llm.words import split_words

SPACE = r"[\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, pack string, size string, row string"


def made_up_texts() -> list[tuple]:
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    base, passage = text(80), text(30)
    rows = [None, "", " \n\t", "one", "two words", base, base, base + " more", base.replace(" ", "\n", 3)]
    rows += [f"{text(40)} {passage} {text(10)}" for _ in range(4)] + ["ha " * 60, text(6000)]
    rows += [" ".join([*base.split()[:60], text(2), *base.split()[62:]])]
    return [(i * 3, t, "x", "y", "z") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_phrases_equal_brute_force(rows, docs, empty):
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        own = [w for w in re.split(SPACE, text or "") if w]
        gone = [False] * len(own)
        for at in range(len(own) - 19):
            window = tuple(own[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(own, gone) if not g)
        expected[doc_id] = (len(own), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_phrases(docs).collect()} == expected
    assert remove_repeated_phrases(empty).count() == 0


def test_repeated_bytes_equal_brute_force(rows, docs, empty):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    places = {}
    for doc_id, text in texts.items():
        for at in range(len(text) - 199):
            places.setdefault(text[at : at + 200], []).append((doc_id, at))
    gone = {doc_id: np.zeros(len(text), dtype=bool) for doc_id, text in texts.items()}
    for found in places.values():
        for doc_id, at in found if len(found) > 1 else []:
            gone[doc_id][at : at + 200] = True
    for doc_id, n_bytes, n_removed, n_spans, digest in remove_repeated_bytes(docs).collect():
        mask = gone[doc_id]
        kept = np.frombuffer(texts[doc_id], dtype=np.uint8)[~mask].tobytes()
        spans = int((np.diff(np.append(0, mask.astype(int))) == 1).sum())
        assert (n_bytes, n_removed, n_spans) == (len(mask), int(mask.sum()), spans)
        assert digest == hashlib.sha256(kept).hexdigest()
    assert remove_repeated_bytes(empty).count() == 0


def test_copies_of_a_segment_are_searched_once(monkeypatch):
    searched = []

    def borders(text, suffixes, depth):
        searched.append(len(text))
        return common_prefix_borders(text, suffixes, depth)

    common_prefix_borders = repeated_bytes.common_prefix_borders
    monkeypatch.setattr(repeated_bytes, "common_prefix_borders", borders)
    texts = [b"a common passage", b"another text"] + [b"a common passage"] * 8 + [b"some common passages"]
    segments = passages.Segments(
        *np.zeros((3, len(texts)), dtype=np.int64), np.zeros(len(texts), dtype=bool),
        np.append(0, np.cumsum([len(t) for t in texts])), np.frombuffer(b"".join(texts), dtype=np.uint8),
    )
    flags, counts = repeated_bytes._recurring(12)(segments)
    assert searched == [len(set(texts)) + sum(map(len, set(texts)))]
    assert counts.tolist() == [5, 1, *[5] * 8, 9]
    windows = [t[i : i + 12] for t in texts for i in range(len(t) - 11)]
    assert flags.tolist() == [passages.RECURS * (windows.count(w) > 1) for w in windows]


def test_text_around_common_lines_is_left_out(monkeypatch, spark, rows, docs, empty):
    # A made-up licence line with different text around it in every document.
    line = " ".join(f"licence{i}" for i in range(24))
    texts = [" ".join([*(f"a{n}x{i}" for i in range(20)), line, *(f"b{n}x{i}" for i in range(20))]) for n in range(60)]
    common = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for size in ("_SEGMENT_BYTES", "_SIDE_BYTES", "_WINDOW_BYTES"):
        monkeypatch.setattr(passages, size, 3_000)
    received = spark.sparkContext.accumulator(0)

    def decide(segments):
        received.add(len(segments.data))
        counts = np.diff(split_words(segments.data, segments.offsets).bounds) - 19
        return np.full(counts.sum(), passages.RECURS, dtype=np.uint8), counts

    windows = passages.Windows(20, 3, _word_units)
    summary = lambda pack, removed: [np.add.reduceat(removed.astype(np.int64), pack.bounds[:-1])]
    found = passages.recurring_windows(common, windows, decide, summary, "doc_id long, n_removed long")
    assert [r.n_removed for r in found.collect()] == [24] * 60
    # Each of the four packs sends the line itself, cut into a few overlapping segments.
    assert 0 < received.value <= 4 * 5 * len(line)
    test_repeated_phrases_equal_brute_force(rows, docs, empty)
    test_repeated_bytes_equal_brute_force(rows, docs, empty)


def test_near_duplicates_equal_brute_force(rows, docs, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        own = [w for w in re.split(SPACE, text or "") if w]
        sets[doc_id] = {tuple(own[i : i + 4]) for i in range(max(len(own) - 3, min(len(own), 1)))}
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    found = near_duplicate_groups(docs, 4, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()
    }
    assert near_duplicate_groups(empty).count() == 0


def test_texts_of_near_duplicates_are_sorted_out_once(spark):
    # Made-up texts that share two thirds of their words, too few for a link, and a copy with one more word.
    shared = " ".join(f"s{i}" for i in range(80))
    texts = [f"{shared} {' '.join(f'd{n}x{i}' for i in range(20))}" for n in range(8)]
    rows = list(enumerate([*texts, f"{texts[0]} more"]))
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    docs = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", counted("text").alias("text"))
    found = near_duplicate_groups(docs, 4, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == {**{i: i for i in range(8)}, 8: 0}
    # Once to describe every text, once to sort out those that are compared.
    assert reads.value <= 2 * len(rows)


def test_one_row_of_each_group_stays(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    texts = [(5, first), (7, first), (7, second), (8, third), (8, third), (None, third), (None, first), (3, first)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept) == [(3, first), (7, second), (8, third)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 130)}}


def test_shards_are_gapless_and_grow_into_the_new_one_only(spark, empty):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("né").alias("text"))
    placed = shard_documents(docs, 7).toPandas()
    assert (placed["size"] == 4).all() and set(placed.grown_shard[placed.grown_shard != placed.shard]) == {7}
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in placed.groupby("shard"))
    assert 0.05 < (placed.grown_shard == 7).mean() < 0.2
    assert shard_documents(empty, 7).count() == 0


def test_pseudonyms_keep_format_links_and_clean_text(spark):
    # Invented personal data: test card numbers, example domains and documentation numbers.
    texts = ["card 4111 1111 1111 1111.", "x 4111111111111111", "order 4111111111111112", "to a.b1@example.com now",
             "call +1 (212) 555-0100", "from 192.0.2.7", "born 1987-02-28", "GB82 WEST 1234 5698 7654 32", "plain, 12", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in pseudonymise(frame, "key").orderBy("doc_id").collect()]
    assert out[2] == texts[2] and out[8:] == texts[8:]
    for before, after in zip(texts[:8], out[:8]):
        if before != texts[2]:
            assert after != before
            # Only numbers between dots may change their length.
            shape = [re.sub("[0-9]+", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", t))) for t in (before, after)]
            assert shape[0] == shape[1]
    assert re.sub(r"\D", "", out[0]) == re.sub(r"\D", "", out[1])
    digits = [int(d) for d in re.sub(r"\D", "", out[0])][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_of_numbers_beside_others(spark):
    # Invented texts around test card numbers and sample account numbers.
    card, account = "4111 1111 1111 1111", "BE68 5390 0754 7034"
    texts = [f"{card} 12/27", "4111111111111111 123", "qty 2 4111111111111111", f"{account} BIC GEBABEBB", f"order 1235 {card}",
             f"3782 822463 10005 {card}", "12 15 18 20 22 24 26 28 30 32 34 36 38 40"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = [r.text for r in pseudonymise(frame, "key").orderBy("doc_id").collect()]
    hidden = re.sub(r"\D", "", pseudonymise(spark.createDataFrame([(1, card)], "doc_id long, text string"), "key").first().text)
    for at in (0, 1, 2, 4, 5):
        assert hidden in re.sub(r"\D", "", out[at])
    assert account not in out[3] and out[3].endswith(" BIC GEBABEBB") and "3782 822463 10005" not in out[5]
    assert out[6] == texts[6]


def test_contamination_catches_reordered_passages(spark, docs):
    item = [f"w{i}" for i in range(40)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id int, text string")
    mixed = " ".join([*item[20:], "and", *item[:20]]).upper()
    texts = spark.createDataFrame([(1, mixed), (2, " ".join(item[:10])), (3, None), (4, "")], "doc_id long, text string")
    found = contaminated_documents(texts, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.n_covered, r.n_tiles) for r in found] == [(1, 1, 40, 2)]
    assert {r.doc_id for r in without_contamination(texts, benchmark).collect()} == {2, 3, 4}
    assert without_contamination(docs, benchmark).count() == docs.count()


def test_common_phrases_are_no_contamination(spark):
    item = "Which of the following is correct?"
    texts = [(1, "Say which of the following is yours."), (2, f"Quiz: {item} None.")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert [r.doc_id for r in contaminated_documents(docs, benchmark).collect()] == [2]
    assert [r.doc_id for r in without_contamination(docs, benchmark).collect()] == [1]


def test_languages_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    right = identify_languages(docs.where(held_out), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {(r.lang_pred, r.score) for r in identify_languages(odd, model).collect()} == {("und", 0.0)}


def test_unlabelled_documents_with_letters_stay(spark):
    texts = [(1, "Some words", None), (2, "12 !", None), (3, None, "en"), (4, "", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert [r.doc_id for r in keep_languages(spark, docs, "").collect()] == [1]


def test_only_letters_are_sent_to_parse(spark):
    docs = spark.createDataFrame([(i, "ein Haus am See", "de") for i in range(4)], "doc_id long, text string, lang string")
    model = learn_languages(docs)
    kept = docs.withColumn("age", F.expr("make_interval(1, 2)"))  # a type that cannot leave the JVM
    found = identify_languages(kept, model).where("lang_pred = 'de'")
    assert found.select("doc_id", F.col("age").cast("string")).count() == 4
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_subwords_equal_the_tokenizers_library(spark, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [r[1] for r in rows] + ["Don't STOP<|endoftext|>now", "日本語 é ß İ", "x" * 900 + "=" * 300, "a\x1cb\x85c"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_documents(frame, path, with_ids=True).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_encoders_keep_no_words_after_a_task(spark, rows):
    frame = spark.createDataFrame([(r[0], r[1]) for r in rows], "doc_id long, text string")
    encode_documents(frame.repartition(8), tokenizer_file()).collect()

    def held(batches):
        from souk.llm.subwords import _ENCODERS

        for _ in batches:
            yield pa.RecordBatch.from_pydict({"words": [len(e.known) + len(e.known_words) for e in _ENCODERS.values()]})

    left = [r.words for r in spark.range(0, 64, 1, 16).mapInArrow(held, "words long").collect()]
    assert left and not any(left)


def test_main_text_leaves_out_the_rest_of_the_page(spark):
    # A made-up page with unclosed tags.
    long = "The ferry left the harbour before dawn, and nobody on the pier waved."
    html = (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            f"<article><h1>Ferry &amp; fog</h1><p><b>{long}<br><p>{long}  Twice.</article>"
            f"<div class='comments'><p>{long}</p></div><footer>&copy; Harbour news</footer>")
    frame = spark.createDataFrame([(1, "u", html), (2, "u", None), (3, "u", "")], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(frame).collect()}
    assert texts == {1: f"Ferry & fog\n\n{long}\n\n{long} Twice.", 2: "", 3: ""}


def test_main_text_after_unclosed_unseen_elements(spark):
    # Made-up pages that leave out end tags.
    long = "The ferry left the harbour before dawn, and nobody on the pier waved."
    article = f"<article><h1>Ferry</h1><p>{long}</p><p>{long}</p></article>"
    pages = [f"<html><head><title>t</title><meta charset=utf-8><body>{article}", f"<head><title>t</title>{article}"]
    pages += [f"<html><body><div><{tag}>Menu</div>{article}" for tag in ("button", "select", "object", "iframe")]
    pages += [f"<html><head><title>t</title></head><body>{article.replace('</h1><p>', '</h1><p><button><div>Share</div></button>')}"]
    frame = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r.text for r in extract_main_text(frame).collect()} == {f"Ferry\n\n{long}\n\n{long}"}


def test_fingerprints_measure_the_shared_pieces(spark):
    lines = [f"line {i}" for i in range(40)]
    pairs = [("\n".join(lines), "\n".join(lines[:30])), ("a", "a"), (None, ""), ("a", "b"), ("\n".join(lines), "z")]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "doc_id long, text string, other string")
    out = compare_versions(frame, "text", {"near": "other"}).orderBy("doc_id").collect()
    assert [round(r.near, 4) for r in out] == [0.75, 1.0, 1.0, 0.0, 0.0]
    assert out[1].text_fingerprint == out[1].other_fingerprint != out[3].other_fingerprint


def test_word_hashes_do_not_depend_on_the_place():
    data = np.frombuffer("ab é ab\nc ab".encode(), dtype=np.uint8)
    found = words.split_words(data, np.array([0, len(data)]))
    hashes = words.word_hashes(data, found)
    assert hashes[0] == hashes[2] == hashes[4] and len(set(hashes.tolist())) == 3
    assert passages.sliding_minimum(np.array([5, 3, 4, 1, 9]), 3).tolist() == [3, 1, 1]


def test_late_links_merge_components(spark):
    draw = random.Random(8)
    early, late = ([tuple(draw.sample(range(40), 2)) for _ in range(n)] for n in (18, 8))
    smallest = {node: node for link in early + late for node in link}
    for _ in smallest:
        for a, b in early + late:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    frame = lambda links: spark.createDataFrame(links, "a long, b long")
    merged = _merged(connected_components(frame(early), "a", "b"), frame(late)).collect()
    assert len(merged) == len({row.node for row in merged})
    assert {row.node: row.component for row in merged} == {n: c for n, c in smallest.items() if n != c}


def test_differences_in_several_parts_add_up(spark):
    common = list(range(1000, 1020))
    sides = [(common + list(range(n)), common + list(range(-m, 0))) for n, m in ((0, 0), (1, 0), (9, 8), (40, 3), (90, 150))]
    digests = [F.transform(c, lambda v: F.xxhash64(v)) for c in ("left", "right")]
    df = spark.createDataFrame(sides, "left array<long>, right array<long>").select(
        *[F.struct(d.alias("digests"), fingerprints.cells(d).alias("cells")).alias(c) for d, c in zip(digests, "lr")]
    )
    found = fingerprints.with_differences(df, "n", "l", "r").select("n.left", "n.right").collect()
    assert sorted(map(tuple, found)) == [(0, 0), (1, 0), (9, 8), (40, 3), (90, 150)]
