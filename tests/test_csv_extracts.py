"""Reading comma-separated extracts: empty fields, quotes, line breaks, bad rows."""

import pytest

from souk.schemas import CATEGORY_NAMES, ORDER_REVIEWS
from souk.sources import read_csv_extract, write_csv_extract
from souk.sources.extracts import ExtractLayoutError


def write(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_empty_and_quoted_fields(spark, tmp_path):
    path = write(tmp_path, "cats.csv", 'product_category_name,product_category_name_english\n'
                                       'a,\n'
                                       'b,""\n'
                                       '"c ""x""",  padded \n')
    rows = {r[0]: r[1] for r in read_csv_extract(spark, path, CATEGORY_NAMES).collect()}
    assert rows["a"] is None          # unquoted empty field is NULL
    assert rows["b"] == ""            # quoted empty field stays an empty string
    assert rows['c "x"'] == "  padded "  # doubled quotes unescape; spaces are kept


def test_review_text_spans_lines(spark, tmp_path):
    # Made-up review text with a comma, quotes and a line break inside one field.
    path = write(tmp_path, "reviews.csv", ",".join(ORDER_REVIEWS.columns) + "\n"
                 'r1,o1, 5 ,  ,"fine, ""really""\nthanks",2018-01-09 00:00:00,2018-01-10 12:00:00\n')
    rows = read_csv_extract(spark, path, ORDER_REVIEWS, multiline=True).collect()
    assert len(rows) == 1
    assert rows[0].review_comment_message == 'fine, "really"\nthanks'
    assert rows[0].review_score == " 5 "


@pytest.mark.parametrize("bad_line", ["x,y,z", "onlyone"])
def test_wrong_field_count_fails_the_table(spark, tmp_path, bad_line):
    path = write(tmp_path, "cats.csv", "product_category_name,product_category_name_english\na,b\n" + bad_line + "\n")
    df = read_csv_extract(spark, path, CATEGORY_NAMES)
    with pytest.raises(Exception, match="malformed row"):
        df.write.format("noop").mode("overwrite").save()


# Made-up texts with every mark that matters to the format.
TEXTS = [
    "a\r\nb", "a\nb", "\r", "\n\n", "x\r\n\r\ny", 'say "x"', '"', "\\", 'end\\"', " lead", "trail ", " ", "", None, "a,b", "é😀", "#x",
]


@pytest.mark.parametrize("texts", [TEXTS, ["plain", "", None, 'q"q']])
def test_written_extract_reads_back_unchanged(spark, tmp_path, texts):
    rows = [(a, b) for a in texts for b in texts]
    df = spark.createDataFrame(rows, CATEGORY_NAMES.text_schema)
    write_csv_extract(df, str(tmp_path / "out"))
    assert sorted(map(str, read_csv_extract(spark, str(tmp_path / "out"), CATEGORY_NAMES).collect())) == sorted(map(str, df.collect()))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_breaks_in_text_stay_as_they_are(spark, tmp_path, line_end):
    lines = ["product_category_name,product_category_name_english", '"a\r\nb","c\n\nd"', "e,f", '"g\r\n\r\nh",', ""]
    path = tmp_path / "cats.csv"
    path.write_bytes(line_end.join(lines).encode())
    rows = [tuple(r) for r in read_csv_extract(spark, str(path), CATEGORY_NAMES).collect()]
    assert rows == [("a\r\nb", "c\n\nd"), ("e", "f"), ("g\r\n\r\nh", None)]


@pytest.mark.parametrize("text", ["a,b\n\nc,d\n", "a,b\r\n\r\nc,d\r\n", '"a\n",b\n\nc,d\n', "a,b\n\n"])
def test_blank_line_fails_the_table(spark, tmp_path, text):
    end = "\r\n" if "\r\n" in text else "\n"
    path = tmp_path / "cats.csv"
    path.write_bytes(f"product_category_name,product_category_name_english{end}{text}".encode())
    with pytest.raises(ExtractLayoutError, match="blank line"):
        read_csv_extract(spark, str(path), CATEGORY_NAMES)
