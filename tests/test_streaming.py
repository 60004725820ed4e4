"""Streams resume after a stop without losing or repeating rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from souk.schemas import ORDER_ITEMS, ORDER_REVIEWS, ORDERS
from souk.streaming import jobs as streams
from tests.example_data import ITEMS, ORDERS as ORDER_ROWS, REVIEWS


def land(folder, name, extract, rows):
    os.makedirs(folder, exist_ok=True)
    cols = {c: pa.array([r[i] for r in rows], type=pa.string()) for i, c in enumerate(extract.columns)}
    pq.write_table(pa.table(cols), os.path.join(folder, name))


def test_ingest_resumes_without_duplicates(spark, tmp_path):
    landing, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    land(landing, "part-1.parquet", ORDERS, ORDER_ROWS[:2])
    assert streams.ingest_orders(spark, landing, out, cp).count() == 2
    land(landing, "part-2.parquet", ORDERS, ORDER_ROWS[2:] + ORDER_ROWS[:1])  # a repeated row stays
    assert streams.ingest_orders(spark, landing, out, cp).count() == 6
    assert streams.ingest_orders(spark, landing, out, cp).count() == 6  # restart with nothing new


def test_items_to_silver_quarantines_bad_rows(spark, tmp_path):
    landing, out, bad, cp = (str(tmp_path / p) for p in ("in", "out", "bad", "cp"))
    rows = ITEMS + [("o1", "x", "p1", "s1", "2018-01-02 00:00:00", "1.00", "1.00")]
    land(landing, "part-1.parquet", ORDER_ITEMS, rows)
    typed = streams.order_items_to_silver(spark, landing, out, bad, cp)
    assert typed.count() == len(ITEMS)
    assert spark.read.parquet(bad).count() == 1
    streams.order_items_to_silver(spark, landing, out, bad, cp)
    assert spark.read.parquet(out).count() == len(ITEMS)


def test_review_dedup_across_files(spark, tmp_path):
    landing, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    other = ("r1", "o2", *REVIEWS[0][2:])  # same review id filed against another order
    land(landing, "part-1.parquet", ORDER_REVIEWS, REVIEWS + REVIEWS)
    streams.dedup_reviews(spark, landing, out, cp)
    land(landing, "part-2.parquet", ORDER_REVIEWS, REVIEWS + [other])
    assert streams.dedup_reviews(spark, landing, out, cp).count() == 2


def test_daily_counts_take_late_rows(spark, tmp_path):
    landing, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    land(landing, "part-1.parquet", ORDERS, ORDER_ROWS[3:])  # newer days first
    streams.daily_order_counts(spark, landing, out, cp)
    land(landing, "part-2.parquet", ORDERS, ORDER_ROWS[:3])
    streams.daily_order_counts(spark, landing, out, cp)
    result = {r.day.day: (r.orders, r.late, r.delivered) for r in streams.read_daily_counts(spark, out).collect()}
    assert result == {1: (1, 0, 1), 3: (1, 1, 1), 4: (1, 0, 1), 6: (1, 0, 0), 2: (1, 0, 0)}


def test_csv_review_files_with_line_breaks(spark, tmp_path):
    landing, out, cp = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "cp")
    landing.mkdir()
    header = ",".join(ORDER_REVIEWS.columns)
    # Made-up review rows; the message spans two lines inside quotes.
    row = 'r1,o1,5,,"fine, ""really""\nthanks",2018-01-09 00:00:00,2018-01-10 12:00:00'
    (landing / "part-1.csv").write_text(f"{header}\n{row}\n{row}\n", encoding="utf-8")
    got = streams.dedup_reviews(spark, str(landing), out, cp, fmt="csv").collect()
    assert len(got) == 1 and got[0].review_comment_message == 'fine, "really"\nthanks'


def test_watermarked_counts_close_days_and_drop_what_comes_later(spark, tmp_path):
    landing, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")

    def order(name: str, day: int) -> tuple:
        return (name, "c1", "created", f"2018-01-{day:02d} 10:00:00", None, None, None, "2018-02-20 00:00:00")

    land(landing, "part-1.parquet", ORDERS, [order("a", 1), order("b", 1), order("c", 2), order("d", 10)])
    first = streams.daily_order_counts_watermarked(spark, landing, out, cp).collect()
    assert {r.day.day: r.orders for r in first} == {1: 2, 2: 1}  # day 10 is still open
    land(landing, "part-2.parquet", ORDERS, [order("late", 1), order("e", 20)])
    rows = streams.daily_order_counts_watermarked(spark, landing, out, cp).collect()
    assert sorted((r.day.day, r.orders) for r in rows) == [(1, 2), (2, 1), (10, 1)]
