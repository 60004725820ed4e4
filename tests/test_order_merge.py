"""The order merge keeps the row that arrived last."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from souk.operators.quality import INTEGER_TEXT
from souk.plans.merge import last_row_per_order, merge_orders, merged_orders
from souk.plans.publish import TableLoad, Warehouse
from souk.schemas import BY_SOURCE

COLUMNS = BY_SOURCE["raw_orders"].columns


def order(order_id, status):
    """A made-up raw order row."""
    return dict.fromkeys(COLUMNS) | {
        "order_id": order_id, "customer_id": "c", "order_status": status,
        "order_purchase_timestamp": "2023-01-02 10:00:00", "order_estimated_delivery_date": "2023-01-20 00:00:00",
    }


def write(path, rows):
    pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema([(c, pa.string()) for c in COLUMNS])), path)


def test_later_file_wins_even_if_an_earlier_one_is_larger(spark, tmp_path):
    # Spark schedules the larger file first or last depending on packing; file order must decide.
    write(tmp_path / "a.parquet", [order("x", "created")])
    write(tmp_path / "b.parquet", [order(f"o{i}", "created") for i in range(5000)] + [order("x", "shipped")])
    kept = last_row_per_order(spark.read.parquet(str(tmp_path)), None)
    assert kept.count() == 5001
    assert kept.where("order_id = 'x'").first()["order_status"] == "shipped"


def test_later_batch_replaces_and_repeat_in_a_batch_counts_last(spark, tmp_path):
    write(tmp_path / "1.parquet", [order("x", "created"), order("x", "approved"), order("y", "created")])
    write(tmp_path / "2.parquet", [order("x", "shipped")])
    root = str(tmp_path / "warehouse")
    for name in ("1", "2", "2"):
        assert merge_orders(spark, root, spark.read.parquet(str(tmp_path / f"{name}.parquet"))).succeeded
    rows = {r["order_id"]: r["order_status"] for r in merged_orders(spark, root).collect()}
    assert rows == {"x": "shipped", "y": "created"}


def test_merge_leaves_other_months_and_repeated_batches_alone(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    write(tmp_path / "1.parquet", [order("x", "created"), order("y", "created") | {"order_purchase_timestamp": "2023-02-02 10:00:00"}])
    write(tmp_path / "2.parquet", [order("x", "shipped")])
    parts = []
    for name in ("1", "2", "2"):
        merge_orders(spark, root, spark.read.parquet(str(tmp_path / f"{name}.parquet")))
        parts.append(set(Warehouse(spark, root).version("silver", "orders").parts))
    assert [p.split("=")[1] for p in parts[0] & parts[1]] == ["2023-02"]
    assert parts[1] == parts[2] and len(parts[1]) == 2


def test_audit_log_keeps_the_whole_error_text(spark, tmp_path):
    text = "first line\n" + "detail " * 500 + "\nlast line"

    def fails():
        raise ValueError(text)

    warehouse = Warehouse(spark, str(tmp_path / "w"))
    warehouse.publish_all([TableLoad("p", "silver", "t", fails)])
    assert warehouse.audit().first()["status"] == f"FAILED: {text}"


def test_number_followed_by_a_line_break_is_invalid(spark):
    values = spark.createDataFrame([("5",), (" 5 ",), ("5\n",)], "v string")
    assert [r[0] for r in values.select(F.col("v").rlike(INTEGER_TEXT)).collect()] == [True, True, False]
