"""Batches in any order leave the warehouse that a full refresh publishes."""

import random

import pytest

from souk.plans import loads
from souk.plans.incremental import refresh_batch
from souk.plans.publish import Warehouse
from souk.schemas import BY_SOURCE, EXTRACTS
from tests.conftest import write_extracts
from tests.example_data import TABLES

SILVER = [e.bronze.replace("order_payment", "order_payments") for e in EXTRACTS]
GOLD = [
    "dim_customer", "dim_seller", "dim_product", "dim_date", "fact_sales", "fact_logistics", "fact_order_items",
    "mv_payment_installment_agg", "mv_logistics_kpi", "mv_sales_kpi",
]


def frames(spark, tables):
    return {s: spark.createDataFrame(rows, BY_SOURCE[s].text_schema) for s, rows in tables.items()}


def contents(spark, root, layer, table):
    rows = Warehouse(spark, root).read(layer, table)
    return sorted(map(str, rows.drop("silver_ingestion_ts", "ingestion_timestamp").collect()))


def outcomes(results):
    return {r.table_name: r.succeeded for r in results}


def test_random_batches_equal_a_full_refresh_which_takes_batches_too(spark, tmp_path):
    full, root = str(tmp_path / "full"), str(tmp_path / "batches")
    loads.warehouse_refresh(spark, write_extracts(f"{full}/raw", TABLES), full)
    draw = random.Random(1)
    dealt = [{s: [] for s in TABLES} for _ in range(2)]
    for source, rows in TABLES.items():
        for row in rows:
            draw.choice(dealt)[source].append(row)
    for i, tables in enumerate(dealt):
        refresh_batch(spark, root, f"b{i}", frames(spark, tables))
    for layer, tables in (("silver", SILVER), ("gold", GOLD)):
        for table in tables:
            assert contents(spark, root, layer, table) == contents(spark, full, layer, table), table

    refresh_batch(spark, full, "b1", frames(spark, {"raw_order_payments": [("o4", "1", "card", "1", "2.00")]}))
    wh = Warehouse(spark, full)
    assert wh.read("bronze", "order_payment").count() == 6
    paid = {r.order_id: str(r.total_amount_paid) for r in wh.read("gold", "fact_sales").collect()}
    assert len(paid) == 5 and paid["o4"] == "2.00"


def test_repeated_batch_writes_nothing_and_late_rows_only_what_they_change(spark, tmp_path):
    root = str(tmp_path)
    later = {"raw_orders": [("o7", "c1", "delivered", *["2018-03-01 10:00:00"] * 5)]}
    first = refresh_batch(spark, root, "b1", frames(spark, TABLES | {"raw_category_names": [("artes", " art ")]}))
    assert len(first) == 28 and all(r.succeeded for r in first)
    assert all(outcomes(refresh_batch(spark, root, "b2", frames(spark, later))).values())
    logged = Warehouse(spark, root).audit().count()
    assert refresh_batch(spark, root, "b2", frames(spark, later)) == []
    assert Warehouse(spark, root).audit().count() == logged

    before = set(Warehouse(spark, root).version("gold", "mv_sales_kpi").parts)
    payment = {"raw_order_payments": [("o7", "1", "card", "1", "9.00")]}
    loaded = outcomes(refresh_batch(spark, root, "b3", frames(spark, payment)))
    assert set(loaded) == {"order_payment", "order_payments", "fact_sales", "mv_payment_installment_agg", "mv_sales_kpi"}
    wh = Warehouse(spark, root)
    kept = before & set(wh.version("gold", "mv_sales_kpi").parts)
    assert {p.split("=")[1] for p in before - kept} == {"2018-03"} and kept
    march = wh.read("gold", "mv_sales_kpi", "2018-03", "2018-03").collect()
    assert [(r.order_id, str(r.total_amount_paid)) for r in march] == [("o7", "9.00")]

    # A translation that comes late changes categories that are published.
    assert {r.product_category for r in wh.read("gold", "mv_sales_kpi").collect()} == {"ART", "N/A"}
    refresh_batch(spark, root, "b4", frames(spark, {"raw_category_names": [("livros", "books")]}))
    categories = {r.order_id: r.product_category for r in Warehouse(spark, root).read("gold", "mv_sales_kpi").collect()}
    assert categories["o1"] == "ART, BOOKS" and categories["o7"] == "N/A"


def test_failed_table_keeps_its_version_and_catches_up(spark, tmp_path):
    root = str(tmp_path)
    refresh_batch(spark, root, "b1", frames(spark, TABLES))
    order = ("o8", "c8", "created", "2018-01-09 08:00:00", None, None, None, "2018-01-20 00:00:00")
    failed = outcomes(refresh_batch(spark, root, "b2", frames(spark, {"raw_orders": [order]})))
    assert failed["orders"] and failed["fact_sales"] is False  # its customer is unknown so far
    assert Warehouse(spark, root).read("gold", "fact_sales").count() == 5
    address = ("c8", "u8", "01001", "santos", "SP")
    assert all(outcomes(refresh_batch(spark, root, "b3", frames(spark, {"raw_customers": [address]}))).values())
    assert Warehouse(spark, root).read("gold", "fact_sales").count() == 6

    again = refresh_batch(spark, root, "b4", frames(spark, {"raw_orders": [order]}))
    assert [(r.process_name, r.succeeded) for r in again] == [("bronze.load_bronze", True), ("silver.load_silver", False)]  # typed orders refuse a known id, and nothing behind them changes
    assert refresh_batch(spark, root, "b4", frames(spark, {"raw_orders": [order]})) == []  # it would only fail again
    assert Warehouse(spark, root).read("silver", "orders").count() == 6


def test_stopped_batch_is_finished_by_repeating_it(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    publish_all = Warehouse.publish_all

    def stop_after_bronze(self, planned, parallel=1):
        if planned and planned[0].layer != "bronze":
            raise KeyboardInterrupt
        return publish_all(self, planned[:4], parallel)

    monkeypatch.setattr(Warehouse, "publish_all", stop_after_bronze)
    with pytest.raises(KeyboardInterrupt):
        refresh_batch(spark, root, "b1", frames(spark, TABLES))
    monkeypatch.undo()
    results = refresh_batch(spark, root, "b1", frames(spark, TABLES))
    assert [r.table_name for r in results if r.process_name.startswith("bronze")] == [e.bronze for e in EXTRACTS[4:]]
    assert Warehouse(spark, root).read("bronze", "orders").count() == 5
    assert Warehouse(spark, root).read("gold", "mv_sales_kpi").count() == 5


def test_orders_in_most_months_derive_the_changed_months_as_a_whole(spark, tmp_path):
    def batch(orders, payments):
        return {
            "raw_orders": [(o, "c1", "delivered", *[f"2018-0{month}-01 10:00:00"] * 5) for o, month in orders],
            "raw_order_payments": [(o, "1", "card", "1", "9.00") for o in payments],
        }

    first, second = batch([("m1", 1), ("m2", 2), ("m3", 3), ("m4", 4)], ["m1"]), batch([("m5", 1), ("m6", 2)], ["m3", "m5"])
    known = {s: rows for s, rows in TABLES.items() if s not in first and s != "raw_order_items"}
    line = {"raw_order_items": TABLES["raw_order_items"][:1]}  # of an order that is not there
    root, once = str(tmp_path / "batches"), str(tmp_path / "once")
    refresh_batch(spark, root, "b1", frames(spark, known | line | first))
    before = Warehouse(spark, root).version("gold", "mv_sales_kpi").parts
    refresh_batch(spark, root, "b2", frames(spark, second))
    refresh_batch(spark, once, "b", frames(spark, known | line | {s: first[s] + second[s] for s in first}))
    for table in GOLD:
        assert contents(spark, root, "gold", table) == contents(spark, once, "gold", table), table
    after = Warehouse(spark, root).version("gold", "mv_sales_kpi").parts
    assert sorted(p.split("=")[1] for p in after) == ["2018-01", "2018-02", "2018-03", "2018-04"]
    assert {p.split("=")[1] for p in set(before) & set(after)} == {"2018-04"}
