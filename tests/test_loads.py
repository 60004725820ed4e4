"""Layer loads: publish whole or keep the old table, audit every load, rerun safely."""

import os

from pyspark.sql import functions as F

from souk.plans import loads
from souk.plans.publish import Warehouse
from tests.conftest import write_extracts
from tests.example_data import TABLES


def refresh(spark, raw, root):
    return {(r.process_name, r.table_name): r for r in loads.warehouse_refresh(spark, raw, root).collect()}


def test_full_refresh_then_failures_keep_old_tables(spark, tmp_path):
    raw = write_extracts(str(tmp_path / "raw"), TABLES)
    root = str(tmp_path / "warehouse")
    first = refresh(spark, raw, root)
    assert len(first) == 28
    assert all(r.succeeded for r in first.values())
    assert first[("bronze.load_bronze", "orders")].rows_inserted == 5
    assert first[("silver.load_silver", "geolocation")].rows_inserted == 2
    assert first[("gold.load_gold_star_schema", "fact_order_items")].rows_inserted == 5
    assert first[("gold.load_gold_views", "mv_sales_kpi")].rows_inserted == 5

    wh = Warehouse(spark, root)
    audit = wh.audit().collect()
    assert [a.log_id for a in audit] == list(range(1, 29))
    assert all(a.status == "SUCCESS" and a.start_ts <= a.end_ts for a in audit)

    # Second run: a repeated order line, an unparsable price and a missing extract.
    broken = dict(TABLES)
    broken["raw_order_items"] = TABLES["raw_order_items"] + [TABLES["raw_order_items"][0]]
    raw2 = write_extracts(str(tmp_path / "raw2"), broken)
    os.remove(os.path.join(raw2, "raw_sellers.parquet"))
    second = refresh(spark, raw2, root)
    assert not second[("bronze.load_bronze", "sellers")].succeeded
    assert second[("bronze.load_bronze", "sellers")].rows_inserted is None
    assert second[("bronze.load_bronze", "order_items")].rows_inserted == 6
    assert not second[("gold.load_gold_star_schema", "fact_order_items")].succeeded
    assert second[("gold.load_gold_star_schema", "fact_logistics")].succeeded
    # The previous versions stay published.
    assert Warehouse(spark, root).read("bronze", "sellers").count() == 1
    assert Warehouse(spark, root).read("gold", "fact_order_items").count() == 5

    audit = Warehouse(spark, root).audit()
    assert audit.count() == 56
    failed = audit.where(F.col("status").startswith("FAILED: ")).collect()
    assert {r.table_name for r in failed} == {"sellers", "fact_order_items"}
    assert all(r.rows_inserted is None and r.duration_seconds is None for r in failed)


def test_unknown_customer_fails_facts_but_not_dimensions(spark, tmp_path):
    tables = dict(TABLES)
    tables["raw_orders"] = [("o1", "c404", *TABLES["raw_orders"][0][2:])] + TABLES["raw_orders"][1:]
    raw = write_extracts(str(tmp_path / "raw"), tables)
    out = refresh(spark, raw, str(tmp_path / "warehouse"))
    gold = {t: r.succeeded for (p, t), r in out.items() if p == "gold.load_gold_star_schema"}
    assert gold == {
        "dim_customer": True, "dim_seller": True, "dim_product": True, "dim_date": True,
        "fact_sales": False, "fact_logistics": False, "fact_order_items": False,
    }


def test_bad_price_fails_silver_items_only(spark, tmp_path):
    tables = dict(TABLES)
    tables["raw_order_items"] = TABLES["raw_order_items"] + [("o2", "2", "p1", "s1", "2018-01-02 00:00:00", "abc", "1")]
    raw = write_extracts(str(tmp_path / "raw"), tables)
    root = str(tmp_path / "warehouse")
    loads.load_bronze(spark, raw, root)
    silver = {r.table_name: r.succeeded for r in loads.load_silver(spark, root)}
    assert silver.pop("order_items") is False
    assert all(silver.values())


def test_rerun_gives_the_same_tables(spark, tmp_path):
    raw = write_extracts(str(tmp_path / "raw"), TABLES)
    root = str(tmp_path / "warehouse")
    refresh(spark, raw, root)
    before = {t: Warehouse(spark, root).read("gold", t).drop().collect() for t in ("fact_sales", "mv_sales_kpi")}
    refresh(spark, raw, root)
    after = {t: Warehouse(spark, root).read("gold", t).collect() for t in ("fact_sales", "mv_sales_kpi")}
    assert {t: sorted(map(tuple, v)) for t, v in before.items()} == {t: sorted(map(tuple, v)) for t, v in after.items()}


def test_csv_extracts_give_the_same_warehouse(spark, tmp_path):
    """Extracts written as CSV files load to the same tables as the Parquet copies."""
    import csv

    from souk.schemas import BY_SOURCE

    raw = write_extracts(str(tmp_path / "raw"), TABLES)
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    for source, rows in TABLES.items():
        extract = BY_SOURCE[source]
        with open(csv_dir / extract.csv_file, "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
            out.writerow(extract.columns)
            for r in rows:
                # csv writes None as an empty unquoted field, which reads back as NULL.
                out.writerow(["" if v is None else v for v in r])
    from_parquet = str(tmp_path / "wh1")
    from_csv = str(tmp_path / "wh2")
    a = sorted(map(tuple, loads.warehouse_refresh(spark, raw, from_parquet).collect()))
    b = sorted(map(tuple, loads.warehouse_refresh(spark, str(csv_dir), from_csv, fmt="csv").collect()))
    assert a == b
    for layer, table in (("silver", "order_reviews"), ("gold", "mv_sales_kpi"), ("silver", "customers")):
        left = Warehouse(spark, from_parquet).read(layer, table)
        right = Warehouse(spark, from_csv).read(layer, table)
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_orders_layout_prunes_months(spark, tmp_path):
    import contextlib
    import io

    raw = write_extracts(str(tmp_path / "raw"), TABLES)
    root = str(tmp_path / "warehouse")
    loads.load_bronze(spark, raw, root)
    loads.load_silver(spark, root)
    path = Warehouse(spark, root).current("silver", "orders")[0]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        spark.read.parquet(path).where("purchase_month = '2018-01'").explain()
    assert "PartitionFilters: [isnotnull(purchase_month" in out.getvalue()
