"""Jobs that publish their table: key checks, refused facts, version history."""

import uuid
from pathlib import Path

import pytest

from souk import jobs
from souk.plans.publish import CheckFailed, Layout, Warehouse
from tests.conftest import write_extracts
from tests.example_data import TABLES


def with_rows(tmp_path, **more):
    """The example extracts with more rows."""
    return write_extracts(str(tmp_path / "raw"), TABLES | {s: TABLES[s] + rows for s, rows in more.items()})


@pytest.mark.parametrize(
    "job, source",
    [("silver_orders", "raw_orders"), ("silver_customers", "raw_customers"), ("silver_products", "raw_products"), ("silver_sellers", "raw_sellers")],
)
def test_repeated_or_missing_id_fails_the_table(spark, tmp_path, job, source):
    row = TABLES[source][0]
    for i, bad in enumerate((row, (None, *row[1:]))):
        with pytest.raises(CheckFailed, match="primary key"):
            getattr(jobs, job)(spark, with_rows(tmp_path / str(i), **{source: [bad]}))


def test_fact_refused_for_a_repeated_line_still_lists_it(spark, tmp_path):
    folder = with_rows(tmp_path, raw_order_items=[TABLES["raw_order_items"][0]])
    assert jobs.fact_order_items(spark, folder).count() == len(TABLES["raw_order_items"]) + 1


def test_every_version_of_two_refreshes(spark, tmp_path):
    # A repeated line keeps the order-line fact from being published at all.
    folder = with_rows(tmp_path, raw_order_items=[TABLES["raw_order_items"][0]])
    rows = jobs.superseded_table_versions(spark, folder).collect()
    assert len(rows) == len({r.location for r in rows}) == 54
    assert all(r.is_current == (r.version == 2) for r in rows)
    assert "fact_order_items" not in {r.table_name for r in rows}
    assert {r.row_count for r in rows if r.table_name == "order_items" and r.process_name.startswith("bronze")} == {6}
    assert spark.read.parquet(min(r.location for r in rows)).count() >= 0


def test_published_ids_take_little_more_than_their_digits_tell(spark, tmp_path):
    ids = spark.createDataFrame([(uuid.uuid4().hex,) for _ in range(20_000)], "order_id string")
    wh = Warehouse(spark, str(tmp_path))
    for table, layout, most in (("plain", Layout(), 24), ("filtered", Layout(bloom_filters=("order_id",)), 32)):
        assert wh.publish("p", "silver", table, lambda: ids, layout=layout).succeeded
        files = Path(wh.current("silver", table)[0]).glob("*.parquet")
        assert sum(f.stat().st_size for f in files) < most * 20_000
        assert wh.read("silver", table).where(f"order_id = '{ids.first()[0]}'").count() == 1
