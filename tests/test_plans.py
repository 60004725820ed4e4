"""Physical plans stay in the JVM, avoid Cartesian products and prune columns."""

import contextlib
import io
import os

import pytest

from souk import jobs
from souk.operators.silver import Silver
from souk.operators.star import Star
from souk.sources import RawExtracts

CHECKED = [
    "fact_sales", "fact_logistics", "mv_sales_kpi", "mv_logistics_kpi", "mv_payment_installment_agg",
    "monthly_sales_by_state", "top_sellers_by_state", "top_products_by_revenue", "customer_seller_distance",
    "basket_category_pairs", "seller_customer_state_flows", "person_order_history", "primary_key_check",
    "foreign_key_check", "column_null_profile", "silver_geolocation",
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture
def silver(spark, data_dir):
    """Silver tables as they are built, before they are published."""
    return Silver(RawExtracts(spark, os.path.join(data_dir, "sf0.001")))


@pytest.mark.parametrize("job", CHECKED)
def test_no_python_and_no_cartesian(spark, data_dir, silver, job):
    built = {"silver_geolocation": silver.geolocation} | {t: getattr(Star(silver), t) for t in ("fact_sales", "fact_logistics")}
    plan = physical_plan(built[job] if job in built else getattr(jobs, job)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(silver):
    plan = physical_plan(Star(silver).fact_sales)
    assert "ReadSchema: struct<order_id:string,payment_sequential:string,payment_value:string>" in plan
    assert "customer_city" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = physical_plan(jobs.top_products_by_revenue(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_top_row_per_zip_is_a_partial_aggregate(silver):
    plan = physical_plan(silver.geolocation)
    assert "Window" not in plan
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2


def test_months_of_the_sales_cube_choose_folders(spark, data_dir):
    cube = jobs.published_sales_cube(spark, os.path.join(data_dir, "sf0.001"), "2023-02", "2023-04")
    filters = next(line for line in physical_plan(cube).splitlines() if "PartitionFilters" in line and "purchase_month" in line)
    assert "2023-02" in filters and "2023-04" in filters
    periods = {r.period for r in cube.select("period").distinct().collect()}
    assert periods == {"all", "2023", "2023-02", "2023-03", "2023-04"}
