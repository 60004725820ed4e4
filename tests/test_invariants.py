"""Invariants of the warehouse that hold on any input."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souk import jobs
from souk.functions import round_div


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_grain_of_facts_and_marts(spark, sample):
    orders = jobs.silver_orders(spark, sample).count()
    lines = jobs.silver_order_items(spark, sample).count()
    for job in ("fact_sales", "mv_logistics_kpi", "mv_sales_kpi"):
        df = getattr(jobs, job)(spark, sample)
        assert df.count() == orders == df.select("order_id").distinct().count(), job
    for job in ("fact_logistics", "fact_order_items"):
        assert getattr(jobs, job)(spark, sample).count() == lines, job


def test_sales_totals_equal_line_totals_of_known_orders(spark, sample):
    sales = jobs.fact_sales(spark, sample).agg(F.sum("total_cost"), F.sum("total_item_sales")).first()
    lines = (
        jobs.fact_order_items(spark, sample)
        .where(F.col("customer_id").isNotNull())
        .agg(F.sum("total_item_value"), F.sum("item_price"))
        .first()
    )
    assert tuple(sales) == tuple(lines)


def test_repaired_purchase_never_after_carrier(spark, sample):
    orders = jobs.silver_orders(spark, sample)
    assert orders.where(F.col("purchase_ts") > F.col("delivered_carrier_ts")).count() == 0


def test_calendar_has_no_gaps(spark, sample):
    days = jobs.dim_date(spark, sample)
    lo, hi, n = days.agg(F.min("date_key"), F.max("date_key"), F.count("*")).first()
    assert n == (hi - lo).days + 1 == days.select("date_key").distinct().count()


@pytest.mark.parametrize("job", ["mv_sales_kpi", "mv_payment_installment_agg", "top_sellers_by_state", "rfm_segments"])
def test_results_do_not_depend_on_partition_count(spark, sample, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, getattr(jobs, job)(spark, sample).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = sorted(map(tuple, getattr(jobs, job)(spark, sample).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_mean_is_rounded_from_the_exact_quotient(spark):
    # 0.01 over 2 rows is exactly 0.005 and rounds up to 0.01.  1999.99 over
    # 400000 rows is 0.004999975: rounding it to six places first (as a
    # decimal average does) would give 0.005000 and then 0.01; the exact
    # quotient rounds to 0.00.
    df = spark.createDataFrame([("0.01", 2), ("1999.99", 400000)], "total string, n long").select(
        F.col("total").cast("decimal(20,2)").alias("total"), "n"
    )
    got = [r[0] for r in df.select(round_div("total", "n", 2, result_type="decimal(20,2)", input_scale=2)).collect()]
    assert got == [Decimal("0.01"), Decimal("0.00")]
