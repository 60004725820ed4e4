"""Approximate reports with stated error bounds.

They use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna quantile summary for percentiles), so every task builds a
small fixed-size summary and the merge never holds a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.delivery import orders_with_state

# 2**14 registers: a relative standard error below 1%, so a 5% bound is five
# sigma.  Small groups are kept as coupons and counted almost exactly.
DISTINCT_LG_REGISTERS = 14
# Quantile summary accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_persons_by_state(customers: DataFrame) -> DataFrame:
    """Estimated distinct persons and distinct per-order customers per state."""
    return customers.groupBy("customer_state").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", DISTINCT_LG_REGISTERS)), F.lit(0)).cast("double").alias("persons_estimate"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", DISTINCT_LG_REGISTERS)), F.lit(0)).cast("double").alias("customers_estimate"),
    )


def approx_lead_time_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile lead time per customer state."""
    q = F.percentile_approx("lead_time_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        orders_with_state(orders.where(F.col("lead_time_days").isNotNull()), customers)
        .groupBy("customer_state")
        .agg(F.count("*").alias("orders"), q.alias("_q"))
        .select(
            "customer_state",
            "orders",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def approx_heavy_sellers(raw_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all order lines, with their line counts.

    Line counts per seller are exact: a partial count per task is a few
    numbers per seller, so the count itself is already a compact summary.
    The total is a scalar subquery over the same lines.
    """
    total = raw_items.select(F.count("*")).scalar()
    per_seller = raw_items.groupBy("seller_id").agg(F.count("*").alias("lines_estimate"))
    return per_seller.where(F.col("lines_estimate") >= F.lit(share) * total)
