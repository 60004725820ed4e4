"""Approximate reports stay within their stated error bounds."""

import os

from pyspark.sql import functions as F

from souk import jobs


def test_distinct_estimates_within_five_percent(spark, data_dir):
    sample = os.path.join(data_dir, "sf0.01")
    est = {r.customer_state: r for r in jobs.approx_distinct_persons_by_state(spark, sample).collect()}
    exact = (
        jobs.silver_customers(spark, sample)
        .groupBy("customer_state")
        .agg(F.count_distinct("customer_unique_id").alias("p"), F.count_distinct("customer_id").alias("c"))
        .collect()
    )
    assert set(est) == {r.customer_state for r in exact}
    for r in exact:
        assert abs(est[r.customer_state].persons_estimate - r.p) <= 0.05 * r.p
        assert abs(est[r.customer_state].customers_estimate - r.c) <= 0.05 * r.c


def test_quantiles_within_rank_error(spark, data_dir):
    sample = os.path.join(data_dir, "sf0.01")
    est = {r.customer_state: r for r in jobs.approx_lead_time_quantiles(spark, sample).collect()}
    orders = jobs.silver_orders(spark, sample).where(F.col("lead_time_days").isNotNull())
    states = jobs.silver_customers(spark, sample).select("customer_id", "customer_state")
    values = orders.join(states, "customer_id", "left").groupBy("customer_state").agg(
        F.collect_list("lead_time_days").alias("v")
    )
    for r in values.collect():
        row = est[r.customer_state]
        n = len(r.v)
        assert row.orders == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert sum(x <= got for x in r.v) >= (q - 0.01) * n
            assert sum(x >= got for x in r.v) >= (1 - q - 0.01) * n


def test_heavy_sellers_hold_one_percent(spark, data_dir):
    sample = os.path.join(data_dir, "sf0.01")
    heavy = {r.seller_id: r.lines_estimate for r in jobs.approx_heavy_sellers(spark, sample).collect()}
    items = jobs.silver_order_items(spark, sample)
    total = items.count()
    counts = {r.seller_id: r["count"] for r in items.groupBy("seller_id").count().collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(heavy)
    assert all(counts[s] >= 0.005 * total and abs(counts[s] - c) <= 0.001 * total for s, c in heavy.items())
