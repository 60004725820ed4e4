"""Runnable warehouse jobs: each takes a Spark session and the folder holding
the raw extracts, and returns the job's result as a DataFrame.

The functions only wire raw extracts to the operators in
:mod:`souk.operators`; all work happens in Spark when the result is written
or collected.  Every job applies :func:`souk.session.configure` first, since
strict casts and a fixed session zone are part of the results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from souk.operators import approx, delivery, forecasts, marts, persons, quality, sales, silver, star
from souk.plans import loads
from souk.plans.publish import CheckFailed, TableLoad, Warehouse, results_frame
from souk.operators.silver import Silver
from souk.operators.star import Star
from souk.schemas import EXTRACTS
from souk.session import DEFAULT_RUN_TS, configure, scratch_path
from souk.sources import RawExtracts, write_csv_extract
from souk.streaming import jobs as streams


def _raw(spark: SparkSession, source_dir: str) -> RawExtracts:
    configure(spark)
    return RawExtracts(spark, source_dir)


def _silver(spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN_TS) -> Silver:
    return Silver(_raw(spark, source_dir), run_ts)


def _published(spark: SparkSession, load: TableLoad, refused: DataFrame | None = None) -> DataFrame:
    """Check and publish one table in a fresh root and read it back.

    A table that fails its checks is an error, unless the rows to return for a
    ``refused`` table are given.
    """
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    result = wh.publish_all([load])[0]
    if result.succeeded:
        return wh.read(load.layer, load.table)
    if refused is None:
        raise CheckFailed(f"{load.layer}.{load.table}: {result.error}")
    return refused


def _silver_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    planned = {load.table: load for load in loads.silver_loads(_raw(spark, source_dir))}
    return _published(spark, planned[table])


def _dimension(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    planned = {load.table: load for load in loads.dimension_loads(_silver(spark, source_dir))}
    return _published(spark, planned[table])


def _fact(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A fact, checked against its dimensions; its rows are returned even if the checks refuse to publish them."""
    s = _silver(spark, source_dir)
    planned = {load.table: load for load in loads.fact_loads(s, lambda dim: getattr(Star(s), dim))}
    return _published(spark, planned[table], refused=getattr(Star(s), table))


# ------------------------------------------------------------ silver tables
#
# Tables with a key or a layout of their own are published and read back, so
# that a missing or repeated key fails the job.


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_table(spark, source_dir, "orders")


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).order_items


def silver_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).order_payments


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_table(spark, source_dir, "customers")


def silver_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).order_reviews


def silver_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir).product_category


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_table(spark, source_dir, "products")


def silver_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_table(spark, source_dir, "sellers")


def silver_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_table(spark, source_dir, "geolocation")


# ------------------------------------------------------------ star schema


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension(spark, source_dir, "dim_customer")


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension(spark, source_dir, "dim_seller")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension(spark, source_dir, "dim_product")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension(spark, source_dir, "dim_date")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact(spark, source_dir, "fact_sales")


def fact_logistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact(spark, source_dir, "fact_logistics")


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact(spark, source_dir, "fact_order_items")


# ------------------------------------------------------------ marts


def mv_payment_installment_agg(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.Marts(_silver(spark, source_dir)).mv_payment_installment_agg


def mv_logistics_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.Marts(_silver(spark, source_dir)).mv_logistics_kpi


def mv_sales_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.Marts(_silver(spark, source_dir)).mv_sales_kpi


# ------------------------------------------------------------ sales reports


def monthly_sales_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return sales.monthly_sales_by_state(s.orders, s.customers, s.order_items, s.order_payments)


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return sales.category_monthly_revenue(s.orders, s.order_items, s.products)


def top_sellers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return sales.top_sellers_by_state(s.orders, s.order_items, s.sellers)


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return sales.top_products_by_revenue(s.orders, s.order_items, s.products)


def payment_type_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return sales.payment_type_mix_monthly(s.orders, s.order_payments)


def freight_ratio_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return sales.freight_ratio_by_category(s.order_items, s.products)


def daily_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return sales.daily_revenue_running_total(s.orders, s.order_items)


def orders_rolling_7_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.orders_rolling_7_days(_silver(spark, source_dir).orders)


def basket_category_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return sales.basket_category_pairs(s.orders, s.order_items, s.products)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.payment_reconciliation(Star(_silver(spark, source_dir)).fact_sales)


# ------------------------------------------------------------ delivery and reviews


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return delivery.seller_delivery_performance(s.orders, s.order_items)


def state_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return delivery.state_delivery_performance(s.orders, s.customers)


def seller_customer_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return delivery.seller_customer_state_flows(s.orders, s.customers, s.order_items, s.sellers)


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return delivery.review_score_by_delay(s.orders, s.order_reviews)


def review_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.review_response_times(_silver(spark, source_dir).order_reviews)


def delay_days_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.delay_days_histogram(_silver(spark, source_dir).orders)


def order_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.order_status_by_month(_silver(spark, source_dir).orders)


def late_delivery_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.late_delivery_trend_monthly(_silver(spark, source_dir).orders)


def timeline_flag_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return delivery.timeline_flag_summary(silver.orders(raw.orders, keep=("order_purchase_timestamp",)))


def customer_seller_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return delivery.customer_seller_distance(s.orders, s.customers, s.order_items, s.sellers, s.geolocation)


def customer_delivery_distance_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return delivery.customer_delivery_distance_effect(
        s.orders, s.customers, s.order_items, s.sellers, s.geolocation
    )


def installment_plan_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return sales.installment_plan_by_state(s.orders, s.customers, s.order_payments)


def seller_monthly_active_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return sales.seller_monthly_active_counts(s.orders, s.order_items)


def category_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return delivery.category_review_scores(s.orders, s.order_items, s.products, s.order_reviews)


def seller_cancellation_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return delivery.seller_cancellation_rates(s.orders, s.order_items)


def seller_shipping_limit_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return delivery.seller_shipping_limit_breaches(silver.orders(raw.orders), raw.order_items)


def seller_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return delivery.seller_review_scores(s.orders, s.order_items, s.order_reviews)


def parcels_in_transit_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    orders = silver.orders(raw.orders, keep=("order_delivered_carrier_date",))
    return delivery.parcels_in_transit_daily(orders, silver.customers(raw.customers))


def review_word_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.review_word_scores(_silver(spark, source_dir).order_reviews)


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return forecasts.category_demand_forecast(s.orders, s.order_items, s.products)


def late_delivery_risk(spark: SparkSession, source_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    s = _silver(spark, source_dir)
    return forecasts.late_delivery_risk(s.orders, s.customers, s.order_items, s.products, s.sellers, cutoff)


# ------------------------------------------------------------ persons


def person_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return persons.person_order_history(s.orders, s.customers, s.order_items, s.order_payments)


def first_order_per_person(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return persons.first_order_per_person(s.orders, s.customers, s.order_items)


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return persons.new_vs_returning_monthly(s.orders, s.customers)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return persons.customer_cohort_retention(s.orders, s.customers)


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return persons.rfm_segments(s.orders, s.customers, s.order_payments)


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return persons.customer_address_history(s.orders, s.customers)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return persons.product_recommendations(s.orders, s.customers, s.order_items)


# ------------------------------------------------------------ data quality


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return quality.primary_key_check(s, Star(s))


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    st = Star(_silver(spark, source_dir))
    names = ("dim_customer", "dim_seller", "dim_product", "dim_date", "fact_sales", "fact_logistics", "fact_order_items")
    return quality.foreign_key_check({n: getattr(st, n) for n in names})


def invalid_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report of rejected values; the rejected rows are also written, whole,
    to one quarantine table per extract in a fresh folder."""
    raw = _raw(spark, source_dir)
    quality.write_quarantine(raw, scratch_path(spark, "quarantine"))
    return quality.invalid_value_report(raw)


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_row_report(_raw(spark, source_dir), [e.source for e in EXTRACTS])


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_null_profile(_raw(spark, source_dir), [e.source for e in EXTRACTS])


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_reference_report(_raw(spark, source_dir))


def shared_review_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.shared_review_ids(_raw(spark, source_dir).order_reviews)


def zip_city_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.zip_city_conflicts(_raw(spark, source_dir).geolocation)


def zip_coordinate_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.zip_coordinate_outliers(_raw(spark, source_dir).geolocation)


def category_translation_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return quality.category_translation_gaps(raw.products, raw.category_names, raw.order_items)


def customer_zip_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return quality.customer_zip_coverage(s.customers, s.geolocation)


# ------------------------------------------------------------ approximate


def approx_distinct_persons_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_persons_by_state(_silver(spark, source_dir).customers)


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return approx.approx_lead_time_quantiles(s.orders, s.customers)


def approx_heavy_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_heavy_sellers(_raw(spark, source_dir).order_items)


# ------------------------------------------------------------ layer loads
#
# Each call loads into a fresh storage root under the shared checkpoint
# folder, so repeated calls never see each other's tables.


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "warehouse")
    return results_frame(spark, loads.load_bronze(spark, source_dir, root))


def load_csv_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the extracts as comma-separated files, land these, and account for every column's text."""
    raw, root = _raw(spark, source_dir), scratch_path(spark, "warehouse")
    for extract in EXTRACTS:
        write_csv_extract(raw[extract.source], f"{root}/csv/{extract.csv_file}")
    loads.load_bronze(spark, f"{root}/csv", root, fmt="csv")
    landed = Warehouse(spark, root)
    return quality.column_text_profile({e.bronze: landed.read("bronze", e.bronze) for e in EXTRACTS})


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "warehouse")
    loads.load_bronze(spark, source_dir, root)
    return results_frame(spark, loads.load_silver(spark, root))


def load_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "warehouse")
    loads.load_bronze(spark, source_dir, root)
    loads.load_silver(spark, root)
    return results_frame(spark, loads.load_gold(spark, root))


def load_gold_views(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "warehouse")
    loads.load_bronze(spark, source_dir, root)
    loads.load_silver(spark, root)
    return results_frame(spark, loads.load_gold_views(spark, root))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.warehouse_refresh(spark, source_dir, scratch_path(spark, "warehouse"))


def load_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "warehouse")
    loads.warehouse_refresh(spark, source_dir, root)
    return Warehouse(spark, root).audit()


def superseded_table_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions that two refreshes, one after the other, leave in storage."""
    root = scratch_path(spark, "warehouse")
    for _ in range(2):
        loads.warehouse_refresh(spark, source_dir, root)
    return Warehouse(spark, root).versions()


def published_sales_cube(
    spark: SparkSession, source_dir: str, first_month: str | None = None, last_month: str | None = None
) -> DataFrame:
    """Sales with all subtotals, read from freshly published silver tables."""
    root = scratch_path(spark, "warehouse")
    needed = ("orders", "customers", "order_items", "products", "product_category")
    loads.load_bronze(spark, source_dir, root, only=needed)
    wh = Warehouse(spark, root)
    wh.publish_all([load for load in loads.silver_loads(loads.BronzeTables(wh)) if load.table in needed], loads.PARALLEL)
    return sales.sales_cube(
        wh.read("silver", "orders", first_month, last_month),
        *[wh.read("silver", table) for table in ("customers", "order_items", "products")],
    )


def _bronze_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Land one extract in a fresh root and read the published bronze table back."""
    root = scratch_path(spark, "warehouse")
    loads.load_bronze(spark, source_dir, root, only=(table,))
    return Warehouse(spark, root).read("bronze", table)


def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "orders")


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "products")


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "customers")


def bronze_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "order_items")


def bronze_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "order_payment")


def bronze_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "sellers")


def bronze_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "product_category")


def bronze_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "order_reviews")


def bronze_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _bronze_table(spark, source_dir, "geolocation")


# ------------------------------------------------------------ streaming
#
# The stream jobs read every file of one extract in the folder as it lands
# (``raw_orders*.parquet`` matches ``raw_orders.parquet`` and any later
# ``raw_orders-0001.parquet``).  Each call uses a fresh table and checkpoint
# and runs the stream twice on the same checkpoint: the second run stands
# for a restart and must add nothing.


def _landing(source_dir: str, source: str) -> str:
    return f"{source_dir.rstrip('/')}/{source}*.parquet"


def stream_ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    run = scratch_path(spark, "stream-ingest-orders")
    for _ in range(2):
        streams.ingest_orders(spark, _landing(source_dir, "raw_orders"), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def stream_order_items_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    run = scratch_path(spark, "stream-order-items")
    for _ in range(2):
        streams.order_items_to_silver(
            spark, _landing(source_dir, "raw_order_items"), f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint"
        )
    return spark.read.parquet(f"{run}/table")


def stream_review_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    run = scratch_path(spark, "stream-review-dedup")
    for _ in range(2):
        streams.dedup_reviews(spark, _landing(source_dir, "raw_order_reviews"), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def stream_daily_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    run = scratch_path(spark, "stream-daily-counts")
    for _ in range(2):
        streams.daily_order_counts(spark, _landing(source_dir, "raw_orders"), f"{run}/table", f"{run}/checkpoint")
    return streams.read_daily_counts(spark, f"{run}/table")


def stream_daily_order_counts_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    run = scratch_path(spark, "stream-daily-counts-wm")
    for _ in range(2):
        streams.daily_order_counts_watermarked(
            spark, _landing(source_dir, "raw_orders"), f"{run}/table", f"{run}/checkpoint"
        )
    return spark.read.parquet(f"{run}/table")


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "Silver", "Star", "RawExtracts", "EXTRACTS", "DEFAULT_RUN_TS",
    "configure", "approx", "delivery", "dt", "forecasts", "marts", "persons", "quality", "sales", "silver", "star",
    "annotations", "loads", "Warehouse", "results_frame", "scratch_path", "streams", "write_csv_extract", "CheckFailed", "TableLoad",
}]
