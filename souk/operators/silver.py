"""Silver layer: typed, cleaned and repaired copies of the raw extracts.

Each function takes the raw (or bronze) text frame and returns the silver
frame.  All of them are narrow row-by-row projections, so each runs as one
scan stage with no shuffle; only ``geolocation`` reduces rows, and it does so
with a partial (map-side) aggregation so that a zip holding a large share of
all rows never lands whole in one task.

Casts are strict: with ANSI mode on, text that does not parse fails the job
instead of becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import (
    clean_city,
    clean_state,
    clean_zip,
    run_instant,
    strict_decimal,
    strict_int,
    strict_timestamp,
    whole_days,
)
from souk.session import DEFAULT_RUN_TS

IMPUTED = "Imputed Carrier Date"
SWAPPED = "Swapped Dates"
VALID = "Valid"


def orders(raw: DataFrame, run_ts: str = DEFAULT_RUN_TS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type orders, repair the purchase/carrier timeline and derive day counts.

    The handover time is the carrier time, or the approval time when the
    carrier time is missing.  When the purchase is later than the handover
    (both known) the two are swapped.  The quality flag records repairs:
    'Imputed Carrier Date' for a delivered order without a carrier time,
    'Swapped Dates' when purchase is after the carrier time, else 'Valid'.
    Day counts use the raw times; the late flag compares calendar dates.
    Raw columns named in ``keep`` are passed through after the silver ones.
    """
    typed = raw.select(
        *keep,
        "order_id",
        "customer_id",
        "order_status",
        strict_timestamp("order_purchase_timestamp").alias("_p"),
        strict_timestamp("order_approved_at").alias("_a"),
        strict_timestamp("order_delivered_carrier_date").alias("_c"),
        strict_timestamp("order_delivered_customer_date").alias("_d"),
        strict_timestamp("order_estimated_delivery_date").alias("_e"),
    ).withColumn("_h", F.coalesce("_c", "_a"))
    p, c, d, e, h = (F.col(x) for x in ("_p", "_c", "_d", "_e", "_h"))
    swapped = p > h  # NULL (not swapped) when either side is NULL
    return typed.select(
        "order_id",
        "customer_id",
        "order_status",
        F.when(swapped, h).otherwise(p).alias("purchase_ts"),
        F.when(swapped, p).otherwise(h).alias("delivered_carrier_ts"),
        F.when(c.isNull() & (F.col("order_status") == "delivered"), F.lit(IMPUTED))
        .when(p > c, F.lit(SWAPPED))
        .otherwise(F.lit(VALID))
        .alias("logistics_quality_flag"),
        F.col("_a").alias("approval_ts"),
        d.alias("delivered_customer_ts"),
        e.alias("estimated_ts"),
        whole_days(p, c).alias("seller_to_carrier_lead_time"),
        whole_days(e, d).alias("delay_days"),
        whole_days(p, d).alias("lead_time_days"),
        F.when(F.to_date(d) > F.to_date(e), 1).otherwise(0).alias("is_late_int"),
        run_instant(run_ts).alias("silver_ingestion_ts"),
        *keep,
    )


def order_items(raw: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Type order lines: money to cents, plus the exact unrounded line total."""
    return raw.select(
        "order_id",
        strict_int("order_item_id").alias("item_seq"),
        "product_id",
        "seller_id",
        strict_decimal("price", 10, 2).alias("item_price"),
        strict_decimal("freight_value", 10, 2).alias("freight_price"),
        (strict_decimal("price", 18, 6) + strict_decimal("freight_value", 18, 6)).alias("total_item_value"),
        run_instant(run_ts).alias("silver_ingestion_ts"),
    )


def order_payments(raw: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Type and rename payment rows."""
    return raw.select(
        "order_id",
        strict_int("payment_sequential").alias("payment_seq"),
        "payment_type",
        strict_int("payment_installments").alias("installments"),
        strict_decimal("payment_value", 10, 2).alias("payment_value"),
        run_instant(run_ts).alias("silver_ingestion_ts"),
    )


def customers(raw: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Clean customer addresses: trimmed zip, upper-case city, 2-letter state."""
    return raw.select(
        "customer_id",
        "customer_unique_id",
        clean_zip("customer_zip_code_prefix").alias("customer_zip"),
        clean_city("customer_city").alias("customer_city"),
        clean_state("customer_state").alias("customer_state"),
        run_instant(run_ts).alias("silver_ingestion_ts"),
    )


def order_reviews(raw: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Type scores and survey times and trim the texts; every row is kept."""
    return raw.select(
        "review_id",
        "order_id",
        strict_int("review_score").alias("review_score"),
        F.trim("review_comment_title").alias("review_title"),
        F.trim("review_comment_message").alias("review_message"),
        strict_timestamp("review_creation_date").alias("survey_sent_ts"),
        strict_timestamp("review_answer_timestamp").alias("survey_answered_ts"),
        run_instant(run_ts).alias("silver_ingestion_ts"),
    )


def product_category(raw: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Trim and upper-case both names of the category translation table."""
    return raw.select(
        F.upper(F.trim("product_category_name")).alias("product_category_name_pg"),
        F.upper(F.trim("product_category_name_english")).alias("product_category_name_en"),
        run_instant(run_ts).alias("silver_ingestion_ts"),
    )


def products(raw: DataFrame, raw_categories: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Type products, translate the category and add the package volume.

    The translation matches the raw category text exactly (case and spaces
    matter).  The translation table is a small fixed lookup; the planner
    broadcasts it once its size is known, so products are never shuffled for
    it.  A name translated twice fans out and fails the product key check.
    """
    names = raw_categories.select(
        F.col("product_category_name").alias("_pg"),
        F.col("product_category_name_english").alias("_en"),
    )
    joined = raw.join(names, raw["product_category_name"] == names["_pg"], "left")
    length = strict_decimal("product_length_cm", 10, 2)
    height = strict_decimal("product_height_cm", 10, 2)
    width = strict_decimal("product_width_cm", 10, 2)
    return joined.select(
        "product_id",
        F.upper(F.trim("_en")).alias("product_category"),
        strict_int("product_name_lenght").alias("product_name_length"),
        strict_int("product_description_lenght").alias("product_description_length"),
        strict_int("product_photos_qty").alias("product_photos_qty"),
        strict_decimal("product_weight_g", 10, 2).alias("product_weight_g"),
        length.alias("product_length_cm"),
        height.alias("product_height_cm"),
        width.alias("product_width_cm"),
        (length * height * width).alias("volume_cm3"),
        run_instant(run_ts).alias("silver_ingestion_ts"),
    )


def sellers(raw: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Clean seller addresses like customer addresses."""
    return raw.select(
        "seller_id",
        clean_zip("seller_zip_code_prefix").alias("seller_zip"),
        clean_city("seller_city").alias("seller_city"),
        clean_state("seller_state").alias("seller_state"),
        run_instant(run_ts).alias("silver_ingestion_ts"),
    )


def clean_geolocation_rows(raw: DataFrame) -> DataFrame:
    """Every coordinate row with its zip, city and state cleaned, coordinates typed."""
    return raw.select(
        clean_zip("geolocation_zip_code_prefix").alias("geolocation_zip"),
        strict_decimal("geolocation_lat", 23, 20).alias("geolocation_lat"),
        strict_decimal("geolocation_lng", 23, 20).alias("geolocation_lng"),
        clean_city("geolocation_city").alias("geolocation_city"),
        clean_state("geolocation_state").alias("geolocation_state"),
    )


def geolocation(raw: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """One row per cleaned zip: the row with the lowest latitude, NULLs last.

    The choice is a ``min`` over a struct whose first field sorts NULL
    latitudes last, so it is a partial aggregation: each task reduces its own
    rows per zip before the shuffle and a hot zip costs one row per task.
    Ties on latitude are broken by longitude, city and state, and all output
    fields come from the one chosen row.  NULL zips form one group.
    """
    rows = clean_geolocation_rows(raw)
    best = F.min(
        F.struct(
            F.col("geolocation_lat").isNull().alias("lat_missing"),
            "geolocation_lat",
            "geolocation_lng",
            "geolocation_city",
            "geolocation_state",
        )
    ).alias("best")
    return rows.groupBy("geolocation_zip").agg(best).select(
        "geolocation_zip",
        "best.geolocation_lat",
        "best.geolocation_lng",
        "best.geolocation_city",
        "best.geolocation_state",
        run_instant(run_ts).alias("silver_ingestion_ts"),
    )


class Silver:
    """All silver tables derived lazily from one set of raw (or bronze) frames."""

    def __init__(self, raw, run_ts: str = DEFAULT_RUN_TS):
        self.raw = raw
        self.run_ts = run_ts
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: orders(self.raw.orders, self.run_ts))

    @property
    def order_items(self) -> DataFrame:
        return self._get("order_items", lambda: order_items(self.raw.order_items, self.run_ts))

    @property
    def order_payments(self) -> DataFrame:
        return self._get("order_payments", lambda: order_payments(self.raw.order_payments, self.run_ts))

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: customers(self.raw.customers, self.run_ts))

    @property
    def order_reviews(self) -> DataFrame:
        return self._get("order_reviews", lambda: order_reviews(self.raw.order_reviews, self.run_ts))

    @property
    def product_category(self) -> DataFrame:
        return self._get("product_category", lambda: product_category(self.raw.category_names, self.run_ts))

    @property
    def products(self) -> DataFrame:
        return self._get(
            "products", lambda: products(self.raw.products, self.raw.category_names, self.run_ts)
        )

    @property
    def sellers(self) -> DataFrame:
        return self._get("sellers", lambda: sellers(self.raw.sellers, self.run_ts))

    @property
    def geolocation(self) -> DataFrame:
        return self._get("geolocation", lambda: geolocation(self.raw.geolocation, self.run_ts))
