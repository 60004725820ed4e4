"""Delivery, logistics and review analytics over the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import haversine_km, month_key, percent


def _delivered() -> F.Column:
    return F.col("delivered_customer_ts").isNotNull()


def seller_delivery_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: orders handled, delivered and late orders, late share, mean lead time.

    Lines collapse to one row per (seller, order) first; the seller-level
    aggregate then runs with partial aggregation, so the seller holding a
    large share of lines is reduced inside each task before the shuffle.
    """
    o = orders.select("order_id", _delivered().alias("_delivered"), "is_late_int", "lead_time_days")
    pairs = (
        items.select("order_id", "seller_id")
        .groupBy("seller_id", "order_id")
        .agg(F.count("*").alias("_lines"))
        .join(o, "order_id", "inner")
    )
    per_seller = pairs.groupBy("seller_id").agg(
        F.count("*").alias("orders"),
        F.sum("_lines").alias("lines"),
        F.count_if("_delivered").alias("delivered_orders"),
        F.count_if(F.col("is_late_int") == 1).alias("late_orders"),
        F.avg(F.when(F.col("_delivered"), F.col("lead_time_days"))).alias("avg_lead_time_days"),
    )
    return per_seller.select(
        "seller_id",
        "orders",
        "lines",
        "delivered_orders",
        "late_orders",
        percent("late_orders", "delivered_orders").alias("late_pct"),
        "avg_lead_time_days",
    )


def seller_cancellation_rates(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: orders it sold into that were canceled or unavailable, and their share.

    The status text is compared after trimming and lower-casing, since the
    extract spells one status several ways ('delivered', 'Delivered ').
    Lines collapse to one row per (seller, order) before the join, and the
    seller aggregate is partial, so the largest seller is reduced in every
    task before its shuffle.
    """
    status = F.lower(F.trim(F.col("order_status")))
    o = orders.select("order_id", status.alias("_status"))
    pairs = items.select("order_id", "seller_id").groupBy("seller_id", "order_id").agg(F.count("*").alias("_lines"))
    per_seller = pairs.join(o, "order_id", "inner").groupBy("seller_id").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("_status") == "canceled").alias("canceled_orders"),
        F.count_if(F.col("_status") == "unavailable").alias("unavailable_orders"),
    )
    lost = F.col("canceled_orders") + F.col("unavailable_orders")
    return per_seller.select(
        "seller_id", "orders", "canceled_orders", "unavailable_orders",
        percent(lost, "orders").alias("lost_pct"),
    )


def orders_with_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the cleaned state of their customer (NULL when missing)."""
    return orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left")


def state_delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered and late orders, mean delay, lower median lead time.

    The lower median is an exact ``percentile_disc``, whose partial buffers
    hold one count per distinct lead time (a few hundred days at most), so
    even the state with half the customers is merged from small buffers.
    """
    lower_median = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY "
        "CASE WHEN delivered_customer_ts IS NOT NULL THEN lead_time_days END)"
    )
    return orders_with_state(orders, customers).groupBy("customer_state").agg(
        F.count("*").alias("orders"),
        F.count_if(_delivered()).alias("delivered"),
        F.count_if(F.col("is_late_int") == 1).alias("late"),
        F.avg(F.when(_delivered(), F.col("delay_days"))).alias("avg_delay_days"),
        lower_median.cast("int").alias("median_lead_time_days"),
    )


def seller_customer_state_flows(
    orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Lines, orders, revenue and freight between seller state and customer state.

    Lines are first reduced to one row per (order, seller) with their sums, so
    the later joins and the distinct-order count work on that smaller set.
    """
    per_pair = items.groupBy("order_id", "seller_id").agg(
        F.count("*").alias("_lines"),
        F.sum("item_price").alias("_revenue"),
        F.sum("freight_price").alias("_freight"),
    )
    o = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    flows = per_pair.join(o, "order_id", "inner").join(
        sellers.select("seller_id", "seller_state"), "seller_id", "inner"
    )
    per_flow = flows.groupBy("seller_state", "customer_state").agg(
        F.sum("_lines").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("_revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("_freight").cast("decimal(20,2)").alias("freight"),
    )
    return per_flow.withColumn("avg_freight", F.col("freight").cast("double") / F.col("lines"))


def delivery_group() -> F.Column:
    return (
        F.when(F.col("delivered_customer_ts").isNull(), F.lit("not delivered"))
        .when(F.col("is_late_int") == 1, F.lit("late"))
        .otherwise(F.lit("on time"))
    )


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review score distribution for on-time, late and undelivered orders."""
    triples = reviews.select("review_id", "order_id", "review_score").distinct()
    o = orders.select("order_id", "delivered_customer_ts", "is_late_int")
    per_score = (
        triples.join(o, "order_id", "inner")
        .groupBy(delivery_group().alias("delivery"), "review_score")
        .agg(F.count("*").alias("reviews"))
    )
    group_total = F.sum("reviews").over(Window.partitionBy("delivery"))
    return per_score.withColumn("share_pct", percent("reviews", group_total))


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Hours from survey sent to answered, per score, each survey counted once."""
    surveys = reviews.select("review_id", "review_score", "survey_sent_ts", "survey_answered_ts").distinct()
    hours = F.timestamp_diff("SECOND", F.col("survey_sent_ts"), F.col("survey_answered_ts")) / F.lit(3600.0)
    return (
        surveys.withColumn("_hours", hours)
        .groupBy("review_score")
        .agg(
            F.count("*").alias("reviews"),
            F.avg("_hours").alias("avg_hours"),
            F.max("_hours").alias("max_hours"),
            F.count_if(F.col("_hours") > 720).alias("answered_after_30_days"),
            F.count_if(F.col("_hours") < 0).alias("answered_before_sent"),
        )
    )


def delay_days_histogram(orders: DataFrame) -> DataFrame:
    """Delivered orders per whole day of delay, with the cumulative share.

    The cumulative window runs over one row per distinct delay value, a range
    of a few hundred days, not over orders.
    """
    per_delay = (
        orders.where(F.col("delay_days").isNotNull())
        .groupBy("delay_days")
        .agg(F.count("*").alias("orders"), F.count_if(F.col("is_late_int") == 1).alias("late_orders"))
    )
    upto = Window.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return per_delay.withColumn(
        "cumulative_pct", percent(F.sum("orders").over(upto), F.sum("orders").over(everything))
    )


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and raw status, with the share of the month."""
    per_status = orders.groupBy(month_key("purchase_ts").alias("month"), "order_status").agg(
        F.count("*").alias("orders")
    )
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return per_status.withColumn("share_pct", percent("orders", month_total))


def late_delivery_trend_monthly(orders: DataFrame) -> DataFrame:
    """Delivered orders, late share, mean delay and lead time per purchase month."""
    per_month = orders.groupBy(month_key("purchase_ts").alias("month")).agg(
        F.count("*").alias("orders"),
        F.count_if(_delivered()).alias("delivered"),
        F.count_if(F.col("is_late_int") == 1).alias("late"),
        F.avg(F.when(_delivered(), F.col("delay_days"))).alias("avg_delay_days"),
        F.avg(F.when(_delivered(), F.col("lead_time_days"))).alias("avg_lead_time_days"),
    )
    return per_month.select(
        "month", "orders", "delivered", "late",
        percent("late", "delivered").alias("late_pct"),
        "avg_delay_days", "avg_lead_time_days",
    )


def timeline_flag_summary(orders_with_raw_purchase: DataFrame) -> DataFrame:
    """Orders per raw status and quality flag, with late, undelivered and repaired counts.

    Takes silver orders that also carry the raw ``order_purchase_timestamp``
    text, so a repaired purchase time is found on the same row.
    """
    raw_p = F.col("order_purchase_timestamp").cast("timestamp_ntz")
    moved = F.col("purchase_ts") != raw_p
    return orders_with_raw_purchase.groupBy("order_status", "logistics_quality_flag").agg(
        F.count("*").alias("order_count"),
        F.count_if(F.col("is_late_int") == 1).alias("late_orders"),
        F.count_if(F.col("delivered_customer_ts").isNull()).alias("undelivered"),
        F.count_if(moved).alias("repaired_times"),
    )


def customer_seller_distance(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    order_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Great-circle km between customer and seller for every (order, seller) pair.

    Coordinates come from the one-row-per-zip silver geolocation table.  The
    zip joins are on keys with a hot value (one zip holds a few percent of
    customers); adaptive execution splits that partition or broadcasts the
    zip table once its measured size allows it.  ``order_columns`` are
    further order columns carried onto each pair through the same join.
    """
    pairs = (
        items.join(orders.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("lines"), F.sum("freight_price").alias("freight"))
    )
    geo = geolocation.select("geolocation_zip", "geolocation_lat", "geolocation_lng")
    cust_geo = (
        orders.select("order_id", "customer_id", *order_columns)
        .join(customers.select("customer_id", "customer_zip"), "customer_id", "left")
        .join(
            geo.withColumnRenamed("geolocation_zip", "customer_zip")
            .withColumnRenamed("geolocation_lat", "c_lat")
            .withColumnRenamed("geolocation_lng", "c_lng"),
            "customer_zip",
            "left",
        )
        .select("order_id", "c_lat", "c_lng", *order_columns)
    )
    seller_geo = (
        sellers.select("seller_id", "seller_zip")
        .join(
            geo.withColumnRenamed("geolocation_zip", "seller_zip")
            .withColumnRenamed("geolocation_lat", "s_lat")
            .withColumnRenamed("geolocation_lng", "s_lng"),
            "seller_zip",
            "left",
        )
        .select("seller_id", "s_lat", "s_lng")
    )
    return (
        pairs.join(cust_geo, "order_id", "left")
        .join(seller_geo, "seller_id", "left")
        .select(
            "order_id",
            "seller_id",
            "lines",
            "freight",
            haversine_km("c_lat", "c_lng", "s_lat", "s_lng").alias("distance_km"),
            *order_columns,
        )
    )


# Lower bounds in km of the distance bands; each band runs up to the next bound.
DISTANCE_BAND_STARTS_KM = (0, 100, 250, 500, 1000, 2000)


def _distance_band(starts: tuple[int, ...]) -> tuple[F.Column, F.Column]:
    """Band label ('100-250', '2000+', 'unknown') and band start for distance_km."""
    d = F.col("distance_km")
    label = F.when(d.isNull(), F.lit("unknown"))
    start = F.when(d.isNull(), F.lit(None).cast("int"))
    for lo, hi in reversed(list(zip(starts, starts[1:] + (None,)))):
        name = f"{lo}+" if hi is None else f"{lo}-{hi}"
        label = label.when(d >= lo, F.lit(name))
        start = start.when(d >= lo, F.lit(lo))
    return label, start


def customer_delivery_distance_effect(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    band_starts_km: tuple[int, ...] = DISTANCE_BAND_STARTS_KM,
) -> DataFrame:
    """Delivery outcome of (order, seller) pairs by customer-seller distance band.

    Each pair of an order and one of its sellers falls in the band of its
    great-circle distance ('unknown' when a location is missing) and counts
    its order's outcome: delivered, late, lead time.  An order shipped by two
    sellers counts once in each seller's band.  The band aggregate has a
    handful of groups and reduces inside every task before its shuffle.
    """
    pairs = customer_seller_distance(
        orders, customers, items, sellers, geolocation,
        order_columns=("delivered_customer_ts", "is_late_int", "lead_time_days"),
    )
    label, start = _distance_band(tuple(band_starts_km))
    per_band = pairs.groupBy(label.alias("distance_band"), start.alias("band_start_km")).agg(
        F.count("*").alias("pairs"),
        F.count_if(_delivered()).alias("delivered_pairs"),
        F.count_if(F.col("is_late_int") == 1).alias("late_pairs"),
        F.avg(F.when(_delivered(), F.col("lead_time_days"))).alias("avg_lead_time_days"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.sum("lines").alias("lines"),
        F.sum("freight").alias("_freight"),
    )
    return per_band.select(
        "distance_band", "band_start_km", "pairs", "delivered_pairs", "late_pairs",
        percent("late_pairs", "delivered_pairs").alias("late_pct"),
        "avg_lead_time_days", "avg_distance_km", "lines",
        (F.col("_freight").cast("double") / F.col("lines")).alias("avg_freight_per_line"),
    )


def seller_shipping_limit_breaches(orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Per seller: lines handed to the carrier after the line's shipping limit.

    The shipping limit is the seller's promised handover time for a line; it
    stays in the raw lines (silver drops it), so it is typed here.  A line
    counts when its order exists; it is handed over when the order has a
    (repaired) carrier time, and late when that time is after the limit.
    """
    lines = raw_items.select(
        "order_id", "seller_id", F.col("shipping_limit_date").cast("timestamp_ntz").alias("_limit")
    ).join(orders.select("order_id", "delivered_carrier_ts"), "order_id", "inner")
    late = F.col("delivered_carrier_ts") > F.col("_limit")
    hours_late = F.timestamp_diff("SECOND", F.col("_limit"), F.col("delivered_carrier_ts")) / F.lit(3600.0)
    per_seller = lines.groupBy("seller_id").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("delivered_carrier_ts").isNotNull()).alias("handed_over_lines"),
        F.count_if(late).alias("late_handover_lines"),
        F.avg(F.when(late, hours_late)).alias("avg_hours_late"),
    )
    return per_seller.select(
        "seller_id", "lines", "handed_over_lines", "late_handover_lines",
        percent("late_handover_lines", "handed_over_lines").alias("late_handover_pct"),
        "avg_hours_late",
    )


def seller_review_scores(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: reviews of orders it sold into, mean score and share of 1-2 scores.

    A review counts once per seller of the reviewed order (distinct review,
    order and score), whatever the number of the seller's lines in it.
    """
    sellers_of_order = items.select("order_id", "seller_id").distinct().join(
        orders.select("order_id"), "order_id", "left_semi"
    )
    triples = reviews.select("review_id", "order_id", "review_score").distinct()
    per_seller = triples.join(sellers_of_order, "order_id", "inner").groupBy("seller_id").agg(
        F.count("*").alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        F.count_if(F.col("review_score") <= 2).alias("low_score_reviews"),
    )
    return per_seller.withColumn("low_score_pct", percent("low_score_reviews", "reviews"))


def category_review_scores(
    orders: DataFrame, items: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Per English product category: reviews of orders holding it, mean score, share of 1-2.

    A review counts once per category present in the reviewed order (distinct
    review, order and score), whatever the number of lines of that category;
    lines whose product or translation is missing fall in the NULL category.
    Orders reduce to their distinct categories before meeting the reviews,
    and the category aggregate, a few dozen groups, is partial.
    """
    categories_of_order = (
        items.join(orders.select("order_id"), "order_id", "left_semi")
        .join(products.select("product_id", "product_category"), "product_id", "left")
        .select("order_id", "product_category")
        .distinct()
    )
    triples = reviews.select("review_id", "order_id", "review_score").distinct()
    per_category = triples.join(categories_of_order, "order_id", "inner").groupBy("product_category").agg(
        F.count("*").alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        F.count_if(F.col("review_score") <= 2).alias("low_score_reviews"),
    )
    return per_category.withColumn("low_score_pct", percent("low_score_reviews", "reviews"))


def parcels_in_transit_daily(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Parcels on the road at the end of each day per customer state, and those past their promised date.

    ``orders`` are silver orders with the raw carrier time.  An order adds one
    parcel on the day of its handover and takes it off on arrival, so the daily
    numbers are running sums over changes per day: their size follows from the
    calendar, not from how long parcels travel.  Days between changes repeat
    the number before.
    """
    sent = orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "customer_id",
        F.to_date("delivered_carrier_ts").alias("start"),
        F.to_date("delivered_customer_ts").alias("arrival"),
        F.to_date("estimated_ts").alias("promised"),
        (F.lower(F.trim("order_status")) == "shipped").alias("shipped"),
    )
    last = sent.agg(F.greatest(F.max("start"), F.max("arrival"))).scalar()
    on_road = sent.where(F.col("arrival").isNotNull() & (F.col("start") < F.col("arrival")) | F.col("arrival").isNull() & F.col("shipped"))
    late_from = F.greatest("start", "promised")
    late = F.col("promised").isNotNull() & (F.col("arrival").isNull() | (late_from < F.col("arrival")))

    def change(day: F.Column, parcels: int, overdue: int) -> F.Column:
        return F.struct(day.alias("day"), F.lit(parcels).alias("parcels"), F.lit(overdue).alias("overdue"))

    changes = F.array(
        change(F.col("start"), 1, 0),
        change(F.col("arrival"), -1, 0),
        change(F.when(late, late_from), 0, 1),
        change(F.when(late, F.col("arrival")), 0, -1),
    )
    per_day = (
        on_road.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .select("customer_state", F.inline(changes))
        .where(F.col("day").isNotNull())
        .groupBy("customer_state", "day")
        .agg(F.sum("parcels").alias("parcels"), F.sum("overdue").alias("overdue"))
    )
    # From here on there is at most one row per state and day.
    by_day = Window.partitionBy("customer_state").orderBy("day")
    levels = per_day.select(
        "customer_state",
        F.col("day").alias("start"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
        F.sum("parcels").over(by_day).alias("parcels"),
        F.sum("overdue").over(by_day).alias("overdue"),
    ).where("parcels > 0")
    until = F.least(F.coalesce("until", "last"), "last")
    return (
        levels.withColumn("last", last)
        .where("start <= last")
        .select(F.explode(F.sequence("start", until)).alias("day"), "customer_state", "parcels", "overdue")
    )


def review_word_scores(reviews: DataFrame) -> DataFrame:
    """Which words good and bad reviews use.

    A word is a run of Unicode letters and marks in lower case.  An answer that
    was filed against several orders counts once, as does a word repeated in it.
    """
    answers = reviews.select("review_id", "review_score", "review_title", "review_message").distinct()

    def words(text: str) -> F.Column:
        found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
        return F.coalesce(found, F.array().cast("array<string>"))

    used = F.array_distinct(F.concat(words("review_title"), words("review_message")))
    return answers.select("review_score", F.explode(used).alias("word")).groupBy("word").agg(
        F.count("*").alias("reviews"),
        F.avg("review_score").alias("mean_score"),
        F.count_if(F.col("review_score") == 1).alias("one_star"),
        F.count_if(F.col("review_score") == 5).alias("five_star"),
    )
