"""Person-level analytics.

A customer id is issued per order; ``customer_unique_id`` identifies the
person behind many orders.  Every report here joins orders to customers on
``customer_id`` (orders without a customer row are left out) and works per
person.  Each person has a handful of orders, so per-person groups are small
and the aggregations use partial aggregation throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import month_key, percent
from souk.operators.ranking import strictly_lower_counts
from souk.session import ensure_checkpoint_dir


def person_orders(orders: DataFrame, customers: DataFrame, *order_cols: str) -> DataFrame:
    """Orders with their person and cleaned state; orders without a customer are dropped."""
    return orders.select("order_id", "customer_id", "purchase_ts", *order_cols).join(
        customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "inner"
    )


def person_order_history(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Per person: orders, first and last purchase, value bought and paid, states."""
    line_value = items.groupBy("order_id").agg(F.sum("total_item_value").alias("_items"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    po = person_orders(orders, customers).join(line_value, "order_id", "left").join(paid, "order_id", "left")
    return po.groupBy("customer_unique_id").agg(
        F.count("*").alias("orders"),
        F.min("purchase_ts").alias("first_purchase_ts"),
        F.max("purchase_ts").alias("last_purchase_ts"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("decimal(38,6)").alias("items_value"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(30,2)").alias("amount_paid"),
        F.count_distinct("customer_state").alias("states"),
    )


def first_order_per_person(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Each person's earliest order (ties by smallest order id) and what it cost.

    The first order is a ``min`` over (purchase time, order id, status), a
    partial aggregation, rather than a sorted window per person.
    """
    po = person_orders(orders, customers, "order_status")
    firsts = po.groupBy("customer_unique_id").agg(
        F.min(F.struct("purchase_ts", "order_id", "order_status")).alias("_first"),
        F.count("*").alias("orders_total"),
    )
    line_value = items.groupBy("order_id").agg(F.sum("total_item_value").alias("items_value"))
    return (
        firsts.select(
            "customer_unique_id",
            F.col("_first.order_id").alias("order_id"),
            F.col("_first.purchase_ts").alias("purchase_ts"),
            F.col("_first.order_status").alias("order_status"),
            "orders_total",
        )
        .join(line_value, "order_id", "left")
        .select("customer_unique_id", "order_id", "purchase_ts", "order_status", "items_value", "orders_total")
    )


def _person_months(orders: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (person, month) pairs and each person's first month."""
    po = person_orders(orders, customers).select(
        "customer_unique_id", F.trunc(F.to_date("purchase_ts"), "month").alias("month_start")
    )
    active = po.distinct()
    first = active.groupBy("customer_unique_id").agg(F.min("month_start").alias("cohort_start"))
    return active, first


def new_vs_returning_monthly(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month: orders, active persons, first-time buyers and returning buyers."""
    po = person_orders(orders, customers)
    per_month_orders = po.groupBy(month_key("purchase_ts").alias("month")).agg(F.count("*").alias("orders"))
    active, first = _person_months(orders, customers)
    per_month = (
        active.join(first, "customer_unique_id")
        .groupBy(F.date_format("month_start", "yyyy-MM").alias("month"))
        .agg(
            F.count("*").alias("active_persons"),
            F.count_if(F.col("month_start") == F.col("cohort_start")).alias("new_persons"),
        )
    )
    return (
        per_month_orders.join(per_month, "month")
        .withColumn("returning_persons", F.col("active_persons") - F.col("new_persons"))
        .withColumn("repeat_share_pct", percent("returning_persons", "active_persons"))
        .select("month", "orders", "active_persons", "new_persons", "returning_persons", "repeat_share_pct")
    )


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Of the persons who first bought in a month, how many bought k months later."""
    active, first = _person_months(orders, customers)
    cohort_size = first.groupBy("cohort_start").agg(F.count("*").alias("cohort_size"))
    months_after = (
        (F.year("month_start") - F.year("cohort_start")) * 12 + F.month("month_start") - F.month("cohort_start")
    )
    retained = (
        active.join(first, "customer_unique_id")
        .groupBy("cohort_start", months_after.alias("months_after"))
        .agg(F.count("*").alias("active"))
    )
    return (
        retained.join(cohort_size, "cohort_start")
        .select(
            F.date_format("cohort_start", "yyyy-MM").alias("cohort"),
            F.col("months_after").cast("int").alias("months_after"),
            "cohort_size",
            "active",
            percent("active", "cohort_size").alias("retention_pct"),
        )
    )


def rfm_segments(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and money scores from 1 to 5 per person.

    A person's score for a measure is ``1 + floor(5 * s / n)`` where ``s``
    counts persons with a strictly worse value, so ties share a score.  The
    counts come from :func:`strictly_lower_counts`, a distributed prefix sum,
    instead of one global sorted window.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    as_of = orders.select(F.max(F.to_date("purchase_ts"))).scalar()
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    per_person = (
        person_orders(orders, customers)
        .join(paid, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max(F.to_date("purchase_ts")).alias("_last"),
            F.count("*").alias("frequency"),
            F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(30,2)").alias("monetary"),
        )
        .withColumn("recency_days", F.date_diff(as_of, F.col("_last")).cast("int"))
        # Larger recency is worse; negate it so "worse" always means "smaller".
        .withColumn("_neg_recency", -F.col("recency_days"))
        .drop("_last")
        # Counted, ranked and scored below, so it is computed once.
        .checkpoint()
    )
    n = per_person.select(F.count("*")).scalar()
    measures = {"_neg_recency": "r_score", "frequency": "f_score", "monetary": "m_score"}
    lower = strictly_lower_counts(per_person, list(measures))
    # Most persons share a few recency and frequency values, so joining those
    # counts back by value would send most persons to one task.  Both count
    # tables are provably small and are broadcast: recency has one value per
    # calendar day of history, and m distinct order counts need at least
    # m(m+1)/2 orders, so frequency has under sqrt(2 * orders) values.
    # Money totals have no such bound; that join is left to adaptive
    # execution, which splits skewed partitions.
    bounded = {"_neg_recency", "frequency"}
    scored = per_person
    for measure, score in measures.items():
        counts = lower.where(F.col("measure") == measure).select(
            F.col("value").alias(f"_{score}_value"), F.col("lower").alias(f"_{score}_lower")
        )
        if measure in bounded:
            counts = F.broadcast(counts)
        scored = scored.join(counts, F.col(measure).cast("decimal(38,2)") == F.col(f"_{score}_value"), "left")
        scored = scored.withColumn(score, (F.lit(1) + F.floor(F.lit(5) * F.col(f"_{score}_lower") / n)).cast("int"))
    scored = scored.select(
        "customer_unique_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )
    return scored.withColumn(
        "rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Where each person lived from when to when: one row per run of orders to the same zip.

    A person's orders are taken in purchase order, and a period starts wherever
    the zip differs from the order before, so a return to an old address is a
    new period.  City and state are those of the period's first order.
    """
    zip_code = F.when(F.char_length("customer_zip") < 5, F.lpad("customer_zip", 5, "0")).otherwise(F.col("customer_zip"))
    in_order = Window.partitionBy("customer_unique_id").orderBy("purchase_ts", "order_id")
    placed = orders.select("order_id", "customer_id", "purchase_ts").join(
        customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state", zip_code.alias("zip")),
        "customer_id",
    )
    moved = F.when(F.row_number().over(in_order) == 1, 1).otherwise(
        (~F.col("zip").eqNullSafe(F.lag("zip").over(in_order))).cast("int")
    )
    numbered = placed.withColumn("moved", moved).withColumn("period_no", F.sum("moved").over(in_order).cast("int"))
    first = F.min(F.struct("purchase_ts", "order_id", "zip", "customer_city", "customer_state")).alias("first")
    periods = numbered.groupBy("customer_unique_id", "period_no").agg(first, F.count("*").alias("orders"))
    following = F.lead("first.purchase_ts").over(Window.partitionBy("customer_unique_id").orderBy("period_no"))
    last = F.max("period_no").over(Window.partitionBy("customer_unique_id"))
    return periods.select(
        "customer_unique_id",
        "period_no",
        F.col("first.zip").alias("zip"),
        F.col("first.customer_city").alias("city"),
        F.col("first.customer_state").alias("state"),
        "orders",
        F.col("first.purchase_ts").alias("valid_from"),
        following.alias("valid_to"),
        (F.col("period_no") == last).alias("is_current"),
    )


# Products of one person that are paired in one task, at most about.
PAIRED = 1_000


def product_recommendations(orders: DataFrame, customers: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """For every product, the ``best`` others that most of the same persons bought.

    Each pair of a person's products is formed once.  A person with very many
    products is dealt over several groups: each holds all of their products on
    one side and a share of them on the other.  Persons in common are counted
    map-side, and the ranking keeps only the best of each task before it shuffles.
    """
    buyers = orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id").select(
        "order_id", F.col("customer_unique_id").alias("person")
    )
    bought = items.select("order_id", "product_id").join(buyers, "order_id").select("person", "product_id").distinct()
    groups = bought.groupBy("person").agg(F.ceil(F.count("*") / PAIRED).cast("int").alias("groups"), F.count("*").alias("n"))
    several = bought.join(groups.where("n > 1"), "person")
    left = several.select("person", "product_id", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"))
    right = several.select(
        "person", F.col("product_id").alias("other"), F.pmod(F.xxhash64("product_id"), "groups").cast("int").alias("group")
    )
    pairs = left.join(right, ["person", "group"]).where("product_id < other")
    common = pairs.groupBy("product_id", "other").agg(F.count("*").alias("common_persons"))
    both = common.unionByName(
        common.select(F.col("other").alias("product_id"), F.col("product_id").alias("other"), "common_persons")
    )
    sizes = bought.groupBy("product_id").agg(F.count("*").alias("persons"))
    others = sizes.select(F.col("product_id").alias("other"), F.col("persons").alias("other_persons"))
    compared = both.join(sizes, "product_id").join(others, "other").withColumn(
        "similarity", F.col("common_persons") / (F.col("persons") + F.col("other_persons") - F.col("common_persons"))
    )
    order = Window.partitionBy("product_id").orderBy(F.desc("common_persons"), F.desc("similarity"), "other")
    return (
        compared.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .select("product_id", "rank", F.col("other").alias("other_product_id"), "common_persons", "similarity")
    )
