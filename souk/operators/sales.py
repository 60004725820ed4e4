"""Sales analytics over the silver tables.

Patterns used throughout, chosen so that each report still works on a very
large cluster:

* order lines and payments are aggregated per order *before* they meet
  orders, so no join multiplies rows and every join key is unique on one side;
* aggregations are plain ``groupBy`` with partial (map-side) aggregation,
  which keeps hot keys (the largest seller, the big state, a sale day) from
  landing whole in one task;
* ranking windows are followed by a rank filter, which Spark turns into a
  per-partition group limit before the shuffle;
* windows without a partition key only run over outputs whose size is bounded
  by the calendar (days or months), never over orders or lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import month_key, percent, round_div
from souk.operators.star import dim_date
from souk.session import ensure_checkpoint_dir


def known_order_lines(items: DataFrame, orders: DataFrame, *order_cols: str) -> DataFrame:
    """Lines whose order exists, with the requested order columns attached."""
    return items.join(orders.select("order_id", *order_cols), "order_id", "inner")


def order_values(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: summed exact line value and summed payments, 0 when none."""
    line_value = items.groupBy("order_id").agg(F.sum("total_item_value").alias("_items"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    return (
        orders.join(line_value, "order_id", "left")
        .join(paid, "order_id", "left")
        .withColumn("items_value", F.coalesce("_items", F.lit(0).cast("decimal(29,6)")))
        .withColumn("amount_paid", F.coalesce("_paid", F.lit(0).cast("decimal(20,2)")))
        .drop("_items", "_paid")
    )


def monthly_sales_by_state(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Orders, line value and amount paid per purchase month and customer state."""
    per_order = order_values(orders.select("order_id", "customer_id", "purchase_ts"), items, payments)
    states = customers.select("customer_id", "customer_state")
    return (
        per_order.join(states, "customer_id", "left")
        .groupBy(month_key("purchase_ts").alias("month"), "customer_state")
        .agg(
            F.count("*").alias("orders"),
            F.sum("items_value").cast("decimal(38,6)").alias("items_value"),
            F.sum("amount_paid").cast("decimal(30,2)").alias("amount_paid"),
        )
    )


def category_monthly_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders, revenue and freight per month and category, ranked per month."""
    lines = known_order_lines(items, orders, "purchase_ts").join(
        products.select("product_id", "product_category"), "product_id", "left"
    )
    per_cat = lines.groupBy(month_key("purchase_ts").alias("month"), "product_category").agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("item_price").alias("item_revenue"),
        F.sum("freight_price").alias("freight"),
    )
    w = Window.partitionBy("month").orderBy(F.col("item_revenue").desc())
    return per_cat.withColumn("revenue_rank", F.rank().over(w))


def top_sellers_by_state(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, top: int = 10
) -> DataFrame:
    """The ``top`` sellers by item revenue in each seller state, ties kept.

    Lines are reduced to one row per seller before sellers are joined, so the
    seller holding a large share of all lines never skews a join.
    """
    lines = items.join(orders.select("order_id"), "order_id", "left_semi")
    per_seller = lines.groupBy("seller_id").agg(
        F.sum("item_price").alias("revenue"),
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )
    ranked = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
    w = Window.partitionBy("seller_state").orderBy(F.col("revenue").desc())
    return (
        ranked.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= top)
        .select("seller_state", "seller_id", "revenue", "lines", "orders", "rank")
    )


def top_products_by_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, top: int = 20
) -> DataFrame:
    """The ``top`` products by item revenue over the whole history, ties kept.

    The global rank is filtered right away, so each partition keeps only its
    own best ``top`` (plus ties) before the single final ranking task.
    """
    lines = items.join(orders.select("order_id"), "order_id", "left_semi")
    per_product = lines.groupBy("product_id").agg(
        F.sum("item_price").alias("revenue"),
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )
    w = Window.orderBy(F.col("revenue").desc())
    best = per_product.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
    return best.join(products.select("product_id", "product_category"), "product_id", "left").select(
        "product_id", "product_category", "revenue", "lines", "orders", "rank"
    )


def payment_type_mix_monthly(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows, orders and value per month and payment type, with the value share."""
    known = known_order_lines(payments, orders, "purchase_ts")
    per_type = known.groupBy(month_key("purchase_ts").alias("month"), "payment_type").agg(
        F.count("*").alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("value"),
    )
    month_total = F.sum("value").over(Window.partitionBy("month"))
    return per_type.withColumn(
        "value_share_pct", percent("value", month_total, input_scale=2)
    )


def installment_plan_by_state(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer state and installment count: orders, value, mean value, share of the state.

    Payments of known orders are first summed per (order, installment count),
    so an order paying two plans counts once in each; the order's customer
    gives the state (NULL when unknown).  The share divides by the state's
    value over all plans, a window over one row per installment count.
    """
    per_order_plan = (
        payments.join(orders.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id", "installments")
        .agg(F.sum("payment_value").alias("_value"))
    )
    states = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id", "left"
    )
    per_plan = per_order_plan.join(states, "order_id", "inner").groupBy("customer_state", "installments").agg(
        F.count("*").alias("orders"),
        F.sum("_value").alias("value"),
    )
    state_total = F.sum("value").over(Window.partitionBy("customer_state"))
    return per_plan.select(
        "customer_state", "installments", "orders", "value",
        round_div("value", "orders", 2, result_type="decimal(20,2)", input_scale=2).alias("avg_order_value"),
        percent("value", state_total, input_scale=2).alias("value_share_pct"),
    )


def seller_monthly_active_counts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month: sellers with a line in that month's orders, and how many were new.

    Lines of known orders reduce to distinct (seller, month) pairs with
    partial aggregation, so the largest seller costs at most one row per
    month in each task.  A seller is new in the month of its first pair;
    lines without a seller are left out.
    """
    pairs = (
        known_order_lines(items.select("order_id", "seller_id"), orders, "purchase_ts")
        .where(F.col("seller_id").isNotNull())
        .select("seller_id", month_key("purchase_ts").alias("month"))
        .distinct()
    )
    first = pairs.groupBy("seller_id").agg(F.min("month").alias("_first_month"))
    return pairs.join(first, "seller_id", "inner").groupBy("month").agg(
        F.count("*").alias("active_sellers"),
        F.count_if(F.col("month") == F.col("_first_month")).alias("new_sellers"),
    )


def freight_ratio_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight against price and mean package volume per product category."""
    lines = items.join(products.select("product_id", "product_category", "volume_cm3"), "product_id", "left")
    per_cat = lines.groupBy("product_category").agg(
        F.count("*").alias("lines"),
        F.sum("item_price").alias("price"),
        F.sum("freight_price").alias("freight"),
        F.avg("volume_cm3").cast("double").alias("avg_volume_cm3"),
    )
    return per_cat.select(
        "product_category",
        "lines",
        "price",
        "freight",
        round_div("freight", "price", 4, result_type="decimal(25,4)", input_scale=2).alias("freight_ratio"),
        "avg_volume_cm3",
    )


def daily_revenue_running_total(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and line value per calendar day with a running total.

    Every day of the calendar dimension appears; the running window is over
    days (bounded by the date span), not orders.
    """
    per_order = items.groupBy("order_id").agg(F.sum("total_item_value").alias("_v"))
    per_day = (
        orders.select("order_id", F.to_date("purchase_ts").alias("day"))
        .join(per_order, "order_id", "left")
        .groupBy("day")
        .agg(F.count("*").alias("_orders"), F.sum("_v").alias("_value"))
    )
    days = dim_date(orders).select(F.col("date_key").alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(per_day, "day", "left")
        .select(
            "day",
            F.coalesce("_orders", F.lit(0)).alias("orders"),
            F.coalesce("_value", F.lit(0)).cast("decimal(38,6)").alias("items_value"),
        )
        .withColumn("running_items_value", F.sum("items_value").over(running).cast("decimal(38,6)"))
    )


def orders_rolling_7_days(orders: DataFrame) -> DataFrame:
    """Daily orders with a trailing seven-day total and mean, every day included."""
    per_day = orders.groupBy(F.to_date("purchase_ts").alias("day")).agg(F.count("*").alias("_orders"))
    days = dim_date(orders).select(F.col("date_key").alias("day"))
    trailing = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    filled = days.join(per_day, "day", "left").select(
        "day", F.coalesce("_orders", F.lit(0)).alias("orders")
    )
    return filled.withColumn("orders_7d", F.sum("orders").over(trailing)).withColumn(
        "mean_7d", F.col("orders_7d") / F.lit(7.0)
    )


def basket_category_pairs(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Category pairs bought in the same order: orders, support and lift.

    Each order's distinct categories become one sorted array (bounded by the
    lines of one order).  Identical baskets are counted once per distinct
    basket before any pair is generated, so a popular basket produces its
    pairs once instead of once per order, and the pairs of a basket are built
    inside the row with array functions (no self join).
    """
    cats = (
        items.join(orders.select("order_id"), "order_id", "left_semi")
        .join(products.select("product_id", "product_category"), "product_id", "inner")
        .where(F.col("product_category").isNotNull())
    )
    baskets = cats.groupBy("order_id").agg(F.array_sort(F.collect_set("product_category")).alias("basket"))
    # Pairs, single categories and the total all come from it, so it is computed once.
    ensure_checkpoint_dir(orders.sparkSession)
    basket_counts = baskets.groupBy("basket").agg(F.count("*").alias("n")).checkpoint()
    big_n = basket_counts.select(F.sum("n")).scalar()
    singles = basket_counts.select(F.explode("basket").alias("category"), "n").groupBy("category").agg(
        F.sum("n").alias("n_cat")
    )
    pairs_expr = F.expr(
        "flatten(transform(sequence(1, size(basket)), i -> "
        "transform(slice(basket, i + 1, size(basket)), b -> named_struct('a', basket[i - 1], 'b', b))))"
    )
    pairs = (
        basket_counts.where(F.size("basket") >= 2)
        .select(F.explode(pairs_expr).alias("p"), "n")
        .groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
        .agg(F.sum("n").alias("orders"))
    )
    a = singles.select(F.col("category").alias("category_a"), F.col("n_cat").alias("n_a"))
    b = singles.select(F.col("category").alias("category_b"), F.col("n_cat").alias("n_b"))
    # The total number of baskets is a scalar subquery: evaluated once and
    # handed to every task as a value.
    return (
        pairs.join(a, "category_a")
        .join(b, "category_b")
        .select(
            "category_a",
            "category_b",
            "orders",
            (F.lit(100.0) * F.col("orders") / big_n).alias("support_pct"),
            (F.col("orders").cast("double") * big_n / (F.col("n_a") * F.col("n_b"))).alias("lift"),
        )
    )


def payment_reconciliation(fact_sales: DataFrame) -> DataFrame:
    """Orders whose payments differ from their line totals (no lines count as 0)."""
    cost = F.coalesce("total_cost", F.lit(0).cast("decimal(29,6)"))
    return (
        fact_sales.where(F.col("total_amount_paid") != cost)
        .select(
            "order_id",
            "order_status",
            cost.alias("total_cost"),
            "total_amount_paid",
            (F.col("total_amount_paid") - cost).alias("difference"),
        )
    )


def sales_cube(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders, persons and money by period, category and state, with all subtotals.

    An order has one month, one state and one person, but lines of several
    categories.  So lines are first added up per order and category, and each
    order yields one entry per category and one for all together.  Every
    subtotal then counts each order once, and distinct persons are counted by
    grouping on the person before the person is dropped: hot states and
    categories are reduced map-side at both steps.
    """
    categories = items.join(products.select("product_id", "product_category"), "product_id", "left")
    sums = [F.sum(c).alias(c) for c in ("lines", "item_revenue", "freight")]
    per_category = categories.groupBy("order_id", "product_category").agg(
        F.count("*").alias("lines"), F.sum("item_price").alias("item_revenue"), F.sum("freight_price").alias("freight")
    )
    entry = F.struct(F.lit(False).alias("all_categories"), "product_category", "lines", "item_revenue", "freight")
    per_order = per_category.groupBy("order_id").agg(F.collect_list(entry).alias("categories"), *sums)
    total = F.struct(
        F.lit(True).alias("all_categories"), F.lit(None).cast("string").alias("product_category"),
        "lines", *[F.col(c).cast("decimal(20,2)").alias(c) for c in ("item_revenue", "freight")],
    )
    periods = [F.lit("all"), F.date_format("purchase_ts", "yyyy"), F.date_format("purchase_ts", "yyyy-MM")]
    states = [
        F.struct(F.lit(True).alias("all_states"), F.lit(None).cast("string").alias("customer_state")),
        F.struct(F.lit(False).alias("all_states"), "customer_state"),
    ]
    keys = ["period", "all_categories", "product_category", "all_states", "customer_state"]
    entries = (
        orders.select("order_id", "customer_id", "purchase_ts")
        .join(per_order, "order_id")
        .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
        .select("*", F.explode(F.concat("categories", F.array(total))).alias("entry"))
        .select("*", F.explode(F.array(*periods)).alias("period"))
        .select("customer_unique_id", "period", "entry.*", F.explode(F.array(*states)).alias("state"))
        .select("*", "state.*")
    )
    per_person = entries.groupBy(*keys, "customer_unique_id").agg(F.count("*").alias("orders"), *sums)
    return (
        per_person.groupBy(*keys)
        .agg(F.sum("orders").alias("orders"), F.count("customer_unique_id").alias("persons"), *sums)
        .select(
            *keys, "lines", "orders", "persons",
            F.col("item_revenue").cast("decimal(20,2)").alias("item_revenue"),
            F.col("freight").cast("decimal(20,2)").alias("freight"),
        )
    )
