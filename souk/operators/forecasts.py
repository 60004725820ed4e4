"""Estimates learned from the past: demand per product category and the risk of late delivery."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import ensure_checkpoint_dir

HORIZON = 28  # days forecast at a time, and days that the level of demand is taken from
MEMORY = 168  # days that the categories' shares and the weekdays are taken from


def daily_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines per category and purchase day: at most one row per category and calendar day."""
    return (
        items.select("order_id", "product_id")
        .join(orders.select("order_id", F.to_date("purchase_ts").alias("day")), "order_id")
        .join(products.select("product_id", "product_category"), "product_id", "left")
        .groupBy("product_category", "day")
        .agg(F.count("*").alias("lines"))
    )


def _forecast(counts: DataFrame, known_until: dt.date) -> DataFrame:
    """Expected lines for the ``HORIZON`` days after ``known_until``, from that day and those before it.

    The level is the mean of the last days, with days of exceptional sales cut
    to three times the median.  Weekdays and categories share it as they did
    over a longer time, which steadies small categories.
    """
    until = F.lit(known_until)
    past = counts.where((F.col("day") <= until) & (F.col("day") > F.date_sub(until, MEMORY)))
    spark = counts.sparkSession
    calendar = spark.range(0, MEMORY, 1, 1).select(F.date_sub(until, F.col("id").cast("int")).alias("day"))
    totals = calendar.join(past.groupBy("day").agg(F.sum("lines").alias("lines")), "day", "left").fillna(0)
    recent = totals.where(F.col("day") > F.date_sub(until, HORIZON))
    usual = recent.agg((3 * F.median("lines") + 3).alias("most")).scalar()
    cut = F.least("lines", usual)
    level = recent.agg(F.avg(cut)).scalar()
    # One line more for each weekday keeps a day without sales so far possible.
    weekdays = totals.groupBy(F.weekday("day").alias("weekday")).agg((F.sum(cut) + 1).alias("weight"))
    mean_weight = weekdays.agg(F.avg("weight")).scalar()
    shares = past.groupBy("product_category").agg(F.sum("lines").alias("held"))
    all_held = past.agg(F.sum("lines")).scalar()
    ahead = spark.range(1, HORIZON + 1, 1, 1).select(F.date_add(until, F.col("id").cast("int")).alias("day"))
    days = ahead.join(weekdays, F.weekday("day") == F.col("weekday")).select(
        (level * F.col("weight") / mean_weight).alias("expected"), F.array(F.col("day")).alias("days")
    )
    # All days in one row, so that each category meets them without a join.
    together = days.agg(F.collect_list(F.struct(F.element_at("days", 1).alias("day"), "expected"))).scalar()
    return shares.select("product_category", (F.col("held") / all_held).alias("share"), F.inline(together)).select(
        "product_category", "day", (F.col("share") * F.col("expected")).alias("forecast_lines")
    )


def category_demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Daily order lines per category for the next four weeks, and the same forecast of the last four.

    The backtest only uses the days before the four weeks it forecasts.  A
    category with nothing sold lately is expected to sell nothing.
    """
    last = orders.agg(F.to_date(F.max("purchase_ts"))).first()[0] or dt.date(1970, 1, 1)
    ensure_checkpoint_dir(orders.sparkSession)
    counts = daily_lines(orders, items, products).checkpoint()
    before = last - dt.timedelta(days=HORIZON)
    forecast = _forecast(counts, before).unionByName(_forecast(counts, last))
    span = F.sequence(F.lit(before + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=HORIZON)))
    every = counts.select("product_category").distinct().select("product_category", F.explode(span).alias("day"))
    f, a = forecast.alias("f"), counts.alias("a")
    same = [
        reduce(lambda x, y: x & y, [every[c].eqNullSafe(F.col(f"{side}.{c}")) for c in ("product_category", "day")])
        for side in ("f", "a")
    ]
    past = every["day"] <= F.lit(last)
    return every.join(f, same[0], "left").join(a, same[1], "left").select(
        every["product_category"],
        every["day"],
        F.when(past, "backtest").otherwise("forecast").alias("phase"),
        F.coalesce("f.forecast_lines", F.lit(0.0)).alias("forecast_lines"),
        F.when(past, F.coalesce("a.lines", F.lit(0))).cast("long").alias("actual_lines"),
    )


# ---------------------------------------------------------------- late deliveries

FEATURES = ("promised_days", "lines", "price", "freight", "weight", "state_rate", "seller_rate")
PRIOR = 20  # orders at the overall rate that every state and seller starts with


def _known_at_purchase(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """What is known of every order when it is placed; its main seller is that of its dearest line."""
    main = F.max_by("seller_id", F.struct("item_price", "seller_id")).alias("seller_id")
    per_order = (
        items.join(products.select("product_id", "product_weight_g"), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"), F.sum("item_price").alias("price"), F.sum("freight_price").alias("freight"),
            F.sum("product_weight_g").alias("weight"), main,
        )
    )
    promised = F.timestamp_diff("HOUR", F.col("purchase_ts"), F.col("estimated_ts")) / 24
    return (
        orders.select("order_id", "customer_id", "purchase_ts", "delivered_customer_ts", "is_late_int", promised.alias("promised_days"))
        .join(per_order, "order_id", "left")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .withColumn("route", F.concat_ws(">", F.coalesce("seller_state", F.lit("?")), F.coalesce("customer_state", F.lit("?"))))
    )


def late_delivery_risk(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame,
    cutoff: dt.datetime | None = None,
) -> DataFrame:
    """Probability that each order placed since ``cutoff`` arrives after its promised date.

    A logistic regression learns from the orders delivered before the cutoff,
    by default the first of the month two months before the latest purchase.
    How often a seller, or a route between two states, was late counts with the
    order itself left out.  With no late or no punctual order to learn from,
    every order gets the share of late ones.
    """
    if cutoff is None:
        latest = orders.agg(F.add_months(F.trunc(F.max("purchase_ts"), "month"), -2)).first()[0]
        cutoff = dt.datetime.combine(latest or dt.date(1970, 1, 1), dt.time())
    ensure_checkpoint_dir(orders.sparkSession)
    known = _known_at_purchase(orders, customers, items, products, sellers).checkpoint()
    learned = known.where(F.col("delivered_customer_ts") < F.lit(cutoff))
    asked = known.where(F.col("purchase_ts") >= F.lit(cutoff))
    share, kinds = learned.agg(F.avg("is_late_int"), F.count_distinct("is_late_int")).first()
    result = ["order_id", "purchase_ts", F.when(F.col("delivered_customer_ts").isNotNull(), F.col("is_late_int")).alias("is_late")]
    if kinds < 2:
        return asked.select(*result, F.lit(float(share or 0.0)).alias("late_probability"))

    def with_rates(rows: DataFrame, own: F.Column) -> DataFrame:
        """Late rates of the order's route and seller, without the order itself where it was learned from."""
        for key, name in (("route", "state_rate"), ("seller_id", "seller_rate")):
            seen = learned.groupBy(key).agg(F.sum("is_late_int").alias("late"), F.count("*").alias("n"))
            late, n = F.coalesce("late", F.lit(0)), F.coalesce("n", F.lit(0))
            left_out = F.when(F.col("late").isNotNull(), own)
            rate = (late - F.coalesce(left_out * F.col("is_late_int"), F.lit(0)) + PRIOR * share) / (
                n - F.coalesce(left_out, F.lit(0)) + PRIOR
            )
            rows = rows.join(seen, key, "left").withColumn(name, rate).drop("late", "n")
        return rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES})

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="is_late_int", regParam=0.01, maxIter=50).fit(
        assembler.transform(with_rates(learned, F.lit(1)))
    )
    # The fitted formula as an expression, so that estimating needs no more than a projection.
    weighed = [F.lit(float(weight)) * F.col(name) for name, weight in zip(FEATURES, model.coefficients)]
    odds = F.exp(-reduce(lambda x, y: x + y, weighed, F.lit(float(model.intercept))))
    return with_rates(asked, F.lit(0)).select(*result, (1 / (1 + odds)).alias("late_probability"))
