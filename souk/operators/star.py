"""Gold star schema: four dimensions and three facts built from silver.

Facts refer to dimensions by natural key.  Per-order measures aggregate the
order lines and the payments separately before joining them to orders, so
the two never multiply each other; the aggregates and the orders are then
all hash-partitioned on ``order_id`` and joined without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import map_address, padded_name, round_div


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per distinct (customer_id, city, state, zip), with a map address."""
    return (
        customers.select("customer_id", "customer_city", "customer_state", "customer_zip")
        .distinct()
        .withColumn(
            "powerbi_cust_map_address",
            map_address("customer_city", "customer_state", "customer_zip"),
        )
    )


def dim_seller(sellers: DataFrame) -> DataFrame:
    """One row per distinct seller address."""
    return sellers.select("seller_id", "seller_city", "seller_state", "seller_zip").distinct()


PRODUCT_COLUMNS = (
    "product_id", "product_category", "product_name_length", "product_description_length",
    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
    "product_width_cm", "volume_cm3",
)


def dim_product(products: DataFrame) -> DataFrame:
    """One row per distinct product attribute combination (no load time)."""
    return products.select(*PRODUCT_COLUMNS).distinct()


def dim_date(orders: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last repaired purchase date.

    The bounds come from one global min/max aggregate (one row), and the
    days are generated from it, so the calendar is proportional to the date
    span, not to the number of orders.  No orders give no rows.
    """
    bounds = orders.agg(
        F.min(F.to_date("purchase_ts")).alias("lo"),
        F.max(F.to_date("purchase_ts")).alias("hi"),
    )
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
    return days.select(
        "date_key",
        F.year("date_key").alias("year_num"),
        F.month("date_key").alias("month_num"),
        F.dayofmonth("date_key").alias("day_num"),
        padded_name("date_key", "MMMM").alias("month_name"),
        padded_name("date_key", "EEEE").alias("weekday_name"),
        F.quarter("date_key").alias("quarter_num"),
    )


def items_per_order(items: DataFrame) -> DataFrame:
    """Line sums per order: price, freight and exact line total."""
    return items.groupBy("order_id").agg(
        F.sum("item_price").alias("total_item_sales"),
        F.sum("freight_price").alias("total_freight"),
        F.sum("total_item_value").alias("total_cost"),
    )


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Payment sum and highest payment sequence per order."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"),
        F.max("payment_seq").alias("max_seq"),
    )


def fact_sales(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Sales per order: line totals (NULL without lines) and payments (0 without)."""
    return (
        orders.select("order_id", "customer_id", "purchase_ts", "order_status")
        .join(items_per_order(items), "order_id", "left")
        .join(payments_per_order(payments), "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            F.to_date("purchase_ts").alias("purchase_date_key"),
            "total_item_sales",
            "total_freight",
            "total_cost",
            F.coalesce("paid", F.lit(0).cast("decimal(20,2)")).alias("total_amount_paid"),
            F.coalesce("max_seq", F.lit(0)).alias("total_installment_number"),
            "order_status",
        )
    )


def fact_logistics(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Delivery measures per order line, with product volume and freight ratio.

    Lines of unknown orders or products are kept with NULL order or product
    fields.  The line number is not carried, so identical rows are legal.
    """
    o = orders.select(
        "order_id", "customer_id", "order_status", "purchase_ts", "delivered_customer_ts",
        "estimated_ts", "delivered_carrier_ts", "approval_ts", "seller_to_carrier_lead_time",
        "lead_time_days", "delay_days", "is_late_int",
    )
    p = products.select("product_id", "volume_cm3")
    return (
        items.select("order_id", "seller_id", "product_id", "item_price", "freight_price", "total_item_value")
        .join(o, "order_id", "left")
        .join(p, "product_id", "left")
        .select(
            "order_id",
            "customer_id",
            "seller_id",
            "product_id",
            F.to_date("purchase_ts").alias("purchase_date"),
            F.to_date("delivered_customer_ts").alias("delivered_date"),
            F.to_date("estimated_ts").alias("estimated_delivery_date"),
            F.to_date("delivered_carrier_ts").alias("delivered_carrier_date"),
            F.to_date("approval_ts").alias("approval_date"),
            "order_status",
            "seller_to_carrier_lead_time",
            "lead_time_days",
            "delay_days",
            "is_late_int",
            "volume_cm3",
            "item_price",
            "freight_price",
            F.col("total_item_value").alias("total_cost"),
            round_div("freight_price", "item_price", 4, result_type="decimal(15,4)", input_scale=2)
            .alias("freight_ratio"),
        )
    )


def fact_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines keyed by (order_id, item_seq) with the order's customer and date."""
    o = orders.select("order_id", "customer_id", "purchase_ts", "order_status")
    return items.join(o, "order_id", "left").select(
        "order_id",
        "item_seq",
        "customer_id",
        "product_id",
        "seller_id",
        F.to_date("purchase_ts").alias("purchase_date_key"),
        "item_price",
        "freight_price",
        "total_item_value",
        "order_status",
    )


class Star:
    """The seven star tables derived lazily from a :class:`~souk.operators.silver.Silver`."""

    def __init__(self, silver):
        self.silver = silver

    @property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.silver.customers)

    @property
    def dim_seller(self) -> DataFrame:
        return dim_seller(self.silver.sellers)

    @property
    def dim_product(self) -> DataFrame:
        return dim_product(self.silver.products)

    @property
    def dim_date(self) -> DataFrame:
        return dim_date(self.silver.orders)

    @property
    def fact_sales(self) -> DataFrame:
        s = self.silver
        return fact_sales(s.orders, s.order_items, s.order_payments)

    @property
    def fact_logistics(self) -> DataFrame:
        s = self.silver
        return fact_logistics(s.orders, s.order_items, s.products)

    @property
    def fact_order_items(self) -> DataFrame:
        s = self.silver
        return fact_order_items(s.orders, s.order_items)
