"""KPI marts recomputed from silver: installments, logistics and sales per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import map_address, percent, round_div, whole_days


def payment_installment_agg(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per installment count: distinct orders, mean and total value, share of orders.

    Only payments of known orders count (a semi join, so a repeated order id
    never multiplies payments).  The share divides each group's order count
    by the sum of all groups' counts, so an order paying with two plans
    counts in both and shares can add up to more than 100.  The window that
    adds up the counts holds one row per installment count.
    """
    known = payments.join(orders.select("order_id"), "order_id", "left_semi")
    per_plan = known.groupBy("installments").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("payment_value").alias("total_order_value"),
        F.count("payment_value").alias("_rows"),
    )
    all_counts = F.sum("order_count").over(Window.partitionBy())
    return (
        per_plan.select(
            "installments",
            "order_count",
            round_div("total_order_value", "_rows", 2, result_type="decimal(20,2)", input_scale=2)
            .alias("avg_order_value"),
            "total_order_value",
            percent("order_count", all_counts, result_type="decimal(10,2)").alias("pct_of_total_volume"),
        )
        .orderBy(F.col("pct_of_total_volume").desc_nulls_first())
    )


def _lines_with_products(items: DataFrame, products: DataFrame, product_cols: list[str]) -> DataFrame:
    return items.join(products.select("product_id", *product_cols), "product_id", "left")


def logistics_kpi(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Per order: customer address, repaired times, delivery measures and line sums."""
    per_order = (
        _lines_with_products(items, products, ["volume_cm3"])
        .groupBy("order_id")
        .agg(
            F.sum("volume_cm3").alias("volume_cm3"),
            F.sum("item_price").alias("total_item_price"),
            F.sum("freight_price").alias("total_freight"),
            F.sum("total_item_value").alias("total_cost"),
        )
    )
    c = customers.select("customer_id", "customer_city", "customer_state", "customer_zip")
    return (
        orders.join(per_order, "order_id", "left")
        .join(c, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_status",
            "customer_city",
            "customer_state",
            "customer_zip",
            map_address("customer_city", "customer_state", "customer_zip").alias("powerbi_cust_map_address"),
            F.col("purchase_ts").alias("purchase_date"),
            F.col("delivered_carrier_ts").alias("seller_to_carrier_date"),
            F.col("approval_ts").alias("purchase_approval_date"),
            F.col("estimated_ts").alias("estimated_delivery_date"),
            F.col("delivered_customer_ts").alias("delivered_date"),
            whole_days("purchase_ts", "delivered_carrier_ts").alias("purchase_to_carrier_days"),
            "seller_to_carrier_lead_time",
            "lead_time_days",
            "delay_days",
            "is_late_int",
            "volume_cm3",
            "total_item_price",
            "total_freight",
            "total_cost",
            round_div("total_freight", "total_item_price", 4, result_type="decimal(25,4)", input_scale=2)
            .alias("freight_ratio"),
        )
    )


def category_list(category: str) -> F.Column:
    """Distinct non-NULL categories sorted by code point, joined by ', '; NULL if none."""
    return F.expr(f"listagg(DISTINCT `{category}`, ', ') WITHIN GROUP (ORDER BY `{category}`)")


def sales_kpi(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Per order, newest first: categories bought, address, line value and amount paid."""
    per_order = (
        _lines_with_products(items, products, ["product_category"])
        .groupBy("order_id")
        .agg(
            category_list("product_category").alias("_categories"),
            F.max("item_seq").alias("_max_seq"),
            F.sum("total_item_value").alias("_value"),
        )
    )
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    c = customers.select("customer_id", "customer_city", "customer_state")
    return (
        orders.select("order_id", "customer_id", "purchase_ts")
        .join(per_order, "order_id", "left")
        .join(paid, "order_id", "left")
        .join(c, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            F.coalesce("_categories", F.lit("N/A")).alias("product_category"),
            "customer_city",
            "customer_state",
            "purchase_ts",
            F.coalesce("_max_seq", F.lit(0)).alias("total_items"),
            F.coalesce("_value", F.lit(0).cast("decimal(29,6)")).alias("total_item_value"),
            F.coalesce("_paid", F.lit(0).cast("decimal(20,2)")).alias("total_amount_paid"),
        )
        .orderBy(F.col("purchase_ts").desc_nulls_first())
    )


class Marts:
    """The three KPI marts derived lazily from a :class:`~souk.operators.silver.Silver`."""

    def __init__(self, silver):
        self.silver = silver

    @property
    def mv_payment_installment_agg(self) -> DataFrame:
        return payment_installment_agg(self.silver.order_payments, self.silver.orders)

    @property
    def mv_logistics_kpi(self) -> DataFrame:
        s = self.silver
        return logistics_kpi(s.orders, s.customers, s.order_items, s.products)

    @property
    def mv_sales_kpi(self) -> DataFrame:
        s = self.silver
        return sales_kpi(s.orders, s.customers, s.order_items, s.products, s.order_payments)
