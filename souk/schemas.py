"""Declared layouts of the nine raw extracts.

Each extract is bound by position to a fixed list of text columns, exactly as
its loader declares them; nothing is inferred from the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Extract:
    """One raw extract: its source name, bronze table and declared columns."""

    source: str  # name of the raw extract (a Parquet file stem or table)
    bronze: str  # name of the bronze table it lands in
    csv_file: str  # file name when the extract arrives as CSV
    columns: tuple[str, ...]

    @property
    def text_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])


# Column names and order of each extract as the marketplace delivers them
# (including the source's own spelling "lenght").
ORDERS = Extract(
    "raw_orders", "orders", "olist_orders_dataset.csv",
    ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
     "order_approved_at", "order_delivered_carrier_date",
     "order_delivered_customer_date", "order_estimated_delivery_date"),
)
PRODUCTS = Extract(
    "raw_products", "products", "olist_products_dataset.csv",
    ("product_id", "product_category_name", "product_name_lenght",
     "product_description_lenght", "product_photos_qty", "product_weight_g",
     "product_length_cm", "product_height_cm", "product_width_cm"),
)
CUSTOMERS = Extract(
    "raw_customers", "customers", "olist_customers_dataset.csv",
    ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
     "customer_city", "customer_state"),
)
ORDER_ITEMS = Extract(
    "raw_order_items", "order_items", "olist_order_items_dataset.csv",
    ("order_id", "order_item_id", "product_id", "seller_id",
     "shipping_limit_date", "price", "freight_value"),
)
ORDER_PAYMENTS = Extract(
    "raw_order_payments", "order_payment", "olist_order_payments_dataset.csv",
    ("order_id", "payment_sequential", "payment_type", "payment_installments",
     "payment_value"),
)
SELLERS = Extract(
    "raw_sellers", "sellers", "olist_sellers_dataset.csv",
    ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
)
CATEGORY_NAMES = Extract(
    "raw_category_names", "product_category", "product_category_name_translation.csv",
    ("product_category_name", "product_category_name_english"),
)
ORDER_REVIEWS = Extract(
    "raw_order_reviews", "order_reviews", "olist_order_reviews_dataset.csv",
    ("review_id", "order_id", "review_score", "review_comment_title",
     "review_comment_message", "review_creation_date", "review_answer_timestamp"),
)
GEOLOCATION = Extract(
    "raw_geolocation", "geolocation", "olist_geolocation_dataset.csv",
    ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
     "geolocation_city", "geolocation_state"),
)

# Bronze load order.
EXTRACTS: tuple[Extract, ...] = (
    ORDERS, PRODUCTS, CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, SELLERS,
    CATEGORY_NAMES, ORDER_REVIEWS, GEOLOCATION,
)
BY_SOURCE = {e.source: e for e in EXTRACTS}
BY_BRONZE = {e.bronze: e for e in EXTRACTS}
