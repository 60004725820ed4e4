"""The four layer loads and the full warehouse refresh.

Each load rebuilds its tables in full from the layer below, publishes each
table whole (see :mod:`souk.plans.publish`) and appends one audit row per
table.  A failure in one table is recorded and the next table still loads;
later layers read whatever version of a table is published.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions import run_local
from souk.operators import marts, silver, star
from souk.operators.quality import FOREIGN_KEYS, key_violations, missing_references
from souk.plans.publish import NO_LAYOUT, Layout, LoadResult, TableLoad, Warehouse, results_frame
from souk.schemas import BY_BRONZE, EXTRACTS
from souk.session import DEFAULT_RUN_TS, configure
from souk.sources.extracts import read_extract

# Tables of one layer published at the same time.
PARALLEL = 4

BRONZE = "bronze.load_bronze"
SILVER = "silver.load_silver"
GOLD = "gold.load_gold_star_schema"
VIEWS = "gold.load_gold_views"


def primary_key(*keys: str):
    """A check failing a table on any NULL or repeated key value."""

    def check(df: DataFrame) -> DataFrame:
        label = f"primary key ({', '.join(keys)}) violated by "
        return key_violations(df, "", *keys).select(
            F.concat(F.lit(label), F.coalesce(F.col("key_value"), F.lit("NULL"))).alias("problem")
        )

    return check


def foreign_key(column: str, dim: DataFrame, dim_key: str):
    """A check failing a fact whose non-NULL ``column`` value is missing from ``dim``."""

    def check(df: DataFrame) -> DataFrame:
        label = f"foreign key {column} references missing "
        return missing_references(df, "", column, dim, dim_key).select(
            F.concat(F.lit(label), F.col("missing_value")).alias("problem")
        )

    return check


# ---------------------------------------------------------------- bronze


def load_bronze(
    spark: SparkSession, source_dir: str, root: str, run_ts: str = DEFAULT_RUN_TS, fmt: str = "parquet",
    parallel: int = PARALLEL, only: tuple[str, ...] = (),
) -> list[LoadResult]:
    """Land the raw extracts as bronze tables: their text unchanged plus the load time.

    ``only`` names the bronze tables to land, if not all; no other extract is read.
    """
    configure(spark)
    wh = Warehouse(spark, root)
    plan = []
    for extract in EXTRACTS:
        if only and extract.bronze not in only:
            continue
        name = extract.csv_file if fmt == "csv" else f"{extract.source}.parquet"

        def build(extract=extract, name=name) -> DataFrame:
            df = read_extract(spark, f"{source_dir.rstrip('/')}/{name}", extract, fmt=fmt)
            return df.withColumn("ingestion_timestamp", run_local(run_ts))

        plan.append(TableLoad(BRONZE, "bronze", extract.bronze, build))
    return wh.publish_all(plan, parallel)


class BronzeTables:
    """Published bronze tables with the accessor names silver expects."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def __getattr__(self, name: str) -> DataFrame:
        alias = {
            "orders": "orders", "customers": "customers", "order_items": "order_items",
            "order_payments": "order_payment", "products": "products", "sellers": "sellers",
            "category_names": "product_category", "order_reviews": "order_reviews",
            "geolocation": "geolocation",
        }
        if name not in alias:
            raise AttributeError(name)
        return self.wh.read("bronze", BY_BRONZE[alias[name]].bronze)


# ---------------------------------------------------------------- silver

SILVER_LAYOUTS = {
    # Orders by purchase month (folders) and customer (row ranges), with bloom
    # filters for lookups by order or customer id.
    "orders": Layout(
        (("purchase_month", "date_format(purchase_ts, 'yyyy-MM')"),), ("customer_id",), ("order_id", "customer_id")
    ),
    "customers": Layout((), ("customer_unique_id", "customer_city", "customer_zip"), ("customer_id",)),
    "geolocation": Layout((), ("geolocation_zip",), ("geolocation_zip",)),
}


def silver_loads(b, run_ts: str = DEFAULT_RUN_TS) -> list[TableLoad]:
    """The nine silver tables from bronze (or raw) ones, with the checks of the four primary keys."""
    plan = [
        ("orders", lambda: silver.orders(b.orders, run_ts), (primary_key("order_id"),)),
        ("order_items", lambda: silver.order_items(b.order_items, run_ts), ()),
        ("order_payments", lambda: silver.order_payments(b.order_payments, run_ts), ()),
        ("customers", lambda: silver.customers(b.customers, run_ts), (primary_key("customer_id"),)),
        ("order_reviews", lambda: silver.order_reviews(b.order_reviews, run_ts), ()),
        ("product_category", lambda: silver.product_category(b.category_names, run_ts), ()),
        ("products", lambda: silver.products(b.products, b.category_names, run_ts), (primary_key("product_id"),)),
        ("sellers", lambda: silver.sellers(b.sellers, run_ts), (primary_key("seller_id"),)),
        ("geolocation", lambda: silver.geolocation(b.geolocation, run_ts), ()),
    ]
    return [
        TableLoad(SILVER, "silver", name, build, checks, SILVER_LAYOUTS.get(name, NO_LAYOUT)) for name, build, checks in plan
    ]


def load_silver(
    spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS, parallel: int = PARALLEL
) -> list[LoadResult]:
    """Rebuild the nine silver tables from bronze, checking the four primary keys."""
    configure(spark)
    wh = Warehouse(spark, root)
    return wh.publish_all(silver_loads(BronzeTables(wh), run_ts), parallel)


class SilverTables:
    """Published silver tables with the accessor names the star and marts expect."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.wh.read("silver", name)


# ---------------------------------------------------------------- gold


def dimension_loads(s) -> list[TableLoad]:
    """The four dimensions from silver tables, with the checks of their keys."""
    dims = [
        ("dim_customer", lambda: star.dim_customer(s.customers), "customer_id"),
        ("dim_seller", lambda: star.dim_seller(s.sellers), "seller_id"),
        ("dim_product", lambda: star.dim_product(s.products), "product_id"),
        ("dim_date", lambda: star.dim_date(s.orders), "date_key"),
    ]
    return [TableLoad(GOLD, "gold", name, build, (primary_key(key),)) for name, build, key in dims]


def fact_loads(s, dimension: Callable[[str], DataFrame], failed: frozenset[str] = frozenset()) -> list[TableLoad]:
    """The three facts from silver tables, with the checks of their keys against the dimensions.

    A fact that refers to one of the ``failed`` dimensions is refused.
    """
    facts = [
        ("fact_sales", lambda: star.fact_sales(s.orders, s.order_items, s.order_payments), ()),
        ("fact_logistics", lambda: star.fact_logistics(s.orders, s.order_items, s.products), ()),
        ("fact_order_items", lambda: star.fact_order_items(s.orders, s.order_items), (primary_key("order_id", "item_seq"),)),
    ]
    planned = []
    for name, build, own_checks in facts:
        refs = [(col, dim, key) for fact, col, dim, key in FOREIGN_KEYS if fact == name]
        missing = sorted({dim for _, dim, _ in refs} & failed)
        if missing:

            def refuse(missing=missing) -> DataFrame:
                raise RuntimeError(f"referenced dimension not published in this run: {', '.join(missing)}")

            planned.append(TableLoad(GOLD, "gold", name, refuse))
            continue
        checks = own_checks + tuple(foreign_key(col, dimension(dim), key) for col, dim, key in refs)
        planned.append(TableLoad(GOLD, "gold", name, build, checks))
    return planned


def load_gold(spark: SparkSession, root: str, parallel: int = PARALLEL) -> list[LoadResult]:
    """Rebuild the star schema, dimensions first, enforcing primary and foreign keys.

    The four dimensions load together, then the three facts.  A fact is only
    published when every dimension it references was published in this run
    and all its non-NULL references resolve.
    """
    configure(spark)
    wh = Warehouse(spark, root)
    s = SilverTables(wh)
    results = wh.publish_all(dimension_loads(s), parallel)
    failed = frozenset(r.table_name for r in results if not r.succeeded)
    return results + wh.publish_all(fact_loads(s, lambda dim: wh.read("gold", dim), failed), parallel)


# ---------------------------------------------------------------- marts


def load_gold_views(spark: SparkSession, root: str, parallel: int = PARALLEL) -> list[LoadResult]:
    """Recompute the three KPI marts from silver and publish each whole."""
    configure(spark)
    wh = Warehouse(spark, root)
    m = marts.Marts(SilverTables(wh))
    names = ("mv_payment_installment_agg", "mv_logistics_kpi", "mv_sales_kpi")
    return wh.publish_all([TableLoad(VIEWS, "gold", n, lambda n=n: getattr(m, n)) for n in names], parallel)


# ---------------------------------------------------------------- everything


def warehouse_refresh(
    spark: SparkSession, source_dir: str, root: str, run_ts: str = DEFAULT_RUN_TS, fmt: str = "parquet",
    parallel: int = PARALLEL,
) -> DataFrame:
    """Run bronze, silver, star schema and marts in order; return every table's outcome."""
    results = load_bronze(spark, source_dir, root, run_ts, fmt, parallel)
    results += load_silver(spark, root, run_ts, parallel)
    results += load_gold(spark, root, parallel)
    results += load_gold_views(spark, root, parallel)
    return results_frame(spark, results)


def published(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """Read a published table of a storage root."""
    return Warehouse(spark, root).read(layer, table)


__all__ = [
    "BRONZE", "SILVER", "GOLD", "VIEWS", "load_bronze", "load_silver", "load_gold",
    "load_gold_views", "warehouse_refresh", "published", "results_frame",
]
