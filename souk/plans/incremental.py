"""Keeping the whole warehouse up to date as extracts arrive in batches.

A batch is any set of new extract rows, in any order: a line may come before
its order, and a payment, product or translation may change what is already
published.  Each batch is added to the bronze tables as new parts.  A table
further on remembers which parts of its sources it was derived from, so its
next load works out, from the parts it has not seen, whose rows change:

* rows that stand for themselves (typed orders, lines, payments, ...) are added;
* rows of an order are derived again for the orders that the new rows touch,
  and replace the old ones in the parts that held them.  If new orders fall in
  most months, hardly a part stays as it is; then the changed months are derived
  as a whole, which spares looking up every order and every old row.

That is also what makes a refresh safe to repeat.  A batch's name is kept with
the bronze version that holds it, so a second delivery adds nothing.  A table
that was stopped, or failed its checks, still has its parts before it and
catches up with the next load.  A table without unseen parts is not loaded.

The mart per installment count and the calendar are small tables; the mart is
computed again whole.  After a full refresh the first batch derives the other
tables once from all rows, since full loads don't record their sources.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions import clean_zip, run_local
from souk.operators import marts, silver, star
from souk.operators.quality import FOREIGN_KEYS, union_all
from souk.plans.loads import (
    BRONZE, GOLD, PARALLEL, SILVER, SILVER_LAYOUTS, VIEWS, foreign_key, primary_key,
)
from souk.plans.publish import (
    NO_LAYOUT, NO_VALUE, Check, Layout, LoadResult, Revision, TableLoad, Warehouse, folder_value,
)
from souk.schemas import EXTRACTS
from souk.session import DEFAULT_RUN_TS, configure, ensure_checkpoint_dir

# Tables with a row, or several, for each order; kept in folders by purchase month like silver orders.
BY_MONTH = {
    "fact_sales": "purchase_date_key",
    "fact_logistics": "purchase_date",
    "fact_order_items": "purchase_date_key",
    "mv_logistics_kpi": "purchase_date",
    "mv_sales_kpi": "purchase_ts",
}


class Sources:
    """The tables that one table is derived from, and what is new in them."""

    def __init__(self, wh: Warehouse, layer: str, table: str, names: tuple[str, ...]):
        self.wh = wh
        self.names = names
        self.parts = {}
        own = wh.version(layer, table)
        self.first = own is None
        self.unseen, self.gone = {}, {}
        for name in names:
            version = wh.version(*name.split("."))
            self.parts[name] = version.parts if version else ()
            seen = own.sources.get(name, ()) if own else ()
            self.unseen[name] = [p for p in self.parts[name] if p not in seen]
            self.gone[name] = [p for p in seen if p not in self.parts[name]]
        self.complete = all(wh.current(*name.split(".")) for name in names)

        # What decides whether a load succeeds: the sources' parts, and the dimensions that are referred to.
        dimensions = [wh.current("gold", dim) for fact, _, dim, _ in FOREIGN_KEYS if fact == table]
        self.basis = hashlib.sha256(json.dumps([self.parts, dimensions]).encode()).hexdigest()
        self.stuck = wh.failed_on(layer, table) == self.basis

    def due(self) -> bool:
        """Whether the table has all its sources and lacks rows of them that it did not just fail on."""
        return self.complete and (self.first or any(self.unseen.values())) and not self.stuck

    def all(self, name: str) -> DataFrame:
        return self.wh.read(*name.split("."))

    def new(self, name: str) -> DataFrame | None:
        """Rows of the parts that the table was not derived from yet; None without such parts."""
        if not self.unseen.get(name):
            return None
        layer, table = name.split(".")
        return self.wh.read_parts(layer, table, self.unseen[name], self.wh.version(layer, table).schema)

    def revision(
        self, rows: DataFrame, keys: DataFrame | None = None, whole: bool = False, folders: frozenset[str] = frozenset()
    ) -> Revision:
        """A revision that records all parts of the sources as seen."""
        return Revision(rows, None if self.first else keys, whole, self.parts, folders=folders)


def _settled_keys(frames: list[DataFrame | None]) -> DataFrame:
    """Distinct values of the frames' one column, computed once."""
    keys = union_all([f for f in frames if f is not None]).distinct()
    ensure_checkpoint_dir(keys.sparkSession)
    return keys.checkpoint()


def _with_keys(df: DataFrame, keys: DataFrame, key: str | F.Column) -> DataFrame:
    """Rows whose key, a column or expression, is one of ``keys``, NULL included."""
    value = F.col(key) if isinstance(key, str) else key
    wanted = keys.withColumnRenamed(keys.columns[0], "_key")
    return df.join(wanted, value.eqNullSafe(F.col("_key")), "left_semi")


def _only(df: DataFrame | None, column: str) -> DataFrame | None:
    return None if df is None else df.select(column)


# ---------------------------------------------------------------- what a table's new rows are


def added(build: Callable[[DataFrame], DataFrame]) -> Callable[[Sources], Revision]:
    """Rows of a single source that stand for themselves."""

    def revise(sources: Sources) -> Revision:
        name = sources.names[0]
        new = sources.new(name)
        return sources.revision(build(sources.all(name).limit(0) if new is None else new))

    return revise


def replaced(key: str, build: Callable[[DataFrame], DataFrame]) -> Callable[[Sources], Revision]:
    """Rows of a single source, each in place of the one with the same key."""

    def revise(sources: Sources) -> Revision:
        revision = added(build)(sources)
        new = _only(sources.new(sources.names[0]), key)
        return revision if new is None else sources.revision(revision.rows, _settled_keys([new]))

    return revise


def changed_products(run_ts: str) -> Callable[[Sources], Revision]:
    """New products, and those whose category has a new translation."""

    def revise(sources: Sources) -> Revision:
        products, names = sources.all("bronze.products"), sources.all("bronze.product_category")
        if sources.first:
            return sources.revision(silver.products(products, names, run_ts))
        translated = sources.new("bronze.product_category")
        if translated is not None:
            translated = products.join(translated, "product_category_name", "left_semi")
        keys = _settled_keys([_only(f, "product_id") for f in (sources.new("bronze.products"), translated)])
        return sources.revision(silver.products(_with_keys(products, keys, "product_id"), names, run_ts), keys)

    return revise


def changed_zips(run_ts: str) -> Callable[[Sources], Revision]:
    """The coordinates of every zip with a new row, chosen again from all its rows."""

    def revise(sources: Sources) -> Revision:
        rows, new = sources.all("bronze.geolocation"), sources.new("bronze.geolocation")
        if sources.first or new is None:
            return sources.revision(silver.geolocation(rows, run_ts))
        zip_code = clean_zip("geolocation_zip_code_prefix")
        keys = _settled_keys([new.select(zip_code.alias("geolocation_zip"))])
        return sources.revision(silver.geolocation(_with_keys(rows, keys, zip_code), run_ts), keys)

    return revise


def longer_calendar(sources: Sources) -> Revision:
    """The days that the new orders add to the calendar."""
    new = sources.new("silver.orders")
    if sources.first or new is None:
        return sources.revision(star.dim_date(sources.all("silver.orders")))
    days = sources.all("gold.dim_date")
    known = days.select(F.col("date_key").cast("timestamp_ntz").alias("purchase_ts"))
    span = star.dim_date(new.select("purchase_ts").unionByName(known))
    return sources.revision(span.join(days, "date_key", "left_anti"))


class _TouchedOrders:
    """Silver tables cut down to some orders; products and addresses stay whole."""

    def __init__(self, sources: Sources, keys: DataFrame | None):
        self._sources, self._keys = sources, keys

    def __getattr__(self, name: str) -> DataFrame:
        rows = self._sources.all(f"silver.{name}")
        if self._keys is not None and name in ("orders", "order_items", "order_payments"):
            rows = _with_keys(rows, self._keys, "order_id")
        return rows


def touched_orders(sources: Sources) -> DataFrame:
    """Ids of the orders whose derived rows may change."""
    keys = [_only(sources.new(f"silver.{t}"), "order_id") for t in ("orders", "order_items", "order_payments")]
    customers, products = sources.new("silver.customers"), sources.new("silver.products")
    if customers is not None:
        keys.append(sources.all("silver.orders").join(customers, "customer_id", "left_semi").select("order_id"))
    if products is not None:
        keys.append(sources.all("silver.order_items").join(products, "product_id", "left_semi").select("order_id"))
    return _settled_keys(keys)


def changed_months(sources: Sources) -> frozenset[str]:
    """Folders of all orders whose derived rows may change; none if new orders fall in less than half of the months."""
    name = "silver.orders"
    months = {folder_value(p) for p in (*sources.unseen[name], *sources.gone[name])}
    held = {folder_value(p) for p in sources.parts[name]}
    if 2 * len(months & held) < len(held):
        return frozenset()
    months.add(NO_VALUE)  # lines that came before their order
    others = [p for p in sources.parts[name] if folder_value(p) not in months]
    if others:
        rows = sources.wh.read_parts("silver", "orders", others, sources.wh.version("silver", "orders").schema)
        orders = rows.select("order_id", "customer_id", _month("purchase_ts").alias("month"))
        touched = [orders.limit(0)]
        for table, key in (("order_items", "order_id"), ("order_payments", "order_id"), ("customers", "customer_id")):
            new = sources.new(f"silver.{table}")
            if new is not None:
                touched.append(new.select(key).join(orders, key))
        products = sources.new("silver.products")
        if products is not None:
            lines = sources.all("silver.order_items").select("order_id", "product_id").join(orders, "order_id")
            touched.append(lines.join(products, "product_id", "left_semi"))
        months |= {r["month"] for r in union_all([_only(t, "month") for t in touched]).distinct().collect()}
    return frozenset(months)


def _month(column: str) -> F.Column:
    """The folder of a row with this purchase date or time."""
    return F.date_format(column, "yyyy-MM")


def of_orders(model: type, table: str) -> Callable[[Sources], Revision]:
    """A fact or mart derived again for the orders that new rows touch."""

    def revise(sources: Sources) -> Revision:
        months = frozenset() if sources.first else changed_months(sources)
        if months:
            month = _month(BY_MONTH[table])
            rows = getattr(model(_TouchedOrders(sources, None)), table)
            return sources.revision(rows.where(month.isNull() | month.isin(*months)), folders=months)
        keys = None if sources.first else touched_orders(sources)
        return sources.revision(getattr(model(_TouchedOrders(sources, keys)), table), keys)

    return revise


def whole(model: type, table: str) -> Callable[[Sources], Revision]:
    """A small table computed again from all rows."""
    return lambda sources: sources.revision(getattr(model(_TouchedOrders(sources, None)), table), whole=True)


# ---------------------------------------------------------------- the warehouse, table by table


@dataclass(frozen=True)
class Derived:
    """One table, its sources and how new source rows change it."""

    process: str
    layer: str
    table: str
    sources: tuple[str, ...]
    revise: Callable[[Sources], Revision]
    key: tuple[str, ...] = ()
    unique: bool = False  # added rows must not repeat a key that is there already

    def layout(self) -> Layout:
        if self.table in BY_MONTH:
            return Layout((("purchase_month", f"date_format({BY_MONTH[self.table]}, 'yyyy-MM')"),))
        return SILVER_LAYOUTS.get(self.table, NO_LAYOUT) if self.layer == "silver" else NO_LAYOUT


def new_key(known: DataFrame, key: str) -> Check:
    """A check failing added rows whose key the table holds already."""

    def check(rows: DataFrame) -> DataFrame:
        label = f"primary key ({key}) violated by "
        return rows.join(known.select(key), key, "left_semi").select(F.concat(F.lit(label), F.col(key)).alias("problem"))

    return check


def derived_tables(run_ts: str) -> list[list[Derived]]:
    """All tables behind bronze, in steps; a step's tables only depend on earlier steps."""

    def typed(table: str, build, source: str | None = None, key: str | None = None) -> Derived:
        keys = (key,) if key else ()
        return Derived(
            SILVER, "silver", table, (f"bronze.{source or table}",), added(lambda raw: build(raw, run_ts)), keys, bool(key)
        )

    def gold(process: str, table: str, sources: str, revise, *key: str) -> Derived:
        return Derived(process, "gold", table, tuple(f"silver.{s}" for s in sources.split()), revise, key)

    silver_step = [
        typed("orders", silver.orders, key="order_id"),
        typed("order_items", silver.order_items),
        typed("order_payments", silver.order_payments, "order_payment"),
        typed("customers", silver.customers, key="customer_id"),
        typed("order_reviews", silver.order_reviews),
        typed("product_category", silver.product_category),
        Derived(
            SILVER, "silver", "products", ("bronze.products", "bronze.product_category"), changed_products(run_ts),
            ("product_id",),
        ),
        typed("sellers", silver.sellers, key="seller_id"),
        Derived(SILVER, "silver", "geolocation", ("bronze.geolocation",), changed_zips(run_ts)),
    ]
    dimensions = [
        gold(GOLD, "dim_customer", "customers", replaced("customer_id", star.dim_customer), "customer_id"),
        gold(GOLD, "dim_seller", "sellers", replaced("seller_id", star.dim_seller), "seller_id"),
        gold(GOLD, "dim_product", "products", replaced("product_id", star.dim_product), "product_id"),
        gold(GOLD, "dim_date", "orders", longer_calendar, "date_key"),
    ]
    facts = [
        gold(GOLD, "fact_sales", "orders order_items order_payments", of_orders(star.Star, "fact_sales")),
        gold(GOLD, "fact_logistics", "orders order_items products", of_orders(star.Star, "fact_logistics")),
        gold(
            GOLD, "fact_order_items", "orders order_items", of_orders(star.Star, "fact_order_items"), "order_id", "item_seq"
        ),
    ]
    kpis = {
        "mv_logistics_kpi": "orders customers order_items products",
        "mv_sales_kpi": "orders customers order_items products order_payments",
    }
    views = [
        gold(VIEWS, "mv_payment_installment_agg", "order_payments orders", whole(marts.Marts, "mv_payment_installment_agg")),
        *[gold(VIEWS, table, sources, of_orders(marts.Marts, table)) for table, sources in kpis.items()],
    ]
    return [silver_step, dimensions, facts, views]


def land_batch(wh: Warehouse, batch: str, extracts: Mapping[str, DataFrame], run_ts: str, parallel: int) -> list[LoadResult]:
    """Add a batch's rows to the bronze tables that don't hold the batch yet."""
    loads = []
    for extract in EXTRACTS:
        held = wh.version("bronze", extract.bronze)
        batches = held.batches if held else ()
        if extract.source not in extracts or batch in batches:
            continue

        def build(extract=extract, batches=batches) -> Revision:
            rows = extracts[extract.source].select(*extract.columns)
            return Revision(rows.withColumn("ingestion_timestamp", run_local(run_ts)), batches=(*batches, batch))

        loads.append(TableLoad(BRONZE, "bronze", extract.bronze, build))
    return wh.publish_all(loads, parallel)


def refresh_batch(
    spark: SparkSession, root: str, batch: str, extracts: Mapping[str, DataFrame],
    run_ts: str = DEFAULT_RUN_TS, parallel: int = PARALLEL,
) -> list[LoadResult]:
    """Bring the warehouse in ``root`` up to date with one batch of extract rows.

    ``batch`` names the delivery: a name that was landed before is not landed
    again.  ``extracts`` maps source names (``raw_orders``, ...) to their new
    rows; extracts without news may be left out.  Returns the outcome of every
    table that was loaded, which is none for a repeated batch.
    """
    configure(spark)
    wh = Warehouse(spark, root)
    results = land_batch(wh, batch, extracts, run_ts, parallel)
    failed: set[str] = set()
    for step in derived_tables(run_ts):
        due = [(table, Sources(wh, table.layer, table.table, table.sources)) for table in step]
        loads = [_load(wh, table, sources, failed) for table, sources in due if sources.due()]
        done = wh.publish_all(loads, parallel)
        failed |= {r.table_name for r in done if not r.succeeded}
        results += done
    return results


def _load(wh: Warehouse, table: Derived, sources: Sources, failed: set[str]) -> TableLoad:
    references = [(column, dim, key) for fact, column, dim, key in FOREIGN_KEYS if fact == table.table]
    missing = sorted({dim for _, dim, _ in references if dim in failed or not wh.current("gold", dim)})
    if missing:

        def refuse() -> Revision:
            raise RuntimeError(f"referenced dimension not up to date: {', '.join(missing)}")

        return TableLoad(table.process, table.layer, table.table, refuse, basis=sources.basis)
    checks = [primary_key(*table.key)] if table.key else []
    if table.unique and not sources.first:
        checks.append(new_key(wh.read(table.layer, table.table), table.key[0]))
    checks += [foreign_key(column, wh.read("gold", dim), key) for column, dim, key in references]
    return TableLoad(
        table.process, table.layer, table.table, lambda: table.revise(sources), tuple(checks), table.layout(),
        sources.basis,
    )


__all__ = ["refresh_batch", "derived_tables"]
