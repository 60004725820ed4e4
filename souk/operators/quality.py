"""Data quality: key checks, invalid values, repeats, orphans and profiles.

Spark's file tables cannot enforce keys, so the warehouse checks them with
distributed aggregations before it publishes a table.  Every check groups by
the checked value with partial aggregation; reports about many tables are
unions of per-table aggregates and run as one Spark job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import clean_city, clean_state, clean_zip, haversine_km, percent
from souk.operators.silver import clean_geolocation_rows

# ---------------------------------------------------------------- keys


def key_text(*parts: str) -> F.Column:
    """The key as text, parts joined by '|'; NULL when any part is NULL."""
    cols = [F.col(p).cast("string") for p in parts]
    joined = cols[0]
    for c in cols[1:]:
        joined = F.concat(joined, F.lit("|"), c)
    return joined


def key_violations(df: DataFrame, table: str, *keys: str) -> DataFrame:
    """NULL or repeated key values of one table: table_name, key_value, occurrences."""
    return (
        df.select(key_text(*keys).alias("key_value"))
        .groupBy("key_value")
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
        .select(F.lit(table).alias("table_name"), "key_value", "occurrences")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key_check(silver, star) -> DataFrame:
    """Every NULL or repeated value of the warehouse's nine primary keys.

    The keys of all tables are tagged with their table and grouped in one
    aggregation, so the whole check is a single shuffle.
    """
    checks = [
        (silver.orders, "orders", ("order_id",)),
        (silver.customers, "customers", ("customer_id",)),
        (silver.products, "products", ("product_id",)),
        (silver.sellers, "sellers", ("seller_id",)),
        (star.dim_customer, "dim_customer", ("customer_id",)),
        (star.dim_seller, "dim_seller", ("seller_id",)),
        (star.dim_product, "dim_product", ("product_id",)),
        (star.dim_date, "dim_date", ("date_key",)),
        (star.fact_order_items, "fact_order_items", ("order_id", "item_seq")),
    ]
    keyed = union_all(
        [df.select(F.lit(name).alias("table_name"), key_text(*keys).alias("key_value")) for df, name, keys in checks]
    )
    return (
        keyed.groupBy("table_name", "key_value")
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
    )


def missing_references(
    fact: DataFrame, fact_table: str, fact_column: str, dim: DataFrame, dim_key: str
) -> DataFrame:
    """Distinct non-NULL fact values absent from the dimension, with their rows.

    The fact column is reduced to its distinct values with counts first, so
    the anti join compares each value once whatever its number of rows.
    """
    counted = (
        fact.where(F.col(fact_column).isNotNull())
        .groupBy(F.col(fact_column).alias("_v"))
        .agg(F.count("*").alias("orphan_rows"))
    )
    keys = dim.select(F.col(dim_key).alias("_v")).where(F.col("_v").isNotNull())
    missing = counted.join(keys, "_v", "left_anti")
    text = F.date_format("_v", "yyyy-MM-dd") if dict(fact.dtypes)[fact_column] == "date" else F.col("_v")
    return missing.select(
        F.lit(fact_table).alias("fact_table"),
        F.lit(fact_column).alias("fact_column"),
        text.cast("string").alias("missing_value"),
        "orphan_rows",
    )


# (fact table, fact column, dimension, dimension key) of the star's ten references.
FOREIGN_KEYS = (
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "purchase_date_key", "dim_date", "date_key"),
    ("fact_logistics", "customer_id", "dim_customer", "customer_id"),
    ("fact_logistics", "product_id", "dim_product", "product_id"),
    ("fact_logistics", "seller_id", "dim_seller", "seller_id"),
    ("fact_logistics", "purchase_date", "dim_date", "date_key"),
    ("fact_order_items", "customer_id", "dim_customer", "customer_id"),
    ("fact_order_items", "product_id", "dim_product", "product_id"),
    ("fact_order_items", "seller_id", "dim_seller", "seller_id"),
    ("fact_order_items", "purchase_date_key", "dim_date", "date_key"),
)


def _as_text(df: DataFrame, column: str) -> F.Column:
    """A key as exact text; dates as YYYY-MM-DD."""
    if dict(df.dtypes)[column] == "date":
        return F.date_format(F.col(column), "yyyy-MM-dd")
    return F.col(column).cast("string")


def foreign_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact values missing from their dimension, over the ten star references.

    Each fact is computed once: its referencing columns are stacked into
    (fact_column, value) rows with one ``explode``, the values of all facts
    are reduced to distinct values with row counts in one aggregation, and
    compared with the tagged dimension keys in one anti join.
    """
    facts = list(dict.fromkeys(fact for fact, _, _, _ in FOREIGN_KEYS))
    stacked = []
    for fact in facts:
        cols = [col for f, col, _, _ in FOREIGN_KEYS if f == fact]
        df = tables[fact]
        pairs = F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("fact_column"), _as_text(df, c).alias("missing_value")) for c in cols]
            )
        )
        stacked.append(
            df.select(F.lit(fact).alias("fact_table"), pairs.alias("p")).select(
                "fact_table", "p.fact_column", "p.missing_value"
            )
        )
    values = (
        union_all(stacked)
        .where(F.col("missing_value").isNotNull())
        .groupBy("fact_table", "fact_column", "missing_value")
        .agg(F.count("*").alias("orphan_rows"))
    )
    keys = union_all(
        [
            tables[dim].where(F.col(key).isNotNull()).select(
                F.lit(fact).alias("fact_table"), F.lit(col).alias("fact_column"),
                _as_text(tables[dim], key).alias("missing_value"),
            )
            for fact, col, dim, key in FOREIGN_KEYS
        ]
    )
    return values.join(keys, ["fact_table", "fact_column", "missing_value"], "left_anti")


# ---------------------------------------------------------------- typing


_SPACES = " *"
INTEGER_TEXT = f"^{_SPACES}[+-]?[0-9]+{_SPACES}\\z"
DATETIME_TEXT = (
    f"^{_SPACES}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
    f"( [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?{_SPACES}\\z"
)


def decimal_text(int_digits: int) -> str:
    """Optional sign, at most ``int_digits`` significant integer digits, optional fraction."""
    return f"^{_SPACES}[+-]?0*[0-9]{{1,{int_digits}}}(\\.[0-9]+)?{_SPACES}\\z"


def is_valid(value: F.Column, kind: str) -> F.Column:
    """Whether non-NULL text would pass the typing step for ``kind``."""
    if kind == "datetime":
        # The grammar fixes the shape; the cast rejects days and times that do not exist.
        return value.rlike(DATETIME_TEXT) & F.trim(value).try_cast("timestamp_ntz").isNotNull()
    if kind == "integer":
        return value.rlike(INTEGER_TEXT) & value.try_cast("int").isNotNull()
    if kind == "money":
        return value.rlike(decimal_text(8)) & value.try_cast("decimal(10,2)").isNotNull()
    if kind == "coordinate":
        return value.rlike(decimal_text(3)) & value.try_cast("decimal(23,20)").isNotNull()
    raise ValueError(kind)


# Columns the typing step converts, per raw extract, with the kind of value.
TYPED_COLUMNS = {
    "raw_orders": [
        ("order_purchase_timestamp", "datetime"),
        ("order_approved_at", "datetime"),
        ("order_delivered_carrier_date", "datetime"),
        ("order_delivered_customer_date", "datetime"),
        ("order_estimated_delivery_date", "datetime"),
    ],
    "raw_order_items": [("order_item_id", "integer"), ("price", "money"), ("freight_value", "money")],
    "raw_order_payments": [
        ("payment_sequential", "integer"),
        ("payment_installments", "integer"),
        ("payment_value", "money"),
    ],
    "raw_products": [
        ("product_name_lenght", "integer"),
        ("product_description_lenght", "integer"),
        ("product_photos_qty", "integer"),
        ("product_weight_g", "money"),
        ("product_length_cm", "money"),
        ("product_height_cm", "money"),
        ("product_width_cm", "money"),
    ],
    "raw_order_reviews": [
        ("review_score", "integer"),
        ("review_creation_date", "datetime"),
        ("review_answer_timestamp", "datetime"),
    ],
    "raw_geolocation": [("geolocation_lat", "coordinate"), ("geolocation_lng", "coordinate")],
}


def rejected_values(raw: DataFrame, table: str) -> DataFrame:
    """(column_name, bad_value) for every rejected value of one extract."""
    cells = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(col).alias("column_name"),
                        F.col(col).alias("bad_value"),
                        (F.col(col).isNotNull() & ~is_valid(F.col(col), kind)).alias("bad"),
                    )
                    for col, kind in TYPED_COLUMNS[table]
                ]
            )
        ).alias("c")
    )
    return cells.where("c.bad").select(F.lit(table).alias("table_name"), "c.column_name", "c.bad_value")


def invalid_value_report(raw) -> DataFrame:
    """Every distinct raw value the typing step would reject, with its row count."""
    return (
        union_all([rejected_values(raw[t], t) for t in TYPED_COLUMNS])
        .groupBy("table_name", "column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def rejected_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Whole raw rows of one extract holding at least one rejected value."""
    bad = reduce(
        lambda a, b: a | b,
        [F.col(c).isNotNull() & ~is_valid(F.col(c), k) for c, k in TYPED_COLUMNS[table]],
    )
    return raw_df.where(bad)


def write_quarantine(raw, root: str, parallel: int = 4) -> dict[str, str]:
    """Write the rejected rows of each typed extract, whole, to ``root/<extract>``.

    The extracts are independent, so up to ``parallel`` of them are written
    at the same time.
    """
    paths = {table: f"{root}/{table}" for table in TYPED_COLUMNS}

    def write(table: str) -> None:
        rejected_rows(raw[table], table).write.mode("errorifexists").parquet(paths[table])

    for table in TYPED_COLUMNS:
        raw[table]  # resolve each extract once, before the threads share them
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(write, TYPED_COLUMNS))
    return paths


# ---------------------------------------------------------------- profiles


def duplicate_counts(df: DataFrame, table: str) -> DataFrame:
    """Total, distinct and repeated rows of one table (NULL equals NULL)."""
    groups = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
    ).select(
        F.lit(table).alias("table_name"),
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_groups",
    )


def duplicate_row_report(raw, tables: list[str]) -> DataFrame:
    """Exact repeated rows in each raw extract."""
    return union_all([duplicate_counts(raw[t], t) for t in tables])


def cells(df: DataFrame, table: str) -> DataFrame:
    """Every cell of a table as (table_name, column_name, value)."""
    return df.unpivot([], [F.col(c).cast("string").alias(c) for c in df.columns], "column_name", "value").select(
        F.lit(table).alias("table_name"), "column_name", "value"
    )


def column_null_profile(raw, tables: list[str]) -> DataFrame:
    """Rows, NULLs, blanks, exact distinct values and longest value per column.

    All tables are unpivoted to (table, column, value) cells and reduced to
    distinct values with counts by one partial aggregation; per-column
    figures come from that reduced set, so a column with few values costs a
    few rows per task, and the whole profile takes two shuffles.
    """
    per_value = union_all([cells(raw[t], t) for t in tables]).groupBy("table_name", "column_name", "value").agg(
        F.count("*").alias("_n")
    )
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("_n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.trim("value") == "", F.col("_n"))), F.lit(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.char_length("value")).alias("max_length"),
    ).select(
        "table_name",
        "column_name",
        F.col("row_count").cast("long"),
        F.col("null_count").cast("long"),
        F.col("blank_count").cast("long"),
        "distinct_count",
        F.col("max_length").cast("int"),
    )


def column_text_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, empty strings, code points and UTF-8 bytes of every text column.

    Each table is read once and reduced to one row of sums, which is then
    turned into one row per column.
    """

    def one(name: str, df: DataFrame) -> DataFrame:
        texts = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
        figures = df.agg(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.count("*").alias("row_count"),
                    F.count_if(F.col(c).isNull()).alias("null_count"),
                    F.count_if(F.col(c) == "").alias("empty_count"),
                    F.coalesce(F.sum(F.char_length(c).cast("long")), F.lit(0)).alias("characters"),
                    F.coalesce(F.sum(F.octet_length(c).cast("long")), F.lit(0)).alias("utf8_bytes"),
                ).alias(c)
                for c in texts
            ]
        )
        return figures.select(F.lit(name).alias("table_name"), F.inline(F.array(*texts)))

    return union_all([one(name, df) for name, df in tables.items()])


# (child extract, column, parent extract, parent key) of the six raw references.
RAW_REFERENCES = (
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_payments", "order_id", "raw_orders", "order_id"),
    ("raw_order_reviews", "order_id", "raw_orders", "order_id"),
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
)


def orphan_reference_report(raw) -> DataFrame:
    """Raw rows whose order, customer, product or seller reference finds no parent.

    Child values of all six references are tagged, reduced to distinct values
    with row counts, and compared with the tagged parent keys in one anti
    join; the totals are joined back onto the list of references so a
    reference without orphans still reports zeros.
    """
    refs = [(c, col, p, key) for c, col, p, key in RAW_REFERENCES]
    values = union_all(
        [
            raw[c].where(F.col(col).isNotNull()).select(
                F.lit(c).alias("child_table"), F.lit(col).alias("child_column"), F.col(col).alias("_v")
            )
            for c, col, _, _ in refs
        ]
    ).groupBy("child_table", "child_column", "_v").agg(F.count("*").alias("_n"))
    keys = union_all(
        [
            raw[p].select(F.lit(c).alias("child_table"), F.lit(col).alias("child_column"), F.col(key).alias("_v"))
            for c, col, p, key in refs
        ]
    )
    orphans = values.join(keys, ["child_table", "child_column", "_v"], "left_anti").groupBy(
        "child_table", "child_column"
    ).agg(F.sum("_n").alias("_rows"), F.count("*").alias("_values"))
    listed = orphans.sparkSession.createDataFrame(
        [(c, col, p) for c, col, p, _ in refs], "child_table string, child_column string, parent_table string"
    )
    return listed.join(orphans, ["child_table", "child_column"], "left").select(
        "child_table",
        "child_column",
        "parent_table",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.col("_values"), F.lit(0)).cast("long").alias("orphan_values"),
    )


def shared_review_ids(raw_reviews: DataFrame) -> DataFrame:
    """Review ids filed against two or more distinct orders."""
    return (
        raw_reviews.groupBy("review_id")
        .agg(F.count_distinct("order_id").alias("order_count"), F.count("*").alias("row_count"))
        .where(F.col("order_count") >= 2)
    )


def zip_city_conflicts(raw_geolocation: DataFrame) -> DataFrame:
    """Zips whose coordinate rows disagree on cleaned city or state."""
    rows = raw_geolocation.select(
        clean_zip("geolocation_zip_code_prefix").alias("geolocation_zip"),
        clean_city("geolocation_city").alias("_city"),
        clean_state("geolocation_state").alias("_state"),
    )
    return (
        rows.groupBy("geolocation_zip")
        .agg(
            F.count_distinct("_city").alias("city_variants"),
            F.count_distinct("_state").alias("state_variants"),
            F.count("*").alias("row_count"),
        )
        .where((F.col("city_variants") > 1) | (F.col("state_variants") > 1))
    )


def zip_coordinate_outliers(
    raw_geolocation: DataFrame, max_km: float = 100.0, accuracy: int = 10000
) -> DataFrame:
    """Coordinate rows farther than ``max_km`` from their zip's median point.

    The median point of a zip is its median latitude and median longitude
    over all of its typed coordinate rows (repeats included), estimated with
    ``percentile_approx``: its sketch is merged from per-task partial buffers
    of bounded size, so the zip holding a tenth of all rows costs no more
    memory than any other, and for zips with fewer rows than ``accuracy`` the
    estimate is the exact lower median.  Identical rows are reported once
    with their count.  Rows without a zip or a coordinate cannot be placed
    and are left out; the zip medians are one row per zip and meet the rows
    in a join that adaptive execution may broadcast once measured small.
    """
    rows = clean_geolocation_rows(raw_geolocation).where(
        F.col("geolocation_zip").isNotNull()
        & F.col("geolocation_lat").isNotNull()
        & F.col("geolocation_lng").isNotNull()
    )
    medians = rows.groupBy("geolocation_zip").agg(
        F.count("*").alias("zip_rows"),
        F.percentile_approx(F.col("geolocation_lat").cast("double"), 0.5, accuracy).alias("median_lat"),
        F.percentile_approx(F.col("geolocation_lng").cast("double"), 0.5, accuracy).alias("median_lng"),
    )
    points = rows.groupBy(
        "geolocation_zip", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"
    ).agg(F.count("*").alias("rows"))
    distance = haversine_km("geolocation_lat", "geolocation_lng", "median_lat", "median_lng")
    return (
        points.join(medians, "geolocation_zip", "inner")
        .withColumn("distance_km", distance)
        .where(F.col("distance_km") > F.lit(float(max_km)))
        .select(
            "geolocation_zip", "geolocation_lat", "geolocation_lng", "geolocation_city",
            "geolocation_state", "rows", "zip_rows", "median_lat", "median_lng", "distance_km",
        )
    )


def category_translation_gaps(
    raw_products: DataFrame, raw_categories: DataFrame, raw_items: DataFrame
) -> DataFrame:
    """Category names without an exact translation, with products and lines affected."""
    names = raw_categories.select(F.col("product_category_name").alias("_name"))
    untranslated = raw_products.join(
        names, raw_products["product_category_name"] == names["_name"], "left_anti"
    ).select("product_id", F.col("product_category_name").alias("category_name"))
    lines = raw_items.groupBy("product_id").agg(F.count("*").alias("_lines"))
    per_name = (
        untranslated.join(lines, "product_id", "left")
        .groupBy("category_name")
        .agg(
            F.count("*").alias("product_count"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("item_lines"),
        )
    )
    near = raw_categories.select(F.lower(F.trim("product_category_name")).alias("_near")).distinct()
    return (
        per_name.join(near, F.lower(F.trim(per_name["category_name"])) == near["_near"], "left")
        .select(
            "category_name",
            "product_count",
            "item_lines",
            F.col("_near").isNotNull().alias("near_match"),
        )
    )


def customer_zip_coverage(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per cleaned state: customers and those whose zip has coordinates."""
    zips = geolocation.select(F.col("geolocation_zip").alias("customer_zip"), F.lit(True).alias("_known"))
    per_state = (
        customers.select("customer_state", "customer_zip")
        .join(zips, "customer_zip", "left")
        .groupBy("customer_state")
        .agg(F.count("*").alias("customers"), F.count_if(F.col("_known").isNotNull()).alias("located"))
    )
    return per_state.withColumn("coverage_pct", percent("located", "customers"))
