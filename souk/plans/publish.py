"""Publishing tables whole or not at all, with an append-only audit log.

Plain Parquet folders cannot be replaced atomically: an overwrite that fails
half way leaves the table empty.  So the warehouse never overwrites or
deletes anything.  A load writes its table to a fresh version folder, runs
the table's checks on the written files, and only then appends its row to
the audit log (``load_stats``).  A ``SUCCESS`` row also names the version
folder it published, so a table's current version is the folder of its
latest successful load: readers see the previous version until a new one is
complete and checked, and a stop at any point leaves the published tables as
they were.  A rerun simply writes new versions.

A load may also publish a :class:`Revision`: new rows, and the keys whose old
rows they replace.  Such a version is a list of folders, its parts.  It shares
the parts it does not change with the version before, so a revision writes no
more than its rows and the parts that held their predecessors.

Every load, successful or not, appends exactly one audit row, as one small
file written by one task.  One writer per storage root is assumed, as the
audit ids are allocated from the current maximum.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from decimal import Decimal
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.IntegerType(), False),
        T.StructField("process_name", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_inserted", T.LongType(), True),
        T.StructField("start_ts", T.TimestampNTZType(), False),
        T.StructField("end_ts", T.TimestampNTZType(), False),
        T.StructField("duration_seconds", T.DecimalType(10, 2), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("executed_by", T.StringType(), True),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]

# The stored log adds where a successful load published its table.
LOG_SCHEMA = T.StructType(
    AUDIT_SCHEMA.fields
    + [
        T.StructField("layer", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("layout", T.StringType(), True),
    ]
)

# A version that is a list of parts, as one row: where it lies and what it consists of.
LIST_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("version", T.StringType())])

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("process_name", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("rows_inserted", T.LongType(), True),
        T.StructField("succeeded", T.BooleanType(), True),
    ]
)


def _part() -> Column:
    """The part that holds a row."""
    return F.regexp_extract("_metadata.file_path", PART_PATH, 1).alias("part")


def folder_value(part: str) -> str:
    """The value of a part's first folder column."""
    return part.split("/")[1].split("=", 1)[1] if "/" in part else NO_VALUE


def _within(part: str, first: str | None, last: str | None) -> bool:
    """Whether a part's first folder value lies in a range; one without a value lies in none."""
    if not (first or last):
        return True
    value = folder_value(part)
    return value != NO_VALUE and (first or value) <= value <= (last or value)


def literal_frame(spark: SparkSession, schema: T.StructType, rows: list[tuple]) -> DataFrame:
    """A small frame of literal rows, built in the JVM (no Python worker)."""

    def one(row: tuple) -> DataFrame:
        return spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])

    if not rows:
        return one(tuple(None for _ in schema.fields)).limit(0)
    frame = one(rows[0])
    for row in rows[1:]:
        frame = frame.unionByName(one(row))
    return frame


class TableMissing(LookupError):
    """No version of the table has been published yet."""


class CheckFailed(RuntimeError):
    """A key check found violations in a freshly written table."""


@dataclass
class LoadResult:
    process_name: str
    table_name: str
    rows_inserted: int | None
    succeeded: bool
    error: str | None = None


# A check takes the freshly written table and returns its violations as rows
# with one text column, ``problem``; no rows means the check passes.
Check = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Layout:
    """How a table's files are arranged for pruning.

    ``partition_by`` columns become folders (filters on them skip folders);
    ``cluster_by`` range-partitions and sorts rows so each file and row
    group covers a narrow key range (filters on them skip row groups).
    Partition columns are derived from the data and dropped again on read.
    """

    partition_by: tuple[tuple[str, str], ...] = ()  # (folder column, SQL expression)
    cluster_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()  # columns with Parquet bloom filters for point lookups

    def describe(self) -> str:
        return ";".join([",".join(c for c, _ in self.partition_by), ",".join(self.cluster_by)])


NO_LAYOUT = Layout()

PARTS = "parts"  # layout of a version that is a list of parts
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # the folder of rows whose folder column is NULL
# The folder that holds a file, from the version's own on.
PART_PATH = r"/(v\d{6,}-[0-9a-f]{12}(?:/[^/]+)*)/[^/]+$"


@dataclass(frozen=True)
class Version:
    """What a published version of a table consists of."""

    parts: tuple[str, ...]  # folders below the table's own
    schema: T.StructType
    sources: dict[str, tuple[str, ...]] = field(default_factory=dict)  # parts of other tables it was derived from
    batches: tuple[str, ...] = ()  # deliveries it holds


@dataclass(frozen=True)
class Revision:
    """A change of a table: ``rows`` to add, after removing all rows with one of ``keys``.

    ``keys`` is a frame of distinct values of one column of the table, named
    like it; NULL is a value like any other.  ``folders`` are values of the
    first folder column whose rows are all removed, without reading them.
    Without either nothing is removed, and with ``whole`` everything is.
    """

    rows: DataFrame
    keys: DataFrame | None = None
    whole: bool = False
    sources: dict[str, tuple[str, ...]] = field(default_factory=dict)
    batches: tuple[str, ...] = ()
    folders: frozenset[str] = frozenset()


@dataclass(frozen=True)
class TableLoad:
    """One table to build and publish: what :meth:`Warehouse.publish` takes."""

    process: str
    layer: str
    table: str
    build: Callable[[], DataFrame | Revision]
    checks: tuple[Check, ...] = ()
    layout: Layout = NO_LAYOUT
    basis: str | None = None  # names the rows it is built from, to tell a failure that would only repeat


def _now() -> dt.datetime:
    """Wall-clock time in UTC to the millisecond, as the audit log stores it."""
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


class Warehouse:
    """Versioned tables and the audit log naming their current versions, under one storage root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.audit_path = f"{self.root}/logging/load_stats"
        # The log is created on first use, then read once per instance: this
        # process is the storage root's only writer, so it keeps the next
        # audit id and the published versions itself.
        self._create_if_missing(self.audit_path, LOG_SCHEMA)
        self._last_log_id: int | None = None
        self._versions: dict[tuple[str, str], tuple[int, str, str]] | None = None
        self._contents: dict[str, Version] = {}
        self._failures: dict[tuple[str, str], str] = {}
        # Loads of one layer may run in threads; ids, the log and the version
        # map are shared, so they change under this lock.
        self._lock = threading.RLock()

    # ------------------------------------------------------------ reading

    def _create_if_missing(self, path: str, schema: T.StructType) -> None:
        try:
            self.spark.read.schema(schema).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            literal_frame(self.spark, schema, []).write.mode("append").parquet(path)

    def _read_log(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def _log_rows(self) -> DataFrame:
        return self._read_log(self.audit_path, LOG_SCHEMA)

    def audit(self) -> DataFrame:
        """The audit log, one row per table load, oldest first."""
        return self._log_rows().select(*AUDIT_COLUMNS).orderBy("log_id")

    def versions(self) -> DataFrame:
        """Every version that a load published, numbered per table, with its place and whether readers get it now.

        Storage rules can retire what is not current.  Versions made of parts
        share them, so only their lists may go before all versions that name them.
        """
        order = Window.partitionBy("process_name", "table_name").orderBy("log_id")
        latest = F.max("log_id").over(Window.partitionBy("layer", "table_name"))
        return (
            self._log_rows()
            .where(F.col("path").isNotNull())
            .select(
                "process_name",
                "table_name",
                F.row_number().over(order).alias("version"),
                F.col("rows_inserted").alias("row_count"),
                (F.col("log_id") == latest).alias("is_current"),
                F.col("end_ts").alias("published_ts"),
                F.col("path").alias("location"),
            )
        )

    def _load_state(self) -> None:
        """Read the highest audit id and each table's published version in one pass."""
        per_table = self._log_rows().groupBy("process_name", "table_name").agg(
            F.max("log_id").alias("top"),
            F.max_by(
                F.struct("log_id", "layer", "path", "layout"),
                F.when(F.col("path").isNotNull(), F.col("log_id")),
            ).alias("v"),
            F.max_by(F.struct("layer", "path", "layout"), "log_id").alias("last"),
        )
        self._last_log_id, self._versions = 0, {}
        for r in per_table.collect():
            self._last_log_id = max(self._last_log_id, r["top"])
            if r["last"]["path"] is None and r["last"]["layout"]:
                self._failures[(r["last"]["layer"], r["table_name"])] = r["last"]["layout"]
            v = r["v"]
            if v is not None and v["path"] is not None:
                key = (v["layer"], r["table_name"])
                if key not in self._versions or self._versions[key][0] < v["log_id"]:
                    self._versions[key] = (v["log_id"], v["path"], v["layout"])

    def _published(self) -> dict[tuple[str, str], tuple[int, str, str]]:
        with self._lock:
            if self._versions is None:
                self._load_state()
            return self._versions

    def failed_on(self, layer: str, table: str) -> str | None:
        """What the table's last load was built from, if that load failed and named it."""
        self._published()
        return self._failures.get((layer, table))

    def current(self, layer: str, table: str) -> tuple[str, str] | None:
        """(path, layout) of the table's published version, or None."""
        found = self._published().get((layer, table))
        return (found[1], found[2]) if found else None

    def read(self, layer: str, table: str, first: str | None = None, last: str | None = None) -> DataFrame:
        """The published version of a table.

        ``first`` and ``last`` limit the rows to a range of its first folder
        column, such as the purchase month; other folders are not read.
        """
        found = self.current(layer, table)
        if found is None:
            raise TableMissing(f"{layer}.{table} has never been published")
        path, layout = found
        if layout == PARTS:
            version = self.version(layer, table)
            return self.read_parts(layer, table, [p for p in version.parts if _within(p, first, last)], version.schema)
        df = self.spark.read.parquet(path)
        folder_cols = [c for c in (layout or ";").split(";")[0].split(",") if c]
        if (first or last) and not folder_cols:
            raise ValueError(f"{layer}.{table} has no folders to choose from")
        if first:
            df = df.where(F.col(folder_cols[0]) >= first)
        if last:
            df = df.where(F.col(folder_cols[0]) <= last)
        return df.drop(*folder_cols) if folder_cols else df

    def read_parts(self, layer: str, table: str, parts: Sequence[str], schema: T.StructType) -> DataFrame:
        """The rows of some parts of a table."""
        if not parts:
            return literal_frame(self.spark, schema, [])
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{layer}/{table}/{p}" for p in parts])

    def version(self, layer: str, table: str) -> Version | None:
        """The parts of a table's published version, and what they were derived from."""
        found = self.current(layer, table)
        if found is None:
            return None
        path, layout = found
        if path not in self._contents:  # a published version never changes
            if layout == PARTS:
                self._read_lists()
            else:
                parts = self._folders(self.spark.read.parquet(path).select(_part()))
                self._contents[path] = Version(parts, self.read(layer, table).schema)
        return self._contents[path]

    def _read_lists(self) -> None:
        """Read what all published lists of parts name, in one job."""
        paths = [path for _, path, layout in self._published().values() if layout == PARTS and path not in self._contents]
        for row in self.spark.read.parquet(*paths).collect():
            stored = json.loads(row["version"])
            self._contents[row["path"]] = Version(
                tuple(stored["parts"]),
                T.StructType.fromJson(stored["schema"]),
                {name: tuple(parts) for name, parts in stored["sources"].items()},
                tuple(stored["batches"]),
            )

    @staticmethod
    def _folders(rows: DataFrame) -> tuple[str, ...]:
        """The distinct parts in a column ``part``."""
        return tuple(sorted(r["part"] for r in rows.select("part").distinct().collect()))

    def _next_log_id(self) -> int:
        with self._lock:
            if self._last_log_id is None:
                self._load_state()
            self._last_log_id += 1
            return self._last_log_id

    # ------------------------------------------------------------ writing

    def _log(self, log_id, process, table, rows, start, end, status, published=None) -> None:
        """Append one audit row; a failed load has no row count, duration or version."""
        duration = None
        if status == "SUCCESS":
            duration = Decimal(f"{(end - start).total_seconds():.2f}")
        layer, path, layout = published or (None, None, None)
        user = self.spark.sparkContext.sparkUser()
        row = (log_id, process, table, rows, start, end, duration, status, user, layer, path, layout)
        # In a folder of its own, as loads that end together would share a temporary one.
        literal_frame(self.spark, LOG_SCHEMA, [row]).write.parquet(f"{self.audit_path}/{log_id:06d}-{uuid.uuid4().hex[:12]}")

    def publish(
        self,
        process: str,
        layer: str,
        table: str,
        build: Callable[[], DataFrame | Revision],
        checks: tuple[Check, ...] = (),
        layout: Layout = NO_LAYOUT,
        log_id: int | None = None,
        basis: str | None = None,
    ) -> LoadResult:
        """Build, write, check and publish one table; log the outcome.

        ``build`` is called inside the guarded block so that errors raised
        while planning (a missing upstream table, a missing source file) are
        recorded like errors raised while writing.
        """
        if log_id is None:
            log_id = self._next_log_id()
        start = _now()
        clock = time.monotonic()
        try:
            built = build()
            path = f"{self.root}/{layer}/{table}/v{log_id:06d}-{uuid.uuid4().hex[:12]}"
            if isinstance(built, Revision):
                rows, published = self._revise(layer, table, built, path, checks, layout)
            else:
                rows, published = self._write(built, path, layout), (layer, path, layout.describe())
                self._check(path, checks)
        except Exception as exc:  # recorded in the audit log, then the next table loads
            end = max(_now(), start)
            message = str(exc) if str(exc).strip() else type(exc).__name__
            self._log(log_id, process, table, None, start, end, f"FAILED: {message}", (layer, None, basis))
            return LoadResult(process, table, None, False, message)
        end = start + dt.timedelta(milliseconds=round((time.monotonic() - clock) * 1000))
        self._log(log_id, process, table, rows, start, end, "SUCCESS", published)
        with self._lock:
            self._published()[(layer, table)] = (log_id, *published[1:])
        return LoadResult(process, table, rows, True)

    def _check(self, path: str, checks: tuple[Check, ...]) -> None:
        """Run all checks of a written table as one job, stopping at the first violation."""
        if checks:
            written = self.spark.read.parquet(path)
            found = reduce(DataFrame.unionByName, [check(written) for check in checks]).limit(1).collect()
            if found:
                raise CheckFailed(found[0]["problem"])

    def _revise(
        self, layer: str, table: str, revision: Revision, path: str, checks: tuple[Check, ...], layout: Layout
    ) -> tuple[int, tuple[str, str, str]]:
        """Write a revision's rows together with what stays of the parts it changes."""
        old = None if revision.whole else self.version(layer, table)
        parts = [p for p in old.parts if folder_value(p) not in revision.folders] if old else []
        rows = revision.rows
        schema = rows.schema
        if parts and revision.keys is not None:
            key = revision.keys.columns[0]
            keys = revision.keys.withColumnRenamed(key, "_key")
            known = self.read_parts(layer, table, parts, old.schema).select(key, _part())
            changed = self._folders(known.join(keys, known[key].eqNullSafe(keys["_key"]), "left_semi"))
            parts = [p for p in parts if p not in changed]
            if changed:
                held = self.read_parts(layer, table, changed, old.schema)
                rows = rows.unionByName(held.join(keys, held[key].eqNullSafe(keys["_key"]), "left_anti"))
        written = self._write(rows, path, layout)
        if written:
            self._check(path, checks)
            parts += self._folders(self.spark.read.parquet(path).select(_part()))
        listed = f"{path}-{PARTS}"
        version = {
            "parts": parts, "schema": json.loads(schema.json()), "sources": revision.sources, "batches": revision.batches,
        }
        literal_frame(self.spark, LIST_SCHEMA, [(listed, json.dumps(version))]).write.parquet(listed)
        self._contents[listed] = Version(tuple(parts), schema, revision.sources, revision.batches)
        return written, (layer, listed, PARTS)

    def publish_all(self, loads: list[TableLoad], parallel: int = 1) -> list[LoadResult]:
        """Publish independent tables, up to ``parallel`` at a time.

        Audit ids are taken in list order before any load starts, so they
        follow the load order whatever order the loads finish in.  Running
        several small tables at once keeps a large cluster busy instead of
        leaving it idle while one small table's job winds down.
        """
        ids = [self._next_log_id() for _ in loads]
        if parallel <= 1 or len(loads) <= 1:
            return [self._publish_load(load, log_id) for load, log_id in zip(loads, ids)]
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            futures = [pool.submit(self._publish_load, load, log_id) for load, log_id in zip(loads, ids)]
            return [f.result() for f in futures]

    def _publish_load(self, load: TableLoad, log_id: int) -> LoadResult:
        return self.publish(
            load.process, load.layer, load.table, load.build, load.checks, load.layout, log_id, load.basis
        )

    @staticmethod
    def _write(df: DataFrame, path: str, layout: Layout) -> int:
        """Write ``df`` to a new folder in the given layout; return the rows written.

        Rows are counted by an observation on the final write plan, above
        any range exchange, so the sampling pass of range partitioning does
        not count them twice.
        """
        for column, expression in layout.partition_by:
            df = df.withColumn(column, F.expr(expression))
        folders = [c for c, _ in layout.partition_by]
        order = folders + list(layout.cluster_by)
        if order:
            # Range partitioning balances tasks even when one month or key is
            # much larger than the others, and keeps each file's keys narrow.
            df = df.repartitionByRange(*order).sortWithinPartitions(*order)
        observed = Observation(f"rows_{uuid.uuid4().hex}")
        writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        # Ids are random digits, which only an entropy coder makes smaller.
        writer = writer.option("compression", "zstd")
        for column in layout.bloom_filters:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        if layout.bloom_filters:  # as large as a file's rows need, not 1 MB each
            writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
        if folders:
            writer = writer.partitionBy(*folders)
        writer.parquet(path)
        return int(observed.get["rows"])


def results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """Load outcomes as a DataFrame (one small row per table load)."""
    rows = [(r.process_name, r.table_name, r.rows_inserted, r.succeeded) for r in results]
    return literal_frame(spark, RESULT_SCHEMA, rows)
