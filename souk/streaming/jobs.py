"""Continuous ingestion with Structured Streaming.

Every job reads extract files as they land in a folder (any path or glob a
file stream source accepts), runs with ``trigger(availableNow=True)`` so a
call processes what has landed and stops, and keeps its progress in a
checkpoint folder.  Calling it again with the same checkpoint resumes where
it stopped: files already committed are not read again, and the sinks are
exactly-once (the file sink commits each batch in its own log; the upserting
sinks replace rows by key, so a replayed batch writes the same rows again).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import silver
from souk.operators.quality import TYPED_COLUMNS, is_valid
from souk.schemas import ORDER_ITEMS, ORDER_REVIEWS, ORDERS, Extract
from souk.session import configure
from souk.sources.extracts import csv_options

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream(spark: SparkSession, source: str, extract: Extract, fmt: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(extract.text_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        # A malformed row stops the stream before its batch commits; the file
        # is read again after it is fixed and the stream restarted.
        reader = reader.options(**csv_options(multiline=extract.source == "raw_order_reviews")).option("mode", "FAILFAST")
    return reader.format(fmt).load(source).select(*extract.columns)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def batch_time() -> Column:
    """The micro-batch's timestamp, the same for every row the batch writes."""
    return F.current_timestamp()


# ---------------------------------------------------------------- raw orders to bronze


def ingest_orders(
    spark: SparkSession, source: str, table: str, checkpoint: str, *, fmt: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Append newly landed order files to the bronze orders table, each row once."""
    configure(spark)
    rows = _stream(spark, source, ORDERS, fmt, max_files).withColumn(
        "ingestion_timestamp", batch_time().cast("timestamp_ntz")
    )
    _run(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table))
    return spark.read.parquet(table)


# ---------------------------------------------------------------- order lines to silver


def _parses(extract_source: str) -> Column:
    """True when every typed column of the row parses (NULLs pass)."""
    ok = F.lit(True)
    for col, kind in TYPED_COLUMNS[extract_source]:
        ok = ok & (F.col(col).isNull() | is_valid(F.col(col), kind))
    return ok


def order_items_to_silver(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, *,
    fmt: str = "parquet", max_files: int | None = None,
) -> DataFrame:
    """Type order lines as they land; unparsable rows go whole to a quarantine table.

    Two file-sink queries share the source definition, one per outcome, each
    with its own checkpoint, so both outputs are exactly-once.
    """
    configure(spark)
    lines = _stream(spark, source, ORDER_ITEMS, fmt, max_files).withColumn("_ok", _parses("raw_order_items"))
    good = silver.order_items(lines.where("_ok"), batch_time())
    bad = lines.where(~F.col("_ok")).drop("_ok").withColumn("rejected_at", batch_time())
    _run(good.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/typed").option("path", table))
    _run(bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/rejected").option("path", quarantine))
    return spark.read.parquet(table)


# ---------------------------------------------------------------- review de-duplication


def dedup_reviews(
    spark: SparkSession, source: str, table: str, checkpoint: str, *, fmt: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Append each distinct raw review row once, however far apart its copies land.

    ``dropDuplicates`` over all seven columns keeps one state entry per
    distinct row for the life of the stream (there is no time bound on how
    late a copy may come).  The state lives in RocksDB, on local disk with
    checkpointed changes, so it can grow beyond executor memory.
    """
    configure(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    rows = _stream(spark, source, ORDER_REVIEWS, fmt, max_files).dropDuplicates(list(ORDER_REVIEWS.columns))
    _run(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table))
    return spark.read.parquet(table)


# ---------------------------------------------------------------- daily order counts


def _daily() -> list[Column]:
    return [
        F.count("*").alias("orders"),
        F.count_if(F.col("is_late_int") == 1).alias("late"),
        F.count_if(F.col("delivered_customer_ts").isNotNull()).alias("delivered"),
    ]


def daily_order_counts(
    spark: SparkSession, source: str, table: str, checkpoint: str, *, fmt: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Orders, late and delivered orders per repaired purchase day, kept current.

    A streaming aggregation keeps the running counts per day in state (one
    row per calendar day), so a row arriving after newer days still lands in
    its own day.  Each micro-batch emits the days it changed with their full
    counts, tagged with the batch id, and appends them; the table is read as
    the newest row per day.  A replayed batch appends identical rows, so the
    result never double counts.
    """
    configure(spark)
    repaired = silver.orders(_stream(spark, source, ORDERS, fmt, max_files))
    day = F.to_date("purchase_ts")
    counts = repaired.groupBy(day.alias("day")).agg(*_daily())

    def append_changed_days(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(table)

    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_changed_days)
    )
    return read_daily_counts(spark, table)


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current daily counts: the newest emitted row of each day."""
    latest = F.max_by(F.struct("orders", "late", "delivered"), "batch_id")
    return spark.read.parquet(table).groupBy("day").agg(latest.alias("c")).select(
        "day", "c.orders", "c.late", "c.delivered"
    )


def daily_order_counts_watermarked(
    spark: SparkSession, source: str, table: str, checkpoint: str, *, lateness: str = "3 days",
    fmt: str = "parquet", max_files: int | None = None,
) -> DataFrame:
    """Daily counts that close each day once the stream's event time passes it.

    The watermark trails the latest purchase time seen by ``lateness``; a day
    is written once, when the watermark passes its end, and rows arriving
    later than that are dropped.  State holds only the open days.
    """
    configure(spark)
    repaired = silver.orders(_stream(spark, source, ORDERS, fmt, max_files)).withColumn(
        "event_ts", F.col("purchase_ts").cast("timestamp")
    )
    counts = (
        repaired.withWatermark("event_ts", lateness)
        .groupBy(F.window("event_ts", "1 day").alias("w"))
        .agg(*_daily())
        .select(F.to_date("w.start").alias("day"), "orders", "late", "delivered")
    )
    _run(counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", table))
    return spark.read.parquet(table)
