"""Stable assignment of rows to shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone, and no ring
or lookup table is kept.  The hash walks through a row's own sequence of
growing shard numbers and stops at the last one below the shard count, so
going from n to n + 1 shards moves a row only if n itself is the next number
of its sequence: about 1 / (n + 1) of the rows, all into the new shard.

Everything is a Spark expression; rows are never sent to Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key jumps about ln(n) times below n shards.  For any n up to 2**31 (a mean
# of 21 jumps) more than this many has a probability below 1e-30.
_MOST_JUMPS = 96


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key`` (any hashable type) in 0 .. ``shards`` - 1.

    A NULL key hashes like any other value, so all NULL keys share a shard.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        at = state["candidate"]
        # 1 .. 2**31, drawn from the key and the shard it would leave
        draw = F.shiftrightunsigned(F.xxhash64(key, at), 33) + F.lit(1)
        onward = F.floor((at + F.lit(1)) * F.lit(2.0**31) / draw).cast("long")
        return F.when(
            at < F.lit(shards), F.struct(at.alias("shard"), onward.alias("candidate"))
        ).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("candidate"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, _MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def number_within(
    df: DataFrame, group: str, order: list[str], name: str = "slot", rows_per_range: int = 4000
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps inside each value of ``group``.

    A group may hold any share of the rows.  It is cut into hash ranges of
    about ``rows_per_range`` rows, each numbered by itself and shifted by the
    sizes of the ranges before it.  The result depends on the rows alone, not
    on how they are partitioned, so a recomputed task yields the same numbers.
    Rows equal in all of ``order`` are interchangeable.
    """
    ranges = max(1, math.ceil(df.count() / rows_per_range))
    ranged = df.withColumn("_range", F.pmod(F.xxhash64(*order), F.lit(ranges)))
    sizes = ranged.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    own = Window.partitionBy(group, "_range").orderBy(*order)
    return (
        ranged.withColumn("_row", F.row_number().over(own) - 1)
        .join(offsets, [group, "_range"])
        .withColumn(name, (F.col("_offset") + F.col("_row")).cast("long"))
        .drop("_range", "_row", "_offset")
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document in one of ``shards`` shards by its ``doc_id``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; 1 for
    a NULL or empty text), ``text_crc32`` (0 for those), ``law`` (always
    ``key``), ``shard``, ``slot`` (gapless within the shard) and
    ``grown_shard`` (the shard with one shard more).  Repeated ids stay
    separate rows in one shard; an empty table gives an empty result.
    """
    content = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = docs.select(
        "doc_id",
        (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return number_within(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def write_shards(df: DataFrame, path: str, shards: int, key: str = "doc_id", files_per_shard: int = 1) -> None:
    """Write ``df`` as Parquet under ``path``, one folder ``shard=<n>`` per shard.

    ``files_per_shard`` spreads a shard's rows over that many tasks.
    """
    placed = df.withColumn("shard", jump_shard(F.col(key), shards))
    part = F.pmod(F.xxhash64(key), F.lit(files_per_shard))
    placed.repartition(shards * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)
