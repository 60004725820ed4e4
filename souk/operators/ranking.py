"""Exact global rank counts without a single-task window.

``Window.orderBy(x)`` with no partition key sorts every row in one task.  For
a measure with one value per person that does not scale, so the count of
rows with a strictly smaller value is computed as a distributed prefix sum:

1. collapse each measure to its distinct values with their row counts (a
   partial aggregation, so repeated values never pile up in one task);
2. range-partition the distinct (measure, value) pairs and sort each
   partition; the range exchange orders partitions, so partition ``i`` only
   holds pairs below those of partition ``i + 1``;
3. checkpoint that layout to the shared checkpoint folder, which fixes each
   pair's partition even if tasks are retried on other executors;
4. add up the counts of the same measure in earlier partitions (one number
   per partition and measure) and of smaller values inside the own partition.

Several measures are ranked in one pass by stacking them as (measure, value)
rows, so the layout is built and checkpointed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.session import ensure_checkpoint_dir


def strictly_lower_counts(
    df: DataFrame, measures: list[str], value_type: str = "decimal(38,2)", partitions: int | None = None
) -> DataFrame:
    """For each measure column and each of its distinct non-NULL values, the
    number of rows of ``df`` with a strictly smaller value of that measure.

    Returns columns ``measure`` (the column name), ``value`` (cast to
    ``value_type``, which must order every measure exactly) and ``lower``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(value_type).alias("value")) for m in measures])
        ).alias("m")
    ).select("m.measure", "m.value")
    distinct_values = stacked.where(F.col("value").isNotNull()).groupBy("measure", "value").agg(
        F.count("*").alias("_n")
    )
    laid_out = (
        distinct_values.repartitionByRange(partitions, "measure", "value")
        .sortWithinPartitions("measure", "value")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = laid_out.groupBy("measure", "_part").agg(F.sum("_n").alias("_part_n"))
    # One row per partition and measure: the running total over them is tiny.
    earlier = Window.partitionBy("measure").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("measure", "_part", F.coalesce(F.sum("_part_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part", "measure").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    local = laid_out.select("measure", "_part", "value", F.coalesce(F.sum("_n").over(within), F.lit(0)).alias("_local"))
    return local.join(before, ["measure", "_part"]).select(
        "measure", "value", (F.col("_offset") + F.col("_local")).cast("long").alias("lower")
    )
