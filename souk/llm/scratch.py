"""Intermediate results kept as tables in the shared checkpoint folder.

A written table cuts the lineage, survives the loss of executors, and is
computed once however often it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from souk.session import scratch_path


def settled(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read from there."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
