"""Connected components by alternating large-star and small-star steps.

Every node hangs itself and its neighbours below the smallest node it knows.
Large-star does so for the neighbours above a node, small-star for those
below; alternating them turns each component into a star around its smallest
node in a number of steps that grows with the logarithm of its size.  All
steps are grouped minima and joins on node ids, so no component is ever held
in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.scratch import settled


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("node"), F.col("below")).unionByName(
        edges.select(F.col("below").alias("node"), F.col("node").alias("below"))
    )
    least = both.groupBy("node").agg(F.least(F.first("node"), F.min("below")).alias("least"))
    above = both.where(F.col("below") > F.col("node"))
    return above.join(least, "node").select(F.col("below").alias("node"), F.col("least").alias("below")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("below").alias("least"))
    moved = edges.join(least, "node").where(F.col("below") != F.col("least"))
    return (
        moved.select(F.col("below").alias("node"), F.col("least").alias("below"))
        .unionByName(least.select("node", F.col("least").alias("below")))
        .distinct()
    )


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest reachable id of every node of ``links``.

    ``a`` and ``b`` name the two ends of each link.  Links from a node to
    itself and with a NULL end are ignored.  Returns ``node`` and
    ``component``; the smallest node of a component is not listed, as it is
    its own component.
    """
    edges = settled(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("below"))
        .distinct(),
        "component-links",
    )
    mark = [F.count("*"), F.bit_xor(F.xxhash64("node", "below"))]
    before = edges.agg(*mark).first()
    while before[0]:
        edges = settled(_small_star(_large_star(edges)), "component-links")
        after = edges.agg(*mark).first()
        if after == before:
            break
        before = after
    return edges.select("node", F.col("below").alias("component"))
