"""Merkle manifest of a table: one digest for all rows, and what proves each row.

Every row is a leaf.  The leaves of a group (such as a source) form a tree in
key order, ``fanout`` neighbours to a parent, and the group roots form the
tree above them, whose root stands for the whole table.

SHA-256 reads its input from left to right.  So a parent keeps a copy of its
hash state before every child.  To see what the root would be with another
value in one place, folding resumes the state before that place with the new
value and the siblings to its right; what lies to the left is never read again.

The trees are cut into blocks of ``fanout ** DEPTH`` neighbours.  A first pass
reduces each block to its top node, until every tree is down to one; a second
one hands the siblings on the way to the root back down, block by block.  No
task holds more than one block, however large a group is.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from souk.llm.scratch import settled

DEPTH = 3  # levels of a tree reduced in one block
DIGEST = 64  # characters of a digest in hexadecimal

# Siblings on the way to the root, nearest level first: digests left and right of the way.
WAY = "array<struct<before:string,after:string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 of the values of a row: each '-' if NULL, else its UTF-8 length, ':' and itself."""

    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


class Parent:
    """A parent node with its hash state before each child."""

    def __init__(self, children: list[bytes]):
        self.joined = b"".join(children)
        self.states = []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        return self.joined[: DIGEST * slot], self.joined[DIGEST * (slot + 1) :]

    def resumed(self, slot: int, child: bytes) -> bytes:
        """The parent's digest with ``child`` in place of its own in ``slot``."""
        return _finished(self.states[slot], child, self.joined[DIGEST * (slot + 1) :])


def _finished(state, child: bytes, after: bytes) -> bytes:
    state = state.copy()
    state.update(child)
    state.update(after)
    return state.hexdigest().encode()


def _levels(digests: list[bytes], size: int, fanout: int) -> list[list[Parent]]:
    """Parents of a block, level by level, in a tree of ``size`` nodes."""
    levels = []
    while size > 1 and len(levels) < DEPTH:
        levels.append([Parent(digests[i : i + fanout]) for i in range(0, len(digests), fanout)])
        digests = [p.digest for p in levels[-1]]
        size = -(-size // fanout)
    return levels


def _block(nodes: pa.Table, fanout: int) -> tuple[pa.Table, list[bytes], list[list[Parent]]]:
    nodes = nodes.sort_by("place")
    digests = [d.encode() for d in nodes["digest"].to_pylist()]
    return nodes, digests, _levels(digests, nodes["size"][0].as_py(), fanout)


def _top(nodes: pa.Table, fanout: int) -> pa.Table:
    """The one node a block is reduced to."""
    nodes, digests, levels = _block(nodes, fanout)
    width = fanout**DEPTH
    return pa.table(
        {
            "tree": nodes["tree"][:1],
            "place": [nodes["place"][0].as_py() // width],
            "size": [-(-nodes["size"][0].as_py() // width)],
            "digest": [levels[-1][0].digest.decode() if levels else digests[0].decode()],
        }
    )


def _ways(nodes: pa.Table, above: pa.Table, fanout: int) -> pa.Table:
    """The way from each node of a block to the top of its tree and on."""
    nodes, digests, levels = _block(nodes, fanout)
    rest = above["way"][0].as_py()
    ways = []
    for place in range(len(digests)):
        own = []
        for parents in levels:
            place, slot = divmod(place, fanout)
            before, after = parents[place].siblings(slot)
            own.append({"before": before.decode(), "after": after.decode()})
        ways.append(own + rest)
    side = pa.struct([("before", pa.string()), ("after", pa.string())])
    top = pa.array([above["top"][0].as_py()] * len(digests))
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "way": pa.array(ways, pa.list_(side)), "top": top})


def _folded(nodes: pa.Table, above: pa.Table, fanout: int) -> pa.Table:
    """Digest of each leaf's siblings up to the root, and the root with the leaf's replacement."""
    nodes, digests, levels = _block(nodes, fanout)
    rest = [(w["before"].encode(), w["after"].encode()) for w in above["way"][0].as_py()]
    states = [hashlib.sha256(before) for before, _ in rest]
    proofs, roots = [], []
    for place, digest in enumerate(nodes["replacement"].to_pylist()):
        digest = digest.encode()
        proof = hashlib.sha256()
        for parents in levels:
            place, slot = divmod(place, fanout)
            for side in parents[place].siblings(slot):
                proof.update(side)
            digest = parents[place].resumed(slot, digest)
        for state, (before, after) in zip(states, rest):
            proof.update(before)
            proof.update(after)
            digest = _finished(state, digest, after)
        proofs.append(proof.hexdigest())
        roots.append(digest.decode())
    top = pa.array([above["top"][0].as_py()] * len(digests))
    return pa.table(
        {"key": nodes["key"], "leaf": nodes["digest"], "subroot": top, "proof_sha256": proofs, "folded_root": roots}
    )


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree``, counted from 0, and its ``size``.

    Rows are sorted in ranges, so a tree may span many tasks; the places follow
    from the number of rows that each range holds of each tree.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    laid = settled(ranged.withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    laid = laid.withColumn("_part", F.shiftright("_at", 33))  # the id's upper bits number the range
    runs = laid.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        "tree",
        "_part",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("size"),
    )
    return (
        laid.join(starts, ["tree", "_part"])
        .withColumn("place", F.col("_at") + F.col("_shift"))
        .drop("_part", "_at", "_shift")
    )


def _blocks(nodes: DataFrame, fanout: int) -> GroupedData:
    """Nodes grouped by tree and by the first place of their block."""
    return nodes.groupBy("tree", (F.col("place") - F.col("place") % fanout**DEPTH).alias("first"))


def _layers(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The numbered nodes, the tops of their blocks, and so on until every tree is one node."""
    layers = [nodes]
    while len(layers) == 1 or layers[-1].where("size > 1").head(1):
        blocks = _blocks(layers[-1].select("tree", "place", "size", "digest"), fanout)
        tops = blocks.applyInArrow(
            lambda nodes: _top(nodes, fanout), "tree string, place long, size long, digest string"
        )
        layers.append(settled(tops, "manifest-layer"))
    return layers


def _down(nodes: DataFrame, ways: DataFrame, fanout: int, handle, schema: str) -> DataFrame:
    """Hand each block of ``nodes`` the way of its top."""
    above = ways.groupBy("tree", (F.col("place") * fanout**DEPTH).alias("first"))
    return _blocks(nodes, fanout).cogroup(above).applyInArrow(lambda own, way: handle(own, way, fanout), schema)


def dataset_manifest(
    rows: DataFrame, key: str, group: str, leaf: str, replacement: str | None = None, fanout: int = 16
) -> DataFrame:
    """Prove every row of ``rows`` against the root of all rows.

    ``leaf`` names each row's digest (see :func:`row_digest`).  The leaves of
    each ``group`` ascend by ``key``, and the groups by their UTF-8 bytes; NULL
    comes first in both.  Rows with equal keys stand in the order of their
    digests, so every repeated row has its own leaf.

    Returns one row per row: ``key``, ``leaf``, ``subroot`` (of the group),
    ``root``, ``proof_sha256`` (digest of the siblings on the way to the root)
    and ``folded_root``: what the root would be with the column ``replacement``
    in place of the leaf, where that is not NULL.  No rows give no rows.
    """
    # A text that sorts like the group, with NULL first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    changed = F.coalesce(F.col(replacement), F.col(leaf)) if replacement else F.col(leaf)
    leaves = rows.select(
        F.col(key).alias("key"), tree.alias("tree"), F.col(leaf).alias("digest"), changed.alias("replacement")
    )
    lower = _layers(numbered(settled(leaves, "manifest-leaves"), "key", "digest"), fanout)
    groups = lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    upper = _layers(numbered(groups, "group"), fanout)
    root = upper[-1].first()

    way_schema = f"tree string, place long, way {WAY}, top string"
    ways = upper[-1].select("tree", "place", F.array().cast(WAY).alias("way"), F.col("digest").alias("top"))
    for nodes in reversed(upper[:-1]):
        ways = settled(_down(nodes, ways, fanout, _ways, way_schema), "manifest-ways")
    subroots = upper[0].select("place", "group", "digest")
    ways = ways.join(subroots, "place").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "way", F.col("digest").alias("top")
    )
    for nodes in reversed(lower[1:-1]):
        ways = settled(_down(nodes, ways, fanout, _ways, way_schema), "manifest-ways")
    key_type = rows.schema[key].dataType.simpleString()
    schema = f"key {key_type}, leaf string, subroot string, proof_sha256 string, folded_root string"
    return _down(lower[0], ways, fanout, _folded, schema).select(
        F.col("key").alias(key),
        "leaf",
        "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"),
        "proof_sha256",
        "folded_root",
    )
