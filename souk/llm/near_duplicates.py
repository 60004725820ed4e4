"""Near-duplicate documents by MinHash banding, with exact confirmation.

1. Every text becomes the set of its word shingles.  Texts with equal sets
   form one class, represented by its smallest id, so masses of copies cost
   one row from here on.
2. A class gets many universal hash minima over its set.  Minima are banded;
   two sets of similarity 0.8 miss each other in all 32 bands of 5 with a
   probability below 4e-6.
3. In each band bucket every class is paired with one centre (never all
   pairs): the class that shares most buckets with others, which is the least
   altered of a group of near copies.  Pairs whose signatures agree well enough
   are confirmed on the full sets.  Components follow by alternating large-star
   and small-star.
4. Classes that share a bucket but ended in another component than its centre
   may still be linked to other classes of the bucket.  Shingles that no other
   class has bound their similarity to anything, which leaves few pairs; these
   are confirmed too, so no link between two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.components import connected_components
from souk.llm.scratch import settled
from souk.llm.words import lower_ascii, run_hashes, split_words, text_slices, word_hashes

_BANDS, _ROWS = 32, 5
_MINIMA = _BANDS * _ROWS
_RANDOM = np.random.default_rng(11)
_MULTIPLIERS = _RANDOM.integers(0, 2**32, _MINIMA, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, _MINIMA, dtype=np.uint64).astype(np.uint32)
# Signatures estimate the similarity with a standard error of about 0.032;
# pairs are dropped unread only more than five errors below the threshold.
_SLACK = 0.16
# Sets are also counted in this many parts by hash, which bounds what two of them can share.
_PARTS = 32


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of rows: the sorted distinct shingles of all rows, and each row's range in them."""
    for _, _, data, offsets in text_slices(column):
        data = lower_ascii(data)
        words = split_words(data, offsets)
        last = words.last()
        shingles = run_hashes(word_hashes(data, words), last, size)
        at = np.arange(len(shingles))
        # A row with fewer words than a shingle has its whole sequence as the only one.
        whole = (at + size <= last) | (at == words.bounds[words.rows])
        rows, shingles = words.rows[whole], shingles[whole]
        order = np.lexsort((shingles, rows))
        rows, shingles = rows[order], shingles[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1])
        yield shingles[new], np.searchsorted(rows[new], np.arange(len(offsets)), "left")


def _minima(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Universal hash minima of every row with a non-empty set, one row each."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), _MINIMA), dtype=np.uint32)
    for i in range(_MINIMA if len(starts) else 0):
        out[:, i] = np.minimum.reduceat(folded * _MULTIPLIERS[i] + _OFFSETS[i], starts)
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a two-dimensional array."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(rows))]
    )


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first = batch.column(0), 0
            for shingles, bounds in _shingle_sets(batch.column(1), size):
                counts = np.diff(bounds)
                filled = np.flatnonzero(counts)
                minima = _minima(shingles, bounds)
                sums = np.zeros((len(counts), 2), dtype=np.uint64)
                if len(filled):
                    sums[filled, 0] = np.add.reduceat(shingles, bounds[:-1][filled])
                    sums[filled, 1] = np.bitwise_xor.reduceat(
                        shingles * np.uint64(0x9E3779B97F4A7C15), bounds[:-1][filled]
                    )
                whole = np.zeros((len(counts), _MINIMA), dtype=np.uint32)
                whole[filled] = minima
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(counts)), pa.array(counts.astype(np.int64)), _binary(sums), _binary(whole)],
                    ["doc_id", "n_shingles", "set_id", "minima"],
                )
                first += len(counts)

    return describe


_SETS = "doc_id long, shingles array<long>, parts array<int>"


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for shingles, bounds in _shingle_sets(batch.column(1), size):
                values = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
                part = np.repeat(np.arange(len(values)), np.diff(bounds)) * _PARTS + (shingles % _PARTS).astype(np.int64)
                counts = np.bincount(part, minlength=len(values) * _PARTS)
                parts = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(values) + 1, dtype=np.int32) * _PARTS), pa.array(counts.astype(np.int32))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(values)), values, parts], ["doc_id", "shingles", "parts"]
                )
                first += len(values)

    return sets


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(5).integers(1, 2**63, (_BANDS, _ROWS), dtype=np.int64).astype(np.uint64)
    factors |= np.uint64(1)
    for batch in batches:
        if not batch.num_rows:
            continue
        minima = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint32)
        bands = minima.reshape(batch.num_rows, _BANDS, _ROWS).astype(np.uint64)
        keys = (bands * factors + (bands >> np.uint64(7)) * factors[:, ::-1]).sum(axis=2, dtype=np.uint64)
        keys ^= np.arange(_BANDS, dtype=np.uint64) << np.uint64(58)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), _BANDS))), pa.array(keys.ravel().view(np.int64))],
            ["doc_id", "bucket"],
        )


def _agreement(threshold: float):
    """Keep pairs whose signatures agree in at least the share ``threshold``."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint32).reshape(-1, _MINIMA)
                for i in (2, 3)
            )
            keep = (left == right).mean(axis=1) >= threshold
            yield batch.select([0, 1]).filter(pa.array(keep))

    return agree


def _confirmed(pairs: DataFrame, minima: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of class ids whose full shingle sets are similar enough."""
    likely = settled(
        pairs.join(minima.toDF("a", "left"), "a")
        .join(minima.toDF("b", "right"), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(_agreement(percent / 100 - _SLACK), "a long, b long"),
        "likely-pairs",
    )
    wanted = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    sets = settled(
        docs.join(wanted, "doc_id").select("doc_id", "text").mapInArrow(_sets(size), _SETS).drop("parts"),
        "shingle-sets",
    )
    shared = F.size(F.array_intersect("left", "right"))
    united = F.size("left") + F.size("right") - shared
    return (
        likely.join(sets.toDF("a", "left"), "a")
        .join(sets.toDF("b", "right"), "b")
        .where(shared * 100 >= united * percent)
        .select("a", "b")
    )


def _with_centres(buckets: DataFrame) -> DataFrame:
    """Rows of buckets with several classes, with the class that meets most others as ``centre``."""
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = settled(buckets.join(sizes, "bucket"), "bucket-sizes")
    met = shared.groupBy("doc_id").agg(F.sum("n").alias("met"))
    centres = (
        shared.join(met, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("met", (-F.col("doc_id")).alias("negative"))).alias("most"))
        .select("bucket", (-F.col("most.negative")).alias("centre"))
    )
    return shared.join(centres, "bucket").select("bucket", "centre", "doc_id")


def _pairs_across(placed: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) that share a bucket, lie in different components and can be similar enough.

    Only buckets with a class outside the component of their centre count.
    Two sets share at most the shingles that each has in common with any other
    class of those buckets.  With ``c`` such shingles of ``n``, a partner has at
    most ``c * (100 + percent) / percent - n`` shingles and at least
    ``n * percent / 100``; most altered copies have no partner at all.  The
    others meet only the classes of those sizes, and the same bound taken over
    parts of the sets sorts out nearly all pairs that are not similar.
    """
    apart = F.col("component") != F.col("centre_component")
    split = placed.where(apart).select("bucket").distinct()
    members = settled(placed.join(split, "bucket").withColumn("apart", apart), "split-buckets")
    wanted = members.select("doc_id").distinct()
    sets = settled(
        docs.join(wanted, "doc_id").select("doc_id", "text").mapInArrow(_sets(size), _SETS),
        "shingle-sets",
    )
    part = F.pmod("shingle", F.lit(_PARTS))
    alone = (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.first("doc_id").alias("doc_id"))
        .where("n = 1")
        .groupBy("doc_id")
        .agg(F.array(*[F.count_if(part == k).cast("int") for k in range(_PARTS)]).alias("alone"))
    )
    least = F.ceil(F.col("n") * percent / 100)
    most = F.floor(F.col("common") * (100 + percent) / percent) - F.col("n")
    sized = settled(
        sets.select("doc_id", "parts", F.size("shingles").cast("long").alias("n"))
        .join(alone, "doc_id", "left")
        .withColumn("parts", F.when(F.col("alone").isNull(), F.col("parts")).otherwise(F.zip_with("parts", "alone", lambda a, b: a - b)))
        .withColumn("common", F.aggregate("parts", F.lit(0).cast("long"), lambda total, n: total + n))
        .select("doc_id", "n", "parts", least.alias("least"), most.alias("most"))
        .where("least <= most"),
        "partner-sizes",
    )

    def step(n: Column) -> Column:
        """Sizes in steps of about 2%."""
        return F.floor(F.log(n.cast("double")) * 50)

    sides = ("doc_id", "component", "n", "parts", "least", "most")
    shared = sum((F.least(F.col("x_parts")[k], F.col("y_parts")[k]) for k in range(_PARTS)), F.lit(0))
    able = members.join(sized, "doc_id").where("NOT is_centre")
    left = able.where("apart").select(
        "bucket",
        F.explode(F.sequence(step(F.col("least")), step(F.col("most")))).alias("step"),
        *[F.col(c).alias(f"x_{c}") for c in sides],
    )
    right = able.select(
        "bucket",
        step(F.col("n")).alias("step"),
        *[F.col(c).alias(f"y_{c}") for c in sides],
    )
    return (
        left.join(right, ["bucket", "step"])
        .where("x_component != y_component AND y_n BETWEEN x_least AND x_most AND x_n BETWEEN y_least AND y_most")
        .where(shared * (100 + percent) >= (F.col("x_n") + F.col("y_n")) * percent)
        .select(F.least("x_doc_id", "y_doc_id").alias("a"), F.greatest("x_doc_id", "y_doc_id").alias("b"))
        .distinct()
    )


def _merged(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` after joining the components that ``links`` connect; only component ids are linked anew."""
    for end in ("a", "b"):
        links = (
            links.join(found.toDF(end, "label"), end, "left")
            .withColumn(end, F.coalesce("label", end))
            .drop("label")
        )
    joined = connected_components(links, "a", "b").toDF("component", "smaller")
    moved = found.join(joined, "component", "left").select("node", F.coalesce("smaller", "component").alias("component"))
    return moved.unionByName(joined.toDF("node", "component"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of at least ``percent`` / 100.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored.  Words are
    separated by white space and compared with A-Z lower-cased.  Returns per
    row ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id
    reachable over links) and ``kept`` (doc_id = component_id).  A NULL, empty
    or blank text has no shingles and stays alone; a row without an id has no
    component and is kept.  Rows that repeat an id are described each by their
    own text.  Pairs are confirmed on full sets.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = settled(
        docs.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, set_id binary, minima binary"),
        "shingle-minima",
    )
    usable = described.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = settled(
        usable.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("minima").alias("minima")), "set-classes"
    )
    buckets = settled(
        classes.select("doc_id", "minima").mapInArrow(_band_keys, "doc_id long, bucket long"), "band-buckets"
    )
    in_shared = settled(_with_centres(buckets), "shared-buckets")
    around = in_shared.where("centre != doc_id").select(
        F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b")
    )
    # Only classes that share a bucket are ever compared.  Their texts are sorted out once, by a
    # shuffle at every size: a broadcast of their ids would grow with the corpus.
    shared_ids = in_shared.select("doc_id").distinct()
    texts = settled(docs.join(shared_ids.hint("shuffle_hash"), "doc_id").select("doc_id", "text"), "shared-texts")
    minima = settled(classes.join(shared_ids, "doc_id").select("doc_id", "minima"), "shared-minima")
    links = settled(_confirmed(around.distinct(), minima, texts, shingle_words, percent), "near-links")
    found = connected_components(links, "a", "b")

    label = found.toDF("doc_id", "component")
    placed = settled(
        in_shared.join(label, "doc_id", "left")
        .join(label.toDF("centre", "centre_component"), "centre", "left")
        .select(
            "bucket",
            "doc_id",
            F.coalesce("component", "doc_id").alias("component"),
            (F.col("centre") == F.col("doc_id")).alias("is_centre"),
            F.coalesce("centre_component", "centre").alias("centre_component"),
        ),
        "placed-buckets",
    )
    across = _pairs_across(placed, texts, shingle_words, percent)
    more = settled(_confirmed(across, minima, texts, shingle_words, percent), "near-links")
    if not more.isEmpty():
        found = _merged(found, more)

    component = F.coalesce("component", "class_id", "doc_id")
    return (
        described.select("doc_id", "n_shingles", "set_id")
        .join(classes.select("set_id", F.col("doc_id").alias("class_id")), "set_id", "left")
        .join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
            F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
        )
    )
