"""Ranked lexical search: the best documents for every query text, scored in integers.

A document is a vector of term impacts and a query one of term weights; the
score is their inner product.  As in the LEMP method, the vectors are ordered
by length and searched in buckets of similar length:

* a bucket is left out for a query whose best ``k`` scores so far are higher
  than the product of the lengths can be (Cauchy-Schwarz);
* inside a bucket, the query's rarest terms give each document's part of the
  score; the lengths of what is left of both vectors bound the rest;
* only documents whose bound reaches the query's ``k``-th best score are scored,
  exactly, in 64-bit integers.

Queries are taken in blocks of bounded size, and only their terms are kept of
the documents.  Every task hands on at most ``k`` documents per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from souk.llm.scratch import settled
from souk.llm.words import IS_MARK, lower_ascii, split_words, text_slices, word_hashes

BLOCK_BYTES = 4_000_000  # text of the queries searched at a time
LAST = np.iinfo(np.int64).max  # stands for a missing document id, which ranks last
SLACK = 1 + 1e-9  # keeps rounding from lowering a bound
FOCUS = 0.15  # share of a query's squared length that is left to the bound


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with the hashes of their terms and the row of each term.

    Terms are told apart by 64-bit hashes of their bytes.
    """
    for first, end, data, offsets in text_slices(texts):
        data = lower_ascii(data)
        words = split_words(data, offsets, IS_MARK)
        yield first, end, word_hashes(data, words), words.rows


class _Queries:
    """A block of query texts as sparse vectors over their own terms."""

    def __init__(self, rows: list[tuple]):
        self.ids = [item for item, _ in rows]
        owners, hashes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
        for first, _, found, places in _terms(pa.array([text for _, text in rows], pa.string())):
            owners.append(places + first)
            hashes.append(found)
        self.hashes, terms = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs, self.repeats = np.unique(
            np.concatenate(owners) * max(len(self.hashes), 1) + terms, return_counts=True
        )
        self.owners, self.terms = np.divmod(pairs, max(len(self.hashes), 1))
        self.bounds = np.searchsorted(self.owners, np.arange(len(rows) + 1))

    def counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number of terms of each document, and how often it holds each query term."""
        for batch in batches:
            for first, end, hashes, rows in _terms(batch.column(1)):
                at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
                known = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), dtype=bool)
                pairs, counts = np.unique(
                    rows[known].astype(np.int64) * len(self.hashes) + at[known], return_counts=True
                )
                owners, terms = np.divmod(pairs, max(len(self.hashes), 1))
                offsets = np.searchsorted(owners, np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column(0)[first:end],
                        "n": np.bincount(rows, minlength=end - first),
                        "terms": pa.ListArray.from_arrays(offsets, pa.array(terms.astype(np.int32))),
                        "counts": pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
                    }
                )


@dataclass
class _Index:
    """Weights of the query terms in a corpus, and the sizes that impacts depend on."""

    queries: _Queries
    documents: int
    length: int
    weights: np.ndarray

    def impacts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents as impact vectors with their lengths."""
        for batch in batches:
            counts = batch.column(3)
            offsets = _offsets(counts)
            tf = np.asarray(counts.flatten(), dtype=np.int64)
            terms = np.asarray(batch.column(2).flatten())
            n = np.asarray(batch.column(1), dtype=np.int64)
            sizes = 100 - 25 + 25 * n * self.documents // self.length
            impacts = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(sizes, np.diff(offsets)))
            lengths = np.sqrt(_sums(self.weights[terms] * impacts.astype(np.float64) ** 2, offsets))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "length": lengths,
                    "terms": batch.column(2),
                    "impacts": pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(impacts.astype(np.int32))),
                }
            )

    def best(self, batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
        """The ``k`` best documents for each query among vectors ordered by falling length."""
        queries = self.queries
        found = _Best(len(queries.ids), k)
        # Both vectors carry the square root of the weight, so their product carries the weight.
        parts = queries.repeats * np.sqrt(self.weights[queries.terms])
        lengths = np.sqrt(_sums(parts**2, queries.bounds))
        focus = [self._focus(parts[a:b], queries.terms[a:b]) for a, b in zip(queries.bounds, queries.bounds[1:])]
        dense = np.zeros(len(queries.hashes), dtype=np.int64)
        size = 256
        for batch in batches:
            first = 0
            while first < batch.num_rows:
                bucket = _Bucket(batch.slice(first, size), self.weights)
                first, size = first + size, min(2 * size, 8192)
                for q in np.flatnonzero(lengths * bucket.lengths[0] * SLACK >= np.maximum(found.least, 1)):
                    own = slice(queries.bounds[q], queries.bounds[q + 1])
                    rows = bucket.candidates(*focus[q], found.least[q])
                    if len(rows):
                        dense[queries.terms[own]] = queries.repeats[own] * self.weights[queries.terms[own]]
                        found.add(q, bucket.ids[rows], bucket.scores(rows, dense))
                        dense[queries.terms[own]] = 0
        yield found.rows()

    @staticmethod
    def _focus(parts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """A query's greatest coordinates, and the length of the others."""
        order = np.argsort(-parts, kind="stable")
        left = np.append(np.cumsum((parts[order] ** 2)[::-1])[::-1], 0.0)  # squared length from each place on
        n = int(np.argmax(left <= FOCUS * left[0]))
        return terms[order[:n]], parts[order[:n]], math.sqrt(left[n])


class _Bucket:
    """Impact vectors of similar length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        self.ids = np.asarray(pc.fill_null(batch.column(0), LAST))
        self.lengths = np.asarray(batch.column(1))
        self.offsets = _offsets(batch.column(2))
        self.terms = np.asarray(batch.column(2).flatten())
        self.impacts = np.asarray(batch.column(3).flatten(), dtype=np.int64)
        order = np.argsort(self.terms, kind="stable")
        self.by_term = np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))[order]
        self.parts = (np.sqrt(weights[self.terms]) * self.impacts)[order]
        self.starts = np.searchsorted(self.terms[order], np.arange(len(weights) + 1))

    def candidates(self, terms: np.ndarray, parts: np.ndarray, rest: float, least: int) -> np.ndarray:
        """Documents that may reach the score ``least``."""
        score = np.zeros(len(self.ids))
        left = self.lengths**2
        for term, part in zip(terms, parts):
            own = slice(self.starts[term], self.starts[term + 1])
            rows, values = self.by_term[own], self.parts[own]
            score[rows] += part * values
            left[rows] -= values**2
        # Rounding may leave a little more than nothing of a vector.
        bound = score + rest * np.sqrt(np.maximum(left, 0) + 1e-9 * self.lengths**2)
        return np.flatnonzero(bound * SLACK >= max(least, 1))

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for a query's term weights."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.offsets[rows] - ends + sizes, sizes)
        return _sums(weights[self.terms[at]] * self.impacts[at], np.append(0, ends))


class _Best:
    """The ``k`` highest scores of each query so far; equal scores by ascending document id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.least = np.zeros(n, dtype=np.int64)  # score to reach once there are k
        self.ids = [np.zeros(0, dtype=np.int64)] * n
        self.scores = [np.zeros(0, dtype=np.int64)] * n

    def add(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        held = scores > 0
        ids, scores = np.append(self.ids[q], ids[held]), np.append(self.scores[q], scores[held])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids[q], self.scores[q] = ids[order], scores[order]
        if len(order) == self.k:
            self.least[q] = scores[order[-1]]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {
                "query": np.repeat(np.arange(len(self.ids)), [len(i) for i in self.ids]),
                "doc_id": np.concatenate(self.ids),
                "score": np.concatenate(self.scores),
            }
        )


def _offsets(lists: pa.ListArray) -> np.ndarray:
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    return offsets - offsets[0]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring bounds."""
    totals = np.zeros(len(bounds) - 1, dtype=values.dtype)
    held = np.flatnonzero(np.diff(bounds))
    if len(held):
        totals[held] = np.add.reduceat(values, bounds[held])
    return totals


def _query_blocks(queries: DataFrame, key: str) -> Iterator[_Queries]:
    """The distinct query texts in blocks of bounded size."""
    texts = queries.select(key, "text").where(F.length("text") > 0).distinct()
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES)
    for i in range(blocks):
        own = texts.where(F.pmod(F.xxhash64(key, "text"), F.lit(blocks)) == i)
        yield _Queries([tuple(row) for row in own.collect()])


def _search(docs: DataFrame, queries: _Queries, key: str, key_type, k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(queries)
    counted = settled(
        docs.mapInArrow(
            lambda batches: shared.value.counts(batches), "doc_id long, n long, terms array<int>, counts array<int>"
        ).where("n > 0"),
        "search-terms",
    )
    size = counted.agg(F.count("*").alias("documents"), F.sum("n").alias("length")).first()
    # One row per term of the queries.
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    found = np.zeros(len(queries.hashes), dtype=np.int64)
    found[[r["term"] for r in holding]] = [r["count"] for r in holding]
    weights = [math.floor(1000 * math.log((2 * size.documents + 2) / (2 * int(df) + 1))) for df in found]
    index = context.broadcast(_Index(queries, size.documents, size.length or 1, np.array(weights, dtype=np.int64)))

    ordered = counted.mapInArrow(
        lambda batches: index.value.impacts(batches), "doc_id long, length double, terms array<int>, impacts array<int>"
    ).sortWithinPartitions(F.desc("length"))
    near = ordered.mapInArrow(lambda batches: index.value.best(batches, k), "query long, doc_id long, score long")

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = near.withColumn("rank", place).where(F.col("rank") <= k)
    ids = pa.array(queries.ids, to_arrow_type(key_type))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([ids.take(batch.column(0)), *batch.columns[1:]], ["item", *batch.schema.names[1:]])

    return ranked.mapInArrow(named, f"item {key_type.simpleString()}, doc_id long, score long, rank int").select(
        F.col("item").alias(key), "rank", F.when(F.col("doc_id") != LAST, F.col("doc_id")).alias("doc_id"), "score"
    )


def best_documents(docs: DataFrame, queries: DataFrame, key: str = "item_id", k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring of ``docs`` for each text of ``queries``.

    Terms are runs of letters and digits with A-Z lower-cased, also in long
    texts.  A document scores the sum over the query's terms, repeats included,
    of the term's weight (higher for rarer terms) times its impact (which grows
    with its occurrences and falls with the document's length).  Equal scores
    rank by ascending ``doc_id``; a missing id comes last.  Documents without a
    term of the query are not found, and neither is anything for a query
    without text or terms.  A repeated query row counts once; repeated
    documents are ranked each.  Returns ``key``, ``rank`` (from 1), ``doc_id``
    and ``score``; other columns of both tables are ignored.
    """
    key_type = queries.schema[key].dataType
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    results = None
    for block in _query_blocks(queries, key):
        found = _search(docs, block, key, key_type, k)
        results = found if results is None else results.unionByName(found)
    if results is None:
        empty = docs.sparkSession.createDataFrame([], "rank int, doc_id long, score long")
        results = empty.select(F.lit(None).cast(key_type).alias(key), "*")
    return results
