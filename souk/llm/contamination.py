"""Finding benchmark items inside documents by greedy string tiling.

A document that shares a run of tokens with a benchmark item is compared with
it: the longest common run that is not yet marked becomes a tile, again and
again, until no run of the minimum length is left.  The share of the item's
tokens under tiles tells how much of it the document holds, also when its
passages stand in another order or are spread over the document.

Common runs start from windows of the minimum length with equal running
Karp-Rabin hashes.  The benchmark is the query set: its windows are sent to
every task in blocks of bounded size and all documents are streamed past
them, so documents are neither shuffled nor compared with each other.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from souk.llm.words import IS_MARK, lower_ascii, split_words, text_slices, word_hashes

# A block of the benchmark holds at most about this many bytes of text.
BLOCK_BYTES = 8_000_000

# Fewer common tokens than this say nothing, unless they are the whole item.
LEAST_COVERED = 8

_RADIX = np.uint64(0xD6E8FEB86659FD93)


def _tokens(column: pa.Array):
    """Runs of rows with the hashes of their letter and digit runs, A-Z lower-cased."""
    for first, _, data, offsets in text_slices(column):
        data = lower_ascii(data)
        words = split_words(data, offsets, IS_MARK)
        yield first, word_hashes(data, words), words


def _windows(tokens: np.ndarray, size: int) -> np.ndarray:
    """Running Karp-Rabin hash of every ``size`` consecutive tokens."""
    if len(tokens) < size:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(tokens) - size + 1, dtype=np.uint64)
    for j in range(size):
        out = out * _RADIX + tokens[j : j + len(out)]
    return out


def tile(item_at: np.ndarray, document_at: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (item start, document start, length) from equal windows.

    ``item_at`` and ``document_at`` give the positions of each pair of equal
    windows of ``size`` tokens.  Longer matches are marked first; what overlaps
    a marked tile is cut back and considered again with its remaining length.
    """
    diagonal = document_at - item_at
    order = np.lexsort((item_at, diagonal))
    item_at, document_at, diagonal = item_at[order], document_at[order], diagonal[order]
    breaks = np.flatnonzero((np.diff(diagonal) != 0) | (np.diff(item_at) != 1)) + 1
    heap = [
        (-(int(run[-1] - run[0]) + size), int(run[0]), int(start))
        for run, start in zip(np.split(item_at, breaks), document_at[np.append(0, breaks)])
    ]
    heapq.heapify(heap)
    item_marked: set[int] = set()
    document_marked: set[int] = set()
    tiles = []
    while heap:
        length, i, d = heapq.heappop(heap)
        free = [i + k not in item_marked and d + k not in document_marked for k in range(-length)]
        if all(free):
            tiles.append((i, d, -length))
            item_marked.update(range(i, i - length))
            document_marked.update(range(d, d - length))
            continue
        at = 0
        while at < len(free):
            end = at
            while end < len(free) and free[end]:
                end += 1
            if end - at >= size:
                heapq.heappush(heap, (at - end, i + at, d + at))
            at = end + 1
    return tiles


class _Block:
    """Windows of a bounded block of benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple], size: int):
        self.ids = [item for item, _ in items]
        self.lengths = np.zeros(len(items), dtype=np.int64)
        hashes, owners, places = [], [], []
        for first, tokens, words in _tokens(pa.array([text for _, text in items], pa.string())):
            for row in range(len(words.bounds) - 1):
                own = tokens[words.bounds[row] : words.bounds[row + 1]]
                self.lengths[first + row] = len(own)
                found = _windows(own, size)
                hashes.append(found)
                owners.append(np.full(len(found), first + row))
                places.append(np.arange(len(found)))
        joined = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
        self.least = np.minimum(self.lengths, LEAST_COVERED)
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.owners = np.concatenate(owners)[order] if hashes else np.zeros(0, dtype=np.int64)
        self.places = np.concatenate(places)[order] if hashes else np.zeros(0, dtype=np.int64)

    def matches(self, column: pa.Array, size: int, share: float) -> Iterator[tuple[int, int, int, int]]:
        """(row, item number, tokens under tiles, tiles) where the tiles cover enough of the item."""
        for first, tokens, words in _tokens(column):
            found = _windows(tokens, size)
            at = np.arange(len(found))
            left = np.searchsorted(self.hashes, found, "left")
            hit = (left < len(self.hashes)) & (at + size <= words.last()[: len(found)])
            hit[hit] = self.hashes[left[hit]] == found[hit]
            at, left = at[hit], left[hit]
            counts = np.searchsorted(self.hashes, found[hit], "right") - left
            seeds = np.repeat(left, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at = np.repeat(at, counts)
            rows, owners = words.rows[at], self.owners[seeds]
            order = np.lexsort((owners, rows))
            rows, owners, at, places = rows[order], owners[order], at[order], self.places[seeds][order]
            ends = np.flatnonzero((np.diff(rows) != 0) | (np.diff(owners) != 0)) + 1
            for own in np.split(np.arange(len(rows)), ends) if len(rows) else []:
                item, row = int(owners[own[0]]), int(rows[own[0]])
                # Tokens that no tile can miss bound the coverage from above.
                most = len(np.unique(places[own][:, None] + np.arange(size)))
                needed = max(share * self.lengths[item], self.least[item])
                if most < needed:
                    continue
                tiles = tile(places[own], at[own], size)
                covered = sum(length for _, _, length in tiles)
                if covered >= needed:
                    yield first + row, item, covered, len(tiles)


def _blocks(benchmark: DataFrame, size: int) -> Iterator[_Block]:
    """The benchmark in blocks of bounded size; items without text are left out."""
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES)
    for i in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        yield _Block([tuple(row) for row in own.collect()], size)


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, min_tokens: int = 5, share: float = 0.5
) -> DataFrame:
    """Pairs of a document and a benchmark item it holds at least ``share`` of.

    Needs ``doc_id`` and ``text`` in ``docs``, ``item_id`` and ``text`` in
    ``benchmark``.  Tokens are runs of letters and digits with A-Z lower-cased,
    so punctuation and line breaks do not hide a passage.  Returns ``doc_id``,
    ``item_id``, ``n_tokens`` (of the item), ``n_covered``, ``n_tiles`` and
    ``coverage``.  At least ``LEAST_COVERED`` tokens have to be covered, or the
    whole of a shorter item, as a common phrase can be half of a short one.  NULL or empty texts, and items shorter than ``min_tokens``,
    match nothing; repeated rows are reported each.
    """
    spark = docs.sparkSession
    item_type = benchmark.schema["item_id"].dataType
    schema = f"doc_id long, item {item_type.simpleString()}, n_tokens long, n_covered long, n_tiles long"
    item_arrow = to_arrow_type(item_type)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    results = None
    for block in _blocks(benchmark, min_tokens):
        shared = spark.sparkContext.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                found = list(items.matches(batch.column(1), min_tokens, share))
                if found:
                    rows, numbers, covered, tiles = zip(*found)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": batch.column(0).take(pa.array(rows)),
                            "item": pa.array([items.ids[n] for n in numbers], item_arrow),
                            "n_tokens": items.lengths[list(numbers)],
                            "n_covered": covered,
                            "n_tiles": tiles,
                        }
                    )

        own = docs.mapInArrow(find, schema)
        results = own if results is None else results.unionByName(own)
    if results is None:
        results = spark.createDataFrame([], schema)
    return results.withColumnRenamed("item", "item_id").withColumn("coverage", F.col("n_covered") / F.col("n_tokens"))


def without_contamination(
    docs: DataFrame, benchmark: DataFrame, min_tokens: int = 5, share: float = 0.5
) -> DataFrame:
    """``docs`` without the rows that hold at least ``share`` of any benchmark item.

    All columns are kept as they are, and rows are filtered where they lie.
    """
    for block in _blocks(benchmark, min_tokens):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                text = batch.column(batch.schema.get_field_index("text"))
                clean[[row for row, *_ in shared.value.matches(text, min_tokens, share)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
