"""Shared machinery to find windows of a fixed length that recur in a corpus.

Two equal windows of a corpus may lie anywhere, so they have to be brought
together without comparing everything with everything:

* Documents are written once as compressed packs of a few MB.
* In every window the short run with the smallest hash is its anchor.  Equal
  windows have equal anchors, and at least half of what a window holds besides
  its anchor lies on one side of it.  The packs exchange hashes of the anchors
  with either side; where neither recurs, no window does, and the text is left
  out.  What stays is narrowed once more by the hashes of whole windows.  Hashes
  only decide what is looked at: a chance match leaves some text too much.
* Neighbouring windows mostly share an anchor.  They travel as one segment of
  text to the bucket that the anchor's hash names.  A pack sends each distinct
  segment once, with its first place and whether it occurs again.  Common lines
  have different text around them in every document, but that text is left out
  by now, so a passage in any number of documents costs one segment per pack.
* The bucket decides about every window of its segments (how is up to the
  caller) and answers each pack with one flag per window.  The pack applies the
  flags to all occurrences of its segments and summarises its documents.

Texts are sequences of units, words or bytes; ``Windows`` describes them.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.scratch import settled
from souk.llm.words import mixed, text_slices

# Flags of a window: it occurs elsewhere too; and this segment's first place is its very first.
RECURS, FIRST = 1, 2

# Text per bucket: of segments, and of what the hashes of sides and of whole windows stand for.
_SEGMENT_BYTES, _SIDE_BYTES, _WINDOW_BYTES = 12_000_000, 64_000_000, 4_000_000
_BASE = 0xC2B2AE3D27D4EB4F
_KEY_BITS = 43  # leaves room to sort keys together with their places in a pack
_NO_ID = np.iinfo(np.int64).max
_PACKS = "pack long, size long, payload binary"


def packed(*values) -> bytes:
    return zstandard.compress(pickle.dumps(values, protocol=5), 3)


def unpacked(payload: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(payload))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and size, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values."""
    have = 1
    while have * 2 <= size:
        values = np.minimum(values[: len(values) - have], values[have:])
        have *= 2
    rest = size - have
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class _Rolling:
    """Hashes of any stretch of a sequence in constant time each."""

    def __init__(self, values: np.ndarray):
        steps = np.full(len(values) + 1, np.uint64(_BASE))
        steps[0] = 1
        powers = np.multiply.accumulate(steps)
        self.total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[:-1], out=self.total[1:])
        steps[1:] = np.uint64(pow(_BASE, -1, 2**64))
        self.back = np.multiply.accumulate(steps)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.back[starts])

    def every(self, size: int) -> np.ndarray:
        """Hashes of all stretches of ``size`` values."""
        return mixed((self.total[size:] - self.total[:-size]) * self.back[:-size])


@dataclass
class Windows:
    """Windows of ``length`` units, anchored by the smallest hash of ``anchor`` units."""

    length: int
    anchor: int
    # (bytes, row offsets) -> value per unit, each row's unit range, byte range of every unit
    units: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def starts(self, bounds: np.ndarray) -> np.ndarray:
        """First units of all windows of all rows."""
        return ranges(bounds[:-1], np.maximum(np.diff(bounds) - self.length + 1, 0))

    def _anchored(self, values: np.ndarray, bounds: np.ndarray):
        """Runs of windows with one anchor: its hash, first unit, number of windows; and all places of anchors with their run."""
        starts = self.starts(bounds)
        if not len(starts):
            none = np.zeros(0, dtype=np.int64)
            return none.astype(np.uint64), none, none, none, none
        short = _Rolling(values).every(self.anchor)
        anchors = sliding_minimum(short, self.length - self.anchor + 1)[starts]
        first = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)))
        counts = np.diff(np.append(first, len(starts)))
        begin = starts[first]
        sizes = counts + self.length - self.anchor
        # Anchors are small hashes, so few places come into question.
        small = np.flatnonzero(short <= anchors.max())
        low, high = np.searchsorted(small, begin), np.searchsorted(small, begin + sizes)
        units = small[ranges(low, high - low)]
        run = np.repeat(np.arange(len(begin)), high - low)
        same = short[units] == anchors[first][run]
        return anchors[first], begin, counts, units[same], run[same]

    def segments(self, values: np.ndarray, bounds: np.ndarray):
        """Segments of all rows: anchor hash, content hash, first unit, number of windows, anchor seen twice."""
        anchors, begin, counts, _, run = self._anchored(values, bounds)
        # A segment with its anchor in two places may hold the same window twice.
        twice = np.bincount(run, minlength=len(begin)) > 1
        return anchors, _Rolling(values).of(begin, begin + counts + self.length - 1), begin, counts, twice

    def sides(self, values: np.ndarray, bounds: np.ndarray):
        """Hashes of anchors with the text on one side; first unit and number of the windows that hold it.

        The text is half of what a window has besides its anchor, so every
        window holds its anchor with one side or the other.
        """
        _, begin, counts, place, run = self._anchored(values, bounds)
        rest = self.length - self.anchor
        side = (rest + 1) // 2
        low = np.maximum(begin[run], place - rest)
        high = np.minimum((begin + counts)[run], place + 1)
        before = np.minimum(high, place - side + 1) - low
        after_low = np.maximum(low, place - rest + side)
        after = high - after_low
        left, right = before > 0, after > 0
        rolling = _Rolling(values)
        keys = [
            rolling.of(place[left] - side, place[left] + self.anchor),
            ~rolling.of(place[right], place[right] + self.anchor + side),
        ]
        return np.concatenate(keys), np.append(low[left], after_low[right]), np.append(before[left], after[right])

    def whole(self, values: np.ndarray, bounds: np.ndarray):
        """Hashes of whole windows, as ``sides`` returns them."""
        starts = self.starts(bounds)
        return _Rolling(values).of(starts, starts + self.length), starts, np.ones(len(starts), dtype=np.int64)


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    task, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        ids = pc.fill_null(batch.column(0), _NO_ID).to_numpy(zero_copy_only=False)
        missing = batch.column(0).is_null().to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_slices(batch.column(1)):
            order = np.argsort(ids[first:end], kind="stable")
            sizes = np.diff(offsets)[order]
            payload = packed(
                ids[first:end][order],
                missing[first:end][order],
                np.zeros(end - first, dtype=np.int64),
                None,
                np.append(0, np.cumsum(sizes)),
                data[ranges(offsets[:-1][order], sizes)].tobytes(),
            )
            yield pa.RecordBatch.from_pydict(
                {"pack": pa.array([(task << 32) + number]), "size": pa.array([len(data)]), "payload": pa.array([payload], pa.binary())}
            )
            number += 1


class _Pack:
    """Texts of a pack, or stretches of them with their places."""

    def __init__(self, payload: bytes, windows: Windows):
        self.ids, self.missing, self.places, at, self.offsets, text = unpacked(payload)
        self.data = np.frombuffer(text, dtype=np.uint8)
        self.values, self.bounds, self.unit_starts, self.unit_ends = windows.units(self.data, self.offsets)
        self.at = self.bounds[:-1] if at is None else at  # first unit of each row in the whole pack
        self.length = windows.length

    def rows(self, units: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, units, "right") - 1

    def texts(self, begin: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and number of bytes of runs of windows."""
        low = self.unit_starts[begin]
        return low, self.unit_ends[begin + counts + self.length - 2] - low

    def stretches(self, starts: np.ndarray) -> tuple[int, bytes]:
        """Size and payload of a pack of only the text under the windows that begin at ``starts``."""
        rows = self.rows(starts)
        first = np.flatnonzero(np.append(True, (np.diff(starts) != 1) | (np.diff(rows) != 0)))
        begin, rows = starts[first], rows[first]
        low, sizes = self.texts(begin, np.diff(np.append(first, len(starts))))
        inner = begin - self.bounds[rows]
        offsets = np.append(0, np.cumsum(sizes))
        text = self.data[ranges(low, sizes)].tobytes()
        return len(text), packed(self.ids[rows], None, self.places[rows] + inner, self.at[rows] + inner, offsets, text)


def _grouped(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of keys of at most ``bits`` bits, and where in it each distinct key begins."""
    width = np.uint64(len(keys).bit_length())
    if bits + int(width) <= 64:  # with room for the position, plain sorting is much faster
        both = np.sort(keys.astype(np.uint64) << width | np.arange(len(keys), dtype=np.uint64))
        order, keys = (both & ((np.uint64(1) << width) - np.uint64(1))).astype(np.int64), both >> width
    else:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
    return order, np.append(True, keys[1:] != keys[:-1])[: len(keys)]


class _Dealt:
    """Distinct keys of a pack in the order of the buckets they go to."""

    def __init__(self, keys: np.ndarray, buckets: int):
        keys = keys >> np.uint64(64 - _KEY_BITS)
        order, begins = _grouped(keys, _KEY_BITS)
        self.group = np.empty(len(keys), dtype=np.int64)
        self.group[order] = np.cumsum(begins) - 1
        heads = np.flatnonzero(begins)
        self.keys, self.again = keys[order[heads]], np.diff(np.append(heads, len(keys))) > 1
        # Buckets are ranges of keys.
        bucket = (self.keys * np.uint64(buckets) >> np.uint64(_KEY_BITS)).astype(np.int64)
        self.buckets, cuts = np.unique(bucket, return_index=True)
        self.cuts = np.append(cuts, len(heads))


def _send_keys(windows: Windows, keys_of: Callable, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload in zip(batch.column(0).to_pylist(), batch.column(1)):
                pack = _Pack(payload.as_py(), windows)
                dealt = _Dealt(keys_of(pack.values, pack.bounds)[0], buckets)
                # The bucket is known from the high bits; the low ones tell its keys apart well enough.
                short = (dealt.keys & np.uint64(0xFFFFFFFF)).astype("<u4")
                cuts = list(zip(dealt.cuts, dealt.cuts[1:]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(dealt.buckets),
                        pa.array(np.full(len(cuts), number)),
                        pa.array([short[a:b].tobytes() for a, b in cuts], pa.binary()),
                        pa.array([np.packbits(dealt.again[a:b]).tobytes() for a, b in cuts], pa.binary()),
                    ],
                    ["bucket", "pack", "keys", "again"],
                )

    return send


def _bits(data: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=count).astype(bool)


def _find_repeats(table: pa.Table) -> pa.Table:
    """For each pack, which of the keys it sent to this bucket occur more than once."""
    keys = [np.frombuffer(k.as_py(), dtype="<u4") for k in table.column("keys")]
    order, begins = _grouped(np.concatenate(keys), 32)
    several = np.empty(len(order), dtype=bool)
    several[order] = ~(begins & np.append(begins[1:], True))
    shared = np.split(several, np.cumsum([len(k) for k in keys])[:-1])
    flags = [s | _bits(a.as_py(), len(s)) for s, a in zip(shared, table.column("again"))]
    packs = [np.packbits(f).tobytes() if f.any() else None for f in flags]
    answers = pa.table({"pack": table.column("pack"), "bucket": table.column("bucket"), "flags": pa.array(packs, pa.binary())})
    return answers.filter(pc.is_valid(answers.column("flags")))


def _keep_repeats(windows: Windows, keys_of: Callable, buckets: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload, answers in zip(*(batch.column(i) for i in range(3))):
                pack = _Pack(payload.as_py(), windows)
                keys, first, counts = keys_of(pack.values, pack.bounds)
                dealt = _Dealt(keys, buckets)
                recurs = np.zeros(len(dealt.keys), dtype=bool)
                for answer in answers.as_py():
                    own = np.searchsorted(dealt.buckets, answer["bucket"])
                    a, b = dealt.cuts[own], dealt.cuts[own + 1]
                    recurs[a:b] = _bits(answer["flags"], b - a)
                found = recurs[dealt.group]
                kept = np.zeros(len(pack.values), dtype=bool)
                kept[ranges(first[found], counts[found])] = True
                size, text = pack.stretches(np.flatnonzero(kept))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number.as_py()]), pa.array([size]), pa.array([text], pa.binary())], ["pack", "size", "payload"]
                )

    return keep


def _answers_by_pack(answers: DataFrame) -> DataFrame:
    return answers.groupBy("pack").agg(F.collect_list(F.struct("bucket", "flags")).alias("answers"))


def _narrowed(packs: DataFrame, windows: Windows, keys_of: Callable, bucket_bytes: int, label: str) -> DataFrame:
    """The packs with only the text under windows of which a key occurs more than once."""
    buckets = _buckets(packs, bucket_bytes)
    texts = packs.select("pack", "payload")
    answers = (
        texts.mapInArrow(_send_keys(windows, keys_of, buckets), "bucket long, pack long, keys binary, again binary")
        .groupBy("bucket")
        .applyInArrow(_find_repeats, "pack long, bucket long, flags binary")
    )
    kept = texts.join(_answers_by_pack(answers), "pack").select("pack", "payload", "answers")
    return settled(kept.mapInArrow(_keep_repeats(windows, keys_of, buckets), _PACKS), label)


def _buckets(packs: DataFrame, bucket_bytes: int) -> int:
    return max(1, math.ceil((packs.agg(F.sum("size")).first()[0] or 0) / bucket_bytes))


class _Distinct:
    """Distinct segments of a pack in the order buckets see them."""

    def __init__(self, pack: _Pack, windows: Windows, buckets: int):
        self.anchors, content, self.starts, self.counts, self.twice = windows.segments(pack.values, pack.bounds)
        bucket = (self.anchors % np.uint64(buckets)).astype(np.int64)
        # Equal segments become neighbours; the stable order keeps their first place in front.
        self.order = np.lexsort((content, bucket))
        own, bucket = content[self.order], bucket[self.order]
        self.heads = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (np.diff(bucket) != 0)))
        self.again = np.diff(np.append(self.heads, len(own)))
        self.bucket = bucket[self.heads]
        rows = pack.rows(self.starts)
        self.ids = pack.ids[rows]
        self.places = pack.places[rows] + self.starts - pack.bounds[rows]
        self.at = pack.at[rows] + self.starts - pack.bounds[rows]


def _send(windows: Windows, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload in zip(batch.column(0).to_pylist(), batch.column(1)):
                pack = _Pack(payload.as_py(), windows)
                segments = _Distinct(pack, windows, buckets)
                first = segments.order[segments.heads]
                low, sizes = pack.texts(segments.starts[first], segments.counts[first])
                own, cuts = np.unique(segments.bucket, return_index=True)
                payloads = [
                    packed(
                        # 24 bits tell the anchors of a bucket apart well enough to drop most others.
                        (segments.anchors[first[a:b]] >> np.uint64(40)).astype(np.uint32),
                        segments.ids[first[a:b]],
                        segments.places[first[a:b]],
                        segments.again[a:b] > 1,
                        segments.twice[first[a:b]],
                        sizes[a:b],
                        pack.data[ranges(low[a:b], sizes[a:b])].tobytes(),
                    )
                    for a, b in zip(cuts, np.append(cuts[1:], len(first)))
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(np.full(len(own), number)), pa.array(payloads, pa.binary())],
                    ["bucket", "pack", "payload"],
                )

    return send


@dataclass
class Segments:
    """Segments of a bucket whose anchor occurs in more than one place."""

    anchors: np.ndarray
    ids: np.ndarray  # document and unit of the first place in its pack
    places: np.ndarray
    again: np.ndarray  # it occurs more than once in its pack
    offsets: np.ndarray
    data: np.ndarray

    def taken(self, own: np.ndarray) -> Segments:
        sizes = np.diff(self.offsets)[own]
        data = self.data[ranges(self.offsets[own], sizes)]
        offsets = np.append(0, np.cumsum(sizes))
        return Segments(self.anchors[own], self.ids[own], self.places[own], self.again[own], offsets, data)


def by_anchors(decide: Callable, group_bytes: int) -> Callable:
    """Apply ``decide`` to groups of about so many bytes; equal windows have one anchor, so they stay together."""

    def decided(segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(segments.anchors, kind="stable")
        anchors, total = segments.anchors[order], np.cumsum(np.diff(segments.offsets)[order])
        begins = np.append(True, anchors[1:] != anchors[:-1])
        part = np.maximum.accumulate(np.where(begins, total // group_bytes, 0)) if len(order) else order
        groups = np.split(order, np.flatnonzero(np.diff(part)) + 1)
        found = [decide(segments.taken(own)) for own in groups]
        counts = np.zeros(len(order), dtype=np.int64)
        counts[order] = np.concatenate([c for _, c in found])
        flags = np.zeros(counts.sum(), dtype=np.uint8)
        flags[ranges((np.cumsum(counts) - counts)[order], counts[order])] = np.concatenate([f for f, _ in found])
        return flags, counts

    return decided


def _decide(decide: Callable[[Segments], tuple[np.ndarray, np.ndarray]]):
    def answer(table: pa.Table) -> pa.Table:
        parts = [unpacked(p.as_py()) for p in table.column("payload")]
        bucket = table.column("bucket")[0].as_py()
        packs, payloads = [], []
        anchors, ids, places, again, twice, sizes = (np.concatenate([p[i] for p in parts]) for i in range(6))
        data = np.frombuffer(b"".join([p[6] for p in parts]), dtype=np.uint8)
        offsets = np.append(0, np.cumsum(sizes))
        _, group, often = np.unique(anchors, return_inverse=True, return_counts=True)
        shared = np.flatnonzero((often[group] > 1) | again | twice)
        kept = Segments(
            anchors[shared], ids[shared], places[shared], again[shared], np.append(0, np.cumsum(sizes[shared])),
            data[ranges(offsets[shared], sizes[shared])],
        )
        flags, counts = decide(kept)  # flags of all windows, and the number of windows per segment
        ends = np.cumsum(counts)
        owner = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])[shared]
        within = shared - np.concatenate([[0], np.cumsum([len(p[0]) for p in parts])])[owner]
        for number in np.unique(owner):
            a, b = np.searchsorted(owner, [number, number + 1])
            own = flags[ends[a] - counts[a] : ends[b - 1]]
            if own.any():
                packs.append(table.column("pack")[int(number)].as_py())
                payloads.append(packed(within[a:b], counts[a:b], own))
        return pa.table(
            {
                "pack": pa.array(packs, pa.int64()),
                "bucket": pa.array([bucket] * len(packs), pa.int64()),
                "flags": pa.array(payloads, pa.binary()),
            }
        )

    return answer


def _mark(windows: Windows, buckets: int):
    """First units, in their whole pack, of the windows to remove."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload, answers in zip(*(batch.column(i) for i in range(3))):
                segments = _Distinct(_Pack(payload.as_py(), windows), windows, buckets)
                found = []
                for answer in answers.as_py():
                    within, counts, flags = unpacked(answer["flags"])
                    head = within + np.searchsorted(segments.bucket, answer["bucket"], "left")
                    # Every occurrence of each segment, the first place in front.
                    often = segments.again[head]
                    own = segments.order[ranges(segments.heads[head], often)]
                    segment = np.repeat(np.arange(len(head)), often)
                    flag = flags[ranges((np.cumsum(counts) - counts)[segment], counts[segment])]
                    lead = segments.order[segments.heads[head]][segment]
                    same = (segments.ids[own] == segments.ids[lead]) & (segments.places[own] == segments.places[lead])
                    spared = (flag & FIRST > 0) & np.repeat(same, counts[segment])
                    found.append(ranges(segments.at[own], counts[segment])[(flag & RECURS > 0) & ~spared])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number.as_py()]), pa.array([packed(np.unique(np.concatenate(found)))], pa.binary())],
                    ["pack", "marks"],
                )

    return mark


def _summarise(windows: Windows, summarise: Callable, names: list[str]):
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, marks in zip(batch.column(0), batch.column(1)):
                pack = _Pack(payload.as_py(), windows)
                edges = np.zeros(len(pack.unit_starts) + 1, dtype=np.int64)
                if marks.is_valid:
                    (start,) = unpacked(marks.as_py())
                    edges[start] += 1
                    edges[start + windows.length] -= 1
                removed = np.cumsum(edges[:-1]) > 0
                ids = pa.array(pack.ids, mask=pack.missing)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, summarise(pack, removed))], names=names)

    return finish


def recurring_windows(docs: DataFrame, windows: Windows, decide: Callable, summarise: Callable, schema: str) -> DataFrame:
    """Run the search over ``doc_id`` and ``text`` of ``docs``; see the module's description.

    ``decide`` flags the windows of a bucket's segments; ``summarise`` gets a
    pack and a mask of its removed units and returns the result columns after
    ``doc_id``, as named in ``schema``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packs = settled(texts.mapInArrow(_packs, _PACKS), "text-packs")
    likely = _narrowed(packs, windows, windows.sides, _SIDE_BYTES, "likely-repeats")
    repeats = _narrowed(likely, windows, windows.whole, _WINDOW_BYTES, "repeats")
    buckets = _buckets(repeats, _SEGMENT_BYTES // 3)  # segments overlap, each text lies in about three
    answers = (
        repeats.select("pack", "payload")
        .mapInArrow(_send(windows, buckets), "bucket long, pack long, payload binary")
        .groupBy("bucket")
        .applyInArrow(_decide(decide), "pack long, bucket long, flags binary")
    )
    marks = (
        repeats.join(_answers_by_pack(answers), "pack")
        .select("pack", "payload", "answers")
        .mapInArrow(_mark(windows, buckets), "pack long, marks binary")
    )
    names = [c.split()[0] for c in schema.split(", ")]
    return (
        packs.join(marks, "pack", "left")
        .select("payload", "marks")
        .mapInArrow(_summarise(windows, summarise, names), schema)
    )
