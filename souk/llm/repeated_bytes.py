"""Removal of repeated strings by threshold-bounded interval expansion.

Segments of text that may hold a repeated string meet in buckets (see
``souk.llm.passages``).  There the Burrows-Wheeler transform of the distinct
segments is searched breadth first: starting from the strings of eight bytes,
every interval of suffixes is extended backward by each character before it.  Borders between
intervals appear in the order of the common prefix of their neighbours, so after as
many levels as the minimum length every border that is still missing lies
between two suffixes that share at least that many bytes.  No level beyond the
threshold is ever computed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from souk.llm.passages import RECURS, Segments, Windows, by_anchors, ranges, recurring_windows
from souk.llm.words import mixed

_END = 255  # never part of UTF-8
_GROUP_BYTES = 1_000_000
_FIRST_BYTES = 8

_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def _byte_units(data: np.ndarray, offsets: np.ndarray):
    at = np.arange(len(data) + 1)
    return _BYTE_VALUES[data], offsets, at[:-1], at[1:]


def _order(keys: np.ndarray, bits: int) -> np.ndarray:
    """Order of keys of at most ``bits`` bits; with room for the position, plain sorting is much faster."""
    width = len(keys).bit_length()
    if bits + width <= 63:
        return np.sort(keys << width | np.arange(len(keys))) & ((1 << width) - 1)
    return np.argsort(keys)


def _leading_bytes(text: np.ndarray, count: int) -> np.ndarray:
    """The first bytes, at most eight, of every suffix of a cyclic text as one number."""
    keys = np.zeros(len(text), dtype=np.uint64)
    for i in range(count):
        keys = keys << np.uint64(8) | np.roll(text, -i)
    return keys


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a cyclic text in the order of their first ``depth`` bytes."""
    have, bits = min(5, depth), len(text).bit_length()
    keys = _leading_bytes(text, have).astype(np.int64)
    order = _order(keys, 8 * have)
    places = np.arange(len(text))
    ranks = np.empty(len(text), dtype=np.int64)
    own, keys = order, keys[order]
    while True:
        # Equal suffixes have the place of the first of them as their rank.
        begins = np.append(True, keys[1:] != keys[:-1])
        ranks[own] = places[np.maximum.accumulate(np.where(begins, np.arange(len(own)), 0))]
        tied = ~(begins & np.append(begins[1:], True))
        if have >= depth or not tied.any():
            return order
        # Only suffixes that are still equal to others are sorted again, within their places.
        places, own = places[tied], own[tied]
        step = min(have, depth - have)
        keys = ranks[own] << bits | ranks[(own + step) % len(text)]
        by_key = _order(keys, 2 * bits)
        own, keys = own[by_key], keys[by_key]
        order[places] = own
        have += step


def common_prefix_borders(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix in order: whether it shares fewer than ``depth`` bytes with the one before."""
    n = len(text)
    before = text[suffixes - 1]
    order = np.argsort(before, kind="stable")
    onward = np.empty(n, dtype=np.int32)  # place of the suffix that is one character longer
    onward[order] = np.arange(n)
    # The nearest places to either side with the same character before them.
    last, later = np.full(n, -1, dtype=np.int32), np.full(n, n, dtype=np.int32)
    same = before[order[1:]] == before[order[:-1]]
    last[order[1:][same]] = order[:-1][same]
    later[order[:-1][same]] = order[1:][same]
    # Neighbours tell the intervals of the first few bytes; the longest of them are where the search begins.
    have = min(_FIRST_BYTES, depth)
    keys = _leading_bytes(text, have)[suffixes]
    differ = keys[1:] ^ keys[:-1]
    border = np.concatenate([[True], differ != 0, [True]])
    known = np.flatnonzero(border)
    new = np.append(differ[known[1:-1] - 1] < 256, have == 1)
    low, high = known[:-1][new], known[1:][new]
    for _ in range(depth - have):
        if not len(low):
            break
        sizes = high - low
        at = ranges(low, sizes)
        # A character's first and last place in an interval lead to the ends of the longer string's
        # interval.  Those are disjoint, so sorted starts and ends belong together.
        opens, closes = last[at] < np.repeat(low, sizes), later[at] >= np.repeat(high, sizes)
        low, high = np.sort(onward[at[opens]]), np.sort(onward[at[closes]]) + 1
        new = ~border[high]  # an interval whose end was a border before has nothing left to tell
        border[high] = True
        low, high = low[new], high[new]
    return border[:-1]


def _recurring(length: int):
    def recurring(segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(segments.offsets)
        counts = sizes - length + 1
        if not len(sizes):
            return np.zeros(0, dtype=np.uint8), counts
        # Every distinct segment once, closed by an end mark.
        texts = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), [None, pa.py_buffer(segments.offsets), pa.py_buffer(segments.data)]
        )
        same = texts.dictionary_encode().indices.to_numpy()
        _, taken = np.unique(same, return_index=True)
        often = np.bincount(same, weights=1 + segments.again)
        ends = np.cumsum(sizes[taken] + 1)
        starts = ends - sizes[taken] - 1
        text = np.full(ends[-1], _END, dtype=np.uint8)
        text[ranges(starts, sizes[taken])] = segments.data[ranges(segments.offsets[taken], sizes[taken])]
        suffixes = sorted_suffixes(text, length)
        border = common_prefix_borders(text, suffixes, length)
        # An interval of one suffix still stands for every copy of its segment.
        alone = border & np.append(border[1:], True) & (np.repeat(often, sizes[taken] + 1)[suffixes] == 1)
        repeated = np.zeros(len(text), dtype=bool)
        repeated[suffixes[~alone]] = True
        return np.where(repeated[ranges(starts[same], counts)], RECURS, 0), counts

    return recurring


def _summary(pack, removed: np.ndarray):
    """Byte counts, removed runs and the hash of the bytes that stay."""
    bounds = pack.bounds
    text = pack.data[~removed].tobytes()
    gone = np.append(0, np.cumsum(removed))
    opens = removed.copy()
    opens[1:] &= ~removed[:-1]
    inner = bounds[:-1][np.diff(bounds) > 0]
    opens[inner] = removed[inner]
    runs = np.append(0, np.cumsum(opens))
    n_bytes, n_removed = np.diff(bounds), np.diff(gone[bounds])
    cuts = np.append(0, np.cumsum(n_bytes - n_removed)).tolist()
    return n_bytes, n_removed, np.diff(runs[bounds]), [hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])]


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes; strings never cross documents, may
    overlap, and are judged on the texts as given.  Unlike with repeated
    phrases, no occurrence is spared.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``, the SHA-256
    of the remaining bytes.  A NULL text counts as empty; repeated rows count
    as repeats of each other.
    """
    windows = Windows(length, min(24, length), _byte_units)
    return recurring_windows(
        docs,
        windows,
        by_anchors(_recurring(length), _GROUP_BYTES),
        _summary,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    )
