"""Vectorised word splitting and hashing of Arrow text batches.

Texts are handled as one block of UTF-8 bytes with row offsets, so the cost
per word is a few array operations and no Python object.  Blocks are bounded:
``text_slices`` cuts a batch into runs of rows of at most a few MB.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

# White space that separates words: space and the controls 9 to 13.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Everything in ASCII that is neither a letter nor a digit.
IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_FACTORS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.int64).astype(np.uint64) | np.uint64(1)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased; other characters are unchanged."""
    return _LOWER[data]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(
    column: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``limit`` bytes: (first row, end row, bytes, row offsets).

    A NULL text is an empty one.  A row longer than the limit comes alone.
    """
    if len(column) == 0:
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(column))
        own = offsets[first : end + 1]
        yield first, end, data[own[0] : own[-1]], own - own[0]
        first = end


@dataclass
class Words:
    """Words of a run of rows: byte ranges, the row of each, and each row's word range."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray

    def last(self) -> np.ndarray:
        """For every word, the end of its row's word range."""
        return self.bounds[self.rows + 1]


def split_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = IS_SPACE) -> Words:
    """Maximal runs of bytes outside ``separator``, never across rows."""
    between = separator[data]
    opens = np.ones(len(data) + 1, dtype=bool)  # true where the byte before is a separator or another row
    opens[1:] = between[:] if len(data) else opens[1:]
    opens[offsets] = True
    starts = np.flatnonzero(~between & opens[:-1])
    ends = np.flatnonzero(~between & (opens[1:] | np.append(between[1:], True))) + 1
    return Words(
        starts, ends, np.searchsorted(offsets, starts, "right") - 1, np.searchsorted(starts, offsets, "left")
    )


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """64-bit hash of each word's bytes, equal for equal words wherever they stand."""
    n = len(data)
    steps = np.full(n + 1, _BASE)
    steps[0] = 1
    powers = np.multiply.accumulate(steps)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:n], out=total[1:])
    steps[1:] = _INVERSE
    back = np.multiply.accumulate(steps)
    return mixed((total[words.ends] - total[words.starts]) * back[words.starts])


def run_hashes(hashes: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, or of fewer where the row ends before."""
    out = np.zeros(len(hashes), dtype=np.uint64)
    at = np.arange(len(hashes))
    for j in range(size):
        within = at + j < last
        moved = np.zeros(len(hashes), dtype=np.uint64)
        moved[: len(hashes) - j] = hashes[j:]
        out += np.where(within, moved * _FACTORS[j], np.uint64(0))
    return mixed(out)
