"""Removal of repeated passages of words with Aho-Corasick automata.

A window of consecutive words that already occurred earlier in the corpus is
removed wherever it occurs again.  Segments of text that may hold a repeated
window meet in buckets (see ``souk.llm.passages``).  Each bucket confirms which
phrases recur, compiles them into automata of bounded size, and streams the segments with
the same anchors through them to locate every occurrence.  The earliest one is spared.

Words are written to the automata as single characters, so a phrase of twenty
words is a key of twenty characters.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from souk.llm.passages import FIRST, RECURS, Segments, Windows, by_anchors, ranges, recurring_windows
from souk.llm.words import run_hashes, split_words, word_hashes

_GROUP_BYTES, _PHRASES_PER_AUTOMATON = 300_000, 50_000
_SURROGATES = 0xD800


def _word_units(data: np.ndarray, offsets: np.ndarray):
    words = split_words(data, offsets)
    return word_hashes(data, words), words.bounds, words.starts, words.ends


def _characters(numbers: np.ndarray) -> str:
    """One character for each number, leaving out the surrogates."""
    codes = numbers + 1
    return (codes + np.where(codes >= _SURROGATES, 0x800, 0)).astype("<u4").tobytes().decode("utf-32-le")


def _locate(length: int):
    def locate(segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(segments.data, segments.offsets)
        hashes = word_hashes(segments.data, words)
        counts = np.diff(words.bounds) - length + 1
        starts = ranges(words.bounds[:-1], counts)
        flags = np.zeros(len(starts), dtype=np.uint8)
        if not len(starts):
            return flags, counts
        # Confirm: phrases that stand in two places, or in a segment that does.
        phrases = run_hashes(hashes, words.last(), length)[starts]
        owner = np.repeat(np.arange(len(counts)), counts)
        _, where, group, often = np.unique(phrases, return_index=True, return_inverse=True, return_counts=True)
        confirmed = often > 1
        confirmed[group[segments.again[owner]]] = True
        recurring = np.flatnonzero(confirmed)
        if not len(recurring):
            return flags, counts
        # Number the words of recurring phrases; all others share one character.
        used = np.zeros(len(hashes), dtype=bool)
        used[ranges(starts[where[recurring]], np.full(len(recurring), length))] = True
        known = np.unique(hashes[used])
        number = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        stream = _characters(np.where(known[number] == hashes, number + 1, 0))
        window_of = np.full(len(hashes), -1)
        window_of[starts] = np.arange(len(starts))
        found_at, found = [], []
        for low in range(0, len(recurring), _PHRASES_PER_AUTOMATON):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for i, at in enumerate(starts[where[recurring[low : low + _PHRASES_PER_AUTOMATON]]].tolist()):
                automaton.add_word(stream[at : at + length], low + i)
            automaton.make_automaton()
            ends, own = np.array(list(automaton.iter(stream)), dtype=np.int64).reshape(-1, 2).T
            found_at.append(window_of[ends - length + 1])
            found.append(own)
        at, phrase = np.concatenate(found_at), np.concatenate(found)
        at, phrase = at[at >= 0], phrase[at >= 0]  # the others cross from one segment into the next
        ids, places = segments.ids[owner[at]], segments.places[owner[at]] + starts[at] - words.bounds[owner[at]]
        order = np.lexsort((places, ids, phrase))
        at, phrase, ids, places = at[order], phrase[order], ids[order], places[order]
        head = np.append(0, np.flatnonzero(np.diff(phrase)) + 1)
        lead = np.repeat(head, np.diff(np.append(head, len(phrase))))
        flags[at] = RECURS
        flags[at[(ids == ids[lead]) & (places == places[lead])]] |= FIRST
        return flags, counts

    return locate


def _summary(pack, removed: np.ndarray):
    """Word counts and the hash of the words that stay, joined by single spaces."""
    kept = np.flatnonzero(~removed)
    sizes = pack.unit_ends[kept] - pack.unit_starts[kept] + 1
    text = np.append(pack.data, np.uint8(32))[ranges(pack.unit_starts[kept], sizes)] if len(kept) else pack.data[:0].copy()
    ends = np.cumsum(sizes)
    text[ends - 1] = 32
    text = text.tobytes()
    gone = np.append(0, np.cumsum(removed))
    n_words = np.diff(pack.bounds)
    n_removed = gone[pack.bounds[1:]] - gone[pack.bounds[:-1]]
    cuts = np.append(0, ends)[np.append(0, np.cumsum(n_words - n_removed))].tolist()
    digests = [hashlib.sha256(text[a : max(a, b - 1)]).hexdigest() for a, b in zip(cuts, cuts[1:])]
    return n_words, n_removed, digests


def remove_repeated_phrases(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word covered by ``length`` words that occurred earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same one and an earlier start.
    Words are separated by white space and compared as they are; repeats are
    judged on the texts as given, not on what is left of them.  Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the SHA-256 of
    the remaining words joined by single spaces.  A NULL, empty or blank text
    has no words.  Rows without an id come last; rows that repeat an id are
    one document that holds each of their texts at the same place, so none of
    them is the other's repeat.
    """
    windows = Windows(length, min(3, length), _word_units)
    return recurring_windows(
        docs,
        windows,
        by_anchors(_locate(length), _GROUP_BYTES),
        _summary,
        "doc_id long, n_words long, n_removed long, kept_sha256 string",
    )
