"""Byte-pair encoding by speculation and verification, and decoding.

Merging the pairs of a word in order of rank is slow; cutting it greedily into
the longest known tokens is fast and mostly gives the same result.  So greedy
cuts are proposed for all new words of a batch at once.  A cut is right
exactly when no two neighbouring tokens would have been merged across their
border, which is checked for all pairs together by walking both tokens'
merges back in time.  Only words that fail are merged pair by pair.

Words repeat, so each task keeps the encodings of the words it has met.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_LAST = 0x8000  # added to the last character of a word in place of the end-of-word mark
_MOST_WORDS = 400_000
_NO_RANK = 2**40
_NEVER = np.int64(_NO_RANK)
# Separators that str.split() knows but the tokenizer's white space does not.
_INFORMATION_SEPARATORS = re.compile("[\x1c-\x1f]")
# The split pattern for lower-case ASCII, where it needs no Unicode tables.
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def _closed(word: str) -> str:
    """The word with its last character marked as such."""
    return word[:-1] + chr(ord(word[-1]) + _LAST)


class WordEncoder:
    """Encoder and decoder for a tokenizer file with end-of-word marks."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.suffix = model["end_of_word_suffix"]
        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        names = {i: t for t, i in self.vocabulary.items()} | {i: t for t, i in self.specials.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        self.longest = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, i in self.vocabulary.items():
            self.longest.add_word(self._marked(token), i)
        self.longest.make_automaton()
        # Merges by pair, and for each token the rank and the halves it is merged from.
        n = len(self.names)
        self.born = np.full(n, -1, dtype=np.int64)
        self.left, self.right = np.arange(n), np.arange(n)
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            left, right, whole = self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]
            self.ranks[left, right] = (rank, whole)
            self.born[whole], self.left[whole], self.right[whole] = rank, left, right
        keys = np.array([a << 32 | b for a, b in self.ranks], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.array([r for r, _ in self.ranks.values()], dtype=np.int64)[order], _NEVER)
        self.known: dict[str, bytes] = {}  # by stretch of text
        self.known_words: dict[str, bytes] = {}

    def forget(self) -> None:
        """Drop the words met so far; the tables of the tokenizer stay."""
        self.known.clear()
        self.known_words.clear()

    def _marked(self, token: str) -> str:
        return _closed(token.removesuffix(self.suffix)) if token.endswith(self.suffix) else token

    def separate(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For pairs of neighbouring tokens: whether no merge would have crossed their border.

        At any time the border lies between one piece of ``a`` and one of
        ``b``.  Going back in time, the piece merged last is replaced by its
        half at the border, and the pair must not have a merge that comes
        before the next merge of either piece.
        """
        a, b = a.copy(), b.copy()
        good = np.ones(len(a), dtype=bool)
        until = np.full(len(a), _NEVER)  # the border pieces exist until this rank
        at = np.arange(len(a))
        while len(at):
            x, y = a[at], b[at]
            key = x << 32 | y
            found = np.searchsorted(self.pair_keys, key)
            rank = np.where(self.pair_keys[found] == key, self.pair_ranks[found], _NEVER)
            crossed = rank < until[at]
            good[at[crossed]] = False
            born_x, born_y = self.born[x], self.born[y]
            undo_x = born_x > born_y
            a[at] = np.where(undo_x, self.right[x], x)
            b[at] = np.where(undo_x, y, self.left[y])
            # Equal pairs merge from the left: a merge inside ``a`` wins a tie, one inside ``b`` loses it.
            until[at] = np.where(undo_x, born_x, born_y + 1)
            at = at[~crossed & (np.maximum(born_x, born_y) >= 0)]
        return good

    def merge(self, word: str) -> list[int]:
        """Exact encoding of one word (without its mark) by merging pairs in order of rank."""
        pieces = [self.vocabulary[c] for c in word[:-1]] + [self.vocabulary[word[-1] + self.suffix]]
        return self._merge_short(pieces) if len(pieces) < 200 else self._merge_long(pieces)

    def _merge_short(self, pieces: list[int]) -> list[int]:
        ranks, none = self.ranks, (_NO_RANK, 0)
        pairs = [ranks.get(pair, none)[0] for pair in zip(pieces, pieces[1:])]
        while pairs:
            least = min(pairs)
            if least == _NO_RANK:
                break
            i = pairs.index(least)
            pieces[i] = ranks[pieces[i], pieces[i + 1]][1]
            del pieces[i + 1], pairs[i]
            if i:
                pairs[i - 1] = ranks.get((pieces[i - 1], pieces[i]), none)[0]
            if i < len(pairs):
                pairs[i] = ranks.get((pieces[i], pieces[i + 1]), none)[0]
        return pieces

    def _merge_long(self, pieces: list[int]) -> list[int]:
        """The same with a heap, so very long words stay nearly linear."""
        after = list(range(1, len(pieces))) + [-1]
        before = list(range(-1, len(pieces) - 1))
        heap = []

        def consider(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                pair = pieces[i], pieces[after[i]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair][0], i, pair))

        for i in range(len(pieces)):
            consider(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            if pieces[i] != pair[0] or after[i] < 0 or pieces[after[i]] != pair[1]:
                continue
            gone = after[i]
            pieces[i] = self.ranks[pair][1]
            pieces[gone] = -1
            after[i] = after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            after[gone] = -1
            consider(i)
            consider(before[i])
        return [p for p in pieces if p >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encodings of byte-level words."""
        if not words:
            return []
        found = list(self.longest.iter_long("".join(map(_closed, words))))
        ids = np.array([i for _, i in found], dtype=np.int64)
        ends = np.array([e for e, _ in found], dtype=np.int64)
        borders = np.cumsum([len(w) for w in words])
        owner = np.searchsorted(borders, ends, "right")
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        bad = set(owner[inside[~self.separate(ids[inside], ids[inside + 1])]].tolist())
        cuts = np.searchsorted(owner, np.arange(len(words) + 1), "left").tolist()
        plain = ids.tolist()
        return [self.merge(w) if i in bad else plain[cuts[i] : cuts[i + 1]] for i, w in enumerate(words)]

    def _words(self, chunk: str) -> list[str]:
        """Byte-level words of a stretch of text without white space."""
        if chunk in self.specials:
            return []
        if chunk.isascii() and chunk.isprintable():
            return _ASCII_WORDS.findall(chunk.lower())
        tokenizer = self.tokenizer
        return [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(chunk))]

    def _learn(self, chunks: set[str]) -> None:
        """Encode stretches of text without white space and keep the results."""
        pieces = list(map(self._words, chunks))
        words = self.known_words
        new = list({w for own in pieces for w in own if w not in words})
        words.update((w, np.array(ids, dtype="<u4").tobytes()) for w, ids in zip(new, self.encode_words(new)))
        self.known.update((c, b"".join([words[w] for w in own])) for c, own in zip(chunks, pieces))
        self.known.update((t, np.array([i], dtype="<u4").tobytes()) for t, i in self.specials.items())

    def _stretches(self, text: str) -> list[str]:
        return _WHITE_SPACE.split(text) if _INFORMATION_SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text as little-endian unsigned 32-bit integers."""
        cut = [self.special.split(t) if self.special and "<" in t else [t] for t in texts]
        stretches = [[[p] if p in self.specials else self._stretches(p) for p in parts] for parts in cut]
        chunks = [[c for own in parts for c in own] if len(parts) > 1 else parts[0] for parts in stretches]
        wanted = set().union(*chunks)
        new = wanted.difference(self.known)
        if len(self.known) + len(new) > _MOST_WORDS:
            self.forget()
            new = wanted
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, own)) for own in chunks]

    def decode(self, ids: bytes) -> str:
        """Text of token ids: the tokens as they stand in the vocabulary, joined by spaces."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """Encode column ``text`` of every row and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (decoded text in UTF-8);
    ``with_ids`` adds the ids and the decoded text themselves as ``ids`` (in
    that binary form) and ``decoded``.  A NULL or empty text has no tokens.
    The tokenizer file is read on the driver and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if with_ids:
        schema += ", ids binary, decoded string"

    def rows_of(encoder: WordEncoder, part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for ids in encoder.encode([t or "" for t in part.column(1).to_pylist()]):
            decoded = encoder.decode(ids)
            row = (
                len(ids) // 4,
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest(),
            )
            rows.append((*row, ids, decoded) if with_ids else row)
        columns = [part.column(0), *map(pa.array, zip(*rows))]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        try:
            for batch in batches:
                for first in range(0, batch.num_rows, 500):
                    yield rows_of(encoder, batch.slice(first, 500))
        finally:  # the process stays for other tasks, which need the memory
            encoder.forget()
            pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, schema)
