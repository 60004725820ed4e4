"""Language identification by cross-parsing with suffix automata.

For each language a suffix automaton of labelled text recognises every string
that occurs in it.  A new text is parsed greedily into the longest phrases
each automaton knows.  Text in the language of the labelled sample falls into
few long phrases, other text into many short ones; the number of phrases,
normalised by the text's length, estimates the cross entropy, and the language
with the fewest wins.

The automata of all languages are one transition table over the bytes of
lower-cased letters.  Texts are parsed in blocks of a fixed length, all blocks
of a batch at once, so whole texts of any length are read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.words import text_slices

UNDETERMINED = "und"
_BLOCK = 256
_PARSED_AT_ONCE = 8192


def letters_only(text: Column) -> Column:
    """Lower-cased letters with single spaces for everything between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton of all substrings of ``text``; state 0 is the start."""
    following: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return following


@dataclass
class LanguageModel:
    """Joint transition table of the automata; ``roots`` holds each language's start state."""

    languages: list[str]
    roots: np.ndarray
    symbols: np.ndarray  # byte -> column of the table; column 0 is for unknown bytes
    table: np.ndarray

    @classmethod
    def build(cls, samples: dict[str, str]) -> LanguageModel:
        """Automata of one sample text per language."""
        texts = {language: sample.encode() for language, sample in sorted(samples.items())}
        used = sorted(set(b"".join(texts.values())))
        symbols = np.zeros(256, dtype=np.int64)
        symbols[used] = np.arange(1, len(used) + 1)
        width = len(used) + 1
        tables, roots, states = [], [], 0
        for text in texts.values():
            following = suffix_automaton(text)
            table = np.full((len(following), width), -1, dtype=np.int32)
            for state, edges in enumerate(following):
                table[state, symbols[list(edges)]] = list(edges.values())
            table[table >= 0] += states
            roots.append(states)
            tables.append(table)
            states += len(following)
        joined = np.concatenate(tables).ravel() if tables else np.zeros(0, dtype=np.int32)
        return cls(list(texts), np.array(roots, dtype=np.int64), symbols, joined)

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of phrases of each row (first axis) in each language (second axis)."""
        sizes = np.diff(offsets)
        blocks = -(-sizes // _BLOCK)
        rows = np.repeat(np.arange(len(sizes)), blocks)
        number = np.arange(len(rows)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = offsets[rows] + number * _BLOCK
        lengths = np.minimum(_BLOCK, offsets[rows + 1] - starts)
        symbols = np.append(self.symbols[data], 0)
        width = int(self.symbols.max()) + 1
        roots = self.roots[:, None]
        counts = np.zeros((len(sizes), len(self.languages)), dtype=np.int64)
        # Longest blocks first, so finished ones drop off the end.
        order = np.argsort(-lengths, kind="stable")
        for low in range(0, len(order), _PARSED_AT_ONCE):
            own = order[low : low + _PARSED_AT_ONCE]
            open_until = np.searchsorted(-lengths[own], -np.arange(_BLOCK), "left")
            state = np.repeat(roots, len(own), axis=1)
            cuts = np.ones(state.shape, dtype=np.int64)
            for step in range(int(lengths[own[0]])):
                n = open_until[step]
                symbol = symbols[starts[own[:n]] + step]
                onward = self.table[state[:, :n] * width + symbol]
                stuck = onward < 0
                cuts[:, :n] += stuck
                afresh = self.table[roots * width + symbol]
                state[:, :n] = np.where(stuck, np.where(afresh < 0, roots, afresh), onward)
            np.add.at(counts, rows[own], cuts.T)
        return counts

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of every row; rows without letters are undetermined."""
        names, scores = [], []
        for _, _, data, offsets in text_slices(column):
            sizes = np.diff(offsets)
            if not self.languages:
                names += [UNDETERMINED] * len(sizes)
                scores.append(np.zeros(len(sizes)))
                continue
            counts = self.phrases(data, offsets)
            best = counts.argmin(axis=1)
            ordered = np.sort(counts, axis=1).astype(float)
            second = ordered[:, 1] if len(self.languages) > 1 else sizes + 1.0
            margin = np.where(sizes > 0, 1 - ordered[:, 0] / np.maximum(second, 1), 0.0)
            names += [self.languages[i] if size else UNDETERMINED for i, size in zip(best, sizes)]
            scores.append(np.clip(margin, 0, 1))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def learn_languages(
    labelled: DataFrame, documents_per_language: int = 200, characters_per_document: int = 400,
    characters_per_language: int = 24_000,
) -> LanguageModel:
    """Build the automata from a bounded sample of ``labelled`` (``text``, ``lang``, ``doc_id``).

    The sample takes the documents with the smallest hash values of each
    language, at most the three given bounds of text.  Rows without text or
    language are ignored.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    # Expect twice the wanted number, so hardly any language falls short of it.
    shares = F.create_map(
        *[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 2 * documents_per_language / n))]
    )
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(10**9)) / F.lit(1e9)
    samples: dict[str, str] = {}
    if counts:
        picked = rows.where(draw < shares[F.col("lang")]).select(
            "lang", draw.alias("draw"), letters_only(F.substring("text", 1, characters_per_document)).alias("text")
        )
        taken: dict[str, list[str]] = {}
        for row in sorted(picked.collect(), key=lambda r: (r["draw"], r["text"])):
            own = taken.setdefault(row["lang"], [])
            if len(own) < documents_per_language:
                own.append(row["text"])
        samples = {lang: " ".join(own)[:characters_per_language] for lang, own in taken.items()}
    return LanguageModel.build({lang: text for lang, text in samples.items() if text.strip()})


def identify_languages(docs: DataFrame, model: LanguageModel, name: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language of column ``text`` and a score from 0 to 1 to every row.

    The score is the share of phrases the winner saves against the runner-up.
    A text that is NULL or has no letters gets ``und`` and 0.  Only the text is
    looked at; all columns are kept, and ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [F.col(f"`{f}`") for f in docs.columns if f not in (name, score)]

    def identify(letters: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(letters)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["language", "score"])

    # Only the letters go to Python.  Nondeterministic, so that a filter on the language does not parse the texts again.
    found = F.arrow_udf(identify, "language string, score double").asNondeterministic()(letters_only(F.col("text")))
    return docs.select(*kept, found.alias("_identified")).select(
        *kept, F.col("_identified.language").alias(name), F.col("_identified.score").alias(score)
    )
