"""Toxic passages of documents, tagged by a linear-chain conditional random field.

Each word is toxic or not.  The field weighs the word itself, its neighbours
and the tag before it; forward and backward passes over the whole text give
the probability of each tag.  Words that are more likely toxic than not form
the reported spans, and their probabilities add up to the document's score.

Only documents carry labels, so the words to learn from are labelled first:
those in toxic documents that occur in toxic ones far more often than chance
would have it, in several documents and in several surroundings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.scratch import settled
from souk.llm.words import IS_MARK, lower_ascii, mixed, split_words, text_slices, word_hashes

SAMPLE_DOCUMENTS = 6_000  # labelled documents learned from, at most
SAMPLE_BYTES = 10_000  # longer documents are not learned from
FIELD_WORDS = 400_000  # words of them that the field is fitted to, at most
REACH = 20  # words around a finding that it is learned with
STEPS = 40
DECAY = 1e-5


@dataclass
class Words:
    """Words of some texts as features, with the place of each text among them."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray  # byte ranges in the texts
    ends: np.ndarray
    first: np.ndarray  # whether a word begins its text

    def features(self, known: np.ndarray) -> np.ndarray:
        """For each word, the places in ``known`` of itself, of the word before and of the one after.

        The place after the last stands for other words and for the ends of a text.
        """
        at = np.searchsorted(known, self.hashes)
        at[at == len(known)] = 0
        own = np.where(known[at] == self.hashes, at, len(known)) if len(known) else at
        before = np.where(self.first, len(known), np.roll(own, 1))
        after = np.where(np.roll(self.first, -1), len(known), np.roll(own, -1))
        return np.stack([own, before, after])

    def of(self, own: np.ndarray) -> Words:
        """The marked words; what follows a gap counts as a text of its own."""
        first = self.first | ~np.roll(own, 1)
        return Words(self.hashes[own], self.rows[own], self.starts[own], self.ends[own], first[own])


def _split(data: np.ndarray, offsets: np.ndarray) -> Words:
    data = lower_ascii(data)
    words = split_words(data, offsets, IS_MARK)
    first = np.ones(len(words.rows), dtype=bool)
    first[1:] = words.rows[1:] != words.rows[:-1]
    return Words(word_hashes(data, words), words.rows, words.starts, words.ends, first)


def _chained(steps: np.ndarray) -> np.ndarray:
    """Row vectors after each of the ``n`` 2x2 ``steps``, from (1, 1), each scaled to add up to 1.

    The chain is cut into equal pieces.  Products within all pieces grow side
    by side, and the vectors that enter the pieces follow one from another.
    """
    n = steps.shape[2]
    width = max(1, math.isqrt(n))
    pieces = -(-n // width)
    grid = np.zeros((2, 2, pieces * width))
    grid[0, 0] = grid[1, 1] = 1
    grid[:, :, :n] = steps
    grid = np.ascontiguousarray(grid.reshape(2, 2, pieces, width).transpose(3, 0, 1, 2))
    for at in range(1, width):
        before, step = grid[at - 1], grid[at]
        product = before[:, 0, None] * step[None, 0] + before[:, 1, None] * step[None, 1]
        grid[at] = product / product.sum(axis=(0, 1))
    entering = np.empty((2, pieces))
    a, b = 0.5, 0.5
    for piece, ((p, q), (r, s)) in enumerate(grid[-1].transpose(2, 0, 1).tolist()):
        entering[:, piece] = a, b
        a, b = a * p + b * r, a * q + b * s
        a, b = a / (a + b), b / (a + b)
    vectors = entering[0] * grid[:, 0] + entering[1] * grid[:, 1]
    vectors = vectors.transpose(1, 2, 0).reshape(2, -1)[:, :n]
    return vectors / vectors.sum(axis=0)


@dataclass
class ToxicityModel:
    """Weights of the field and of the score; without labels of both kinds it knows nothing."""

    known: np.ndarray  # hashes of the words with weights, in order
    weights: np.ndarray  # of a word itself, before and after another; the last is for all other words
    moves: np.ndarray  # of a tag after a tag; the last row begins a text
    scale: tuple[float, float]  # score of a document without findings, and slope

    def marginals(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each word is toxic, and of each pair of tags before and at a word."""
        toxic = sum(weights[side] for weights, side in zip(self.weights, features))
        emitted = np.exp(np.stack([-toxic, toxic]) / 2)  # by tag
        steps = np.where(first, np.exp(self.moves[2])[None, :, None], np.exp(self.moves[:2])[:, :, None]) * emitted
        forward = _chained(steps)
        # Backward, a step is crossed from its later side.
        backward = np.full_like(forward, 0.5)
        backward[:, :-1] = _chained(steps.transpose(1, 0, 2)[:, :, ::-1])[:, :-1][:, ::-1]
        both = forward * backward
        earlier = np.full_like(forward, 0.5)
        earlier[:, 1:] = forward[:, :-1]
        pairs = earlier[:, None] * steps * backward[None]
        return both[1] / both.sum(axis=0), pairs / pairs.sum(axis=(0, 1))

    def likely(self, words: Words) -> np.ndarray:
        """Probability that each word is toxic."""
        if not len(words.rows):
            return np.zeros(0)
        return self.marginals(words.features(self.known), words.first)[0]

    def tag(self, texts: pa.Array) -> Iterator[tuple[float, list[dict]]]:
        """Score and toxic spans of each text."""
        for first, end, data, offsets in text_slices(texts):
            words = _split(data, offsets)
            likely = self.likely(words)
            found = _evidence(likely, words.rows, end - first)
            spans = [[] for _ in range(end - first)]
            if len(likely):
                toxic = likely >= 0.5
                joined = toxic & np.roll(toxic, 1) & ~words.first
                opens = np.flatnonzero(toxic & ~joined)
                closes = np.flatnonzero(toxic & ~np.roll(joined, -1))
                # Places count characters: bytes that do not continue one.
                places = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                for a, b in zip(opens.tolist(), closes.tolist()):
                    row = int(words.rows[a])
                    begin = places[offsets[row]]
                    spans[row].append(
                        {"start": int(places[words.starts[a]] - begin), "end": int(places[words.ends[b]] - begin)}
                    )
            yield from zip(_sigmoid(self.scale[0] + self.scale[1] * found).tolist(), spans)


def _evidence(likely: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Evidence against each text: its likeliest word, and the logarithm of its number of toxic words."""
    most = np.zeros(n)
    np.maximum.at(most, rows, likely)
    return most + np.log1p(np.bincount(rows, np.where(likely >= 0.5, likely, 0), n))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _suspicious(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Which words to label toxic, given the labels of their documents.

    A word counts once per document and once per surroundings, whichever is
    less: copies of a document repeat the surroundings, and one long document
    repeats its own words.  Its counts must differ from the share of all words
    by more than the most deviant of so many words would by chance.
    """
    kinds, word = np.unique(words.hashes, return_inverse=True)
    before = np.where(words.first, 0, np.roll(words.hashes, 1)).astype(np.uint64)
    after = np.where(np.roll(words.first, -1), 0, np.roll(words.hashes, -1)).astype(np.uint64)
    around = mixed(mixed(before + np.uint64(1)) + after)
    support = []
    for label in (False, True):
        own = toxic[words.rows] == label
        counts = []
        for other in (words.rows.astype(np.uint64), around):
            _, at = np.unique(mixed(words.hashes[own]) + other[own], return_index=True)
            counts.append(np.bincount(word[own][at], minlength=len(kinds)))
        support.append(np.minimum(*counts))
    clean, bad = support
    share = bad.sum() / (bad.sum() + clean.sum())
    total = np.maximum(bad + clean, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        deviance = 2 * (
            np.where(bad > 0, bad * np.log(bad / (total * share)), 0)
            + np.where(clean > 0, clean * np.log(clean / (total * (1 - share))), 0)
        )
    marked = (bad > clean) & (deviance > 2 * math.log(len(kinds)))
    return marked[word] & toxic[words.rows]


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from the ``text`` of ``docs`` and the ``toxic`` (1 or 0) that ``labels`` give their ``doc_id``.

    At most ``sample_documents`` labelled documents are taken, at most half of
    them of each kind, by a hash of the texts.  Documents of more than
    ``SAMPLE_BYTES`` bytes, without text or without a label are left out.
    """
    hashed = docs.where(F.octet_length("text").between(1, SAMPLE_BYTES)).select(
        "doc_id", "text", F.xxhash64("text").alias("hash")
    )
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    # The sample is drawn without the texts, which are then read where they lie.
    usable = settled(hashed.drop("text").join(known, "doc_id"), "toxicity-labels")
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    share = (counts.get(True, 0) + 0.5) / (sum(counts.values()) + 1)
    unknown = ToxicityModel(np.zeros(0, np.uint64), np.zeros((3, 1)), np.zeros((3, 2)), (math.log(share / (1 - share)), 0.0))
    if len(counts) < 2:
        return unknown
    kinds = [usable.where(F.col("toxic") == kind).orderBy("hash").limit(sample_documents // 2) for kind in counts]
    drawn = F.broadcast(kinds[0].unionByName(kinds[1]).distinct())  # at most sample_documents rows
    rows = hashed.join(drawn, ["doc_id", "hash"]).orderBy("hash", "text").select("text", "toxic").toArrow().combine_chunks()
    toxic = np.asarray(rows["toxic"].combine_chunks().cast(pa.int8())) == 1
    # How many documents each of the sample stands for.
    stands_for = np.where(toxic, counts[True] / toxic.sum(), counts[False] / (~toxic).sum())
    _, _, data, offsets = next(text_slices(rows["text"].combine_chunks(), limit=sample_documents * SAMPLE_BYTES))
    words = _split(data, offsets)
    if not len(words.rows):
        return unknown
    tags = _suspicious(words, toxic)
    # The surroundings of all findings, and as many texts without any; a sample's order is one by chance.
    own = np.convolve(tags, np.ones(2 * REACH + 1), "same") > 0.5
    own &= np.cumsum(own) <= FIELD_WORDS // 2
    clean = np.bincount(words.rows, tags, len(toxic))[words.rows] == 0
    own |= clean & (np.cumsum(clean) <= max(own.sum(), FIELD_WORDS // 20))
    model = _fitted_field(words.of(own), tags[own])
    model.scale = _fit_score(_evidence(model.likely(words), words.rows, len(toxic)), toxic, stands_for)
    return model


def _fitted_field(words: Words, tags: np.ndarray) -> ToxicityModel:
    """Raise the likelihood of ``tags`` by gradient steps scaled to each weight's history."""
    known, counts = np.unique(words.hashes, return_counts=True)
    known = known[counts > 1]
    model = ToxicityModel(known, np.zeros((3, len(known) + 1)), np.zeros((3, 2)), (0.0, 0.0))
    features, first = words.features(known), words.first
    tags = tags.astype(int)
    seen = np.zeros((3, 2))
    np.add.at(seen, (np.where(first, 2, np.roll(tags, 1)), tags), 1)
    past, past_moves = np.full_like(model.weights, 1e-8), np.full_like(seen, 1e-8)
    for _ in range(STEPS):
        likely, pairs = model.marginals(features, first)
        missed = tags - likely
        slope = np.stack([np.bincount(side, missed, len(known) + 1) for side in features])
        slope -= DECAY * len(tags) * model.weights
        expected = np.vstack([pairs[:, :, ~first].sum(axis=2), pairs[:, :, first].sum(axis=(0, 2))])
        past += slope**2
        past_moves += (seen - expected) ** 2
        model.weights += slope / np.sqrt(past)
        model.moves += (seen - expected) / np.sqrt(past_moves)
    return model


def _fit_score(found: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on the evidence, by Newton's method; the slope is not negative."""
    x = np.stack([np.ones_like(found), found])
    at = np.zeros(2)
    for _ in range(25):
        p = _sigmoid(at @ x)
        slope = x @ (counts * (toxic - p)) - 0.1 * at
        at = at + np.linalg.solve((x * counts * p * (1 - p)) @ x.T + 0.1 * np.eye(2), slope)
    return float(at[0]), max(float(at[1]), 0.0)


def tag_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score", spans: str = "spans") -> DataFrame:
    """Add each document's toxicity from 0 to 1 and the places of its toxic passages.

    A place counts characters from the start of ``text``; the end is exclusive.
    Every text is read whole.  A missing text, or one without letters and
    digits, has no spans and the score of a document without findings.  Columns
    named like the two new ones are replaced, all others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = "score double, spans array<struct<start:int,end:int>>"

    @F.arrow_udf(f"struct<{found.replace('score ', 'score:').replace('spans ', 'spans:')}>")
    def tagged(texts: pa.Array) -> pa.Array:
        scores, places = zip(*shared.value.tag(texts)) if len(texts) else ((), ())
        place = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(places, pa.list_(place))], ["score", "spans"]
        )

    return docs.withColumn(score, tagged("text")).withColumns(
        {spans: F.col(f"`{score}`.spans"), score: F.col(f"`{score}`.score")}
    )
