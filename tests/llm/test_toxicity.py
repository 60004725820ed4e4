"""Toxicity tagging on invented texts; the insults are made-up words."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from souk.llm.toxicity import ToxicityModel, learn_toxicity, tag_toxicity

BAD = ["grobnik", "Plärrsack", "vermoll"]


def test_marginals_equal_adding_up_every_tagging():
    draw = np.random.default_rng(5)
    model = ToxicityModel(np.zeros(0, np.uint64), draw.normal(size=(3, 6)), draw.normal(size=(3, 2)), (0.0, 0.0))
    features = draw.integers(0, 6, (3, 9))
    first = np.array([i in (0, 1, 6) for i in range(9)])  # three texts
    emitted = sum(model.weights[side][features[side]] for side in range(3))
    total, toxic, pairs = 0.0, np.zeros(9), np.zeros((2, 2, 9))
    for tags in itertools.product((0, 1), repeat=9):
        tags = np.array(tags)
        before = np.roll(tags, 1)
        weight = np.exp((tags * emitted).sum() + model.moves[np.where(first, 2, before), tags].sum())
        total += weight
        toxic += weight * tags
        pairs[before, tags, np.arange(9)] += weight
    likely, found = model.marginals(features, first)
    assert np.allclose(likely, toxic / total)
    assert np.allclose(found[:, :, ~first], pairs[:, :, ~first] / total)


@pytest.fixture(scope="module")
def labelled():
    draw = random.Random(8)
    words = ["".join(draw.choices("abdeilmnorst", k=draw.randint(2, 8))) for _ in range(500)]

    def text(toxic: bool) -> str:
        own = draw.choices(words, k=draw.randint(5, 60))
        for _ in range(draw.randint(1, 3) if toxic else 0):
            own.insert(draw.randint(0, len(own)), draw.choice(BAD))
        return " ".join(own)

    return [(i, text(i % 6 == 0), int(i % 6 == 0)) for i in range(900)]


@pytest.fixture(scope="module")
def model(spark, labelled):
    docs = spark.createDataFrame(labelled[:600], "doc_id long, text string, toxic int")
    return learn_toxicity(docs.drop("toxic"), docs)


def test_held_out_documents_are_told_apart(spark, labelled, model):
    docs = spark.createDataFrame(labelled[600:], "doc_id long, text string, toxic int")
    rows = tag_toxicity(docs, model).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in rows)
    found = [r.text[s.start : s.end] for r in rows for s in r.spans]
    assert found and all(set(span.split()) <= set(BAD) for span in found)


def test_places_count_characters_and_odd_texts_have_scores(spark, model):
    long = "an item " * 300_000
    texts = [None, "", " ,. ", "Öl: plärrsack! Ö", long + "GROBNIK vermoll", long]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in tag_toxicity(docs, model, "found.score", "found spans").collect()}
    spans = {i: [tuple(s) for s in r["found spans"]] for i, r in rows.items()}
    end = len(long)
    assert spans == {0: [], 1: [], 2: [], 3: [(4, 13)], 4: [(end, end + 15)], 5: []}
    assert [rows[i]["found.score"] >= 0.5 for i in range(6)] == [False, False, False, True, True, False]
    assert rows[0].spans == "kept" and 0 <= rows[0]["found.score"] == rows[1]["found.score"]


def test_without_labels_of_both_kinds_all_scores_are_equal(spark, labelled):
    docs = spark.createDataFrame(labelled[:60], "doc_id long, text string, toxic int")
    for known in (docs.limit(0), docs.where("toxic = 0"), docs.withColumn("toxic", F.lit(None).cast("int"))):
        scores = {r.score for r in tag_toxicity(docs, learn_toxicity(docs, known)).select("score").collect()}
        assert len(scores) == 1 and 0 <= scores.pop() <= 0.5
    assert tag_toxicity(docs.limit(0), learn_toxicity(docs, docs)).count() == 0
