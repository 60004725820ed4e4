"""Ranked search against scoring every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from souk.llm.search import best_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, rank int, score string"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs: list[tuple], items: set[tuple], k: int) -> set[tuple]:
    bags = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    bags = [(doc_id, bag) for doc_id, bag in bags if bag]
    total = sum(sum(bag.values()) for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    found = []
    for item, text in items:
        scores = []
        for doc_id, bag in bags:
            m = 75 + 25 * sum(bag.values()) * len(bags) // total
            score = 0
            for term in terms(text):
                w = math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * holding[term] + 1)))
                score += w * (1_000_000_000 * bag[term] // (1000 * bag[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1):
            found.append((item, rank, doc_id, -score))
    return found


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdéß1", k=draw.randint(1, 4))) for _ in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    return lambda n: draw.choice([" ", "-", "\n"]).join(draw.choices(words, weights, k=n))


def test_search_equals_scoring_every_document(spark, texts):
    docs = [(i * 3, texts(1 + i % 60).title() if i % 5 else texts(3), 0, "x") for i in range(1500)]
    docs += [(10_000 + i, docs[7][1], 0, "x") for i in range(60)]  # more equal documents than places
    docs += [(1, None, 0, "x"), (2, "", 0, "x"), (4, " .,! ", 0, "x"), (None, texts(9), 0, "x"), (5, texts(9000), 0, "x")]
    docs += [(6, "same row", 0, "x")] * 2
    items = [(f"q{i}", texts(1 + i)) for i in range(30)] + [("copies", docs[7][1]), ("same", "row SAME same"), ("same", "row")]
    items += [("none", None), ("empty", "..."), ("unseen", "zzzz"), (None, "same")] + [("twice", "b b b")] * 2
    queries = spark.createDataFrame(items, "item_id string, text string")
    found = best_documents(spark.createDataFrame(docs, DOCS).repartition(3), queries)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(scored(docs, set(items), 20), key=str)


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "some text", 0, "x")], DOCS)
    queries = spark.createDataFrame([(7, "text")], "item_id long, text string")
    assert best_documents(docs.limit(0), queries).count() == 0
    assert best_documents(docs, queries.limit(0)).schema == best_documents(docs, queries).schema
    assert [tuple(r) for r in best_documents(docs, queries).collect()] == [(7, 1, 1, scored([(1, "some text")], {(7, "text")}, 1)[0][3])]
