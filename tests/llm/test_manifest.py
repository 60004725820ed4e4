"""The Merkle manifest against one built node by node, on rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from souk.llm import manifest
from souk.llm.manifest import dataset_manifest, row_digest

SCHEMA = "doc_id long, source string, text string, tree string, place string, key string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def reduced(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """Top of a tree, and for each node its siblings on the way there."""
    at = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf, place in enumerate(at):
            run = runs[place // fanout]
            proofs[leaf] += run[: place % fanout] + run[place % fanout + 1 :]
        at = [place // fanout for place in at]
        nodes = [sha(*run) for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple], fanout: int) -> set[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    tops, below = [], []
    for source in sources:
        own = [(r[0] is not None, r[0] or 0, leaf_of(r), r[0]) for r in rows if r[1] == source]
        own = sorted(own, key=lambda r: r[:3])
        top, proofs = reduced([leaf for _, _, leaf, _ in own], fanout)
        tops.append(top)
        below.append((own, proofs))
    root, above = reduced(tops, fanout)
    return [
        (key, leaf, subroot, root, sha(*proof, *rest), root)
        for (own, proofs), subroot, rest in zip(below, tops, above)
        for (_, _, leaf, key), proof in zip(own, proofs)
    ]


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("fanout", [2, 16])
def test_manifest_equals_one_built_node_by_node(spark, fanout):
    rows = [(i * 7, "hot", f"text {i}", "t", "p", "k") for i in range(300)]
    rows += [(5, f"s{i}", None, None, None, None) for i in range(20)] + [(None, "é", "", "", "", "")] * 3
    rows += [(8, None, "Ä" * 500, "t", "p", "k"), (8, None, "other", "t", "p", "k"), (1, "", "x", "t", "p", "k")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = docs.withColumn("leaf", row_digest("doc_id", "source", "text"))
    found = dataset_manifest(leaves, "doc_id", "source", "leaf", fanout=fanout)
    assert ordered(found.collect()) == ordered(expected(rows, fanout))


def test_replaced_leaf_gives_the_root_of_the_changed_table(spark):
    rows = [(i, "ab"[i % 2], f"Text {i}") for i in range(70)]
    other = [(i, s, t.lower() if i == 33 else t) for i, s, t in rows]
    changed = F.when(F.col("doc_id") == 33, F.sha2(F.lit("2:331:b7:text 33"), 256))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaves = docs.select("doc_id", "source", row_digest("doc_id", "source", "text").alias("leaf"), changed.alias("new"))
    found = {r.doc_id: r for r in dataset_manifest(leaves, "doc_id", "source", "leaf", "new").collect()}
    assert found[33].folded_root == expected(other, 16)[0][3] != found[33].root
    assert all(r.folded_root == r.root for i, r in found.items() if i != 33)


def test_single_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, text string")
    leaves = one.withColumn("leaf", row_digest("doc_id", "source", "text"))
    leaf = leaf_of((1, "a", "x"))
    assert [tuple(r) for r in dataset_manifest(leaves, "doc_id", "source", "leaf").collect()] == [
        (1, leaf, leaf, leaf, sha(), leaf)
    ]
    assert dataset_manifest(leaves.limit(0), "doc_id", "source", "leaf").count() == 0


def test_parent_resumes_before_any_child():
    children = [sha(str(i)).encode() for i in range(5)]
    parent = manifest.Parent(children)
    other = sha("other").encode()
    for slot in range(5):
        changed = children[:slot] + [other] + children[slot + 1 :]
        assert parent.resumed(slot, other) == manifest.Parent(changed).digest
