"""The manifest against trees built node by node."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reelsight.llm import manifest

SCHEMA = "doc_id long, source string, text string, tree string, path string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The top of a tree and each leaf's siblings, as (left, right) for each level."""
    paths, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, place in enumerate(places):
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            paths[i].append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
            places[i] = place // 16
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [700, 1, 16, 33, *[2] * 20]])
def test_proofs_equal_those_of_plain_trees(spark, sizes):
    draw = random.Random(1)
    names = [None, "", "Z", "a", *(f"s{i:02d}" for i in range(20)), "é"]
    rows = [(n, name, draw.choice([None, "", "é ü", f"text {n}"]), "t", "p", "r")
            for n, name in enumerate(name for name, size in zip(names, sizes) for _ in range(size))]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("text")))
    found = {r.doc_id: r for r in manifest.prove(table, "source", "doc_id", "leaf")
             .withColumn("folded", manifest.fold(F.col("leaf"))).withColumn("forged", manifest.fold(F.lit("0"))).collect()}
    assert len(found) == len(rows)
    groups = {name: sorted(r for r in rows if r[1] == name) for name in names[:len(sizes)]}
    trees = [plain_tree([plain_leaf(r[0], r[2]) for r in own]) for own in groups.values()]
    root, above = plain_tree([top for top, _ in trees])
    for own, (top, paths), rest in zip(groups.values(), trees, above):
        for row, path in zip(own, paths):
            got = found[row[0]]
            assert (got.subroot, got.root, got.folded, got.tree) == (top, root, root, "t")
            assert [tuple(step) for step in got.path] == path + rest
            assert got.forged != root


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a", "x", None, None, None), (1, "a", "x", None, None, None), (1, "a", "x", None, None, None), (1, "a", "y", None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("text")))
    found = manifest.prove(table, "source", "doc_id", "leaf").withColumn("folded", manifest.fold(F.col("leaf")))
    assert found.count() == 4 and found.where("folded = root").count() == 4
    assert manifest.prove(table.limit(0), "source", "doc_id", "leaf").count() == 0
