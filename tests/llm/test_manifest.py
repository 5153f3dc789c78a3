"""The manifest's roots and proofs against a plain recomputation."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chirpscope.llm.manifest import dataset_manifest, fold, siblings_digest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS])


def tree(nodes):
    """The root, and for each node its siblings from the bottom up as (left, right) per level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, above = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for k in range(len(run)):
                for leaf in under[at + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            upper.append(digest(*run))
            above.append(sum(under[at:at + 3], []))
        nodes, under = upper, above
    return nodes[0], paths


def expected(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row["source"]].append((row["doc_id"], leaf_of(row)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for _, leaf in sorted(sources[s])]) for s in order]
    root, tops = tree([subroot for subroot, _ in trees])
    return sorted((doc_id, leaf, subroot, root, digest(*[side for level in path + top for side in level]))
                  for s, (subroot, paths), top in zip(order, trees, tops)
                  for (doc_id, leaf), path in zip(sorted(sources[s]), paths))


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: a source of most rows, lone ones, one without a name, odd texts and a repeated row."""
    sizes = {"big": 95, "é": 1, "z": 3, "": 9, None: 10, "a": 2, "Z": 28}
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            i = len(rows) * 7919 % 1000
            text = [None, "", "a\nb", "é" * 50, "x" * 100_000][i % 5]
            rows.append({"doc_id": i, "source": source, "lang": None if i % 3 else "en", "n_chars": i, "text": text, "root": "x", "tree": 1})
    return rows + [rows[0]]


@pytest.mark.parametrize("height", [1, 2, 6])
def test_proofs_equal_a_plain_tree(spark, rows, height):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, root string, tree int")
    manifest = dataset_manifest(docs, height=height).cache()
    got = manifest.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path"))).collect()
    assert sorted(map(tuple, got)) == expected(rows)
    assert manifest.where(fold(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()
    assert manifest.where(fold(F.sha2("leaf", 256), F.col("path")) == F.col("root")).isEmpty()


def test_manifest_of_one_row_and_of_none(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    one = dataset_manifest(spark.createDataFrame([(None, None, None, None, None)], schema)).collect()
    assert [(r["leaf"], r["subroot"], r["root"], r["path"]) for r in one] == [(digest("-----"),) * 3 + ([],)]
    assert dataset_manifest(spark.createDataFrame([], schema)).collect() == []
