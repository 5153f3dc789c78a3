"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Rows are leaves. The leaves of each source form a tree, and the roots of these trees form one
more tree, whose root stands for the dataset. Every node is the SHA-256 of up to ``fan_out``
nodes below it, written as hexadecimal text.

A tree is cut into aligned blocks of ``fan_out`` ** ``height`` leaves. A block keeps each of
its levels as one string of digests of equal width: substrings of that width times
``fan_out`` are hashed to the level above, and the substrings on both sides of a node are its
siblings. The roots of the blocks are the leaves of the next round, so a source of any size
takes a few rounds and no task holds more than one block of it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpscope.llm.tables import written

_DIGEST = 64


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values one after another: ``-`` for null, else UTF-8 length, ``:`` and value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def dataset_manifest(docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                     source: str = "source", doc_id: str = "doc_id", keep: Mapping[str, Column] | None = None,
                     fan_out: int = 3, height: int = 6) -> DataFrame:
    """The leaf of each row, its path, the root of its source's tree and the root of all.

    A leaf is the :func:`row_digest` of ``fields``. Leaves of one source ascend by ``doc_id``
    (null first; rows of one id by their digest), sources by their UTF-8 bytes (null first).
    Repeated rows are leaves of their own. Columns that are not in ``fields`` change nothing.
    A table without rows gives no rows.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``path`` (one entry per level with the
    joined siblings to the ``left`` and ``right``; both are empty for a lone node) and the
    columns of ``keep``, which are computed from ``docs``.
    """
    kept = keep or {}
    leaves = written(docs.select(
        _source_key(F.col(source)).alias("tree"), F.col(doc_id).alias("key"), row_digest([F.col(f) for f in fields]).alias("digest"),
        F.struct(F.col(doc_id).alias("doc_id"), *[value.alias(name) for name, value in kept.items()]).alias("row"),
        F.monotonically_increasing_id().alias("tie")), "leaves")
    trees = _grown(_placed(leaves, ["tree", "key", "digest", "tie"]).drop("key", "tie"), fan_out, height)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"),
                                F.struct(F.col("tree")).alias("row"))
    top = _grown(_placed(subroots, ["tree", "key"]).drop("key"), fan_out, height)
    root = top[-1].select("tree", "block", F.struct(F.col("root").alias("root")).alias("known"), _no_path().alias("above"))
    sources = _paths(top, root, fan_out).select(
        F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("block"),
        F.struct(F.col("digest").alias("subroot"), F.col("known.root").alias("root")).alias("known"), F.col("path").alias("above"))
    return _paths(trees, sources, fan_out).select("row.doc_id", F.col("digest").alias("leaf"), "known.subroot", "known.root", "path",
                                         *[f"row.{name}" for name in kept])


def _source_key(source: Column) -> Column:
    """A text that is never null and sorts like the source, null first."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _no_path() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's ``place`` in its tree, from 0, and the ``size`` of the tree.

    The nodes are range-sorted into files. A tree's run in a file is counted, and the runs
    before it give the place of its first node, so no tree is numbered in one task.
    """
    ordered = written(nodes.repartitionByRange(*order).sortWithinPartitions(*order), "ordered")
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    ordered = ordered.select("*", F.struct(part.alias("part"), F.col("_metadata.file_name").alias("file")).alias("file"),
                             F.col("_metadata.row_index").alias("at"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ordered.groupBy("tree", "file").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("nodes"))
            .select("tree", "file", (F.coalesce(F.sum("nodes").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("nodes").over(tree).alias("size")))
    return (ordered.join(runs, ["tree", "file"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("file", "at", "shift"))


def _grown(nodes: DataFrame, fan_out: int, height: int) -> list[DataFrame]:
    """Rounds of blocks, from the leaves up to a single block per tree."""
    width = fan_out ** height
    largest = nodes.agg(F.max("size")).first()[0] or 1
    rounds = [written(_blocks(nodes, fan_out, height), "blocks")]
    while largest > width:
        largest = -(-largest // width)
        nodes = rounds[-1].select("tree", F.ceil(F.col("size") / width).alias("size"), F.col("block").alias("place"),
                                  F.col("root").alias("digest"), F.lit(None).cast("string").alias("row"))
        rounds.append(written(_blocks(nodes, fan_out, height), "blocks"))
    return rounds


def _blocks(nodes: DataFrame, fan_out: int, height: int) -> DataFrame:
    """Aligned blocks of nodes with the digests of each level as one string.

    ``steps`` holds, for each level below the root, how many of the block's nodes one node of
    that level covers. A tree of several blocks takes all levels of each, even of a short one.
    """
    steps = F.array(*[F.lit(fan_out ** level) for level in range(height)])
    grouped = (nodes.groupBy("tree", "size", F.floor(F.col("place") / fan_out ** height).alias("block"))
               .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
               .withColumn("steps", F.filter(steps, lambda step: step < F.col("size"))))
    lowest = F.array(F.array_join("nodes.digest", "").cast("binary"))
    levels = F.aggregate("steps", lowest, lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1), fan_out))))
    return (grouped.withColumn("levels", levels)
            .withColumn("root", F.element_at("levels", -1).cast("string")))


def _parents(level: Column, fan_out: int) -> Column:
    """Hash every run of ``fan_out`` digests; the last run can be shorter."""
    run = fan_out * _DIGEST
    starts = F.sequence(F.lit(1), F.length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda start: F.sha2(F.substring(level, start, F.lit(run)), 256)), "").cast("binary")


def _paths(rounds: list[DataFrame], above: DataFrame, fan_out: int) -> DataFrame:
    """The nodes of the lowest round with their paths, given what lies above each tree's last block.

    ``above`` has one row per tree; its ``known`` values are handed down to every node.
    """
    for blocks in reversed(rounds):
        nodes = blocks.join(above, ["tree", "block"]).select(
            "tree", "steps", "levels", "known", "above", F.posexplode("nodes").alias("at", "node"))
        paths = nodes.select("tree", F.col("node.place").alias("block"), "node.digest", "node.row", "known",
                             F.concat(_siblings(F.col("at"), fan_out), "above").alias("path"))
        above = paths.select("tree", "block", "known", F.col("path").alias("above"))
    return paths


def _siblings(at: Column, fan_out: int) -> Column:
    """For each level of a block, the digests that stand beside the node over place ``at``."""
    def beside(step: Column, level: Column) -> Column:
        digests = F.element_at("levels", level + 1)
        node = F.floor(at / step).cast("int")
        first = node - node % fan_out
        return F.struct(
            F.substring(digests, first * _DIGEST + 1, (node - first) * _DIGEST).cast("string").alias("left"),
            F.substring(digests, (node + 1) * _DIGEST + 1, (first + fan_out - 1 - node) * _DIGEST).cast("string").alias("right"))

    return F.transform("steps", beside)
