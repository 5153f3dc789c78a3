"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (columns ``a`` and ``b``) with the smallest node it reaches.

    Every pass puts the nodes in a new random order, hooks each node to the first of its
    neighbours and itself, and contracts the links. Whatever the nodes are called, a part of
    them that does not depend on their number is gone after each pass, so passes grow with the
    logarithm of the longest chain. Links, nodes and labels stay distributed; the driver only
    asks whether links are left. Loops and repeated links are ignored. Returns ``node`` and
    ``component``; nodes without a link to another node are left out.
    """
    links = written(_normal(links), "links")
    labels, number = None, 0
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(F.min(_drawn("b", number)), _drawn("a", number))["node"]
        hooks = written(both.groupBy("a").agg(first.alias("parent")).withColumnRenamed("a", "node"), "hooks")
        labels = written(_relabelled(labels, hooks, "component"), "labels") if labels else (
            hooks.withColumnRenamed("parent", "component"))
        links = written(_normal(_relabelled(_relabelled(links, hooks, "a"), hooks, "b")), "links")
        number += 1
    if not labels:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    least = labels.groupBy("component").agg(F.min("node").alias("parent")).withColumnRenamed("component", "node")
    return _relabelled(labels, least, "component")


def _drawn(node: str, number: int) -> F.Column:
    """A node after its lot in pass ``number``."""
    return F.struct(F.xxhash64(node, F.lit(number)).alias("lot"), F.col(node).alias("node"))


def _normal(links: DataFrame) -> DataFrame:
    return (links.where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _relabelled(rows: DataFrame, hooks: DataFrame, column: str) -> DataFrame:
    """Replace the node in ``column`` by its parent; nodes without links keep their label."""
    parents = hooks.select(F.col("node").alias(column), "parent")
    return (rows.join(parents, column, "left")
            .withColumn(column, F.coalesce("parent", column)).select(*rows.columns))
