"""Near-duplicate vectors by cosine similarity, with a small-world graph per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.llm.components import connected_components
from chirpscope.llm.tables import written
from chirpscope.llm.vector_graph import VectorGraph

SHARD_SIZE = 32_768
RECALL = 0.99


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = RECALL,
                           shard_size: int = SHARD_SIZE, vec_id: str = "vec_id", embedding: str = "embedding",
                           label: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold`` and group them.

    The vectors of a label are dealt into shards of about ``shard_size``. Each shard builds a
    graph, and every vector of the label searches it. A shard widens its search beam until an
    audit against brute force finds at least ``recall`` of all links, for its own vectors and
    for those of other shards. Every link found is checked by its cosine in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable over links, itself included) and ``kept``
    (whether that is the vector itself). Vectors link with nothing if their label is null, or if
    they are null, zero, of another length than most of their label, or hold null or
    non-finite components. Repeated rows with one vec_id are the same vector and count once as a
    link. Equal vectors are searched once. Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"),
                          F.col(embedding).cast("array<double>").alias("embedding"))
    usable = rows.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    usable = usable.withColumn("width", F.size("embedding"))
    sizes = usable.groupBy("label", "width").count().withColumn(
        "shards", F.ceil(F.col("count") / shard_size).cast("int")).drop("count")
    dealt = (usable.join(written(sizes, "shard-counts"), ["label", "width"])
             .withColumn("own", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
             .withColumn("asks", F.col("shard") != F.col("own")))
    keys = ["label", "width", "shard"]
    found = written(dealt.select(*keys, "asks", "vec_id", "embedding").repartition(*keys)
                    .sortWithinPartitions(*keys, "asks", "vec_id")
                    .mapInArrow(_searcher(threshold, recall), "vec_id long, n_links long, near long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.where("near is not null").select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _unit(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


class _Shard:
    """One shard's vectors, equal ones held once, and the groups that their links make."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, threshold: float, recall: float):
        self.threshold, self.recall = threshold, recall
        self.ids, first = np.unique(ids, return_index=True)
        different, self.of_row, self.copies = np.unique(vectors[first], axis=0, return_inverse=True, return_counts=True)
        self.of_row = self.of_row.ravel()
        self.graph = VectorGraph(different)
        self.beam = self.graph.audited_beam(threshold, recall)
        self.groups = self.ids  # until the links are known

    def own_links(self) -> pa.RecordBatch:
        """Count each vector's links within the shard and join the groups they make."""
        vectors, size = self.graph.vectors, len(self.graph.vectors)
        query, near, full = self.graph.within(vectors, self.threshold, self.beam)
        many = np.zeros(size, dtype=bool)
        many[full] = True
        counts, label, seen = np.zeros(size, dtype=np.int64), np.arange(size), []
        for rows, within in self.graph.exactly(vectors[full], self.threshold):
            counts[full[rows]] = within @ self.copies
            row, other = np.nonzero(within)
            seen.append((other[~many[other]], full[rows][row][~many[other]]))
            pairs = np.unique(np.stack([label[full[rows]][row], label[other]]), axis=1)
            label = _least_reachable(size, *np.concatenate([pairs, pairs[::-1]], axis=1))[label]
        # Either side of a link may have missed it.
        few, itself = ~many[near], np.flatnonzero(~many)
        seen += [(query, near), (near[few], query[few]), (itself, itself)]
        query, near = np.unique(np.stack([np.concatenate(side) for side in zip(*seen)]), axis=1)
        np.add.at(counts, query, self.copies[near])
        query, near = label[query], label[near]
        label = _least_reachable(size, np.concatenate([query, near]), np.concatenate([near, query]))[label]
        least = np.full(size, np.iinfo(np.int64).max)
        np.minimum.at(least, label[self.of_row], self.ids)
        self.groups = least[label]  # the smallest id that each different vector reaches in this shard
        return _links(self.ids, counts[self.of_row] - 1, self.ids, self.groups[self.of_row])

    def links_from(self, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        """Links of vectors of other shards, counted, with one for each group that they reach."""
        self.beam = self.graph.audited_beam(self.threshold, self.recall, vectors, self.beam)
        query, near, full = self.graph.within(vectors, self.threshold, self.beam)
        counts = np.zeros(len(ids), dtype=np.int64)
        np.add.at(counts, query, self.copies[near])
        reached = [np.stack([ids[query], self.groups[near]])]
        for rows, within in self.graph.exactly(vectors[full], self.threshold):
            counts[full[rows]] = within @ self.copies
            row, other = np.nonzero(within)
            reached.append(np.unique(np.stack([ids[full[rows]][row], self.groups[other]]), axis=1))
        return _links(ids, counts, *np.concatenate(reached, axis=1))


def _links(ids: np.ndarray, counts: np.ndarray, linked: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    """A row with each vector's number of links, and one for each different link that joins groups."""
    pairs = np.unique(np.stack([linked, near]), axis=1)
    linked, near = pairs[:, pairs[0] != pairs[1]]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([ids, linked])), pa.array(np.concatenate([counts, np.zeros(len(linked), dtype=np.int64)])),
         pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(near)])], ["vec_id", "n_links", "near"])


def _searcher(threshold: float, recall: float):
    """One pass over sorted shards: first a shard's own vectors, then those of other shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, units, shard, last = None, [], [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            label, width, number, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "width", "shard", "asks"))
            new = np.ones(len(label), dtype=bool)
            new[1:] = ((label[1:] != label[:-1]) | (width[1:] != width[:-1]) | (number[1:] != number[:-1]) | (asks[1:] != asks[:-1]))
            cuts = [*np.flatnonzero(new), len(label)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                now = label[begin], width[begin], number[begin]
                if ids and (now != key or asks[begin]):
                    shard = _Shard(np.concatenate(ids), np.concatenate(units), threshold, recall)
                    yield shard.own_links()
                    ids, units = [], []
                if now != key:
                    key, last = now, None
                    shard = None
                part = batch.slice(begin, end - begin)
                part_ids, part_units = part.column("vec_id").to_numpy(), _unit(part.column("embedding"))
                if not asks[begin]:
                    ids.append(part_ids)
                    units.append(part_units)
                elif shard:
                    once = np.diff(part_ids, prepend=part_ids[0] - 1 if last is None else last) != 0  # rows are in order of vec_id
                    last = part_ids[-1]
                    if once.any():
                        yield shard.links_from(part_ids[once], part_units[once])
        if ids:
            yield _Shard(np.concatenate(ids), np.concatenate(units), threshold, recall).own_links()

    return run


def _least_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest one it reaches over the links between ``a`` and ``b``."""
    least = np.arange(size)
    for _ in range(size + 1):
        before = least.copy()
        np.minimum.at(least, a, before[b])
        least = least[least]
        if np.array_equal(before, least):
            break
    return least
