"""Similarity join on word shingles: which documents share at least 80% of their shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at
least 0.8. The join is exact and never compares all pairs:

1. A fixed-size table counts how often shingles occur. It only fixes the order in which a
   document's shingles are looked at: rare ones first.
2. Documents that link must share one of their first, rarest shingles, and their sizes
   differ by a fifth at most. The inverted lists of those shingles say which sets belong
   together: all sets of one list go to the cell of the first set in it.
3. Each set has a signature of one to two bits per shingle. Two signatures differ in no more
   bits than their sets differ in shingles, so sets without a possible partner leave the cell
   before any shingles are moved.
4. Within a cell, a T-occurrence search finds for each set the others that reach the
   required overlap: short inverted lists are merged by counting, and the long lists are
   only probed by binary search for the sets that can still reach it.

A cell too large for one task is split into blocks that all hold the cell's first set. The
sets that do not join the first set's group are then searched in every other block, so no
link is lost and no group of copies meets in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.llm.components import connected_components
from chirpscope.llm.shingles import mix, shingle_sets
from chirpscope.llm.tables import numbered, slices, written

_COUNTERS = 1 << 20
_COUNTER_BLOCKS = 64
_POSTINGS_PER_TASK = 4_000_000
_POSTINGS_PER_ROW = 2_000_000
_SETS_PER_BLOCK = 192
_SHINGLES_PER_BLOCK = 2_000_000
_SPOTS = 1 << 20
# Sets that link differ in size by a factor of 1.25 at most, so they lie in the same or in
# neighbouring bands of this width.
_BAND = math.log(1.26)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least 0.8.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its shingle set) and
    ``component_id``, the smallest doc_id reachable over links, itself included. Texts that
    are null or hold no word have an empty set and link with nothing. Repeated rows are
    equal sets and so one group. Other columns are ignored. An empty table gives an empty
    result.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    summary = written(docs.mapInArrow(_summarise, "doc_id long, n_shingles long, set_id long, signature binary, "
                                                  "block int, counts binary"), "shingle-sets")
    sets = summary.where("block is null").select("doc_id", "n_shingles", "set_id")
    levels, shingles = _frequency_levels(summary)
    tasks = max(1, math.ceil(0.35 * shingles / _POSTINGS_PER_TASK),
                int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pairs = (docs.select("text").mapInArrow(_postings(levels, 4 * tasks), "bucket int, tokens binary, sets binary")
             .repartition(tasks, "bucket").mapInArrow(_first_of_list, "cell long, set_id long"))
    members = written(pairs.distinct(), "list-members")
    first = (summary.where("n_shingles > 0").groupBy("set_id")
             .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                  F.first("signature").alias("signature")))
    first = written(first, "distinct-sets")
    cells = written(_blocks(members, first), "cells")
    found = written(_searched(_with_sets(_screened(cells), docs)), "found")
    again = _screened(_left_over(cells, found))
    links = found.select(F.col("set_id").alias("a"), F.col("root").alias("b"))
    if not again.isEmpty():
        more = _searched(_with_sets(again, docs))
        links = links.unionByName(more.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    return _labelled(sets, first, connected_components(links))


def without_near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Keep the first document of each group of near-duplicates, with all columns."""
    rows = numbered(docs)
    found = near_duplicates(rows, "row", f"document.{text}").where("component_id <> doc_id")
    return rows.join(found.select(F.col("doc_id").alias("row")), "row", "left_anti").select("document.*")


def _labelled(sets: DataFrame, first: DataFrame, groups: DataFrame) -> DataFrame:
    """Give every document the smallest doc_id of its group of linked sets."""
    grouped = first.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = written(grouped.join(least, "component").select("set_id", "component_id"), "set-labels")
    # Only sets that stand for several documents, or link, have a label other than their own.
    return (sets.join(labels, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _set_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit identifier of each set of hashes; 0 for an empty set."""
    padded = np.append(mix(hashes), np.uint64(0))
    sums = np.add.reduceat(padded, offsets[:-1]) if len(offsets) > 1 else padded[:0]
    ids = mix(sums ^ np.diff(offsets).astype(np.uint64)).view(np.int64)
    ids[np.diff(offsets) == 0] = 0
    return ids


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size and identifier; at the end this task's shingle counters."""
    counts = np.zeros(_COUNTERS, dtype=np.int64)
    for batch in slices(batches, "text"):
        hashes, offsets = shingle_sets(batch.column("text"))
        counts += np.bincount((hashes % np.uint64(_COUNTERS)).astype(np.int64), minlength=_COUNTERS)
        n = batch.num_rows
        signatures = [_signature(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(_set_ids(hashes, offsets)),
             pa.array(signatures, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
            ["doc_id", "n_shingles", "set_id", "signature", "block", "counts"])
    blocks = [part.astype(np.uint32).tobytes() for part in np.split(counts, _COUNTER_BLOCKS)]
    empty = pa.nulls(_COUNTER_BLOCKS, pa.int64())
    yield pa.RecordBatch.from_arrays(
        [empty, empty, empty, pa.nulls(_COUNTER_BLOCKS, pa.binary()), pa.array(range(_COUNTER_BLOCKS), pa.int32()),
         pa.array(blocks, pa.binary())], ["doc_id", "n_shingles", "set_id", "signature", "block", "counts"])


def _signature(hashes: np.ndarray) -> bytes:
    """Whether an odd number of hashes falls on each bit; a power of two of bits, at least one per hash."""
    bits = 1 << max(6, (len(hashes) - 1).bit_length())
    places = (hashes >> np.uint64(20) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1).tobytes()


def _frequency_levels(summary: DataFrame) -> tuple[np.ndarray, int]:
    """The magnitude (number of bits) of each of the fixed number of counters, and their sum."""
    parts = (summary.where("block is not null").select("block", "counts")
             .repartition(_COUNTER_BLOCKS, "block").mapInArrow(_add_counters, "block int, counts binary").collect())
    size = _COUNTERS // _COUNTER_BLOCKS
    counts = np.zeros(_COUNTERS, dtype=np.int64)
    for part in parts:
        counts[part.block * size:(part.block + 1) * size] = np.frombuffer(part.counts, dtype=np.int64)
    return np.frexp(counts.astype(float))[1].astype(np.uint8), int(counts.sum())


def _add_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), dtype=np.uint32).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                      pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["block", "counts"])


def _postings(levels: np.ndarray, buckets: int):
    """Spread the rarest shingles of every set, by size band, over ``buckets``.

    A set of n shingles meets every larger set it links with on its first n - 8n/9 + 1
    shingles, and every other one on its first n - 4n/5 + 1.
    """
    def pack(tokens: list, sets: list) -> pa.RecordBatch:
        tokens, sets = np.concatenate(tokens), np.concatenate(sets)
        bucket = (tokens >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(bucket.astype(np.uint32), kind="stable")
        tokens, sets, bucket = tokens[order].astype(np.uint32), sets[order], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets), append=np.uint64(buckets)))
        spans = list(zip(cuts[:-1], cuts[1:]))
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts[:-1]].astype(np.int32)),
             pa.array([tokens[a:b].tobytes() for a, b in spans], pa.binary()),
             pa.array([sets[a:b].tobytes() for a, b in spans], pa.binary())], ["bucket", "tokens", "sets"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sets, held = [], [], 0
        for batch in slices(batches, "text"):
            hashes, offsets = shingle_sets(batch.column("text"))
            sizes = np.diff(offsets)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            rank = levels[(hashes % np.uint64(_COUNTERS)).astype(np.int64)]
            order = np.argsort(rows * 256 + rank, kind="stable")  # rare first, then by hash
            place = np.arange(len(rows)) - offsets[:-1][rows]
            ids = _set_ids(hashes, offsets)
            band = np.floor(np.log(np.maximum(sizes, 1)) / _BAND).astype(np.uint64)
            for up, needed in ((0, -(-4 * sizes // 5)), (1, -(-8 * sizes // 9))):
                taken = place < (sizes - needed + 1)[rows]
                of = rows[taken]
                tokens.append(mix(hashes[order[taken]] ^ mix(band[of] + np.uint64(up + 1))))
                sets.append(ids[of])
                held += len(of)
            if held >= _POSTINGS_PER_ROW:
                yield pack(tokens, sets)
                tokens, sets, held = [], [], 0
        if held:
            yield pack(tokens, sets)

    return run


def _first_of_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each set with the first set of every inverted list it stands in.

    Only the first set of a list is kept in memory, so a shingle that very many documents
    share costs no more than a rare one.
    """
    known, firsts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def merge(tokens: np.ndarray, sets: np.ndarray):
        nonlocal known, firsts
        order = np.argsort(tokens, kind="stable")
        tokens, sets = tokens[order], sets[order]
        new = np.ones(len(tokens), dtype=bool)
        new[1:] = tokens[1:] != tokens[:-1]
        heads = np.flatnonzero(new)
        first = sets[heads]
        if len(known):
            at = np.minimum(np.searchsorted(known, tokens[heads]), len(known) - 1)
            old = known[at] == tokens[heads]
            first[old] = firsts[at[old]]
        else:
            old = np.zeros(len(heads), dtype=bool)
        cells = np.repeat(first, np.diff(np.append(heads, len(tokens))))
        apart = cells != sets
        joined = np.concatenate([known, tokens[heads[~old]]])
        order = np.argsort(joined, kind="stable")
        known, firsts = joined[order], np.concatenate([firsts, first[~old]])[order]
        pairs = np.unique(np.stack([cells[apart], sets[apart]], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["cell", "set_id"])

    tokens, sets, held = [], [], 0
    for batch in batches:
        for bucket, token, members in zip(batch.column("bucket").to_pylist(), batch.column("tokens"), batch.column("sets")):
            part = np.frombuffer(token.as_buffer(), dtype=np.uint32).astype(np.uint64)
            tokens.append(part | np.uint64(bucket << 32))
            sets.append(np.frombuffer(members.as_buffer(), dtype=np.int64))
            held += len(part)
            if held >= max(_POSTINGS_PER_ROW // 2, len(known) // 2):
                yield merge(np.concatenate(tokens), np.concatenate(sets))
                tokens, sets, held = [], [], 0
    if held:
        yield merge(np.concatenate(tokens), np.concatenate(sets))


def _blocks(members: DataFrame, first: DataFrame) -> DataFrame:
    """Deal each cell's sets into blocks that fit a task; the cell's first set is in all of them."""
    members = written(members.join(first, "set_id"), "sized-members")
    sizes = members.groupBy("cell").agg(
        F.greatest(F.ceil(F.count("*") / _SETS_PER_BLOCK), F.ceil(F.sum("n_shingles") / _SHINGLES_PER_BLOCK))
        .cast("int").alias("blocks"))
    sizes = written(sizes, "cell-sizes")
    dealt = members.join(sizes, "cell").select(
        "cell", F.pmod(F.xxhash64("set_id", "cell"), "blocks").cast("int").alias("block"), "blocks", "set_id", "doc_id",
        "n_shingles", "signature", F.lit(0).alias("part"))
    heads = (sizes.join(first.withColumnRenamed("set_id", "cell"), "cell")
             .select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "blocks",
                     F.col("cell").alias("set_id"), "doc_id", "n_shingles", "signature", F.lit(0).alias("part")))
    return dealt.unionByName(heads).withColumn("role", F.lit("both"))


def _left_over(cells: DataFrame, found: DataFrame) -> DataFrame:
    """Sets of split cells that did not join the first set's group, against all blocks of their cell."""
    split = cells.where("blocks > 1").drop("role", "part")
    joined = found.where("with_first").select("cell", "block", "set_id")
    asked = written(split.where("set_id <> cell").join(joined, ["cell", "block", "set_id"], "left_anti")
                    .withColumnRenamed("block", "own"), "asked-sets")
    parts = written(asked.groupBy("cell").agg(F.ceil(F.count("*") / _SETS_PER_BLOCK).cast("int").alias("parts")), "asked-parts")
    queries = (asked.join(parts, "cell")
               .withColumn("part", F.pmod(F.xxhash64("set_id", "cell"), "parts").cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("block <> own")
               .drop("own", "parts").withColumn("role", F.lit("query")))
    index = (split.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .drop("parts").withColumn("role", F.lit("index")))
    return queries.unionByName(index)


def _screened(cells: DataFrame) -> DataFrame:
    """Keep the sets whose signature allows a link with another set of their block."""
    keys = ["cell", "block", "part"]
    return written(cells.select(*keys, "set_id", "doc_id", "role", "n_shingles", "signature")
                   .repartition(*keys).sortWithinPartitions(*keys)
                   .mapInArrow(_screen_blocks, "cell long, block int, part int, set_id long, doc_id long, role string"), "screened")


def _screen_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def screened(rows: pa.Table) -> list[pa.RecordBatch]:
        sizes, roles = rows["n_shingles"].to_numpy(), rows["role"].to_numpy()
        signatures = [np.frombuffer(s.as_py(), dtype=np.uint8) for s in rows["signature"]]
        keys = np.stack([rows[c].to_numpy() for c in ("cell", "block", "part")])
        cuts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        possible = np.concatenate([
            possible_links(signatures[a:b], sizes[a:b], roles[a:b] != "index", roles[a:b] != "query")
            for a, b in zip(cuts, np.append(cuts[1:], len(sizes)))])
        kept = rows.select(["cell", "block", "part", "set_id", "doc_id", "role"]).filter(pa.array(possible))
        return kept.combine_chunks().to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("cell", "block", "part")])
        last = int((keys == keys[:, -1:]).all(axis=0).argmax())  # the last block may go on in the next batch
        previous = held[0] if held else None
        if last or previous is not None and any(
                previous.column(c)[0] != batch.column(c)[0] for c in ("cell", "block", "part")):
            yield from screened(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from screened(pa.Table.from_batches(held))


def possible_links(signatures: list[np.ndarray], sizes: np.ndarray, asks: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Whether each set may link with another, of which one asks and the other is listed.

    Sets x and y of similarity 0.8 differ in at most (|x| + |y|) / 9 shingles. Longer
    signatures are folded to the shortest, which can only lower the number of differing bits.
    """
    width = min(map(len, signatures))
    folded = np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in signatures]).view(np.uint64)
    possible = np.zeros(len(sizes), dtype=bool)
    for i in np.flatnonzero(asks):
        apart = np.bitwise_count(folded ^ folded[i]).sum(axis=1, dtype=np.int64)
        close = listed & (9 * apart <= sizes + sizes[i])
        close[i] = False
        possible |= close
        possible[i] |= close.any()
    return possible


def _with_sets(cells: DataFrame, docs: DataFrame) -> DataFrame:
    """Attach each set's shingles, read again from the text of one document that has them."""
    wanted = written(cells.groupBy("doc_id", "set_id").agg(
        F.collect_set(F.struct("cell", "block", "part", "role")).alias("cells")), "wanted-sets")
    # Most texts are not wanted. A broadcast of at most _SPOTS numbers keeps them out of the shuffle.
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(_SPOTS))
    near = docs.join(F.broadcast(wanted.select(spot.alias("spot")).distinct()), spot == F.col("spot"), "left_semi")
    joined = near.join(wanted, "doc_id").select("text", "set_id", "cells")
    rows = joined.mapInArrow(
        _encode_sets, "set_id long, shingles binary, cells array<struct<cell long, block int, part int, role string>>")
    return rows.select("set_id", "shingles", F.inline("cells"))


def _encode_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes, offsets = shingle_sets(batch.column("text"))
        sets = pa.array([hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
        encoded = pa.RecordBatch.from_arrays([batch.column("set_id"), sets, batch.column("cells")],
                                             ["set_id", "shingles", "cells"])
        # A doc_id that stands on several rows may bring texts with other sets.
        yield encoded.filter(pa.array(_set_ids(hashes, offsets) == batch.column("set_id").to_numpy()))


def _searched(rows: DataFrame) -> DataFrame:
    """Search every block; returns each set with the root of its group in that block."""
    keys = ["cell", "block", "part"]
    return (rows.repartition(*keys).sortWithinPartitions(*keys)
            .select(*keys, "set_id", "role", "shingles")
            .mapInArrow(_search_blocks, "cell long, block int, set_id long, root long, with_first boolean"))


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, rows = None, {}

    def finish():
        ids = list(rows)
        roots = linked_groups([rows[i][1] for i in ids], [rows[i][0] != "index" for i in ids],
                              [rows[i][0] != "query" for i in ids])
        first = roots[ids.index(key[0])] if key[0] in rows else -1
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]] * len(ids), pa.int64()), pa.array([key[1]] * len(ids), pa.int32()),
             pa.array(ids, pa.int64()), pa.array([ids[r] for r in roots], pa.int64()), pa.array([r == first for r in roots])],
            ["cell", "block", "set_id", "root", "with_first"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("cell", "block", "part", "set_id", "role")]
        for cell, block, part, set_id, role, shingles in zip(*columns, batch.column("shingles")):
            if key != (cell, block, part):
                if rows:
                    yield finish()
                key, rows = (cell, block, part), {}
            if set_id not in rows or role == "both":
                rows[set_id] = role, np.frombuffer(shingles.as_py(), dtype=np.uint64)
    if rows:
        yield finish()


def linked_groups(sets: list[np.ndarray], asks: list[bool], listed: list[bool]) -> list[int]:
    """Group sorted sets of hashes over links of similarity 0.8; the group's root for each set.

    Sets that ask are searched among the listed ones. If all sets do both, the members of the
    largest group wait. Another group may become the largest, so those outside it are searched
    after all. In the end all sets never searched are in one group, and every other link was seen.
    """
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), np.where(listed, sizes, 0))
    tokens = np.concatenate([s for s, ok in zip(sets, listed) if ok] or [np.zeros(0, dtype=np.uint64)])
    order = np.argsort(tokens, kind="stable")  # so each list names its sets in ascending order
    tokens, owners = tokens[order], owners[order]
    members = [1] * len(sets)
    largest = 0
    mutual = all(asks) and all(listed)
    waiting = [i for i in range(len(sets)) if asks[i]]
    while waiting:
        skipped = []
        for i in waiting:
            if mutual and find(i) == find(largest):
                skipped.append(i)
                continue
            for j in t_occurrence(sets[i], tokens, owners, sizes):
                a, b = find(i), find(int(j))
                if a != b:
                    root[max(a, b)] = min(a, b)
                    members[min(a, b)] += members[max(a, b)]
                    largest = max(find(largest), min(a, b), key=lambda k: members[k])
        waiting = [i for i in skipped if find(i) != find(largest)]
    return [find(i) for i in range(len(sets))]


def t_occurrence(query: np.ndarray, tokens: np.ndarray, owners: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sets that share enough shingles with ``query`` for a similarity of at least 0.8.

    ``tokens`` and ``owners`` are the inverted lists, one after another. Sets that reach the
    least overlap T must occur T - L times in the lists other than the L longest. Those short
    lists are merged by counting; the long ones are probed only for the sets left.
    """
    begin, end = np.searchsorted(tokens, query, "left"), np.searchsorted(tokens, query, "right")
    lengths = end - begin
    least = -(-4 * len(query) // 5)
    skipped = int(least / (0.01 * math.log2(max(2, lengths.max(initial=0))) * least + 1)) if least > 1 else 0
    by_length = np.argsort(lengths, kind="stable")
    short, long = by_length[:len(query) - skipped], by_length[len(query) - skipped:]
    short = short[lengths[short] > 0]
    spans = lengths[short]
    at = np.repeat(begin[short] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
    counts = np.bincount(owners[at], minlength=len(sizes))
    left = np.flatnonzero(counts >= max(1, least - skipped))
    for k in long:
        if lengths[k] and len(left):
            list_ = owners[begin[k]:end[k]]
            place = np.minimum(np.searchsorted(list_, left), len(list_) - 1)
            counts[left] += list_[place] == left
    union = sizes[left] + len(query) - counts[left]
    return left[100 * counts[left] >= 80 * union]
