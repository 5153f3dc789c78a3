"""Align the tokens of two tokenizers over a corpus, and count which ids stand for each other.

Both tokenizers split the same bytes. Where a token of each ends at the same byte, a group
ends, and every token of the first tokenizer in a group is linked with every token of the
second one there.

Documents are numbered in chunks of a bounded size. For each pair of linked ids a chunk keeps
the set of its documents as a compressed bitmap: two bytes per document, or one bit per
document of the chunk where that is shorter. Slices of a chunk are merged into one bitmap per
pair. Further planes hold how often a document links the pair, one binary digit per plane.
Counts over the corpus are sums of set bits, and the scores of a document come back to it
through the bitmaps that hold it; texts are tokenised once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpscope.llm.packing import BatchTokenizer, ranges
from chirpscope.llm.tables import slices, written

_SLICE_BYTES = 2 << 20
_CHUNK_BYTES = 8 << 20
_CHUNK_DOCUMENTS = 1 << 16  # a document's number in its chunk takes two bytes
_LINKS_AT_ONCE = 1 << 22
_CHUNKS_PER_TASK = 1 << 32

_DOCUMENT = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
             ("n_links", pa.int64()), ("groups_sha256", pa.string())]
_POSTING = [("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("documents", pa.int64()), ("bitmap", pa.binary())]
_ROWS = pa.schema([("chunk", pa.int64()), ("number", pa.int32()), *_DOCUMENT, *_POSTING])
_DDL = ("chunk long, number int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "a int, b int, plane int, documents long, bitmap binary")


def align_tokenizers(docs: DataFrame, ranks_file: str | None = None, pieces_file: str | None = None,
                     doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Links between the ids of a byte-level BPE (``a``) and a SentencePiece model (``b``).

    ``ranks_file`` and ``pieces_file`` are read by every worker. By default they are
    ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names. Both tokenizers see the text after one space, which the
    second one adds itself. Special tokens written out in a text are ordinary text.

    A text that is null or empty, or that the second tokenizer changes, has no tokens: all its
    numbers are 0 and ``groups_sha256`` is empty. Repeated rows are documents of their own.
    Other columns are ignored.

    Returns two tables:

    * one row per document: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
      ``n_best`` (links to an id that no other exceeds in documents for the same ``a``),
      ``count_sum`` (documents of the linked pairs, added up over the links) and
      ``groups_sha256`` (of the groups' ids, written ``a1,a2|b1;a3|b2``);
    * one row per pair of linked ids: ``a``, ``b``, ``documents``, ``links`` and ``best``.
    """
    rows = written(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
                   .mapInArrow(_aligner(ranks_file, pieces_file), _DDL), "token-links")
    postings = rows.where("bitmap is not null").select(F.col("chunk").alias("holder"), *[name for name, _ in _POSTING])
    planes = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    pairs = postings.groupBy("a", "b").agg(F.sum(F.when(F.col("plane") == 0, F.col("documents"))).alias("documents"),
                                           F.sum(F.col("documents") * planes).alias("links"))
    best = F.col("documents") == F.max("documents").over(Window.partitionBy("a"))
    pairs = written(pairs.withColumn("best", best), "token-pairs")
    scored = postings.join(pairs.select("a", "b", F.col("documents").alias("count"), "best"), ["a", "b"])
    documents = rows.where("number is not null").select("chunk", "number", *[name for name, _ in _DOCUMENT])
    scores = (documents.groupBy("chunk").cogroup(scored.select("holder", "plane", "documents", "bitmap", "count", "best").groupBy("holder"))
              .applyInArrow(_with_scores, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                          "count_sum long, groups_sha256 string"))
    return scores, pairs


class _Pieces:
    """SentencePiece ids of texts, and the bytes that each id stands for."""

    def __init__(self, pieces_file: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=pieces_file)
        self._bytes = [self._piece(k) for k in range(self._model.get_piece_size())]
        self.sizes = np.array([len(piece) for piece in self._bytes])

    def _piece(self, k: int) -> bytes:
        piece = self._model.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(k) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """The ids of each text; None where they don't spell the text after one space."""
        found = self._model.encode(texts, num_threads=1)
        return [np.array(ids) if b"".join([self._bytes[k] for k in ids]) == b" " + text.encode() else None
                for text, ids in zip(texts, found)]


def _aligner(ranks_file: str | None, pieces_file: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        first = BatchTokenizer(ranks_file or os.path.join(folder, "byte_bpe_50k.tiktoken"))
        second = _Pieces(pieces_file or os.path.join(folder, "piece_bpe_32k.model"))
        digits = _digits(max(len(first.sizes), len(second.sizes)))
        chunk = Chunk(TaskContext.get().partitionId() * _CHUNKS_PER_TASK)
        for batch in slices(batches, "text", _SLICE_BYTES):
            if chunk.documents and (chunk.documents + batch.num_rows > _CHUNK_DOCUMENTS or chunk.size > _CHUNK_BYTES):
                yield from chunk.postings()
                chunk = Chunk(chunk.number + 1)
            yield chunk.add(batch, first, second, digits)
        yield from chunk.postings()

    return run


def _digits(ids: int) -> np.ndarray:
    """The decimal text of each id as bytes of equal width, with room for a separator after it."""
    width = len(str(ids)) + 1
    return np.array([str(k) for k in range(ids)], dtype=f"S{width}").view(np.uint8).reshape(ids, width)


def _filled(columns: dict[str, object], rows: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _ROWS], schema=_ROWS)


class Chunk:
    """The links of some documents, gathered slice by slice."""

    def __init__(self, number: int):
        self.number, self.documents, self.size = number, 0, 0
        self._keys: list[np.ndarray] = []  # first id, second id and document in one value, ascending
        self._times: list[np.ndarray] = []

    def add(self, batch: pa.RecordBatch, first: BatchTokenizer, second: _Pieces, digits: np.ndarray) -> pa.RecordBatch:
        """Tokenise and align a slice of documents; returns a row for each."""
        texts = batch.column("text").fill_null("")
        pieces = second.encode(texts.to_pylist())
        used = np.array([k for k, ids in enumerate(pieces) if ids is not None and len(ids)], dtype=np.int64)
        numbers = {name: np.zeros(batch.num_rows, dtype=np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
        digests = np.full(batch.num_rows, "", dtype=object)
        if len(used):
            spaced = pc.binary_join_element_wise("", texts.take(pa.array(used)), " ")
            counts, digests[used] = self._align(first.encode(spaced), first.sizes, [pieces[k] for k in used], second.sizes,
                                                digits, used + self.documents)
            for name, values in counts.items():
                numbers[name][used] = values
        places = np.arange(self.documents, self.documents + batch.num_rows)
        self.documents += batch.num_rows
        self.size += batch.column("text").nbytes
        return _filled({"chunk": np.full(batch.num_rows, self.number), "number": places, "doc_id": batch.column("doc_id"),
                        **numbers, "groups_sha256": digests}, batch.num_rows)

    def _align(self, a_texts, a_sizes, b_texts, b_sizes, digits, places) -> tuple[dict[str, np.ndarray], list[str]]:
        a, b = np.concatenate(a_texts).astype(np.int64), np.concatenate(b_texts).astype(np.int64)
        a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
        shared = np.zeros(a_ends[-1] + 1, dtype=bool)
        shared[a_ends] = True
        b_last = shared[b_ends]
        shared[:] = False
        shared[b_ends] = True
        a_last = shared[a_ends]
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        in_a, in_b = np.bincount(a_group), np.bincount(b_group)
        n_a, n_b = np.array([len(ids) for ids in a_texts]), np.array([len(ids) for ids in b_texts])
        last_group = a_group[np.cumsum(n_a) - 1] + 1
        n_groups = np.diff(last_group, prepend=0)
        first_group = last_group - n_groups
        self._link(a, b, a_group, in_b, np.cumsum(in_b) - in_b, np.repeat(places, n_a))

        order_a = np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a_group]
        order_b = np.arange(len(b)) + np.cumsum(in_a)[b_group]
        ids, marks = np.empty(len(a) + len(b), dtype=np.int64), np.empty(len(a) + len(b), dtype=np.uint8)
        ids[order_a], ids[order_b] = a, b
        marks[order_a] = np.where(a_last, ord("|"), ord(","))
        marks[order_b] = np.where(b_last, ord(";"), ord(","))
        counts = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.add.reduceat(in_a * in_b, first_group)}
        return counts, _digests(ids, marks, np.cumsum(n_a + n_b), digits)

    def _link(self, a, b, a_group, in_b, b_first, places) -> None:
        """Count the links of each pair and document, a bounded number of links at a time."""
        partners = in_b[a_group]
        parts = np.cumsum(partners) // _LINKS_AT_ONCE
        for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(parts)) + 1):
            repeats = partners[part]
            other = b[ranges(b_first[a_group[part]], repeats)]
            keys = np.repeat(a[part] << 40 | places[part], repeats) | other << 16
            keys, times = np.unique(keys, return_counts=True)
            self._keys.append(keys)
            self._times.append(times)

    def postings(self) -> Iterator[pa.RecordBatch]:
        """Each pair's documents as compressed bitmaps, plane by plane."""
        if not self._keys:
            return
        keys = np.concatenate(self._keys)
        order = np.argsort(keys, kind="stable")  # merges the slices, which are sorted
        keys, times = keys[order], np.concatenate(self._times)[order]
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, more = keys[firsts], np.add.reduceat(times, firsts) - 1
        yield self._bitmaps(keys, 0)
        for digit in range(int(more.max()).bit_length()):
            held = keys[more >> digit & 1 == 1]
            if len(held):
                yield self._bitmaps(held, digit + 1)

    def _bitmaps(self, keys: np.ndarray, plane: int) -> pa.RecordBatch:
        pairs, places = keys >> 16, (keys & 0xFFFF).astype(np.uint16)
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        counts = np.diff(starts, append=len(keys))
        width = bitmap_width(self.documents)
        listed = counts * 2 < width
        sizes = np.where(listed, counts * 2, width)
        begins = np.cumsum(sizes) - sizes
        data = np.zeros(sizes.sum(), dtype=np.uint8)
        row = np.repeat(np.arange(len(starts)), counts)
        single = listed[row]
        at = begins[row[single]] + 2 * (np.arange(len(keys)) - starts[row])[single]
        data[at], data[at + 1] = places[single] & 0xFF, places[single] >> 8
        dense = ~single
        np.bitwise_or.at(data, begins[row[dense]] + (places[dense] >> 3), (1 << (places[dense] & 7)).astype(np.uint8))
        offsets = np.append(begins, len(data)).astype(np.int32)
        bitmaps = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        found = pairs[starts]
        return _filled({"chunk": np.full(len(starts), self.number), "a": found >> 24, "b": found & 0xFFFFFF,
                        "plane": np.full(len(starts), plane), "documents": counts, "bitmap": bitmaps}, len(starts))


def bitmap_width(documents: int) -> int:
    """Bytes of a bitmap with one bit per document; shorter ones list the documents instead."""
    return (documents + 7) // 8


def _digests(ids: np.ndarray, marks: np.ndarray, ends: np.ndarray, digits: np.ndarray) -> list[str]:
    """SHA-256 of each document's ids in decimal with their marks, the last mark left out."""
    out, begin = [], 0
    for end in ends:
        digest = hashlib.sha256()
        for at in range(begin, end, _LINKS_AT_ONCE):
            part = slice(at, min(end, at + _LINKS_AT_ONCE))
            text = digits[ids[part]]
            text[np.arange(len(text)), (text != 0).sum(axis=1)] = marks[part]
            text = text[text != 0]
            digest.update(text[:-1] if part.stop == end else text)
        out.append(digest.hexdigest())
        begin = end
    return out


def _with_scores(documents: pa.Table, postings: pa.Table) -> pa.Table:
    """Add up, for each document of a chunk, the counts of the pairs whose bitmaps hold it."""
    documents = documents.sort_by("number")
    n_best, count_sum = (np.zeros(documents.num_rows, dtype=np.int64) for _ in range(2))
    for batch in postings.to_batches(max_chunksize=1 << 16):
        times = 1 << np.maximum(batch.column("plane").to_numpy() - 1, 0).astype(np.int64)
        best = times * batch.column("best").to_numpy(zero_copy_only=False)
        counts = times * batch.column("count").to_numpy()
        for row, place in _members(batch.column("bitmap"), batch.column("documents").to_numpy(), documents.num_rows):
            np.add.at(n_best, place, best[row])
            np.add.at(count_sum, place, counts[row])
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return pa.table([*[documents.column(name) for name in names], pa.array(n_best), pa.array(count_sum),
                     documents.column("groups_sha256")], [*names, "n_best", "count_sum", "groups_sha256"])


def _members(bitmaps: pa.Array, counts: np.ndarray, documents: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The documents in each bitmap, as pairs of the bitmap's row and the document's number."""
    width = bitmap_width(documents)
    listed = counts * 2 < width
    if listed.any():
        data = b"".join(bitmaps.filter(pa.array(listed)).to_pylist())
        yield np.repeat(np.flatnonzero(listed), counts[listed]), np.frombuffer(data, dtype="<u2").astype(np.int64)
    dense = np.flatnonzero(~listed)
    step = max(1, _LINKS_AT_ONCE // max(documents, 1))
    for at in range(0, len(dense), step):
        rows = dense[at:at + step]
        bits = np.frombuffer(b"".join(bitmaps.take(pa.array(rows)).to_pylist()), dtype=np.uint8).reshape(len(rows), width)
        row, place = np.nonzero(np.unpackbits(bits, axis=1, count=documents, bitorder="little"))
        yield rows[row], place
