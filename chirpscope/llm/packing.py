"""Pack tokenised documents into sequences of equal length with little padding.

Each task tokenises its own documents and packs them where they are, so token ids never
move over the network. A document is cut into whole sequences and a rest. The rests wait in
a bounded pool, and every sequence is filled with the multiset of waiting lengths that comes
closest to its capacity (minimum bin slack). If no multiset fills it exactly, one waiting
piece is cut to fill it, so only the last sequence of a task can need padding.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.llm.shingles import span_hashes, text_bytes
from chirpscope.llm.tables import slices

_POOL = 4096
_TOKENIZED_BYTES = 24 << 20
_SEQUENCES_PER_TASK = 1 << 40

# The split pattern of the byte-level BPE vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The special token that this vocabulary finds in texts.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[33:127] = True
_WIDE = np.zeros(256, dtype=bool)
_WIDE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def pack_documents(docs: DataFrame, ranks_file: str | None = None, capacity: int = 2048, end_id: int = 1,
                   keep_ids: bool = False, doc_id: str = "doc_id", text: str = "text",
                   special_tokens: Mapping[str, int] = SPECIAL_TOKENS) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``capacity`` tokens.

    ``ranks_file`` lists the tokens of a byte-level BPE vocabulary with their ranks; every
    worker reads it. By default it is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names. ``special_tokens`` are those that keep their own id
    where a text holds them written out, and ``end_id`` closes each document. A null text counts as empty, so its document is just ``end_id``. Repeated rows
    are packed as often as they occur. Other columns are ignored.

    Returns one row per piece: ``doc_id``, ``start`` (its first token's place in the
    document), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit values),
    ``doc_tokens`` (the document's tokens, the closing id included), ``sequence_id`` and
    ``offset`` (its place in that sequence); with ``keep_ids`` also ``ids``.
    """
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + (", ids array<int>" if keep_ids else ""))
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(_packer(ranks_file, capacity, end_id, keep_ids, dict(special_tokens)), schema))


class BatchTokenizer:
    """Byte-level BPE ids of many texts at once; each distinct word is encoded once.

    The split pattern always cuts before a single space between two characters that are not
    white space, so the parts between such spaces have ids of their own. Parts that begin a
    text, or end it in anything but a visible ASCII character, are encoded one by one.
    ``special_tokens`` must not hold white space.
    """

    def __init__(self, ranks_file: str, special_tokens: Mapping[str, int] | None = None):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=dict(special_tokens or {}))
        tokens = ranks | {token.encode(): k for token, k in (special_tokens or {}).items()}
        self.sizes = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
        for token, rank in tokens.items():
            self.sizes[rank] = len(token)

    def _encode(self, text: np.ndarray) -> np.ndarray:
        return self._encoding.encode_to_numpy(text.tobytes().decode("utf-8"), allowed_special="all")

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of each text; nulls are empty texts."""
        data, offsets = text_bytes(column)
        if not len(data):
            return [np.zeros(0, dtype=np.uint32) for _ in range(len(column))]
        filled = np.diff(offsets) > 0
        begins = _cuts(data)
        begins[offsets[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        first_parts = np.searchsorted(starts, offsets)
        tails = first_parts[1:][filled] - 1
        tails = tails[~_VISIBLE[data[ends[tails] - 1]]]
        alone = np.concatenate([first_parts[:-1][filled], tails])
        hashes = span_hashes(data, starts, ends) | np.uint64(1 << 63)
        hashes[alone] = alone  # each a word of its own
        group, words = pd.factorize(hashes)
        first = np.empty(len(words), dtype=np.int64)
        first[group[::-1]] = np.arange(len(group) - 1, -1, -1)
        joined = words >= np.uint64(1 << 63)
        sizes = (ends - starts)[first[joined]]
        together = self._encode(data[ranges(starts[first[joined]], sizes)])
        stops = np.searchsorted(np.cumsum(self.sizes[together]), np.cumsum(sizes)) + 1
        single = [self._encode(data[starts[k]:ends[k]]) for k in first[~joined]]
        ids = np.concatenate([together, *single])
        lengths, places = np.empty_like(first), np.empty_like(first)
        lengths[joined] = np.diff(stops, prepend=0)
        lengths[~joined] = [len(one) for one in single]
        places[joined] = stops - lengths[joined]
        places[~joined] = len(together) + np.cumsum(lengths[~joined]) - lengths[~joined]
        spans = lengths[group]
        ids = ids[ranges(places[group], spans)]
        of_text = np.concatenate([[0], np.cumsum(spans)])[first_parts]
        return [ids[a:b] for a, b in zip(of_text[:-1], of_text[1:])]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges that begin at ``starts``, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where a single space stands between two characters that are surely not white space.

    White space outside ASCII begins with one of the bytes C2, E1, E2 and E3 in UTF-8.
    """
    wide = _WIDE[data]
    before = data > 32
    before[1:] &= ~wide[:-1]
    before[2:] &= ~wide[:-2]
    cuts = data == 32
    cuts[0] = cuts[-1] = False
    cuts[1:] &= before[:-1]
    cuts[:-1] &= (data[1:] > 32) & ~wide[1:]
    return cuts


def _packer(ranks_file: str | None, capacity: int, end_id: int, keep_ids: bool, special_tokens: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), special_tokens)
        packer = SequencePacker(capacity, TaskContext.get().partitionId() * _SEQUENCES_PER_TASK, keep_ids)
        end = np.array([end_id], dtype=np.uint32)
        for batch in slices(batches, "text", _TOKENIZED_BYTES):
            for key, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text"))):
                packer.add(key, np.concatenate([ids, end]))
            yield packer.take()
        packer.finish()
        yield packer.take()

    return run


class SequencePacker:
    """Fills sequences from pieces of documents; holds a bounded number of waiting pieces."""

    def __init__(self, capacity: int, first_sequence: int, keep_ids: bool = False):
        self.capacity, self.sequence, self.keep_ids = capacity, first_sequence, keep_ids
        self.waiting: list[list[tuple]] = [[] for _ in range(capacity + 1)]  # by length
        self.count = 0
        self.rows: list[tuple] = []

    def add(self, key: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._place([(key, start, ids[start:start + self.capacity], len(ids))])
        if whole < len(ids):
            self._wait((key, whole, ids[whole:].copy(), len(ids)))
        if self.count >= _POOL:
            self._fill(_POOL // 2)

    def finish(self) -> None:
        self._fill(0)

    def take(self) -> pa.RecordBatch:
        """The rows placed so far, as an Arrow batch."""
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        rows, self.rows = self.rows, []
        columns = [pa.array([row[k] for row in rows], pa.int64()) for k in range(len(names))]
        if self.keep_ids:
            names.append("ids")
            columns.append(pa.array([row[7].astype(np.int32) for row in rows], pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(columns, names)

    def _wait(self, piece: tuple) -> None:
        self.waiting[len(piece[2])].append(piece)
        self.count += 1

    def _pop(self, length: int) -> tuple:
        self.count -= 1
        return self.waiting[length].pop()

    def _longest(self) -> int:
        return next(length for length in range(self.capacity - 1, 0, -1) if self.waiting[length])

    def _fill(self, left: int) -> None:
        while self.count > left:
            longest = self._longest()
            pieces = [self._pop(longest)]
            for length, times in fullest(self.waiting, self.capacity - longest).items():
                pieces += [self._pop(length) for _ in range(times)]
            slack = self.capacity - sum(len(piece[2]) for piece in pieces)
            if slack and self.count:  # every waiting piece is longer than the slack
                key, start, ids, total = self._pop(self._longest())
                pieces.append((key, start, ids[:slack], total))
                self._wait((key, start + slack, ids[slack:], total))
            self._place(pieces)

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            self.rows.append((key, start, len(ids), zlib.crc32(ids.astype("<u4")), total, self.sequence, offset)
                             + ((ids,) if self.keep_ids else ()))
            offset += len(ids)
        self.sequence += 1


def fullest(waiting: list[list], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that they fill ``room`` as far as possible.

    ``waiting`` holds the pieces of each length. Bit s of ``reached`` says that some of the
    lengths seen so far add up to s. Counts are split into powers of two, and the choice is
    traced back from the largest sum.
    """
    reached, mask, steps = 1, (1 << room + 1) - 1, []
    for length in range(room, 0, -1):
        if not waiting[length]:
            continue
        count, times = min(len(waiting[length]), room // length), 1
        while count > 0:
            times = min(times, count)
            steps.append((reached, length, times))
            reached |= reached << length * times & mask
            count, times = count - times, 2 * times
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            chosen[length] = chosen.get(length, 0) + times
    return chosen
