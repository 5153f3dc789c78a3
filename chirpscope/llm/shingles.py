"""Hashed word shingles of Arrow text columns, computed with numpy for a whole batch at once.

Words are the runs of characters other than space and the control characters tab to
carriage return, after A-Z are lower-cased. A shingle is five words in a row; a shorter
text gives its whole word sequence as one shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SHINGLE_WORDS = 5
_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# The lowest k bytes of a 64-bit value, for k from 0 to 8.
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets into them; nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the position of each row's first word."""
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]  # a word never runs on into the next row
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, taking eight bytes of all spans at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded, shape=(len(data) + 1, 8), strides=(1, 1))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64)
    left, done = np.arange(len(starts)), 0
    while len(left):
        part = np.ascontiguousarray(eights[starts[left] + done]).view(np.uint64)[:, 0]
        part &= _LOW_BYTES[np.minimum(lengths[left] - done, 8)]
        step = (hashes[left] ^ part) * _MULTIPLIER
        hashes[left] = step ^ (step >> np.uint64(29))
        done += 8
        left = left[lengths[left] > done]
    return hashes


def _chain(words: np.ndarray, count: int, size: int) -> np.ndarray:
    """Hashes of ``count`` runs of ``size`` words, starting at each of the first words."""
    joined = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        joined ^= words[k:k + count]
        joined *= _MULTIPLIER
        joined ^= joined >> np.uint64(32)
    return mix(joined)


def shingle_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of each row in text order, joined, and the rows' offsets into them."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(LOWER[data], starts, ends)
    counts = np.diff(first)
    hashes = np.empty(len(words), dtype=np.uint64)
    runs = max(0, len(words) - _SHINGLE_WORDS + 1)
    hashes[:runs] = _chain(words, runs, _SHINGLE_WORDS)
    whole = np.ones(len(words), dtype=bool)
    for k in range(1, _SHINGLE_WORDS):  # the last words of a text start no shingle
        whole[first[1:][counts >= k] - k] = False
    short = np.flatnonzero((counts > 0) & (counts < _SHINGLE_WORDS))
    for row in short:
        at = first[row]
        hashes[at] = _chain(words[at:], 1, int(counts[row]))[0]
        whole[at] = True
    lengths = np.where(counts >= _SHINGLE_WORDS, counts - _SHINGLE_WORDS + 1, np.minimum(counts, 1))
    return hashes[whole], np.concatenate([[0], np.cumsum(lengths)])


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in ascending order, joined, and the rows' offsets."""
    hashes, offsets = shingle_hashes(column)
    for begin, end in zip(offsets[:-1], offsets[1:]):
        hashes[begin:end].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return hashes[new], kept[offsets]
