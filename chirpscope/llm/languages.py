"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language's dictionary is
plain sample text; a text is compressed once with every dictionary, and the smallest result
names its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.llm.sampling import sample_per_class

SAMPLED_TEXTS = 400
SAMPLED_CHARACTERS = 8_000
DICTIONARY_BYTES = 256_000
_BLOCK = 4096
_LEVEL = 6

# ASCII letters in lower case; every other ASCII character becomes a space.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _plain(text: str) -> bytes:
    return b" ".join(text.encode("utf-8", "replace").translate(_LETTERS).split())


def learn_dictionaries(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                       texts: int = SAMPLED_TEXTS, characters: int = SAMPLED_CHARACTERS,
                       dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Sample text of each language in ``docs``, the most frequent language first.

    About ``texts`` documents per language are read, up to ``characters`` of each. A dictionary
    has at most ``dictionary_bytes``, of which every sampled text has an equal share; what short
    texts leave goes to longer ones. Rows without a language or text are not used.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    counts = dict(rows.where("lang is not null").groupBy("lang").count().collect())
    sample = (sample_per_class(rows, "lang", "doc_id", texts).where("text is not null")
              .select("lang", "doc_id", F.left("text", F.lit(characters)).alias("text")).collect())
    samples: dict[str, list[bytes]] = {}
    for row in sorted(sample, key=lambda r: (r.lang, r.doc_id is None, r.doc_id, r.text)):
        samples.setdefault(row.lang, []).append(_plain(row.text))
    order = sorted(samples, key=lambda name: (-counts[name], name))
    return {name: _shared(samples[name], dictionary_bytes) for name in order}


def _shared(texts: list[bytes], size: int) -> bytes:
    """Join the beginnings of all texts, each as long as an equal share of ``size`` allows."""
    parts = {}
    for left, k in enumerate(sorted(range(len(texts)), key=lambda k: len(texts[k]))):
        parts[k] = texts[k][:max(0, size // (len(texts) - left) - 1)]  # one byte is for the space between
        size -= len(parts[k]) + 1
    return b" ".join(parts[k] for k in range(len(texts)))


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.02,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Name the language of every whole text.

    Returns one row per input row: ``doc_id``; ``lang_pred``, ``und`` for texts that are null
    or have no letter; ``score``, by what share the best compressed size lies below the
    second best (0 to 1); and ``rejected``, true for ``und`` and where that margin is under
    ``least_margin``, so that the text may be mixed or too short to tell. In a tie the
    language with more learned documents wins. With no dictionaries every text is ``und``.
    """
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(_identifier(dictionaries, least_margin),
                        "doc_id long, lang_pred string, score double, rejected boolean"))


def _identifier(dictionaries: dict[str, bytes], least_margin: float):
    names = list(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compressors = []
        for content in dictionaries.values():
            # A dictionary must not be empty; eight spaces say nothing about a language.
            learned = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            learned.precompute_compress(level=_LEVEL)
            compressors.append(zstandard.ZstdCompressor(level=_LEVEL, dict_data=learned, write_content_size=False,
                                                        write_dict_id=False))

        def best(text: str | None) -> tuple[str, float]:
            if not names or not text or not any(map(str.isalpha, text)):
                return "und", 0.0
            plain = _plain(text)
            sizes = [sum(len(c.compress(plain[at:at + _BLOCK])) for at in range(0, len(plain), _BLOCK))
                     for c in compressors]
            first = int(np.argmin(sizes))
            second = min(sizes[:first] + sizes[first + 1:], default=2 * sizes[first])
            return names[first], (second - sizes[first]) / second

        for batch in batches:
            found = [best(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([name for name, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64()),
                 pa.array([name == "und" or score < least_margin for name, score in found], pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    return run
