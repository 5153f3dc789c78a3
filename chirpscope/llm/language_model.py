"""Score texts with a recurrent language model whose word frequencies cover the whole corpus.

Words are counted over all training documents. The most frequent ones are symbols of the
network of their own; every other word is known to it by its ending. The network predicts the
next symbol from the whole document so far, and the counts say how likely each word is among
those of its ending. Words that were never counted share what Good and Turing's estimate leaves
for unseen ones: the share of words that were counted once.

The network learns from all training documents. Tasks train on their own documents side by
side, and after each round their parameters are averaged.

A bounded table of frequent words is sent to all tasks. Counts of rarer words, a small part of
any text, are joined to the documents that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpscope.llm.recurrent import GatedModel
from chirpscope.llm.shingles import LOWER, span_hashes, text_bytes, word_spans
from chirpscope.llm.tables import slices, written

_SLICE_BYTES = 8 << 20
_ENDINGS = 64
_END = np.uint64(0)  # stands for the end of a text
_ROWS_PER_TASK = 1 << 40
_BLOCK = 64  # parameters that are averaged as one row


def score_texts(docs: DataFrame, training: Column, frequent: int = 1024, shared: int = 1 << 18, share: float = 1.0,
                least_words: int = 2_000_000, rounds: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log-probability of every whole text, under word counts alone and under the model.

    Words are runs of characters other than space and tab to carriage return, with A-Z in lower
    case; each text ends with one more token, so an empty or null text has one. Words are told
    apart by a 64-bit hash.

    ``training`` marks the rows to learn from (null: no). ``frequent`` words are symbols of the
    network, and the counts of up to ``shared`` words go to all tasks. The network learns from
    all training documents in ``rounds`` parts, each document in one of them. To save time, a
    ``share`` below 1 leaves out the others, unless it holds fewer than ``least_words`` words.
    Without training rows every word is unknown. Repeated rows are documents of their own; other
    columns are ignored.

    Returns one row per document: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    the training documents), ``train_tokens`` (their number of tokens), ``base_score`` (log10
    probability under counts with 0.1 added to each) and ``score`` (log10 probability under the
    model).
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    learned = texts.where("training").select("doc_id", "text")
    counts = written(learned.mapInArrow(_count_words, "word long, ending int, times long")
                     .groupBy("word", "ending").agg(F.sum("times").alias("times")), "word-counts")
    table = WordTable.read(counts, frequent, shared)
    model = _fitted(learned, table, min(1.0, max(share, least_words / max(table.total, 1))), rounds)
    scored = written(texts.select("doc_id", "text").mapInArrow(
        _scorer(table, model), "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, "
                               "word long, ending int, times long"), "text-scores")
    rare = scored.where("word is not null").select("row", "word", "ending", "times")
    found = (rare.join(counts.select("word", "ending", F.col("times").alias("count")), ["word", "ending"], "left")
             .withColumn("count", F.coalesce("count", F.lit(0))))
    known, unknown = table.by_ending()
    likely = F.when(F.col("count") > 0, F.log10("count") + _of_ending(known)).otherwise(_of_ending(unknown))
    added = found.groupBy("row").agg(
        F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * (F.log10(F.col("count") + 0.1) - table.base)).alias("more_base"),
        F.sum(F.col("times") * likely).alias("more_score"))

    def with_rare(name: str, more: str) -> Column:
        return (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)

    return (scored.where("n_tokens is not null").select("row", "doc_id", "n_tokens", "n_known", "base_score", "score")
            .join(added, "row", "left")
            .select("doc_id", "n_tokens", with_rare("n_known", "more_known"), F.lit(table.total).cast("long").alias("train_tokens"),
                    with_rare("base_score", "more_base"), with_rare("score", "more_score")))


def _of_ending(values: np.ndarray) -> Column:
    return F.element_at(F.array(*[F.lit(float(value)) for value in values]), F.col("ending") + 1)


class Words:
    """The tokens of a slice of documents, each text closed by an end."""

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets) if len(data) else (np.zeros(0, np.int64),) * 2 + (np.zeros(len(column) + 1, np.int64),)
        hashes = span_hashes(data, starts, ends) | np.uint64(1)  # never that of the end
        before = np.where(ends - starts > 1, data[ends - 2], 0).astype(np.int64) if len(data) else starts
        last = data[ends - 1].astype(np.int64) if len(data) else starts
        endings = (before * 31 + last) * 2654435761 % (1 << 32) * _ENDINGS >> 32
        self.words = np.insert(hashes, first[1:], _END).view(np.int64)
        self.endings = np.insert(endings, first[1:], 0)
        self.starts = first[:-1] + np.arange(len(column))
        self.lengths = np.diff(first) + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", _SLICE_BYTES):
        tokens = Words(batch.column("text"))
        words, first, times = np.unique(tokens.words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words, "ending": tokens.endings[first].astype(np.int32), "times": times})


class WordTable:
    """Corpus counts of the most frequent words, and totals of all others by their ending."""

    def __init__(self, words: np.ndarray, times: np.ndarray, total: int, distinct: int, frequent: int,
                 others: np.ndarray, once: np.ndarray):
        self.total = total
        self.base = float(np.log10(total + 0.1 * (distinct + 1)))
        self.frequent = min(frequent, len(words))
        self.symbol_counts = np.concatenate([times[:self.frequent], others])
        symbols = np.where(np.arange(len(words)) < self.frequent, np.arange(len(words)), -1)
        order = np.argsort(words)
        self.words, self.times, self.symbols = words[order], times[order], symbols[order]
        self.others, self.once = others, once

    @classmethod
    def read(cls, counts: DataFrame, frequent: int, shared: int) -> WordTable:
        """Read a bounded number of words: all that are as frequent as the rarest that fits."""
        size = F.floor(F.log2("times") * 16)
        sizes = sorted(map(tuple, counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)), F.sum("times")).collect()), reverse=True)
        room, least = shared, None
        for bound, words, _ in sizes:
            room -= words
            if room < 0:
                break
            least = bound
        kept = (F.col("word") == 0) | (size >= least if least is not None else F.lit(False))
        head = counts.where(kept).select("word", "ending", "times").toArrow()
        words, endings, times = (head.column(k).to_numpy() for k in range(3))
        order = np.lexsort([words, -times, words != 0])  # the end of a text is the first symbol
        words, endings, times = words[order], endings[order], times[order]
        others, once = np.zeros(_ENDINGS), np.zeros(_ENDINGS)
        for ending, every, single in counts.groupBy("ending").agg(F.sum("times"), F.count_if(F.col("times") == 1)).collect():
            others[ending], once[ending] = every, single
        symbols = slice(0, frequent)
        np.subtract.at(others, endings[symbols], times[symbols])
        np.subtract.at(once, endings[symbols], times[symbols] == 1)
        return cls(words, times, sum(s[2] for s in sizes), sum(s[1] for s in sizes), frequent, others, once)

    def by_ending(self) -> tuple[np.ndarray, np.ndarray]:
        """For each ending the log10 share of one occurrence of a known word, and that of all unknown words."""
        unknown = (self.once + 1) / (self.others + 2)
        return np.log10((1 - unknown) / np.maximum(self.others, 1)), np.log10(unknown)

    def look_up(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count (0: not in this table) and its symbol."""
        if not len(self.words):
            return np.zeros(len(tokens.words), np.int64), tokens.endings + self.frequent
        at = np.minimum(np.searchsorted(self.words, tokens.words), len(self.words) - 1)
        found = self.words[at] == tokens.words
        symbols = np.where(found, self.symbols[at], -1)
        return np.where(found, self.times[at], 0), np.where(symbols < 0, tokens.endings + self.frequent, symbols)


def _fitted(learned: DataFrame, table: WordTable, share: float, rounds: int) -> GatedModel:
    """Train on ``share`` of the documents (1: all), one part per round, and average what the tasks learned."""
    model = GatedModel(table.frequent, _ENDINGS)
    model.start_from_counts(table.symbol_counts)
    if not table.total:
        return model
    spot = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 40)) / float(1 << 40)
    part = F.floor(spot / share * rounds)
    for number in range(rounds):
        learner = _learner(table, model, rate=0.01 / (1 + number))
        parts = (learned.where(part == number).select("text")
                 .mapInArrow(learner, "block long, weight double, numbers array<double>"))
        mean = [(F.sum(F.get("numbers", F.lit(k)) * F.col("weight")) / F.sum("weight")).alias(f"n{k}") for k in range(_BLOCK)]
        averaged = parts.groupBy("block").agg(*mean).toArrow().sort_by("block")
        if averaged.num_rows:
            numbers = np.stack([averaged.column(f"n{k}").to_numpy() for k in range(_BLOCK)], axis=1).ravel()
            model = model.with_vector(numbers)
    return model


def _learner(table: WordTable, model: GatedModel, rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in slices(batches, "text", _SLICE_BYTES):
            tokens = Words(batch.column("text"))
            if len(tokens.words):
                model.train(table.look_up(tokens)[1], tokens.starts, rate=rate)
            seen += len(tokens.words)
        if seen:
            vector = model.vector().astype(np.float64)
            blocks = np.append(vector, np.zeros(-len(vector) % _BLOCK)).reshape(-1, _BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(blocks))), pa.array(np.full(len(blocks), float(seen))),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, blocks.size + 1, _BLOCK, dtype=np.int32)), pa.array(blocks.ravel()))],
                ["block", "weight", "numbers"])

    return run


def _scorer(table: WordTable, model: GatedModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() * _ROWS_PER_TASK
        known, unknown = table.by_ending()
        for batch in slices(batches, "text", _SLICE_BYTES):
            tokens = Words(batch.column("text"))
            times, symbols = table.look_up(tokens)
            counted = times > 0
            shown = np.log10(np.maximum(times, 1))
            score = model.log_probabilities(symbols, tokens.starts) / np.log(10.0)
            score += np.where(counted & (symbols >= table.frequent), shown + known[tokens.endings], 0.0)
            base = np.where(counted, np.log10(times + 0.1) - table.base, 0.0)
            rows = np.arange(row, row + batch.num_rows)
            row += batch.num_rows
            yield _output({"row": rows, "doc_id": batch.column("doc_id"), "n_tokens": tokens.lengths,
                           "n_known": np.add.reduceat(counted.astype(np.int64), tokens.starts),
                           "base_score": np.add.reduceat(base, tokens.starts), "score": np.add.reduceat(score, tokens.starts)})
            rare = np.flatnonzero(~counted)
            if len(rare):
                yield _output(_rare_words(rows, tokens, rare))

    return run


def _rare_words(rows: np.ndarray, tokens: Words, rare: np.ndarray) -> dict[str, np.ndarray]:
    """How often each document holds each word that is not in the shared table."""
    holder = np.repeat(np.arange(len(rows)), tokens.lengths)[rare]
    order = np.lexsort([tokens.words[rare], holder])
    holder, rare = holder[order], rare[order]
    words = tokens.words[rare]
    first = np.flatnonzero(np.append(True, (np.diff(holder) != 0) | (words[1:] != words[:-1])))
    return {"row": rows[holder[first]], "word": words[first], "ending": tokens.endings[rare[first]].astype(np.int32),
            "times": np.diff(first, append=len(rare))}


_SCORED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("base_score", pa.float64()), ("score", pa.float64()), ("word", pa.int64()), ("ending", pa.int32()),
                     ("times", pa.int64())])


def _output(columns: dict[str, object]) -> pa.RecordBatch:
    rows = len(columns["row"])
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type)
                                       for f in _SCORED], schema=_SCORED)
