"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables. ``run`` writes every stage's result as Parquet in the shared folder and reads it
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpscope.llm.exact_dedup import without_exact_duplicates
from chirpscope.llm.mixing import mixed_documents
from chirpscope.llm.ngram_join import without_near_duplicates
from chirpscope.llm.packing import pack_documents
from chirpscope.llm.queries import training_labels
from chirpscope.llm.tables import in_written_order, written
from chirpscope.llm.toxicity import learn_toxicity, without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for toxic."""
    return without_toxic(docs, learn_toxicity(docs, training_labels(spark, sf_dir)))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with equal texts."""
    return without_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in training order."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents' token ids into sequences of 2,048 tokens, in training order.

    Each task packs one stretch of training, and the stretches' sequences are numbered in turn.
    """
    return pack_documents(in_written_order(docs), keep_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("n-gram Jaccard join", remove_near_copies),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the pieces of packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
