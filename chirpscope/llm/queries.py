"""Corpus jobs over a folder of Parquet tables; each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpscope.llm.exact_dedup import exact_duplicates
from chirpscope.llm.html_text import extract_main_text
from chirpscope.llm.language_model import score_texts
from chirpscope.llm.languages import identify_languages, learn_dictionaries
from chirpscope.llm.manifest import dataset_manifest, fold, row_digest, siblings_digest
from chirpscope.llm.mixing import mix_sources
from chirpscope.llm.ngram_join import near_duplicates
from chirpscope.llm.packing import pack_documents
from chirpscope.llm.sampling import held_out
from chirpscope.llm.secrets import find_secrets
from chirpscope.llm.token_pairs import align_tokenizers
from chirpscope.llm.toxicity import learn_toxicity, score_toxicity
from chirpscope.llm.vector_dedup import near_duplicate_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the documents."""
    docs = _table(spark, folder, "documents")
    dictionaries = learn_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    return (identify_languages(docs, dictionaries)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, keys and linked parts of credentials in every document."""
    return find_secrets(_table(spark, folder, "documents"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, and which of them stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when each document is used in training."""
    return mix_sources(_table(spark, folder, "documents"))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that models may learn from: those of documents that are not held out."""
    return _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    return (score_toxicity(docs, learn_toxicity(docs, training_labels(spark, folder)))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in the dataset's manifest, and whether a changed copy still passes.

    As a trial of the manifest, documents whose id has an even CRC-32 lose the line breaks of
    their text; their digest and their original siblings must then lead to another root.
    """
    docs = _table(spark, folder, "documents")
    text = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    copy = row_digest([*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars")], text])
    proofs = dataset_manifest(docs, keep={"copy": copy}).withColumn("folded_root", fold(F.col("copy"), F.col("path")))
    return proofs.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut each document, and how common its links between their ids are."""
    scores, _ = align_tokenizers(_table(spark, folder, "documents"))
    return scores


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a language model learned from nine tenths of them."""
    docs = _table(spark, folder, "documents")
    unseen = held_out(F.col("doc_id"), folds=10)
    return score_texts(docs, ~unseen).withColumn("held_out", held_out(F.col("doc_id"), folds=10))
