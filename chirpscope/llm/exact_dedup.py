"""Exact deduplication by chunk recipes, with DataFrame functions only.

Each text is cut into chunks at places that its own content fixes. A chunk is identified by
its SHA-256 digest, which is computed where the text was read, and a text by the ordered
list of its chunks' identifiers: its recipe. Repeated chunks are brought together by their
identifier and verified: all of them must have the same SHA-512 digest too. Texts are equal when
their recipes are, so only digests are shuffled and compared, however long the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpscope.llm.tables import ascii_lower, numbered, written

# A chunk ends at the first sentence or line end after one of half the letters, from 512
# characters on, and after 8,192 characters at the latest.
CHUNK_PATTERN = r"(?s).{512,8190}?[a-m][.!?\n]|.{1,8192}"


def chunks(text: Column) -> Column:
    """The content-defined chunks of a text, in order; joined they give the text back."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def identifier(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def recipe(text: Column) -> Column:
    """The ordered identifiers of a text's chunks; an empty text has none."""
    return F.transform(chunks(text), lambda chunk: identifier(chunk))


def chunk_store(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every distinct chunk once: ``chunk_id``, ``chunk`` and ``uses``.

    Together with the recipes it holds the whole corpus without repeated passages. Chunks are
    grouped by identifier and content, so a chunk_id on two rows would reveal two contents
    with one digest.
    """
    normal = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    return (docs.select(F.explode(chunks(normal)).alias("chunk"))
            .groupBy(F.unhex(F.sha2("chunk", 256)).alias("chunk_id"), "chunk").agg(F.count("*").alias("uses")))


def _all_verified(rows: DataFrame) -> bool:
    """Whether chunks with one identifier have one content; if not, their longer digests must tell them apart."""
    repeated = rows.select(F.inline("parts")).groupBy("id").agg(F.min("proof").alias("first"), F.max("proof").alias("last"))
    return repeated.where("first <> last").isEmpty()


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     row: Column | None = None) -> DataFrame:
    """Find the documents whose texts are equal apart from the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest doc_id with that
    text), ``group_size``, ``kept`` and ``text_sha256`` (of the text with A-Z lower-cased).
    Exactly one row of each group is kept, also where the same doc_id stands on several rows.
    Null and empty texts are equal. Other columns are ignored. ``row`` may name a
    column that numbers the rows; it is then returned as ``row``.
    """
    normal = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    rows = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), normal.alias("normal"),
                        (F.monotonically_increasing_id() if row is None else row).alias("row"))
            .select("doc_id", "row", F.transform(chunks(F.col("normal")), lambda chunk: F.struct(
                identifier(chunk).alias("id"), F.unhex(F.sha2(chunk, 512)).alias("proof"))).alias("parts"),
                    F.sha2("normal", 256).alias("text_sha256")))
    rows = written(rows, "recipes")
    rows = rows.withColumn("recipe", F.col("parts.id" if _all_verified(rows) else "parts.proof")).drop("parts")
    last = F.max(F.struct("doc_id", "row"))
    groups = (rows.groupBy("recipe").agg(last.alias("last"), F.count("*").alias("group_size")).where("group_size > 1"))
    joined = rows.join(written(groups, "equal-recipes"), "recipe", "left")
    alone = F.col("last").isNull()
    return joined.select(
        *([] if row is None else ["row"]), "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("last.row") == F.col("row"))).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of equal texts, with all columns."""
    rows = numbered(docs)
    found = exact_duplicates(rows, f"document.{doc_id}", f"document.{text}", F.col("row"))
    return rows.join(found.where("not kept").select("row"), "row", "left_anti").select("document.*")
