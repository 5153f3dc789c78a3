"""Mix sources to target weights along a curriculum, with DataFrame functions only.

Sources share the words of the whole corpus by weight, and no document is used more than
three times. During training a source's weight changes linearly. The integral of that
schedule says how many of the source's words are due at any point; inverting it gives each
document its position, and the result is sorted by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpscope.llm.tables import numbered, written

WEIGHTS = (5.0, 2.0, 1.0)
# Each source's weight at the start of training as a share of its average; at the end it is
# 2 minus that. Sources with a high weight come early, the others late.
START_SHARES = (1.5, 1.0, 0.5)
MOST_USES = 3
_ROWS_PER_SLOT = 1000


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, start_shares: tuple[float, ...] = START_SHARES,
                doc_id: str = "doc_id", text: str = "text", source: str = "source",
                row: Column | None = None) -> DataFrame:
    """Decide how often each document is used, and where in training.

    ``weights`` and ``start_shares`` go to the sources in code-point order, null last, and
    repeat. A source's target is its share of all words by weight, but at most three times its
    own words; what exceeds that is shared again by weight. Its documents are used in a fixed
    random order, pass after pass, until the target is reached within one word; the document
    that crosses it is used in part.

    Returns one row per input row, sorted by ``position``: ``doc_id``, ``size`` (words; 0 for
    a null text), ``source_size``, ``target``, ``taken`` (words used, repeats counted),
    ``uses`` (begun passes over the document), ``first_at`` (words of its source used before
    it), ``share`` (see ``position``) and ``position`` (0 to 1, that of its first use).
    Reruns agree. Repeated rows count as documents of their own. Other columns are ignored.
    ``row`` may name a column that numbers the rows; it is returned as ``row``.
    """
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = written(docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("source_key"),
        words.cast("long").alias("size"), F.xxhash64(F.col(doc_id)).alias("spot"),
        (F.lit(None).cast("long") if row is None else row).alias("row")), "document-sizes")
    slots = max(1, rows.count() // _ROWS_PER_SLOT)
    rows = rows.withColumn("slot", F.pmod("spot", F.lit(slots)))
    filled = written(rows.groupBy("source", "source_key", "slot").agg(F.sum("size").alias("slot_size")), "slot-sizes")
    targets = source_targets(filled.groupBy("source", "source_key").agg(F.sum("slot_size").alias("source_size")),
                             weights, start_shares)
    before = Window.partitionBy("source_key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (filled.select("source_key", "slot", F.coalesce(F.sum("slot_size").over(before), F.lit(0)).alias("slot_at"))
              .join(targets, "source_key"))
    within = (Window.partitionBy("source_key", "slot").orderBy("spot", "doc_id", "size", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("in_slot", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(written(starts, "slot-starts"), ["source_key", "slot"])
              .withColumn("first_at", F.col("slot_at") + F.col("in_slot")))
    due = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(due / F.greatest("source_size", F.lit(1)))).otherwise(0)
    rest = due - passes * F.col("source_size") - F.col("first_at")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return (placed.withColumn("taken", taken.cast("long"))
            .withColumn("uses", F.ceil(F.col("taken") / F.greatest("size", F.lit(1))).cast("int"))
            .withColumn("position", position(F.col("first_at"), F.col("target"), F.col("share")))
            .select(*([] if row is None else ["row"]), "doc_id", "size", "source_size", "target", "taken", "uses", "first_at", "share", "position")
            .orderBy("position", "doc_id"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], start_shares: tuple[float, ...]) -> DataFrame:
    """Add each source's ``target`` and starting ``share``; there is one row per source.

    The level is what one unit of weight receives. Sources are passed in the order in which
    rising levels fill them up; the level sought is the first that leaves its source room.
    """
    def cycled(values: tuple[float, ...]) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.col("place"), F.lit(len(values))) + 1).cast("int"))

    everything = Window.partitionBy()
    ordered = (sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("weight", cycled(weights)).withColumn("share", cycled(start_shares))
               .withColumn("most", MOST_USES * F.col("source_size")))
    rising = Window.orderBy(F.col("most") / F.col("weight"), "place")
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
    levels = ordered.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))
    return (levels.withColumn("level", F.min(fits).over(everything)["level"])
            .select("source_key", "source_size", "share",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def position(words_before: Column, target: Column, share: Column) -> Column:
    """When training has used ``words_before`` words of a source, from 0 (start) to 1 (end).

    With a weight that runs from ``share`` to 2 - ``share`` times its average, the source has
    given ``share * t + (1 - share) * t * t`` of its target at time t.
    """
    part = F.least(F.lit(1.0), words_before / F.greatest(target, F.lit(1.0)))
    # The root in a form that also holds where the schedule is flat.
    return 2 * part / (share + F.sqrt(share * share + 4 * (1 - share) * part))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    **options) -> DataFrame:
    """The training order itself: each document as often as it is used, sorted by position.

    Columns are those of ``docs``. Documents that the mix leaves out are gone; one that is used
    in part appears whole. Options are those of ``mix_sources``.
    """
    rows = numbered(docs)
    uses = mix_sources(rows, doc_id=f"document.{doc_id}", text=f"document.{text}", source=f"document.{source}",
                       row=F.col("row"), **options).where("uses > 0")
    copies = uses.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)))
    at = position(F.col("first_at") + F.col("copy") * F.col("source_size"), F.col("target"), F.col("share"))
    return (rows.join(written(copies.select("row", at.alias("position")), "positions"), "row")
            .orderBy("position", "row").select("document.*"))
