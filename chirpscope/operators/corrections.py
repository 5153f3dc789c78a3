"""Jobs that change stored posts and views after the fact.

They work on a :class:`~chirpscope.sources.table_set.TableSet` with these tables, and change all
that belong together in one step:

* ``posts``: analysed posts, with the window lengths that each came too late for in ``late_for``
  (null for posts in time); ``quarantine``: rejected records with key, payload and reason;
* ``views``: the entries of the nine views, with the number of posts behind each;
* ``lexicon``: the word weights that the posts are labelled with;
* ``late``: records that the views of a window length lack, since they came after its window closed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpscope.functions import payloads
from chirpscope.functions.text import tokens
from chirpscope.functions.timestamps import event_time
from chirpscope.operators import ingest
from chirpscope.operators.entries import ENTRY_COLUMNS, entry_counts, with_changes
from chirpscope.operators.lateness import late_records
from chirpscope.operators.scoring import label_posts
from chirpscope.operators.views import LATE_FOR, all_views, as_topic_records
from chirpscope.schemas import CLASS_COLUMNS, SENTIMENT_STORES
from chirpscope.sources.table_set import TableSet

POST_COLUMNS = ["kafka_partition", "kafka_offset", "id", "nick", "body", "timestamp", "event_time", "record_time"]
_NO_LATE = "kafka_partition int, kafka_offset bigint, window_days int"


def load_posts(tables: TableSet, envelopes: DataFrame, lexicon: DataFrame, zero_grace: bool = False) -> None:
    """Check and label all envelopes and build every view from them, replacing what was stored.

    With ``zero_grace`` each window closes when a newer record of the same topic partition
    reaches its end. The records that come later are left out of the views of that length and
    listed in ``late``.
    """
    late = late_records(envelopes).select(*ingest.RECORD_KEY, "window_days") if zero_grace else envelopes.sparkSession.createDataFrame([], _NO_LATE)
    late = tables.stage(late, "late")
    records = ingest.checked_records(envelopes)
    # Distinct records are already grouped by their key, so the join does not move them again.
    records = records.join(_lengths(late), ingest.RECORD_KEY, "left") if zero_grace else records.withColumn(LATE_FOR, F.lit(None).cast("array<int>"))
    checked = tables.stage(records)
    accepted = ingest.analyse(checked.where(F.col("status") == payloads.ACCEPTED), lexicon)
    posts = tables.stage(accepted.select(*ingest.ANALYSED_COLUMNS, LATE_FOR), "posts")
    views = all_views(posts if zero_grace else posts.drop(LATE_FOR)).select(*ENTRY_COLUMNS)
    tables.change({"views": views, "quarantine": _rejected(checked), "lexicon": lexicon})


def _rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("status") == payloads.REJECTED).select(*ingest.RECORD_KEY, "key", "record_time", "value", "reason")


def _lengths(late: DataFrame) -> DataFrame:
    """The window lengths that each late record came too late for, in rising order."""
    return late.groupBy(*ingest.RECORD_KEY).agg(F.sort_array(F.collect_set("window_days")).alias(LATE_FOR))


def _late_counts(posts: DataFrame, late: DataFrame) -> DataFrame:
    """What the late posts add to the views of the window lengths that lack them.

    Posts in time are left out before the join, so that only late ones are moved.
    """
    lacking = posts.where(F.col(LATE_FOR).isNotNull()).drop(LATE_FOR).join(_lengths(late), ingest.RECORD_KEY)
    return entry_counts(lacking, counts_in=lambda days: F.array_contains(LATE_FOR, days) if days else F.lit(False))


def repair_late_windows(tables: TableSet) -> DataFrame:
    """Add late posts to the entries that lack them; returns these entries with the number ``recovered``.

    The views and the list of late records change in one step, so a post is never added twice
    and readers see all repairs or none. A second repair finds nothing to do.
    """
    late = tables.read("late")
    entries = tables.stage(with_changes(tables.read("views"), _late_counts(tables.read("posts"), late)))
    tables.change({"views": entries.select(*ENTRY_COLUMNS), "late": late.where("false"),
                   "repaired": entries.where("changed is not null").withColumnRenamed("changed", "recovered")})
    return tables.read("repaired")


def _holds_name(value: Column, nick: str) -> Column:
    """Whether a payload names the author, as a whole word or as its decoded ``nick``."""
    edge = "[A-Za-z0-9_]"
    quoted = "".join(f"\\x{{{ord(c):x}}}" for c in nick)
    decoded = F.try_variant_get(F.try_parse_json(value), "$.nick", "string")
    return F.coalesce(value.rlike(f"(?<!{edge}){quoted}(?!{edge})"), F.lit(False)) | F.coalesce(decoded == nick, F.lit(False))


def forget_author(tables: TableSet, nick: str, topic_prefix: str = "demo") -> DataFrame:
    """Erase an author's posts from everything stored; returns the views without them.

    Every view loses exactly the author's share. Entries that only the author's posts made
    vanish, and a deletion (a record without value) for each is added to the table
    ``deletions``. Rejected records go when their key is the author or their payload names
    them. Names are compared exactly. Posts and views change in one step.
    """
    posts, quarantine = tables.read("posts"), tables.read("quarantine")
    theirs = F.coalesce(F.col("nick") == nick, F.lit(False))
    counted = tables.stage(with_changes(tables.read("views"), entry_counts(posts.where(theirs)), sign=-1))
    gone = as_topic_records(counted.where("posts <= 0"), topic_prefix).withColumn("value", F.lit(None).cast("string"))
    named = F.coalesce(F.col("key") == nick, F.lit(False)) | _holds_name(F.col("value"), nick)
    tables.change({"views": counted.where("posts > 0").select(*ENTRY_COLUMNS), "posts": posts.where(~theirs),
                   "quarantine": quarantine.where(~named)}, add={"deletions": gone})
    return tables.read("views")


def archive_posts(tables: TableSet, envelopes: DataFrame) -> DataFrame:
    """Add a dump of raw posts to an archive that holds each post once; returns the archive.

    Deliveries with the same id are one post, of which the earliest record stays: by record
    time, then topic partition, then offset. Posts without an id stay apart. ``deliveries``
    counts a post's records. Table ``archived`` lists every record that was counted, so a dump
    that is loaded again changes nothing, and dumps can be loaded in any order. Rejected
    payloads are added to ``rejected``. Everything changes in one step.
    """
    known = tables.folders()
    dump = tables.stage(ingest.checked_records(envelopes))
    if "archived" in known:
        dump = dump.join(tables.read("archived"), ingest.RECORD_KEY, "left_anti")
    accepted = F.col("status") == payloads.ACCEPTED
    new = dump.where(accepted).withColumn("event_time", event_time("timestamp")).select(*POST_COLUMNS, F.lit(1).cast("long").alias("deliveries"))
    both = new.unionByName(tables.read("archive")) if "archive" in known else new
    alone = F.when(F.col("id").isNull(), F.struct(*ingest.RECORD_KEY))
    first = F.min_by(F.struct(*POST_COLUMNS), F.struct("record_time", *ingest.RECORD_KEY))
    archive = both.groupBy("id", alone.alias("alone")).agg(first.alias("post"), F.sum("deliveries").alias("deliveries"))
    tables.change({"archive": archive.select("post.*", "deliveries")},
                  add={"archived": dump.select(*ingest.RECORD_KEY), "rejected": _rejected(dump)})
    return tables.read("archive")


def change_word_weight(tables: TableSet, term: str, weight: int) -> DataFrame:
    """Give a word of the scorer's list another weight; returns the view entries whose counts change.

    A word that the list lacks is added, as no negator. Only stored posts that hold the word are
    labelled again. The list, the labels and the views change in one step: what is read at any
    time fits together, and posts that arrive later are to be labelled with the stored
    ``lexicon``. Making the same change again changes nothing.
    """
    words, posts = tables.read("lexicon"), tables.read("posts")
    known = not words.where(F.col("term") == term).isEmpty()
    changed = (words.withColumn("weight", F.when(F.col("term") == term, F.lit(weight)).otherwise(F.col("weight")).cast("int")) if known
               else words.unionByName(words.sparkSession.createDataFrame([(term, weight, False)], "term string, weight int, is_negator boolean")))
    holds = F.coalesce(F.array_contains(tokens("body"), term), F.lit(False))
    old = F.col("sentiment")
    labelled = tables.stage(label_posts(posts.where(holds), changed, label_col="label").where(~F.col("label").eqNullSafe(old)))
    moved = with_changes(entry_counts(labelled.withColumn("sentiment", F.col("label")), SENTIMENT_STORES),
                         entry_counts(labelled, SENTIMENT_STORES), sign=-1).select(*ENTRY_COLUMNS)
    differs = reduce(Column.__or__, [F.col(c) != 0 for c in CLASS_COLUMNS])
    moved = tables.stage(moved.where(differs))
    new_labels = labelled.select(*ingest.RECORD_KEY, "label")
    relabelled = posts.join(new_labels, ingest.RECORD_KEY, "left").withColumn("sentiment", F.coalesce("label", "sentiment")).drop("label")
    entries = tables.stage(with_changes(tables.read("views"), moved))
    tables.change({"lexicon": changed, "posts": relabelled.select(*posts.columns), "views": entries.select(*ENTRY_COLUMNS),
                   "moved": entries.where("changed is not null")})
    return tables.read("moved")


def recover_quarantined(tables: TableSet) -> DataFrame:
    """Accept rejected records whose payload still holds a whole post; returns them with the ``reason`` they had.

    :func:`~chirpscope.functions.payloads.mended` says what is mended; the mended payload must
    then pass the usual checks. Recovered posts are added to the posts and to every view, and
    leave the quarantine, in one step, so a run that stops halfway can be repeated. A second run
    recovers nothing.
    """
    quarantine, posts = tables.read("quarantine"), tables.read("posts")
    mended = quarantine.withColumnRenamed("reason", "was").withColumn("value", payloads.mended("value")).where("value is not null")
    accepted = ingest.decoded(ingest.classify(mended).withColumn("key", F.col("was")))
    recovered = tables.stage(ingest.analyse(accepted, tables.read("lexicon")).select(*ingest.ANALYSED_COLUMNS, F.col("key").alias("reason")))
    tables.change({"quarantine": quarantine.join(recovered.select(*ingest.RECORD_KEY), ingest.RECORD_KEY, "left_anti"),
                   "views": with_changes(tables.read("views"), entry_counts(recovered)).select(*ENTRY_COLUMNS), "recovered": recovered},
                  add={"posts": recovered.withColumn(LATE_FOR, F.lit(None).cast("array<int>")).select(*posts.columns)})
    return tables.read("recovered")
