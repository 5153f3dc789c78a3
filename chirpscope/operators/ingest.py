"""From raw post envelopes to analysed posts.

Envelopes are (kafka_partition, kafka_offset, key, value, record_time). A record is one
(kafka_partition, kafka_offset): copies of a record from overlapping dumps are one
record, while producer retries (same payload at a new offset) stay separate records.

The steps are: classify the payload (accepted, rejected with a reason, skipped), decode
accepted payloads into post fields, keep one row per record, parse the post's own time
and label the body. Rejected records go to a quarantine side table. In batch, copies are
dropped after classification and decoding (copies are identical rows, so they classify
alike), so the deduplication shuffle carries decoded fields or narrow status columns
instead of raw JSON text; a stream deduplicates first, in its state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.functions import payloads
from chirpscope.functions.timestamps import event_time
from chirpscope.operators.scoring import Lexicon, label_posts, lexicon_label

RECORD_KEY = ["kafka_partition", "kafka_offset"]
ANALYSED_COLUMNS = ["kafka_partition", "kafka_offset", "id", "nick", "body", "timestamp",
                    "event_time", "record_time", "sentiment"]


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset)."""
    return envelopes.dropDuplicates(RECORD_KEY)


def classify(records: DataFrame) -> DataFrame:
    """Add ``parsed`` (variant), ``reason`` and ``status`` to each record."""
    parsed = records.withColumn("parsed", payloads.parse("value"))
    with_reason = parsed.withColumn(
        "reason", F.when(~payloads.is_null_payload("value"), payloads.reject_reason("value", "parsed")))
    return with_reason.withColumn("status", payloads.status("value", "reason"))


def validation_report(envelopes: DataFrame) -> DataFrame:
    """Status and reject reason of every distinct record.

    Copies of a record are identical rows, so they classify identically: classification
    runs before deduplication and only the four narrow output columns are shuffled, not
    the payload text.
    """
    return classify(envelopes).select(*RECORD_KEY, "status", "reason").distinct()


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected records with their original payload text and reason."""
    return (classified.where(F.col("status") == payloads.REJECTED)
                      .select(*RECORD_KEY, "value", "reason"))


def quarantined_records(envelopes: DataFrame) -> DataFrame:
    """Distinct rejected records with their payload text and reason.

    Only rejected rows keep their payload text through the deduplication shuffle. The
    status filter sits above the deduplication so that Catalyst cannot push it under the
    projection that parses the payload (which would parse each payload again per
    reference in the filter).
    """
    rejected = F.col("status") == payloads.REJECTED
    checked = classify(envelopes).select(*RECORD_KEY, "status", "reason",
                                         F.when(rejected, F.col("value")).alias("value"))
    return distinct_records(checked).where(rejected).select(*RECORD_KEY, "value", "reason")


def decoded(classified: DataFrame) -> DataFrame:
    """Accepted records with their decoded post fields, envelope key and record time."""
    accepted = classified.where(F.col("status") == payloads.ACCEPTED)
    return accepted.select(*RECORD_KEY, "key", "record_time", *payloads.post_fields("value", "parsed"))


def decoded_records(envelopes: DataFrame) -> DataFrame:
    """Distinct accepted records, decoded before deduplication (no JSON text is shuffled).

    Each payload is parsed once; the accepted filter sits above the deduplication so it is
    not pushed under (and duplicated into) the parsing projection.
    """
    checked = classify(envelopes).select(*RECORD_KEY, "key", "record_time", "status",
                                         *payloads.post_fields("value", "parsed"))
    accepted = distinct_records(checked).where(F.col("status") == payloads.ACCEPTED)
    return accepted.drop("status")


def checked_records(envelopes: DataFrame) -> DataFrame:
    """All distinct records after one pass of parsing and one shuffle.

    Rejected records have their payload text in ``value`` and their ``reason``, accepted ones
    their decoded post fields; ``status`` tells them apart. Copies are few, so records are
    grouped by key before copies are dropped: otherwise each task would first sort all it reads.
    """
    rejected = F.col("status") == payloads.REJECTED
    checked = classify(envelopes).select(
        *RECORD_KEY, "key", "record_time", "status", "reason", F.when(rejected, F.col("value")).alias("value"),
        *payloads.post_fields("value", "parsed"))
    return distinct_records(checked.repartition(*RECORD_KEY))


class RejectedPayload(ValueError):
    """Raised in ``on_error="fail"`` mode when an envelope's payload is rejected."""


def fail_on_reject(classified: DataFrame) -> None:
    """Raise for a rejected payload, if any (one small job that stops at the first reject)."""
    found = quarantine(classified).limit(1).collect()
    if found:
        r = found[0]
        raise RejectedPayload(f"rejected payload at partition {r['kafka_partition']} "
                              f"offset {r['kafka_offset']}: {r['reason']}")


def analyse(posts: DataFrame, lexicon: Lexicon | DataFrame) -> DataFrame:
    """Add the post's own time as an instant and its lexicon sentiment label.

    ``lexicon`` is a :class:`Lexicon` or the table to read one from.
    """
    timed = posts.withColumn("event_time", event_time("timestamp"))
    if isinstance(lexicon, Lexicon):
        return timed.withColumn("sentiment", lexicon_label(lexicon, "body"))
    return label_posts(timed, lexicon)


def analysed_posts(envelopes: DataFrame, lexicon: Lexicon | DataFrame, deduplicate: bool = True,
                   on_error: str = "quarantine") -> DataFrame:
    """The scoring job in batch form: accepted -> decoded -> distinct records -> labelled.

    ``on_error="fail"`` raises at the first rejected payload instead of skipping it.
    """
    if on_error == "fail":
        fail_on_reject(classify(envelopes))
    posts = decoded_records(envelopes) if deduplicate else decoded(classify(envelopes))
    return analyse(posts, lexicon).select(*ANALYSED_COLUMNS)


def publishable(analysed: DataFrame) -> DataFrame:
    """Analysed posts as (key = author, value = JSON with nulls written out)."""
    body = F.struct("id", "nick", "body", "timestamp", "sentiment")
    return analysed.select(*RECORD_KEY, F.col("nick").alias("key"),
                           F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))
