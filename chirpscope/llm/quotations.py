"""Rebuild conversations from messages that quote each other.

A reply often repeats what it answers, with ``>`` before each quoted line and one more for
every level of quoting. Quoted passages, and what stands next to and below them, are looked up
among what earlier messages hold. The one with most of the quoted text is the message replied to.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpscope.llm.components import connected_components
from chirpscope.llm.tables import slices, written

_QUOTE = re.compile(r"[ \t]*((?:>[ \t]?)+)")
# A line that says who wrote what follows, in some common languages.
_INTRODUCTION = re.compile(r"\b(?:wrote|writes|said|schrieb|écrit|escribió|scrisse|ha scritto)\b[^:\n]*:\s*\Z", re.I)


def parse_message(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text without quotes, and its passages with their quote level.

    A passage is a run of lines of one level without an empty line; level 0 is the message's
    own. A line that only says who wrote the quote after it goes with the quote.
    """
    own: list[str] = []
    passages: list[tuple[int, list[str]]] = []
    last = None
    for line in text.split("\n"):
        match = _QUOTE.match(line)
        level = match[1].count(">") if match else 0
        body = line[match.end():] if match else line
        if last is not None and level > last and _INTRODUCTION.search(passages[-1][1][-1]):
            passages[-1][1].pop()
            if not last:
                own.pop()
            last = None
        if not level:
            own.append(line)
        if not body.strip():
            last = None
        elif level == last:
            passages[-1][1].append(body)
        else:
            passages.append((level, [body]))
            last = level
    return "\n".join(own).strip(), [(level, " ".join(lines)) for level, lines in passages if lines]


def _passage_hash(passage: str) -> int:
    normal = " ".join(re.findall(r"\w+", passage.lower())) or passage.strip()
    return int.from_bytes(hashlib.blake2b(normal.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _joined(*hashes: int) -> int:
    packed = struct.pack(f"<{len(hashes)}q", *hashes)
    return int.from_bytes(hashlib.blake2b(packed, digest_size=8).digest(), "little", signed=True)


def _keys(passages: list[tuple[int, str]]) -> list[dict]:
    """What a message holds at each level, as keys that are equal in the message and in its quote.

    There is a key for each passage, for each two neighbours, and for a whole level with none,
    one or more of the levels quoted below it. ``size`` counts the characters a key stands for.
    """
    levels: dict[int, list[tuple[int, int]]] = {}
    for level, passage in passages:
        levels.setdefault(level, []).append((_passage_hash(passage), len(passage)))
    keys = []
    for level, here in levels.items():
        keys += [(level, key, size, True) for key, size in here]
        keys += [(level, _joined(a, b), m + n, False) for (a, m), (b, n) in pairwise(here)]
        thread = total = 0
        for deeper in sorted(k for k in levels if k >= level):
            thread = _joined(thread, deeper - level, *[key for key, _ in levels[deeper]])
            total += sum(size for _, size in levels[deeper])
            if deeper > level or len(here) > 2:
                keys.append((level, thread, total, False))
    return [dict(zip(("level", "key", "size", "single"), key)) for key in keys]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("level", pa.int32()), ("key", pa.int64()), ("size", pa.int32()), ("single", pa.bool_())]))
    for batch in slices(batches, "text"):
        parsed = [parse_message(text.as_py() or "") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("message_id"), pa.array([own for own, _ in parsed], pa.string()),
                                          pa.array([_keys(found) for _, found in parsed], kind)], ["message_id", "text", "keys"])


def link_quotations(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """Link replies to the messages they quote, and gather conversations.

    ``message_id`` must grow with time. Returns one row per input row, sorted by conversation
    and time: ``conversation_id`` (its smallest message_id), ``message_id``, ``reply_to`` (null
    if no earlier message has a quoted passage) and ``text`` without quotes. Of several messages
    that wrote a quoted text, the latest before the reply counts; if different messages wrote
    parts of it, the one with most of the quoted characters decides, then the latest. If no
    message wrote the outermost quotes, the next level decides. A null text counts as empty.
    Other columns are ignored.
    """
    parsed = written(messages.select(F.col(message_id).cast("long").alias("message_id"), F.col(text).alias("text"))
                     .mapInArrow(_parse, "message_id long, text string, "
                                         "keys array<struct<level int, key long, size int, single boolean>>"), "parsed-messages")
    fit = F.greatest(F.max("size"), F.coalesce(F.sum(F.when(F.col("single"), F.col("size"))), F.lit(0)))
    writers = (_latest_writers(parsed.where("message_id is not null").select("message_id", F.inline("keys")))
               .groupBy("message_id", "level", "writer").agg(fit.alias("fit")))
    best = F.max_by("writer", F.struct(-F.col("level"), "fit", "writer"))
    replies = written(writers.groupBy("message_id").agg(best.alias("reply_to")), "replies")
    groups = connected_components(replies.select(F.col("message_id").alias("a"), F.col("reply_to").alias("b")))
    return (parsed.select("message_id", "text").join(replies, "message_id", "left")
            .join(groups.withColumnRenamed("node", "message_id"), "message_id", "left")
            .select(F.coalesce("component", "message_id").alias("conversation_id"), "message_id", "reply_to", "text")
            .orderBy("conversation_id", "message_id"))


def _latest_writers(keys: DataFrame) -> DataFrame:
    """For each quoted key the latest earlier message that wrote it; keys without one are left out.

    Keys are sorted by key and time over all tasks, so one that very many messages hold is
    spread over several. Each task hands the last writer of its last key on to the next ones.
    """
    passed = written(keys.repartitionByRange("key", "message_id").sortWithinPartitions("key", "message_id", F.desc("level"))
                     .select("key", "message_id", "level", "size", "single")
                     .mapInArrow(_pass_writers, "key long, message_id long, level int, size int, single boolean, writer long"),
                     "latest-writers")
    following = F.lead("writer").over(Window.partitionBy("key").orderBy("writer"))
    handed = (passed.where("level = 0").select("key", "writer")
              .select(F.col("key").alias("last_key"), F.col("writer").alias("last_writer"), following.alias("next_writer")))
    open_keys = passed.where("writer is null").drop("writer").join(F.broadcast(handed), (
        (F.col("key") == F.col("last_key")) & (F.col("last_writer") < F.col("message_id"))
        & (F.col("next_writer").isNull() | (F.col("message_id") <= F.col("next_writer")))))
    return (passed.where("level > 0 and writer is not null")
            .unionByName(open_keys.withColumnRenamed("last_writer", "writer").select(*passed.columns)))


def _pass_writers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the latest writer to quoted keys; at the end comes the last key's writer, at level 0.

    Only the first key of a task can have writers in tasks before, so only its quotes stay
    without one.
    """
    first = last = writer = None  # writer: the latest one's key and message
    for batch in batches:
        if not batch.num_rows:
            continue
        key, message, level = (batch.column(c).to_numpy() for c in ("key", "message_id", "level"))
        first, last = key[0] if first is None else first, key[-1]
        at = np.maximum.accumulate(np.where(level == 0, np.arange(len(key)), -1))
        before = writer or (0, 0)  # stands at the end, where -1 finds it
        keys, messages = np.append(key, before[0]), np.append(message, before[1])
        has = (keys[at] == key) & ((at >= 0) | (writer is not None))
        kept = (level > 0) & (has | (key == first))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(messages[at], mask=~has)],
                                         [*batch.schema.names, "writer"]).filter(pa.array(kept))
        if at[-1] >= 0:
            writer = key[at[-1]], message[at[-1]]
    if writer is not None and writer[0] == last:
        yield pa.RecordBatch.from_arrays(
            [pa.array([last]), pa.array([None], pa.int64()), pa.array([0], pa.int32()), pa.array([None], pa.int32()),
             pa.array([None], pa.bool_()), pa.array([writer[1]])], ["key", "message_id", "level", "size", "single", "writer"])
