"""The long-running service: score the post stream once and keep the nine views current.

``start_app`` starts eleven queries that run side by side: the scoring query (envelopes to
the exactly-once checked-records table), one update-mode query per view reading that
table as a stream, and one sketch query for the approximate top tags of each day. All
working state lives under one root folder on shared storage, so a restart with the same
root resumes every query from its checkpoint.

For a finite run over what is already present (a backfill through the streaming code,
or a test), use ``trigger={"availableNow": True}`` and ``run_to_completion``, which
finishes scoring before the views start so they see every record.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chirpscope.schemas import STORES
from chirpscope.streaming import scoring, sketches
from chirpscope.streaming.views import await_all, compact_views, read_views, start_views, topic_writer


@dataclass
class App:
    """Handles on a started service and the folders it keeps."""

    root: str
    scoring: StreamingQuery
    views: list[StreamingQuery] = field(default_factory=list)
    top_tags: StreamingQuery | None = None
    top_tags_schema: StructType | None = None

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def view_root(self) -> str:
        return f"{self.root}/views"

    def queries(self) -> list[StreamingQuery]:
        return [self.scoring, *self.views, *([self.top_tags] if self.top_tags else [])]

    def stop(self) -> None:
        for q in self.queries():
            q.stop()


def start_app(spark: SparkSession, envelopes: DataFrame, scorer: scoring.Scorer, root: str,
              trigger: dict | None = None, lateness: str | None = None,
              deduplicate: bool = True, with_top_tags: bool = True,
              topic_prefix: str | None = None) -> App:
    """Start scoring, the nine view queries and the daily top-tags sketch, all at once.

    Set ``deduplicate`` to False for a Kafka source, which gives each record once per query;
    the service then keeps no state per record.

    With ``topic_prefix`` each view also publishes its changed totals per micro-batch to
    its own topic folder ``<root>/topics/<prefix>-<store>``.
    """
    trigger = trigger or {"processingTime": "1 minute"}
    score = scoring.start_scoring(envelopes, scorer, f"{root}/records", f"{root}/checkpoints/scoring",
                                  trigger=trigger, deduplicate=deduplicate)
    app = App(root=root, scoring=score)
    _start_downstream(spark, app, trigger, lateness, with_top_tags, topic_prefix)
    return app


def _start_downstream(spark: SparkSession, app: App, trigger: dict, lateness: str | None,
                      with_top_tags: bool, topic_prefix: str | None = None) -> None:
    posts = scoring.analysed(scoring.stream_records(spark, app.records))
    publish = partial(topic_writer, f"{app.root}/topics", topic_prefix) if topic_prefix else None
    app.views = start_views(posts, list(STORES), app.view_root, f"{app.root}/checkpoints/views",
                            lateness=lateness, trigger=trigger, publish=publish)
    if with_top_tags:
        app.top_tags, app.top_tags_schema = sketches.start_sketches(
            posts, f"{app.root}/top-tags", f"{app.root}/checkpoints/top-tags", lateness=lateness, trigger=trigger)


def run_to_completion(spark: SparkSession, envelopes: DataFrame, scorer: scoring.Scorer, root: str,
                      lateness: str | None = None, with_top_tags: bool = False) -> App:
    """Process everything present now: scoring first, then the downstream queries."""
    trigger = {"availableNow": True}
    score = scoring.start_scoring(envelopes, scorer, f"{root}/records", f"{root}/checkpoints/scoring",
                                  trigger=trigger)
    score.awaitTermination()
    app = App(root=root, scoring=score)
    _start_downstream(spark, app, trigger, lateness, with_top_tags)
    await_all(app.views + ([app.top_tags] if app.top_tags else []))
    return app


def current_views(spark: SparkSession, app_root: str) -> DataFrame:
    """The nine stored views of a running or finished service."""
    return read_views(spark, f"{app_root}/views", list(STORES))


def top_tags(spark: SparkSession, app: App, k: int = 10) -> DataFrame:
    """Estimated top k tags of every day the service has seen."""
    return sketches.read_top(spark, f"{app.root}/top-tags", app.top_tags_schema, k)


def compact_app_views(spark: SparkSession, app_root: str) -> dict[str, int | None]:
    """Snapshot every stored view of a service (run periodically, alongside the service)."""
    return compact_views(spark, f"{app_root}/views", list(STORES))
