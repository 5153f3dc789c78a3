"""Jobs that run the streaming service on stored posts and read what it keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpscope.operators.report import SECTIONS, in_report, report_entries
from chirpscope.plans.ingest import load_lexicon
from chirpscope.plans.stores import DEFAULT_AS_OF
from chirpscope.session import fresh_dir
from chirpscope.sources.tables import POST_STREAM, stream_table
from chirpscope.streaming import apps
from chirpscope.streaming.app import run_to_completion
from chirpscope.streaming.views import await_all, read_views


def report_from_running_service(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The seven report sections with their counts, from the tables the service keeps while it reads the posts."""
    root = fresh_dir(spark, "service")
    run_to_completion(spark, stream_table(spark, data_dir, POST_STREAM), load_lexicon(spark, data_dir), root)
    entries = read_views(spark, f"{root}/views", [store for store, _ in SECTIONS.values()])
    return report_entries(entries.where(in_report(SECTIONS, as_of)))


def chain_apps_over_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar metrics by author and hashtag, from three applications that are linked by topics only."""
    root = fresh_dir(spark, "apps")
    await_all(apps.start_labelling(spark, stream_table(spark, data_dir, POST_STREAM), load_lexicon(spark, data_dir),
                                   f"{root}/topics", f"{root}/labelling"))
    apps.start_aggregating(spark, f"{root}/topics", f"{root}/aggregating").awaitTermination()
    return apps.read_metrics(spark, f"{root}/topics")
