"""Command line: run a named job, or start the service, its report or one application of the chain.

    python -m chirpscope list
    python -m chirpscope run sentiment_by_user --data /data/posts --out /data/out/by_user
    python -m chirpscope serve --root /shared/service --lexicon /data/lexicon.parquet --files /data/incoming
    python -m chirpscope report --root /shared/service --every 60
    python -m chirpscope label --root /shared/apps --lexicon /data/lexicon.parquet --kafka broker:9092 --topic posts
    python -m chirpscope aggregate --root /shared/apps
    python -m chirpscope metrics --root /shared/apps --out /data/out/metrics

The service and the applications keep running until they are stopped, and go on where they
stopped when they are started again with the same root; ``--once`` reads what is there and ends.

Jobs are the public ``job(spark, data_dir)`` functions of the ``chirpscope.plans``
modules. The result is written as Parquet (or ``--format`` json/csv/noop).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from chirpscope.operators.promotion import promoted_scorer
from chirpscope.operators.scoring import Lexicon
from chirpscope.plans import hashtags, ingest, maintenance, models, sentiment, service, stores, streams, trends
from chirpscope.schemas import ENVELOPE_SCHEMA
from chirpscope.session import build_session
from chirpscope.sources.kafka import read_post_topic
from chirpscope.sources.table_set import TableSet
from chirpscope.streaming import apps
from chirpscope.streaming.app import run_to_completion, start_app
from chirpscope.streaming.report import from_service, run_report
from chirpscope.streaming.views import await_all

JOB_MODULES = [sentiment, hashtags, ingest, stores, models, streams, service, maintenance, trends]


def jobs() -> dict[str, Callable]:
    """Every public function of the plans modules whose first parameters are (spark, data_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            names = [p.name for p in params[:2]]
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "data_dir"] and rest_have_defaults and signature.return_annotation == "DataFrame":
                found[name] = fn
    return dict(sorted(found.items()))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chirpscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the stored tables")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "noop"])
    serve = sub.add_parser("serve", help="start the service that keeps the nine views current")
    report = sub.add_parser("report", help="print the sentiment report from the views of a service")
    label = sub.add_parser("label", help="start the application that labels raw posts")
    aggregate = sub.add_parser("aggregate", help="start the application that aggregates labelled posts")
    metrics = sub.add_parser("metrics", help="write the metrics that the aggregate topics hold now")
    for command in (serve, report, label, aggregate, metrics):
        command.add_argument("--root", required=True, help="shared folder of the service or of the applications")
    for command in (serve, label):
        command.add_argument("--lexicon", required=True, help="word weights of the scorer, as Parquet")
        command.add_argument("--scorers", help="folder in which a better scorer may have been promoted")
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--files", help="folder of Parquet files with raw posts; new files are read as they come")
        source.add_argument("--kafka", help="Kafka servers to read raw posts from (needs the Kafka connector)")
        command.add_argument("--topic", default="posts", help="Kafka topic of the raw posts")
    for command in (serve, label, aggregate):
        command.add_argument("--trigger", default="1 minute", help="time between micro-batches")
        command.add_argument("--once", action="store_true", help="read what is there now, then end")
    report.add_argument("--every", type=float, default=60, help="seconds between two reports")
    report.add_argument("--refreshes", type=int, help="end after so many reports")
    report.add_argument("--as-of", type=datetime.fromisoformat, help="moment to report on, in UTC (default: now)")
    for command in (run, report, metrics):
        command.add_argument("--out", help="where to write the result")
    for command in (run, serve, report, label, aggregate, metrics):
        command.add_argument("--master", default=None, help="Spark master, for example local[8]")
        command.add_argument("--shuffle-partitions", type=int, default=None)
    return parser


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace, start: Callable[[], SparkSession]) -> None:
    registry = jobs()
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m chirpscope list'")
    if args.format != "noop" and not args.out:
        parser.error("--out is required unless --format noop")
    writer = registry[args.job](start(), args.data).write.mode("overwrite").format(args.format)
    if args.format == "noop":
        writer.save()
    else:
        writer.save(args.out)


def _start_stream(args: argparse.Namespace, spark: SparkSession) -> list[StreamingQuery]:
    trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger}
    if args.command == "aggregate":
        return [apps.start_aggregating(spark, f"{args.root}/topics", f"{args.root}/aggregating", trigger=trigger)]
    scorer = Lexicon.from_table(spark.read.parquet(args.lexicon))
    if args.scorers:
        scorer = promoted_scorer(TableSet(spark, args.scorers), scorer)
    posts = (read_post_topic(spark, args.kafka, args.topic) if args.kafka
             else spark.readStream.schema(ENVELOPE_SCHEMA).parquet(args.files))
    from_files = bool(args.files)  # Kafka gives each record once, copies of files may repeat them
    if args.command == "label":
        return apps.start_labelling(spark, posts, scorer, f"{args.root}/topics", f"{args.root}/labelling", trigger, from_files)
    if args.once:
        return run_to_completion(spark, posts, scorer, args.root).queries()
    return start_app(spark, posts, scorer, args.root, trigger, deduplicate=from_files).queries()


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in jobs().items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    def start() -> SparkSession:
        return build_session(master=args.master, app_name=f"chirpscope-{args.command}", shuffle_partitions=args.shuffle_partitions)

    if args.command == "run":
        _run_job(parser, args, start)
    elif args.command == "report":
        run_report(from_service(start(), args.root), args.every, args.refreshes, args.as_of, out=args.out)
    elif args.command == "metrics":
        found = apps.read_metrics(start(), f"{args.root}/topics")
        found.write.parquet(args.out) if args.out else found.show(1000, truncate=False)
    else:
        spark = start()
        queries = _start_stream(args, spark)
        if not args.once:
            spark.streams.awaitAnyTermination()  # none ends by itself, so this raises the first failure
        await_all(queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
