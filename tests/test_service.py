"""The service, its report and the linked applications, started from the command line."""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chirpscope.__main__ import main
from chirpscope.plans import service
from chirpscope.streaming import apps
from chirpscope.streaming.report import  run_report
from tests.compare import spark_rows

AS_OF = datetime(2025, 3, 20, 12)


@pytest.fixture(scope="module")
def halves(spark, sf0001):
    posts = spark.read.parquet(f"{sf0001}/post_stream.parquet")
    return [posts.where(F.col("kafka_offset") % 2 == k).coalesce(1) for k in (0, 1)]


def test_service_and_report_from_the_command_line(spark, sf0001, halves, tmp_path, capsys):
    incoming, root, lexicon = str(tmp_path / "incoming"), str(tmp_path / "service"), f"{sf0001}/sentiment_lexicon.parquet"
    for half in halves:  # the second start goes on where the first ended
        half.write.mode("append").parquet(incoming)
        assert main(["serve", "--root", root, "--lexicon", lexicon, "--files", incoming, "--once"]) == 0
    assert main(["report", "--root", root, "--refreshes", "1", "--as-of", AS_OF.isoformat()]) == 0
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    expected = service.report_from_running_service(spark, sf0001, AS_OF)
    assert sorted(printed) == sorted(r["line"] for r in expected.collect())
    assert main(["report", "--root", root, "--refreshes", "1", "--as-of", AS_OF.isoformat(), "--out", str(tmp_path / "reports")]) == 0
    written = [line for path in (tmp_path / "reports").rglob("part-*") for line in path.read_text().splitlines()]
    assert sorted(written) == sorted(printed)


def test_report_refreshes_and_outlives_a_failing_section(spark, monkeypatch):
    lines, waits = [], []
    monkeypatch.setattr("chirpscope.streaming.report.time", SimpleNamespace(sleep=waits.append))

    def read(section, as_of):
        if section == "month":
            raise ValueError("no such view")
        return spark.createDataFrame([(section,)], "line string")

    run_report(read, refreshes=2, as_of=AS_OF, emit=lines.append)
    assert waits == [60.0]
    assert lines == ["user", "year", "[month] failed: no such view", "day", "year_user", "month_user", "day_user"] * 2


def test_applications_restart_by_themselves_and_read_topics_only(spark, sf0001, halves, tmp_path):
    incoming, root, lexicon = str(tmp_path / "incoming"), str(tmp_path / "apps"), f"{sf0001}/sentiment_lexicon.parquet"
    for half in halves:
        half.write.mode("append").parquet(incoming)
        assert main(["label", "--root", root, "--lexicon", lexicon, "--files", incoming, "--once"]) == 0
        assert main(["aggregate", "--root", root, "--once"]) == 0
    topics = tmp_path / "apps" / "topics"
    assert {path.name for path in topics.iterdir()} == {apps.LABELLED} | {f"posts-{metric}" for metric in apps.METRICS}
    (topics / apps.LABELLED).rename(tmp_path / "moved")  # answers need the topics of the metrics alone
    assert main(["metrics", "--root", root, "--out", str(tmp_path / "metrics")]) == 0
    expected = service.chain_apps_over_topics(spark, sf0001)
    assert spark_rows(spark.read.parquet(str(tmp_path / "metrics")), expected.columns) == spark_rows(expected, expected.columns)
