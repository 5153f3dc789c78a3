"""The command-line runner finds the jobs and runs one."""

from __future__ import annotations

from chirpscope.__main__ import jobs, main


def test_registry_lists_runnable_jobs():
    found = jobs()
    assert {"sentiment_by_user", "run_streaming_app", "top_hashtags_per_day", "window_labels"} <= set(found)
    assert "load_lexicon" not in found and "train_model" not in found


def test_run_writes_the_result(spark, sf0001, tmp_path):
    out = tmp_path / "by_user"
    assert main(["run", "sentiment_by_user", "--data", sf0001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == spark.read.parquet(f"{sf0001}/scored_posts.parquet").where(
        "nick is not null").select("nick").distinct().count()
