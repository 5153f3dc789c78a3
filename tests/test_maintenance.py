"""Repairs, erasure and archiving: what happens when they are repeated, split or stopped."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chirpscope.functions import payloads
from chirpscope.operators import changelog, corrections, history
from chirpscope.operators.views import all_views
from chirpscope.schemas import STORES, VIEW_COLUMNS
from chirpscope.sources.table_set import TableSet
from tests.compare import spark_rows


def rows(df):
    return spark_rows(df, df.columns)


@pytest.fixture(scope="module")
def envelopes(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/post_stream.parquet")


@pytest.fixture(scope="module")
def lexicon(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/sentiment_lexicon.parquet")


def loaded(spark, folder, envelopes, lexicon, **options):
    tables = TableSet(spark, str(folder))
    corrections.load_posts(tables, envelopes, lexicon, **options)
    return tables


def test_tables_change_together_and_keep_the_version_before(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path / "set"))
    tables.change({"a": spark.range(3), "b": spark.range(1)})
    old = tables.read("a")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO|Division by zero"):
        tables.change({"a": spark.range(9), "b": spark.range(2).select(F.expr("1 / (id - id)").alias("id"))})
    assert tables.version() == 1 and tables.read("a").count() == 3
    tables.change({"a": tables.read("a").where("id > 0")}, add={"b": spark.range(5)})
    other = TableSet(spark, str(tmp_path / "set"))  # a reader of its own sees the same
    assert [other.read("a").count(), other.read("b").count()] == [2, 6] and old.count() == 3
    for n in range(3):
        tables.change({"a": spark.range(n)})
    kept = [path.name for path in (tmp_path / "set").iterdir() if path.name.startswith("a-")]
    assert len(kept) == 2 and tables.read("b").count() == 6  # those of this version and of the one before


def test_second_repair_finds_nothing(spark, tmp_path, envelopes, lexicon):
    whole = loaded(spark, tmp_path / "whole", envelopes, lexicon)
    tables = loaded(spark, tmp_path / "late", envelopes, lexicon, zero_grace=True)
    assert rows(tables.read("views")) != rows(whole.read("views"))
    assert corrections.repair_late_windows(tables).count() > 0
    assert rows(tables.read("views")) == rows(whole.read("views"))
    assert corrections.repair_late_windows(tables).count() == 0
    assert rows(tables.read("views")) == rows(whole.read("views"))


def test_views_lack_late_posts_by_window_length(spark, tmp_path, envelopes, lexicon):
    tables = loaded(spark, tmp_path / "late", envelopes, lexicon, zero_grace=True)
    posts, late, views = tables.read("posts"), tables.read("late"), tables.read("views")
    assert late.select("window_days").distinct().count() > 1
    for days in (1, 30, 365):
        stores = [store for store, (_, _, length) in STORES.items() if length == days]
        in_time = posts.join(late.where(F.col("window_days") == days), ["kafka_partition", "kafka_offset"], "left_anti").drop("late_for")
        expected = all_views(in_time, cut_lineage=False).select(*views.columns)
        assert rows(views.where(F.col("store").isin(stores))) == rows(expected.where(F.col("store").isin(stores)))


def test_repair_moves_late_posts_only(spark, tmp_path, envelopes, lexicon):
    tables = loaded(spark, tmp_path / "late", envelopes, lexicon, zero_grace=True)
    posts = tables.read("posts")
    added = corrections._late_counts(posts, tables.read("late"))
    assert "isnotnull(late_for" in added._jdf.queryExecution().optimizedPlan().toString()  # a filter below the join
    assert 0 < posts.where("late_for is not null").count() < posts.count() / 2


def test_recovered_posts_are_not_repaired_again(spark, tmp_path, data_root, lexicon):
    envelopes = spark.read.parquet(f"{data_root}/sf0.01/post_stream.parquet")
    whole = loaded(spark, tmp_path / "whole", envelopes, lexicon)
    tables = loaded(spark, tmp_path / "late", envelopes, lexicon, zero_grace=True)
    for each in (whole, tables):
        assert corrections.recover_quarantined(each).count() > 0
    assert corrections.repair_late_windows(tables).count() > 0
    assert rows(tables.read("views")) == rows(whole.read("views"))


def test_erasing_twice_is_erasing_once(spark, tmp_path, envelopes, lexicon):
    tables = loaded(spark, tmp_path / "set", envelopes, lexicon)
    views = tables.read("views")
    before = spark.createDataFrame(views.collect(), views.schema)
    busiest = tables.read("posts").groupBy("nick").count().where("nick is not null").orderBy(F.desc("count")).first()[0]
    assert rows(corrections.forget_author(tables, "nobody of this name")) == rows(before)
    named = tables.read("quarantine").where(F.contains("value", F.lit(busiest)) | (F.col("key") == busiest)).count()
    rejected = tables.read("quarantine").count()
    once = corrections.forget_author(tables, busiest)
    gone = before.join(once, (before.store == once.store) & before.key.eqNullSafe(once.key)
                       & before.window_start.eqNullSafe(once.window_start), "left_anti")
    assert tables.read("deletions").where("value is null").count() == gone.count() > 0
    assert tables.read("posts").where(F.col("nick") == busiest).isEmpty()
    assert 0 < rejected - tables.read("quarantine").count() <= named
    assert rows(corrections.forget_author(tables, busiest)) == rows(once)


def test_names_in_quarantine_are_found_exactly(spark):
    # Made-up payloads that were rejected.
    values = ['{"nick": "ann", "lang": "en"}', "{'nick': 'ann'}", '{"nick": "a\\u006en", "lang": 1}', '{"nick": "Ann"', '{"nick": "annie"}', None, ""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    assert [r.i for r in df.where(corrections._holds_name(F.col("v"), "ann")).orderBy("i").collect()] == [0, 1, 2]


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0, 0)])
def test_dumps_can_be_archived_in_any_order_and_again(spark, tmp_path, envelopes, order):
    whole = corrections.archive_posts(TableSet(spark, str(tmp_path / "whole")), envelopes)
    tables = TableSet(spark, str(tmp_path / "parts"))
    dumps = [envelopes.where(F.pmod(F.xxhash64("kafka_offset"), F.lit(4)).isin(k, 3)) for k in range(3)]  # they overlap
    for k in order:
        found = corrections.archive_posts(tables, dumps[k])
    assert rows(found) == rows(whole)
    assert found.agg(F.sum("deliveries")).first()[0] > found.count()
    rejects = tables.read("rejected")
    assert rejects.count() == rejects.select("kafka_partition", "kafka_offset").distinct().count() > 0


def test_payloads_are_mended_without_guessing(spark):
    # Made-up payloads.
    cases = {
        '{"id": "1", "nick": "ann", "lang": "en"}': {"id": "1", "nick": "ann"},
        '[{"id": "1", "body": "x"}]': {"id": "1", "body": "x"},
        r"""{'id': 7, 'nick': None, 'body': 'it\'s "None", \\ ok'}""": {"id": 7, "nick": None, "body": 'it\'s "None", \\ ok'},
        '{"body": {"text": "hi", "html": "<b>"}, "id": "2"}': {"id": "2", "body": "hi"},
        """[{'body': {'text': None}, 'x': 1}]""": {"body": None},
        '{"body": {"html": "hi"}, "id": "2"}': {"id": "2", "body": {"html": "hi"}},  # stays rejected by its body
        '[{"id": "1"}, {"id": "2"}]': None, "[]": None, '{"lang": "en"}': None, '{"id": "1", "body": "trunc': None, "": None, "7": None,
        "{'id': '1'": None, "'": None,
    }
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    found = {r[0]: r[1] and json.loads(r[1]) for r in df.select("value", payloads.mended("value")).collect()}
    assert found == cases


def test_recovered_posts_count_as_if_accepted_at_once(spark, tmp_path, data_root, lexicon):
    envelopes = spark.read.parquet(f"{data_root}/sf0.01/post_stream.parquet")
    tables = loaded(spark, tmp_path / "late", envelopes, lexicon)
    rejected = tables.read("quarantine").count()
    recovered = corrections.recover_quarantined(tables)
    assert 0 < recovered.count() == rejected - tables.read("quarantine").count()
    assert {r[0] for r in recovered.select("reason").distinct().collect()} == {"malformed", "unknown_field", "bad_type"}
    mended = envelopes.join(recovered.select("kafka_partition", "kafka_offset", F.lit(True).alias("mend")), ["kafka_partition", "kafka_offset"], "left")
    once = loaded(spark, tmp_path / "once", mended.withColumn("value", F.when(F.col("mend"), payloads.mended("value")).otherwise(F.col("value"))), lexicon)
    assert rows(tables.read("views")) == rows(once.read("views")) and rows(tables.read("posts")) == rows(once.read("posts"))
    assert corrections.recover_quarantined(tables).count() == 0


def test_word_weights_can_be_changed_back(spark, tmp_path, data_root, lexicon):
    tables = loaded(spark, tmp_path / "set", spark.read.parquet(f"{data_root}/sf0.001/post_stream.parquet"), lexicon)
    first = rows(tables.read("views"))
    weight = tables.read("lexicon").where("term = 'great'").first()["weight"]
    moved = corrections.change_word_weight(tables, "great", -3)
    assert moved.count() > 0 and rows(tables.read("views")) != first
    assert corrections.change_word_weight(tables, "great", -3).count() == 0
    assert corrections.change_word_weight(tables, "evening", 1).count() > 0  # a new word
    assert corrections.change_word_weight(tables, "evening", 0).count() > 0
    corrections.change_word_weight(tables, "great", weight)
    assert rows(tables.read("views")) == first


def test_view_history_in_parts_and_at_any_moment(spark, tmp_path, data_root):
    log = spark.read.parquet(f"{data_root}/odd/view_changelog.parquet")
    whole = rows(history.view_history(log))
    tables = TableSet(spark, str(tmp_path / "set"))
    for k in (2, 0, 1, 0):
        found = history.add_updates(tables, log.where(F.pmod(F.xxhash64("kafka_offset", "store"), F.lit(3)) == k))
    assert rows(found) == whole
    now = changelog.restore(log)
    assert rows(history.views_at(found, "2100-01-01")) == rows(now) == rows(found.where("valid_to is null").select(*now.columns))
    moment = log.selectExpr("timestamp_micros(cast(percentile(unix_micros(record_time), 0.5) as bigint))").first()[0]
    then = changelog.restore(log.where(F.col("record_time") <= F.lit(moment)))
    assert rows(found.where(F.col("valid_from") <= F.lit(moment)).where(F.coalesce(F.col("valid_to") > F.lit(moment), F.lit(True)))
                .select(*now.columns)) == rows(then)
    assert history.view_history(log.where("false")).count() == 0


def test_empty_topic(spark, tmp_path, envelopes, lexicon):
    tables = loaded(spark, tmp_path / "set", envelopes.where("false"), lexicon, zero_grace=True)
    assert corrections.repair_late_windows(tables).count() == corrections.forget_author(tables, "ann").count() == 0
    assert corrections.archive_posts(TableSet(spark, str(tmp_path / "archive")), envelopes.where("false")).count() == 0
    assert set(VIEW_COLUMNS) <= set(tables.read("views").columns)
