"""Jobs that keep stored posts and views right: repairs, erasure and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpscope.operators import corrections
from chirpscope.schemas import CLASS_COLUMNS, VIEW_COLUMNS
from chirpscope.session import fresh_dir
from chirpscope.sources.table_set import TableSet
from chirpscope.sources.tables import POST_STREAM, SENTIMENT_LEXICON, read_table


def _loaded(spark: SparkSession, data_dir: str, name: str, zero_grace: bool = False) -> TableSet:
    """Tables of a service that has taken in all posts of the topic."""
    tables = TableSet(spark, fresh_dir(spark, name))
    corrections.load_posts(tables, read_table(spark, data_dir, POST_STREAM), read_table(spark, data_dir, SENTIMENT_LEXICON), zero_grace)
    return tables


def repair_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """View entries that lacked late posts, with their full counts after these were put back."""
    repaired = corrections.repair_late_windows(_loaded(spark, data_dir, "late-windows", zero_grace=True))
    return repaired.select(*VIEW_COLUMNS, "recovered")


def forget_author(spark: SparkSession, data_dir: str, nick: str = "nightowl_relay") -> DataFrame:
    """All nine views after one author's posts were erased from everything stored."""
    return corrections.forget_author(_loaded(spark, data_dir, "forget-author"), nick).select(*VIEW_COLUMNS)


def archive_posts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lasting archive of the raw topic that holds each post once, however often it was delivered."""
    tables = TableSet(spark, fresh_dir(spark, "archive"))
    return corrections.archive_posts(tables, read_table(spark, data_dir, POST_STREAM))


def change_word_weight(spark: SparkSession, data_dir: str, term: str = "late", weight: int = 0) -> DataFrame:
    """View entries whose counts change when one word of the scorer's list gets another weight."""
    moved = corrections.change_word_weight(_loaded(spark, data_dir, "word-weight"), term, weight)
    return moved.select("store", "key", "window_start", "window_end", *CLASS_COLUMNS)


def recover_quarantined_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose rejected payloads could be mended, now counted everywhere, with the reason they were rejected for."""
    return corrections.recover_quarantined(_loaded(spark, data_dir, "recovered-posts"))
