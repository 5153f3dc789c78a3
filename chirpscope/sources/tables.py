"""Readers for the stored tables a deployment keeps in one folder as Parquet.

Tables are read with their stored schema; callers select columns right away so the scan
reads only what a job needs (Parquet column pruning) and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpscope.schemas import CHANGELOG_SCHEMA, ENVELOPE_SCHEMA, SCORED_POST_SCHEMA

POST_STREAM = "post_stream"
SCORED_POSTS = "scored_posts"
VIEW_CHANGELOG = "view_changelog"
RATED_POSTS = "rated_posts"
SENTIMENT_LEXICON = "sentiment_lexicon"

KNOWN_SCHEMAS = {
    POST_STREAM: ENVELOPE_SCHEMA,
    SCORED_POSTS: SCORED_POST_SCHEMA,
    VIEW_CHANGELOG: CHANGELOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream with its fixed schema (new files are new rows).

    A table is either a folder of Parquet files or one ``<name>.parquet`` file; a single
    file is streamed from its folder, narrowed to the file by name.
    """
    reader = spark.readStream.schema(KNOWN_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
