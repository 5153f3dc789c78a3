"""Numbered folders of one table, in any store that Spark can write to.

A folder is finished when it holds ``_SUCCESS``, which Spark writes last. Readers look at
finished folders only, so they never see half of a write.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def numbered(spark: SparkSession, root: str, prefixes: list[str]) -> dict[str, dict[int, str]]:
    """For each prefix the folders ``<root>/<prefix><N>`` by falling N, finished or not."""
    jvm, folder, fs = _file_system(spark, root)
    found: dict[str, dict[int, str]] = {prefix: {} for prefix in prefixes}
    if not fs.exists(folder):
        return found
    paths = [status.getPath() for status in fs.listStatus(folder) if status.isDirectory()]
    for prefix in prefixes:
        named = [(path.getName().removeprefix(prefix), path.toString()) for path in paths if path.getName().startswith(prefix)]
        found[prefix] = dict(sorted(((int(n), path) for n, path in named if n.isdigit()), reverse=True))
    return found


def is_finished(spark: SparkSession, path: str) -> bool:
    jvm, folder, fs = _file_system(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers only pass folders that they wrote themselves in this run."""
    _, folder, fs = _file_system(spark, path)
    fs.delete(folder, True)
