"""Stored tables that change together.

Each table is one or more folders of Parquet files that are never written again. A version
lists the folders of every table; it is itself a small folder that Spark finishes in one step.
Readers use the newest finished version, so they see all changes of a job or none, however
many tables it changed, and a job that stops halfway leaves nothing to clean up.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chirpscope.sources.folders import is_finished, numbered, remove_own

_VERSION = "version="


class TableSet:
    """The tables under one shared folder; one job at a time may change them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._known: tuple[int, dict[str, list[str]]] = (0, {})
        self._staged: dict[str, str] = {}
        self._made: set[str] = set()
        self._replaced: set[str] = set()

    def version(self) -> int:
        """The number of the newest finished version; 0 before the first change."""
        versions = numbered(self.spark, self.root, [_VERSION])[_VERSION]
        return next((n for n, path in versions.items() if is_finished(self.spark, path)), 0)

    def folders(self) -> dict[str, list[str]]:
        """The folders of each table in the newest version."""
        version = self.version()
        if version != self._known[0]:
            rows = self.spark.read.schema("table string, folder string").json(f"{self.root}/{_VERSION}{version}").collect()
            tables: dict[str, list[str]] = {}
            for row in sorted(rows):
                tables.setdefault(row["table"], []).append(row["folder"])
            self._known = version, tables
        return self._known[1]

    def read(self, table: str) -> DataFrame:
        """A table as of now. A result that is read later keeps to this version."""
        return self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in self.folders()[table]])

    def stage(self, rows: DataFrame, table: str | None = None) -> DataFrame:
        """Write rows that a job reads several times; returns them as stored.

        With ``table`` they replace that table in the next change, without being written again.
        """
        folder = self._write(rows, table or "work")
        if table:
            self._staged[table] = folder
        return self.spark.read.parquet(f"{self.root}/{folder}")

    def _write(self, rows: DataFrame, name: str) -> str:
        folder = f"{name}-{uuid.uuid4().hex[:12]}"
        self._made.add(folder)
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def change(self, replace: Mapping[str, DataFrame] | None = None, add: Mapping[str, DataFrame] | None = None) -> None:
        """Replace whole tables and add rows to others, all at once, together with what was staged.

        Folders that this object wrote are removed when two newer versions do without them, so
        readers of the version before keep theirs. Others stay.
        """
        before, tables = self.version(), {table: list(folders) for table, folders in self.folders().items()}
        staged, self._staged = self._staged, {}
        tables |= {table: [folder] for table, folder in staged.items()}
        tables |= {table: [self._write(rows, table)] for table, rows in (replace or {}).items()}
        for table, rows in (add or {}).items():
            tables.setdefault(table, []).append(self._write(rows, table))
        listed = [(table, folder) for table, folders in tables.items() for folder in folders]
        self.spark.createDataFrame(listed, "table string, folder string").coalesce(1).write.json(f"{self.root}/{_VERSION}{before + 1}")
        for folder in self._replaced:
            remove_own(self.spark, f"{self.root}/{folder}")
        self._made -= self._replaced
        self._replaced = self._made - {folder for _, folder in listed}
