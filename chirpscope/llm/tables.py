"""Working tables in the shared folder, and bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.session import fresh_dir

_SLICE_BYTES = 4 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no earlier work, and several readers
    share one computation.
    """
    path = fresh_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with each row in ``document`` and a number of its own in ``row``.

    Decisions about single rows can be joined back by that number, whatever columns there are
    and however often an identifier is repeated. The number is a 64-bit hash of the row's file
    and place there, so it is the same in every reading; rows that do not come straight from
    files are written first.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    try:
        return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), place.alias("row"))
    except AnalysisException:
        return numbered(written(docs, "documents"))


def in_written_order(table: DataFrame) -> DataFrame:
    """The rows of a table read from files, in the order in which Spark wrote them.

    A plain scan deals files to tasks by size. Part files are numbered in the order of the
    rows written, so their number and the place in the file restore it.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    return table.orderBy(part, "_metadata.file_name", "_metadata.row_index")


def ascii_lower(text) -> F.Column:
    """Lower-case A-Z only; every other character stays."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, upper, lower))


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``size`` bytes of ``column``, or a single row."""
    for batch in batches:
        whole = batch.column(column).nbytes
        rows = max(1, int(batch.num_rows * size / max(whole, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
