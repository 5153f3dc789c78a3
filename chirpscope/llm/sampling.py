"""Bounded, repeatable samples to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept for testing: one in ``folds``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, doc_id: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``label``, chosen by the hash of their id.

    The counts per class are read first, so that one filter at the scan makes the choice and
    no class is ever gathered in one task. There must be few classes. Null labels are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    spot = F.pmod(F.xxhash64(F.col(doc_id)), F.lit(1 << 40)) / float(1 << 40)
    chosen = F.lit(False)
    for row in counts:
        chosen = chosen | ((F.col(label) == row[0]) & (spot < size / row[1]))
    return rows.where(chosen)
