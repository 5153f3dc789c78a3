"""Top-k per group.

``row_number`` filtered to ``<= k`` lets Spark insert a partial ``WindowGroupLimit``
before the shuffle: each task forwards at most k rows per group, so a hot group (one
author with a third of all rows, one busy day) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order: no shared ranks)."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def by_count_then_name(count: str = "count", name: str = "hashtag") -> list[Column]:
    """Count descending, ties by name ascending in code-point order (upper case first)."""
    return [F.desc(count), F.asc(name)]
