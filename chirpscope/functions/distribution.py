"""Aggregate expressions for sentiment distributions.

A distribution is five row counts, one per exact (case-sensitive) label. Rows with any
other label, null included, count nowhere but still make their group appear, which is
what ``count_if`` gives inside a ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpscope.schemas import CLASS_COLUMNS, DISTRIBUTION_JSON_SCHEMA, JSON_FIELDS, LABELS, THREE_CLASSES


def five_class_counts(label: str = "sentiment") -> list[Column]:
    """``count_if`` per label, named very_negative .. very_positive."""
    return [F.count_if(F.col(label) == F.lit(lab)).alias(name) for lab, name in zip(LABELS, CLASS_COLUMNS)]


def three_class_counts(label: str = "sentiment") -> list[Column]:
    """Negative, neutral and positive counts, the very classes merged into their neighbours."""
    return [F.count_if(F.col(label).isin(*labs)).alias(name) for name, labs in THREE_CLASSES.items()]


def summed_counts(columns: list[str] = CLASS_COLUMNS) -> list[Column]:
    """Re-aggregate partial counts (for roll-ups from finer groups)."""
    return [F.sum(c).cast("long").alias(c) for c in columns]


def parse_distribution(value) -> list[Column]:
    """The five counts of a JSON distribution ``{"veryNegative": n, ...}``; missing fields null."""
    value = F.col(value) if isinstance(value, str) else value
    parsed = F.from_json(value, DISTRIBUTION_JSON_SCHEMA)
    return [parsed[field].alias(name) for field, name in zip(JSON_FIELDS, CLASS_COLUMNS)]


def distribution_json(prefix: str = "") -> Column:
    """Encode the five count columns as the JSON object of the stored views."""
    return F.to_json(F.struct(*[F.col(prefix + name).alias(field)
                                for field, name in zip(JSON_FIELDS, CLASS_COLUMNS)]),
                     {"ignoreNullFields": "false"})
