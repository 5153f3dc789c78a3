"""Parsing of the post's own ISO-8601 timestamp text, and UTC calendar periods.

Accepted form: date, ``T``, hour:minute, optional seconds with an optional fraction, then
``Z`` or ``+HH:MM`` / ``-HH:MM``. Fractions are cut to microseconds. Anything else (a bare
date, a missing offset, junk) gives null, where a plain cast would accept some of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_OFFSET_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})\z"
_NO_SECONDS = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})\z"
_LONG_FRACTION = r"(\.\d{6})\d+"
_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"
_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _normalized(text) -> Column:
    with_seconds = F.regexp_replace(_col(text), _NO_SECONDS, "$1:00$2")
    return F.regexp_replace(with_seconds, _LONG_FRACTION, "$1")


def event_time(text) -> Column:
    """The timestamp text as a UTC instant (``TIMESTAMP``), or null."""
    text = _col(text)
    return F.when(text.rlike(ISO_OFFSET_PATTERN), _normalized(text).try_cast("timestamp"))


def wall_time(text) -> Column:
    """The date and time of day as written, offset dropped (``TIMESTAMP_NTZ``).

    Null exactly where :func:`event_time` is null.
    """
    text = _col(text)
    local = F.regexp_replace(_normalized(text), _OFFSET, "").try_cast("timestamp_ntz")
    return F.when(event_time(text).isNotNull(), local)


def utc_day(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month_start(ts) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_day(ts), "month")


def utc_year(ts) -> Column:
    """UTC calendar year of an instant."""
    return F.year(utc_day(ts))
