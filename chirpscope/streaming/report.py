"""The periodic sentiment report: every interval, the seven sections at that moment.

Sections are read one by one; a section that fails is reported and the others still come.
Lines are printed, or written by the executors as text files where there are too many to read.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from chirpscope.operators.changelog import report
from chirpscope.operators.report import SECTIONS, in_report, report_entries
from chirpscope.streaming.views import read_views

Section = Callable[[str, datetime], DataFrame]


def from_service(spark: SparkSession, root: str) -> Section:
    """Sections read from the tables that the service under ``root`` keeps, as they are at each call."""
    def read(section: str, as_of: datetime) -> DataFrame:
        entries = read_views(spark, f"{root}/views", [SECTIONS[section][0]])
        return report_entries(entries.where(in_report([section], as_of)))

    return read


def from_log(load: Callable[[], DataFrame]) -> Section:
    """Sections restored from the views' change log; ``load`` gives the log as it is at each call."""
    return lambda section, as_of: report(load(), as_of, [section])


def print_report(source: Section | DataFrame, as_of: datetime | None = None, emit: Callable[[str], None] = print,
                 out: str | None = None) -> dict[str, int]:
    """Give one refresh of the report; returns the number of lines per section (-1: failed).

    ``source`` reads a section, or is a change log. With ``out`` the lines of each section go to
    text files in a folder of their own there, and only their number is printed.
    """
    now = as_of or datetime.now(timezone.utc)
    read = from_log(lambda: source) if isinstance(source, DataFrame) else source
    printed = {}
    for section in SECTIONS:
        try:
            lines = read(section, now).select("line").where("line is not null")
            if out:
                folder = f"{out}/{now:%Y%m%dT%H%M%S}/{section}"
                lines.write.text(folder)
                printed[section] = lines.sparkSession.read.text(folder).count()
                emit(f"[{section}] {printed[section]} lines in {folder}")
                continue
            printed[section] = 0
            for row in lines.toLocalIterator():
                emit(row["line"])
                printed[section] += 1
        except Exception as exc:
            emit(f"[{section}] failed: {str(exc).splitlines()[0] if str(exc) else type(exc).__name__}")
            printed[section] = -1
    return printed


def run_report(source: Section, interval_seconds: float = 60.0, refreshes: int | None = None,
               as_of: datetime | None = None, emit: Callable[[str], None] = print, out: str | None = None) -> None:
    """Give the report now and then every ``interval_seconds`` (forever when ``refreshes`` is None)."""
    done = 0
    while refreshes is None or done < refreshes:
        if done:
            time.sleep(interval_seconds)
        print_report(source, as_of, emit, out)
        done += 1
