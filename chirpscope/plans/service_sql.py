"""Reference SQL (DuckDB dialect) for what the streaming service and the linked applications serve."""

from chirpscope.plans.hashtags_sql import TAGS
from chirpscope.plans.sentiment_sql import THREE_COUNTS
from chirpscope.plans.stores_sql import AS_OF, report_line, window_label
from chirpscope.plans.streams_sql import ANALYSED, CLASSES, RUN_STREAMING_APP


def _section(section: str, store: str, days: int | None) -> str:
    heading = section if section in ("year", "month", "day") else "user"
    line = report_line(heading, window_label() if days else "key")
    scope = f" AND window_start BETWEEN {AS_OF} - INTERVAL {days} DAY AND {AS_OF}" if days else ""
    return (f"SELECT '{section}' AS section, key, window_start, window_end, {CLASSES}, {line} AS line "
            f"FROM views WHERE store = '{store}'{scope}")


REPORT_FROM_RUNNING_SERVICE = f"WITH views AS ({RUN_STREAMING_APP})\n" + "\nUNION ALL\n".join([
    _section("user", "sentiment-by-user", None),
    _section("year", "sentiment-by-year", 365),
    _section("month", "sentiment-by-month", 30),
    _section("day", "sentiment-by-day", 1),
    _section("year_user", "sentiment-by-year-user", 365),
    _section("month_user", "sentiment-by-month-user", 30),
    _section("day_user", "sentiment-by-day-user", 1),
])


def _posts_metric(metric: str, period: str | None, by_author: bool) -> str:
    start = f"CAST(date_trunc('{period}', event_time) AS DATE)" if period else "NULL::DATE"
    scope = ["event_time IS NOT NULL"] * bool(period) + ["nick IS NOT NULL"] * by_author
    return (f"SELECT '{metric}' AS metric, {start} AS period_start, {'nick' if by_author else 'NULL::VARCHAR'} AS key, {THREE_COUNTS}, "
            f"NULL::BIGINT AS count FROM posts WHERE {' AND '.join(scope)} GROUP BY ALL")


def _tags_metric(metric: str, period: str) -> str:
    return f"""
SELECT '{metric}' AS metric, period_start, key, NULL::BIGINT AS negative, NULL::BIGINT AS neutral, NULL::BIGINT AS positive, count
FROM (SELECT CAST(date_trunc('{period}', event_time) AS DATE) AS period_start, key, count(*)::BIGINT AS count
      FROM (SELECT event_time, unnest({TAGS}) AS key FROM posts WHERE event_time IS NOT NULL) GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY period_start ORDER BY count DESC, key) <= 10"""


CHAIN_APPS_OVER_TOPICS = f"WITH posts AS ({ANALYSED})\n" + "\nUNION ALL\n".join([
    _posts_metric("user", None, True),
    *[_posts_metric(period, period, False) for period in ("day", "month", "year")],
    *[_posts_metric(f"user_{period}", period, True) for period in ("day", "month", "year")],
    _tags_metric("hashtag_day", "day"), _tags_metric("hashtag_month", "month"),
])
