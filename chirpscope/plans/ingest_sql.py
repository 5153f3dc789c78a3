"""Reference SQL (DuckDB dialect) for the envelope and scoring jobs of :mod:`chirpscope.plans.ingest`."""

from chirpscope.plans.sentiment_sql import EVENT_TIME

RECORDS = "SELECT DISTINCT kafka_partition, kafka_offset, key, value, record_time FROM post_stream"

_KEYS = "('id', 'timestamp', 'nick', 'body')"
_CONTAINER = " OR ".join(f"coalesce(json_type(value, '$.{k}') IN ('OBJECT', 'ARRAY'), false)"
                         for k in ("id", "timestamp", "nick", "body"))

CLASSIFIED = f"""
SELECT *,
  CASE WHEN value IS NULL OR value = 'null' THEN NULL
       WHEN NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT' THEN 'malformed'
       WHEN len(list_filter(json_keys(value), lambda k: k NOT IN {_KEYS})) > 0 THEN 'unknown_field'
       WHEN {_CONTAINER} THEN 'bad_type' END AS reason,
  CASE WHEN value IS NULL OR value = 'null' THEN 'skipped' END AS skip
FROM ({RECORDS})"""

STATUSED = f"""
SELECT *, CASE WHEN skip IS NOT NULL THEN 'skipped' WHEN reason IS NOT NULL THEN 'rejected' ELSE 'accepted' END AS status
FROM ({CLASSIFIED})"""

VALIDATE_POST_PAYLOADS = f"SELECT kafka_partition, kafka_offset, status, reason FROM ({STATUSED})"

QUARANTINE_REJECTED_POSTS = f"SELECT kafka_partition, kafka_offset, value, reason FROM ({STATUSED}) WHERE status = 'rejected'"

DECODED = f"""
SELECT kafka_partition, kafka_offset, key, record_time,
       json_extract_string(value, '$.id') AS id, json_extract_string(value, '$.nick') AS nick,
       json_extract_string(value, '$.body') AS body, json_extract_string(value, '$.timestamp') AS timestamp
FROM ({STATUSED}) WHERE status = 'accepted'"""

DECODE_POST_JSON = f"SELECT kafka_partition, kafka_offset, key, id, nick, body, timestamp FROM ({DECODED})"

CLEAN = "regexp_replace(body, '[^\\x00-\\x7F]', '', 'g')"

STRIP_NON_ASCII_BODY = f"SELECT id, body, {CLEAN} AS clean_body FROM scored_posts"

LABEL = """CASE WHEN score IS NULL THEN NULL WHEN score <= -2 THEN 'VERY_NEGATIVE' WHEN score = -1 THEN 'NEGATIVE'
            WHEN score = 0 THEN 'NEUTRAL' WHEN score = 1 THEN 'POSITIVE' ELSE 'VERY_POSITIVE' END"""


def scored(source: str) -> str:
    """``source`` (a subquery with a ``body`` column) plus ``score`` and ``label`` by the lexicon rule."""
    return f"""
WITH src AS (SELECT row_number() OVER () AS rid, * FROM ({source})),
toks AS (
  SELECT rid, unnest(t) AS tok, generate_subscripts(t, 1) AS pos FROM (
    SELECT rid, regexp_extract_all(lower({CLEAN}), '[a-z'']+') AS t FROM src WHERE body IS NOT NULL)),
seq AS (SELECT rid, tok, lag(tok) OVER (PARTITION BY rid ORDER BY pos) AS prev FROM toks),
sums AS (
  SELECT rid, sum(CASE WHEN coalesce(p.is_negator, false) THEN -coalesce(l.weight, 0)
                       ELSE coalesce(l.weight, 0) END)::INTEGER AS score
  FROM seq LEFT JOIN sentiment_lexicon l ON l.term = seq.tok LEFT JOIN sentiment_lexicon p ON p.term = seq.prev
  GROUP BY rid),
with_score AS (
  SELECT src.*, CASE WHEN body IS NULL THEN NULL ELSE coalesce(sums.score, 0) END AS score
  FROM src LEFT JOIN sums USING (rid))
SELECT *, {LABEL} AS label FROM with_score"""


SCORE_POST_SENTIMENT = f"SELECT id, body, score, label AS sentiment FROM ({scored('SELECT id, body FROM scored_posts')})"

COMPARE_SCORER_WITH_UPSTREAM_LABELS = f"""
SELECT sentiment AS upstream, label AS predicted, count(*)::BIGINT AS posts
FROM ({scored('SELECT body, sentiment FROM scored_posts WHERE body IS NOT NULL')}) GROUP BY ALL"""

LEXICON_CONFUSION_MATRIX = f"""
SELECT rater_label, label AS predicted, count(*)::BIGINT AS ratings
FROM ({scored('SELECT body, label AS rater_label FROM rated_posts WHERE label IS NOT NULL')}) GROUP BY ALL"""

PARSE_POST_TIMESTAMPS = f"""
SELECT id, timestamp, make_timestamp(epoch_us(event_time)) AS event_time,
       CASE WHEN event_time IS NOT NULL THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(timestamp,
            '^(\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}})(Z|[+-]\\d{{2}}:\\d{{2}})$', '\\1:00\\2'),
            '(\\.\\d{{6}})\\d+', '\\1'), '(Z|[+-]\\d{{2}}:\\d{{2}})$', '') AS TIMESTAMP) END AS wall_time
FROM (SELECT id, timestamp, {EVENT_TIME} AS event_time FROM scored_posts)"""

LATE_POSTS_ZERO_GRACE = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, record_time FROM post_stream),
p AS (SELECT *, max(record_time) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r),
per_size AS (SELECT p.*, unnest([1, 30, 365]) AS d FROM p),
s AS (SELECT *, d AS window_days, d * 86400000000 AS size,
             (epoch_us(record_time) // (d * 86400000000)) * (d * 86400000000) AS ws
      FROM per_size)
SELECT kafka_partition, kafka_offset, window_days::INTEGER AS window_days, make_timestamp(ws) AS window_start,
       make_timestamp(ws + size) AS window_end, make_timestamp(epoch_us(record_time)) AS record_time
FROM s WHERE epoch_us(prior) >= ws + size"""


CHOOSE_GRACE_PERIOD = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, record_time FROM post_stream),
p AS (SELECT *, max(record_time) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r),
late AS (SELECT d::INTEGER AS window_days,
                epoch_us(prior) - (epoch_us(record_time) // (d * 86400000000) + 1) * d * 86400000000 AS behind
         FROM (SELECT p.*, unnest([1, 30, 365]) AS d FROM p)),
needed AS (SELECT DISTINCT window_days, behind // 3600000000 + 1 AS g FROM late WHERE behind >= 0
           UNION SELECT unnest([1, 30, 365]), 0 FROM r),
lost AS (SELECT n.window_days, g, (SELECT count(*) FROM late WHERE late.window_days = n.window_days AND behind >= g * 3600000000) AS lost
         FROM needed n),
fits AS (SELECT *, unnest([0, 1, 10]) AS allowed, (SELECT count(*) FROM r) AS records FROM lost)
SELECT window_days, allowed::INTEGER AS allowed, records::BIGINT AS records, g::BIGINT AS grace_hours, lost::BIGINT AS lost
FROM fits WHERE lost * 1000 <= allowed * records QUALIFY row_number() OVER (PARTITION BY window_days, allowed ORDER BY g) = 1"""
