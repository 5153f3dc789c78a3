"""Reference SQL (DuckDB dialect) for hashtag trends and mood alerts."""

from chirpscope.plans.hashtags_sql import TAGS

_DAY = "epoch_us(record_time) // 86400000000"
_WINDOW = "make_timestamp(day * 86400000000) AS window_start"

TRENDING_HASHTAGS = f"""
WITH used AS (SELECT DISTINCT {_DAY} AS day, nick, unnest({TAGS}) AS hashtag FROM scored_posts WHERE nick IS NOT NULL),
authors AS (SELECT day, hashtag, count(*)::BIGINT AS authors FROM used GROUP BY ALL)
SELECT {_WINDOW}, hashtag, authors,
       (SELECT coalesce(sum(b.authors), 0) FROM authors b WHERE b.hashtag = a.hashtag AND b.day BETWEEN a.day - 7 AND a.day - 1) / 7.0::DOUBLE
         AS usual
FROM authors a WHERE authors > 5 AND authors >= 2 * usual AND day >= (SELECT min({_DAY}) FROM scored_posts) + 7"""

RELATED_HASHTAGS = f"""
WITH posts AS (SELECT row_number() OVER () AS post, {TAGS} AS tags FROM scored_posts),
carried AS (SELECT DISTINCT post, unnest(tags) AS tag FROM posts),
single AS (SELECT tag, count(*) AS n FROM carried GROUP BY tag),
pairs AS (SELECT a.tag AS hashtag, b.tag AS related, count(*)::BIGINT AS together
          FROM carried a JOIN carried b ON a.post = b.post AND a.tag <> b.tag GROUP BY ALL),
scored AS (SELECT pairs.*, together::DOUBLE / (x.n + y.n - together) AS similarity
           FROM pairs JOIN single x ON x.tag = hashtag JOIN single y ON y.tag = related)
SELECT hashtag, row_number() OVER (PARTITION BY hashtag ORDER BY together DESC, similarity DESC, related)::INTEGER AS rank,
       related, together, similarity
FROM scored QUALIFY rank <= 10"""

NEGATIVE_MOOD_ALERTS = f"""
WITH labelled AS (
  SELECT {_DAY} AS day, count(*)::BIGINT AS labelled, count(*) FILTER (WHERE sentiment IN ('NEGATIVE', 'VERY_NEGATIVE')) AS negative
  FROM scored_posts WHERE sentiment IN ('VERY_NEGATIVE', 'NEGATIVE', 'NEUTRAL', 'POSITIVE', 'VERY_POSITIVE') GROUP BY ALL),
shares AS (
  SELECT a.day, a.labelled, a.negative / a.labelled AS negative_share,
         (SELECT sum(b.negative) / sum(b.labelled) FROM labelled b WHERE b.day BETWEEN a.day - 30 AND a.day - 1) AS usual_share
  FROM labelled a),
compared AS (
  SELECT *, CASE WHEN usual_share > 0 AND usual_share < 1
                 THEN (negative_share - usual_share) / sqrt(usual_share * (1 - usual_share) / labelled) END AS deviation
  FROM shares)
SELECT {_WINDOW}, labelled, negative_share, usual_share, deviation, coalesce(deviation > 3, false) AS alert FROM compared"""
