"""What stands out in the stream of posts: rising hashtags, related hashtags and bad days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpscope.functions.distribution import five_class_counts
from chirpscope.functions.text import hashtags
from chirpscope.operators.distributions import with_window
from chirpscope.operators.ranking import top_k_per_group
from chirpscope.schemas import CLASS_COLUMNS

_MICROS_PER_DAY = 86_400_000_000


def _day(column: str = "window_start") -> F.Column:
    """The number of a day's window since 1970."""
    return F.floor(F.unix_micros(column) / _MICROS_PER_DAY)


def trending_hashtags(posts: DataFrame, more_than: int = 5, factor: float = 2.0, before: int = 7) -> DataFrame:
    """Hashtags that many more authors use on a day than is usual for them.

    ``authors`` counts the different authors of a tag in a 1-day window, so busy authors and
    repeated posts add nothing. ``usual`` is their mean over the ``before`` windows before, where
    days without the tag count 0. Returned are tags with ``more_than`` authors at least and
    ``factor`` times the usual number, from the day on that has a full range of days before it.
    """
    users = posts.where(F.col("nick").isNotNull()).select("nick", "record_time", F.explode(F.array_distinct(hashtags("body"))).alias("hashtag"))
    authors = (with_window(users, 1).select("window_start", "hashtag", "nick").distinct()
               .groupBy("window_start", "hashtag").agg(F.count(F.lit(1)).alias("authors")))
    earlier = Window.partitionBy("hashtag").orderBy(_day()).rangeBetween(-before, -1)
    usual = F.coalesce(F.sum("authors").over(earlier), F.lit(0)) / F.lit(float(before))
    first_day = posts.select(F.floor(F.unix_micros(F.min("record_time")) / _MICROS_PER_DAY)).scalar()
    return (authors.withColumn("usual", usual)
            .where((F.col("authors") > more_than) & (F.col("authors") >= factor * F.col("usual")) & (_day() >= first_day + before))
            .select("window_start", "hashtag", "authors", "usual"))


def related_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """For each hashtag the ``k`` tags that most posts carry together with it.

    ``similarity`` is the share of posts with both tags among those with either. Pairs are
    counted once per post and in one direction; only the counts are turned round.
    """
    tags = posts.select(F.array_sort(F.array_distinct(hashtags("body"))).alias("tags"))
    carried = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("carried"))
    pairs = (tags.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("at", "a"))
             .select("a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
    for side in ("a", "b"):
        pairs = pairs.join(carried.withColumnsRenamed({"tag": side, "carried": f"with_{side}"}), side)
    similarity = F.col("together") / (F.col("with_a") + F.col("with_b") - F.col("together"))
    both = pairs.select("together", similarity.alias("similarity"), F.inline(F.array(
        F.struct(F.col("a").alias("hashtag"), F.col("b").alias("related")),
        F.struct(F.col("b").alias("hashtag"), F.col("a").alias("related")))))
    ranked = top_k_per_group(both, ["hashtag"], [F.desc("together"), F.desc("similarity"), F.asc("related")], k)
    return ranked.select("hashtag", "rank", "related", "together", "similarity")


def negative_mood_alerts(posts: DataFrame, before: int = 30, deviations: float = 3.0) -> DataFrame:
    """The share of negative posts per day, and days on which it is far above that of the days before.

    ``deviation`` says how many standard errors the day's share lies above the share of the
    ``before`` windows before, all their labelled posts taken together. Only one row per day is
    sorted in a single task.
    """
    daily = (with_window(posts.select("record_time", "sentiment"), 1).groupBy("window_start").agg(*five_class_counts())
             .select("window_start", sum((F.col(c) for c in CLASS_COLUMNS), F.lit(0)).cast("long").alias("labelled"),
                     (F.col("very_negative") + F.col("negative")).alias("negative")).where("labelled > 0"))
    earlier = Window.orderBy(_day()).rangeBetween(-before, -1)
    usual = F.sum("negative").over(earlier) / F.sum("labelled").over(earlier)
    shares = daily.select("window_start", "labelled", (F.col("negative") / F.col("labelled")).alias("negative_share"), usual.alias("usual_share"))
    spread = F.sqrt(F.col("usual_share") * (1 - F.col("usual_share")) / F.col("labelled"))
    deviation = F.when(F.col("usual_share").between(0, 1) & ~F.col("usual_share").isin(0.0, 1.0),
                       F.try_divide(F.col("negative_share") - F.col("usual_share"), spread))
    return (shares.withColumn("deviation", deviation)
            .withColumn("alert", F.coalesce(F.col("deviation") > deviations, F.lit(False))))
