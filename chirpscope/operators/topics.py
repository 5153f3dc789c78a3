"""Topics of posts, found without labels and named by the words that are typical for them.

Words that carry no subject are left out: common English filler words, web addresses, mentions
and hashtags. A topic model over the remaining words gives each post the topic it fits best.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpscope.functions.distribution import five_class_counts
from chirpscope.operators.ranking import top_k_per_group
from chirpscope.session import checkpoint_root

# Words of posts that name no subject and are missing in Spark's English list.
FILLER_WORDS = ("again", "almost", "already", "also", "finally", "just", "like", "maybe", "new", "old", "really", "still", "today",
                "tonight", "very", "yes")
VOCABULARY = 5_000


def subject_words(body: str = "body") -> Column:
    """The words of a post in lower case, without addresses, mentions and hashtags."""
    plain = F.regexp_replace(F.coalesce(F.col(body), F.lit("")), r"(?:https?://|[@#])\S*", " ")
    return F.regexp_extract_all(F.lower(plain), F.lit(r"\p{L}[\p{L}']{2,}"), F.lit(0))


def post_topics(posts: DataFrame, topics: int = 8, training_posts: int = 200_000, words: int = 5, rounds: int = 15) -> DataFrame:
    """Group all posts into at most ``topics`` topics and show how people feel about each.

    The model is fitted on about ``training_posts`` posts, chosen by the hash of their text, and
    applied to all. Typical words are those whose share in the topic exceeds their share in all
    posts the most. Posts without a subject word, null and empty ones included, form the last
    topic, which has no name.

    Returns ``topic`` (from 1, by falling number of posts), ``name``, ``posts`` and the five
    sentiment counts.
    """
    remover = StopWordsRemover(inputCol="_all", outputCol="_words", stopWords=[*StopWordsRemover.loadDefaultStopWords("english"), *FILLER_WORDS])
    rows = remover.transform(posts.select("sentiment", subject_words().alias("_all"))).drop("_all")
    known = rows.where(F.size("_words") > 0)
    total = known.count()
    if total:
        spot = F.pmod(F.xxhash64("_words"), F.lit(1 << 30)) / float(1 << 30)
        sample = known.where(spot < training_posts / total).select("_words").persist()
        # Equally frequent words are put in order, so that the model starts the same each time.
        frequent = (sample.select(F.explode("_words").alias("word")).groupBy("word").count()
                    .orderBy(F.desc("count"), "word").limit(VOCABULARY).collect())
        counts = CountVectorizerModel.from_vocabulary([row["word"] for row in frequent], inputCol="_words", outputCol="_counts")
        rate = min(1.0, max(0.2, 10_000 / total))  # few posts are all read in each round
        model = LDA(k=topics, maxIter=rounds, seed=7, featuresCol="_counts", subsamplingRate=rate).fit(counts.transform(sample))
        sample.unpersist()
        shares = vector_to_array("topicDistribution")
        rows = model.transform(counts.transform(rows)).withColumn(
            "topic", F.when(F.size("_words") > 0, F.array_position(shares, F.array_max(shares)).cast("int")))
    else:
        rows = rows.withColumn("topic", F.lit(None).cast("int"))
    # One more row per post, without a word, counts the posts; so each post is given its topic only once.
    marked = rows.select("topic", "sentiment", F.explode(F.concat("_words", F.array(F.lit(None).cast("string")))).alias("word"))
    checkpoint_root(posts.sparkSession)
    counted = marked.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("uses"), *five_class_counts()).checkpoint()
    found = counted.where("word is null").withColumnRenamed("uses", "posts").drop("word")
    uses = counted.where("word is not null").select("topic", "word", "uses")
    everywhere = uses.groupBy("word").agg(F.sum("uses").alias("everywhere"))
    sizes = uses.groupBy("topic").agg(F.sum("uses").alias("size"))
    whole = uses.select(F.sum("uses")).scalar()
    typical = (uses.join(everywhere, "word").join(sizes, "topic")
               .withColumn("excess", F.col("uses") / F.col("size") - F.col("everywhere") / whole))
    names = (top_k_per_group(typical, ["topic"], [F.desc("excess"), F.asc("word")], words)
             .groupBy("topic").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda w: w["word"]), ", ").alias("name")))
    ranked = top_k_per_group(found.join(names, "topic", "left"), [], [F.asc(F.col("topic").isNull()), F.desc("posts"), F.asc("topic")], topics + 1)
    return ranked.select(F.col("rank").alias("topic"), "name", "posts", *[c for c in found.columns if c not in ("topic", "posts")])
