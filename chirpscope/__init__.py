"""chirpscope: sentiment and hashtag analytics for streams of short social posts, on Spark.

The package decodes and validates JSON post envelopes, labels each post with one of five
sentiment classes, extracts hashtags, and maintains sentiment distributions by author and
period plus hashtag popularity, both as batch jobs over stored tables and as Structured
Streaming jobs that keep queryable stored views current.

Layout:

* ``functions``  column expressions (text cleaning, hashtags, timestamps, labels, JSON checks)
* ``operators``  DataFrame -> DataFrame building blocks (scoring, distributions, hashtags,
  change-log state, ranking, lateness, classifiers)
* ``sources``    readers for stored tables and post envelopes (files or Kafka)
* ``streaming``  long-running jobs and the batch-versioned stored-view layout
* ``plans``      named jobs of the form ``job(spark, data_dir) -> DataFrame``
"""

__version__ = "0.1.0"
