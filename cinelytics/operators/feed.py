"""Nightly files of rating events: what each one changes in the current ratings.

A pair of user and movie follows the greatest of its rows by time, then withdrawals before ratings, then the rating. This
greatest row is a running maximum over the files, so the states after all of them come from one pass over each pair's
events, with no file having to wait for the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.quality import current_ratings

KEYS = ("userId", "movieId")


def rejected_events(feed: DataFrame) -> DataFrame:
    """Rating events and withdrawals of `feed` without a movie or time, and ratings without a number."""
    return feed.where(F.col("action").isin("rate", "withdraw") & ~_is_usable())


def _is_usable() -> F.Column:
    known = F.col("movieId").isNotNull() & F.col("timestamp").isNotNull()
    return known & ((F.col("action") == "withdraw") | (F.col("rating").isNotNull() & ~F.isnan("rating")))


def _events(feed: DataFrame) -> DataFrame:
    """The greatest row of each pair in each file: batch_id, userId, movieId, row."""
    withdrawn = (F.col("action") == "withdraw").cast("int")
    rating = F.when(withdrawn == 0, F.col("rating"))
    row = F.struct("timestamp", withdrawn.alias("withdrawn"), rating.alias("rating"))
    return (feed.where(F.col("action").isin("rate", "withdraw") & _is_usable())
            .groupBy("batch_id", *KEYS).agg(F.max(row).alias("row")))


def _before(ratings: DataFrame) -> DataFrame:
    """The current ratings before the first file, in the form of `_events`."""
    row = F.struct("timestamp", F.lit(0).alias("withdrawn"), "rating")
    return current_ratings(ratings).select(F.lit(None).cast("bigint").alias("batch_id"), *KEYS, row.alias("row"))


def ratings_after_feed(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """The current ratings after all files of `feed`: userId, movieId, rating, timestamp."""
    rows = _before(ratings).unionByName(_events(feed)).groupBy(*KEYS).agg(F.max("row").alias("row"))
    return rows.where("row.withdrawn = 0").select(*KEYS, "row.rating", "row.timestamp")


def feed_changes(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """What each file of `feed` changes in the current ratings: batch_id, added, changed, removed, rejected."""
    events = _events(feed)
    before = _before(ratings).join(events.select(*KEYS).distinct(), list(KEYS), "left_semi")
    files = Window.partitionBy(*KEYS).orderBy("batch_id")  # the rows from before have no file and come first
    states = (before.unionByName(events).withColumn("now", F.max("row").over(files.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("was", F.lag("now").over(files)).where("batch_id IS NOT NULL"))
    there = lambda state: F.coalesce(F.col(f"{state}.withdrawn") == 0, F.lit(False))
    counts = states.groupBy("batch_id").agg(
        F.count_if(there("now") & ~there("was")).alias("added"),
        F.count_if(there("now") & there("was") & (F.col("now") != F.col("was"))).alias("changed"),
        F.count_if(~there("now") & there("was")).alias("removed"))
    rejected = F.count_if(F.col("action").isin("rate", "withdraw") & ~F.coalesce(_is_usable(), F.lit(False)))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (feed.groupBy("batch_id").agg(rejected.alias("rejected")).join(counts, "batch_id", "left")
            .select("batch_id", zero("added"), zero("changed"), zero("removed"), "rejected"))
