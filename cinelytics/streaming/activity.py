"""Streams of user activity: spells of rating, and tags that follow a rating.

Both read a table's files as they arrive and keep their state in the checkpoint folder, so a stopped job goes on where it
stopped. `cinelytics.streaming.ratings` has the helpers and says how results are read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators.cleaning import clean_ratings
from cinelytics.streaming.ratings import run_stream

SESSION_GAP_SECONDS = 7 * 86_400
# Users share so many state entries, as one entry for each would cost more than its few ratings. Streams that have begun rely on it.
STATE_ENTRIES = 1 << 18
# Events that arrive later than this after they happened are not matched, so the state need not hold older ones.
MOST_LATE_SECONDS = 30 * 86_400
FOLLOWS_WITHIN_SECONDS = 86_400

TAGS_AFTER_RATING = "tag_event bigint, rating_event bigint, userId bigint, movieId bigint, tag string, rating float, delay bigint"


def _sessions(histories: DataFrame) -> DataFrame:
    """Sessions of the users in each row's `events` (userId, timestamp, movieId): userId, started_at, ended_at, n_ratings, n_movies."""
    event = lambda i: F.get("events", i)
    begins = lambda i: ((i == 0) | (event(i)["userId"] != event(i - 1)["userId"])
                        | (event(i)["timestamp"] - event(i - 1)["timestamp"] >= SESSION_GAP_SECONDS))
    ordered = histories.select(F.sort_array("events").alias("events"))
    cut = ordered.select("events", F.filter(F.sequence(F.lit(0), F.size("events") - 1), begins).alias("starts"))
    spells = F.transform("starts", lambda start, k: F.slice("events", start + 1, F.coalesce(F.get("starts", k + 1), F.size("events")) - start))
    first, last = F.get("spell", F.lit(0)), F.element_at("spell", -1)
    return cut.select(F.explode(spells).alias("spell")).select(
        first["userId"].alias("userId"), first["timestamp"].alias("started_at"), last["timestamp"].alias("ended_at"),
        F.size("spell").cast("bigint").alias("n_ratings"), F.size(F.array_distinct("spell.movieId")).cast("bigint").alias("n_movies"))


def rating_sessions_stream(ratings: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Maintain each user's spells of ratings less than seven days apart, from a rating stream.

    However late a row comes, it lengthens its session or joins two, so the state holds all ratings. Each
    micro-batch stores all sessions under its id: run it with few large batches, such as one a night.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (_sessions(batch).withColumns({"batch_id": F.lit(int(batch_id)), "attempt": F.lit(uuid.uuid4().hex)})
         .write.mode("append").parquet(out_path))

    histories = (clean_ratings(ratings).groupBy(F.pmod(F.xxhash64("userId"), F.lit(STATE_ENTRIES)).alias("entry"))
                 .agg(F.collect_list(F.struct("userId", "timestamp", "movieId")).alias("events")))
    writer = histories.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_stream(ratings.sparkSession, writer, available_now)


def read_rating_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    """The sessions after the last micro-batch: userId, started_at, ended_at, n_ratings, n_movies."""
    stored = spark.read.parquet(out_path)
    # A batch that was stored again after a failure is there twice, and the first time perhaps in part.
    last = stored.groupBy("batch_id", "attempt").count().orderBy(F.desc("batch_id"), F.desc("count")).first()
    if last is None:
        return stored.drop("batch_id", "attempt")
    return stored.where((F.col("batch_id") == last.batch_id) & (F.col("attempt") == last.attempt)).drop("batch_id", "attempt")


def tags_after_rating_stream(feed: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Match each tag event of an activity stream to the same user's ratings of that movie within the day before it.

    Either may arrive first. The watermarks let the state forget events once no partner can come that is not too late.
    """
    at = F.timestamp_seconds("timestamp")
    timely = feed.where("movieId IS NOT NULL AND timestamp IS NOT NULL").where(F.col("delivered_at") - F.col("timestamp") <= MOST_LATE_SECONDS)
    # An event may be exactly as late as allowed; the watermark drops those at its own time.
    delay = f"{MOST_LATE_SECONDS + 60} seconds"
    tagged = timely.where("action = 'tag' AND tag IS NOT NULL").select(
        F.col("event_id").alias("tag_event"), "userId", "movieId", "tag", at.alias("tagged_at")).withWatermark("tagged_at", delay)
    rated = timely.where("action = 'rate' AND rating IS NOT NULL AND NOT isnan(rating)").select(
        F.col("event_id").alias("rating_event"), F.col("userId").alias("rater"), F.col("movieId").alias("rated"), "rating", at.alias("rated_at")
    ).withWatermark("rated_at", delay)
    follows = F.expr(f"userId = rater AND movieId = rated AND tagged_at BETWEEN rated_at AND rated_at + INTERVAL {FOLLOWS_WITHIN_SECONDS} SECONDS")
    matches = tagged.join(rated, follows).select("tag_event", "rating_event", "userId", "movieId", "tag", "rating",
                                                 (F.unix_seconds("tagged_at") - F.unix_seconds("rated_at")).alias("delay"))
    writer = matches.writeStream.format("parquet").outputMode("append").option("path", out_path).option("checkpointLocation", checkpoint)
    return run_stream(feed.sparkSession, writer, available_now)


def read_tags_after_rating(spark: SparkSession, out_path: str) -> DataFrame:
    """All matches so far: tag_event, rating_event, userId, movieId, tag, rating, delay (seconds)."""
    return spark.read.schema(TAGS_AFTER_RATING).parquet(out_path)
