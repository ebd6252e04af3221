"""Structured Streaming jobs over the rating and tag event streams.

Sources are a table's Parquet files read as a file stream (new files are new
events; `table_stream_path` names one table of a data folder). All jobs count late rows: no
watermark drops anything, so the state of exact distinct counts holds every
distinct (user, movie) pair, as an exact answer requires; it is kept on disk by
RocksDB. Every query has its own checkpoint folder, which records
source offsets, committed batches and operator state, so a stopped job resumes
where it stopped.

Outputs are exactly-once:

* stateful aggregates run in update mode and append each micro-batch's changed
  rows, tagged with the batch id, to a change table; the current value of a key
  is its row from the highest batch id. A replayed batch writes identical rows
  under the same id, so a restart neither loses nor double counts;
* routed rows (cleaned / quarantine) go to one file sink partitioned by
  outcome, whose own commit log makes each batch's files visible exactly once;
* rating upserts merge each micro-batch into the current-ratings log, whose
  max-based reduction ignores replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators.catalog import movie_genres
from cinelytics.operators.cleaning import clean_ratings, clean_tags
from cinelytics.operators.quality import RATING_COLUMNS, rejection_reason
from cinelytics.sources.rating_log import CurrentRatingsLog
from cinelytics.sources.tables import ddl, typed


def table_stream_path(data_dir: str, table: str) -> str:
    """Stream path of `<data_dir>/<table>.parquet`, whether a file or a folder of parts.

    A file stream needs a folder or a glob; a glob matching exactly the table's
    name (the last letter as a one-character class) covers both layouts and
    nothing else.
    """
    name = f"{table}.parquet"
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}]"


def event_stream(spark: SparkSession, path: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table's Parquet files, with the table's fixed schema."""
    reader = spark.readStream.schema(ddl(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return typed(reader.parquet(path), table)


# Exact counts keep every pair in the state, more than executors' heaps hold.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(spark: SparkSession, writer, available_now: bool):
    """Start a stream; with `available_now`, wait until it has read what is there.

    Its state is kept on disk, unless the session or the stream's checkpoint names another state store.
    """
    unset = {k: v for k, v in STATE_ON_DISK.items() if spark.conf.get(k, None) is None}
    for key, value in unset.items():
        spark.conf.set(key, value)
    try:
        q = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for key in unset:
            spark.conf.unset(key)
    if available_now:
        q.awaitTermination()
    return q


def append_changes(path: str):
    """Append each micro-batch with its id to the change table at `path`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)))
         .write.mode("append").parquet(path))
    return write


def latest_values(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value per key of a change table written by these jobs."""
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    last = F.max(F.struct("batch_id", *values)).alias("last")
    return changes.groupBy(*keys).agg(last).select(*keys, *[f"last.{c}" for c in values])


def movie_rating_stats_stream(ratings: DataFrame, out_path: str, checkpoint: str,
                              available_now: bool = True):
    """Maintain movieId -> n_ratings, rating sum from a rating stream."""
    stats = (clean_ratings(ratings).groupBy("movieId")
             .agg(F.count(F.lit(1)).alias("n_ratings"),
                  F.sum(F.col("rating").cast("double")).alias("rating_sum")))
    writer = (stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(append_changes(out_path)))
    return run_stream(ratings.sparkSession, writer, available_now)


def read_movie_rating_stats(spark: SparkSession, out_path: str) -> DataFrame:
    """movieId, n_ratings, avg_rating from the change table."""
    cur = latest_values(spark, out_path, ["movieId"])
    return cur.select("movieId", "n_ratings", F.try_divide("rating_sum", "n_ratings").alias("avg_rating"))


def _watched_stream(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    rated = clean_ratings(ratings).select("userId", "movieId")
    tagged = clean_tags(tags).select("userId", "movieId")
    return rated.unionByName(tagged).dropDuplicates(["userId", "movieId"])


def watchers_per_movie_stream(ratings: DataFrame, tags: DataFrame, out_path: str, checkpoint: str,
                              available_now: bool = True):
    """Maintain movieId -> nb_users (distinct raters or taggers) from two streams."""
    counts = _watched_stream(ratings, tags).groupBy("movieId").agg(F.count(F.lit(1)).alias("nb_users"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(append_changes(out_path)))
    return run_stream(ratings.sparkSession, writer, available_now)


def read_watchers_per_movie(spark: SparkSession, out_path: str) -> DataFrame:
    """movieId, nb_users from the change table."""
    return latest_values(spark, out_path, ["movieId"]).select("movieId", "nb_users")


MOVIE_SALTS = 16


def _with_genres(watched: DataFrame, movies: DataFrame) -> DataFrame:
    """A stream of watched movies, one row per genre label. The most watched movie has a tenth of all events:
    its genres are repeated, and its events spread over them. The catalogue is shuffled, as the driver could not hold it."""
    genres = (movie_genres(movies).groupBy("movieId").agg(F.collect_list("genre").alias("genres"))
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(MOVIE_SALTS - 1)))))
    return (watched.withColumn("salt", F.pmod(F.xxhash64("userId"), F.lit(MOVIE_SALTS)).cast("int"))
            .join(genres.hint("merge"), ["movieId", "salt"]).withColumn("genre", F.explode("genres")).drop("genres"))


def user_genre_counts_stream(ratings: DataFrame, tags: DataFrame, movies: DataFrame, out_path: str,
                             checkpoint: str, available_now: bool = True):
    """Maintain (userId, genre) -> watched movie count against the static catalogue."""
    counts = (_with_genres(_watched_stream(ratings, tags), movies)
              .groupBy("userId", "genre").agg(F.count(F.lit(1)).alias("count")))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(append_changes(out_path)))
    return run_stream(ratings.sparkSession, writer, available_now)


def read_user_genre_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """userId, genre, count from the change table."""
    return latest_values(spark, out_path, ["userId", "genre"]).select("userId", "genre", "count")


def genre_count_deltas_stream(ratings: DataFrame, movies: DataFrame, before: tuple[int, int], after: tuple[int, int],
                              out_path: str, checkpoint: str, available_now: bool = True):
    """Maintain (userId, genre) -> movies rated in each of two windows of rating time.

    A window is (first second, first second after it); windows may overlap. A movie counts once per user and window.
    """
    within = lambda window: (F.col("timestamp") >= int(window[0])) & (F.col("timestamp") < int(window[1]))
    spans = F.array_compact(F.array(F.when(within(before), F.lit("before")), F.when(within(after), F.lit("after"))))
    watched = (clean_ratings(ratings).select("userId", "movieId", F.explode(spans).alias("span"))
               .dropDuplicates(["userId", "movieId", "span"]))
    counts = (_with_genres(watched, movies).groupBy("userId", "genre")
              .agg(F.count_if(F.col("span") == "before").alias("count_before"),
                   F.count_if(F.col("span") == "after").alias("count_after")))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(append_changes(out_path)))
    return run_stream(ratings.sparkSession, writer, available_now)


def read_genre_count_deltas(spark: SparkSession, out_path: str) -> DataFrame:
    """userId, genre, count_before, count_after, delta (after less before) from the change table."""
    return (latest_values(spark, out_path, ["userId", "genre"])
            .select("userId", "genre", "count_before", "count_after", (F.col("count_after") - F.col("count_before")).alias("delta")))


VALID_OUTCOME = "valid"
ROUTED = f"{ddl('ratings')}, outcome string"


def quarantine_stream(ratings: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Route each streaming rating row to the cleaned table or to quarantine with a reason.

    One file-sink query writes every row once, partitioned by `outcome`
    (`valid` or the reason); the sink's commit log makes each micro-batch's
    files visible exactly once. Read the two tables with
    `read_stream_cleaned` and `read_stream_quarantine`, which go through that
    log.
    """
    checked = ratings.select(*RATING_COLUMNS,
                             F.coalesce(rejection_reason(), F.lit(VALID_OUTCOME)).alias("outcome"))
    writer = (checked.writeStream.format("parquet").outputMode("append").partitionBy("outcome")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return run_stream(ratings.sparkSession, writer, available_now)


def read_stream_cleaned(spark: SparkSession, out_path: str) -> DataFrame:
    """Valid rows routed by `quarantine_stream`, unchanged."""
    return spark.read.schema(ROUTED).parquet(out_path).where(F.col("outcome") == VALID_OUTCOME).select(*RATING_COLUMNS)


def read_stream_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    """Rejected rows routed by `quarantine_stream`, with their reason."""
    return (spark.read.schema(ROUTED).parquet(out_path).where(F.col("outcome") != VALID_OUTCOME)
            .select(*RATING_COLUMNS, F.col("outcome").cast("string").alias("reason")))


def rating_upserts_stream(ratings: DataFrame, log_path: str, checkpoint: str, available_now: bool = True):
    """Upsert each micro-batch of ratings into the current-ratings log."""
    spark = ratings.sparkSession
    log = CurrentRatingsLog(spark, log_path)
    writer = (ratings.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: log.merge(batch, batch_id)))
    return run_stream(ratings.sparkSession, writer, available_now)
