"""Whole jobs that store their results as tables.

Each job takes its output folder as an argument, writes there, and returns the
stored table read back, so the returned DataFrame's lineage starts at the
written files (a failed executor re-reads files instead of recomputing the
job).
"""

from __future__ import annotations

import calendar
import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.operators import activity, feed, quality, rankings, recommend, search, taste, timeline
from cinelytics.operators.clustering import DEFAULT_K, DEFAULT_SEED, assign_clusters, fit_kmeans
from cinelytics.operators.features import for_each_rating, indexed_points
from cinelytics.operators.films import ratings_by_film, resolve_duplicate_movies
from cinelytics.functions.text import title_matches
from cinelytics.session import stage_table
from cinelytics.sources.files import write_json_lines
from cinelytics.sources.rating_log import CurrentRatingsLog
from cinelytics.sources.tables import Tables, ddl


def cluster_rating_behaviour(ratings: DataFrame, movies: DataFrame, out_path: str,
                             k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Features, scaling, indexing, k-means; stores userId, movieId, rating, prediction.

    All but the last step work on the distinct movies and ratings, which are stored as `indexed_points`.
    """
    spark, out = ratings.sparkSession, out_path.rstrip("/")
    indexed_points(ratings, movies).write.mode("errorifexists").parquet(f"{out}/indexed_points")
    points = spark.read.parquet(f"{out}/indexed_points")
    labels = assign_clusters(fit_kmeans(points, k=k, seed=seed), points)
    for_each_rating(labels, ratings).write.mode("errorifexists").parquet(f"{out}/assignments")
    return spark.read.parquet(f"{out}/assignments")


def store_recommendations(assignments: DataFrame, ratings: DataFrame, movies: DataFrame,
                          out_path: str, n: int = recommend.DEFAULT_N) -> DataFrame:
    """Both recommendation lists for every clustered user, stored as one table."""
    recs = recommend.recommend_for_all_users(assignments, ratings, movies, n)
    recs.write.mode("errorifexists").parquet(out_path)
    return ratings.sparkSession.read.parquet(out_path)


def recommend_from_fitted_clusters(ratings: DataFrame, movies: DataFrame, out_path: str, k: int = DEFAULT_K,
                                   seed: int = DEFAULT_SEED, n: int = recommend.DEFAULT_N) -> DataFrame:
    """Cluster all rating rows, store their clusters, and store both recommendation lists of every user:
    userId, cluster, list, rank, movieId, score."""
    out = out_path.rstrip("/")
    assignments = cluster_rating_behaviour(ratings, movies, f"{out}/clusters", k, seed)
    clusters = recommend.user_cluster(assignments).withColumnRenamed("prediction", "cluster")
    (recommend.recommend_for_all_users(assignments, ratings, movies, n).join(clusters, "userId")
     .select("userId", "cluster", "list", "rank", "movieId", "score")
     .write.mode("errorifexists").parquet(f"{out}/recommendations"))
    return ratings.sparkSession.read.parquet(f"{out}/recommendations")


def merge_duplicate_movies(movies: DataFrame, links: DataFrame, ratings: DataFrame, out_path: str) -> DataFrame:
    """Store the film of every movies row, and all ratings under film ids; return the films (movieId, filmId, entries)."""
    out = out_path.rstrip("/")
    resolve_duplicate_movies(movies, links).write.mode("errorifexists").parquet(f"{out}/films")
    found = movies.sparkSession.read.parquet(f"{out}/films")
    ratings_by_film(ratings, found).write.mode("errorifexists").parquet(f"{out}/ratings")
    return found


def store_taste_report(pairs: DataFrame, ratings: DataFrame, movies: DataFrame, out_path: str) -> DataFrame:
    """pair_id, user1, user2, common, score for every requested pair, stored."""
    taste.taste_report(pairs, ratings, movies).write.mode("errorifexists").parquet(out_path)
    return ratings.sparkSession.read.parquet(out_path)


VALID_OUTCOME = "valid"


def split_quarantine(ratings: DataFrame, out_path: str) -> DataFrame:
    """Check every rating row once and store the outcome; return the quarantine.

    One pass writes one dataset partitioned by `outcome`: the folder
    `outcome=valid` is the cleaned ratings table (the four rating columns,
    rows unchanged) and the other folders, one per reason, form the quarantine.
    Read them with `cleaned_ratings_table` and `quarantine_table`.
    """
    checked = quality.classify_ratings(ratings).select(
        *quality.RATING_COLUMNS, F.coalesce("reason", F.lit(VALID_OUTCOME)).alias("outcome"))
    checked.write.mode("errorifexists").partitionBy("outcome").parquet(out_path)
    return quarantine_table(ratings.sparkSession, out_path)


def cleaned_ratings_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The valid rating rows stored by `split_quarantine`."""
    return spark.read.parquet(f"{out_path.rstrip('/')}/outcome={VALID_OUTCOME}")


def quarantine_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The rejected rows stored by `split_quarantine`, with their reason."""
    stored = spark.read.schema(f"{ddl('ratings')}, outcome string").parquet(out_path)
    return (stored.where(F.col("outcome") != VALID_OUTCOME)
            .select(*quality.RATING_COLUMNS, F.col("outcome").cast("string").alias("reason")))


def merge_rating_batches(spark: SparkSession, batches: list[DataFrame], log_path: str) -> DataFrame:
    """Upsert each batch of rating rows, in the given order, into the
    current-ratings table at `log_path`; return it as stored."""
    log = CurrentRatingsLog(spark, log_path)
    for batch_id, batch in enumerate(batches):
        log.merge(batch, batch_id)
    return log.fold()


def apply_activity_feed(ratings: DataFrame, events: DataFrame, out_path: str) -> DataFrame:
    """Bring the current ratings up to date from nightly files; return what each file changed.

    Stores the ratings after the last file under `ratings`, and the events that could not be used under `quarantine`.
    """
    out = out_path.rstrip("/")
    feed.ratings_after_feed(ratings, events).write.mode("errorifexists").parquet(f"{out}/ratings")
    feed.rejected_events(events).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return feed.feed_changes(ratings, events)


def rating_quantiles_per_year(ratings: DataFrame, out_path: str) -> DataFrame:
    """Store a summary of each movie's ratings per year; return the quantiles of each, and of all years from the stored ones."""
    timeline.yearly_summaries(ratings).write.mode("errorifexists").parquet(out_path)
    years = ratings.sparkSession.read.parquet(out_path)
    return timeline.quantiles(years.unionByName(timeline.combined_years(years)))


def decade_of_rating(first: int = 1980, last: int = 2030) -> F.Column:
    """Batch id of a rating: its decade of rating time (UTC), times before
    `first` in batch 0 and from `last` on in the last batch."""
    cuts = [calendar.timegm((y, 1, 1, 0, 0, 0)) for y in range(first, last + 1, 10)]
    ts = F.col("timestamp")
    batch = F.lit(len(cuts))
    for i, cut in reversed(list(enumerate(cuts))):
        batch = F.when(ts < cut, F.lit(i)).otherwise(batch)
    return batch


def merge_rating_history(spark: SparkSession, ratings: DataFrame, log_path: str) -> DataFrame:
    """Upsert a rating history into the current-ratings log as one batch per
    decade of rating time, in a single job; return the current table."""
    log = CurrentRatingsLog(spark, log_path)
    log.merge_split(ratings, decade_of_rating())
    return log.fold()


# Default parameters of the dashboard panels.
DASHBOARD_USER = 1
DASHBOARD_USERS = (1, 1000, 1001)
DASHBOARD_MOVIE = 1
DASHBOARD_KEYWORD = "Lanturn"
DASHBOARD_YEAR = 1995
DASHBOARD_GENRES = ("Comedy", "Sci-Fi")
DASHBOARD_TOP_N = 10


def dashboard_panels(t: Tables) -> dict[str, DataFrame]:
    """The eight dashboard panels with their default parameters.

    The per-movie statistics (mean rating, distinct watchers) are computed in
    one pass over ratings and tags and written once; the id and title searches
    and both rankings read that movie-sized table instead of scanning the
    ratings again. The per-user panels filter the scans by user.
    """
    stats = stage_table(activity.rating_and_watcher_stats(t.ratings, t.tags), "movie_stats")
    return {
        "genre_counts": activity.user_genre_counts(t.ratings, t.tags, t.movies, [DASHBOARD_USER]),
        "titles_watched": activity.titles_watched_by_users(t.ratings, t.tags, t.movies, DASHBOARD_USERS),
        "by_id": search.search_from_stats(t.movies, stats, F.col("movieId") == DASHBOARD_MOVIE),
        "by_title": search.search_from_stats(t.movies, stats, title_matches("title", DASHBOARD_KEYWORD)),
        "by_year": search.search_by_year(t.movies, DASHBOARD_YEAR),
        "top_rated": rankings.top_rated_from_stats(stats, t.movies, DASHBOARD_TOP_N),
        "top_watched": rankings.top_watched_from_stats(stats, t.movies, DASHBOARD_TOP_N),
        "by_genres": search.search_by_genres(t.movies, DASHBOARD_GENRES),
    }


def export_dashboard_results(t: Tables, out_dir: str) -> DataFrame:
    """Publish each panel as JSON Lines under `<out_dir>/<panel>/run=<id>/`.

    A new export replaces the previous one for readers once all its panels are written and its run is
    listed in `<out_dir>/published`. Nothing is deleted, and nobody sees a half-written export.
    Returns panel, rows written.
    """
    run_id = f"{time.time_ns():020d}"
    written = []
    for panel, df in dashboard_panels(t).items():
        rows = write_json_lines(df, f"{out_dir.rstrip('/')}/{panel}/run={run_id}")
        written.append((panel, rows, run_id, df.schema.json()))
    published = t.spark.createDataFrame(written, PUBLISHED)
    published.coalesce(1).write.mode("append").json(f"{out_dir.rstrip('/')}/published")
    return published.select("panel", "rows")


PUBLISHED = "panel string, rows bigint, run string, columns string"


def read_dashboard_panel(spark: SparkSession, out_dir: str, panel: str) -> DataFrame:
    """The latest published run of one panel, with its columns also if it has no rows. Older runs are not read."""
    runs = spark.read.schema(PUBLISHED).json(f"{out_dir.rstrip('/')}/published").where(F.col("panel") == panel)
    latest = runs.orderBy(F.desc("run")).first()
    schema = T.StructType.fromJson(json.loads(latest.columns))
    return spark.read.schema(schema).json(f"{out_dir.rstrip('/')}/{panel}/run={latest.run}")
