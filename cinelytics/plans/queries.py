"""Ready-to-run queries over a data folder, with their default parameters.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame; nothing is collected. Jobs that store tables write under a
fresh folder inside the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession

from cinelytics.operators import (activity, catalog, cleaning, features, prediction,
                                  quality, rankings, taste, timeline)
from cinelytics.plans import jobs, questions
from cinelytics.session import run_dir, stage_table
from cinelytics.sources.files import write_json_lines
from cinelytics.sources.tables import Tables
from cinelytics.streaming import activity as activity_streams
from cinelytics.streaming import ratings as streams

TOP_N = 10
SEARCH_MOVIE = 1
SEARCH_KEYWORD = "Lanturn"
SEARCH_YEAR = 1995
SEARCH_GENRES = ("Comedy", "Sci-Fi")
WATCHED_USERS = (1, 1000, 1001)
NEIGHBOUR_USER = 1
LINKED_USER = 1000
SUMMARY_DDL = "movieId bigint, title string, genres string, avg_rating double, nb_users bigint"


# --- catalogue -------------------------------------------------------------

def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue movie and genre label."""
    return catalog.movie_genres(Tables(spark, data_dir).movies)


def movie_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue movie with its release year and the title cut before it."""
    return catalog.movie_years(Tables(spark, data_dir).movies)


def genre_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct genre labels of the catalogue."""
    return catalog.genre_list(Tables(spark, data_dir).movies)


def genre_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flag per vocabulary genre for each catalogue movie with real genres."""
    return catalog.genre_multi_hot(Tables(spark, data_dir).movies)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings: rating rows with no null field and no NaN rating."""
    return cleaning.clean_ratings(Tables(spark, data_dir).ratings)


def filter_genre_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies whose whole genre value is not a placeholder."""
    return cleaning.genre_catalogue(Tables(spark, data_dir).movies)


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogue movie and genre label (the genre rows of the catalogue)."""
    return catalog.movie_genres(Tables(spark, data_dir).movies)


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """movieId, raw title and the release year read from it."""
    return catalog.title_years(Tables(spark, data_dir).movies)


def strip_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """movieId, raw title and the title cut before its parenthesised year."""
    return catalog.stripped_titles(Tables(spark, data_dir).movies)


# --- activity --------------------------------------------------------------

def watched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, movie) pairs rated or tagged."""
    t = Tables(spark, data_dir)
    return activity.watched_pairs(t.ratings, t.tags)


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating joined to each genre label of its movie."""
    t = Tables(spark, data_dir)
    return activity.genre_ratings(t.ratings, t.movies)


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating with title, genre string and year of its movie."""
    t = Tables(spark, data_dir)
    return activity.rated_movies(t.ratings, t.movies)


def avg_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every clean rating row per movie."""
    return activity.avg_rating_per_movie(Tables(spark, data_dir).ratings)


def watchers_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct users who rated or tagged each movie."""
    t = Tables(spark, data_dir)
    return activity.watchers_per_movie(t.ratings, t.tags)


def user_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre label, the number of watched movies."""
    t = Tables(spark, data_dir)
    return activity.user_genre_counts(t.ratings, t.tags, t.movies)


def titles_watched_by_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stripped titles watched by users 1, 1000 and 1001."""
    t = Tables(spark, data_dir)
    return activity.titles_watched_by_users(t.ratings, t.tags, t.movies, WATCHED_USERS)


def movie_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated catalogue movie with mean rating and distinct watchers."""
    t = Tables(spark, data_dir)
    return activity.movie_summaries(t.movies, t.ratings, t.tags)


# --- rankings --------------------------------------------------------------

def top_rated_movies(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The 10 highest mean ratings (limit before the catalogue join)."""
    t = Tables(spark, data_dir)
    return rankings.top_rated_movies(t.ratings, t.movies, n)


def top_watched_movies(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The 10 highest distinct-watcher counts (limit before the catalogue join)."""
    t = Tables(spark, data_dir)
    return rankings.top_watched_movies(t.ratings, t.tags, t.movies, n)


def approx_watchers_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct watchers per movie (HyperLogLog++)."""
    t = Tables(spark, data_dir)
    return rankings.approx_watchers_per_movie(t.ratings, t.tags)


def approx_top_watched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 catalogue movies with the highest estimated watcher counts."""
    t = Tables(spark, data_dir)
    return rankings.approx_top_watched_movies(t.ratings, t.tags, t.movies, TOP_N)


# --- search ----------------------------------------------------------------


# --- preferences -----------------------------------------------------------


# --- taste -----------------------------------------------------------------

def common_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies both users of each requested pair rated, with both ratings."""
    t = Tables(spark, data_dir)
    return taste.common_movies(t.user_pairs, t.ratings, t.movies)


def common_movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of common movies of each requested pair (0 when none)."""
    t = Tables(spark, data_dir)
    return taste.common_movie_count(t.user_pairs, t.ratings, t.movies)


def taste_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity score (0 to 10) of each requested pair; null without common movies."""
    t = Tables(spark, data_dir)
    return taste.taste_similarity(t.user_pairs, t.ratings, t.movies)


def taste_report_for_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common-movie count and similarity of every requested pair, stored as a table."""
    t = Tables(spark, data_dir)
    return jobs.store_taste_report(t.user_pairs, t.ratings, t.movies, run_dir(spark, "taste_report"))


def taste_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 users whose taste is closest to user 1."""
    t = Tables(spark, data_dir)
    return taste.taste_neighbours(t.ratings, t.movies, NEIGHBOUR_USER, TOP_N)


# --- data quality and current ratings --------------------------------------

def quarantine_invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid ratings and the rejected rows with their reason; return the rejects."""
    return jobs.split_quarantine(Tables(spark, data_dir).ratings, run_dir(spark, "checked_ratings"))


def orphan_movie_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating, tag and link rows pointing at unknown movies, per source and movie."""
    t = Tables(spark, data_dir)
    return quality.orphan_movie_references(t.movies, t.ratings, t.tags, t.links)


def merge_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating history by decade into the current-ratings log; return the current table."""
    ratings = Tables(spark, data_dir).ratings
    return jobs.merge_rating_history(spark, ratings, run_dir(spark, "current_ratings"))


def current_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, count and mean of each user's current rating."""
    return quality.current_rating_stats(Tables(spark, data_dir).ratings)


# --- features and clustering -----------------------------------------------

def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, rating and 19 genre flags per distinct (user, movie, rating)."""
    t = Tables(spark, data_dir)
    return features.rating_features(t.ratings, t.movies)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 features of each rating row as one ordered array."""
    return features.assemble_features(rating_features(spark, data_dir))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled features scaled to [0, 1] per position."""
    t = Tables(spark, data_dir)
    return features.scaled_features(t.ratings, t.movies)


def index_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features with category indexes for positions of at most 19 values."""
    t = Tables(spark, data_dir)
    return features.indexed_features(t.ratings, t.movies)


def _points(t: Tables) -> DataFrame:
    """Indexed features per movie and rating, written once, so fits iterate over files, not lineage."""
    return stage_table(features.indexed_points(t.ratings, t.movies), "indexed_points")


def cluster_rating_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole clustering job; stores every rating row's cluster."""
    t = Tables(spark, data_dir)
    return jobs.cluster_rating_behaviour(t.ratings, t.movies, run_dir(spark, "cluster_rating_behaviour"))


# --- recommendations and predictions ----------------------------------------

def recommend_from_fitted_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all rating rows and store both five-movie lists of every user."""
    t = Tables(spark, data_dir)
    return jobs.recommend_from_fitted_clusters(t.ratings, t.movies, run_dir(spark, "fitted_recommendations"))


def predict_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating, and what their earlier ones predict for it."""
    return prediction.predict_latest_ratings(Tables(spark, data_dir).ratings)


def resolve_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue entries that are the same film; stores all ratings under film ids."""
    t = Tables(spark, data_dir)
    return jobs.merge_duplicate_movies(t.movies, t.links, t.ratings, run_dir(spark, "films"))


def answer_own_questions(spark: SparkSession, data_dir: str, user: int = 1001, keyword: str = "Harbor", year: int = 2010,
                         genres: tuple[str, ...] = ("Drama", "War"), n: int = 25, factor: float = 0.5) -> DataFrame:
    """Seven questions about one user, keyword, year and genre list, answered in one run."""
    return questions.answer_questions(Tables(spark, data_dir), user, keyword, year, genres, n, factor)


# --- ratings over time --------------------------------------------------------

def ratings_at_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag with the rating its user had given the movie by then."""
    t = Tables(spark, data_dir)
    return timeline.ratings_at_tagging(t.ratings, t.tags)


def rating_quantiles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each movie's ratings spread per year and overall, from stored yearly summaries."""
    return jobs.rating_quantiles_per_year(Tables(spark, data_dir).ratings, run_dir(spark, "rating_summaries"))


def rating_shift_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date at which each movie's mean rating shifted most."""
    return timeline.rating_shift_dates(Tables(spark, data_dir).ratings)


def apply_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the nightly files to the current ratings; return what each one changed."""
    t = Tables(spark, data_dir)
    return jobs.apply_activity_feed(t.ratings, t.activity_feed, run_dir(spark, "activity_feed"))


# --- dashboard -------------------------------------------------------------

def sink_result_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie summaries as JSON Lines and read them back."""
    path = f"{run_dir(spark, 'summaries_json')}/movie_summaries"
    write_json_lines(movie_summaries(spark, data_dir), path)
    return spark.read.schema(SUMMARY_DDL).json(path)


def export_dashboard_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight dashboard panels as JSON Lines; return rows per panel."""
    return jobs.export_dashboard_results(Tables(spark, data_dir), run_dir(spark, "dashboard"))


# --- streams ---------------------------------------------------------------
# The stream queries read the folder's rating (and tag) files as file streams,
# run until the available input is processed, and return the maintained table.

def stream_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-movie rating count and mean from the rating stream."""
    out = run_dir(spark, "stream_movie_rating_stats")
    ratings = streams.event_stream(spark, streams.table_stream_path(data_dir, "ratings"), "ratings")
    streams.movie_rating_stats_stream(ratings, f"{out}/stats", f"{out}/checkpoint")
    return streams.read_movie_rating_stats(spark, f"{out}/stats")


def stream_watchers_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-movie distinct watchers from the rating and tag streams."""
    out = run_dir(spark, "stream_watchers_per_movie")
    ratings = streams.event_stream(spark, streams.table_stream_path(data_dir, "ratings"), "ratings")
    tags = streams.event_stream(spark, streams.table_stream_path(data_dir, "tags"), "tags")
    streams.watchers_per_movie_stream(ratings, tags, f"{out}/watchers", f"{out}/checkpoint")
    return streams.read_watchers_per_movie(spark, f"{out}/watchers")


def stream_user_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-user genre counts from the rating and tag streams."""
    out = run_dir(spark, "stream_user_genre_counts")
    t = Tables(spark, data_dir)
    ratings = streams.event_stream(spark, streams.table_stream_path(data_dir, "ratings"), "ratings")
    tags = streams.event_stream(spark, streams.table_stream_path(data_dir, "tags"), "tags")
    streams.user_genre_counts_stream(ratings, tags, t.movies, f"{out}/counts", f"{out}/checkpoint")
    return streams.read_user_genre_counts(spark, f"{out}/counts")


def user_genre_count_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in watched movies per user and genre from 2025 to 2026 (UTC), from the rating stream."""
    out = run_dir(spark, "user_genre_count_deltas")
    ratings = streams.event_stream(spark, streams.table_stream_path(data_dir, "ratings"), "ratings")
    first, middle, end = (calendar.timegm((y, 1, 1, 0, 0, 0)) for y in (2025, 2026, 2027))
    streams.genre_count_deltas_stream(ratings, Tables(spark, data_dir).movies, (first, middle), (middle, end),
                                      f"{out}/counts", f"{out}/checkpoint")
    return streams.read_genre_count_deltas(spark, f"{out}/counts")


def stream_quarantine_invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streaming ratings to the cleaned table or quarantine; return the quarantine."""
    out = run_dir(spark, "stream_quarantine")
    ratings = streams.event_stream(spark, streams.table_stream_path(data_dir, "ratings"), "ratings")
    streams.quarantine_stream(ratings, f"{out}/checked", f"{out}/checkpoint")
    return streams.read_stream_quarantine(spark, f"{out}/checked")


def stream_rating_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming ratings into the current-ratings log; return the current table."""
    out = run_dir(spark, "stream_rating_upserts")
    ratings = streams.event_stream(spark, streams.table_stream_path(data_dir, "ratings"), "ratings")
    streams.rating_upserts_stream(ratings, f"{out}/current", f"{out}/checkpoint")
    return jobs.CurrentRatingsLog(spark, f"{out}/current").fold()


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's streaming ratings into spells of activity."""
    out = run_dir(spark, "stream_rating_sessions")
    ratings = streams.event_stream(spark, streams.table_stream_path(data_dir, "ratings"), "ratings")
    activity_streams.rating_sessions_stream(ratings, f"{out}/sessions", f"{out}/checkpoint")
    return activity_streams.read_rating_sessions(spark, f"{out}/sessions")


def stream_tags_after_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming tags to the same user's ratings of the movie within the day before."""
    out = run_dir(spark, "stream_tags_after_rating")
    feed = streams.event_stream(spark, streams.table_stream_path(data_dir, "activity_feed"), "activity_feed")
    activity_streams.tags_after_rating_stream(feed, f"{out}/matches", f"{out}/checkpoint")
    return activity_streams.read_tags_after_rating(spark, f"{out}/matches")
