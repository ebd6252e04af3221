"""Who watched what: watched pairs, per-movie statistics and rating joins.

"Watched" means rated or tagged for the watcher counts, genre counts and watched
titles; it means rated for everything that uses rating values.

Scale notes. Per-movie aggregates (`avg`, `count`) use partial aggregation, so a
movie holding a third of all ratings is combined map-side and never lands in
one task. Distinct watchers first de-duplicate (userId, movieId), which
hash-partitions on both columns and spreads a hot movie over all tasks, then
count per movie with another partial aggregation. Joins to the catalogue are
left to the planner: a small catalogue is broadcast under
``spark.sql.autoBroadcastJoinThreshold`` (a size check on the scan), a large one
is sort-merge joined, and adaptive execution splits skewed movie partitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.text import release_year
from cinelytics.operators import sql_common as q
from cinelytics.operators.catalog import movie_genres, movie_years
from cinelytics.operators.cleaning import catalogue, clean_ratings, clean_tags, genre_catalogue


def watched_pairs(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct (userId, movieId) pairs from clean ratings and clean tags."""
    rated = clean_ratings(ratings).select("userId", "movieId")
    tagged = clean_tags(tags).select("userId", "movieId")
    return rated.unionByName(tagged).distinct()


WATCHED_PAIRS_SQL = q.with_(q.CLEAN_RATINGS, q.CLEAN_TAGS, q.WATCHED) + \
    "SELECT userId, movieId FROM watched"


def avg_rating_per_movie(ratings: DataFrame) -> DataFrame:
    """Unweighted mean of every clean rating row of each movie: movieId, avg_rating."""
    return clean_ratings(ratings).groupBy("movieId").agg(F.avg("rating").alias("avg_rating"))


AVG_RATING_PER_MOVIE_SQL = q.with_(q.CLEAN_RATINGS) + \
    "SELECT movieId, avg(rating) AS avg_rating FROM clean_ratings GROUP BY movieId"


def rating_stats_per_movie(ratings: DataFrame) -> DataFrame:
    """movieId, n_ratings, avg_rating over clean rating rows."""
    return clean_ratings(ratings).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))


RATING_STATS_PER_MOVIE_SQL = q.with_(q.CLEAN_RATINGS) + \
    "SELECT movieId, count(*) AS n_ratings, avg(rating) AS avg_rating FROM clean_ratings GROUP BY movieId"


def watchers_per_movie(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Exact number of distinct users who rated or tagged each movie: movieId, nb_users."""
    return watched_pairs(ratings, tags).groupBy("movieId").agg(F.count(F.lit(1)).alias("nb_users"))


WATCHERS_PER_MOVIE_SQL = q.with_(q.CLEAN_RATINGS, q.CLEAN_TAGS, q.WATCHED) + \
    "SELECT movieId, count(*) AS nb_users FROM watched GROUP BY movieId"


def rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every clean rating with raw title, full genre string and year.

    Placeholder-genre movies are left out; movies without a year are kept.
    """
    films = genre_catalogue(movies).select(
        "movieId", "title", "genres", release_year("title").alias("year"))
    return clean_ratings(ratings).join(films, "movieId").select(
        "movieId", "title", "genres", "year", "userId", "rating")


RATED_MOVIES_SQL = q.with_(q.CATALOGUE, q.GENRE_CATALOGUE, q.CLEAN_RATINGS) + f"""
SELECT r.movieId, m.title, m.genres, {q.YEAR.replace('title', 'm.title')} AS year, r.userId, r.rating
FROM clean_ratings r JOIN genre_catalogue m ON r.movieId = m.movieId"""


def genre_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every clean rating attached to every genre label of its movie."""
    return clean_ratings(ratings).join(movie_genres(movies), "movieId").select(
        "movieId", "title", "genre", "userId", "rating")


GENRE_RATINGS_SQL = q.with_(q.CATALOGUE, q.GENRE_CATALOGUE, q.MOVIE_GENRES, q.CLEAN_RATINGS) + """
SELECT g.movieId, g.title, g.genre, r.userId, r.rating
FROM clean_ratings r JOIN movie_genres g ON r.movieId = g.movieId"""


def _only_users(df: DataFrame, user_ids: Iterable[int] | None) -> DataFrame:
    if user_ids is None:
        return df
    return df.where(F.col("userId").isin([int(u) for u in user_ids]))


def user_genre_counts(ratings: DataFrame, tags: DataFrame, movies: DataFrame,
                      user_ids: Iterable[int] | None = None) -> DataFrame:
    """For every user (or the listed ones): number of watched movies per genre label.

    Sorted by userId, count descending, genre. The user filter is pushed below
    the de-duplication, into both scans.
    """
    pairs = watched_pairs(_only_users(ratings, user_ids), _only_users(tags, user_ids))
    return (pairs.join(movie_genres(movies).select("movieId", "genre"), "movieId")
            .groupBy("userId", "genre").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("userId", F.desc("count"), "genre"))


USER_GENRE_COUNTS_SQL = q.with_(q.CATALOGUE, q.GENRE_CATALOGUE, q.MOVIE_GENRES, q.CLEAN_RATINGS,
                                q.CLEAN_TAGS, q.WATCHED) + """
SELECT w.userId, g.genre, count(*) AS count
FROM watched w JOIN movie_genres g ON w.movieId = g.movieId
GROUP BY w.userId, g.genre ORDER BY userId, count DESC, genre"""


def titles_watched_by_users(ratings: DataFrame, tags: DataFrame, movies: DataFrame,
                            user_ids: Iterable[int] | None = None) -> DataFrame:
    """Distinct year-stripped titles each listed user rated or tagged, by user and title."""
    pairs = watched_pairs(_only_users(ratings, user_ids), _only_users(tags, user_ids))
    return (pairs.join(movie_years(movies).select("movieId", "title"), "movieId")
            .select("userId", "title").distinct().orderBy("userId", "title"))


def titles_watched_sql(user_ids: Iterable[int]) -> str:
    """Reference SQL of `titles_watched_by_users`."""
    ids = ", ".join(str(int(u)) for u in user_ids)
    return q.with_(q.CATALOGUE, q.MOVIE_YEARS, q.CLEAN_RATINGS, q.CLEAN_TAGS, q.WATCHED) + f"""
SELECT DISTINCT w.userId, y.title FROM watched w JOIN movie_years y ON w.movieId = y.movieId
WHERE w.userId IN ({ids}) ORDER BY userId, title"""


def rating_and_watcher_stats(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """movieId, n_ratings, avg_rating, nb_users in one pass over ratings and tags.

    Rows are reduced per (movieId, userId) to a rating count and sum (tags
    contribute zero of each), then per movie: the distinct users are the
    (movie, user) rows, and the mean is the summed ratings over the count,
    which equals the mean of the rows since float sums are exact in double.
    Movies that are only tagged have n_ratings = 0 and a null avg_rating.
    """
    rated = clean_ratings(ratings).select(
        "movieId", "userId", F.lit(1).alias("n"), F.col("rating").cast("double").alias("s"))
    tagged = clean_tags(tags).select("movieId", "userId", F.lit(0).alias("n"), F.lit(0.0).alias("s"))
    per_user = rated.unionByName(tagged).groupBy("movieId", "userId").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"))
    return (per_user.groupBy("movieId")
            .agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("s"), F.count(F.lit(1)).alias("nb_users"))
            .select("movieId", "n_ratings", F.try_divide("s", "n_ratings").alias("avg_rating"), "nb_users"))


def movie_summaries(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Every catalogue movie with a clean rating, with avg_rating and nb_users."""
    stats = rating_and_watcher_stats(ratings, tags).where(F.col("n_ratings") > 0)
    return (catalogue(movies).join(stats, "movieId")
            .select("movieId", "title", "genres", "avg_rating", "nb_users"))


MOVIE_SUMMARIES_SQL = q.with_(q.CATALOGUE, q.CLEAN_RATINGS, q.CLEAN_TAGS, q.WATCHED) + """,
avgs AS (SELECT movieId, avg(rating) AS avg_rating FROM clean_ratings GROUP BY movieId),
watchers AS (SELECT movieId, count(*) AS nb_users FROM watched GROUP BY movieId)
SELECT c.movieId, c.title, c.genres, a.avg_rating, w.nb_users
FROM catalogue c JOIN avgs a ON c.movieId = a.movieId JOIN watchers w ON c.movieId = w.movieId"""

