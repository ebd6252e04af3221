"""Top-n rankings by mean rating and by audience, exact and approximate.

The exact rankings take the n best ids first (a `TakeOrderedAndProject`: each
task keeps its own top n, so no global sort of all movies happens) and only
then join the catalogue, so an id missing from the catalogue takes a place and
the result may be shorter than n. The join's build side is the n-row top list.

The approximate audience counts replace the (userId, movieId) de-duplication
shuffle by HyperLogLog++ sketches merged map-side: one partial aggregation per
movie, whose buffer size depends on the requested error only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators import sql_common as q
from cinelytics.operators.activity import avg_rating_per_movie, watchers_per_movie
from cinelytics.operators.cleaning import catalogue, clean_ratings, clean_tags

# Size of the distinct-count sketches, as a power of two. Errors stay well under 5%. Small audiences are counted
# exactly, and a sketch is no larger than its audience needs.
SKETCH_LG_K = 12


def _check_n(n: int) -> int:
    if not isinstance(n, int) or isinstance(n, bool) or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    return n


def top_rated_movies(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The n highest mean ratings (ties by movieId), then catalogue rows only.

    Columns movieId, avg_rating, title, genres; sorted by avg_rating desc, movieId.
    """
    top = avg_rating_per_movie(ratings).orderBy(F.desc("avg_rating"), "movieId").limit(_check_n(n))
    return (top.join(catalogue(movies), "movieId")
            .select("movieId", "avg_rating", "title", "genres")
            .orderBy(F.desc("avg_rating"), "movieId"))


def top_rated_sql(n: int = 10) -> str:
    """Reference SQL of `top_rated_movies`."""
    return q.with_(q.CATALOGUE, q.CLEAN_RATINGS) + f""",
top AS (SELECT movieId, avg(rating) AS avg_rating FROM clean_ratings GROUP BY movieId
        ORDER BY avg_rating DESC, movieId LIMIT {int(n)})
SELECT t.movieId, t.avg_rating, c.title, c.genres FROM top t JOIN catalogue c ON t.movieId = c.movieId
ORDER BY avg_rating DESC, movieId"""


def top_watched_movies(ratings: DataFrame, tags: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The n highest distinct-watcher counts (ties by movieId), then catalogue rows only."""
    top = watchers_per_movie(ratings, tags).orderBy(F.desc("nb_users"), "movieId").limit(_check_n(n))
    return (top.join(catalogue(movies), "movieId")
            .select("movieId", "nb_users", "title", "genres")
            .orderBy(F.desc("nb_users"), "movieId"))


def top_watched_sql(n: int = 10) -> str:
    """Reference SQL of `top_watched_movies`."""
    return q.with_(q.CATALOGUE, q.CLEAN_RATINGS, q.CLEAN_TAGS, q.WATCHED) + f""",
top AS (SELECT movieId, count(*) AS nb_users FROM watched GROUP BY movieId
        ORDER BY nb_users DESC, movieId LIMIT {int(n)})
SELECT t.movieId, t.nb_users, c.title, c.genres FROM top t JOIN catalogue c ON t.movieId = c.movieId
ORDER BY nb_users DESC, movieId"""


def top_rated_from_stats(stats: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """`top_rated_movies` from precomputed per-movie statistics (see
    `activity.rating_and_watcher_stats`), for jobs that reuse one pass."""
    rated = stats.where(F.col("n_ratings") > 0).select("movieId", "avg_rating")
    top = rated.orderBy(F.desc("avg_rating"), "movieId").limit(_check_n(n))
    return (top.join(catalogue(movies), "movieId")
            .select("movieId", "avg_rating", "title", "genres")
            .orderBy(F.desc("avg_rating"), "movieId"))


def top_watched_from_stats(stats: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """`top_watched_movies` from precomputed per-movie statistics."""
    top = stats.select("movieId", "nb_users").orderBy(F.desc("nb_users"), "movieId").limit(_check_n(n))
    return (top.join(catalogue(movies), "movieId")
            .select("movieId", "nb_users", "title", "genres")
            .orderBy(F.desc("nb_users"), "movieId"))


def approx_watchers_per_movie(ratings: DataFrame, tags: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct watchers per movie (movieId, nb_users_est DOUBLE).

    Duplicates between and within the two tables need no de-duplication: the
    sketch ignores repeated users by construction.
    """
    rated = clean_ratings(ratings).select("userId", "movieId")
    tagged = clean_tags(tags).select("userId", "movieId")
    return (rated.unionByName(tagged).groupBy("movieId")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).cast("double").alias("nb_users_est")))


def approx_top_watched_movies(ratings: DataFrame, tags: DataFrame, movies: DataFrame,
                              n: int = 10, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """The n catalogue movies with the highest estimated watcher counts."""
    est = approx_watchers_per_movie(ratings, tags, lg_k)
    return (est.join(catalogue(movies), "movieId")
            .select("movieId", "nb_users_est", "title", "genres")
            .orderBy(F.desc("nb_users_est"), "movieId").limit(_check_n(n)))
