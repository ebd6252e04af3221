"""Taste comparison between users: common movies, similarity and neighbours.

A user's rated movies here are clean ratings of catalogue movies whose genre
value is not a placeholder, one row per (user, movie) holding the highest
rating. Two users' common movies are the movies both rated.

Pairs are answered in one job. The rating side is first restricted to users
named in some pair (a semi-join), reduced to one row per (user, movie), and
each pair is probed from the user who rated fewer movies: the fan-out of a pair
is min(m1, m2) rows, not the power rater's whole history. The probe joins on
(user, movie), which spreads evenly. The reduced ratings are written once and
read by the size count and both sides of the probe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.scoring import gap_points
from cinelytics.functions.text import genre_labels
from cinelytics.operators import sql_common as q
from cinelytics.operators.cleaning import clean_ratings, genre_catalogue
from cinelytics.session import stage_table


def rated_once(ratings: DataFrame, movies: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """(userId, movieId, rating): each user's highest clean rating of each eligible movie."""
    r = clean_ratings(ratings)
    if users is not None:
        r = r.join(users, "userId", "left_semi")
    r = r.join(genre_catalogue(movies).select("movieId"), "movieId", "left_semi")
    return r.groupBy("userId", "movieId").agg(F.max("rating").alias("rating"))


def _requested_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("user2").isNotNull()).select("pair_id", "user1", "user2")


def _common_ratings(pairs: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """pair_id, user1, user2, movieId, rating_user1, rating_user2 for every common movie."""
    p = _requested_pairs(pairs)
    users = (p.select(F.col("user1").alias("userId"))
             .unionByName(p.select(F.col("user2").alias("userId"))).distinct())
    um = stage_table(rated_once(ratings, movies, users), "pair_user_ratings")
    sizes = um.groupBy("userId").agg(F.count(F.lit(1)).alias("m"))
    oriented = (p.join(sizes.withColumnRenamed("userId", "user1").withColumnRenamed("m", "m1"), "user1")
                .join(sizes.withColumnRenamed("userId", "user2").withColumnRenamed("m", "m2"), "user2")
                .withColumn("flip", F.col("m2") < F.col("m1"))
                .withColumn("probe", F.when(F.col("flip"), F.col("user2")).otherwise(F.col("user1")))
                .withColumn("other", F.when(F.col("flip"), F.col("user1")).otherwise(F.col("user2"))))
    probe = um.select(F.col("userId").alias("probe"), "movieId", F.col("rating").alias("r_probe"))
    other = um.select(F.col("userId").alias("other"), "movieId", F.col("rating").alias("r_other"))
    both = oriented.join(probe, "probe").join(other, ["other", "movieId"])
    return both.select(
        "pair_id", "user1", "user2", "movieId",
        F.when(F.col("flip"), F.col("r_other")).otherwise(F.col("r_probe")).alias("rating_user1"),
        F.when(F.col("flip"), F.col("r_probe")).otherwise(F.col("r_other")).alias("rating_user2"))


def common_movies(pairs: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies both users of each pair rated, with both ratings, raw title and first genre label."""
    info = genre_catalogue(movies).select(
        "movieId", "title", F.array_min(genre_labels("genres")).alias("genre"))
    return (_common_ratings(pairs, ratings, movies).join(info, "movieId")
            .select("pair_id", "user1", "user2", "movieId", "title", "genre",
                    "rating_user1", "rating_user2"))


_RATED_ONCE = (
    "rated_once AS (SELECT r.userId, r.movieId, max(r.rating) AS rating FROM clean_ratings r "
    "JOIN genre_catalogue g ON r.movieId = g.movieId GROUP BY r.userId, r.movieId)"
)
_COMMON = (
    "common AS (SELECT p.pair_id, p.user1, p.user2, a.movieId, a.rating AS rating_user1, "
    "b.rating AS rating_user2 FROM user_pairs p JOIN rated_once a ON a.userId = p.user1 "
    "JOIN rated_once b ON b.userId = p.user2 AND b.movieId = a.movieId WHERE p.user2 IS NOT NULL)"
)
_POINTS = ("CASE abs(CAST(rating_user1 AS DOUBLE) - CAST(rating_user2 AS DOUBLE)) "
           "WHEN 0 THEN 10.0 WHEN 0.5 THEN 8.0 WHEN 1 THEN 6.0 WHEN 1.5 THEN 5.0 WHEN 2 THEN 4.0 "
           "WHEN 2.5 THEN 3.0 WHEN 3 THEN 2.0 WHEN 3.5 THEN 1.0 WHEN 4 THEN 0.5 ELSE 0.0 END")

COMMON_MOVIES_SQL = q.with_(q.CATALOGUE, q.GENRE_CATALOGUE, q.CLEAN_RATINGS, _RATED_ONCE, _COMMON) + """
SELECT c.pair_id, c.user1, c.user2, c.movieId, g.title, list_min(string_split(g.genres, '|')) AS genre,
       c.rating_user1, c.rating_user2
FROM common c JOIN genre_catalogue g ON c.movieId = g.movieId"""


def taste_report(pairs: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per requested pair: pair_id, user1, user2, common, score.

    score is the mean similarity points over the common movies, null when there
    are none; common is 0 then. Pairs with a null user2 are kept with 0 / null.
    """
    per_pair = (_common_ratings(pairs, ratings, movies)
                .groupBy("pair_id")
                .agg(F.count(F.lit(1)).alias("common"),
                     F.avg(gap_points("rating_user1", "rating_user2")).alias("score")))
    return (pairs.select("pair_id", "user1", "user2").join(per_pair, "pair_id", "left")
            .select("pair_id", "user1", "user2",
                    F.coalesce("common", F.lit(0)).cast("bigint").alias("common"), "score"))


TASTE_REPORT_SQL = q.with_(q.CATALOGUE, q.GENRE_CATALOGUE, q.CLEAN_RATINGS, _RATED_ONCE, _COMMON) + f""",
per_pair AS (SELECT pair_id, count(*) AS common, avg({_POINTS}) AS score FROM common GROUP BY pair_id)
SELECT p.pair_id, p.user1, p.user2, CAST(coalesce(pp.common, 0) AS BIGINT) AS common, pp.score
FROM user_pairs p LEFT JOIN per_pair pp ON p.pair_id = pp.pair_id"""


def common_movie_count(pairs: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """pair_id, user1, user2, common: number of movies both users rated (0 if none)."""
    return taste_report(pairs, ratings, movies).select("pair_id", "user1", "user2", "common")


COMMON_MOVIE_COUNT_SQL = ("WITH report AS (" + TASTE_REPORT_SQL + ")\n"
                          "SELECT pair_id, user1, user2, common FROM report")


def taste_similarity(pairs: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """pair_id, score: mean similarity points (0 to 10) over the common movies; null if none."""
    return taste_report(pairs, ratings, movies).select("pair_id", "score")


TASTE_SIMILARITY_SQL = ("WITH report AS (" + TASTE_REPORT_SQL + ")\n"
                        "SELECT pair_id, score FROM report")


def taste_neighbours(ratings: DataFrame, movies: DataFrame, user_id: int, n: int = 10) -> DataFrame:
    """The n users closest in taste to `user_id`: userId, common, score.

    Candidates are all users sharing at least one rated movie with the user.
    Ordered by score desc, common desc, userId. The user's own movies (bounded
    by the catalogue) filter the other users' ratings with a semi-join before
    anything is aggregated; the per-candidate aggregate combines map-side.
    """
    if not isinstance(n, int) or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    u = int(user_id)
    mine = stage_table(rated_once(ratings.where(F.col("userId") == u), movies).select(
        "movieId", F.col("rating").alias("r_self")), "own_ratings")
    others = rated_once(ratings.where(F.col("userId") != u)
                        .join(mine.select("movieId"), "movieId", "left_semi"), movies)
    scored = others.join(mine, "movieId").withColumn("points", gap_points("rating", "r_self"))
    return (scored.groupBy("userId")
            .agg(F.count(F.lit(1)).alias("common"), F.avg("points").alias("score"))
            .orderBy(F.desc("score"), F.desc("common"), "userId").limit(n))


def taste_neighbours_sql(user_id: int = 1, n: int = 10) -> str:
    """Reference SQL of `taste_neighbours`."""
    u = int(user_id)
    points = _POINTS.replace("rating_user1", "a.rating").replace("rating_user2", "b.rating")
    return q.with_(q.CATALOGUE, q.GENRE_CATALOGUE, q.CLEAN_RATINGS, _RATED_ONCE) + f"""
SELECT b.userId, count(*) AS common, avg({points}) AS score
FROM rated_once a JOIN rated_once b ON a.movieId = b.movieId AND b.userId <> a.userId
WHERE a.userId = {u}
GROUP BY b.userId ORDER BY score DESC, common DESC, userId LIMIT {int(n)}"""
