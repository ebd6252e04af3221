"""Predicts how users will rate movies, and tests it on every user's latest rating.

A prediction is the mean of all ratings plus an offset of the movie and one of the user. Offsets are means that
are drawn towards 0 where few ratings support them, so that one vote does not decide. They are plain aggregates:
a movie or a user with a third of all ratings is summed before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.quality import current_ratings, valid_ratings
from cinelytics.session import stage_table

# Ratings of offset 0 that each movie and each user is given.
MOVIE_DAMPING = 10.0
USER_DAMPING = 5.0
LOWEST, HIGHEST = 0.5, 5.0


def predict_latest_ratings(ratings: DataFrame) -> DataFrame:
    """userId, movieId, rating, prediction for the latest rating of every user who rated two movies or more.

    Only valid ratings count, and of a movie's ratings by one user the current one. The latest ratings are held
    out: nothing is learnt from them. They are subtracted from sums, which are exact as ratings are half steps, so
    the ratings need not be shuffled to leave them out.
    """
    kept = stage_table(current_ratings(valid_ratings(ratings)), "kept_ratings")
    rows, total = F.count(F.lit(1)), F.sum(F.col("rating").cast("double"))
    last = F.max(F.struct("timestamp", "movieId", "rating")).alias("last")
    held_out = stage_table(kept.groupBy("userId").agg(last, rows.alias("n"), total.alias("total")).where("n > 1")
                           .select("userId", "last.movieId", "last.rating", (F.col("n") - 1).alias("user_n"),
                                   (F.col("total") - F.col("last.rating")).alias("user_total")), "held_out_ratings")
    left_out = held_out.groupBy("movieId").agg(rows.alias("out_n"), total.alias("out_total"))
    learnt = stage_table(kept.groupBy("movieId").agg(rows.alias("n"), total.alias("total")).join(left_out, "movieId", "left")
                         .select("movieId", (F.col("n") - F.coalesce("out_n", F.lit(0))).alias("n"),
                                 (F.col("total") - F.coalesce("out_total", F.lit(0.0))).alias("total")), "movie_totals")
    mean = learnt.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
    movies = learnt.select("movieId", ((F.col("total") - F.col("n") * mean) / (F.col("n") + MOVIE_DAMPING)).alias("of_movie"))
    users = kept.select("userId", "movieId").join(movies, "movieId").groupBy("userId").agg(F.sum("of_movie").alias("of_movies"))
    of_user = ((F.col("user_total") - F.col("user_n") * mean - (F.col("of_movies") - F.col("of_movie")))
               / (F.col("user_n") + USER_DAMPING))
    guess = F.lit(mean) + F.col("of_movie") + of_user
    return (held_out.join(movies, "movieId").join(users, "userId")
            .select("userId", "movieId", "rating", F.least(F.greatest(guess, F.lit(LOWEST)), F.lit(HIGHEST)).alias("prediction")))
