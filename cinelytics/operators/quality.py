"""Data-quality checks and current-rating resolution.

* `classify_ratings` gives each rating row the first reason it is invalid, or
  null when it is valid (no null field, rating one of 0.5, 1.0, ..., 5.0).
* `orphan_movie_references` counts event rows pointing at unknown movies. Rows
  are counted per movie first (a partial aggregation), so only one small row
  per referenced movie meets the catalogue in the anti-join.
* `current_ratings` keeps, per (user, movie), the row with the greatest
  timestamp, ties by highest rating. The choice is a max over a struct, an
  associative and idempotent reduction: any split of the input into batches,
  in any order, and any replay of a batch give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators import sql_common as q
from cinelytics.operators.cleaning import clean_ratings

RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")
# Reasons a rating row is rejected, in the order they are tested.
REJECT_REASONS = ("null_field", "not_a_number", "out_of_range", "not_half_step")


def rejection_reason() -> F.Column:
    """First reason a ratings row is invalid, or null for a valid row."""
    any_null = F.lit(False)
    for c in RATING_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    r = F.col("rating")
    return (F.when(any_null, F.lit("null_field"))
            .when(F.isnan(r), F.lit("not_a_number"))
            .when((r < 0.5) | (r > 5.0), F.lit("out_of_range"))
            .when(r * 2 != F.floor(r * 2), F.lit("not_half_step")))


def classify_ratings(ratings: DataFrame) -> DataFrame:
    """The four rating columns plus `reason` (null when valid)."""
    return ratings.select(*RATING_COLUMNS, rejection_reason().alias("reason"))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows that pass every check, unchanged."""
    return classify_ratings(ratings).where(F.col("reason").isNull()).select(*RATING_COLUMNS)


def quarantine_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Rejected rating rows (repeats kept) with their reason."""
    return classify_ratings(ratings).where(F.col("reason").isNotNull())


QUARANTINE_SQL = """
SELECT userId, movieId, rating, timestamp, reason FROM (
  SELECT *, CASE
    WHEN userId IS NULL OR movieId IS NULL OR rating IS NULL OR timestamp IS NULL THEN 'null_field'
    WHEN isnan(rating) THEN 'not_a_number'
    WHEN rating < 0.5 OR rating > 5.0 THEN 'out_of_range'
    WHEN rating * 2 <> floor(rating * 2) THEN 'not_half_step'
  END AS reason FROM ratings) WHERE reason IS NOT NULL"""


def orphan_movie_references(movies: DataFrame, ratings: DataFrame, tags: DataFrame,
                            links: DataFrame) -> DataFrame:
    """source, movieId, rows: event rows whose movieId is not a catalogue id."""
    known = movies.select("movieId").where(F.col("movieId").isNotNull()).distinct()
    parts = []
    for source, df in (("ratings", ratings), ("tags", tags), ("links", links)):
        counts = (df.where(F.col("movieId").isNotNull()).groupBy("movieId")
                  .agg(F.count(F.lit(1)).alias("rows")))
        parts.append(counts.join(known, "movieId", "left_anti")
                     .select(F.lit(source).alias("source"), "movieId", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_SQL = """
SELECT source, movieId, count(*) AS rows FROM (
  SELECT 'ratings' AS source, movieId FROM ratings UNION ALL
  SELECT 'tags', movieId FROM tags UNION ALL
  SELECT 'links', movieId FROM links) e
WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL)
GROUP BY source, movieId"""


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Per (userId, movieId) of clean ratings: the latest row, ties by highest rating."""
    latest = F.max(F.struct("timestamp", "rating")).alias("latest")
    return (clean_ratings(ratings).groupBy("userId", "movieId").agg(latest)
            .select("userId", "movieId", "latest.rating", "latest.timestamp"))


CURRENT_RATINGS_SQL = q.with_(q.CLEAN_RATINGS) + """
SELECT userId, movieId, rating, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn
  FROM clean_ratings) WHERE rn = 1"""


def current_rating_stats(ratings: DataFrame) -> DataFrame:
    """movieId, n_users, avg_rating over each user's current rating."""
    return (current_ratings(ratings).groupBy("movieId")
            .agg(F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("avg_rating")))


CURRENT_RATING_STATS_SQL = ("WITH cur AS (" + CURRENT_RATINGS_SQL + ")\n"
                            "SELECT movieId, count(*) AS n_users, avg(rating) AS avg_rating "
                            "FROM cur GROUP BY movieId")
