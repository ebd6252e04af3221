"""Ratings over time: the one in force when a tag was given, how they spread in each year, and when a movie's mean shifted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators import sql_common as q
from cinelytics.operators.cleaning import clean_ratings, clean_tags
from cinelytics.operators.ordering import totals_before
from cinelytics.operators.profiles import rating_year
from cinelytics.operators.quality import valid_ratings

# --- the rating in force at a tag --------------------------------------------


def ratings_at_tagging(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Every clean tag with the rating its user had given the movie by then: userId, movieId, tag, tagged_at, rating, rated_at.

    The rating is the latest one not after the tag (ties: the highest), null if there is none. Both tables meet in one
    pass sorted by user, movie and time, which carries the last rating along. A very active user's movies spread over tasks.
    """
    keys = ["userId", "movieId"]
    tagged = clean_tags(tags).select(*keys, F.col("timestamp").alias("at"), F.lit(1).alias("kind"), "tag", F.lit(None).cast("float").alias("rating"))
    # Ratings of movies that their user never tagged are dropped before they move, as far as a filter can tell.
    rated = (clean_ratings(ratings).join(tagged.select(*keys).distinct(), keys, "left_semi").groupBy(*keys, F.col("timestamp").alias("at"))
             .agg(F.max("rating").alias("rating")).select(*keys, "at", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("tag"), "rating"))
    so_far = Window.partitionBy(*keys).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    given = F.last(F.when(F.col("kind") == 0, F.struct("rating", "at")), ignorenulls=True).over(so_far)
    return (rated.unionByName(tagged).withColumn("given", given).where("kind = 1")
            .select(*keys, "tag", F.col("at").alias("tagged_at"), "given.rating", F.col("given.at").alias("rated_at")))


RATINGS_AT_TAGGING_SQL = q.with_(q.CLEAN_RATINGS, q.CLEAN_TAGS, """best AS (
  SELECT userId, movieId, timestamp, max(rating) AS rating FROM clean_ratings GROUP BY ALL)""") + """
SELECT t.userId, t.movieId, t.tag, t.timestamp AS tagged_at, r.rating, r.timestamp AS rated_at
FROM clean_tags t ASOF LEFT JOIN best r ON t.userId = r.userId AND t.movieId = r.movieId AND t.timestamp >= r.timestamp"""


# --- quantiles from yearly summaries -------------------------------------------

# Valid ratings take these ten values, so the number of ratings of each is a whole summary: small, exact, and added up to combine.
RATING_VALUES = tuple(i / 2 for i in range(1, 11))
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
ALL_YEARS = 0


def yearly_summaries(ratings: DataFrame) -> DataFrame:
    """How often each rating value was given per movie and calendar year (UTC): movieId, year, counts."""
    counts = F.array(*[F.count_if(F.col("rating") == value) for value in RATING_VALUES])
    return valid_ratings(ratings).groupBy("movieId", rating_year().alias("year")).agg(counts.alias("counts"))


def combined_years(summaries: DataFrame) -> DataFrame:
    """The summary of each movie over all its years, as year 0."""
    total = F.array(*[F.sum(F.col("counts")[i]) for i in range(len(RATING_VALUES))])
    return summaries.groupBy("movieId").agg(total.alias("counts")).select("movieId", F.lit(ALL_YEARS).alias("year"), "counts")


def quantiles(summaries: DataFrame) -> DataFrame:
    """movieId, year, n_ratings, p10, p50, p90: for each share, the lowest rating that at least this share does not exceed."""
    n = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, count: total + count)
    up_to = [sum((F.col("counts")[j] for j in range(i)), F.col("counts")[i]) for i in range(len(RATING_VALUES))]

    def quantile(share: float) -> F.Column:
        reached = [F.when(count >= F.col("n_ratings") * share, F.lit(value)) for count, value in zip(up_to, RATING_VALUES)]
        return F.coalesce(*reached)

    return (summaries.withColumn("n_ratings", n)
            .select("movieId", "year", "n_ratings", *[quantile(share).alias(name) for name, share in QUANTILES.items()]))


_PER_YEAR = """SELECT movieId, {year} AS year, count(*) AS n_ratings, CAST(quantile_disc(rating, 0.1) AS DOUBLE) AS p10,
  CAST(quantile_disc(rating, 0.5) AS DOUBLE) AS p50, CAST(quantile_disc(rating, 0.9) AS DOUBLE) AS p90 FROM valid GROUP BY ALL"""
VALID_RATINGS = q.CLEAN_RATINGS + """, valid AS (
  SELECT * FROM clean_ratings WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2))"""
RATING_QUANTILES_SQL = (q.with_(VALID_RATINGS) + _PER_YEAR.format(year="CAST(year(make_timestamp(timestamp * 1000000)) AS INTEGER)")
                        + "\nUNION ALL " + _PER_YEAR.format(year="0"))


# --- the date at which a mean shifted -----------------------------------------

LEAST_ROWS = 20

_CUTS = "movieId bigint, shifted_at bigint, n_before bigint, n_after bigint, sum_before bigint, sum_after bigint"


def _best_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best cut of each run of rows of one movie. Cuts are compared as exact fractions, ties go to the earliest.

    The squared differences within both sides are least where those between the sides are most:
    (n2 s1 - n1 s2)^2 / (n1 n2), with the sums s and sizes n of the sides.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        movie, at, n1, n2, s1, s2 = (column.to_numpy() for column in batch.columns)
        near = (s1 / n1 - s2 / n2) ** 2 * n1 * (n2 / (n1 + n2))
        starts = np.flatnonzero(np.append(True, movie[1:] != movie[:-1]))
        most = np.repeat(np.maximum.reduceat(near, starts), np.diff(np.append(starts, len(movie))))
        best: dict[int, tuple[int, int, int, int]] = {}
        # Only cuts that rounding cannot tell from the best one need whole numbers of any size.
        for i in np.flatnonzero(near >= most - 1e-6 * np.maximum(most, 1e-3)).tolist():
            a, b, x, y, key = int(n1[i]), int(n2[i]), int(s1[i]), int(s2[i]), int(movie[i])
            top, bottom = (b * x - a * y) ** 2, a * b
            if (held := best.get(key)) is None or (top * held[1], -int(at[i])) > (held[0] * bottom, -held[2]):
                best[key] = (top, bottom, int(at[i]), i)
        yield batch.take(pa.array([i for *_, i in best.values()]))


def rating_shift_dates(ratings: DataFrame, least: int = LEAST_ROWS) -> DataFrame:
    """The date at which each movie's mean rating shifted most: movieId, shifted_at, n_before, n_after, avg_before, avg_after.

    Of all cuts in time that leave at least `least` valid ratings on each side, the one with the least squared differences
    from the means of the sides. `shifted_at` is the first rating time after it. Movies without such a cut give no row.
    Running sums come from parts of each movie's time, so no task holds a movie, and each part proposes its best cut.
    """
    per_time = valid_ratings(ratings).groupBy("movieId", "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("rating") * 2).cast("bigint")).alias("s"))
    sides = totals_before(per_time, ["movieId"], ["timestamp"], {"n_before": "n", "sum_before": "s"})
    whole = valid_ratings(ratings).groupBy("movieId").agg(F.count(F.lit(1)).alias("n_all"), F.sum((F.col("rating") * 2).cast("bigint")).alias("s_all"))
    cuts = (sides.join(whole, "movieId").withColumns({"n_after": F.col("n_all") - F.col("n_before"), "sum_after": F.col("s_all") - F.col("sum_before")})
            .where((F.col("n_before") >= least) & (F.col("n_after") >= least))
            .select("movieId", F.col("timestamp").alias("shifted_at"), "n_before", "n_after", "sum_before", "sum_after"))
    first = cuts.sortWithinPartitions("movieId").mapInArrow(_best_cuts, _CUTS)
    best = first.groupBy("movieId").applyInArrow(lambda cut: pa.Table.from_batches(_best_cuts(iter(cut.combine_chunks().to_batches()))), _CUTS)
    mean = lambda side: (F.col(f"sum_{side}") / F.col(f"n_{side}") / 2).alias(f"avg_{side}")
    return best.select("movieId", "shifted_at", "n_before", "n_after", mean("before"), mean("after"))
