"""Rating features for clustering rating behaviour.

One feature row per distinct (userId, movieId, rating) of movies with a year:
release year, rating and the 19 vocabulary genre flags. The per-movie part
(year and flags) is computed once per catalogue movie and joined to the
de-duplicated ratings, instead of flagging every rating row.

A row's features depend only on its movie and rating. Scaling, indexing and
clustering therefore work on points: one row per distinct movie and rating, with
the number of feature rows it stands for as `weight`. They grow with the catalogue,
not with the ratings; `for_each_rating` hands their results to the rating rows.

Scaling and indexing are MLlib estimators: each fit is one distributed
aggregate whose result (21 minima and maxima; at most 20 distinct values per
feature) is bounded by the number of features, not by the data.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.genres import FLAG_COLUMNS, GENRE_VOCABULARY, genre_flags
from cinelytics.functions.text import release_year
from cinelytics.operators import sql_common as q
from cinelytics.operators.cleaning import clean_ratings, genre_catalogue
from cinelytics.session import stage_table

FEATURE_COLUMNS = ("f_year", "f_rating") + FLAG_COLUMNS
KEY_COLUMNS = ("userId", "movieId", "rating")
# Features with at most this many distinct values are replaced by their index.
MAX_CATEGORIES = 19


def movie_features(movies: DataFrame) -> DataFrame:
    """movieId, f_year and the 19 FLOAT genre flags of movies that have a year."""
    return (genre_catalogue(movies)
            .select("movieId", release_year("title").cast("float").alias("f_year"),
                    *genre_flags("genres", "float"))
            .where(F.col("f_year").isNotNull()))


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """userId, movieId, rating of the clean ratings, each combination once."""
    return clean_ratings(ratings).select(*KEY_COLUMNS).distinct()


def _with_features(rated: DataFrame, movies: DataFrame) -> DataFrame:
    """The columns of `rated` (movieId, rating, ...), then the 21 FLOAT features."""
    return (rated.join(movie_features(movies), "movieId")
            .select(*rated.columns, "f_year", F.col("rating").alias("f_rating"), *FLAG_COLUMNS))


def rating_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """userId, movieId, rating, then the 21 FLOAT features."""
    return _with_features(distinct_ratings(ratings), movies)


RATING_FEATURES_SQL = q.with_(q.CATALOGUE, q.GENRE_CATALOGUE, q.CLEAN_RATINGS) + f"""
SELECT DISTINCT r.userId, r.movieId, r.rating, CAST({q.YEAR.replace('title', 'm.title')} AS FLOAT) AS f_year,
       r.rating AS f_rating, """ + ", ".join(
    f"CAST(list_contains(string_split(m.genres, '|'), '{g}') AS FLOAT) AS {c}"
    for g, c in zip(GENRE_VOCABULARY, FLAG_COLUMNS)) + f"""
FROM clean_ratings r JOIN genre_catalogue m ON r.movieId = m.movieId
WHERE {q.YEAR.replace('title', 'm.title')} IS NOT NULL"""


def _without(df: DataFrame, *dropped: str) -> list[str]:
    return [c for c in df.columns if c not in dropped]


def assemble_features(features: DataFrame) -> DataFrame:
    """The other columns, then features: the 21 features as an ordered DOUBLE array.

    Rows with a null or NaN feature are skipped.
    """
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    arr = F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])
    return features.where(complete).select(*_without(features, *FEATURE_COLUMNS), arr.alias("features"))


_FEATURES = "WITH rf AS (" + RATING_FEATURES_SQL + ")"
_AS_DOUBLE = [f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS]

ASSEMBLE_FEATURES_SQL = _FEATURES + "\nSELECT userId, movieId, rating, [" + ", ".join(_AS_DOUBLE) + "] AS features FROM rf"

_SCALED = [f"CASE WHEN hi{j} = lo{j} THEN 0.5 ELSE ({x} - lo{j}) / (hi{j} - lo{j}) END"
           for j, x in enumerate(_AS_DOUBLE)]
_RANGES = ", ".join(f"min({x}) AS lo{j}, max({x}) AS hi{j}" for j, x in enumerate(_AS_DOUBLE))

MINMAX_SCALE_SQL = (_FEATURES + f", mm AS (SELECT {_RANGES} FROM rf)\n"
                    "SELECT userId, movieId, rating, [" + ", ".join(_SCALED) + "] AS scaled FROM rf, mm")

INDEX_CATEGORICAL_SQL = (
    _FEATURES + f", mm AS (SELECT {_RANGES} FROM rf),\n"
    "s AS (SELECT userId, movieId, rating, " + ", ".join(f"{x} AS s{j}" for j, x in enumerate(_SCALED))
    + " FROM rf, mm),\n"
    "d AS (SELECT " + ", ".join(f"count(DISTINCT s{j}) AS n{j}" for j in range(len(_SCALED))) + " FROM s)\n"
    "SELECT userId, movieId, rating, [" + ", ".join(
        f"CASE WHEN n{j} <= {MAX_CATEGORIES} THEN CAST(dense_rank() OVER (ORDER BY s{j}) - 1 AS DOUBLE) "
        f"ELSE s{j} END" for j in range(len(_SCALED))) + "] AS indexed FROM s, d")


def minmax_scale(assembled: DataFrame, input_col: str = "features") -> DataFrame:
    """The other columns, then scaled: each position rescaled to [0, 1] over all rows.

    A constant position becomes 0.5. The range is divided by itself, so that the ends are exactly 0 and 1.
    """
    positions = [F.col(input_col)[j] for j in range(len(FEATURE_COLUMNS))]
    bounds = assembled.agg(F.array(*map(F.min, positions)), F.array(*map(F.max, positions))).first()
    scaled = [F.lit(0.5) if low == high else (x - F.lit(low)) / F.lit(high - low) for x, low, high in zip(positions, *bounds)]
    return assembled.select(*_without(assembled, input_col), F.array(*scaled).alias("scaled"))


def index_categorical(scaled: DataFrame, input_col: str = "scaled",
                      max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """The other columns, then indexed: positions with at most `max_categories`
    distinct values replaced by their 0-based rank among those values."""
    others = _without(scaled, input_col)
    vec = scaled.select(*others, array_to_vector(input_col).alias("_v"))
    model = VectorIndexer(inputCol="_v", outputCol="_i", maxCategories=max_categories).fit(vec)
    return model.transform(vec).select(*others, vector_to_array("_i").alias("indexed"))


def feature_points(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """movieId, rating, weight, features: one row per distinct movie and rating.

    Written once to the shared checkpoint folder, as the fits of the scaler and
    the indexer and the final transform each read it.
    """
    rated = distinct_ratings(ratings).groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("weight"))
    return stage_table(assemble_features(_with_features(rated, movies)), "feature_points")


def indexed_points(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """movieId, rating, weight, indexed: the whole feature pipeline (features, assemble, scale, index)."""
    return index_categorical(minmax_scale(feature_points(ratings, movies)))


def for_each_rating(points: DataFrame, ratings: DataFrame) -> DataFrame:
    """userId, movieId, rating, then what `points` holds for that movie and rating (all but its weight)."""
    return (distinct_ratings(ratings).join(points, ["movieId", "rating"])
            .select(*KEY_COLUMNS, *_without(points, "movieId", "rating", "weight")))


def scaled_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """userId, movieId, rating, scaled: the features of every rating row, rescaled."""
    return for_each_rating(minmax_scale(feature_points(ratings, movies)), ratings)


def indexed_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """userId, movieId, rating, indexed: the features of every rating row, rescaled and indexed."""
    return for_each_rating(indexed_points(ratings, movies), ratings)
