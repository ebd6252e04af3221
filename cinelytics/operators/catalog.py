"""Catalogue-derived tables: genre rows, release years, genre vocabulary and flags.

All of these are narrow transformations of the movies table (one scan, no
shuffle) except `genre_list`, which de-duplicates labels with a partial
aggregation before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.genres import FLAG_COLUMNS, GENRE_VOCABULARY, genre_flags
from cinelytics.functions.text import genre_labels, release_year, title_before_year
from cinelytics.operators import sql_common as q
from cinelytics.operators.cleaning import catalogue, genre_catalogue


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per catalogue movie and genre label: movieId, title, genre.

    Movies whose whole genre value is a placeholder are left out; labels are
    kept exactly as written, so empty and repeated labels give rows too.
    """
    return genre_catalogue(movies).select(
        "movieId", "title", F.explode(genre_labels("genres")).alias("genre"))


MOVIE_GENRES_SQL = q.with_(q.CATALOGUE, q.GENRE_CATALOGUE, q.MOVIE_GENRES) + \
    "SELECT movieId, title, genre FROM movie_genres"


def movie_years(movies: DataFrame) -> DataFrame:
    """Each catalogue movie with its release year and the title cut before it."""
    return catalogue(movies).select(
        "movieId",
        title_before_year("title").alias("title"),
        "genres",
        release_year("title").alias("year"),
    )


MOVIE_YEARS_SQL = q.with_(q.CATALOGUE, q.MOVIE_YEARS) + \
    "SELECT movieId, title, genres, year FROM movie_years"


def title_years(movies: DataFrame) -> DataFrame:
    """movieId, raw title, year for each catalogue movie."""
    return catalogue(movies).select("movieId", "title", release_year("title").alias("year"))


TITLE_YEARS_SQL = q.with_(q.CATALOGUE) + f"SELECT movieId, title, {q.YEAR} AS year FROM catalogue"


def stripped_titles(movies: DataFrame) -> DataFrame:
    """movieId, raw title, stripped title (cut before the first "(YYYY)")."""
    return catalogue(movies).select("movieId", "title", title_before_year("title").alias("stripped_title"))


STRIPPED_TITLES_SQL = q.with_(q.CATALOGUE) + \
    f"SELECT movieId, title, {q.STRIPPED_TITLE} AS stripped_title FROM catalogue"


def genre_list(movies: DataFrame) -> DataFrame:
    """Sorted distinct genre labels of the catalogue (binary order)."""
    return movie_genres(movies).select("genre").distinct().orderBy("genre")


GENRE_LIST_SQL = q.with_(q.CATALOGUE, q.GENRE_CATALOGUE, q.MOVIE_GENRES) + \
    "SELECT DISTINCT genre FROM movie_genres ORDER BY genre"


def genre_multi_hot(movies: DataFrame, dtype: str = "int") -> DataFrame:
    """One row per non-placeholder catalogue movie with a 0/1 flag per vocabulary genre."""
    return genre_catalogue(movies).select("movieId", *genre_flags("genres", dtype))


GENRE_MULTI_HOT_SQL = q.with_(q.CATALOGUE, q.GENRE_CATALOGUE) + "SELECT movieId, " + ", ".join(
    f"CAST(list_contains(string_split(genres, '|'), '{g}') AS INTEGER) AS {c}"
    for g, c in zip(GENRE_VOCABULARY, FLAG_COLUMNS)
) + " FROM genre_catalogue"
