"""Finds catalogue entries that are the same film, and brings their ratings together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.text import release_year
from cinelytics.operators.components import connected_components
from cinelytics.session import stage_table


def resolve_duplicate_movies(movies: DataFrame, links: DataFrame) -> DataFrame:
    """movieId, filmId, entries for every movies row: the smallest movieId of its film and the film's number of rows.

    Entries are one film if they share a tmdbId, or a title with a year in it (white space aside), directly or
    through other entries. Links of unknown movies and null ids join nothing.
    """
    title = F.trim(F.regexp_replace("title", r"(?U)\s+", " "))
    by_title = movies.where(release_year("title").isNotNull()).select("movieId", F.concat(F.lit("title "), title).alias("key"))
    by_link = (links.where("tmdbId is not null").join(movies.select("movieId").distinct(), "movieId", "left_semi")
               .select("movieId", F.concat(F.lit("tmdb "), F.col("tmdbId").cast("string")).alias("key")))
    keys = stage_table(by_title.unionByName(by_link), "film_keys")
    first = keys.groupBy("key").agg(F.min("movieId").alias("b"))
    films = connected_components(keys.join(first, "key").select(F.col("movieId").alias("a"), "b"))
    entries = stage_table(movies.select("movieId").join(films.withColumnRenamed("node", "movieId"), "movieId", "left")
                          .select("movieId", F.coalesce("component", "movieId").alias("filmId")), "films")
    return entries.join(entries.groupBy("filmId").agg(F.count(F.lit(1)).alias("entries")), "filmId").select("movieId", "filmId", "entries")


def ratings_by_film(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """All ratings rows with the movieId of their film. Ids outside the catalogue stay as they are."""
    renamed = films.where("filmId <> movieId").select("movieId", "filmId").distinct()
    return (ratings.join(renamed, "movieId", "left")
            .select("userId", F.coalesce("filmId", "movieId").alias("movieId"), "rating", "timestamp"))
