"""The fixed genre vocabulary used for feature flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelytics.functions.text import genre_labels

# The 19 genre labels of the catalogue vocabulary, in feature order.
GENRE_VOCABULARY = (
    "Adventure", "Animation", "Children", "Comedy", "Fantasy", "Romance", "Action",
    "Crime", "Thriller", "Mystery", "Horror", "Drama", "War", "Western", "Sci-Fi",
    "Musical", "Film-Noir", "IMAX", "Documentary",
)


def flag_column(label: str) -> str:
    """Column name of a genre flag: g_ plus the lower-case label, '-' as '_'."""
    return "g_" + label.lower().replace("-", "_")


FLAG_COLUMNS = tuple(flag_column(g) for g in GENRE_VOCABULARY)


def genre_flags(genres: Column | str, dtype: str = "int") -> list[Column]:
    """One 0/1 column per vocabulary genre; exact, case-sensitive label match."""
    labels = genre_labels(genres)
    return [F.array_contains(labels, g).cast(dtype).alias(flag_column(g)) for g in GENRE_VOCABULARY]
