"""Row-level cleaning rules shared by all queries.

* Catalogue: movies rows with no null field.
* Clean ratings: ratings rows with no null field and a rating that is not NaN.
  Out-of-range values (0, 45, ...) are kept; only the quarantine query rejects them.
* Clean tags: tags rows with no null field (an empty tag string is not null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.text import has_real_genres


def no_null_field(df: DataFrame) -> F.Column:
    """True when no column of the row is null.

    Spelled as one IS NOT NULL per column (rather than `na.drop`) so that each
    test reaches the Parquet reader as a pushed filter.
    """
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def catalogue(movies: DataFrame) -> DataFrame:
    """Movies rows with no null field."""
    return movies.where(no_null_field(movies))


def genre_catalogue(movies: DataFrame) -> DataFrame:
    """Catalogue movies whose whole genre value is not a placeholder."""
    return catalogue(movies).where(has_real_genres("genres"))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings rows with no null field and a rating that is not NaN."""
    return ratings.where(no_null_field(ratings) & ~F.isnan("rating"))


def clean_tags(tags: DataFrame) -> DataFrame:
    """Tags rows with no null field."""
    return tags.where(no_null_field(tags))
