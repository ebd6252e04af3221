"""Readers for the movie, rating and request tables.

Tables are stored one per Parquet dataset under a data folder, named after the
table (``movies.parquet``, ``ratings.parquet``, ...). Columns are bound by name
and cast to fixed types, so an export with 32-bit ids reads the same as one
with 64-bit ids; Catalyst drops the casts when the types already match, and the
projection lets column pruning reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed column types of every table.
SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "movies": (("movieId", "bigint"), ("title", "string"), ("genres", "string")),
    "ratings": (("userId", "bigint"), ("movieId", "bigint"), ("rating", "float"), ("timestamp", "bigint")),
    "tags": (("userId", "bigint"), ("movieId", "bigint"), ("tag", "string"), ("timestamp", "bigint")),
    "links": (("movieId", "bigint"), ("imdbId", "bigint"), ("tmdbId", "bigint")),
    "watch_groups": (("group_id", "bigint"), ("userId", "bigint")),
    "user_pairs": (("pair_id", "bigint"), ("user1", "bigint"), ("user2", "bigint")),
    "title_searches": (("search_id", "bigint"), ("keyword", "string"), ("searched_at", "bigint")),
    "activity_feed": (("event_id", "bigint"), ("batch_id", "bigint"), ("delivered_at", "bigint"), ("action", "string"), ("userId", "bigint"),
                      ("movieId", "bigint"), ("rating", "float"), ("tag", "string"), ("timestamp", "bigint")),
}


def ddl(name: str) -> str:
    """The table's schema as a DDL string, for readers that need one."""
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def typed(df: DataFrame, name: str) -> DataFrame:
    """Select the table's columns by name with their fixed types.

    A value that does not convert becomes null (and the row then fails the
    cleaning rules) instead of failing the job.
    """
    return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in SCHEMAS[name]])


def table_path(data_dir: str, name: str) -> str:
    """Path of one table's Parquet dataset in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``<data_dir>/<name>.parquet`` with its fixed types."""
    return typed(spark.read.parquet(table_path(data_dir, name)), name)


@dataclass(frozen=True)
class Tables:
    """Lazy accessors for the tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def movies(self) -> DataFrame:
        return self.read("movies")

    @property
    def ratings(self) -> DataFrame:
        return self.read("ratings")

    @property
    def tags(self) -> DataFrame:
        return self.read("tags")

    @property
    def links(self) -> DataFrame:
        return self.read("links")

    @property
    def watch_groups(self) -> DataFrame:
        return self.read("watch_groups")

    @property
    def user_pairs(self) -> DataFrame:
        return self.read("user_pairs")

    @property
    def title_searches(self) -> DataFrame:
        return self.read("title_searches")

    @property
    def activity_feed(self) -> DataFrame:
        return self.read("activity_feed")
