"""The current-ratings table: one stored row per user and movie, and the batches merged since it was stored.

Merging a batch appends its latest clean rating per (userId, movieId) under ``<path>/log=<g>/batch=<id>/``.
`fold` reduces the stored table and that log to a new stored table, in a fresh folder, and later batches go to a
new log, g + 1. Reading takes the latest table and its log only, so its cost does not grow with the history.

The reduction keeps the greatest (timestamp, rating) per key. It is associative, commutative and idempotent, so:

* batches may arrive in any split and any order;
* a replayed batch (a retried job, a restarted stream) changes nothing, also after a fold;
* no file is ever rewritten or deleted. A fold counts from the moment that it is listed in ``<path>/folds``.

One job at a time may merge or fold.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators.cleaning import clean_ratings
from cinelytics.operators.quality import current_ratings
from cinelytics.sources.tables import ddl, typed


class CurrentRatingsLog:
    """The current-ratings table at `path`: merge batches into it, fold them, read it."""
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, folder: str, schema: str) -> DataFrame:
        """The rows of a folder; none if nothing was written there yet."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _latest_fold(self) -> tuple[int, str]:
        """Number of folds so far, and the folder of the table that the last one stored."""
        last = self._read("folds", "generation int, folder string").agg(F.max(F.struct("generation", "folder"))).first()[0]
        return tuple(last) if last else (0, "table=none")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one batch of rating rows (dirty rows are skipped)."""
        reduced = current_ratings(typed(batch, "ratings"))
        reduced.write.mode("append").parquet(f"{self.path}/log={self._latest_fold()[0]}/batch={int(batch_id)}")

    def merge_split(self, ratings: DataFrame, batch: F.Column) -> None:
        """Upsert many batches in one job: `batch` gives each row's batch id.

        The rows are reduced per (batch, userId, movieId) in one shuffle and
        written under one folder per batch; the same as merging the batches one
        at a time, with one scan of the input instead of one per batch.
        """
        rows = typed(ratings, "ratings").withColumn("batch", batch.cast("bigint"))
        reduced = (clean_ratings(rows).where(F.col("batch").isNotNull())
                   .groupBy("batch", "userId", "movieId")
                   .agg(F.max(F.struct("timestamp", "rating")).alias("latest"))
                   .select("batch", "userId", "movieId", "latest.rating", "latest.timestamp"))
        reduced.write.mode("append").partitionBy("batch").parquet(f"{self.path}/log={self._latest_fold()[0]}")

    def current(self) -> DataFrame:
        """userId, movieId, rating, timestamp: one row per key, latest value."""
        generation, folder = self._latest_fold()
        parts = [typed(self._read(part, ddl("ratings")), "ratings") for part in (folder, f"log={generation}")]
        return current_ratings(parts[0].unionByName(parts[1]))

    def fold(self) -> DataFrame:
        """Store the current table with one row per key, and return it as stored."""
        generation, folder = self._latest_fold()[0] + 1, f"table={uuid.uuid4().hex}"
        self.current().write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        listed = self.spark.range(1).select(F.lit(generation).alias("generation"), F.lit(folder).alias("folder"))
        listed.write.mode("append").parquet(f"{self.path}/folds")
        return typed(self._read(folder, ddl("ratings")), "ratings")

    def snapshot(self, target: str) -> None:
        """Write the reduced current table to `target` (a new folder)."""
        self.current().write.mode("errorifexists").parquet(target)
