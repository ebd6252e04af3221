"""Session helpers: the shared working folder and recommended settings.

The library never creates or configures a session on its own; callers own it.
Jobs that must write intermediate or result tables put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), each run in a
fresh sub-folder, so nothing is ever written to a machine-local path and no
earlier output is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins with
# runtime sizes (a side is broadcast only when measured below the broadcast
# threshold; otherwise the join is sort-merge), coalesces small shuffle
# partitions and splits skewed ones, which covers the hot movies and the power
# rater. Shuffle partitions should be set high for the data (for ~100 TB, tens
# of thousands) and left for adaptive execution to coalesce towards the
# advisory size, so that every task's share fits in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Uses ``spark.checkpoint.dir`` (or a folder already set on the context) and
    registers it with the context so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder shared by all executors")
        sc.setCheckpointDir(configured)
    return (configured or sc.getCheckpointDir()).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cinelytics-runs/{name}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet into a fresh folder under the shared checkpoint
    folder and return it read back.

    This cuts the lineage like `DataFrame.checkpoint`, with one computation of
    `df` (an eager checkpoint computes it once to count and again to save) and
    a compressed columnar copy that later stages scan with pruning. A lost
    executor re-reads the files instead of recomputing the plan. The shuffle
    files behind the table are released as soon as it is written, so a job of
    many stages needs the disk of its largest one only.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
