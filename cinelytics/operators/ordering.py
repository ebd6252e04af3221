"""Exact ordering helpers that never gather a whole group in one task.

`Window.partitionBy(g).orderBy(...)` sends every row of a group to one task.
When a group can hold a large share of the data (a cluster of movies, a power
rater's candidates), these helpers give the same answer with bounded tasks:

* `rank_within_groups` range-partitions the rows on (group, order), so a large
  group spans many tasks; it numbers rows inside each (partition, group) block
  and adds the number of rows of the same group in earlier partitions. The
  range-partitioned rows are written out first, so the partition each row sits
  in is fixed data, identical in both uses and after any task retry.
* `totals_before` does the same for sums: what a group's rows before each row add up to.
* `top_n_per_group` keeps the n best rows per (group, salt) first, then per
  group; the second step sees at most salts x n rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.session import stage_table

# Salt buckets for two-level top-n.
TOP_N_SALTS = 16


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                       rank_col: str = "rank", partitions: int | None = None, rank_type: str = "int") -> DataFrame:
    """Add `rank_col`: the exact 1-based row number of each row within its group. Groups of over two billion rows need a long."""
    spark = df.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(g) for g in group_cols]
    ranged = stage_table(df.repartitionByRange(p, *groups, *order_cols)
                         .withColumn("_part", F.spark_partition_id()), "ranked")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *group_cols).orderBy(*order_cols)))
    counts = ranged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_part", *group_cols])
            .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast(rank_type))
            .drop("_part", "_local", "_offset"))


def totals_before(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], sums: dict[str, str],
                  partitions: int | None = None) -> DataFrame:
    """Add sums over the rows of the same group that come before each row, 0 for the first.

    `sums` names each new column and the column it adds up; `order_cols` must tell the rows of a group apart.
    """
    p = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage_table(df.repartitionByRange(p, *group_cols, *order_cols).withColumn("_part", F.spark_partition_id()), "running-totals")
    before = lambda by, order: Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    parts = ranged.groupBy("_part", *group_cols).agg(*[F.sum(column).alias(f"_{name}") for name, column in sums.items()])
    earlier = parts.select("_part", *group_cols, *[sum_before(f"_{name}", before(group_cols, ["_part"])).alias(f"_{name}") for name in sums])
    local = ranged.withColumns({name: sum_before(column, before(["_part", *group_cols], order_cols)) for name, column in sums.items()})
    return (local.join(earlier, ["_part", *group_cols])
            .withColumns({name: F.col(name) + F.col(f"_{name}") for name in sums}).drop("_part", *[f"_{name}" for name in sums]))


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int,
                    salt_col: str, rank_col: str = "rank", salts: int = TOP_N_SALTS) -> DataFrame:
    """Keep the n first rows of each group in `order_cols` order, numbered 1..n."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salts)))
    first = (salted.withColumn("_r", F.row_number().over(
        Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols))).where(F.col("_r") <= n))
    return (first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)))
            .where(F.col(rank_col) <= n).drop("_salt", "_r"))


def first_free_ranks(taken: DataFrame, group_cols: Sequence[str], n: int) -> DataFrame:
    """The n smallest ranks (1, 2, ...) of each group that `taken` (group_cols, rank; distinct) does not hold:
    group_cols, position (1 to n), rank.

    With a group's taken ranks numbered i = 1, 2, ..., exactly rank - i free ranks lie below each of them. So the
    j-th free rank is j plus the number of taken ranks with rank - i < j: one aggregate, and no list of candidates.
    A group without a row in `taken` gives none.
    """
    numbered = rank_within_groups(taken, group_cols, [F.col("rank")], "_i")
    free_below = F.col("rank") - F.col("_i")
    ranks = F.array(*[F.count_if(free_below < j) + j for j in range(1, n + 1)]).cast("array<int>")
    return (numbered.groupBy(*group_cols).agg(ranks.alias("_free"))
            .select(*group_cols, F.posexplode("_free").alias("_before", "rank"))
            .select(*group_cols, (F.col("_before") + 1).alias("position"), "rank"))
