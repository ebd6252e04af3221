"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.skew import join_by_key
from cinelytics.session import stage_table


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """`pairs` (node, other) with the smallest of each node and its others as `low`."""
    lowest = stage_table(pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"),
                                                   F.count(F.lit(1)).alias("n")), "lowest-neighbours")
    return join_by_key(pairs, lowest, ["node"], "n")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of `edges` (a, b): node, component (its smallest node).

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Paths halve in every turn, so there are about
    as many turns as the longest path has binary digits, and a table never outgrows the edges.
    Nodes that only have edges to themselves are left out.
    """
    tidy = lambda node, other: (F.greatest(node, other).alias("node"), F.least(node, other).alias("other"))
    edges = stage_table(edges.where("a <> b").select(*tidy(F.col("a"), F.col("b"))).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("other").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        edges = stage_table(_to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
                            .distinct(), "edges")
        joined = _to_smallest(edges)
        edges = stage_table(joined.select(F.explode(F.array(F.struct("node", F.col("low").alias("other")),
                                                            F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("e"))
                            .select("e.*").where("node <> other").distinct(), "edges")
