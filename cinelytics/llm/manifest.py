"""A Merkle manifest of a table: one digest for all rows, one for each group, and a proof for every row.

Leaves are the digests of the rows. In each group's tree, every eight consecutive nodes become one: the digest of their
digests. The roots of the groups are the leaves of a last tree of the same kind. Nodes of a level are rows with their place;
the window over a run of eight gives each its siblings, as lag and lead columns at fixed offsets that are empty beyond the
run, and the first row of the run makes the parent. A run is the largest window, so no task ever holds a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.ordering import rank_within_groups
from cinelytics.session import stage_table

ARITY = 8
# Levels of the tallest tree that places of 64 bits allow.
MOST_LEVELS = 21

PROOF = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    """SHA-256 as lower-case hexadecimal digits."""
    return F.sha2(text, 256)


def row_digest(values: Sequence[Column]) -> Column:
    """The digest of a row: each value with its length in bytes before it, so that no two rows read alike; null as a dash."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof: equal to the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, level: digest(F.concat(level["left"], node, level["right"])))


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Nodes (tree, node, ...) with their place in the tree from 0 on, `at`, and their run of siblings."""
    ranked = rank_within_groups(nodes, ["tree"], [F.col(c) for c in order], "at", rank_type="long")
    return stage_table(ranked.withColumn("at", F.col("at") - 1).withColumn("run", F.floor(F.col("at") / ARITY)), "leaves")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with the digests left and right of them in their run."""
    run = Window.partitionBy("tree", "run").orderBy("at")
    return nodes.withColumns({"left": F.concat(*[F.lag("node", i, "").over(run) for i in range(ARITY - 1, 0, -1)]),
                              "right": F.concat(*[F.lead("node", i, "").over(run) for i in range(1, ARITY)])})


def _trees(leaves: DataFrame) -> DataFrame:
    """The height of each tree: how often its nodes have to be joined until one remains."""
    powers = F.array(*[F.lit(ARITY**i) for i in range(MOST_LEVELS)])
    return stage_table(leaves.groupBy("tree").agg(F.max("at").alias("last")).select("tree", F.size(F.filter(powers, lambda p: p <= F.col("last"))).alias("height")), "trees")


def _levels(leaves: DataFrame, trees: DataFrame) -> list[DataFrame]:
    """The nodes of every level, the leaves first."""
    levels = [leaves]
    for _ in range(trees.agg(F.max("height")).first()[0] or 0):
        first = _with_siblings(levels[-1].select("tree", "at", "run", "node")).where(F.col("at") % ARITY == 0)
        levels.append(stage_table(first.select("tree", F.col("run").alias("at"), F.floor(F.col("run") / ARITY).alias("run"),
                                               digest(F.concat("node", "right")).alias("node")), "nodes"))
    return levels


def _roots(levels: list[DataFrame], trees: DataFrame) -> DataFrame:
    """The last node of each tree: tree, node."""
    found = [nodes.where("at = 0").join(trees.where(F.col("height") == height), "tree").select("tree", "node") for height, nodes in enumerate(levels)]
    return stage_table(_union(found), "roots")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _with_proofs(levels: list[DataFrame], trees: DataFrame, roots: DataFrame) -> DataFrame:
    """The leaves with `proof`, the siblings on the way up. `roots` has tree, subroot and the proof from there on.

    From the top level down, each node adds its siblings to its parent's proof. A tree enters at its own height.
    """
    tops, above = roots.join(trees, "tree"), None
    for height, nodes in reversed(list(enumerate(levels))):
        parts = [nodes.where("at = 0").join(tops.where(F.col("height") == height).drop("height"), "tree")]
        if above is not None:
            step = F.array(F.struct("left", "right"))
            parents = above.select("tree", F.col("at").alias("run"), "subroot", F.col("proof").alias("rest"))
            parts.append(_with_siblings(nodes).join(parents, ["tree", "run"]).withColumn("proof", F.concat(step, "rest")).drop("left", "right", "rest"))
        above = _union(parts) if height == 0 else stage_table(_union(parts), "proofs")
    return above


def manifest(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The manifest of `rows` (id, group, leaf): one row for each with id, leaf, subroot, root and proof.

    `leaf` is the row's digest, as of `row_digest`; `group` a string or null. A group's leaves ascend by id, nulls first;
    groups by the bytes of their names, null first. `subroot` is the digest of the group, `root` that of the table, and `proof`
    the digests left and right of the way from leaf to root, level by level, for `folded`. Columns named in `keep` are
    passed on. Rows that come twice are two leaves. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    leaves = _placed(rows.select(tree.alias("tree"), "id", F.col("leaf").alias("node"), *keep), ["id", "node"])
    trees = _trees(leaves)
    levels = _levels(leaves, trees)
    groups = _placed(_roots(levels, trees).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"])
    top = _trees(groups)
    top_levels = _levels(groups, top)
    root = _roots(top_levels, top)
    end = root.select("tree", F.col("node").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    named = _with_proofs(top_levels, top, end).select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "proof")
    whole = root.first()
    return _with_proofs(levels, trees, named).select("id", F.col("node").alias("leaf"), "subroot",
                                                     F.lit(whole.node if whole else None).cast("string").alias("root"), "proof", *keep)
