"""The manifest against trees built in plain Python."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from cinelytics.llm.manifest import folded, manifest, row_digest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf the digests left and right of its way up."""
    proofs, nodes, under = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf].append(("".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])))
        nodes, under = [h(*nodes[r[0]:r[-1] + 1]) for r in runs], [[leaf for i in r for leaf in under[i]] for r in runs]
    return nodes[0], proofs


def plain(rows):
    groups = {}
    for id_, group, leaf in rows:
        groups.setdefault(group, []).append((id_ is not None, id_ or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    root, tops = tree([t[0] for t in trees])
    return sorted((id_ if known else None, leaf, t[0], root, tuple(p + top)) for g, t, top in zip(names, trees, tops)
                  for (known, id_, leaf), p in zip(sorted(groups[g]), t[1])) if None not in (r[0] for r in rows) else None


def test_matches_plain_trees(spark):
    rng = random.Random(3)
    sizes = {"hot": 600, None: 65, "": 64, "é": 9, "zz": 8, "one": 1} | {f"g{i}": 2 for i in range(9)}
    ids = rng.sample(range(10_000), sum(sizes.values()))
    rows = [(ids.pop(), group, h(str(rng.random()))) for group, n in sizes.items() for _ in range(n)]
    rows += rows[:5]  # rows that came twice are leaves of their own
    table = spark.createDataFrame(rows, "id long, group string, leaf string").selectExpr("*", "1 AS at", "id AS kept", "2 AS tree").repartition(5)
    found = manifest(table, ["kept"])
    assert sorted((r.id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found.collect()) == plain(rows)
    assert found.where((F.col("kept") != F.col("id")) | (folded(F.col("leaf"), F.col("proof")) != F.col("root"))).isEmpty()
    assert found.where(folded(F.lit(h("other")), F.col("proof")) == F.col("root")).isEmpty()


def test_one_row_is_its_own_root(spark):
    row = manifest(spark.createDataFrame([(None, None, "ab")], "id long, group string, leaf string")).first()
    assert (row.subroot, row.root, row.proof) == ("ab", "ab", [])


def test_row_digest(spark):
    docs = spark.createDataFrame([(1, "é", None), (None, "", "a:1")], "n long, a string, b string")
    assert [r[0] for r in docs.select(row_digest([F.col("n"), F.col("a"), F.col("b")])).collect()] == [h("1:1", "2:é", "-"), h("-", "0:", "3:a:1")]


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], "id long, group string, leaf string")).collect() == []
