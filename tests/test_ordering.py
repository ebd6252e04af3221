"""Distributed rank, salted top-n and all-user recommendations against brute force."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from cinelytics.operators.ordering import rank_within_groups, top_n_per_group


def test_rank_within_groups_spans_partitions(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice([0, 0, 0, 1, 2]), i, rnd.randint(0, 20)) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, id int, score int")
    got = rank_within_groups(df, ["g"], [F.desc("score"), F.asc("id")], partitions=7).collect()
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want.update({(g, r[1]): i + 1 for i, r in enumerate(ordered)})
    assert {(r.g, r.id): r["rank"] for r in got} == want


def test_top_n_per_group_with_a_hot_group(spark):
    rnd = random.Random(2)
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 30), i, rnd.randint(0, 9)) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, id int, score int")
    got = top_n_per_group(df, ["g"], [F.desc("score"), F.asc("id")], 3, salt_col="id", salts=4).collect()
    want = set()
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        want |= {(g, r[1], i + 1) for i, r in enumerate(ordered)}
    assert {(r.g, r.id, r["rank"]) for r in got} == want


def _brute_force(assignments, rated, n):
    """Both lists per user from the definition: every peer row counts its weight."""
    weight = defaultdict(int)
    last = {}
    for u, m, r, p in assignments:
        weight[(u, p)] += 1
        if u not in last or (m, r) > last[u][0]:
            last[u] = ((m, r), p)
    out = {}
    for u, (_, c) in last.items():
        cnt, tot = defaultdict(int), defaultdict(float)
        for v, m, r in rated:
            w = weight.get((v, c), 0)
            if v != u and w:
                cnt[m] += w
                tot[m] += w * r
        mw = sorted(cnt, key=lambda m: (-cnt[m], m))[:n]
        tr = sorted(cnt, key=lambda m: (-tot[m] / cnt[m], m))[:n]
        out[(u, "most_watched")] = [(m, float(cnt[m])) for m in mw]
        out[(u, "top_rated")] = [(m, tot[m] / cnt[m]) for m in tr]
    return out
