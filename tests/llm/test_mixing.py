"""Source mixing: targets against a plain calculation, and the laws of dependent rounding."""

import re

from cinelytics.llm.mixing import mix_sources


def plain_targets(rows):
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * rate > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * rate for s in open_}, sizes
        target |= {s: 2 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    return target, sizes


def test_sources_meet_their_targets(spark):
    rows = [(i, f"s{i % 7}" if i % 3 else "big", "word " * (i * 37 % 90)) for i in range(3000)]
    rows += [(9000, None, "only one here"), (9001, "Z", None), (9002, "é", ""), (9003, "big", "long " * 5000), (9004, "", "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS size", "2 AS target", "3 AS id").repartition(3)
    found = mix_sources(docs).collect()
    targets, sizes = plain_targets(rows)
    source, taken = {r[0]: r[1] for r in rows}, {}
    assert len(found) == len(rows)
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]] and abs(r.target - targets[source[r.doc_id]]) < 1e-6 * max(1, r.target)
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 2
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    for s, words in taken.items():
        largest = max(r["size"] for r in found if source[r.doc_id] == s)
        assert abs(words - targets[s]) <= largest
    assert {tuple(r) for r in found} == {tuple(r) for r in mix_sources(docs.repartition(5)).collect()}


def test_repeated_rows_are_one_document(spark):
    rows = [(i, f"s{i % 2}", "word " * (i % 9 + 1)) for i in range(60)]
    once, twice = (spark.createDataFrame(r, "doc_id long, source string, text string") for r in (rows, rows + rows[::2] * 2))
    assert sorted(map(tuple, mix_sources(twice).collect())) == sorted(map(tuple, mix_sources(once).collect()))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
