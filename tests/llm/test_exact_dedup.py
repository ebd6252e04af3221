"""Exact deduplication against a dictionary of texts."""

import hashlib
import re

import numpy as np

from cinelytics.llm import exact_dedup


def brute_force(rows):
    lower = {d: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for d, t in rows}
    groups = {}
    for d, t in lower.items():
        groups.setdefault(t, []).append(d)
    return {(d, max(groups[t]), len(groups[t]), d == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for d, t in lower.items()}


def test_matches_dictionary(spark):
    texts = [None, "", " ", "É", "é", "same", "SAME", "x" * 100_000, "X" * 100_000, *["often"] * 400, *(f"text {i % 150}" for i in range(300))]
    rows = [(5 * i - 40, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS digest", "2 AS n", "3 AS keep_id").repartition(4)
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == brute_force(rows)


def test_texts_with_one_fingerprint(spark, monkeypatch):
    # With 8 fingerprints, different texts share them and must be told apart by their bytes.
    monkeypatch.setattr(exact_dedup, "COMPARED_ROWS", 5)
    rows = [(i, t) for i, t in enumerate([None, "", *(f"Text {i % 17}" for i in range(60)), *(f"text {i % 17}" for i in range(20))])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, fingerprint_bits=3).collect()} == brute_force(rows)


def test_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "A")], "doc_id long, text string")
    found = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect())
    assert found == [(1, 3, 3, False), (1, 3, 3, False), (2, 2, 1, True), (3, 3, 3, True)]


def test_texts_stay_out_of_the_hashes(spark):
    docs = spark.createDataFrame([(1, "long text " * 1000)], "doc_id long, text string")
    hashes = exact_dedup.hash_texts(exact_dedup.keyed_texts(docs))
    assert hashes.columns == ["doc_id", "text_key", "fingerprint", "digest"]
    assert sum(len(v) for v in hashes.first() if isinstance(v, (bytes, bytearray))) == 48


def test_only_likely_texts_move(spark):
    texts = exact_dedup.keyed_texts(spark.range(2000).selectExpr("id AS doc_id", "concat('text ', id) AS text"))
    likely = exact_dedup.likely_texts(texts, texts.where("doc_id % 100 = 7").select("text_key"))
    found = {r.doc_id for r in likely.collect()}
    assert found >= set(range(7, 2000, 100)) and len(found) < 25
    assert "hashpartitioning" not in likely._jdf.queryExecution().executedPlan().toString()


def test_texts_are_picked_without_a_shuffle_of_all(spark):
    # However large the table of keys, the texts of single documents stay in their tasks.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        test_only_likely_texts_move(spark)
        rows = [(i, f"Text {i % 90}") for i in range(100)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == brute_force(rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    parts = []
    for _ in range(5):
        values, counts = np.unique(rng.integers(0, 2**58, 2000, dtype=np.uint64) // np.uint64(2**40), return_counts=True)
        packed = exact_dedup.build_filter(values, counts, 5)
        read = exact_dedup.read_filter(len(values), 0, 5, *packed)
        assert (read[0] == values).all() and (read[1] == counts).all()
        parts.append(read)
    values, counts = exact_dedup.merge_counts(parts)
    expected = np.unique(np.concatenate([np.repeat(v, c) for v, c in parts]), return_counts=True)
    assert (values == expected[0]).all() and (counts == expected[1]).all()
