"""Spelling variants against every pair of words compared letter by letter."""

import random

import pytest

from cinelytics.llm import spelling


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start + 1:] == b[start + 1:] if len(a) == len(b) else a[start:] == b[start + 1:])


def plain(count):
    near = {w: [v for v in count if abs(len(v) - len(w)) < 2 and one_apart(v, w)] for w in count}
    best = {w: min(near[w], key=lambda v: (-count[v], v)) for w in count if near[w]}
    form = {w: v for w, v in best.items() if count[v] >= 10 * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), count[form[w]] if w in form else None) for w, n in count.items()}


@pytest.mark.parametrize("part_words, index_words", [(spelling.PART_WORDS, spelling.INDEX_WORDS), (20, 1)])
def test_matches_plain_comparison(spark, monkeypatch, part_words, index_words):
    # Made-up words: variants of a few, with repeated letters, accents and a very long one.
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    rng = random.Random(6)
    bases = ["aaaaaaa", "abababab", "straßeñ", "conduct", "conductor", "x" * 300, "äußerste", "misspelled"]
    words = set(bases)
    for _ in range(900):
        w = rng.choice(sorted(words))
        i = rng.randrange(len(w) + 1)
        w = rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("abxé") + w[i:], w[:i] + rng.choice("abxé") + w[i + 1:]])
        words |= {w} if len(w) >= 7 else set()
    count = {w: rng.choice([2, 3, 20, 30, 300, 4000]) for w in words}
    table = spark.createDataFrame(sorted(count.items()), "word string, n long").selectExpr("*", "1 AS half", "2 AS form").repartition(3)
    found = spelling.group_variants(table).collect()
    assert len(found) == len(count) and {tuple(r) for r in found} == plain(count)


def test_words_and_counts(spark):
    texts = [None, "", "Conduct conduct CONDUCT short", "Ünicode-Überall überall7überall", "Überall " * 3, "İstanbul", "Conduct conduct CONDUCT short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS word", "2 AS n")
    found = {tuple(r) for r in spelling.vocabulary(spelling.occurrences(docs)).collect()}
    assert found == {("conduct", 6), ("Überall", 4), ("überall", 2)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_variants(spelling.vocabulary(spelling.occurrences(docs))).collect() == []
