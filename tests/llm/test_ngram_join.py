"""The similarity join against a comparison of every pair."""

import random
import re

import pytest

from cinelytics.llm import ngram_join


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5
                        else {tuple(words)} if words else set())
    component = {d: d for d in sets}

    def root(d):
        while component[d] != d:
            d = component[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {(d, len(sets[d]), root(d)) for d in ids}


def made_up_rows():
    """Texts made up for the test: families of edited copies, a shared passage, short and odd ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d e", "A b c d e", "a b c d e f g h", "a b c d e f g h i",
             "x" * 5000, "é b c d e", "É b c d e"]
    for size in (8, 30, 60, 200):
        for _ in range(3):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for _ in range(12):
                copy = list(base)
                for _ in range(rng.randrange(0, 1 + size // 25)):
                    copy[rng.randrange(len(copy))] = word()
                if rng.random() < 0.3:
                    copy = copy[:int(size * rng.uniform(0.7, 1))]
                texts.append((" ", "\n", "  ")[rng.randrange(3)].join(copy))
                base = copy if rng.random() < 0.2 else base
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(5, 30))]) for _ in range(60)]
    rng.shuffle(texts)
    return [(10 + 3 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("task_shingles", [ngram_join.TASK_SHINGLES, 400])
def test_components_match_all_pairs(spark, task_shingles):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "'x' AS band").repartition(5)
    found = ngram_join.similar_documents(docs, task_shingles)
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_empty_table(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
