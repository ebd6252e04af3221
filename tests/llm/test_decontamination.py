"""Benchmark search against a comparison of every item with every document."""

import random
import re

from cinelytics.llm import decontamination
from cinelytics.llm.decontamination import contained_items, without_items


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs(words, n):
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def containment(doc, item):
    """The part of an item's runs of five words, or of all its words if they are fewer, that a document has."""
    words = words_of(item)
    own = runs(words, min(5, len(words)))
    return len(own & runs(words_of(doc), min(5, len(words)))) / len(own)


def made_up_tables():
    # Texts made up for the test: items of 1 to 400 words, documents with whole, partial and edited ones.
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(("ka", "lo", "mi")) + rng.choice("abcdefghij") * rng.randrange(1, 5) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 3, 5, 6, 9, 15, 20, 30, 50, 90, 150, 400])]
    items += [(90, None), (91, " "), (92, items[5][1]), (None, text(10))]
    docs = [(-1, None), (-2, ""), (-3, items[1][1].upper()), (-4, text(20_000) + " " + items[8][1])]
    for i in range(200):
        words = rng.choice(items[2:12])[1].split()
        begin = rng.randrange(0, 1 + len(words) // 3)
        part = words[begin:] if rng.random() < 0.6 else words
        if rng.random() < 0.4:
            part = list(part)
            part[rng.randrange(len(part))] = "edited"
        docs.append((i, "\n".join([text(rng.randrange(0, 200)), " ".join(part), text(rng.randrange(0, 50))])))
    return docs, items


def test_matches_all_pairs(spark):
    rows, items = made_up_tables()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS hash").repartition(4)
    table = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 AS doc_id")
    expected = {(d, i): containment(t, u) for d, t in rows for i, u in items if i is not None and words_of(u)}
    expected = {k: v for k, v in expected.items() if v >= 0.8}
    found = {(r.doc_id, r.item_id): r.containment for r in contained_items(docs, table).collect()}
    assert found == expected
    left = without_items(docs, table)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {d for d, _ in rows} - {d for d, _ in expected}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert contained_items(none, items).collect() == [] == contained_items(docs, items).collect()
    assert without_items(docs, items).count() == 1


def test_short_items_inside_long_documents(spark):
    docs = spark.createDataFrame([(1, "so it was " * 2000 + "The Blue door\nstood open"), (2, "the blue, door"), (3, "blue door"), (4, "the blue door")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "the blue door"), (2, "Open"), (3, "door stood open wide")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.containment) for r in contained_items(docs, items).collect()} == {(1, 1, 1.0), (4, 1, 1.0), (1, 2, 1.0)}


def test_a_shared_phrase_brings_up_no_items(spark, monkeypatch):
    """Made-up items that all begin with one instruction, and documents that hold nothing but that of them."""
    phrase = "choose the best of the four answers below "
    items = [(i, phrase + " ".join(f"w{i}x{k}" for k in range(12 if i % 2 else 300))) for i in range(100)]
    docs = [(i, f"page {i} says " + phrase + f"and ends {i}") for i in range(50)] + [(99, "see " + items[7][1]), (98, items[8][1])]
    stored = {}
    stage = decontamination.stage_table
    monkeypatch.setattr(decontamination, "stage_table", lambda df, name: stored.setdefault(name, stage(df, name)))
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(99, 7), (98, 8)}
    assert stored["possible-items"].count() == 2
