"""Personal data against the same patterns in Python, and terms that reveal an entity."""

import random
import re

from pyspark.sql import functions as F

from cinelytics.llm.disclosure import find_personal_data, generalise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def brute_force(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_matches_plain_patterns(spark):
    # Addresses and numbers made up for the test, cut and joined at random.
    rng = random.Random(4)
    pieces = ["a.b@c.de", "x@y", "@", "_q@r.s-t.u", "é", "😀", " ", "-", "\n", ".", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.02.3.255",
              "4111 1111 1111 1111", "4111-1111-1111-1111", "5500000000000004", "79927398713", "+1 (212) 555-0100", "+49 30 1234567", "+", "(", "7", "12", "word"]
    texts = [None, "", "1" * 30_000, "a" * 30_000, "a@" * 3000, "1 " * 5000, "1.2.3.4" * 300, "1.2.3." + "9" * 39, "1.2.3." + "0" * 40 + "255", "1.2.3.256"] + ["".join(rng.choices(pieces, k=rng.randrange(1, 12))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS spans", "2 AS term").repartition(4)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"] for r in find_personal_data(docs).collect()}
    assert found == {i: brute_force(t) for i, t in enumerate(texts)}


def test_terms_that_reveal_an_entity(spark):
    # A made-up person whose nickname stands next to the address in many texts, and once alone.
    filler = lambda i: " ".join(f"{chr(97 + i % 26)}{chr(97 + j)}word" for j in range(12))
    texts = [f"{filler(i)} Zorblat writes from zb@mail.example {filler(i + 1)}" for i in range(20)]
    texts += ["Seen today: zorblat, again", *(f"{filler(i)} the writes from here" for i in range(2000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(docs).join(docs, "doc_id").withColumn("clean", generalise(F.col("text"), F.col("spans")))
    rows = {r.doc_id: r for r in found.collect()}
    assert [(s.kind, s.value) for s in rows[20].spans] == [("term", "zorblat")] and rows[20].clean == "Seen today: [term], again"
    assert "[term] writes from [email]" in rows[3].clean and not rows[30].spans


def terms_of(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in texts], "doc_id long, text string")
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    return {s.value.lower() for r in rows for s in r.spans if s.kind == "term"}


def test_copies_hot_entities_and_distance(spark):
    # A made-up team name that stands a sentence away from an address which a third of all texts have.
    filler = lambda i, n: " ".join(f"{chr(97 + i % 26)}{chr(97 + j)}{chr(97 + i // 26 % 26)}word" for j in range(n))
    texts = [(i, f"Quibbleforth {filler(i, 14)} team@mail.example" if i % 3 == 0 else f"the {filler(i, 20)}") for i in range(600)]
    assert "quibbleforth" in terms_of(spark, texts)
    lone = (900, "Quibbleforth alone")
    copies = [(1000 + i, lone[1]) for i in range(400)]  # one text, however often it comes
    assert "quibbleforth" in terms_of(spark, [*texts, lone, *copies, texts[0], texts[0]])


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
