"""Removal of repeated strings against a dictionary of all strings."""

import random

from cinelytics.llm.repeats import LENGTH, remove_repeats


def brute_force(rows):
    texts = {d: (t or "").encode() for d, t in rows}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - LENGTH + 1):
            first.setdefault(texts[d][i:i + LENGTH], d)
    result = {}
    for d, text in texts.items():
        gone = [False] * len(text)
        for i in range(len(text) - LENGTH + 1):
            if first[text[i:i + LENGTH]] < d:
                gone[i:i + LENGTH] = [True] * LENGTH
        spans = [i for i in range(len(gone) + 1) if (i < len(gone) and gone[i]) != (i > 0 and gone[i - 1])]
        result[d] = (len(text), list(zip(spans[::2], spans[1::2])), bytes(b for b, g in zip(text, gone) if not g))
    return result


def test_matches_dictionary_of_all_strings(spark):
    # Texts made up for the test: shared passages at any place, copies, edits, periodic and very short texts.
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [letters(n) for n in (44, 49, 50, 51, 60, 75, 100, 300)]
    texts = [None, "", "a", "x" * 49, "x" * 50, "x" * 200, "ab" * 100, "ba" * 100, letters(3000)]
    texts += [texts[-1], texts[-1][:1500] + "!" + texts[-1][1500:], texts[-1][7:]]
    for _ in range(150):
        parts = [letters(rng.randrange(0, 90)) for _ in range(3)] + rng.sample(passages, rng.randrange(0, 4))
        rng.shuffle(parts)
        text = "".join(parts)
        at = rng.randrange(len(text) + 1)
        texts.append(text if rng.random() < 0.7 else text[:at] + "#" + text[at + 1:])
    rng.shuffle(texts)
    rows = [(7 * i + 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS bucket", "'k' AS kept").repartition(3)
    found = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert found == brute_force(rows)


def test_like_surroundings_of_a_common_line(spark):
    # Made up for the test: the hashes of these two texts around the line's anchor begin with the same 32 bits.
    line = "one short line that many share"
    rows = [(1, f"{893223605:030d}{line}{11812907555:030d}"), (2, f"{173996268:030d}{line}{2301105588:030d}")]
    found = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == brute_force(rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
