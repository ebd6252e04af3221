"""Laws: similarity points, score factors, one-user forms and partitioning."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from cinelytics.operators import activity, taste
from cinelytics.sources.tables import Tables, ddl

HALF_STEPS = [x / 2 for x in range(1, 11)]


@pytest.fixture(scope="module")
def t(spark, sf0001):
    return Tables(spark, sf0001)


def test_self_pair_scores_ten(spark, t):
    u = t.ratings.where("userId IS NOT NULL").groupBy("userId").count().orderBy(F.desc("count")).first().userId
    pairs = spark.createDataFrame([(1, u, u)], ddl("user_pairs"))
    row = taste.taste_report(pairs, t.ratings, t.movies).first()
    assert row.common > 0 and row.score == 10.0


def test_results_survive_repartitioning(t):
    base = sorted(tuple(r) for r in activity.movie_summaries(t.movies, t.ratings, t.tags).collect())
    shuffled = sorted(tuple(r) for r in activity.movie_summaries(
        t.movies.repartition(3), t.ratings.repartition(7, "userId"), t.tags.repartition(2)).collect())
    assert base == shuffled


TITLE_CHARS = st.sampled_from(list("ab (1)29:0––é夏 ,") + ["(1995)", "(2049)", "(0999)", "3000", "(19 95)"])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(TITLE_CHARS, max_size=12).map("".join), min_size=1, max_size=20))
def test_title_parsing_matches_python_regex(spark, titles):
    import re

    from cinelytics.operators import catalog

    movies = spark.createDataFrame([(i, t, "Drama") for i, t in enumerate(titles)], ddl("movies"))
    got = {r.movieId: (r.year, r.title) for r in catalog.movie_years(movies).collect()}
    for i, t in enumerate(titles):
        m = re.search(r"[12][0-9]{3}", t)
        want_year = int(m.group(0)) if m else None
        want_title = re.split(r"\([12][0-9]{3}\)", t, maxsplit=1)[0]
        assert got[i] == (want_year, want_title), t


# Unicode White_Space characters: what the tag normaliser treats as spaces.
UNICODE_SPACES = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
    "    　"


def _normalise(tag):
    words = []
    cur = ""
    for ch in tag:
        if ch in UNICODE_SPACES:
            if cur:
                words.append(cur)
            cur = ""
        else:
            cur += ch
    if cur:
        words.append(cur)
    return " ".join(words).lower()
