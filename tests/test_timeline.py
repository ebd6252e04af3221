"""Ratings over time: against SQL, and against every cut compared as fractions."""

from fractions import Fraction

import pytest

from cinelytics.operators import timeline
from cinelytics.operators.quality import valid_ratings
from cinelytics.sources.tables import Tables, ddl
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_at_tagging(spark, sf001, odd, folder):
    data_dir = sf001 if folder == "sf0.01" else odd
    t = Tables(spark, data_dir)
    assert_matches_sql(timeline.ratings_at_tagging(t.ratings, t.tags), data_dir, timeline.RATINGS_AT_TAGGING_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_per_year(spark, sf001, odd, folder):
    data_dir = sf001 if folder == "sf0.01" else odd
    years = timeline.yearly_summaries(Tables(spark, data_dir).ratings)
    assert_matches_sql(timeline.quantiles(years.unionByName(timeline.combined_years(years))), data_dir, timeline.RATING_QUANTILES_SQL)


def best_cut(rows, least):
    """The cut with the least squared differences, of (time, rating) rows: tried one by one."""
    rows = sorted((at, Fraction(rating)) for at, rating in rows)
    total, squares, before, best = sum(r for _, r in rows), sum(r * r for _, r in rows), Fraction(0), None
    for i, (at, rating) in enumerate(rows):
        if i >= least and len(rows) - i >= least and rows[i - 1][0] < at:
            rest = squares - before**2 / i - (total - before)**2 / (len(rows) - i)
            if best is None or rest < best[0]:
                best = (rest, at, i, len(rows) - i, float(before / i), float((total - before) / (len(rows) - i)))
        before += rating
    return best and best[1:]


def plain_shifts(ratings, least):
    per_movie = {}
    for r in valid_ratings(ratings).collect():
        per_movie.setdefault(r.movieId, []).append((r.timestamp, r.rating))
    return {m: cut for m, rows in per_movie.items() if (cut := best_cut(rows, least))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shift_dates(spark, sf001, odd, folder):
    ratings = Tables(spark, sf001 if folder == "sf0.01" else odd).ratings
    found = timeline.rating_shift_dates(ratings).collect()
    expected = plain_shifts(ratings, timeline.LEAST_ROWS)
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r)[1:4] == expected[r.movieId][:3] and tuple(r)[4:] == pytest.approx(expected[r.movieId][3:])


def test_shift_ties_go_to_the_earliest(spark):
    rows = [(i, 1, 3.0, i) for i in range(8)] + [(i, 2, float(1 + (i in (0, 1, 6, 7))), i) for i in range(8)] + [(1, 3, 2.0, 5)] * 9
    ratings = spark.createDataFrame(rows, ddl("ratings"))
    found = {r.movieId: r.shifted_at for r in timeline.rating_shift_dates(ratings, 2).collect()}
    assert found == {1: 2, 2: 2}  # all ratings equal; two cuts equally good; one rating time only
    assert timeline.rating_shift_dates(ratings.limit(0)).collect() == []
