"""Expected values on the hand-sized data set, one edge case per assertion."""

import pytest
from pyspark.sql import functions as F

from cinelytics.operators import (activity, catalog, features, rankings,
                                  taste)
from cinelytics.operators.cleaning import catalogue, clean_ratings, clean_tags
from tests.golden import golden


@pytest.fixture(scope="module")
def g(spark):
    return golden(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_cleaning_drops_incomplete_rows(g):
    movies, ratings, tags, _ = g
    assert catalogue(movies).count() == 9
    assert clean_ratings(ratings).count() == 13
    assert clean_tags(tags).count() == 4


def test_placeholders_match_whole_value(g, spark):
    movies, *_ = g
    assert catalog.movie_genres(movies).count() == 11
    assert [r.genre for r in catalog.genre_list(movies).collect()] == sorted(
        ["Adventure", "Comedy", "Fantasy", "Drama", "Thriller", "Sci-Fi", "Documentary", "Horror"])
    inside = spark.createDataFrame([(1, "A (2000)", "Drama|(no genres listed)||Drama")],
                                   "movieId bigint, title string, genres string")
    assert [r.genre for r in catalog.movie_genres(inside).collect()] == [
        "Drama", "(no genres listed)", "", "Drama"]


def test_year_is_first_four_digit_run(g):
    movies, *_ = g
    years = dict(rows(catalog.movie_years(movies), "movieId", "year"))
    assert years[5] == 2049 and years[6] is None
    titles = dict(rows(catalog.movie_years(movies), "movieId", "title"))
    assert titles[1] == "Tin Voyage " and titles[6] == "Untitled Reel"


def test_titles_watched_collapse_same_title(g):
    movies, ratings, tags, _ = g
    got = rows(activity.titles_watched_by_users(ratings, tags, movies, [1]), "userId", "title")
    assert len(got) == 5
    assert (1, "Harbour, The ") in got


def test_watched_pairs_union(g):
    _, ratings, tags, _ = g
    assert activity.watched_pairs(ratings, tags).count() == 15


def test_top_rated_limit_before_catalogue_join(g):
    movies, ratings, _, _ = g
    assert rows(rankings.top_rated_movies(ratings, movies, 3), "movieId", "avg_rating") == [(5, 4.5), (1, 4.0)]


def test_top_watched(g):
    movies, ratings, tags, _ = g
    assert rows(rankings.top_watched_movies(ratings, tags, movies, 2), "movieId", "nb_users") == [(1, 3), (2, 3)]


def test_negative_n_is_rejected(g):
    movies, ratings, _, _ = g
    with pytest.raises(ValueError):
        rankings.top_rated_movies(ratings, movies, -1)


def test_user_genre_counts(g):
    movies, ratings, tags, _ = g
    got = rows(activity.user_genre_counts(ratings, tags, movies, [1]), "genre", "count")
    assert got == [("Adventure", 2), ("Comedy", 2), ("Drama", 2), ("Fantasy", 1), ("Thriller", 1)]


def test_taste_report(g, spark):
    movies, ratings, _, _ = g
    pairs = spark.createDataFrame([(1, 1, 2), (2, 1, 4), (3, 2, 1), (4, 1, None), (5, 1, 1)],
                                  "pair_id bigint, user1 bigint, user2 bigint")
    got = {r.pair_id: (r.common, r.score) for r in taste.taste_report(pairs, ratings, movies).collect()}
    assert got[1][0] == 3 and got[1][1] == pytest.approx(19 / 3)
    assert got[2] == (0, None) and got[4] == (0, None)
    assert got[3] == got[1]
    assert got[5] == (4, 10.0)
    common = taste.common_movies(pairs.where("pair_id = 1"), ratings, movies)
    assert sorted(rows(common, "movieId", "genre", "rating_user1", "rating_user2")) == [
        (1, "Adventure", 5.0, 5.0), (2, "Adventure", 4.0, 3.0), (3, "Drama", 3.0, 0.5)]


def test_rating_features_rows(g):
    movies, ratings, _, _ = g
    feats = features.rating_features(ratings, movies)
    assert feats.count() == 9
    row = feats.where("userId = 3 AND movieId = 5").first()
    assert row.f_year == 2049.0 and row.g_sci_fi == 1.0 and row.g_drama == 0.0


@pytest.fixture(scope="module")
def labels(g):
    movies, ratings, _, _ = g
    return (features.rating_features(ratings, movies)
            .select("userId", "movieId", "rating",
                    F.when(F.col("rating") >= 4, 1).otherwise(0).alias("prediction")))


def test_stats_of_a_tag_only_movie(g):
    movies, ratings, tags, _ = g
    stats = {r.movieId: r for r in activity.rating_and_watcher_stats(ratings, tags).collect()}
    assert stats[8].n_ratings == 0 and stats[8].avg_rating is None and stats[8].nb_users == 1
    assert stats[2].n_ratings == 2 and stats[2].avg_rating == 3.5 and stats[2].nb_users == 3
