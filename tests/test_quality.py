"""Quarantine, orphan and current-rating laws."""

import random

from cinelytics.operators import activity, quality, rankings
from cinelytics.operators.cleaning import catalogue
from cinelytics.plans import jobs
from cinelytics.sources.rating_log import CurrentRatingsLog
from cinelytics.sources.tables import Tables, ddl
from tests.oracle import assert_same_rows


def test_quarantine_reasons(spark):
    rows = [(1, 1, 4.5, 1), (None, 1, 4.0, 1), (1, 1, float("nan"), 1), (1, 1, 0.0, 1),
            (1, 1, 5.5, 1), (1, 1, 3.3, 1), (1, 1, -0.5, 1), (1, 1, 45.0, 1), (1, 1, None, 1),
            (1, 1, 0.5, 1), (1, 1, 5.0, 1), (1, 1, 0.5, 1)]
    df = spark.createDataFrame(rows, ddl("ratings"))
    got = sorted(r.reason for r in quality.quarantine_invalid_ratings(df).collect())
    assert got == sorted(["null_field", "not_a_number", "out_of_range", "out_of_range", "not_half_step",
                          "out_of_range", "out_of_range", "null_field"])
    assert quality.valid_ratings(df).count() == 4


def test_quarantine_split_is_complete(spark, odd, scratch):
    ratings = Tables(spark, odd).ratings
    q = jobs.split_quarantine(ratings, f"{scratch}/checked")
    cleaned = jobs.cleaned_ratings_table(spark, f"{scratch}/checked")
    assert cleaned.columns == ["userId", "movieId", "rating", "timestamp"]
    assert_same_rows(cleaned.collect(), quality.valid_ratings(ratings).collect())
    assert_same_rows(q.collect(), quality.quarantine_invalid_ratings(ratings).collect())
    assert q.count() + cleaned.count() == ratings.count()


def test_merge_any_split_and_replay(spark, odd, scratch):
    ratings = Tables(spark, odd).ratings
    expected = [tuple(r) for r in quality.current_ratings(ratings).collect()]
    rnd = random.Random(3)
    salted = ratings.withColumn("b", (ratings.userId * 7 + ratings.movieId) % 5)
    batches = [salted.where(f"b = {i}").drop("b") for i in range(5)]
    rnd.shuffle(batches)
    batches.append(batches[0])  # a replayed batch
    got = jobs.merge_rating_batches(spark, batches, f"{scratch}/log")
    assert_same_rows(got.collect(), expected)
    by_decade = jobs.merge_rating_history(spark, ratings, f"{scratch}/log2")
    assert_same_rows(by_decade.collect(), expected)
    log = CurrentRatingsLog(spark, f"{scratch}/log2")
    log.merge_split(ratings, jobs.decade_of_rating())  # the whole history again
    assert_same_rows(log.current().collect(), expected)


def test_rating_log_snapshot(spark, scratch):
    log = CurrentRatingsLog(spark, f"{scratch}/log")
    log.merge(spark.createDataFrame([(1, 1, 3.0, 10), (1, 1, 4.0, 10)], ddl("ratings")), 0)
    log.merge(spark.createDataFrame([(1, 1, 1.0, 5), (1, 2, 2.0, 7)], ddl("ratings")), 1)
    log.snapshot(f"{scratch}/snap")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/snap").collect())
    assert got == [(1, 1, 4.0, 10), (1, 2, 2.0, 7)]


def test_current_stats_never_exceed_watchers(spark, odd):
    t = Tables(spark, odd)
    watchers = {r.movieId: r.nb_users for r in activity.watchers_per_movie(t.ratings, t.tags).collect()}
    for r in quality.current_rating_stats(t.ratings).collect():
        assert r.n_users <= watchers[r.movieId]


def test_approx_watchers_within_bounds(spark, sf001, odd):
    for d in (sf001, odd):
        t = Tables(spark, d)
        exact = {r.movieId: r.nb_users for r in activity.watchers_per_movie(t.ratings, t.tags).collect()}
        est = {r.movieId: r.nb_users_est for r in rankings.approx_watchers_per_movie(t.ratings, t.tags).collect()}
        assert set(est) == set(exact)
        errors = [abs(est[m] - exact[m]) / exact[m] for m in exact]
        assert max(errors) <= 0.10
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_top_watched_bounds(spark, sf001):
    t = Tables(spark, sf001)
    ids = {r.movieId for r in catalogue(t.movies).collect()}
    exact = {r.movieId: r.nb_users for r in activity.watchers_per_movie(t.ratings, t.tags).collect()
             if r.movieId in ids}
    c10 = sorted(exact.values(), reverse=True)[9]
    got = [r.movieId for r in rankings.approx_top_watched_movies(t.ratings, t.tags, t.movies, 10).collect()]
    assert len(got) == 10
    assert all(exact[m] >= 0.9 * c10 for m in got)
    assert {m for m, c in exact.items() if c > 1.1 * c10} <= set(got)


def test_orphans_count_repeats(spark):
    movies = spark.createDataFrame([(1, "A", None)], ddl("movies"))
    ratings = spark.createDataFrame([(1, 2, None, 1), (1, 2, 3.0, 1), (2, 1, 3.0, 1), (2, None, 1.0, 1)],
                                    ddl("ratings"))
    tags = spark.createDataFrame([(1, 3, "x", 1)], ddl("tags"))
    links = spark.createDataFrame([(4, 1, None)], ddl("links"))
    got = sorted(tuple(r) for r in quality.orphan_movie_references(movies, ratings, tags, links).collect())
    assert got == [("links", 4, 1), ("ratings", 2, 2), ("tags", 3, 1)]


def test_a_folded_table_has_one_row_per_key_and_ignores_replays(spark, scratch):
    log = CurrentRatingsLog(spark, f"{scratch}/log")
    first = spark.createDataFrame([(1, 1, 3.0, 10), (1, 2, 4.0, 10)], ddl("ratings"))
    assert log.fold().count() == 0
    log.merge(first, 0)
    assert log.fold().count() == 2
    log.merge(spark.createDataFrame([(1, 1, 5.0, 11)], ddl("ratings")), 1)
    log.merge(first, 0)
    stored = log.fold()
    assert sorted(tuple(r) for r in stored.collect()) == [(1, 1, 5.0, 11), (1, 2, 4.0, 10)]
    assert all("log=" not in f for f in log.current().inputFiles())
