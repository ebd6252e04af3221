"""Streams over split input, stopped halfway and resumed, equal the batch queries."""

import glob
import os
import shutil

import pytest

from cinelytics.operators import activity, quality
from cinelytics.sources.rating_log import CurrentRatingsLog
from cinelytics.sources.tables import Tables, ddl
from cinelytics.streaming import ratings as streams
from tests.oracle import assert_same_rows


def _split(df, folder, parts):
    df.repartition(parts).write.parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


class Feed:
    """A source folder that receives the split files in two steps."""

    def __init__(self, spark, df, root, name, parts=6):
        self.files = _split(df, f"{root}/{name}_all", parts)
        self.dir = f"{root}/{name}_src"
        os.makedirs(self.dir)
        self.sent = 0
        self.spark = spark
        self.name = name

    def send(self, n):
        for f in self.files[self.sent:self.sent + n]:
            shutil.copy(f, self.dir)
        self.sent += n

    def stream(self):
        return streams.event_stream(self.spark, self.dir, self.name, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


def _two_runs(feeds, start):
    for f in feeds:
        f.send(3)
    start()
    for f in feeds:
        f.send(len(f.files))
    start()


def test_movie_rating_stats_resume(spark, tables, scratch):
    feed = Feed(spark, tables.ratings, scratch, "ratings")
    _two_runs([feed], lambda: streams.movie_rating_stats_stream(feed.stream(), f"{scratch}/out", f"{scratch}/ck"))
    got = streams.read_movie_rating_stats(spark, f"{scratch}/out")
    assert_same_rows(got.collect(), activity.rating_stats_per_movie(tables.ratings).collect())


def test_watchers_per_movie_resume(spark, tables, scratch):
    r = Feed(spark, tables.ratings, scratch, "ratings")
    t = Feed(spark, tables.tags, scratch, "tags")
    _two_runs([r, t], lambda: streams.watchers_per_movie_stream(r.stream(), t.stream(), f"{scratch}/out",
                                                                f"{scratch}/ck"))
    got = streams.read_watchers_per_movie(spark, f"{scratch}/out")
    assert_same_rows(got.collect(), activity.watchers_per_movie(tables.ratings, tables.tags).collect())


def test_user_genre_counts_resume(spark, tables, scratch):
    r = Feed(spark, tables.ratings, scratch, "ratings")
    t = Feed(spark, tables.tags, scratch, "tags")
    _two_runs([r, t], lambda: streams.user_genre_counts_stream(r.stream(), t.stream(), tables.movies,
                                                               f"{scratch}/out", f"{scratch}/ck"))
    got = streams.read_user_genre_counts(spark, f"{scratch}/out")
    want = activity.user_genre_counts(tables.ratings, tables.tags, tables.movies)
    assert_same_rows(got.collect(), want.collect())


def test_quarantine_stream_resume(spark, tables, scratch):
    feed = Feed(spark, tables.ratings, scratch, "ratings")
    _two_runs([feed], lambda: streams.quarantine_stream(feed.stream(), f"{scratch}/checked", f"{scratch}/ck"))
    assert_same_rows(streams.read_stream_quarantine(spark, f"{scratch}/checked").collect(),
                     quality.quarantine_invalid_ratings(tables.ratings).collect())
    assert_same_rows(streams.read_stream_cleaned(spark, f"{scratch}/checked").collect(),
                     quality.valid_ratings(tables.ratings).collect())


def test_rating_upserts_resume(spark, tables, scratch):
    feed = Feed(spark, tables.ratings, scratch, "ratings")
    _two_runs([feed], lambda: streams.rating_upserts_stream(feed.stream(), f"{scratch}/log", f"{scratch}/ck"))
    got = CurrentRatingsLog(spark, f"{scratch}/log").current()
    assert_same_rows(got.collect(), quality.current_ratings(tables.ratings).collect())


def test_continuous_run_then_stop(spark, tables, scratch):
    feed = Feed(spark, tables.ratings, scratch, "ratings")
    feed.send(len(feed.files))
    query = streams.movie_rating_stats_stream(feed.stream(), f"{scratch}/out", f"{scratch}/ck",
                                              available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = streams.read_movie_rating_stats(spark, f"{scratch}/out")
    assert_same_rows(got.collect(), activity.rating_stats_per_movie(tables.ratings).collect())


def test_continuous_upserts_then_stop(spark, tables, scratch):
    feed = Feed(spark, tables.ratings, scratch, "ratings")
    feed.send(len(feed.files))
    query = streams.rating_upserts_stream(feed.stream(), f"{scratch}/log", f"{scratch}/ck", available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = CurrentRatingsLog(spark, f"{scratch}/log").current()
    assert_same_rows(got.collect(), quality.current_ratings(tables.ratings).collect())


def test_genre_count_deltas_over_two_windows(spark, scratch):
    movies = spark.createDataFrame([(1, "A", "War|War"), (2, "B", "Drama"), (3, "C", "(no genres listed)")], ddl("movies"))
    rows = [(1, 1, 3.0, 10), (1, 1, 4.0, 12), (1, 1, 4.0, 25), (1, 2, 1.0, 21), (2, 2, 1.0, 19), (2, 3, 1.0, 15), (3, 2, None, 15), (3, 2, 1.0, 30)]
    for i, part in enumerate((rows[:3], rows[3:])):
        spark.createDataFrame(part, ddl("ratings")).coalesce(1).write.mode("append").parquet(f"{scratch}/ratings.parquet")
        stream = streams.event_stream(spark, f"{scratch}/ratings.parquet", "ratings", 1)  # the second turn resumes the first
        streams.genre_count_deltas_stream(stream, movies, (10, 20), (20, 30), f"{scratch}/out", f"{scratch}/checkpoint")
    found = {tuple(r) for r in streams.read_genre_count_deltas(spark, f"{scratch}/out").collect()}
    assert found == {(1, "War", 2, 2, 0), (1, "Drama", 0, 1, 1), (2, "Drama", 1, 0, -1)}


def test_catalogue_is_not_broadcast(spark):
    movies = spark.createDataFrame([(1, "A", "War|War"), (2, "B", "Drama")], ddl("movies"))
    watched = spark.createDataFrame([(u, m) for u in range(20) for m in (1, 2, 3)], "userId long, movieId long")
    found = streams._with_genres(watched, movies)
    assert found.groupBy("genre").count().orderBy("genre").collect() == [("Drama", 20), ("War", 40)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_state_is_kept_on_disk(spark, tables, scratch):
    r, t = Feed(spark, tables.ratings, scratch, "ratings", 1), Feed(spark, tables.tags, scratch, "tags", 1)
    r.send(1), t.send(1)
    streams.watchers_per_movie_stream(r.stream(), t.stream(), f"{scratch}/out", f"{scratch}/ck")
    assert glob.glob(f"{scratch}/ck/state/*/*/*.zip")  # snapshots of RocksDB
    assert all(spark.conf.get(key, None) is None for key in streams.STATE_ON_DISK)


def test_genre_count_deltas_do_not_broadcast_the_catalogue(spark, tables, scratch):
    feed = Feed(spark, tables.ratings, scratch, "ratings", 1)
    feed.send(1)
    query = streams.genre_count_deltas_stream(feed.stream(), tables.movies, (0, 2**40), (0, 2**40), f"{scratch}/out", f"{scratch}/ck")
    plan = query._jsq.explainInternal(False)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
