"""The activity feed applied file by file, lists tested on later ratings, and streams of activity stopped halfway."""

import glob
from collections import Counter

import pytest
from cinelytics.plans import jobs
from cinelytics.sources.tables import Tables, ddl
from cinelytics.streaming import activity, ratings as streams


def is_clean(r):
    return None not in tuple(r) and r.rating == r.rating


def greater(row, held):
    return held is None or row > held


def test_feed_file_by_file(spark, odd, scratch):
    t = Tables(spark, odd)
    state = {}
    for r in t.ratings.collect():
        if is_clean(r) and greater((r.timestamp, 0, r.rating), state.get((r.userId, r.movieId))):
            state[r.userId, r.movieId] = (r.timestamp, 0, r.rating)
    expected, there = [], lambda s: {k: v for k, v in s.items() if not v[1]}
    events = t.activity_feed.collect()
    for batch in sorted({e.batch_id for e in events}):
        before, rejected = there(state), 0
        for e in events:
            if e.batch_id != batch or e.action == "tag":
                continue
            if None in (e.movieId, e.timestamp) or e.action == "rate" and (e.rating is None or e.rating != e.rating):
                rejected += 1
                continue
            row = (e.timestamp, 0, e.rating) if e.action == "rate" else (e.timestamp, 1, 0)
            if greater(row, state.get((e.userId, e.movieId))):
                state[e.userId, e.movieId] = row
        after = there(state)
        expected.append((batch, len(after.keys() - before.keys()), sum(after[k] != before[k] for k in after.keys() & before.keys()),
                         len(before.keys() - after.keys()), rejected))
    found = jobs.apply_activity_feed(t.ratings, t.activity_feed, f"{scratch}/feed")
    assert sorted(map(tuple, found.collect())) == expected
    stored = {((r.userId, r.movieId), (r.timestamp, 0, r.rating)) for r in spark.read.parquet(f"{scratch}/feed/ratings").collect()}
    assert stored == set(there(state).items())
    assert spark.read.parquet(f"{scratch}/feed/quarantine").count() == sum(r for *_, r in expected)


def in_parts(spark, parts, table, scratch, start):
    """Add rows to a stream's folder part by part, and start the stream after each."""
    for part in parts:
        spark.createDataFrame(part, ddl(table)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        start(streams.event_stream(spark, f"{scratch}/in", table, 1))


def test_rating_sessions(spark, odd, scratch):
    rows = Tables(spark, odd).ratings.where("userId % 20 = 1")
    in_parts(spark, [rows.collect()[i::3] for i in range(3)], "ratings", scratch, lambda s: activity.rating_sessions_stream(s, f"{scratch}/out", f"{scratch}/state"))
    per_user, expected = {}, []
    for r in rows.collect():
        if is_clean(r):
            per_user.setdefault(r.userId, []).append((r.timestamp, r.movieId))
    for user, events in per_user.items():
        spells = []
        for at, movie in sorted(events):
            if not spells or at - spells[-1][-1][0] >= 7 * 86_400:
                spells.append([])
            spells[-1].append((at, movie))
        expected += [(user, s[0][0], s[-1][0], len(s), len({m for _, m in s})) for s in spells]
    assert sorted(map(tuple, activity.read_rating_sessions(spark, f"{scratch}/out").collect())) == sorted(expected)


def test_a_gap_of_seven_days_ends_a_session(spark, scratch):
    rows = spark.createDataFrame([(1, 1, 3.0, 0), (1, 2, 3.0, 604_799), (1, 2, 3.0, 604_799 + 604_800)], ddl("ratings"))
    rows.write.parquet(f"{scratch}/in")
    activity.rating_sessions_stream(streams.event_stream(spark, f"{scratch}/in", "ratings"), f"{scratch}/out", f"{scratch}/state")
    assert sorted(map(tuple, activity.read_rating_sessions(spark, f"{scratch}/out").collect())) == [(1, 0, 604_799, 2, 2), (1, 1_209_599, 1_209_599, 1, 1)]


def test_sessions_are_kept_on_disk(spark, scratch):
    spark.createDataFrame([(1, 1, 3.0, 0)], ddl("ratings")).write.parquet(f"{scratch}/in")
    activity.rating_sessions_stream(streams.event_stream(spark, f"{scratch}/in", "ratings"), f"{scratch}/out", f"{scratch}/state")
    assert glob.glob(f"{scratch}/state/state/*/*/*.zip")  # snapshots of RocksDB


def test_sessions_share_state_entries(spark, scratch):
    spark.createDataFrame([(1, 1, 3.0, 700_000 * i) for i in range(5)], ddl("ratings")).write.parquet(f"{scratch}/in")
    activity.rating_sessions_stream(streams.event_stream(spark, f"{scratch}/in", "ratings"), f"{scratch}/out", f"{scratch}/state")
    assert activity.read_rating_sessions(spark, f"{scratch}/out").count() == 5
    assert spark.read.format("statestore").load(f"{scratch}/state").count() == 1


def test_partly_stored_sessions_are_not_read(spark, scratch):
    stored = [(3, 0, 0, 1, 1, 6, "a"), (1, 0, 0, 1, 1, 7, "b"), (1, 0, 0, 1, 1, 7, "c"), (2, 5, 9, 2, 1, 7, "c")]
    spark.createDataFrame(stored, "userId long, started_at long, ended_at long, n_ratings long, n_movies long, batch_id int, attempt string").write.parquet(f"{scratch}/out")
    assert sorted(map(tuple, activity.read_rating_sessions(spark, f"{scratch}/out").collect())) == [(1, 0, 0, 1, 1), (2, 5, 9, 2, 1)]


@pytest.mark.parametrize("parts", [1, 4])
def test_tags_after_rating(spark, odd, scratch, parts):
    feed = Tables(spark, odd).activity_feed
    events = sorted(feed.collect(), key=lambda e: e.event_id)
    size = -(-len(events) // parts)
    in_parts(spark, [events[a:a + size] for a in range(0, len(events), size)], "activity_feed", scratch,
             lambda s: activity.tags_after_rating_stream(s, f"{scratch}/out", f"{scratch}/state"))
    timely = [e for e in events if None not in (e.movieId, e.timestamp) and e.delivered_at - e.timestamp <= 2_592_000]
    rated = {}
    for e in timely:
        if e.action == "rate" and e.rating is not None and e.rating == e.rating:
            rated.setdefault((e.userId, e.movieId), []).append(e)
    expected = [(e.event_id, r.event_id, e.userId, e.movieId, e.tag, r.rating, e.timestamp - r.timestamp) for e in timely if e.action == "tag" and e.tag is not None
                for r in rated.get((e.userId, e.movieId), []) if 0 <= e.timestamp - r.timestamp <= 86_400]
    found = Counter(map(tuple, activity.read_tags_after_rating(spark, f"{scratch}/out").collect()))
    assert expected and found == Counter(expected)
