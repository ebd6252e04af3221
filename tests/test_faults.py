"""Cases that once gave wrong results."""

import pytest
from pyspark.sql import functions as F

from cinelytics.operators import features, rankings
from cinelytics.plans import jobs
from cinelytics.sources.files import CSV_WRITE_OPTIONS, read_export_csv
from cinelytics.sources.rating_log import CurrentRatingsLog
from cinelytics.sources.tables import Tables, ddl


def test_small_audiences_are_counted_well(spark):
    ratings = spark.range(100_000).selectExpr("id AS userId", "id % 20000 AS movieId", "cast(3 AS float) AS rating", "1L AS timestamp")
    tags = spark.createDataFrame([], ddl("tags"))
    assert rankings.approx_watchers_per_movie(ratings, tags).where("abs(nb_users_est - 5) > 0.5").count() == 0


def test_scaled_positions_reach_both_ends(spark, sf001):
    t = Tables(spark, sf001)
    scaled = features.minmax_scale(features.assemble_features(features.rating_features(t.ratings, t.movies)))
    ends = scaled.select(F.posexplode("scaled")).groupBy("pos").agg(F.min("col"), F.max("col")).collect()
    assert {tuple(r)[1:] for r in ends} <= {(0.0, 1.0), (0.5, 0.5)}


@pytest.mark.parametrize("table,row", [("movies", (1, "Two\nlines, (1999)", "Drama")), ("tags", (1, 2, 'a "b"\nc', 3))])
def test_line_breaks_survive_csv(spark, scratch, table, row):
    other = tuple(9 if isinstance(v, int) else "plain" for v in row)
    spark.createDataFrame([row, other], ddl(table)).write.options(**CSV_WRITE_OPTIONS).csv(f"{scratch}/{table}")
    assert {tuple(r) for r in read_export_csv(spark, f"{scratch}/{table}", table).collect()} == {row, other}


def test_empty_inputs_give_empty_tables(spark, scratch):
    none = spark.createDataFrame([], ddl("ratings"))
    assert jobs.split_quarantine(none, f"{scratch}/quarantine").collect() == []
    assert jobs.merge_rating_history(spark, none, f"{scratch}/log").collect() == []
    assert CurrentRatingsLog(spark, f"{scratch}/log").current().columns == ["userId", "movieId", "rating", "timestamp"]


def test_a_new_export_replaces_a_panel_with_an_empty_one(spark, sf0001, scratch, monkeypatch):
    t = Tables(spark, sf0001)
    one = t.movies.limit(1)
    monkeypatch.setattr(jobs, "dashboard_panels", lambda _: {"by_year": one})
    jobs.export_dashboard_results(t, scratch)
    assert jobs.read_dashboard_panel(spark, scratch, "by_year").count() == 1
    monkeypatch.setattr(jobs, "dashboard_panels", lambda _: {"by_year": one.where("false")})
    jobs.export_dashboard_results(t, scratch)
    panel = jobs.read_dashboard_panel(spark, scratch, "by_year")
    assert panel.count() == 0 and panel.columns == ["movieId", "title", "genres"]
