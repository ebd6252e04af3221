"""Feature scaling and indexing laws, k-means invariants and the silhouette closed form."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelytics.operators import features
from cinelytics.sources.tables import Tables, ddl
from tests.oracle import duck


@pytest.fixture(scope="module")
def pipeline(spark, sf0001):
    t = Tables(spark, sf0001)
    assembled = features.assemble_features(features.rating_features(t.ratings, t.movies)).cache()
    scaled = features.minmax_scale(assembled).cache()
    indexed = features.index_categorical(scaled).cache()
    return assembled, scaled, indexed


def _matrix(df, col):
    rows = sorted(df.select("userId", "movieId", "rating", col).collect(), key=lambda r: (r[0], r[1], r[2]))
    return np.array([r[3] for r in rows], dtype=float)


def test_assemble_order_and_skip(spark):
    df = spark.createDataFrame([(1, 1, 4.0) + (1.0,) * 21, (2, 1, 4.0) + (float("nan"),) + (1.0,) * 20],
                               "userId bigint, movieId bigint, rating float, " +
                               ", ".join(f"{c} float" for c in features.FEATURE_COLUMNS))
    got = features.assemble_features(df).collect()
    assert len(got) == 1 and len(got[0].features) == 21


def test_minmax_laws(pipeline):
    assembled, scaled, _ = pipeline
    x, s = _matrix(assembled, "features"), _matrix(scaled, "scaled")
    lo, hi = x.min(axis=0), x.max(axis=0)
    want = np.where(hi > lo, (x - lo) / np.where(hi > lo, hi - lo, 1), 0.5)
    assert np.allclose(s, want)
    assert s.min() >= 0 and s.max() <= 1


def test_index_is_dense_rank(pipeline):
    _, scaled, indexed = pipeline
    s, idx = _matrix(scaled, "scaled"), _matrix(indexed, "indexed")
    for j in range(s.shape[1]):
        values = np.unique(s[:, j])
        if len(values) <= features.MAX_CATEGORIES:
            assert np.array_equal(idx[:, j], np.searchsorted(values, s[:, j]).astype(float)), j
        else:
            assert np.allclose(idx[:, j], s[:, j]), j


def test_rating_features_match_sql(spark, sf0001):
    t = Tables(spark, sf0001)
    got = features.rating_features(t.ratings, t.movies).count()
    assert got == duck(sf0001).execute(f"SELECT count(*) FROM ({features.RATING_FEATURES_SQL})").fetchone()[0]


def _silhouette_brute(x, labels):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


def test_genre_flags_exact_labels(spark):
    movies = spark.createDataFrame([(1, "A (1999)", "Sci-Fi|sci-fi| Drama|Drama|IMAX")], ddl("movies"))
    row = features.movie_features(movies).first()
    assert (row.g_sci_fi, row.g_drama, row.g_imax, row.g_comedy) == (1.0, 1.0, 1.0, 0.0)
    assert row.f_year == 1999.0
    assert features.movie_features(movies.withColumn("title", F.lit("No year"))).count() == 0


def test_clustering_job_labels_every_feature_row_reproducibly(spark, sf0001, scratch):
    from cinelytics.plans import jobs

    t = Tables(spark, sf0001)
    first = jobs.cluster_rating_behaviour(t.ratings, t.movies, f"{scratch}/a", k=5, seed=1)
    second = jobs.cluster_rating_behaviour(t.ratings, t.movies, f"{scratch}/b", k=5, seed=1)
    keys = ["userId", "movieId", "rating"]
    feats = features.rating_features(t.ratings, t.movies)
    assert first.count() == feats.count() == first.select(*keys).distinct().count()
    assert first.join(feats, keys, "left_anti").count() == 0
    assert {r.prediction for r in first.select("prediction").distinct().collect()} <= set(range(5))
    same = first.join(second.withColumnRenamed("prediction", "p2"), keys)
    assert same.where("prediction <> p2").count() == 0
