"""CSV ingest, CSV and JSON Lines round trips."""

import json
import os

from cinelytics.plans import jobs
from cinelytics.sources import files
from cinelytics.sources.tables import Tables
from tests.oracle import assert_same_rows

# Made-up export files with the quirks of the real export: doubled quotes,
# a non-numeric rating, a missing genre and an empty tag.
MOVIES_CSV = '''movieId,title,genres
1,Tin Voyage (1995),Adventure|Comedy
2,Jumanji (1995),Adventure|Fantasy
3,"Harbour, The (1960)",Drama
10,Broken Row (2000),
11,"Quoted ""Name"" (2001)",""
'''
RATINGS_CSV = '''userId,movieId,rating,timestamp
1,1,5.0,1000
1,2,4.0,1001
4,2,oops,1013
4,3,NaN,1014
5,3,2.5
007,1,1.5,99999999999
'''
TAGS_CSV = '''userId,movieId,tag,timestamp
1,1,fun,2000
1,1,"a ""classic"", really",2001
2,5,,2004
2,6,"",2005
'''
LINKS_CSV = '''movieId,imdbId,tmdbId
1,0000101,11
2,0000102,
'''


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_ingest_export_files(spark, scratch):
    paths = {t: _write(scratch, f"{t}.csv", text) for t, text in
             (("movies", MOVIES_CSV), ("ratings", RATINGS_CSV), ("tags", TAGS_CSV), ("links", LINKS_CSV))}
    counts = {r.table: (r.rows_read, r.rows_kept)
              for r in files.ingest_export_files(spark, paths, f"{scratch}/out").collect()}
    assert counts == {"movies": (5, 4), "ratings": (6, 3), "tags": (4, 3), "links": (2, 1)}
    movies = {r.movieId: r for r in spark.read.parquet(f"{scratch}/out/movies.parquet").collect()}
    assert movies[3].title == "Harbour, The (1960)"
    assert movies[11].title == 'Quoted "Name" (2001)' and movies[11].genres == ""
    tags = sorted(r.tag for r in spark.read.parquet(f"{scratch}/out/tags.parquet").collect())
    assert tags == ["", 'a "classic", really', "fun"]
    ratings = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out/ratings.parquet").collect())
    assert ratings[0] == (1, 1, 5.0, 1000) and (7, 1, 1.5, 99999999999) in ratings
    links = spark.read.parquet(f"{scratch}/out/links.parquet").collect()
    assert [tuple(r) for r in links] == [(1, 101, 11)]


def test_export_csv_round_trip(spark, odd, scratch):
    t = Tables(spark, odd)
    for table in files.EXPORT_TABLES:
        files.write_export_csv(t.read(table), f"{scratch}/{table}.csv")
    paths = {tb: f"{scratch}/{tb}.csv" for tb in files.EXPORT_TABLES}
    counts = {r.table: (r.rows_read, r.rows_kept)
              for r in files.ingest_export_files(spark, paths, f"{scratch}/tables").collect()}
    for table in files.EXPORT_TABLES:
        src = t.read(table)
        kept = src.where(files.complete_rows(src))
        assert counts[table] == (src.count(), kept.count())
        assert_same_rows(spark.read.parquet(f"{scratch}/tables/{table}.parquet").collect(), kept.collect())


def test_assignments_csv_round_trip(spark, scratch):
    rows = [(1, 2, 4.5, 1), (3, 4, 0.5, 0), (2**40, 1, 3.0, 10)]
    df = spark.createDataFrame(rows, files.ASSIGNMENT_DDL)
    files.write_assignments_csv(df, f"{scratch}/a")
    back = files.read_assignments_csv(spark, f"{scratch}/a")
    assert back.schema == df.schema
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    with open([os.path.join(f"{scratch}/a", f) for f in os.listdir(f"{scratch}/a") if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "userId,movieId,rating,prediction"


def test_json_lines_keep_nulls_and_text(spark, scratch):
    df = spark.createDataFrame([(1, None, "夏の灯台 é"), (2, 2.5, 'quote "x"')], "a bigint, b double, c string")
    assert files.write_json_lines(df, f"{scratch}/j") == 2
    lines = []
    for f in sorted(os.listdir(f"{scratch}/j")):
        if f.endswith(".json"):
            with open(os.path.join(f"{scratch}/j", f), encoding="utf-8") as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    assert sorted(lines, key=lambda d: d["a"]) == [{"a": 1, "b": None, "c": "夏の灯台 é"},
                                                    {"a": 2, "b": 2.5, "c": 'quote "x"'}]


def test_dashboard_export_with_a_tag_only_movie(spark, scratch):
    from cinelytics.plans import jobs
    from tests.golden import golden

    movies, ratings, tags, links = golden(spark)
    for name, df in (("movies", movies), ("ratings", ratings), ("tags", tags), ("links", links)):
        df.write.parquet(f"{scratch}/data/{name}.parquet")
    t = Tables(spark, f"{scratch}/data")
    got = {r.panel: r.rows for r in jobs.export_dashboard_results(t, f"{scratch}/out").collect()}
    assert got["top_watched"] == 8 and got["by_id"] == 1  # movies 1 to 8; unknown 99 takes no row
    top = jobs.read_dashboard_panel(spark, f"{scratch}/out", "top_watched").collect()
    assert 8 in {r.movieId for r in top}
