"""Comma-separated export files in, Parquet, CSV and JSON Lines out.

CSV reading binds columns by position to the fixed schemas (never inferred).
Quoting follows the export: fields are quoted with double quotes where needed
and inner quotes are doubled. An unquoted empty field is null and a quoted
empty field is the empty string; Spark's default treats both as null, so the
null marker is set to a NUL character that never occurs as a whole field,
which leaves only unquoted empty fields null. Values that do not parse become
null (PERMISSIVE mode), and so do missing trailing fields; rows holding a null
or a NaN float are then dropped. Records are read line by line, which keeps
every file splittable into many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.sources.tables import ddl

EXPORT_TABLES = ("movies", "ratings", "tags", "links")

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "nanValue": "NaN",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Tables whose values may hold line breaks.
FREE_TEXT_TABLES = ("movies", "tags")
# The writer trims spaces around values unless told not to; titles and tags
# keep theirs.
CSV_WRITE_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "nanValue": "NaN",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_export_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one export CSV (file or folder of part files) with the table's fixed schema.

    Titles and tags may hold line breaks. One task reads a whole file of them, so a large export
    of these two should come as a folder of part files; the other tables are split anywhere.
    """
    multi_line = "true" if table in FREE_TEXT_TABLES else "false"
    return spark.read.options(**CSV_READ_OPTIONS | {"multiLine": multi_line}).schema(ddl(table)).csv(path)


def complete_rows(df: DataFrame) -> F.Column:
    """True for rows with no null field and no NaN float."""
    ok = F.lit(True)
    for field in df.schema.fields:
        ok = ok & F.col(field.name).isNotNull()
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            ok = ok & ~F.isnan(F.col(field.name))
    return ok


def ingest_export_files(spark: SparkSession, csv_paths: dict[str, str], out_dir: str,
                        tables: Iterable[str] = EXPORT_TABLES) -> DataFrame:
    """Clean the export CSVs into Parquet tables under `out_dir`.

    Returns table, rows_read, rows_kept. Both counts are observed while the
    cleaned table is written, so each CSV is scanned once.
    """
    results = []
    for table in tables:
        raw = read_export_csv(spark, csv_paths[table], table)
        obs = Observation(f"ingest_{table}")
        keep = complete_rows(raw)
        (raw.observe(obs, F.count(F.lit(1)).alias("rows_read"),
                     F.sum(F.when(keep, 1).otherwise(0)).alias("rows_kept"))
            .where(keep)
            .write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{table}.parquet"))
        got = obs.get
        results.append((table, int(got["rows_read"]), int(got["rows_kept"] or 0)))
    return spark.createDataFrame(results, "table string, rows_read bigint, rows_kept bigint")


def write_export_csv(df: DataFrame, path: str) -> None:
    """Write a table in the export's CSV form (header, doubled quotes, "" for empty)."""
    df.write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(path)


ASSIGNMENT_DDL = "userId bigint, movieId bigint, rating float, prediction int"


def write_assignments_csv(assignments: DataFrame, path: str) -> None:
    """Cluster assignments as a CSV folder with a header and no index column."""
    (assignments.select("userId", "movieId", "rating", "prediction")
     .write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(path))


def read_assignments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read assignments written by `write_assignments_csv`."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(ASSIGNMENT_DDL).csv(path)


def write_json_lines(df: DataFrame, path: str) -> int:
    """Write one JSON object per row (nulls kept as null) to a new folder; returns the rows written."""
    obs = Observation("json_lines")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.option("ignoreNullFields", "false").mode("errorifexists").json(path))
    return int(obs.get["rows"])
