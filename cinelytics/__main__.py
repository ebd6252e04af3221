"""Run one query over a data folder and write its result.

    python -m cinelytics QUERY DATA_DIR OUT_DIR [--format parquet|json|csv]
                         [--user ID] [--movie ID] [--keyword WORD] [--year YEAR]
                         [--genres Drama,War] [--n N] [--factor F]
    python -m cinelytics ingest CSV_DIR DATA_DIR
    python -m cinelytics --list

Options other than the format replace the query's own defaults, where it has them
(`answer_own_questions` takes all but the movie).

`ingest` reads movies.csv, ratings.csv, tags.csv and links.csv from CSV_DIR
(files or folders of part files), drops incomplete rows and writes the Parquet
tables every query reads into DATA_DIR, printing rows read and kept per table.

The session gets the recommended settings (adaptive execution and skew
handling); `spark.checkpoint.dir` must name a folder every executor can reach,
for instance through `spark-submit --conf spark.checkpoint.dir=...`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cinelytics.plans import queries
from cinelytics.session import RECOMMENDED_CONF
from cinelytics.sources.files import EXPORT_TABLES, ingest_export_files


def available() -> dict:
    """The ready-made queries by name."""
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")}


# Arguments that a caller may pass to the queries that take them.
QUERY_OPTIONS = {"user": int, "movie": int, "keyword": str, "year": int, "genres": lambda s: tuple(s.split(",")),
                 "n": int, "factor": float}


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the command and return the exit status."""
    parser = argparse.ArgumentParser(prog="cinelytics", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the queries")
    for option, kind in QUERY_OPTIONS.items():
        parser.add_argument(f"--{option}", type=kind)
    args = parser.parse_args(argv)
    given = {o: v for o in QUERY_OPTIONS if (v := getattr(args, o)) is not None}
    found = available()
    if args.list:
        width = max(len(n) for n in found)
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().splitlines()
            print(f"{name:<{width}}  {doc[0] if doc else ''}".rstrip())
        return 0
    if not (args.query and args.data_dir and args.out_dir) or args.query not in set(found) | {"ingest"}:
        parser.print_usage(sys.stderr)
        return 2
    unknown = set(given) - set(inspect.signature(found[args.query]).parameters if args.query in found else ())
    if unknown:
        print(f"{args.query} takes no --{', --'.join(sorted(unknown))}", file=sys.stderr)
        return 2
    builder = SparkSession.builder.appName(f"cinelytics {args.query}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.query == "ingest":
        paths = {t: f"{args.data_dir.rstrip('/')}/{t}.csv" for t in EXPORT_TABLES}
        for row in ingest_export_files(spark, paths, args.out_dir).collect():
            print(f"{row.table}: read {row.rows_read}, kept {row.rows_kept}")
        return 0
    result = found[args.query](spark, args.data_dir, **given)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
