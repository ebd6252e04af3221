"""Shared-folder helpers and the command-line entry point."""

import os

from cinelytics.__main__ import available, main
from cinelytics.session import checkpoint_root, run_dir, stage_table


def test_run_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_stage_table_round_trip_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id * id AS sq").where("id % 3 = 0")
    staged = stage_table(df, "squares")
    assert sorted(tuple(r) for r in staged.collect()) == sorted(tuple(r) for r in df.collect())
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" in plan and "Filter" not in plan


def test_cli_lists_and_runs_a_query(spark, sf0001, scratch, capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "top_rated_movies" in listed and listed == sorted(available())
    out = os.path.join(scratch, "top")
    assert main(["top_rated_movies", sf0001, out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 10
    assert main(["no_such_query", sf0001, out]) == 2


def test_cli_passes_own_parameters(spark, sf0001, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_rated_movies", sf0001, out, "--n", "3"]) == 0
    assert spark.read.parquet(out).count() == 3
    assert main(["top_rated_movies", sf0001, out, "--keyword", "x"]) == 2
