"""DuckDB over the Parquet tables, and an order-insensitive row comparison."""

import glob
import math
import os

import duckdb


def duck(sf_dir):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def assert_same_rows(actual, expected):
    """Bag equality of two row lists; floats compared to 1e-6."""
    a = sorted((_norm(tuple(r)) for r in actual), key=_key)
    b = sorted((_norm(tuple(r)) for r in expected), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)


def assert_matches_sql(df, sf_dir, sql):
    expected = duck(sf_dir).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected)
