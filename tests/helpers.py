"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    return value


def as_multiset(rows):
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from '{os.path.join(folder, f)}'")
    return con


def assert_matches_sql(df, con, sql):
    result = con.execute(sql)
    want = result.fetchall()
    columns = [d[0] for d in result.description]
    got = [tuple(r) for r in df.collect()]
    assert df.columns == columns
    only_got = as_multiset(got) - as_multiset(want)
    only_want = as_multiset(want) - as_multiset(got)
    assert not only_got and not only_want, (list(only_got.items())[:3], list(only_want.items())[:3])
