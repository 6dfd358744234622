"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from wellbooks.sources import TABLES, table_path


def duckdb_rows(data_dir: str, sql: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 4) if isinstance(x, float) else str(x)))
                 for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (int,)) and isinstance(b, (int,)):
        return a == b
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    """Assert that ``spark_df`` and the DuckDB query return the same multiset of rows.

    Columns are matched by name; decimals compare as numbers and doubles within a
    small tolerance. Returns the number of rows compared.
    """
    cols, expected = duckdb_rows(data_dir, sql)
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    got = [tuple(_canon(r[c]) for c in cols) for r in spark_df.collect()]
    want = [tuple(_canon(v) for v in r) for r in expected]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"\nspark:  {g}\nduckdb: {w}"
    return len(got)
