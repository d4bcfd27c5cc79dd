"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB with every Parquet table of a folder as a view."""
    import os
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark or pandas frame as sortable tuples."""
    if isinstance(df, pd.DataFrame):
        raw = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    else:
        raw = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(raw, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float, Decimal)) else x) for x in r))


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        for x, y in zip(ra, re):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), (ra, re)
            elif isinstance(x, Decimal) or isinstance(y, Decimal):
                assert Decimal(str(x)) == Decimal(str(y)), (ra, re)
            else:
                assert x == y, (ra, re)
