"""Compare a Spark result with a DuckDB statement over the same landing tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from typing import NamedTuple

import duckdb

LANDING = ("bar_deliveries", "ticker_universe", "sector_assignments", "sql_statements", "price_requests")


class Result(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def run_sql(folder: str, sql: str) -> Result:
    con = duckdb.connect()
    for name in LANDING:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(t):
    return tuple((x is None, str(x)) for x in t)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same(spark_df, expected: Result, rel_tol: float = 0.0) -> None:
    assert list(spark_df.columns) == expected.columns, (spark_df.columns, expected.columns)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected.rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-12), (g, w)
            elif isinstance(a, dt.datetime) or isinstance(b, dt.datetime):
                assert a == b, (g, w)
            else:
                assert a == b, (g, w)
