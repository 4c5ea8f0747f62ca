"""Queries compared with DuckDB statements of the same results, at sf0.01 and on odd rows."""

from __future__ import annotations

import math

import pytest

from tests.oracle import run_sql
from tickerlake.jobs import common
from tickerlake.jobs import analytics, quality


def test_volatility_quantiles_are_within_the_rank_tolerance(spark, sf001):
    exact = run_sql(
        sf001,
        "WITH " + common.LOADED_TICKERS_CTE + """
        SELECT t.market, f.volatility FROM facts f JOIN tickers t ON t.symbol = f.symbol WHERE f.volatility IS NOT NULL
        """,
    )
    by_market = {}
    for market, vol in exact.rows:
        by_market.setdefault(market, []).append(vol)
    got = {r.market: r for r in analytics.volatility_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(by_market)
    for market, values in by_market.items():
        values.sort()
        n = len(values)
        assert got[market].n == n
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[market], field)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (market, q)


def test_active_symbols_are_within_five_percent(spark, sf001):
    exact = run_sql(
        sf001,
        """SELECT CAST(date_trunc('month', coalesce("Date", CAST("Datetime" AS DATE))) AS DATE) AS month,
                  count(DISTINCT symbol) FROM bar_deliveries
           WHERE coalesce("Date", CAST("Datetime" AS DATE)) IS NOT NULL GROUP BY 1""",
    )
    want = dict(exact.rows)
    got = {r.month: r.symbols for r in quality.active_symbols_per_month_approx(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[m] - want[m]) <= 0.05 * want[m] for m in want)
