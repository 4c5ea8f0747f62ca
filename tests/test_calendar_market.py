"""Calendar dimension and market classification."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests import rows as R
from tickerlake.functions.dates import default_calendar
from tickerlake.operators import quality
from tickerlake.sources.warehouse import extend_calendar


def test_default_calendar_counts(spark):
    cal = default_calendar(spark)
    agg = cal.agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.col("is_weekend").cast("int")).alias("weekends"),
        F.sum(F.col("is_month_end").cast("int")).alias("month_ends"),
    ).collect()[0]
    assert (agg.days, agg.weekends, agg.month_ends) == (2557, 730, 84)
    first = cal.where(F.col("date") == F.lit(dt.date(2020, 1, 1))).collect()[0]
    assert (first.day_of_week, first.quarter, first.is_weekend) == (2, 1, False)
    leap = cal.where(F.col("date") == F.lit(dt.date(2024, 2, 29))).collect()[0]
    assert leap.is_month_end


def test_extension_adds_only_missing_days_and_is_idempotent(spark):
    cal = default_calendar(spark)
    once = extend_calendar(spark, cal, dt.date(2027, 1, 8))
    twice = extend_calendar(spark, once, dt.date(2027, 1, 8))
    assert once.count() == 2557 + 8 == twice.count()
    assert extend_calendar(spark, cal, dt.date(2025, 1, 1)).count() == 2557
    sunday = once.where(F.col("date") == F.lit(dt.date(2027, 1, 3))).collect()[0]
    assert (sunday.day_of_week, sunday.is_weekend) == (6, True)


def test_market_classes(spark):
    pairs = [
        ("SPY", "SP500_ETF"),
        ("BTC-USD", "Bitcoin"),
        ("NVDA", "NVIDIA"),
        ("QQQ", "Nasdaq etf"),
        ("XBTC", None),
        ("LONG", "A Very Long Global Equity ETF"),
    ]
    got = {r.symbol: (r.market, r.fits) for r in quality.classify_universe(R.universe(spark, pairs)).collect()}
    assert got["SPY"] == ("SP500_ETF", True)
    assert got["BTC-USD"] == ("Crypto", True)
    assert got["NVDA"] == ("Equity", True)
    assert got["QQQ"] == ("Equity", True)
    assert got["XBTC"] == ("Crypto", True)
    assert got["LONG"] == ("A Very Long Global Equity ETF", False)
