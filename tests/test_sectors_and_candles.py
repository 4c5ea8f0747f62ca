"""Sector intervals, sector returns, candles, unmet demand, and forecasts and drift of short histories, by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.rows import d, ts
from tickerlake import schemas
from tickerlake.operators import analytics, lookups, quality, sectors


def _tags(spark, rows):
    return spark.createDataFrame([(s, x, ts(t)) for s, x, t in rows], schemas.SECTOR_ASSIGNMENTS)


def _facts(spark, rows):
    schema = "symbol string, date date, open_price decimal(12,4), high_price decimal(12,4), low_price decimal(12,4), close_price decimal(12,4), volume bigint"
    return spark.createDataFrame([(s, d(day), *[Decimal(p) for p in prices], v) for s, day, prices, v in rows], schema)


def test_sector_intervals(spark):
    tags = [
        ("A", " Tech ", "2024-01-01 00:00:00"),
        ("A", "Tech", "2024-01-02 00:00:00"),  # repeats the current sector
        ("A", "x" * 51, "2024-01-03 00:00:00"),  # too long: changes nothing
        ("A", None, "2024-01-04 00:00:00"),
        ("A", "Tech", "2024-01-05 00:00:00"),
        ("A", None, "2024-01-06 00:00:00"),  # loses to the sector given at the same time
        ("A", "Energy", "2024-01-06 00:00:00"),
        ("B", None, "2024-01-01 00:00:00"),
    ]
    got = sorted(tuple(r) for r in sectors.sector_history(_tags(spark, tags + tags)).collect())
    assert [r[:3] for r in got] == [
        ("A", "Energy", ts("2024-01-06 00:00:00")),
        ("A", "Tech", ts("2024-01-01 00:00:00")),
        ("A", "Tech", ts("2024-01-05 00:00:00")),
    ]
    assert [r[3] for r in got] == [None, ts("2024-01-04 00:00:00"), ts("2024-01-06 00:00:00")]


def test_sector_index_uses_the_sector_held_at_midnight(spark):
    returns = spark.createDataFrame(
        [("A", d("2024-01-02"), 0.1), ("B", d("2024-01-02"), 0.3), ("A", d("2024-01-03"), -0.5), ("C", d("2024-01-03"), 9.0)],
        "symbol string, date date, ret double",
    )
    tags = [("A", "Tech", "2024-01-02 00:00:00"), ("B", "TECH", "2024-01-01 12:00:00"), ("C", "Tech", "2024-01-03 00:00:01")]
    got = sectors.sector_return_index(returns, sectors.sector_history(_tags(spark, tags))).orderBy("date").collect()
    assert [(r.date, r.sector, r.symbols) for r in got] == [(d("2024-01-02"), "tech", 2), (d("2024-01-03"), "tech", 1)]
    assert [r.index_level for r in got] == pytest.approx([120.0, 60.0])


def test_candles_keep_a_week_whole_across_the_year_end(spark):
    facts = _facts(spark, [("A", "2024-12-31", "1521", 5), ("A", "2025-01-05", "3914", 7)])
    got = {(r.period, r.start): tuple(r)[3:] for r in analytics.period_candles(facts).collect()}
    assert got[("week", d("2024-12-30"))] == (1, 9, 1, 4, 12, 2)
    assert got[("month", d("2024-12-01"))] == (1, 5, 2, 1, 5, 1)
    assert len(got) == 3


def test_unmet_subjects_and_their_reasons(spark):
    asked = ["abc", " ABC\t", "Gone Inc", "landed", "what", "live", "  ", None]
    requests = spark.createDataFrame(
        [(i, ts("2024-01-01 10:00:00"), s, None) for i, s in enumerate(asked)] * 2,
        "request_id bigint, requested_at timestamp_ntz, subject string, as_of date",
    )
    names = "symbol string, name string"
    universe = spark.createDataFrame([("ABC", None), ("GONE", " gone inc"), ("LIVE", "Live")], names)
    tickers = spark.createDataFrame([("LIVE", "Live")], names)
    landed = spark.createDataFrame([("LANDED",), ("LIVE",)], "symbol string")
    got = {r.subject: (r.requests, r.reason) for r in lookups.unmet_lookup_demand(requests, tickers, universe, landed).collect()}
    assert got == {"abc": (2, "not_loaded"), "gone inc": (1, "not_loaded"), "landed": (1, "not_listed"), "what": (1, "unknown")}


def test_request_lags(spark):
    days = [None, "2024-01-31", "2024-01-27", "2024-01-26", "2023-12-31", "2024-02-01"]
    requests = spark.createDataFrame(
        [(i, ts("2024-01-31 23:00:00"), None, day and d(day)) for i, day in enumerate(days)],
        "request_id bigint, requested_at timestamp_ntz, subject string, as_of date",
    )
    got = {r.band: (r.requests, r.max_lag_days) for r in quality.request_latency_report(requests).collect()}
    assert got == {"same_day": (2, 0), "next_days": (1, 4), "late": (1, 5), "very_late": (1, 31), "early": (1, -1)}


def test_short_histories_get_a_naive_forecast_and_no_drift(spark):
    facts = _facts(spark, [("A", "2024-01-01", "1111", 5), ("B", "2024-01-01", "1111", 5), ("B", "2024-01-02", "2222", 6)])
    forecasts = {r.symbol: (r.forecast_close, r.method) for r in analytics.close_forecast_next_day(facts).collect()}
    assert forecasts == {"A": (1.0, "naive"), "B": (2.0, "naive")}
    drift = {r.symbol: (r.history_bars, r.recent_bars, r.psi, r.drift) for r in analytics.volume_distribution_drift(facts).collect()}
    assert drift == {"A": (0, 1, None, False), "B": (0, 2, None, False)}
