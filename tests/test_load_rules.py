"""Row rules, rounding, volatility and winner selection of the load, on hand-built rows."""

from __future__ import annotations

import decimal

from tests import rows as R
from tickerlake.functions.dates import default_calendar
from tickerlake.operators import load, normalize, quality

D = decimal.Decimal


def _load(spark, landed, pairs=R.DEFAULT_UNIVERSE):
    return load.load_bars(R.deliveries(spark, landed), R.universe(spark, pairs))


def _facts_by_key(result):
    return {(r.symbol, r.date.isoformat()): r for r in result.facts.collect()}


def _rules(result):
    got = [(r.symbol, r.bar_date.isoformat() if r.bar_date else None, r.rule) for r in result.quarantine.collect()]
    return sorted(got, key=lambda t: (t[0], t[1] or "", t[2]))


def test_volatility_cases(spark):
    landed = [
        R.bar("NVDA", "2024-02-28", 100, 110, 95, 105, 1),
        R.bar("NVDA", "2024-02-29", 105, 108, 104, 106, 2),
        R.bar("BTC-USD", "2024-03-02", 50, 50, 50, 50, 0),
        R.bar("AAPL", "2024-03-01", 2, 2.0001, 2, 2, 5),
        R.bar("AAPL", "2024-03-04", 1, 1.00005, 1.00004, 1, 5),
        R.bar("AAPL", "2024-03-05", 10, 9, 11, 10, 5),
    ]
    facts = _facts_by_key(_load(spark, landed))
    assert facts[("NVDA", "2024-02-28")].volatility == D("0.1429")
    assert facts[("NVDA", "2024-02-29")].volatility == D("0.0377")
    assert facts[("BTC-USD", "2024-03-02")].volatility == D("0.0000")
    assert facts[("AAPL", "2024-03-01")].volatility == D("0.0001")
    assert facts[("AAPL", "2024-03-04")].high_price == D("1.0001")
    assert facts[("AAPL", "2024-03-04")].low_price == D("1.0000")
    assert facts[("AAPL", "2024-03-04")].volatility == D("0.0001")
    assert facts[("AAPL", "2024-03-05")].volatility == D("-0.2000")
    assert all(r.adj_close == r.close_price for r in facts.values())
    assert facts[("NVDA", "2024-02-28")].year == 2024


def test_each_rule_names_the_bad_row(spark):
    landed = [
        R.bar("MSFT", "2024-03-01", 10, 11, 9, float("nan"), 5),
        R.bar("MSFT", "2024-03-04", -1, 11, 9, 10, 5),
        R.bar("MSFT", "2024-03-05", 10, 11, 0, 0, 5),
        R.bar("MSFT", "2024-03-06", 1e8, 1e8, 9, 10, 5),
        R.bar("ZZZZ", "2024-03-01", 10, 11, 9, 10, 5),
        R.bar("MSFT", None, 10, 11, 9, 10, 5),
        R.bar("MSFT", "2024-03-07", 10, 11, 9, 10, -3),
        R.bar("MSFT", "2024-03-08", 10, 11, 9, 10, None),
    ]
    result = _load(spark, landed)
    assert result.facts.count() == 0
    assert _rules(result) == [
        ("MSFT", None, "no_date"),
        ("MSFT", "2024-03-01", "incomplete"),
        ("MSFT", "2024-03-04", "negative"),
        ("MSFT", "2024-03-05", "zero_close"),
        ("MSFT", "2024-03-06", "overflow"),
        ("MSFT", "2024-03-07", "negative"),
        ("MSFT", "2024-03-08", "incomplete"),
        ("ZZZZ", "2024-03-01", "unknown_symbol"),
    ]


def test_first_failing_rule_wins(spark):
    landed = [
        R.bar("ZZZZ", "2024-03-01", 10, 11, 9, float("nan"), 5),
        R.bar("ZZZZ", None, -1, 11, 9, 10, 5),
        R.bar("ZZZZ", "2024-03-02", -1, 11, 9, 0, 5),
        R.bar("MSFT", "2024-03-02", -1e9, 11, 9, 0, 5),
    ]
    assert _rules(_load(spark, landed)) == [
        ("MSFT", "2024-03-02", "negative"),
        ("ZZZZ", None, "no_date"),
        ("ZZZZ", "2024-03-01", "incomplete"),
        ("ZZZZ", "2024-03-02", "unknown_symbol"),
    ]


def test_latest_response_wins_and_ties_go_to_larger_delivery(spark):
    landed = [
        R.bar("NVDA", "2024-03-01", 1, 2, 1, 1.5, 10, delivery_id=5, fetched_at="2024-03-01 18:00:00"),
        R.bar("NVDA", "2024-03-01", 1, 2, 1, 1.6, 11, delivery_id=3, fetched_at="2024-03-02 18:00:00"),
        R.bar("NVDA", "2024-03-04", 1, 2, 1, 1.7, 12, delivery_id=8, fetched_at="2024-03-05 18:00:00"),
        R.bar("NVDA", "2024-03-04", 1, 2, 1, 1.8, 13, delivery_id=9, fetched_at="2024-03-05 18:00:00"),
    ]
    facts = _facts_by_key(_load(spark, landed))
    assert facts[("NVDA", "2024-03-01")].volume == 11
    assert facts[("NVDA", "2024-03-04")].volume == 13


def test_invalid_newer_row_does_not_displace_an_older_valid_one(spark):
    landed = [
        R.bar("NVDA", "2024-03-01", 1, 2, 1, 1.5, 10, fetched_at="2024-03-01 18:00:00"),
        R.bar("NVDA", "2024-03-01", 1, 2, 1, float("nan"), 11, fetched_at="2024-03-02 18:00:00"),
    ]
    result = _load(spark, landed)
    assert _facts_by_key(result)[("NVDA", "2024-03-01")].volume == 10
    assert _rules(result) == [("NVDA", "2024-03-01", "incomplete")]


def test_identical_copies_count_once_but_different_rows_quarantine_the_key(spark):
    landed = [
        R.bar("NVDA", "2024-03-01", 1, 2, 1, 1.5, 10, delivery_id=1, fetched_at="2024-03-01 18:00:00"),
        R.bar("NVDA", "2024-03-01", 1, 2, 1, 1.5, 10, delivery_id=1, fetched_at="2024-03-01 18:00:00"),
        R.bar("AAPL", "2024-03-01", 1, 2, 1, 1.5, 10, delivery_id=2, fetched_at="2024-03-01 18:00:00"),
        R.bar("AAPL", "2024-03-01", 1, 2, 1, 1.5, 12, delivery_id=4, fetched_at="2024-03-02 18:00:00"),
        R.bar("AAPL", "2024-03-01", 1, 2, 1, 1.5, 13, delivery_id=4, fetched_at="2024-03-02 18:00:00"),
    ]
    result = _load(spark, landed)
    facts = _facts_by_key(result)
    assert facts[("NVDA", "2024-03-01")].volume == 10
    assert ("AAPL", "2024-03-01") not in facts
    assert _rules(result) == [("AAPL", "2024-03-01", "duplicate_key")] * 2


def test_datetime_takes_its_own_calendar_date_without_zone_shift(spark):
    landed = [R.bar("BTC-USD", None, 5, 6, 4, 5, 1.5, datetime_="2024-03-02 23:30:00")]
    facts = _facts_by_key(_load(spark, landed))
    assert ("BTC-USD", "2024-03-02") in facts
    assert facts[("BTC-USD", "2024-03-02")].volume == 2


def test_volume_rounds_half_to_even_and_prices_half_away_from_zero(spark):
    landed = [
        R.bar("NVDA", "2024-03-01", 1.00005, 2, 1, 1.5, 2.5),
        R.bar("NVDA", "2024-03-04", 1, 2, 1, 1.5, 3.5),
    ]
    facts = _facts_by_key(_load(spark, landed))
    assert facts[("NVDA", "2024-03-01")].volume == 2
    assert facts[("NVDA", "2024-03-01")].open_price == D("1.0001")
    assert facts[("NVDA", "2024-03-04")].volume == 4


def test_storage_cast_flags_values_that_do_not_fit(spark):
    landed = [R.bar("MSFT", "2024-03-06", 1e8, 1e8, 9, 10, 5), R.bar("MSFT", "2024-03-07", 1, 2, 1, 1, 1e19)]
    cast = normalize.bar_storage_cast(normalize.incomplete_bar_drop(normalize.bar_projection(R.deliveries(spark, landed))))
    got = sorted((r.date.isoformat(), r.open_price, r.volume, r.fits) for r in cast.collect())
    assert got == [("2024-03-06", None, 5, False), ("2024-03-07", D("1.0000"), None, False)]


def test_check_fk_date_reports_days_past_the_default_calendar(spark):
    landed = [R.bar("SPY", "2027-01-04", 10, 11, 9, 10, 5), R.bar("SPY", "2026-12-31", 10, 11, 9, 10, 5)]
    bars = normalize.incomplete_bar_drop(normalize.bar_projection(R.deliveries(spark, landed)))
    got = [(r.date.isoformat(), r.rows) for r in quality.check_fk_date(bars, default_calendar(spark)).collect()]
    assert got == [("2027-01-04", 1)]


def test_ticker_dimension_truncates_mean_volume(spark):
    landed = [R.bar("NVDA", "2024-02-28", 100, 110, 95, 105, 1), R.bar("NVDA", "2024-02-29", 105, 108, 104, 106, 2)]
    result = _load(spark, landed)
    dim = load.ticker_dimension(result.facts, R.universe(spark, R.DEFAULT_UNIVERSE), R.ts("2024-03-01 00:00:00"))
    (row,) = dim.collect()
    assert (row.first_date.isoformat(), row.last_date.isoformat(), row.avg_volume) == ("2024-02-28", "2024-02-29", 1)
    assert row.market == "Equity" and row.sector is None
