"""Name resolution, point-in-time answers and per-symbol analytics on hand-built rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal

from tests import rows as R
from tickerlake import schemas
from tickerlake.operators import analytics, load, lookups

D = decimal.Decimal


def _facts(spark, bars):
    return load.load_facts(R.deliveries(spark, bars), R.universe(spark, [(b[2], b[2]) for b in bars]))


def test_subject_resolution_order_and_ambiguity(spark):
    tickers = R.universe(
        spark,
        [("ABC", "Alpha Corp"), ("abc", "Other"), ("XYZ", "  Shared Name "), ("QRS", "shared name"), ("NUL", None), ("Tab", "Tab Co")],
    )
    subjects = spark.createDataFrame(
        [("ABC",), (" ABC\t",), ("Abc",), ("alpha corp",), ("Shared Name",), ("nul",), ("NUL",), ("nobody",), ("TAB",), (None,)],
        "subject string",
    )
    got = {r.subject: (r.symbol, r.matched_by, r.candidates) for r in lookups.resolve_subjects(subjects, tickers).collect()}
    assert got["ABC"] == ("ABC", "symbol", 1)
    assert got[" ABC\t"] == ("ABC", "symbol", 1)
    assert got["Abc"] == (None, "ambiguous", 2)
    assert got["alpha corp"] == ("ABC", "name", 1)
    assert got["Shared Name"] == (None, "ambiguous", 2)
    assert got["nul"] == ("NUL", "symbol_case", 1)
    assert got["NUL"] == ("NUL", "symbol", 1)
    assert got["nobody"] == (None, "none", 0)
    assert got["TAB"] == ("Tab", "symbol_case", 1)
    assert None not in got


def test_price_answers_statuses_and_request_copies(spark):
    bars = [R.bar("NVDA", "2024-02-28", 1, 2, 1, 1.5, 10), R.bar("NVDA", "2024-03-01", 1, 2, 1, 1.7, 10)]
    facts = _facts(spark, bars)
    tickers = R.universe(spark, [("NVDA", "NVIDIA"), ("NVDX", "Nvidia"), ("AAPL", "Apple")])
    requests = spark.createDataFrame(
        [
            (1, R.ts("2024-03-05 10:00:00"), " nvda ", None),
            (1, R.ts("2024-03-05 10:00:00"), " nvda ", None),
            (2, R.ts("2024-03-05 10:00:00"), "NVDA", R.d("2024-03-01")),
            (3, R.ts("2024-03-05 10:00:00"), "NVDA", R.d("2024-02-28")),
            (4, R.ts("2024-03-05 10:00:00"), "nvidia", R.d("2024-03-02")),
            (5, R.ts("2024-03-05 10:00:00"), "AAPL", R.d("2024-03-02")),
            (6, R.ts("2024-03-05 10:00:00"), None, R.d("2024-03-02")),
        ],
        schemas.PRICE_REQUESTS,
    )
    got = {r.request_id: r for r in lookups.price_request_answers(requests, facts, tickers).collect()}
    assert len(got) == 6
    assert (got[1].symbol, got[1].day, got[1].bar_date, got[1].status) == ("NVDA", R.d("2024-03-05"), R.d("2024-03-01"), "ok")
    assert got[1].close_price == D("1.7000")
    assert (got[2].bar_date, got[2].status) == (R.d("2024-02-28"), "ok")
    assert (got[3].symbol, got[3].bar_date, got[3].status) == ("NVDA", None, "no_bar")
    assert (got[4].symbol, got[4].status) == (None, "ambiguous")
    assert (got[5].symbol, got[5].status) == ("AAPL", "no_bar")
    assert (got[6].symbol, got[6].status) == (None, "unknown_subject")


def test_asof_agrees_with_latest_bar_for_each_pair(spark):
    bars = [R.bar("NVDA", day, 1, 2, 1, 1 + i / 10, 10 + i) for i, day in enumerate(["2024-02-28", "2024-02-29", "2024-03-04"])]
    facts = _facts(spark, bars)
    days = [R.d(x) for x in ("2024-02-27", "2024-02-28", "2024-03-02", "2024-03-04", "2024-03-05")]
    requests = spark.createDataFrame([("NVDA", d) for d in days] + [("NVDA", days[0])], "symbol string, day date")
    asof = {r.day: r.bar_date for r in lookups.asof_bars(requests, facts).collect()}
    for d in days:
        latest = lookups.latest_bar_before(facts, d).collect()
        assert asof[d] == (latest[0].date if latest else None)


def test_returns_windows_and_gaps(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-05", "2024-01-06", "2024-01-08", "2024-01-12"]
    closes = [10, 11, 12.1, 11, 11, 22]
    bars = [R.bar("AAA", d, 1, 30, 1, c, 5) for d, c in zip(days, closes)]
    facts = _facts(spark, bars)
    rets = {r.date.isoformat(): (r.prev_date.isoformat(), round(r.ret, 9)) for r in analytics.daily_returns(facts).collect()}
    assert rets["2024-01-02"] == ("2024-01-01", 0.1)
    assert rets["2024-01-12"] == ("2024-01-08", 1.0)
    assert len(rets) == 5
    (gap,) = analytics.missing_trading_days(facts).collect()
    assert (gap.missing, gap.first_missing, gap.last_missing) == (5, R.d("2024-01-03"), R.d("2024-01-11"))
    ma = {r.date.isoformat(): r.ma20 for r in analytics.moving_average_close(facts, windows=(3,)).withColumnRenamed("ma3", "ma20").collect()}
    assert ma["2024-01-02"] is None and abs(ma["2024-01-05"] - (10 + 11 + 12.1) / 3) < 1e-9
    errs = {r.year: r for r in analytics.naive_forecast_error(facts).collect()}
    assert errs[2024].n == 5 and abs(errs[2024].mae - (1 + 1.1 + 1.1 + 0 + 11) / 5) < 1e-9


def test_rollup_levels_and_month_end(spark):
    bars = [R.bar("AAA", "2024-01-31", 1, 2, 1, 1.5, 5), R.bar("AAA", "2024-04-02", 1, 2, 1, 1.6, 7), R.bar("BTC-X", "2024-02-03", 1, 2, 1, 1.5, 9)]
    facts = _facts(spark, bars)
    tickers = load.ticker_dimension(facts, R.universe(spark, [("AAA", "Alpha"), ("BTC-X", "Coin")]), dt.datetime(2024, 5, 1))
    rolled = {(r.level, r.market, r.year, r.quarter): (r.volume, r.bars) for r in analytics.market_volume_rollup(facts, tickers).collect()}
    assert rolled[(0, None, None, None)] == (D(21), 3)
    assert rolled[(1, "Equity", None, None)] == (D(12), 2)
    assert rolled[(2, "Crypto", 2024, None)] == (D(9), 1)
    assert rolled[(3, "Equity", 2024, 2)] == (D(7), 1)
    ends = {(r.symbol, r.month.isoformat()): r.on_month_end for r in analytics.month_end_closes(facts).collect()}
    assert ends[("AAA", "2024-01-01")] is True and ends[("AAA", "2024-04-01")] is False
