"""A daily run from a provider: bad bars, empty answers and failed calls do not hold up the other symbols."""

from __future__ import annotations

import pandas as pd

from tests import rows as R
from tickerlake.plans.loads import run_full_load
from tickerlake.plans.provider_run import call_each_symbol, run_from_provider
from tickerlake.session import new_run_dir
from tickerlake.sources.warehouse import Warehouse, version_of


def made_up_service(symbol: str, start: str, end: str) -> pd.DataFrame:
    """Stands in for a market-data client: MSFT fails, SPY has nothing, AAPL has one bad bar, NVDA one good and one bad."""
    if symbol == "MSFT":
        raise TimeoutError("service unavailable")
    opens = {"SPY": [], "AAPL": [-1.0], "NVDA": [1.0, float("nan")]}[symbol]
    days = [pd.Timestamp(start).date(), pd.Timestamp(end).date() - pd.Timedelta(days=1)][: len(opens)]
    return pd.DataFrame({"Date": days, "Open": opens, "High": 3.0, "Low": 1.0, "Close": 2.0, "Volume": 7.0})


def test_every_symbol_gets_its_outcome_and_good_bars_load(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-provider-run"))
    landed = [R.bar(s, day, 1, 1, 1, 1, 1) for s, day in (("NVDA", "2024-02-28"), ("MSFT", "2024-02-28"), ("BTC-USD", "2024-03-02"))]
    universe = R.universe(spark, R.DEFAULT_UNIVERSE)
    run_full_load(spark, wh, R.deliveries(spark, landed), universe, R.ts("2024-02-29 00:00:00"))
    run_ts = R.ts("2024-03-02 18:00:00")
    ask = call_each_symbol(made_up_service, run_ts)
    want = {
        ("NVDA", "loaded", 1, 1, 2, R.d("2024-02-29")),
        ("AAPL", "no_new_rows", 0, 1, 0, None),
        ("SPY", "no_new_rows", 0, 0, 0, None),
        ("MSFT", "fetch_error", 0, 0, 1, R.d("2024-02-28")),
        ("BTC-USD", "up_to_date", 0, 0, 1, R.d("2024-03-02")),
    }
    assert {tuple(r) for r in run_from_provider(spark, wh, ask, universe, R.d("2024-03-02"), run_ts).collect()} == want
    label = str(version_of(run_ts))
    assert {(r.symbol, r.rule) for r in wh.quarantine(label).collect()} == {("AAPL", "negative"), ("NVDA", "incomplete")}
    errors = wh.report("fetch_errors", label).collect()
    assert [r.symbol for r in errors] == ["MSFT"] and "service unavailable" in errors[0].error

    def never(windows):
        raise AssertionError("a repeated run must not ask again")

    assert {tuple(r) for r in run_from_provider(spark, wh, never, universe, R.d("2024-03-02"), run_ts).collect()} == want
