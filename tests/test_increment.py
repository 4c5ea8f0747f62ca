"""Incremental loads into a warehouse: backfill, increment, no-op rerun, restart and year partitions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests import rows as R
from tickerlake.operators import load, lookups
from tickerlake.plans.loads import run_daily_increment, run_full_load, write_fact_batch
from tickerlake.session import local_path, new_run_dir
from tickerlake.sources.warehouse import Warehouse

UNIVERSE = [("NVDA", "NVIDIA"), ("AAPL", "Apple")]


def _provider(spark, landed):
    return load.load_facts(R.deliveries(spark, landed), R.universe(spark, UNIVERSE))


def _tickers(wh):
    return {r.symbol: r for r in wh.tickers().collect()}


def test_backfill_then_increment_then_no_op(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-increment"))
    u = R.universe(spark, UNIVERSE)
    first = [R.bar("NVDA", "2024-02-28", 100, 110, 95, 105, 1), R.bar("NVDA", "2024-02-29", 105, 108, 104, 106, 2)]
    run1 = R.ts("2024-02-29 18:00:00")
    out = run_daily_increment(spark, wh, _provider(spark, first), u, dt.date(2024, 2, 29), run1)
    nvda = _tickers(wh)["NVDA"]
    assert (nvda.first_date, nvda.last_date, nvda.avg_volume) == (R.d("2024-02-28"), R.d("2024-02-29"), 1)
    assert nvda.created_at == run1
    report = {r.symbol: r.status for r in out.report.collect()}
    assert report == {"NVDA": "loaded", "AAPL": "no_new_rows"}

    current = wh.tickers().withColumn("sector", F.when(F.col("symbol") == "NVDA", F.lit("Technology")))
    wh.write_tickers(current, 20240301000000)
    more = first + [R.bar("NVDA", "2024-03-01", 106, 107, 105, 106, 900)]
    run2 = R.ts("2024-03-01 18:00:00")
    run_daily_increment(spark, wh, _provider(spark, more), u, dt.date(2024, 3, 1), run2)
    nvda = _tickers(wh)["NVDA"]
    assert (nvda.avg_volume, nvda.last_date, nvda.first_date) == (900, R.d("2024-03-01"), R.d("2024-02-28"))
    assert (nvda.sector, nvda.created_at) == ("Technology", run1)
    facts_before = sorted(tuple(r) for r in wh.facts().collect())

    again = run_daily_increment(spark, wh, _provider(spark, more), u, dt.date(2024, 3, 1), R.ts("2024-03-01 19:00:00"))
    assert {r.symbol: r.status for r in again.report.collect()}["NVDA"] == "up_to_date"
    assert sorted(tuple(r) for r in wh.facts().collect()) == facts_before

    facts = wh.facts()
    picks = {}
    for day in ("2024-03-04", "2024-03-01", "2024-02-28"):
        got = lookups.latest_bar_before(facts, R.d(day)).collect()
        picks[day] = got[0].date.isoformat() if got else None
    assert picks == {"2024-03-04": "2024-03-01", "2024-03-01": "2024-02-29", "2024-02-28": None}


def test_restart_after_dimension_write_ends_in_the_uninterrupted_state(spark):
    u = R.universe(spark, UNIVERSE)
    stored = [R.bar("NVDA", "2024-02-28", 100, 110, 95, 105, 1, fetched_at="2024-02-28 18:00:00")]
    landed = stored + [
        R.bar("NVDA", "2024-02-29", 105, 108, 104, 106, 7, fetched_at="2024-02-29 18:00:00"),
        R.bar("AAPL", "2024-02-29", 5, 6, 4, 5, 3, fetched_at="2024-02-29 18:00:00"),
    ]
    states = []
    for interrupted in (False, True):
        wh = Warehouse(spark, new_run_dir(spark, "test-restart"))
        run_full_load(spark, wh, R.deliveries(spark, stored), u, R.ts("2024-02-28 20:00:00"))
        provider = _provider(spark, landed)
        run_ts = R.ts("2024-02-29 18:00:00")
        if interrupted:
            out = run_daily_increment(spark, wh, provider, u, dt.date(2024, 2, 29), run_ts, stop_after_dimension=True)
            assert not out.completed and wh.facts().count() == 1
        run_daily_increment(spark, wh, provider, u, dt.date(2024, 2, 29), run_ts)
        states.append((sorted(tuple(r) for r in wh.tickers().collect()), sorted(tuple(r) for r in wh.facts().collect())))
    assert states[0] == states[1]
    assert len(states[0][1]) == 3


def _year_files(wh):
    """Per year folder: its data files (month folders included) with modification times."""
    root = local_path(wh.path("fact_ohlcv"))
    out = {}
    for entry in sorted(os.listdir(root)):
        if entry.startswith("year="):
            files = []
            for folder, _, names in os.walk(os.path.join(root, entry)):
                files += [(os.path.relpath(os.path.join(folder, n), root), os.path.getmtime(os.path.join(folder, n))) for n in names]
            out[entry] = sorted(files)
    return out


def test_only_touched_years_are_rewritten(spark):
    u = R.universe(spark, UNIVERSE)
    landed = [
        R.bar("NVDA", "2023-06-01", 1, 2, 1, 1.5, 10),
        R.bar("NVDA", "2024-06-03", 1, 2, 1, 1.5, 10),
    ]
    wh = Warehouse(spark, new_run_dir(spark, "test-years"))
    run_full_load(spark, wh, R.deliveries(spark, landed), u, R.ts("2024-06-04 00:00:00"))
    before = _year_files(wh)
    batch = _provider(spark, [R.bar("NVDA", "2024-06-04", 1, 2, 1, 1.7, 11), R.bar("NVDA", "2025-01-02", 1, 2, 1, 1.8, 12)])
    landed_march = R.bar("NVDA", "2024-03-05", 1, 2, 1, 1.5, 10)
    run_full_load(spark, wh, R.deliveries(spark, landed + [landed_march]), u, R.ts("2024-06-04 00:00:00"))
    before = _year_files(wh)
    years = write_fact_batch(wh, batch)
    after = _year_files(wh)
    assert years == [2024, 2025]
    assert after["year=2023"] == before["year=2023"]
    assert after["year=2024"] != before["year=2024"]
    march = [f for f in before["year=2024"] if "month=3/" in f[0]]
    assert march and all(f in after["year=2024"] for f in march)
    assert "year=2025" in after and "year=2025" not in before
    got = sorted((r.date.isoformat(), r.year) for r in wh.facts().collect())
    assert got == [
        ("2023-06-01", 2023), ("2024-03-05", 2024), ("2024-06-03", 2024), ("2024-06-04", 2024), ("2025-01-02", 2025),
    ]


def test_create_keeps_or_resets_existing_tables(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-create"))
    wh.create(1)
    assert wh.facts().count() == 0 and wh.tickers().count() == 0 and wh.calendar().count() == 2557
    landed = [R.bar("NVDA", "2024-02-28", 100, 110, 95, 105, 1)]
    run_full_load(spark, wh, R.deliveries(spark, landed), R.universe(spark, UNIVERSE), R.ts("2024-03-01 00:00:00"))
    wh.create(20240302000000)
    assert wh.facts().count() == 1 and wh.tickers().count() == 1
    wh.create(20240303000000, reset=True)
    assert wh.facts().count() == 0 and wh.tickers().count() == 0 and wh.calendar().count() == 2557


def test_lookback_rereads_and_replaces_recent_bars(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-lookback"))
    u = R.universe(spark, UNIVERSE)
    first = [R.bar("NVDA", "2024-02-28", 100, 110, 95, 105, 1, fetched_at="2024-02-28 18:00:00")]
    run_daily_increment(spark, wh, _provider(spark, first), u, dt.date(2024, 2, 28), R.ts("2024-02-28 18:00:00"))
    revised = first + [R.bar("NVDA", "2024-02-28", 100, 110, 95, 107, 3, fetched_at="2024-02-29 18:00:00")]
    plain = run_daily_increment(spark, wh, _provider(spark, revised), u, dt.date(2024, 2, 29), R.ts("2024-02-29 18:00:00"))
    assert [r.close_price for r in wh.facts().collect()] == [105]
    assert plain.batch.count() == 0
    run_daily_increment(
        spark, wh, _provider(spark, revised), u, dt.date(2024, 2, 29), R.ts("2024-02-29 19:00:00"), lookback_days=2
    )
    assert [(r.close_price, r.volume) for r in wh.facts().collect()] == [(107, 3)]


def test_partition_write_equals_the_daily_increment(spark, sf0001):
    from tickerlake.jobs import runs

    cols = ["symbol", "date", "close_price", "volume", "year"]
    written = sorted(tuple(r) for r in runs.fact_year_partition_write(spark, sf0001).collect())
    increment = sorted(tuple(r) for r in runs.bars_daily_increment(spark, sf0001).select(*cols).collect())
    assert written == increment


def test_ticker_upsert_overwrites_with_incoming_nulls_and_keeps_sector_and_creation(spark):
    from tickerlake.operators import merge
    from tickerlake import schemas

    t0, t1 = R.ts("2024-01-01 00:00:00"), R.ts("2024-02-01 00:00:00")
    old = spark.createDataFrame(
        [
            ("NVDA", "NVIDIA", "Equity", "Technology", R.d("2020-01-02"), R.d("2023-12-29"), 100, t0),
            ("OLD", "Old Co", "Equity", "Energy", R.d("2020-01-02"), R.d("2021-01-04"), 5, t0),
        ],
        schemas.DIM_TICKERS,
    )
    new = spark.createDataFrame(
        [
            ("NVDA", "NVIDIA Corp", "Equity", None, None, R.d("2024-01-31"), 7, t1),
            ("NEW", "New Co", "Equity", None, R.d("2024-01-02"), R.d("2024-01-31"), 3, t1),
        ],
        schemas.DIM_TICKERS,
    )
    got = {r.symbol: r for r in merge.ticker_upsert(old, new, t1).collect()}
    assert (got["NVDA"].name, got["NVDA"].first_date, got["NVDA"].avg_volume) == ("NVIDIA Corp", None, 7)
    assert (got["NVDA"].sector, got["NVDA"].created_at) == ("Technology", t0)
    assert got["OLD"] == old.where("symbol = 'OLD'").collect()[0]
    assert (got["NEW"].sector, got["NEW"].created_at) == (None, t1)
