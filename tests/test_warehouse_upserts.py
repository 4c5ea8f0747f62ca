"""Upserts, reruns and streams on one warehouse that already holds data. All bars are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import rows as R
from tickerlake.jobs import lookups
from tickerlake.operators import load
from tickerlake.plans.loads import run_daily_increment, run_full_load
from tickerlake.plans.replay import apply_responses
from tickerlake.session import new_run_dir
from tickerlake.sources.warehouse import Warehouse
from tickerlake.streaming.deliveries import read_latest, update_latest

UNIVERSE = [("NVDA", "NVIDIA"), ("AAPL", "Apple")]


def _days(warehouse):
    return sorted((r.symbol, r.date.isoformat(), float(r.close_price)) for r in warehouse.facts().collect())


def test_full_load_daily_run_and_upserts_keep_every_bar(spark):
    wh, u = Warehouse(spark, new_run_dir(spark, "test-one-warehouse")), R.universe(spark, UNIVERSE)
    history = [R.bar("NVDA", "2024-01-02", 1, 2, 1, 2, 5), R.bar("NVDA", "2024-01-03", 1, 2, 1, 3, 5)]
    run_full_load(spark, wh, R.deliveries(spark, history), u, R.ts("2024-01-03 18:00:00"))
    daily = load.load_facts(R.deliveries(spark, [R.bar("NVDA", "2024-01-04", 1, 2, 1, 4, 5)]), u)
    run_daily_increment(spark, wh, daily, u, dt.date(2024, 1, 4), R.ts("2024-01-04 18:00:00"))
    late = [
        R.bar("NVDA", "2024-01-05", 1, 2, 1, 5, 5, fetched_at="2024-06-02 18:00:00"),
        R.bar("NVDA", "2024-01-02", 1, 2, 1, 9, 5, fetched_at="2024-01-01 18:00:00"),  # older than the stored one
    ]
    apply_responses(wh, R.deliveries(spark, late), u, "late")
    assert _days(wh) == [("NVDA", f"2024-01-0{k}", float(k)) for k in (2, 3, 4, 5)]


def test_a_month_that_loses_its_only_bar_ends_empty(spark):
    wh, u = Warehouse(spark, new_run_dir(spark, "test-empty-month")), R.universe(spark, UNIVERSE)
    apply_responses(wh, R.deliveries(spark, [R.bar("NVDA", "2024-01-02", 1, 2, 1, 2, 5)]), u, "first")
    twice = [R.bar("NVDA", "2024-01-02", 1, 2, 1, c, 5, delivery_id=10**6, fetched_at="2024-07-01 18:00:00") for c in (3, 4)]
    apply_responses(wh, R.deliveries(spark, twice), u, "second")
    assert _days(wh) == []


def test_rerun_of_a_finished_daily_run_changes_nothing(spark):
    wh, u = Warehouse(spark, new_run_dir(spark, "test-rerun")), R.universe(spark, UNIVERSE)
    landed = [R.bar("NVDA", "2024-01-02", 1, 2, 1, 2, 5)]
    run_daily_increment(spark, wh, load.load_facts(R.deliveries(spark, landed), u), u, dt.date(2024, 1, 2), R.ts("2024-01-02 18:00:00"))
    landed += [R.bar("NVDA", "2024-01-03", 1, 2, 1, 3, 7), R.bar("AAPL", "2024-01-03", 1, 2, 1, 3, 7)]
    bars = load.load_facts(R.deliveries(spark, landed), u)
    states = []
    for _ in range(2):
        run_daily_increment(spark, wh, bars, u, dt.date(2024, 1, 3), R.ts("2024-01-03 18:00:00"))
        states.append((_days(wh), sorted(tuple(r) for r in wh.tickers().collect())))
    assert states[0] == states[1]
    assert [row[0] for row in states[0][1]] == ["AAPL", "NVDA"]


def test_a_negative_bar_is_refused_before_any_write(spark):
    wh, u = Warehouse(spark, new_run_dir(spark, "test-negative")), R.universe(spark, UNIVERSE)
    good = load.load_facts(R.deliveries(spark, [R.bar("NVDA", "2024-01-02", 1, 2, 1, 2, 5)]), u)
    bad = good.withColumn("volume", -F.col("volume"))
    with pytest.raises(ValueError, match="NVDA on 2024-01-02"):
        run_daily_increment(spark, wh, bad, u, dt.date(2024, 1, 2), R.ts("2024-01-02 18:00:00"))
    assert wh.facts().isEmpty() and wh.tickers().isEmpty()


def test_latest_bars_after_a_first_batch_of_unknown_symbols(spark):
    wh, u = Warehouse(spark, new_run_dir(spark, "test-latest")), R.universe(spark, UNIVERSE)
    for number, symbol in enumerate(("NOPE", "NVDA")):
        batch = R.deliveries(spark, [R.bar(symbol, "2024-01-02", 1, 2, 1, 2, 5)])
        apply_responses(wh, batch, u, f"batch-{number}")
        update_latest(wh, batch, number)
        assert read_latest(spark, wh).count() == number


def test_latest_bar_falls_back_when_a_response_contradicts_itself(spark):
    wh, u = Warehouse(spark, new_run_dir(spark, "test-latest-lost")), R.universe(spark, UNIVERSE)
    batches = [
        ([("2024-01-02", 2), ("2024-02-05", 3)], "2024-02-05"),
        ([("2024-02-05", 4), ("2024-02-05", 5)], "2024-01-02"),
        ([("2023-12-01", 6)], "2024-01-02"),
        ([("2024-01-03", 7)], "2024-01-03"),
    ]
    for number, (bars, latest) in enumerate(batches):
        fetched = f"2024-03-0{number + 1} 18:00:00"
        batch = R.deliveries(spark, [R.bar("NVDA", day, 1, 9, 1, close, 5, delivery_id=number, fetched_at=fetched) for day, close in bars])
        apply_responses(wh, batch, u, f"batch-{number}")
        for _ in range(2):  # A batch that is run again changes nothing.
            update_latest(wh, batch, number)
            assert [str(r.date) for r in read_latest(spark, wh).collect()] == [latest]


def test_top_bars_refuse_more_than_the_policy_allows(spark):
    with pytest.raises(ValueError):
        lookups.top_by_volume(spark, "unused", k=501)


def test_a_batch_of_responses_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    days = [f"2024-01-{day:02d}" for day in range(2, 12)]
    u, wh = R.universe(spark, [("NVDA", "Nvidia")]), Warehouse(spark, new_run_dir(spark, "test-read-once"))
    for number, close in enumerate((2, 3)):
        landed = R.deliveries(spark, [R.bar("NVDA", day, 1, 4, 1, close, 5, number, f"2024-06-0{number + 1} 18:00:00") for day in days])
        apply_responses(wh, landed.mapInPandas(counted, landed.schema), u, f"read-{number}")
        assert read.value == len(days) * (number + 1)
    assert {(r.date.isoformat(), int(r.close_price)) for r in wh.facts().collect()} == {(day, 3) for day in days}
