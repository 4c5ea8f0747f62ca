"""Runs that reread unsettled days, retrained forecasts, training examples and correlations on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from tests import rows
from tickerlake.jobs import analytics as jobs
from tickerlake.jobs import common
from tickerlake.operators import correlations, forecasts, load, lookback
from tickerlake.plans.loads import run_daily_increment, run_full_load
from tickerlake.session import new_run_dir
from tickerlake.sources.warehouse import Warehouse


def test_a_run_rereads_as_many_days_as_bars_need_to_settle(spark):
    universe = rows.universe(spark, [("AA", "A"), ("BB", "B"), ("CC", "C")])
    landed = []
    for day in range(1, 21):  # Every bar of AA is corrected two days later, one of them after nine days; BB's never.
        date = dt.date(2026, 3, day)
        landed.append(rows.bar("AA", str(date), 1, 2, 1, 1, 5, fetched_at=f"{date} 18:00:00"))
        landed.append(rows.bar("AA", str(date), 1, 2, 1, 2, 5, fetched_at=f"{date + dt.timedelta(days=9 if day == 1 else 2)} 18:00:00"))
        landed.append(rows.bar("BB", str(date), 1, 2, 1, 1, 5, fetched_at=f"{date} 18:00:00"))
    stored = rows.deliveries(spark, landed)
    wh = Warehouse(spark, new_run_dir(spark, "test-lookback"))
    run_full_load(spark, wh, stored, universe, dt.datetime(2026, 3, 30))
    days = lookback.settling_days(stored, wh.facts()).checkpoint()
    assert {r.symbol: r.lookback_days for r in days.collect()} == {"AA": 2}
    assert lookback.settling_days(stored, wh.facts(), 100).first().lookback_days == 9

    later = [rows.bar(s, f"2026-03-{day}", 1, 2, 1, 7, 5, fetched_at="2026-03-31 18:00:00") for s in ("AA", "BB") for day in (18, 19, 20, 21)]
    provider = load.load_facts(stored.union(rows.deliveries(spark, later)), universe)
    as_of, found = dt.date(2026, 3, 31), []
    for hour in (18, 19):
        run = run_daily_increment(spark, wh, provider, universe, as_of, dt.datetime(2026, 3, 31, hour), lookback_days=days)
        report = lookback.lookback_report(wh.staged("changes", run.run_label), days)
        found.append({r.symbol: tuple(r)[1:] for r in report.collect()})
    cursor, end = dt.date(2026, 3, 20), dt.date(2026, 3, 21)
    assert found[0] == {"AA": (cursor, 2, 1, 2), "BB": (cursor, 0, 1, 0), "CC": (None, 0, 0, 0)}
    assert found[1] == {"AA": (end, 2, 0, 0), "BB": (end, 0, 0, 0), "CC": (None, 0, 0, 0)}
    closes = {(r.symbol, r.date.day): int(r.close_price) for r in wh.facts().collect()}
    assert [closes["AA", day] for day in (18, 19, 20, 21)] == [2, 7, 7, 7] and closes["BB", 20] == 1


def test_later_months_never_change_earlier_errors_or_versions(spark, sf0001):
    facts = common.facts(spark, sf0001).select("symbol", "date", "close_price").checkpoint()
    whole = [tuple(r) for r in forecasts.retrained_forecasts(facts).metrics.orderBy("month").collect()]
    cut = dt.date(2024, 6, 1)
    other = F.when(F.col("date") >= cut, F.col("close_price") * 2 + 1).otherwise(F.col("close_price")).cast("decimal(12,4)")
    changed = [tuple(r) for r in forecasts.retrained_forecasts(facts.withColumn("close_price", other)).metrics.orderBy("month").collect()]

    def rounded(found):
        return [(*r[:4], round(r[4], 12), round(r[5], 12)) for r in found if r[0] < cut]

    assert rounded(whole) == rounded(changed) and whole[0][2:4] == (1, True)
    assert sum(n * model for _, n, _, _, _, model in whole) <= 1.1 * sum(n * naive for _, n, _, _, naive, _ in whole)
    for before, after in zip(whole, whole[1:]):
        assert after[3] == (before[5] > before[4]) and after[2] == before[2] + after[3]


def test_a_pattern_is_learned_and_models_are_stored(spark, sf0001):
    start = dt.date(2020, 1, 1)
    bars = [(s, start + dt.timedelta(days=k), Decimal(100 if k % 2 else 110)) for s in ("A", "B") for k in range(600)]
    found = forecasts.retrained_forecasts(spark.createDataFrame(bars, "symbol string, date date, close_price decimal(12,4)"), prior_pairs=10)
    assert all(r.version == 1 and r.model_error < 0.2 * r.naive_error for r in found.metrics.collect())
    assert [(r.trained_before, r.pairs) for r in found.models.collect()] == [(dt.date(2021, 1, 1), 2 * 364)]
    none = forecasts.retrained_forecasts(spark.createDataFrame(bars[:1], "symbol string, date date, close_price decimal(12,4)"))
    assert none.metrics.count() == 0

    folder = new_run_dir(spark, "test-retraining")
    last = jobs.forecast_retraining_loop(spark, sf0001, folder).agg(F.max("version")).first()[0]
    assert Warehouse(spark, folder).metrics("forecast_models").count() == last


def test_examples_of_one_part_are_read_alone(spark, sf0001):
    wh = Warehouse(spark, new_run_dir(spark, "test-examples"))
    examples = forecasts.training_examples(common.facts(spark, sf0001)).checkpoint()
    wh.write_examples("next", examples, "1")
    for part in ("train", "validation", "test"):
        assert wh.examples("next", "1", part).count() == examples.where(F.col("part") == part).count() > 0
    limits = {r.part: (r.low, r.high) for r in examples.groupBy("part").agg(F.min("target_date").alias("low"), F.max("target_date").alias("high")).collect()}
    assert limits["train"][1] < dt.date(2025, 1, 1) <= limits["validation"][0] and limits["validation"][1] < dt.date(2026, 1, 1) <= limits["test"][0]


def test_correlations_are_the_same_in_any_number_of_blocks(spark):
    rng, start = random.Random(5), dt.date(2026, 1, 1)
    bars = []
    for k in range(12):
        for day in range(90):
            if rng.random() < 0.9:
                # S0 and S1 move alike, S2 never moves, and S3 moves only before the others begin.
                ret = {0: day % 7, 1: day % 7 * 2.0, 2: 0.25, 3: 0.25 if day > 5 else rng.random()}.get(k, rng.gauss(0, 1))
                if k == 3 or day > 5:
                    bars.append((f"S{k}", start + dt.timedelta(days=day), float(ret)))
    returns = spark.createDataFrame(bars, "symbol string, date date, ret double")
    end = start + dt.timedelta(days=89)
    whole, split = [
        sorted(map(tuple, correlations.correlated_symbols(returns, start, end, block_size=size).collect())) for size in (100, 3)
    ]
    assert whole == split and {row[0] for row in whole} == {f"S{k}" for k in range(12)} - {"S2", "S3"}
    assert [row[2:4] for row in whole if row[:2] == ("S0", 1)] == [("S1", 1.0)]
    series = {k: {d: r for s, d, r in bars if s == f"S{k}"} for k in range(12)}
    for symbol, _, other, correlation, common_days in whole:
        a, b = series[int(symbol[1:])], series[int(other[1:])]
        days = sorted(a.keys() & b.keys())
        assert common_days == len(days) and abs(np.corrcoef([a[d] for d in days], [b[d] for d in days])[0, 1] - correlation) < 1e-6
