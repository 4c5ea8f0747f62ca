"""Forecast tracking, splits, inferred holidays, suggestions and table creation on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tickerlake.functions.dates import default_calendar
from tickerlake.jobs import analytics as jobs
from tickerlake.jobs import common
from tickerlake.operators import analytics, holidays, splits, suggestions
from tickerlake.plans.bootstrap import bootstrap
from tickerlake.session import new_run_dir
from tickerlake.sources.warehouse import Warehouse

BARS = "symbol string, date date, open_price decimal(12,4), close_price decimal(12,4)"


def _bars(spark, symbol, prices, start=dt.date(2024, 1, 1)):
    rows = [(symbol, start + dt.timedelta(days=k), Decimal(str(o)), Decimal(str(c))) for k, (o, c) in enumerate(prices)]
    return spark.createDataFrame(rows, BARS)


def test_later_months_never_change_earlier_forecasts(spark, sf0001):
    facts = common.facts(spark, sf0001).select("symbol", "date", "close_price").checkpoint()
    whole = {(r.symbol, r.month): tuple(r) for r in analytics.forecast_performance(facts).collect()}
    cut = dt.date(2026, 6, 1)
    other = F.when(F.col("date") >= cut, F.col("close_price") * 2 + 1).otherwise(F.col("close_price")).cast("decimal(12,4)")
    changed = analytics.forecast_performance(facts.withColumn("close_price", other)).collect()
    assert {tuple(r) for r in changed if r.month < cut} == {row for (_, month), row in whole.items() if month < cut}
    errors = [(n * model, n * naive) for _, _, n, naive, model, _ in whole.values()]
    assert sum(e[0] for e in errors) <= 1.1 * sum(e[1] for e in errors)
    assert sum(r[2] for r in whole.values()) == facts.count() - facts.select("symbol").distinct().count()


def test_a_repeating_pattern_is_learned(spark):
    prices = [(1, 100 if k % 2 else 110) for k in range(400)]
    months = analytics.forecast_performance(_bars(spark, "ZIG", prices)).orderBy("month").collect()
    assert months[0].model_mae == months[0].naive_mae and not months[0].retrain
    assert months[-1].model_mae < 0.5 * months[-1].naive_mae
    zero = analytics.forecast_performance(_bars(spark, "NIL", [(1, 0), (1, 0), (1, 5), (1, 5)])).first()
    assert zero.n == 3 and zero.model_mae == zero.naive_mae


def test_each_run_adds_its_metrics(spark, sf0001):
    folder = new_run_dir(spark, "test-metrics")
    first = jobs.forecast_performance_tracking(spark, sf0001, folder).count()
    assert jobs.forecast_performance_tracking(spark, sf0001, folder).count() == first
    assert Warehouse(spark, folder).metrics("forecast_performance").count() == 2 * first


def test_splits_are_recovered_and_other_jumps_are_not(spark):
    bars = _bars(spark, "S", [(60, 60), (61, 60), (20.5, 20), (20, 20.001), (1, 1), (1, 0), (0, 3), (2.2, 2)])
    found = [(r.factor, r.adj_close) for r in splits.split_adjusted_closes(bars).orderBy("date").collect()]
    assert [f for f, _ in found] == [60, 60, 20, 20, 1, 1, 1, 1]
    assert [a for _, a in found][:4] == [Decimal("1"), Decimal("1"), Decimal("1"), Decimal("1.0001")]
    steady = splits.split_adjusted_closes(_bars(spark, "T", [(k, k) for k in range(10, 15)])).collect()
    assert all(r.factor == 1 and r.adj_close == r.close_price for r in steady)


def test_a_closed_day_is_a_holiday_and_a_gap_of_one_symbol_is_not(spark):
    days = [d for d in (dt.date(2024, 5, 1) + dt.timedelta(days=k) for k in range(30)) if d.weekday() < 5]
    closed, gap = dt.date(2024, 5, 9), dt.date(2024, 5, 14)
    rows = [(s, d) for s in "ABC" for d in days if d != closed and (s, d) != ("A", gap)]
    rows += [("COIN", d) for d in (dt.date(2024, 5, 4), closed, dt.date(2024, 7, 1))]  # trades on weekends, too
    facts = spark.createDataFrame(rows, "symbol string, date date")
    assert [tuple(r) for r in holidays.market_holidays(facts).collect()] == [(closed, 3, 0)]
    assert holidays.market_holidays(facts.limit(0)).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_all_edit_distances(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abéß日", k=rng.randint(1, 7))) for _ in range(60)]
    tickers = [(w.upper(), rng.choice([None, f" {v} "])) for w, v in zip(words[:30], words[10:40])]
    found = suggestions.nearest_tickers(
        spark.createDataFrame([(f"\t{w}",) for w in words[20:]] + [(None,), ("",)], "typo string"), spark.createDataFrame(tickers, "symbol string, name string")
    )
    wanted = set()
    for typo in {w.lower() for w in words[20:]} | {""}:
        near = [(min(_edits(typo, t.strip().lower()) for t in pair if t is not None), pair[0]) for pair in tickers]
        wanted |= {(typo, symbol, d) for d, symbol in near if d <= 2 and d == min(near)[0]}
    assert {tuple(r) for r in found.collect()} == wanted


def test_forms_of_texts_are_never_broadcast(spark):
    tickers = spark.createDataFrame([("NVDA", "NVIDIA")], "symbol string, name string")
    plan = suggestions.nearest_tickers(spark.createDataFrame([("nvd",)], "typo string"), tickers)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_form" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_tables_are_created_kept_and_reset(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-bootstrap"))
    days = default_calendar(spark).count()
    names = ("dim_tickers", "dimtime", "fact_ohlcv")
    counts = [{r.table_name: (r.rows_before, r.rows_after) for r in bootstrap(wh, v).collect()} for v in (1, 2)]
    assert counts[0] == {n: (None, 0) for n in names} | {"dimtime": (None, days)}
    assert counts[1] == {n: (0, 0) for n in names} | {"dimtime": (days, days)}
    wh.write_calendar(wh.calendar().where("month = 1").unionByName(wh.calendar().limit(1).withColumn("date", F.lit(dt.date(2040, 1, 1)))), 3)
    kept = {r.table_name: r.rows_after for r in bootstrap(wh, 4).collect()}
    assert kept["dimtime"] == days + 1
    assert {r.table_name: r.rows_after for r in bootstrap(wh, 5, reset=True).collect()} == {n: 0 for n in names} | {"dimtime": days}
