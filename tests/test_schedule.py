"""The set-based schedule catch-up matches replaying the runs one by one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerlake.jobs import common
from tickerlake.plans.loads import run_full_load
from tickerlake.plans.schedule import catchup_dimension, replay_schedule, weekday_runs
from tickerlake.session import new_run_dir
from tickerlake.sources.warehouse import Warehouse

COLUMNS = ["symbol", "name", "market", "first_date", "last_date", "avg_volume", "created_at"]


def test_catchup_equals_replayed_runs(spark, sf0001):
    d, u = common.deliveries(spark, sf0001), common.universe(spark, sf0001)
    start = dt.datetime(2026, 1, 1)
    stored_rows = d.where(F.col("fetched_at") < F.lit(start))
    wh = Warehouse(spark, new_run_dir(spark, "test-schedule"))
    run_full_load(spark, wh, stored_rows, u, start)
    stored_facts, stored_dim = wh.facts(), wh.tickers()
    first, last = dt.date(2026, 1, 1), dt.date(2026, 1, 14)
    expected = catchup_dimension(d, u, stored_facts.checkpoint(), stored_dim.checkpoint(), first, last)
    expected = sorted(tuple(r) for r in expected.select(*COLUMNS).collect())
    replay_schedule(spark, wh, d, u, weekday_runs(first, last))
    got = sorted(tuple(r) for r in wh.tickers().select(*COLUMNS).collect())
    assert got == expected


def test_weekday_runs():
    runs = weekday_runs(dt.date(2026, 1, 1), dt.date(2026, 1, 12))
    assert [d.isoformat() for d in runs] == [
        "2026-01-01", "2026-01-02", "2026-01-05", "2026-01-06", "2026-01-07", "2026-01-08", "2026-01-09", "2026-01-12",
    ]
