"""Stored bars brought in line with the landed responses, and answers that later bars changed."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import rows
from tickerlake.operators import bitemporal, load, lookups
from tickerlake.plans.reconcile import differing_months, reconcile
from tickerlake.plans.replay import apply_responses
from tickerlake.plans.schedule import catchup_facts, key_versions, replay_schedule, weekday_runs
from tickerlake.session import new_run_dir
from tickerlake.sources.warehouse import Warehouse


def _made_up_responses(spark, seed, count=60):
    """Random responses of three symbols with repeats, revisions and contradicting rows."""
    rng, out = random.Random(seed), []
    for k in range(count):
        symbol, fetched = rng.choice(["AA", "BB", "CC"]), dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 12))
        for _ in range(rng.randint(1, 3)):
            day = fetched.date() - dt.timedelta(days=rng.randint(0, 4))
            for _ in range(2 if rng.random() < 0.15 else 1):
                price = rng.choice([1, 2, 3])
                out.append(rows.bar(symbol, str(day), price, 9, 1, price, 5, delivery_id=k, fetched_at=str(fetched)))
    return rows.deliveries(spark, out), rows.universe(spark, [(s, s) for s in ("AA", "BB", "CC")])


def _facts(df):
    return {tuple(r) for r in df.select("symbol", "date", "close_price", "volume", "year").collect()}


def test_reconciling_finds_and_repairs_every_difference(spark):
    landed, universe = _made_up_responses(spark, 1)
    wh = Warehouse(spark, new_run_dir(spark, "test-reconcile"))
    current = load.load_facts(landed, universe)
    days = sorted({r.date for r in current.collect()})
    lost, changed = days[0], days[-1]
    extra = current.limit(1).withColumn("date", F.lit(dt.date(2025, 3, 3))).withColumn("year", F.lit(2025))
    price = F.when(F.col("date") == changed, F.col("close_price") + 1).otherwise(F.col("close_price")).cast("decimal(12,4)")
    wh.write_facts(current.where(F.col("date") != lost).withColumn("close_price", price).unionByName(extra))
    found = reconcile(wh, landed, universe).collect()
    wanted = [(r.symbol, r.date, "missing" if r.date == lost else "revised") for r in current.collect() if r.date in (lost, changed)]
    assert sorted((r.symbol, r.date, r.finding) for r in found if r.finding != "surplus") == sorted(wanted)
    assert [r.current_close for r in found if r.finding == "surplus"] == [None]
    assert _facts(wh.facts()) == _facts(current)
    assert reconcile(wh, landed.union(landed.where("delivery_id % 2 = 0")), universe).count() == 0
    # A later response merges into the repaired bars.
    late = rows.deliveries(spark, [rows.bar("AA", str(changed), 7, 9, 1, 7, 5, delivery_id=900, fetched_at="2026-02-01 18:00:00")])
    apply_responses(wh, late, universe, "late")
    assert _facts(wh.facts()) == _facts(load.load_facts(landed.union(late), universe))


def test_checksums_see_repeated_rows_and_not_their_order(spark):
    landed, universe = _made_up_responses(spark, 2)
    facts = load.load_facts(landed, universe).checkpoint()
    assert differing_months(facts, facts.orderBy(F.rand(3))) == []
    assert len(differing_months(facts, facts.unionByName(facts).unionByName(facts))) > 0
    assert differing_months(facts.limit(0), facts.limit(0)) == []


def test_catchup_facts_equal_replayed_runs(spark):
    landed, universe = _made_up_responses(spark, 3, 40)
    first, last = dt.date(2026, 1, 5), dt.date(2026, 1, 8)
    start = load.load_facts(landed.where("fetched_at < '2026-01-05'"), universe).checkpoint()
    wh = Warehouse(spark, new_run_dir(spark, "test-catchup"))
    wh.write_facts(start)
    replay_schedule(spark, wh, landed, universe, weekday_runs(first, last))
    assert _facts(wh.facts()) == _facts(catchup_facts(landed, universe, start, first, last))


def test_changed_answers_equal_a_reload_for_each_request(spark, monkeypatch):
    landed, universe = _made_up_responses(spark, 4, 50)
    rng = random.Random(5)
    asked = [
        (i, dt.datetime(2025, 12, 31) + dt.timedelta(hours=rng.randrange(24 * 14)), rng.choice(["AA", "BB", "CC"]), dt.date(2026, 1, rng.randint(1, 14)))
        for i in range(14)
    ]
    requests = spark.createDataFrame(asked, "request_id long, requested_at timestamp_ntz, symbol string, day date")

    def answers(facts):
        return lookups.asof_bars(requests, facts, ("close_price",))

    now = {(r.symbol, r.day): (r.bar_date, r.close_price) for r in answers(load.load_facts(landed, universe)).collect()}
    wanted = set()
    for i, at, symbol, day in asked:
        known = load.load_facts(landed.where(F.col("fetched_at") <= F.lit(at)), universe)
        before = known.where((F.col("symbol") == symbol) & (F.col("date") < F.lit(day))).orderBy(F.desc("date")).first()
        then = (before.date, before.close_price) if before else (None, None)
        if then != now[symbol, day]:
            wanted.add((i, at, symbol, day, *then, *now[symbol, day]))
    monkeypatch.setattr(bitemporal, "LOT_REQUESTS", 3)
    found = bitemporal.changed_answers(requests, key_versions(landed), answers(load.load_facts(landed, universe)))
    assert wanted and {tuple(r) for r in found.collect()} == wanted


def test_responses_of_a_bar_are_compared_after_one_shuffle(spark):
    landed = [rows.bar("NVDA", "2024-02-28", 1, 2, 1, c, 5, c, f"2024-03-0{c} 18:00:00") for c in (1, 2)]
    later = F.lead("close_price").over(Window.partitionBy("symbol", "date").orderBy("fetched_at", "delivery_id"))
    found = key_versions(rows.deliveries(spark, landed)).select("close_price", later.alias("later"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((int(r.close_price), r.later and int(r.later)) for r in found.collect()) == [(1, 2), (2, None)]
