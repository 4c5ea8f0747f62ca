"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import re

from tickerlake.jobs import analytics, common, lookups, quality
from tickerlake.operators import load

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_symbol_filter_reaches_the_landed_scan(spark, sf001):
    plan = _plan(lookups.symbol_bars_before(spark, sf001))
    assert "EqualTo(symbol,ZBTC-USD)" in plan


def test_load_shuffles_landed_rows_once_and_stays_in_the_jvm(spark, sf001):
    facts = load.load_facts(common.deliveries(spark, sf001), common.universe(spark, sf001))
    plan = _plan(facts)
    assert not PYTHON_NODES.search(plan)
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, bar_date#\d+", plan)) == 1
    assert "partial_max" in plan


def test_top_k_reports_keep_k_rows_per_task(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(lookups.top_by_volume(spark, sf001))
    assert "WindowGroupLimit" in _plan(analytics.sector_volume_leaders(spark, sf001))


def test_duplicate_report_reuses_one_partitioning(spark, sf001):
    plan = _plan(quality.delivery_duplicate_report(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_multi_use_facts_are_read_from_one_checkpoint(spark, sf001):
    df = lookups.bars_star_join(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    assert "bar_deliveries.parquet" not in _plan(df)
