"""The parallel provider call and the execution of accepted statements (inputs made up for the tests)."""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from tickerlake.sources.provider import _call_all, fetch_bars


def fake_provider(symbol: str, start: str, end: str) -> pd.DataFrame:
    """Stands in for a market-data service: one symbol fails, one has nothing, the rest get two bars."""
    if symbol == "FAIL":
        raise TimeoutError("service unavailable")
    if symbol == "NONE":
        return pd.DataFrame()
    days = pd.to_datetime([start, start]).date
    return pd.DataFrame({"Date": days, "Open": [1.0, 1.0], "High": [2.0, 2.0], "Low": [1.0, 1.0], "Close": [1.5, 1.6], "Volume": [10.0, 11.0]})


def test_failures_are_isolated_per_symbol(spark):
    plan = spark.createDataFrame(
        [("AAA", "2024-01-02", "2024-01-03"), ("FAIL", "2024-01-02", "2024-01-03"), ("NONE", "2024-01-02", "2024-01-03")],
        "symbol string, from_text string, until_text string",
    )
    result = fetch_bars(plan, fake_provider)
    outcomes = {r.symbol: (r.status, r.bars) for r in result.outcomes.collect()}
    assert outcomes == {"AAA": ("ok", 2), "FAIL": ("error", 0), "NONE": ("empty", 0)}
    assert [r.symbol for r in result.bars.collect()] == ["AAA", "AAA"]
    assert "TimeoutError" in result.outcomes.where("symbol = 'FAIL'").collect()[0].error


def test_calls_are_dealt_over_tasks_and_answers_leave_one_by_one(spark):
    def names_its_task(symbol, start, end):
        raise RuntimeError(TaskContext.get().partitionId())

    plan = spark.range(20).selectExpr("concat('S', id) AS symbol", "'2024-01-02' AS from_text", "'2024-01-03' AS until_text").coalesce(1)
    errors = [r.error for r in fetch_bars(plan, names_its_task, partitions=4).outcomes.collect()]
    assert len(errors) == 20 and len(set(errors)) > 1

    joined = plan.drop("from_text").repartition(4, "symbol").join(plan.select("symbol", "from_text").hint("merge"), "symbol")
    errors = [r.error for r in fetch_bars(joined, names_its_task, partitions=4).outcomes.collect()]
    assert len(errors) == 20 and len(set(errors)) == 4

    called = []

    def noted(symbol, start, end):
        called.append(symbol)
        return fake_provider(symbol, start, end)

    answers = _call_all(noted)(iter([pd.DataFrame({"symbol": ["AAA", "BBB"], "from_text": "2024-01-02", "until_text": "2024-01-03"})]))
    assert set(next(answers).symbol) == {"AAA"} and called == ["AAA"]
