"""A daily run that asks a bar provider for what the warehouse lacks.

The provider is a function from the planned windows (``symbol``, ``from_text``,
exclusive ``until_text``) to :class:`Answers`. :func:`call_each_symbol` makes
one of an ordinary client that is called once per symbol.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import load
from tickerlake.plans import incremental
from tickerlake.plans.loads import run_daily_increment
from tickerlake.sources.provider import fetch_bars
from tickerlake.sources.warehouse import Warehouse, version_of


class Answers(NamedTuple):
    """``rows`` have the columns of landed responses; ``errors`` has ``symbol`` and ``error`` of failed calls."""

    rows: DataFrame
    errors: DataFrame


Provider = Callable[[DataFrame], Answers]


def call_each_symbol(fetch: Callable[[str, str, str], pd.DataFrame], asked_at: dt.datetime) -> Provider:
    """A provider that calls ``fetch(symbol, from_text, until_text)`` for every planned symbol, in parallel."""

    def ask(windows: DataFrame) -> Answers:
        got = fetch_bars(windows, fetch)
        rows = got.bars.select(
            F.lit(0).cast("bigint").alias("delivery_id"),
            F.lit(asked_at).cast("timestamp_ntz").alias("fetched_at"),
            "symbol",
            F.col("date").alias("Date"),
            F.lit(None).cast("timestamp_ntz").alias("Datetime"),
            *["Open", "High", "Low", "Close", "Volume"],
        )
        return Answers(rows, got.outcomes.where("status = 'error'").select("symbol", "error"))

    return ask


def run_from_provider(
    spark: SparkSession, warehouse: Warehouse, ask: Provider, universe: DataFrame, as_of: dt.date, run_ts: dt.datetime
) -> DataFrame:
    """Ask for each symbol's bars after its cursor, store the valid ones and report every symbol's outcome.

    Answers pass the row rules of a full load; rejected rows go to the run's
    quarantine and failed calls to its ``fetch_errors`` report. A failed call
    leaves its symbol as it was, so the next run asks for the same days again.
    The answers are stored before anything else is written: repeating a run
    with the same ``run_ts`` finishes it without asking again.

    ``status`` is ``up_to_date`` (not asked), ``fetch_error``, ``loaded`` or
    ``no_new_rows``; ``stored_rows`` and ``last_date`` describe the symbol's
    facts after the run.
    """
    label = str(version_of(run_ts))
    asked = f"{label}-answers"
    if warehouse.staged("plan", asked) is None:
        plan = incremental.fetch_plan(universe, warehouse.facts(), as_of)
        answers = ask(incremental.provider_window(plan))
        warehouse.stage(asked, {"plan": plan, "rows": answers.rows, "errors": answers.errors})
    plan, rows, errors = (warehouse.staged(name, asked) for name in ("plan", "rows", "errors"))
    found = load.load_bars(rows, universe)
    warehouse.write_quarantine(found.quarantine, label)
    warehouse.write_report("fetch_errors", errors, label)
    run = run_daily_increment(spark, warehouse, found.facts, universe, as_of, run_ts)

    loaded = run.batch.groupBy("symbol").agg(F.count(F.lit(1)).alias("loaded_rows"))
    rejected = warehouse.quarantine(label).groupBy("symbol").agg(F.count(F.lit(1)).alias("rejected_rows"))
    stored = warehouse.facts().groupBy("symbol").agg(F.count(F.lit(1)).alias("stored_rows"), F.max("date").alias("last_date"))
    failed = errors.select("symbol", F.lit(True).alias("_failed")).distinct()
    outcomes = plan.select("symbol", "skip")
    for part in (loaded, rejected, stored, failed):
        outcomes = outcomes.join(part, "symbol", "left")
    status = (
        F.when(F.col("skip"), F.lit("up_to_date"))
        .when(F.col("_failed"), F.lit("fetch_error"))
        .when(F.col("loaded_rows") > 0, F.lit("loaded"))
        .otherwise(F.lit("no_new_rows"))
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("loaded_rows", "rejected_rows", "stored_rows")]
    return outcomes.select("symbol", status.alias("status"), *counts, "last_date")
