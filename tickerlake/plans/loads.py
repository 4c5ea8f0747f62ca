"""Warehouse jobs: the full load from empty and one scheduled daily run.

Order of writes follows the warehouse's recovery rule: calendar and ticker
dimension first, then facts, then reports. Everything a run derives from the
tables it is about to write (cursor, batch, merged dimension) is checkpointed
to the shared folder before the first write, so lazy evaluation can never
recompute it from half-written state, and a rerun of an interrupted run
computes the same batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.dates import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, calendar_attributes
from tickerlake.operators import analytics, load, lookback, merge, quality
from tickerlake.plans import bar_state, incremental
from tickerlake.schemas import FACT_COLUMNS
from tickerlake.session import shared_dir
from tickerlake.sources.warehouse import Warehouse, extend_calendar, periods_of, version_of


@dataclass
class FullLoadOutcome:
    warehouse: Warehouse
    run_label: str
    domain_failures: DataFrame


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def together(*writes: Callable[[], None]) -> None:
    """Run independent writes at the same time, so that small ones do not wait for each other; raises the first error."""
    with ThreadPoolExecutor(len(writes)) as pool:
        for done in [pool.submit(write) for write in writes]:
            done.result()


def run_full_load(
    spark: SparkSession,
    warehouse: Warehouse,
    deliveries: DataFrame,
    universe: DataFrame,
    run_ts: dt.datetime,
) -> FullLoadOutcome:
    """Build the warehouse from empty out of every landed response.

    Seeds the default calendar and extends it through the last loaded bar,
    writes ``dim_tickers`` before the facts, writes facts partitioned by year,
    writes the quarantined rows with their rule, and a coverage report.
    What later upserts of single responses need to know about each bar is stored
    first; all other tables are derived from it. Domain failures (names over 100 or markets over 20 characters) are
    reported and the rows are kept.
    """
    version = version_of(run_ts)
    label = str(version)
    classified = load.classify_rows(deliveries)
    state = bar_state.key_state(classified)
    warehouse.write_bar_state(state, replace_all=True)
    keys = bar_state.state_keys(warehouse.bar_state(state.schema))
    facts = load.facts_from_keys(keys, universe)
    tickers = load.ticker_dimension(facts, universe, run_ts)
    together(
        lambda: warehouse.write_calendar(calendar_through_last_bar(spark, facts), version),
        lambda: warehouse.write_tickers(tickers, version),
    )
    warehouse.write_facts(facts, replace_all=True, dealt=True)
    together(
        lambda: warehouse.write_quarantine(load.quarantine(classified, warehouse.repeated_keys(keys, label), universe), label),
        lambda: warehouse.write_report("coverage", analytics.coverage_stats(warehouse.facts()), label),
        lambda: warehouse.write_report("domain_failures", quality.ticker_domain(warehouse.tickers()), label),
    )
    return FullLoadOutcome(warehouse, label, warehouse.report("domain_failures", label))


def calendar_through_last_bar(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """The default calendar, extended through the last bar date when that is later.

    Derived from a one-row aggregate of the facts, so no value passes
    through the driver.
    """
    last = facts.agg(F.max("date").alias("d"))
    end = F.greatest(F.coalesce(F.col("d"), F.lit(DEFAULT_CALENDAR_END)), F.lit(DEFAULT_CALENDAR_END))
    days = last.select(F.explode(F.sequence(F.lit(DEFAULT_CALENDAR_START), end)).alias("date"))
    return calendar_attributes(days)


@dataclass
class RunOutcome:
    warehouse: Warehouse
    run_label: str
    batch: DataFrame
    report: DataFrame
    completed: bool


def run_daily_increment(
    spark: SparkSession,
    warehouse: Warehouse,
    provider_bars: DataFrame,
    universe: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    stop_after_dimension: bool = False,
    lookback_days: int | DataFrame = 0,
) -> RunOutcome:
    """One scheduled run: load each symbol's provider bars after its cursor through ``as_of``.

    ``provider_bars`` are bars in fact shape that the provider would return
    (already normalised). A batch with a missing value or a negative open or
    volume raises ``ValueError`` before anything is written. Stored rows behind
    the cursor are not re-read. The batch, dimension, calendar and report are
    stored under the run's label before the first write; a rerun with the same
    ``run_ts`` uses them, so it ends in the same state wherever the run stopped. Only the (year, month) folders the batch touches
    are rewritten. With ``lookback_days`` (one number, or a table with one per
    symbol) the last days before each cursor are requested again and their stored
    bars replaced; a table also makes the run stage what it changed, as ``changes``.
    """
    version = version_of(run_ts)
    label = str(version)
    if warehouse.staged("batch", label) is None:
        _stage_run(spark, warehouse, provider_bars, universe, as_of, run_ts, lookback_days)
    batch, tickers, calendar, report = (
        warehouse.staged(name, label) for name in ("batch", "tickers", "calendar", "report")
    )
    together(lambda: warehouse.write_calendar(calendar, version), lambda: warehouse.write_tickers(tickers, version))
    if stop_after_dimension:
        return RunOutcome(warehouse, label, batch, report, completed=False)
    write_fact_batch(warehouse, batch)
    together(
        lambda: warehouse.write_report("load_report", report, label),
        lambda: warehouse.write_report("coverage", analytics.coverage_stats(warehouse.facts()), label),
    )
    return RunOutcome(warehouse, label, batch, report, completed=True)


def _stage_run(spark, warehouse, provider_bars, universe, as_of, run_ts, lookback_days) -> None:
    """Work out everything a daily run writes, check it, and store it under the run's label."""
    version = version_of(run_ts)
    stored = warehouse.facts()
    stored_dim = warehouse.tickers(below=version)
    plan = incremental.fetch_plan(universe, stored, as_of, lookback_days=lookback_days)
    warehouse.stage_table(str(version), "batch", incremental.range_scan(provider_bars, plan))
    batch = warehouse.staged_table(str(version), "batch")
    merge.require_unique(batch, ["symbol", "date"])
    require_storable(batch)
    summary = load.batch_summary(batch)
    cursors = stored.groupBy("symbol").agg(F.max("date").alias("last_date"))
    firsts = merge.first_date_carry(summary, cursors, stored_dim)
    named = universe.where(F.col("name").isNotNull()).select("symbol", "name")
    new_rows = load.tickers_from_summary(
        summary.drop("first_date").join(firsts.select("symbol", "first_date"), "symbol").join(named, "symbol"),
        run_ts,
    )
    tickers = merge.ticker_upsert(stored_dim, new_rows, run_ts)
    report = incremental.load_report(plan, summary)
    calendar = extend_calendar(spark, warehouse.calendar(below=version + 1), as_of)
    tables = {"tickers": tickers, "calendar": calendar, "report": report}
    if isinstance(lookback_days, DataFrame):
        tables["changes"] = lookback.changed_bars(plan, batch, stored)
    together(*(lambda name=name, df=df: warehouse.stage_table(str(version), name, df) for name, df in tables.items()))
    warehouse.stage(str(version), {})


def require_storable(batch: DataFrame) -> None:
    """Raise if a bar lacks a value or has a negative open or volume; names one such bar."""
    missing = F.lit(False)
    for column in ("symbol", "date", "open_price", "high_price", "low_price", "close_price", "volume"):
        missing = missing | F.col(column).isNull()
    bad = batch.where(missing | (F.col("open_price") < 0) | (F.col("volume") < 0)).select("symbol", "date").first()
    if bad:
        raise ValueError(f"the bar of {bad['symbol']} on {bad['date']} has a missing or negative value; nothing was written")


def write_fact_batch(warehouse: Warehouse, batch: DataFrame) -> list[int]:
    """Upsert a batch into the fact table, rewriting only the (year, month) folders it touches.

    The touched periods (at most twelve per year) are collected to prune the
    read of the stored table to those folders. Returns the years touched.
    """
    periods = periods_of(batch)
    if not periods:
        return []
    old = warehouse.facts(periods)
    merged = merge.fact_upsert(old, batch, check_unique=False).select(*FACT_COLUMNS)
    warehouse.write_facts(_checkpoint(merged))
    return sorted({y for y, _ in periods})
