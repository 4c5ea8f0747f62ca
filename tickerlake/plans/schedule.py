"""Catching up a weekday 18:00 schedule of daily runs.

``replay_schedule`` runs the daily increment once per scheduled run, each
seeing only the responses landed by its run time, exactly as the scheduler
would (one dimension and fact write per run).

``catchup_dimension`` computes the dimension that replay ends with, set-based
and exactly, without running the runs one after another:

* A bar key's version is visible to a run when its response landed by the run
  time, no newer response of the key landed by then, and the response does
  not hold two different rows for the key. A run loads a key only when its
  date is at most the run's as-of day. So each key has a first *eligible*
  run ``e(k)``: the first scheduled time at or after both its version's
  landing and its date's 18:00 that still falls inside a visible window. It
  is found with date arithmetic on the schedule, not by joining runs.
* A symbol's cursor before run ``r`` is the larger of its stored cursor and
  the dates of keys eligible before ``r`` (a running maximum). A key is loaded
  at ``e(k)`` exactly when its date is past that cursor; otherwise it arrived
  behind the cursor and is never read.
* The dimension then follows from the loaded keys: the last non-empty batch
  gives ``last_date`` and ``avg_volume``; the first gives ``first_date`` and
  ``created_at`` for symbols that had no stored row.

Both run on per-key and per-symbol windows; nothing loops over symbols.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions.bars import market_class
from tickerlake.functions.dates import BACKFILL_START
from tickerlake.operators import load
from tickerlake.plans.loads import run_daily_increment
from tickerlake.schemas import FACT_COLUMNS, TICKER_COLUMNS

RUN_HOUR = 18


def weekday_runs(start: dt.date, end: dt.date) -> list[dt.date]:
    """The weekdays from ``start`` to ``end`` inclusive, in order."""
    days, d = [], start
    while d <= end:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def run_time(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, RUN_HOUR, 0)


def replay_schedule(spark: SparkSession, warehouse, deliveries: DataFrame, universe: DataFrame, days) -> None:
    """Run the daily increment for each scheduled day, each seeing responses landed by its run time."""
    for day in days:
        ts = run_time(day)
        visible = deliveries.where(F.col("fetched_at") <= F.lit(ts).cast("timestamp_ntz"))
        provider = load.load_facts(visible, universe)
        run_daily_increment(spark, warehouse, provider, universe, day, ts)


def first_run_at_or_after(ts: Column, first_day: dt.date) -> Column:
    """The date of the first scheduled run (weekday 18:00, from ``first_day``) at or after ``ts``."""
    d = F.to_date(ts)
    past_run_time = ts > F.to_timestamp_ntz(F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(f" {RUN_HOUR:02d}:00:00")))
    d = F.when(past_run_time, F.date_add(d, 1)).otherwise(d)
    d = F.greatest(d, F.lit(first_day))
    wd = F.weekday(d)
    return F.when(wd >= 5, F.date_add(d, 7 - wd)).otherwise(d)


def _run_ts(day: Column) -> Column:
    return F.to_timestamp_ntz(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(f" {RUN_HOUR:02d}:00:00")))


def key_versions(deliveries: DataFrame) -> DataFrame:
    """Per (symbol, date, response): the response's values and whether it repeats the key differently.

    Rows are dealt by (symbol, date), which also serves what compares the responses of a key.
    """
    classified = load.classify_rows(deliveries).where(F.col("row_rule").isNull()).withColumnRenamed("bar_date", "date")
    vals = load.VALUE_COLUMNS
    per = classified.repartition("symbol", "date").groupBy("symbol", "date", "fetched_at", "delivery_id").agg(
        F.max(F.struct(*vals)).alias("hi"), F.min(F.struct(*vals)).alias("lo")
    )
    return per.select(
        "symbol", "date", "fetched_at", "delivery_id", *[F.col(f"hi.{c}").alias(c) for c in vals], (F.col("hi") != F.col("lo")).alias("is_dup")
    )


def loaded_bars(
    deliveries: DataFrame, universe: DataFrame, stored_facts: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """The bars that the scheduled runs add to ``stored_facts``, each as its run saw it, with its ``run_day``."""
    known = universe.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    versions = key_versions(deliveries).join(known, "symbol", "left_semi")
    by_key = Window.partitionBy("symbol", "date").orderBy("fetched_at", "delivery_id")
    windows = versions.withColumn("_next", F.lead("fetched_at").over(by_key)).where(~F.col("is_dup"))
    due = F.greatest(F.col("fetched_at"), _run_ts(F.col("date")))
    windows = windows.withColumn("run_day", first_run_at_or_after(due, first_day))
    windows = windows.where(
        (F.col("run_day") <= F.lit(last_day))
        & (F.col("_next").isNull() | (_run_ts(F.col("run_day")) < F.col("_next")))
    )
    first = F.min_by(F.struct("run_day", *load.VALUE_COLUMNS), F.col("run_day")).alias("e")
    eligible = windows.groupBy("symbol", "date").agg(first).select("symbol", "date", "e.*")

    cursor0 = stored_facts.groupBy("symbol").agg(F.max("date").alias("_c0"))
    by_run = Window.partitionBy("symbol").orderBy(F.unix_date("run_day")).rangeBetween(Window.unboundedPreceding, -1)
    e = eligible.join(cursor0, "symbol", "left").withColumn("_before", F.max("date").over(by_run))
    never = F.lit(BACKFILL_START - dt.timedelta(days=1))
    cursor = F.greatest(F.coalesce("_c0", never), F.coalesce("_before", never))
    return e.where(F.col("date") > cursor).drop("_c0", "_before")


def catchup_facts(
    deliveries: DataFrame, universe: DataFrame, stored_facts: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """The fact table after every scheduled run from ``first_day`` to ``last_day``."""
    added = load.fact_columns(loaded_bars(deliveries, universe, stored_facts, first_day, last_day))
    return stored_facts.select(*FACT_COLUMNS).unionByName(added.select(*FACT_COLUMNS))


def catchup_dimension(
    deliveries: DataFrame,
    universe: DataFrame,
    stored_facts: DataFrame,
    stored_dim: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
) -> DataFrame:
    """The ticker dimension after every scheduled run from ``first_day`` to ``last_day``.

    ``stored_facts`` and ``stored_dim`` are the state before the first run.
    """
    loaded = loaded_bars(deliveries, universe, stored_facts, first_day, last_day)
    cursor0 = stored_facts.groupBy("symbol").agg(F.max("date").alias("_c0"))
    runs = loaded.groupBy("symbol", "run_day").agg(
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.expr("CAST(sum(CAST(volume AS DECIMAL(38,0))) div count(*) AS BIGINT)").alias("avg_volume"),
    )
    per_symbol = runs.groupBy("symbol").agg(
        F.min_by(F.struct("run_day", "first"), F.col("run_day")).alias("f"),
        F.max_by(F.struct("last", "avg_volume"), F.col("run_day")).alias("l"),
    )
    named = universe.where(F.col("name").isNotNull()).select("symbol", "name")
    fresh = per_symbol.join(named, "symbol").select(
        "symbol",
        "name",
        F.col("f.first").alias("batch_first"),
        F.col("f.run_day").alias("first_run"),
        F.col("l.last").alias("last_date"),
        F.col("l.avg_volume").alias("avg_volume"),
    )
    old = stored_dim.select(*[F.col(c).alias(f"o_{c}") for c in TICKER_COLUMNS], F.lit(True).alias("_in_old"))
    j = old.join(fresh.withColumn("_in_new", F.lit(True)), F.col("o_symbol") == F.col("symbol"), "full")
    in_new = F.coalesce("_in_new", F.lit(False))
    in_old = F.coalesce("_in_old", F.lit(False))
    had_facts = cursor0.select(F.col("symbol").alias("_s"), F.lit(True).alias("_had"))
    j = j.join(had_facts, F.coalesce(F.col("symbol"), F.col("o_symbol")) == F.col("_s"), "left")
    name = F.when(in_new, F.col("name")).otherwise(F.col("o_name"))
    sym = F.coalesce(F.col("symbol"), F.col("o_symbol"))
    return j.select(
        sym.alias("symbol"),
        name.alias("name"),
        F.when(in_new, market_class(F.col("name"), F.col("symbol"))).otherwise(F.col("o_market")).alias("market"),
        F.when(in_new & ~F.coalesce("_had", F.lit(False)), F.col("batch_first"))
        .otherwise(F.col("o_first_date"))
        .alias("first_date"),
        F.when(in_new, F.col("last_date")).otherwise(F.col("o_last_date")).alias("last_date"),
        F.when(in_new, F.col("avg_volume")).otherwise(F.col("o_avg_volume")).alias("avg_volume"),
        F.when(in_old, F.col("o_created_at")).otherwise(_run_ts(F.col("first_run"))).alias("created_at"),
    )
