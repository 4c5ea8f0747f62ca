"""Set-based pieces of an incremental run: cursors, fetch plan, batch and report.

A run handles every symbol at once; nothing loops over symbols on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import BACKFILL_START, iso_date_text
from tickerlake.schemas import FACT_COLUMNS_NO_YEAR


def _date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def load_cursor(facts: DataFrame, universe: DataFrame) -> DataFrame:
    """Latest stored date per symbol of the universe or the facts; NULL when none."""
    latest = facts.groupBy("symbol").agg(F.max("date").alias("last_date"))
    symbols = universe.select("symbol").unionByName(facts.select("symbol")).distinct()
    return symbols.join(latest, "symbol", "left")


def fetch_plan(
    universe: DataFrame, facts: DataFrame, as_of, backfill_start=BACKFILL_START, lookback_days: int | DataFrame = 0
) -> DataFrame:
    """Per universe symbol: its cursor and the inclusive range the next run requests.

    ``start`` is the day after the cursor, or ``backfill_start`` for a symbol
    never loaded; ``end`` is ``as_of``; ``skip`` when start is after end.
    ``lookback_days`` moves the start back so that late corrections of the
    last days are requested again (they then replace the stored bars). It is
    one number, or a table with a number (``lookback_days``) per symbol; symbols
    that the table lacks look back no days.
    """
    latest = facts.groupBy("symbol").agg(F.max("date").alias("last_date"))
    planned = universe.select("symbol", "name").join(latest, "symbol", "left")
    if isinstance(lookback_days, DataFrame):
        planned = planned.join(lookback_days.select("symbol", "lookback_days"), "symbol", "left")
        back = F.coalesce("lookback_days", F.lit(0))
    elif lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    else:
        back = F.lit(lookback_days)
    start = F.coalesce(F.date_add("last_date", 1 - back), _date(backfill_start))
    end = _date(as_of)
    ranges = planned.select("symbol", "name", "last_date", start.alias("start"), end.alias("end"))
    return ranges.withColumn("skip", F.col("start") > F.col("end"))


def provider_window(plan: DataFrame) -> DataFrame:
    """The plan's inclusive ranges as ISO strings with an exclusive end."""
    return plan.where(~F.col("skip")).select(
        "symbol",
        iso_date_text(F.col("start")).alias("from_text"),
        iso_date_text(F.date_add("end", 1)).alias("until_text"),
    )


def range_scan(provider_bars: DataFrame, plan: DataFrame) -> DataFrame:
    """Provider bars of the planned symbols inside each symbol's own inclusive range.

    A symbol that the universe lists twice counts once, so the join adds no
    rows; Spark chooses a broadcast when the plan is small and a shuffle join
    otherwise.
    """
    ranges = plan.where(~F.col("skip")).select("symbol", "start", "end").distinct()
    joined = provider_bars.join(ranges, "symbol")
    return joined.where(F.col("date").between(F.col("start"), F.col("end"))).select(*FACT_COLUMNS_NO_YEAR)


def load_report(plan: DataFrame, summary: DataFrame) -> DataFrame:
    """Per universe symbol: up_to_date, loaded or no_new_rows, with batch rows and last date."""
    s = summary.select("symbol", F.col("rows").alias("_rows"), F.col("last_date").alias("_batch_last"))
    j = plan.join(s, "symbol", "left")
    status = (
        F.when(F.col("skip"), F.lit("up_to_date"))
        .when(F.coalesce(F.col("_rows"), F.lit(0)) > 0, F.lit("loaded"))
        .otherwise(F.lit("no_new_rows"))
    )
    loaded = status == "loaded"
    return j.select(
        "symbol",
        status.alias("status"),
        F.col("last_date").alias("cursor"),
        F.when(loaded, F.col("_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.when(loaded, F.col("_batch_last")).alias("last_date"),
    )
