"""Calendar expressions and the calendar dimension.

The calendar has one row per day with integer date parts, a Monday = 0 day of
week, a weekend flag and a calendar (not trading) month-end flag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The default calendar the warehouse is created with, both ends inclusive.
DEFAULT_CALENDAR_START = dt.date(2020, 1, 1)
DEFAULT_CALENDAR_END = dt.date(2026, 12, 31)

# First day requested for a symbol that has never been loaded.
BACKFILL_START = dt.date(2020, 1, 1)


def day_of_week(d: Column) -> Column:
    """Monday = 0 through Sunday = 6."""
    return F.weekday(d)


def is_weekend(d: Column) -> Column:
    return F.weekday(d) >= 5


def is_month_end(d: Column) -> Column:
    """True on the last calendar day of the month."""
    return d == F.last_day(d)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def iso_date_text(d: Column) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(d, "yyyy-MM-dd")


def calendar_attributes(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the calendar dimension's columns for the dates in ``date_col``."""
    d = F.col(date_col)
    return df.select(
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        day_of_week(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        is_month_end(d).alias("is_month_end"),
    )


def calendar_days(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar columns.

    ``start`` and ``end`` are dates or date columns of a one-row frame; the
    size is bounded by the span, a few thousand rows per decade.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    end_col = end if isinstance(end, Column) else F.lit(end)
    days = spark.range(1).select(
        F.explode(F.sequence(start_col.cast("date"), end_col.cast("date"), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return calendar_attributes(days)


def default_calendar(spark: SparkSession) -> DataFrame:
    """The calendar a new warehouse is seeded with."""
    return calendar_days(spark, DEFAULT_CALENDAR_START, DEFAULT_CALENDAR_END)
