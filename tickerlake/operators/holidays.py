"""Market holidays inferred from the bars themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def market_holidays(facts: DataFrame) -> DataFrame:
    """Mondays to Fridays on which fewer than half of the active exchange-traded symbols have a bar.

    A symbol is exchange-traded if it has no bar on a weekend, and active from
    its first to its last bar. How many are active is a running sum of first
    days and of days after the last, so no symbol-by-day table arises. The sum
    runs over at most one row per calendar day.
    """
    weekend = F.weekday("date") >= 5
    spans = facts.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"), F.max(weekend).alias("weekends"))
    spans = spans.where(~F.col("weekends"))
    starts = spans.select(F.col("first").alias("date"), F.lit(1).alias("change"))
    ends = spans.select(F.date_add("last", 1).alias("date"), F.lit(-1).alias("change"))
    changes = starts.unionByName(ends).groupBy("date").agg(F.sum("change").alias("change"))
    days = spans.agg(F.min("first").alias("a"), F.max("last").alias("b")).where("a is not null")
    days = days.select(F.explode(F.sequence("a", "b")).alias("date"))
    bars = facts.join(spans.select("symbol"), "symbol", "left_semi").groupBy("date").agg(F.count_distinct("symbol").alias("bars"))
    active = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("date"))
    counted = days.join(changes, "date", "left").select("date", active.alias("active_symbols")).join(bars, "date", "left")
    return counted.withColumn("bars", F.coalesce("bars", F.lit(0).cast("bigint"))).where(
        (F.weekday("date") < 5) & (F.col("active_symbols") > 0) & (2 * F.col("bars") < F.col("active_symbols"))
    )
