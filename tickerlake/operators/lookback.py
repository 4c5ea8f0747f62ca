"""How long bars keep changing after they first arrive, and what rereading those days changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators import load

_VALUES = load.VALUE_COLUMNS


def settling_days(deliveries: DataFrame, stored: DataFrame, percent: int = 95) -> DataFrame:
    """Per symbol, in how many days ``percent`` percent of its bars had settled (``lookback_days``).

    A bar settles with the response that its stored row comes from; the days
    count from the first response with any row for it, valid or not. Only stored
    bars that came in two or more responses count, and symbols without any are
    left out. ``stored`` must have been loaded from ``deliveries``.

    Bars are counted per symbol and number of days before anything is ordered,
    so a symbol's window holds a row per number of days, not per bar.
    """
    rows = load.classify_rows(deliveries)
    arrivals = rows.groupBy("symbol", F.col("bar_date").alias("date")).agg(
        F.min("fetched_at").alias("first"),
        F.max(F.when(F.col("row_rule").isNull(), F.col("fetched_at"))).alias("settled"),
        (F.min("delivery_id") != F.max("delivery_id")).alias("repeated"),
    )
    bars = arrivals.where("repeated").join(stored.select("symbol", "date"), ["symbol", "date"], "left_semi")
    counts = bars.groupBy("symbol", F.datediff("settled", "first").alias("days")).agg(F.count(F.lit(1)).alias("bars"))
    symbol = Window.partitionBy("symbol")
    so_far = F.sum("bars").over(symbol.orderBy("days"))
    covering = counts.withColumn("covers", so_far * 100 >= F.sum("bars").over(symbol) * percent).where("covers")
    return covering.groupBy("symbol").agg(F.min("days").alias("lookback_days"))


def changed_bars(plan: DataFrame, batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Per planned symbol: its cursor, and how many bars of a batch are new to the stored ones or differ from them."""
    old = stored.select("symbol", "date", F.struct(*_VALUES).alias("old"))
    compared = batch.select("symbol", "date", F.struct(*_VALUES).alias("new")).join(old, ["symbol", "date"], "left")
    counts = compared.groupBy("symbol").agg(
        F.count_if(F.col("old").isNull()).alias("added_bars"), F.count_if(F.col("old") != F.col("new")).alias("revised_bars")
    )
    cursors = plan.select("symbol", F.col("last_date").alias("cursor")).distinct()
    return cursors.join(counts, "symbol", "left").fillna(0, ["added_bars", "revised_bars"])


def lookback_report(changes: DataFrame, lookback: DataFrame) -> DataFrame:
    """What a run changed per symbol, next to the number of days that it looked back."""
    days = F.coalesce("lookback_days", F.lit(0)).alias("lookback_days")
    return changes.join(lookback, "symbol", "left").select("symbol", "cursor", days, "added_bars", "revised_bars")
