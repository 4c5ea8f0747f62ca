"""Sectors over time: which one each symbol held when, and how sectors performed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.lookups import trim_space
from tickerlake.schemas import SECTOR_MAX_CHARS


def sector_history(assignments: DataFrame) -> DataFrame:
    """Every sector a symbol held, from ``valid_from`` until just before ``valid_to``.

    Of several tags with the same time the smallest trimmed sector wins, NULL
    last. NULL ends the current sector; an over-long sector and a repetition
    of the current one change nothing. ``valid_to`` is NULL for a sector that
    still holds. A window partition is one symbol's manual tags.
    """
    # min() skips NULLs, so NULL wins only where no sector was given at that time.
    tags = assignments.groupBy("symbol", "assigned_at").agg(F.min(trim_space(F.col("sector"))).alias("sector"))
    tags = tags.where(F.col("sector").isNull() | (F.char_length("sector") <= SECTOR_MAX_CHARS))
    in_time = Window.partitionBy("symbol").orderBy("assigned_at")
    changes = tags.withColumn("_before", F.lag("sector").over(in_time)).where(
        ~F.col("sector").eqNullSafe(F.col("_before"))
    )
    return (
        changes.withColumn("valid_to", F.lead("assigned_at").over(in_time))
        .where(F.col("sector").isNotNull())
        .select("symbol", "sector", F.col("assigned_at").alias("valid_from"), "valid_to")
    )


def sector_return_index(returns: DataFrame, history: DataFrame) -> DataFrame:
    """Per day and sector: the mean return of its symbols and the index it compounds to.

    A return counts for the sector its symbol held at the start of that day,
    ignoring case; returns of symbols without one are left out. The index
    starts from 100. Returns meet only their own symbol's intervals, of which
    at most one holds on a day.
    """
    midnight = F.col("date").cast("timestamp_ntz")
    held = returns.join(history, "symbol").where(
        (F.col("valid_from") <= midnight) & (F.col("valid_to").isNull() | (midnight < F.col("valid_to")))
    )
    days = held.groupBy("date", F.lower("sector").alias("sector")).agg(
        F.count(F.lit(1)).alias("symbols"), F.avg("ret").alias("ret")
    )
    so_far = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("index_level", 100.0 * F.product(1.0 + F.col("ret")).over(so_far))
