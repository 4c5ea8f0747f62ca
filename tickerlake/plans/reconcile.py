"""Find and repair stored bars that differ from what the landed responses say today.

Daily runs never reread the days behind a symbol's cursor, so a bar that was
revised, delivered late or withdrawn stays as it was first loaded. Comparing
both tables key by key would shuffle the whole history for a handful of bars.
Each month therefore gets an order-free checksum first, and only months whose
checksums differ are read again, compared and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.bars import PRICE_COLUMNS
from tickerlake.operators import load
from tickerlake.plans.bar_state import key_state, state_keys
from tickerlake.schemas import FACT_COLUMNS
from tickerlake.session import shared_dir
from tickerlake.sources.warehouse import Warehouse, period_filter

_VALUES = (*PRICE_COLUMNS, "volume")


def month_checksums(facts: DataFrame) -> DataFrame:
    """Per year and month: the number of bars and a sum of row hashes, the same in any order of rows.

    Equal bars that occur twice do not cancel out, as they would in an
    exclusive-or of the hashes.
    """
    row = F.xxhash64("symbol", "date", *_VALUES).cast("decimal(38,0)")
    return facts.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("bars"), F.sum(row).alias("checksum")
    )


def differing_months(stored: DataFrame, current: DataFrame) -> list[tuple[int, int]]:
    """The months whose checksums differ or that only one table has; at most twelve a year are collected."""
    old, new = month_checksums(stored), month_checksums(current)
    both = old.join(new.select("year", "month", F.struct("bars", "checksum").alias("new")), ["year", "month"], "full")
    differs = ~F.struct("bars", "checksum").eqNullSafe(F.col("new"))
    return sorted((r.year, r.month) for r in both.where(differs | F.col("new").isNull()).select("year", "month").collect())


def compare_bars(stored: DataFrame, current: DataFrame) -> DataFrame:
    """One row per key on which two fact tables disagree.

    ``finding`` is ``missing`` (only in ``current``), ``surplus`` (only in
    ``stored``) or ``revised`` (a price or the volume differs).
    """
    old = stored.select("symbol", "date", F.struct(*_VALUES).alias("old"))
    new = current.select("symbol", "date", F.struct(*_VALUES).alias("new"))
    finding = (
        F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "surplus").when(F.col("old") != F.col("new"), "revised")
    )
    return old.join(new, ["symbol", "date"], "full").withColumn("finding", finding).where("finding is not null").select(
        "symbol",
        "date",
        "finding",
        F.col("old.close_price").alias("stored_close"),
        F.col("new.close_price").alias("current_close"),
        F.col("old.volume").alias("stored_volume"),
        F.col("new.volume").alias("current_volume"),
    )


def reconcile(warehouse: Warehouse, deliveries: DataFrame, universe: DataFrame) -> DataFrame:
    """Bring the stored facts in line with all landed responses; returns what was wrong, one row per key.

    Months that differ are replaced as a whole, in the fact table and in the
    stored state of its bars, so that later single responses merge into the
    repaired bars. The findings are kept before the first write. A second call
    with the same responses finds nothing and writes nothing.
    """
    shared_dir(warehouse.spark)
    state = key_state(load.classify_rows(deliveries)).checkpoint()
    current = load.facts_from_keys(state_keys(state), universe)
    months = differing_months(warehouse.facts(), current)
    in_months = F.lit(False) if not months else period_filter(months)
    current = current.withColumn("month", F.month("date")).where(in_months).select(*FACT_COLUMNS)
    findings = compare_bars(warehouse.facts(months), current).checkpoint()
    if months:
        warehouse.write_bar_state(state.withColumn("month", F.month("date")).where(in_months).drop("month"))
        warehouse.write_facts(current, periods=months, dealt=True)
    return findings
