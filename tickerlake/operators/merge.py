"""Upserts on plain DataFrames: facts, tickers, calendar and sectors.

These are pure functions from the old and new states to the merged state; the
warehouse module decides which partitions to rewrite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.bars import PRICE_COLUMNS, volatility
from tickerlake.operators.lookups import trim_space
from tickerlake.schemas import FACT_COLUMNS, SECTOR_MAX_CHARS, TICKER_COLUMNS


class DuplicateKeyError(ValueError):
    """A batch holds the same key more than once."""


def duplicate_keys(batch: DataFrame, keys) -> DataFrame:
    return batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def require_unique(batch: DataFrame, keys) -> None:
    """Reject a batch whole if any key occurs twice (one small aggregation job)."""
    dup = duplicate_keys(batch, keys).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"batch repeats key {[dup[0][k] for k in keys]}")


def fact_upsert(old: DataFrame, new: DataFrame, check_unique: bool = True) -> DataFrame:
    """Insert new keys; on a (symbol, date) match take the new prices, volume and adj_close.

    Volatility and year are recomputed from the final prices. Applying the
    same batch twice gives the same table.
    """
    if check_unique:
        require_unique(new, ["symbol", "date"])
    incoming = new.select("symbol", "date", *PRICE_COLUMNS, "volume", "adj_close")
    kept = old.select("symbol", "date", *PRICE_COLUMNS, "volume", "adj_close").join(
        incoming.select("symbol", "date"), ["symbol", "date"], "left_anti"
    )
    merged = kept.unionByName(incoming)
    return merged.select(
        "symbol",
        "date",
        *PRICE_COLUMNS,
        "volume",
        "adj_close",
        volatility().alias("volatility"),
        F.year("date").alias("year"),
    ).select(*FACT_COLUMNS)


def ticker_upsert(old: DataFrame, new: DataFrame, run_ts) -> DataFrame:
    """Merge ticker rows.

    A symbol in ``new`` takes name, market, first_date, last_date and
    avg_volume from it, even when NULL, and keeps sector and created_at from
    ``old`` (NULL sector and the run time when it is new). Symbols only in
    ``old`` are unchanged. A full outer join on symbol, with presence flags
    instead of ``coalesce`` so that an incoming NULL overwrites.
    """
    run_col = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp_ntz")
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in TICKER_COLUMNS], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in TICKER_COLUMNS], F.lit(True).alias("_in_new"))
    j = o.join(n, F.col("o_symbol") == F.col("n_symbol"), "full")
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))

    def take_new(c: str) -> Column:
        return F.when(in_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c)

    return j.select(
        F.coalesce("n_symbol", "o_symbol").alias("symbol"),
        take_new("name"),
        take_new("market"),
        F.when(in_old, F.col("o_sector")).alias("sector"),
        take_new("first_date"),
        take_new("last_date"),
        take_new("avg_volume"),
        F.when(in_old, F.col("o_created_at")).otherwise(run_col).alias("created_at"),
    )


def insert_missing(old: DataFrame, new: DataFrame, keys) -> DataFrame:
    """Rows of ``old`` plus the rows of ``new`` whose key ``old`` lacks; existing rows never change."""
    return old.unionByName(new.join(old.select(*keys), list(keys), "left_anti"))


def latest_assignments(assignments: DataFrame) -> DataFrame:
    """The winning manual sector assignment per symbol.

    Latest ``assigned_at`` wins; among ties the smallest trimmed sector in
    code-point order, NULL last. Sectors are trimmed, case kept.
    """
    a = assignments.select("symbol", "assigned_at", trim_space(F.col("sector")).alias("sector"))
    w = Window.partitionBy("symbol").orderBy(F.col("assigned_at").desc(), F.col("sector").asc_nulls_last())
    return a.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sector_merge(dim: DataFrame, assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set each ticker's sector from its latest assignment.

    A NULL winner clears the sector; a winner over the column limit is
    rejected and the old value stays. Returns the merged dimension and the
    rejected assignments.
    """
    win = latest_assignments(assignments)
    win = win.join(dim.select("symbol"), "symbol", "left_semi")
    too_long = F.char_length("sector") > SECTOR_MAX_CHARS
    rejected = win.where(too_long).select("symbol", "sector", "assigned_at", F.lit("sector_too_long").alias("rule"))
    accepted = win.where(~too_long | F.col("sector").isNull()).select(
        "symbol", F.col("sector").alias("_new_sector"), F.lit(True).alias("_assigned")
    )
    merged = dim.join(accepted, "symbol", "left").withColumn(
        "sector", F.when(F.col("_assigned"), F.col("_new_sector")).otherwise(F.col("sector"))
    )
    return merged.select(*TICKER_COLUMNS), rejected


def first_date_carry(summary: DataFrame, cursors: DataFrame, stored_dim: DataFrame) -> DataFrame:
    """Per batch symbol: had it stored facts, and which first_date the dimension gets.

    A symbol never loaded takes the batch's earliest date; a loaded one keeps
    the stored first_date, even when NULL.
    """
    had = cursors.where(F.col("last_date").isNotNull()).select("symbol", F.lit(True).alias("_had"))
    stored = stored_dim.select("symbol", F.col("first_date").alias("_stored_first"))
    j = summary.select("symbol", "first_date").join(had, "symbol", "left").join(stored, "symbol", "left")
    had_cursor = F.coalesce(F.col("_had"), F.lit(False))
    return j.select(
        "symbol",
        had_cursor.alias("had_cursor"),
        F.when(had_cursor, F.col("_stored_first")).otherwise(F.col("first_date")).alias("first_date"),
    )
