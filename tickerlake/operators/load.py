"""The bar load: landed provider rows to one fact row per (symbol, date).

Row rules, first failure wins:

1. ``incomplete``: NULL or NaN in a price or the volume (dropped, reported).
2. ``no_date``: neither ``Date`` nor ``Datetime``.
3. ``unknown_symbol``: the symbol is not in the universe (exact match).
4. ``negative``: the open or the volume is below zero.
5. ``overflow``: a value does not fit its storage type.
6. ``zero_close``: the rounded close is zero.
7. ``duplicate_key``: the winning response has two different rows for the key.

Of the rows that pass, each key takes the row of the response with the latest
``fetched_at`` (ties: larger ``delivery_id``); identical repeated rows count
once.

Plan shape: rules 1, 2 and 4-6 are row-local. The winner per key is found by
one aggregation on (symbol, date) whose buffers are two ``max(struct)``
values: the winning response's largest value tuple and, through negated
values, its smallest. They differ exactly when the response holds two
different rows. The aggregation combines map-side, so a hot symbol polled
many times a day shrinks before the shuffle. Universe membership is the same
for every row of a key, so it is applied after that reduction, on at most one
row per key, rather than by joining every landed row on symbol.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.bars import (
    PRICE_COLUMNS,
    RAW_VALUE_COLUMNS,
    any_missing,
    bar_date,
    market_class,
    storage_price,
    storage_volume,
    volatility,
)
from tickerlake.schemas import FACT_COLUMNS, TICKER_COLUMNS

VALUE_COLUMNS = PRICE_COLUMNS + ("volume",)

RULE_ORDER = (
    "incomplete",
    "no_date",
    "unknown_symbol",
    "negative",
    "overflow",
    "zero_close",
    "duplicate_key",
)


class LoadResult(NamedTuple):
    facts: DataFrame
    quarantine: DataFrame


def classify_rows(deliveries: DataFrame) -> DataFrame:
    """Landed rows with bar date, storage values and the first row-local rule failed.

    ``row_rule`` is NULL for rows that pass every row-local rule; the universe
    and duplicate-key rules need other rows and are applied later.
    """
    prices = {c: storage_price(F.col(raw)) for raw, c in zip(RAW_VALUE_COLUMNS, PRICE_COLUMNS)}
    volume = storage_volume(F.col("Volume"))
    df = deliveries.select(
        "delivery_id",
        "fetched_at",
        "symbol",
        bar_date(F.col("Date"), F.col("Datetime")).alias("bar_date"),
        *[prices[c].alias(c) for c in PRICE_COLUMNS],
        volume.alias("volume"),
        any_missing([F.col(c) for c in RAW_VALUE_COLUMNS]).alias("_incomplete"),
        F.col("Open").alias("_raw_open"),
        F.col("Volume").alias("_raw_volume"),
    )
    negative = (F.coalesce(F.col("open_price").cast("double"), F.col("_raw_open")) < 0) | (
        F.coalesce(F.col("volume").cast("double"), F.col("_raw_volume")) < 0
    )
    overflow = F.lit(False)
    for c in VALUE_COLUMNS:
        overflow = overflow | F.col(c).isNull()
    rule = (
        F.when(F.col("_incomplete"), F.lit("incomplete"))
        .when(F.col("bar_date").isNull(), F.lit("no_date"))
        .when(negative, F.lit("negative"))
        .when(overflow, F.lit("overflow"))
        .when(F.col("close_price") == 0, F.lit("zero_close"))
    )
    return df.withColumn("row_rule", rule).drop("_incomplete", "_raw_open", "_raw_volume")


def _negated(c: str) -> Column:
    return (-F.col(c)).alias(c)


def resolve_keys(classified: DataFrame) -> DataFrame:
    """One row per (symbol, date) of the rows that passed the row-local rules.

    Returns the winning response (``fetched_at``, ``delivery_id``), its values
    and ``is_dup``, true when that response holds two different rows for the
    key.
    """
    valid = classified.where(F.col("row_rule").isNull())
    hi = F.max(F.struct("fetched_at", "delivery_id", *VALUE_COLUMNS)).alias("hi")
    lo = F.max(F.struct("fetched_at", "delivery_id", *[_negated(c) for c in VALUE_COLUMNS])).alias("lo")
    keys = valid.groupBy("symbol", F.col("bar_date").alias("date")).agg(hi, lo)
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & (F.col(f"hi.{c}") == -F.col(f"lo.{c}"))
    return keys.select(
        "symbol",
        "date",
        F.col("hi.fetched_at").alias("fetched_at"),
        F.col("hi.delivery_id").alias("delivery_id"),
        *[F.col(f"hi.{c}").alias(c) for c in VALUE_COLUMNS],
        (~same).alias("is_dup"),
    )


def fact_columns(bars: DataFrame) -> DataFrame:
    """Add ``adj_close``, ``volatility`` and ``year`` to stored prices and volume."""
    return bars.select(
        "symbol",
        "date",
        *PRICE_COLUMNS,
        "volume",
        F.col("close_price").alias("adj_close"),
        volatility().alias("volatility"),
        F.year("date").alias("year"),
    )


def universe_symbols(universe: DataFrame) -> DataFrame:
    return universe.select("symbol").where(F.col("symbol").isNotNull()).distinct()


def facts_from_keys(keys: DataFrame, universe: DataFrame) -> DataFrame:
    """Loaded fact rows: resolved keys that are not duplicates and whose symbol is known."""
    loaded = keys.where(~F.col("is_dup")).join(universe_symbols(universe), "symbol", "left_semi")
    return fact_columns(loaded).select(*FACT_COLUMNS)


def unknown_symbols(classified: DataFrame, universe: DataFrame) -> DataFrame:
    """Distinct landed symbols that the universe lacks (exact match)."""
    landed = classified.select("symbol").distinct()
    return landed.join(universe_symbols(universe), "symbol", "left_anti")


def quarantine(classified: DataFrame, keys: DataFrame, universe: DataFrame) -> DataFrame:
    """Every landed row the load rejects, with the first rule it fails.

    Rows that only lost to a newer response are not listed. One pass over the
    landed rows: each row is flagged by a left join to the universe symbols
    (broadcast when small; otherwise adaptive execution splits a hot symbol's
    partition) and a left join to the keys whose winning response repeats
    the key with different rows.
    """
    known = universe_symbols(universe).withColumn("_known", F.lit(True))
    dup_keys = keys.where("is_dup").select(
        "symbol", F.col("date").alias("bar_date"), "fetched_at", "delivery_id", F.lit(True).alias("_dup")
    )
    rows = classified.join(known, "symbol", "left").join(
        dup_keys, ["symbol", "bar_date", "fetched_at", "delivery_id"], "left"
    )
    rule = (
        F.when(F.col("row_rule").isin("incomplete", "no_date"), F.col("row_rule"))
        .when(F.col("_known").isNull(), F.lit("unknown_symbol"))
        .when(F.col("row_rule").isNotNull(), F.col("row_rule"))
        .when(F.col("_dup"), F.lit("duplicate_key"))
    )
    cols = ["delivery_id", "fetched_at", "symbol", "bar_date"]
    return rows.select(*cols, rule.alias("rule")).where(F.col("rule").isNotNull())


def load_bars(deliveries: DataFrame, universe: DataFrame) -> LoadResult:
    """The fact rows a load from empty writes, and the rows it quarantines."""
    classified = classify_rows(deliveries)
    keys = resolve_keys(classified)
    return LoadResult(facts_from_keys(keys, universe), quarantine(classified, keys, universe))


def load_facts(deliveries: DataFrame, universe: DataFrame) -> DataFrame:
    """Only the fact rows of :func:`load_bars`."""
    return facts_from_keys(resolve_keys(classify_rows(deliveries)), universe)


def batch_summary(bars: DataFrame) -> DataFrame:
    """Per symbol of a batch: first and last date, truncated mean volume, row count.

    The mean is the exact sum divided by the count, truncated toward zero.
    """
    return bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.expr("CAST(sum(CAST(volume AS DECIMAL(38,0))) div count(*) AS BIGINT)").alias("avg_volume"),
        F.count(F.lit(1)).alias("rows"),
    )


def ticker_dimension(facts: DataFrame, universe: DataFrame, run_ts) -> DataFrame:
    """The ticker dimension a load from empty writes.

    One row per universe symbol with at least one loaded bar and a name. The
    market follows :func:`market_class`; ``sector`` starts NULL and
    ``created_at`` is the run time.
    """
    summary = batch_summary(facts)
    named = universe.where(F.col("name").isNotNull()).select("symbol", "name")
    return tickers_from_summary(summary.join(named, "symbol"), run_ts)


def tickers_from_summary(summary: DataFrame, run_ts) -> DataFrame:
    """Dimension rows from a per-symbol batch summary joined to universe names."""
    run_col = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp_ntz")
    return summary.select(
        "symbol",
        "name",
        market_class(F.col("name"), F.col("symbol")).alias("market"),
        F.lit(None).cast("string").alias("sector"),
        "first_date",
        "last_date",
        "avg_volume",
        run_col.alias("created_at"),
    ).select(*TICKER_COLUMNS)
