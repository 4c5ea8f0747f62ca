"""Normalisation of landed provider rows into fact-shaped bars.

The stages run in order: give each row its bar date, project and rename to
fact names, drop incomplete rows, round to storage types, and compute the
per-bar volatility. All are narrow transformations (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.bars import (
    PRICE_COLUMNS,
    any_missing,
    bar_date,
    storage_price,
    storage_volume,
    volatility,
)

_RAW_TO_FACT = (
    ("Open", "open_price"),
    ("High", "high_price"),
    ("Low", "low_price"),
    ("Close", "close_price"),
    ("Volume", "volume"),
)


def bar_date_normalize(deliveries: DataFrame) -> DataFrame:
    """Every landed row with its ``bar_date``; other columns unchanged, NaN kept."""
    return deliveries.select(
        "delivery_id",
        "fetched_at",
        "symbol",
        bar_date(F.col("Date"), F.col("Datetime")).alias("bar_date"),
        "Open",
        "High",
        "Low",
        "Close",
        "Volume",
    )


def bar_projection(deliveries: DataFrame) -> DataFrame:
    """Landed rows renamed to fact names, with ``adj_close`` copied from the raw close."""
    return deliveries.select(
        "symbol",
        bar_date(F.col("Date"), F.col("Datetime")).alias("date"),
        *[F.col(raw).alias(name) for raw, name in _RAW_TO_FACT],
        F.col("Close").alias("adj_close"),
    )


def incomplete_bar_drop(projected: DataFrame) -> DataFrame:
    """Keep rows with a date, a symbol, four prices and a volume, none NULL or NaN.

    Zero, negative and infinite values are kept; later checks judge them.
    """
    bad = (
        F.col("date").isNull()
        | F.col("symbol").isNull()
        | any_missing([F.col(c) for c in PRICE_COLUMNS + ("volume",)])
    )
    return projected.where(~bad)


def bar_storage_cast(complete: DataFrame) -> DataFrame:
    """Round complete bars to storage types and flag values that do not fit.

    Prices become decimal(12,4) (halves away from zero), volume a bigint
    (halves to even). A value that does not fit becomes NULL and ``fits`` is
    false.
    """
    casted = complete.select(
        "symbol",
        "date",
        *[storage_price(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        storage_volume(F.col("volume")).alias("volume"),
        storage_price(F.col("adj_close")).alias("adj_close"),
    )
    fits = None
    for c in PRICE_COLUMNS + ("volume",):
        term = F.col(c).isNotNull()
        fits = term if fits is None else (fits & term)
    return casted.withColumn("fits", fits)


def bar_volatility(casted: DataFrame) -> DataFrame:
    """Per fitting bar, (high - low) / close on the rounded prices as decimal(8,4)."""
    return casted.where("fits").select(
        "symbol",
        "date",
        "high_price",
        "low_price",
        "close_price",
        volatility().alias("volatility"),
    )
