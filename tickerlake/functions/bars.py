"""Column expressions for bars: dates, storage casts, volatility, market class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.schemas import MARKET_MAX_CHARS, PRICE

RAW_PRICE_COLUMNS = ("Open", "High", "Low", "Close")
RAW_VALUE_COLUMNS = RAW_PRICE_COLUMNS + ("Volume",)
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

# Largest |units| of a decimal(8,4) volatility, in units of 0.0001.
_MAX_VOLATILITY_UNITS = 99_999_999


def bar_date(date_col: Column, datetime_col: Column) -> Column:
    """``Date`` when present, else the calendar date of ``Datetime``.

    ``Datetime`` is a wall-clock timestamp without zone, so taking its date
    involves no zone conversion.
    """
    return F.coalesce(date_col, F.to_date(datetime_col))


def missing(c: Column) -> Column:
    """NULL or NaN."""
    return c.isNull() | F.isnan(c)


def any_missing(cols) -> Column:
    out = None
    for c in cols:
        term = missing(c)
        out = term if out is None else (out | term)
    return out


def storage_price(c: Column) -> Column:
    """A double rounded half away from zero to 4 places as decimal(12,4).

    NULL when the rounded value does not fit (|x| > 99,999,999.9999, or
    infinite).
    """
    return c.try_cast(PRICE)


def storage_volume(c: Column) -> Column:
    """A double rounded to the nearest integer, halves to even, as bigint.

    NULL when outside the bigint range.
    """
    return F.bround(c, 0).try_cast("bigint")


def volatility(high: str = "high_price", low: str = "low_price", close: str = "close_price") -> Column:
    """(high - low) / close on decimal(12,4) prices, rounded half away from zero.

    Computed exactly in integer units of 0.0001, so no intermediate rounding
    can move a tie. NULL when the close is zero or the result does not fit
    decimal(8,4). Takes column names.
    """
    num = f"CAST(({high} - {low}) * 10000 AS BIGINT)"
    den = f"CAST({close} * 10000 AS BIGINT)"
    abs_units = f"((abs({num}) * 20000 + abs({den})) div nullif(abs({den}) * 2, 0))"
    signed = f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -{abs_units} ELSE {abs_units} END)"
    return F.expr(
        f"CASE WHEN {den} <> 0 AND {abs_units} <= {_MAX_VOLATILITY_UNITS} "
        f"THEN CAST(CAST({signed} AS DECIMAL(20,0)) / 10000 AS DECIMAL(8,4)) END"
    )


def market_class(name: Column, symbol: Column) -> Column:
    """The market of a ticker: an ETF's own name, Crypto for BTC symbols, else Equity.

    Both tests are case-sensitive substring tests; a NULL name is no ETF.
    """
    return (
        F.when(F.coalesce(name.contains("ETF"), F.lit(False)), name)
        .when(F.coalesce(symbol.contains("BTC"), F.lit(False)), F.lit("Crypto"))
        .otherwise(F.lit("Equity"))
    )


def market_fits(market: Column) -> Column:
    return F.coalesce(F.char_length(market) <= MARKET_MAX_CHARS, F.lit(True))
