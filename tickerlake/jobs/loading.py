"""Jobs that normalise, validate and load landed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.jobs import common
from tickerlake.operators import load, normalize, quality
from tickerlake.plans.loads import run_full_load
from tickerlake.sources.warehouse import extend_calendar, version_of


def bar_date_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with its bar date (Date, else the date of Datetime)."""
    return normalize.bar_date_normalize(common.deliveries(spark, root))


def bar_projection(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows renamed to fact names, with adj_close copied from the close."""
    return normalize.bar_projection(common.deliveries(spark, root))


def incomplete_bar_drop(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with a date, a symbol, four prices and a volume, none NULL or NaN."""
    return normalize.incomplete_bar_drop(normalize.bar_projection(common.deliveries(spark, root)))


def storage_cast_rows(spark: SparkSession, root: str) -> DataFrame:
    return normalize.bar_storage_cast(incomplete_bar_drop(spark, root))


def bar_storage_cast(spark: SparkSession, root: str) -> DataFrame:
    """Complete landed bars rounded to storage types, with a fits flag."""
    return storage_cast_rows(spark, root)


def bar_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per fitting bar, (high - low) / close on the rounded prices."""
    return normalize.bar_volatility(storage_cast_rows(spark, root))


def ticker_market_class(spark: SparkSession, root: str) -> DataFrame:
    """Each universe symbol's market class and whether it fits the column."""
    return quality.classify_universe(common.universe(spark, root))


def bars_full_load(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse from empty and return its fact table as read back."""
    wh = common.new_warehouse(spark, "full-load")
    run_full_load(spark, wh, common.deliveries(spark, root), common.universe(spark, root), common.FULL_BUILD_RUN_TS)
    return wh.facts()


def ticker_dimension_build(spark: SparkSession, root: str) -> DataFrame:
    """The ticker dimension a full load writes: one row per named universe symbol with loaded bars.

    Written as a whole new dimension version, with a report of names over
    100 and markets over 20 characters, and read back.
    """
    dim = common.tickers(spark, root)
    wh = common.new_warehouse(spark, "ticker-dimension")
    version = version_of(common.FULL_BUILD_RUN_TS)
    wh.write_tickers(dim, version)
    wh.write_report("domain_failures", quality.ticker_domain(wh.tickers()), str(version))
    return wh.tickers()


def bar_quality_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row the full load rejects, with the first rule it fails, written and read back."""
    rejected = load.load_bars(common.deliveries(spark, root), common.universe(spark, root)).quarantine
    wh = common.new_warehouse(spark, "quarantine")
    label = str(version_of(common.FULL_BUILD_RUN_TS))
    wh.write_quarantine(rejected, label)
    return wh.quarantine(label)


def calendar_extend(spark: SparkSession, root: str) -> DataFrame:
    """The default calendar extended with only the missing days through the latest landed bar date."""
    through = normalize.bar_date_normalize(common.deliveries(spark, root)).agg(F.max("bar_date").alias("d"))
    last = through.collect()[0]["d"]
    cal = common.default_calendar(spark)
    return cal if last is None else extend_calendar(spark, cal, last)


# DuckDB statements of the same results over the landing tables, for testing the jobs above.
BARS_FULL_LOAD_SQL = "WITH " + common.LOADED_FACTS_CTE + "SELECT * FROM facts"

TICKER_DIMENSION_BUILD_SQL = "WITH " + common.LOADED_TICKERS_CTE + """
SELECT *, TIMESTAMP '2027-01-09 00:00:00' AS created_at FROM tickers
"""

BAR_QUALITY_QUARANTINE_SQL = "WITH " + common.LOADED_FACTS_CTE + """
SELECT delivery_id, fetched_at, symbol, bar_date, rule FROM ruled WHERE rule IS NOT NULL
UNION ALL
SELECT r.delivery_id, r.fetched_at, r.symbol, r.bar_date, 'duplicate_key' AS rule
FROM ruled r JOIN winners w ON r.symbol = w.symbol AND r.bar_date = w.date AND r.delivery_id = w.delivery_id
WHERE r.rule IS NULL AND w.versions > 1
"""

BAR_DATE_NORMALIZE_SQL = """
SELECT delivery_id, fetched_at, symbol, coalesce("Date", CAST("Datetime" AS DATE)) AS bar_date,
       "Open", "High", "Low", "Close", "Volume"
FROM bar_deliveries
"""

INCOMPLETE_BAR_DROP_SQL = """
SELECT symbol, coalesce("Date", CAST("Datetime" AS DATE)) AS date, "Open" AS open_price, "High" AS high_price,
       "Low" AS low_price, "Close" AS close_price, "Volume" AS volume, "Close" AS adj_close
FROM bar_deliveries
WHERE coalesce("Date", CAST("Datetime" AS DATE)) IS NOT NULL AND symbol IS NOT NULL
  AND NOT ("Open" IS NULL OR (NOT isfinite("Open") AND NOT isinf("Open")) OR "High" IS NULL OR (NOT isfinite("High") AND NOT isinf("High")) OR "Low" IS NULL OR (NOT isfinite("Low") AND NOT isinf("Low"))
           OR "Close" IS NULL OR (NOT isfinite("Close") AND NOT isinf("Close")) OR "Volume" IS NULL OR (NOT isfinite("Volume") AND NOT isinf("Volume")))
"""

TICKER_MARKET_CLASS_SQL = """
SELECT symbol, name, market, coalesce(length(market) <= 20, true) AS fits FROM (
  SELECT symbol, name,
         CASE WHEN name LIKE '%ETF%' THEN name WHEN symbol LIKE '%BTC%' THEN 'Crypto' ELSE 'Equity' END AS market
  FROM ticker_universe)
"""

CALENDAR_EXTEND_SQL = """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, isodow(d) IN (6, 7) AS is_weekend,
       CAST(d AS DATE) = last_day(CAST(d AS DATE)) AS is_month_end
FROM generate_series(DATE '2020-01-01',
  greatest(DATE '2026-12-31', (SELECT max(coalesce("Date", CAST("Datetime" AS DATE))) FROM bar_deliveries)),
  INTERVAL 1 DAY) AS t(d)
"""
