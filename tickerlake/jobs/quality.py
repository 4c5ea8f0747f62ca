"""Jobs that check landed data and report on deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.jobs import common
from tickerlake.jobs.loading import incomplete_bar_drop, storage_cast_rows
from tickerlake.operators import analytics, load, normalize, quality


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Missing required values per table and column, for bars and tickers about to be written."""
    facts = common.facts(spark, root)
    summary = load.batch_summary(facts)
    u = common.universe(spark, root)
    tickers = load.tickers_from_summary(summary.join(u.select("symbol", "name"), "symbol"), common.FULL_BUILD_RUN_TS)
    return quality.check_not_null(storage_cast_rows(spark, root), tickers)


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Fitting bars whose open price or volume is negative."""
    return quality.check_non_negative(storage_cast_rows(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Keys repeated with different values within one response, and repeated universe symbols."""
    return quality.check_primary_key(quality.casted_with_delivery(common.deliveries(spark, root)), common.universe(spark, root))


def check_fk_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Landed symbols with no ticker, with their row counts and date ranges."""
    return quality.check_fk_symbol(incomplete_bar_drop(spark, root), common.universe(spark, root))


def check_fk_date(spark: SparkSession, root: str) -> DataFrame:
    """Bar dates missing from the default calendar, with how many rows carry each."""
    return quality.check_fk_date(incomplete_bar_drop(spark, root), common.default_calendar(spark))


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Bars and tickers whose values break a storage type's length or precision."""
    return quality.check_domain(storage_cast_rows(spark, root), quality.classify_universe(common.universe(spark, root)))


def universe_validation(spark: SparkSession, root: str) -> DataFrame:
    """Universe symbols with missing, over-long or shared names, or no landed bars."""
    return quality.universe_validation(common.universe(spark, root), common.deliveries(spark, root))


def delivery_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Responses landed more than once and the surplus rows they add."""
    return quality.delivery_duplicate_report(common.deliveries(spark, root))


def bar_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of bars delivered more than once, in fetch order, with a changed flag."""
    return quality.bar_revision_history(common.deliveries(spark, root))


def late_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars per symbol and lateness band."""
    return quality.late_delivery_report(normalize.bar_date_normalize(common.deliveries(spark, root)))


def delivery_quality_metrics(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per landing day: rows, incomplete, rejected and repeated rows and distinct symbols.

    Each run adds its metrics to a metrics table of the warehouse in the given
    folder (a new one without it) and returns them.
    """
    d = common.deliveries(spark, root)
    rejected = load.load_bars(d, common.universe(spark, root)).quarantine
    metrics = quality.delivery_quality_metrics(d, rejected)
    wh, run = common.new_warehouse(spark, "delivery-metrics", warehouse), common.run_label()
    wh.write_metrics("delivery_quality", metrics, run)
    return wh.metrics("delivery_quality", run)


def hot_symbol_poll_consolidation(spark: SparkSession, root: str, symbol: str = common.HOT_SYMBOL) -> DataFrame:
    """One final daily bar per date of the hot symbol, with the revisions each date received."""
    d = common.deliveries(spark, root)
    facts = load.load_facts(d, common.universe(spark, root))
    return quality.hot_symbol_poll_consolidation(d, facts, symbol)


def active_symbols_per_month_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct landed symbols per month of bar date."""
    return analytics.active_symbols_per_month(normalize.bar_date_normalize(common.deliveries(spark, root)))


# DuckDB statements of the same results over the landing tables, for testing the jobs above.
DELIVERY_DUPLICATE_REPORT_SQL = """
WITH g AS (
  SELECT delivery_id, symbol, count(*) AS n
  FROM bar_deliveries
  GROUP BY delivery_id, fetched_at, symbol, "Date", "Datetime", "Open", "High", "Low", "Close", "Volume")
SELECT delivery_id, CASE WHEN min(symbol) = max(symbol) THEN min(symbol) END AS symbol,
       CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS surplus
FROM g GROUP BY delivery_id HAVING sum(n - 1) > 0
"""

LATE_DELIVERY_REPORT_SQL = """
WITH r AS (
  SELECT symbol, CAST(CAST(fetched_at AS DATE) - coalesce("Date", CAST("Datetime" AS DATE)) AS INTEGER) AS lag_days
  FROM bar_deliveries WHERE coalesce("Date", CAST("Datetime" AS DATE)) IS NOT NULL)
SELECT symbol, CASE WHEN lag_days < 0 THEN 'early' WHEN lag_days = 0 THEN 'same_day' WHEN lag_days <= 4 THEN 'next_days'
                    WHEN lag_days <= 30 THEN 'late' ELSE 'very_late' END AS band,
       count(*) AS rows, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM r GROUP BY ALL
"""

CHECK_FK_DATE_SQL = """
SELECT coalesce("Date", CAST("Datetime" AS DATE)) AS date, count(*) AS rows
FROM bar_deliveries
WHERE coalesce("Date", CAST("Datetime" AS DATE)) NOT BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
  AND NOT ("Open" IS NULL OR (NOT isfinite("Open") AND NOT isinf("Open")) OR "High" IS NULL OR (NOT isfinite("High") AND NOT isinf("High")) OR "Low" IS NULL OR (NOT isfinite("Low") AND NOT isinf("Low"))
           OR "Close" IS NULL OR (NOT isfinite("Close") AND NOT isinf("Close")) OR "Volume" IS NULL OR (NOT isfinite("Volume") AND NOT isinf("Volume")))
GROUP BY 1
"""

CHECK_FK_SYMBOL_SQL = """
SELECT symbol, count(*) AS rows, min(d) AS first_date, max(d) AS last_date FROM (
  SELECT symbol, coalesce("Date", CAST("Datetime" AS DATE)) AS d FROM bar_deliveries
  WHERE coalesce("Date", CAST("Datetime" AS DATE)) IS NOT NULL
    AND NOT ("Open" IS NULL OR (NOT isfinite("Open") AND NOT isinf("Open")) OR "High" IS NULL OR (NOT isfinite("High") AND NOT isinf("High")) OR "Low" IS NULL OR (NOT isfinite("Low") AND NOT isinf("Low"))
             OR "Close" IS NULL OR (NOT isfinite("Close") AND NOT isinf("Close")) OR "Volume" IS NULL OR (NOT isfinite("Volume") AND NOT isinf("Volume"))))
WHERE symbol NOT IN (SELECT symbol FROM ticker_universe WHERE symbol IS NOT NULL)
GROUP BY symbol
"""


def quarantine_rule_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day and rule: how many landed rows the load rejected, for a quality dashboard."""
    from pyspark.sql import functions as F

    rejected = load.load_bars(common.deliveries(spark, root), common.universe(spark, root)).quarantine
    return rejected.groupBy(F.to_date("fetched_at").alias("fetch_date"), "rule").agg(F.count(F.lit(1)).alias("rows"))

# Complete landed rows rounded to storage types, with response identity.
_CAST_ROWS_CTE = """
WITH cast_rows AS (
  SELECT delivery_id, fetched_at, symbol, coalesce("Date", CAST("Datetime" AS DATE)) AS date,
         TRY_CAST("Open" AS DECIMAL(12,4)) AS o, TRY_CAST("High" AS DECIMAL(12,4)) AS h,
         TRY_CAST("Low" AS DECIMAL(12,4)) AS l, TRY_CAST("Close" AS DECIMAL(12,4)) AS c,
         TRY_CAST(round_even("Volume", 0) AS BIGINT) AS v
  FROM bar_deliveries
  WHERE coalesce("Date", CAST("Datetime" AS DATE)) IS NOT NULL
    AND NOT ("Open" IS NULL OR (NOT isfinite("Open") AND NOT isinf("Open")) OR "High" IS NULL
             OR (NOT isfinite("High") AND NOT isinf("High")) OR "Low" IS NULL OR (NOT isfinite("Low") AND NOT isinf("Low"))
             OR "Close" IS NULL OR (NOT isfinite("Close") AND NOT isinf("Close")) OR "Volume" IS NULL
             OR (NOT isfinite("Volume") AND NOT isinf("Volume")))),
fitting AS (
  SELECT * FROM cast_rows WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL AND v IS NOT NULL)
"""

CHECK_NON_NEGATIVE_SQL = _CAST_ROWS_CTE + """
SELECT symbol, date, o AS open_price, v AS volume, CASE WHEN o < 0 THEN 'open_negative' ELSE 'volume_negative' END AS rule
FROM fitting WHERE o < 0 OR v < 0
"""

CHECK_PRIMARY_KEY_SQL = _CAST_ROWS_CTE + """
SELECT 'fact_ohlcv' AS table_name, delivery_id, symbol || '|' || strftime(date, '%Y-%m-%d') AS key_text,
       count(DISTINCT (o, h, l, c, v)) AS copies
FROM cast_rows WHERE symbol IS NOT NULL GROUP BY delivery_id, symbol, date HAVING count(DISTINCT (o, h, l, c, v)) >= 2
UNION ALL
SELECT 'ticker_universe', CAST(NULL AS BIGINT), symbol, count(*) FROM ticker_universe GROUP BY symbol HAVING count(*) > 1
"""

CHECK_DOMAIN_SQL = _CAST_ROWS_CTE + """,
bar_rules AS (
  SELECT symbol || '|' || strftime(date, '%Y-%m-%d') AS key_text, 'price_overflow' AS rule FROM cast_rows
  WHERE o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR v IS NULL
  UNION ALL
  SELECT symbol || '|' || strftime(date, '%Y-%m-%d'), 'zero_close' FROM cast_rows WHERE c = 0),
classes AS (
  SELECT symbol, name,
         CASE WHEN name LIKE '%ETF%' THEN name WHEN symbol LIKE '%BTC%' THEN 'Crypto' ELSE 'Equity' END AS market
  FROM ticker_universe),
ticker_rules AS (
  SELECT symbol AS key_text, 'symbol_too_long' AS rule FROM classes WHERE length(symbol) > 20
  UNION ALL SELECT symbol, 'name_too_long' FROM classes WHERE length(name) > 100
  UNION ALL SELECT symbol, 'market_too_long' FROM classes WHERE length(market) > 20)
SELECT 'fact_ohlcv' AS table_name, key_text, rule, count(*) AS occurrences FROM bar_rules GROUP BY key_text, rule
UNION ALL
SELECT 'dim_tickers', key_text, rule, count(*) FROM ticker_rules GROUP BY key_text, rule
"""

UNIVERSE_VALIDATION_SQL = """
WITH classes AS (
  SELECT symbol, name,
         CASE WHEN name LIKE '%ETF%' THEN name WHEN symbol LIKE '%BTC%' THEN 'Crypto' ELSE 'Equity' END AS market,
         lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS norm
  FROM ticker_universe),
shared AS (SELECT norm FROM classes WHERE name IS NOT NULL GROUP BY norm HAVING count(DISTINCT symbol) > 1),
landed AS (SELECT DISTINCT symbol FROM bar_deliveries),
found AS (
  SELECT c.symbol, list_filter([
      CASE WHEN c.name IS NULL THEN 'name_missing' END,
      CASE WHEN length(c.name) > 100 THEN 'name_too_long' END,
      CASE WHEN length(c.market) > 20 THEN 'market_too_long' END,
      CASE WHEN s.norm IS NOT NULL THEN 'name_shared' END,
      CASE WHEN l.symbol IS NULL THEN 'no_bars' END], lambda x: x IS NOT NULL) AS findings
  FROM classes c LEFT JOIN shared s ON s.norm = c.norm LEFT JOIN landed l ON l.symbol = c.symbol)
SELECT symbol, findings FROM found WHERE len(findings) > 0
"""

BAR_REVISION_HISTORY_SQL = _CAST_ROWS_CTE + """,
versions AS (SELECT DISTINCT symbol, date, delivery_id, fetched_at, o, h, l, c, v FROM fitting WHERE symbol IS NOT NULL),
multi AS (SELECT *, count(*) OVER (PARTITION BY symbol, date) AS n FROM versions),
ranked AS (
  SELECT *, row_number() OVER w AS version, lag(c) OVER w AS prev_c, lag(v) OVER w AS prev_v
  FROM multi WHERE n >= 2
  WINDOW w AS (PARTITION BY symbol, date ORDER BY fetched_at, delivery_id, o, h, l, c, v))
SELECT symbol, date, CAST(version AS INTEGER) AS version, delivery_id, fetched_at, c AS close_price, v AS volume,
       CASE WHEN version = 1 THEN false ELSE (c <> prev_c OR v <> prev_v) END AS changed
FROM ranked
"""

HOT_SYMBOL_POLL_CONSOLIDATION_SQL = "WITH " + common.LOADED_FACTS_CTE + """,
""" + _CAST_ROWS_CTE.replace("\nWITH cast_rows", "cast_rows") + """
SELECT f.date, f.close_price, f.volume, CAST(coalesce(r.revisions, 0) AS BIGINT) AS revisions
FROM facts f LEFT JOIN (
  SELECT date, count(*) AS revisions FROM (SELECT DISTINCT date, o, h, l, c, v FROM fitting WHERE symbol = 'ZBTC-USD')
  GROUP BY date) r ON r.date = f.date
WHERE f.symbol = 'ZBTC-USD'
"""

DELIVERY_QUALITY_METRICS_SQL = "WITH " + common.LOADED_FACTS_CTE + """,
rejected AS (
  SELECT fetched_at FROM ruled WHERE rule IS NOT NULL
  UNION ALL
  SELECT r.fetched_at FROM ruled r JOIN winners w ON r.symbol = w.symbol AND r.bar_date = w.date AND r.delivery_id = w.delivery_id
  WHERE r.rule IS NULL AND w.versions > 1),
groups AS (
  SELECT CAST(fetched_at AS DATE) AS fetch_date, symbol, count(*) AS n,
         ("Open" IS NULL OR (NOT isfinite("Open") AND NOT isinf("Open")) OR "High" IS NULL
          OR (NOT isfinite("High") AND NOT isinf("High")) OR "Low" IS NULL OR (NOT isfinite("Low") AND NOT isinf("Low"))
          OR "Close" IS NULL OR (NOT isfinite("Close") AND NOT isinf("Close")) OR "Volume" IS NULL
          OR (NOT isfinite("Volume") AND NOT isinf("Volume"))) AS incomplete
  FROM bar_deliveries
  GROUP BY delivery_id, fetched_at, symbol, "Date", "Datetime", "Open", "High", "Low", "Close", "Volume"),
per_day AS (
  SELECT fetch_date, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(CASE WHEN incomplete THEN n ELSE 0 END) AS BIGINT) AS incomplete,
         CAST(sum(n - 1) AS BIGINT) AS repeated, count(DISTINCT symbol) AS symbols
  FROM groups GROUP BY fetch_date),
rej AS (SELECT CAST(fetched_at AS DATE) AS fetch_date, count(*) AS rejected FROM rejected GROUP BY 1)
SELECT b.fetch_date, b.rows, b.incomplete, CAST(coalesce(r.rejected, 0) AS BIGINT) AS rejected, b.repeated, b.symbols
FROM per_day b LEFT JOIN rej r ON r.fetch_date = b.fetch_date
"""

CHECK_NOT_NULL_SQL = _CAST_ROWS_CTE + """,
""" + common.LOADED_FACTS_CTE + """,
ticker_rows AS (
  SELECT f.symbol, u.name,
         CASE WHEN u.name LIKE '%ETF%' THEN u.name WHEN f.symbol LIKE '%BTC%' THEN 'Crypto' ELSE 'Equity' END AS market
  FROM (SELECT DISTINCT symbol FROM facts) f JOIN ticker_universe u ON u.symbol = f.symbol),
counts AS (
  SELECT 'fact_ohlcv' AS table_name, 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS nulls FROM cast_rows
  UNION ALL SELECT 'fact_ohlcv', 'date', count(*) FILTER (WHERE date IS NULL) FROM cast_rows
  UNION ALL SELECT 'fact_ohlcv', 'open_price', count(*) FILTER (WHERE o IS NULL) FROM cast_rows
  UNION ALL SELECT 'fact_ohlcv', 'high_price', count(*) FILTER (WHERE h IS NULL) FROM cast_rows
  UNION ALL SELECT 'fact_ohlcv', 'low_price', count(*) FILTER (WHERE l IS NULL) FROM cast_rows
  UNION ALL SELECT 'fact_ohlcv', 'close_price', count(*) FILTER (WHERE c IS NULL) FROM cast_rows
  UNION ALL SELECT 'fact_ohlcv', 'volume', count(*) FILTER (WHERE v IS NULL) FROM cast_rows
  UNION ALL SELECT 'dim_tickers', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM ticker_rows
  UNION ALL SELECT 'dim_tickers', 'name', count(*) FILTER (WHERE name IS NULL) FROM ticker_rows
  UNION ALL SELECT 'dim_tickers', 'market', count(*) FILTER (WHERE market IS NULL) FROM ticker_rows)
SELECT table_name, column_name, nulls FROM counts WHERE nulls > 0
""".replace("\nWITH cast_rows", "WITH cast_rows", 1)
