"""Analytics jobs over the facts derived from the landed responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerlake.jobs import common
from tickerlake.jobs.lookups import bars_star_join
from tickerlake.operators import analytics, correlations, forecasts, sectors
from tickerlake.sources import landing


def daily_market_snapshot(spark: SparkSession, root: str, day: dt.date = common.SNAPSHOT_DAY) -> DataFrame:
    """Each ticker's last bar before ``day`` with name, market, sector and change from the bar before."""
    facts = common.shared_facts(spark, root)
    return analytics.daily_market_snapshot(facts, common.sector_tickers(spark, root, loaded=facts), day)


def market_volume_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Traded volume by market, year and quarter with subtotals and a grand total."""
    facts = common.shared_facts(spark, root)
    return analytics.market_volume_rollup(facts, common.tickers(spark, root, loaded=facts))


def month_end_closes(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and month, the close of the month's last bar."""
    return analytics.month_end_closes(common.facts(spark, root))


def period_candles(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly candles per symbol."""
    return analytics.period_candles(common.facts(spark, root))


def sector_assignment_history(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, every sector it held and the interval in which it did."""
    return sectors.sector_history(landing.read_sector_assignments(spark, root))


def sector_return_index(spark: SparkSession, root: str) -> DataFrame:
    """A daily equal-weighted return index per sector, by the sector each symbol held at the time."""
    return sectors.sector_return_index(daily_returns(spark, root), sector_assignment_history(spark, root))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the simple return from each bar's previous stored bar."""
    return analytics.daily_returns(common.facts(spark, root))


def rolling_return_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and bar, the sample standard deviation of the last twenty returns."""
    return analytics.rolling_return_volatility(analytics.daily_returns(common.facts(spark, root)))


def forecast_performance_tracking(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Monthly errors of a trained and a naive next-close forecast per symbol.

    Each run adds them to a metrics table of the warehouse in the given folder
    (a new one without it) and returns them.
    """
    wh, run = common.new_warehouse(spark, "forecast-performance", warehouse), common.run_label()
    wh.write_metrics("forecast_performance", analytics.forecast_performance(common.facts(spark, root)), run)
    return wh.metrics("forecast_performance", run)


def forecast_retraining_loop(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Monthly errors of a next-close forecast that is retrained after each month that the naive one won.

    Each run adds the errors and all model versions to metrics tables of the
    warehouse in the given folder (a new one without it) and returns the errors.
    """
    wh, run = common.new_warehouse(spark, "forecast-retraining", warehouse), common.run_label()
    found = forecasts.retrained_forecasts(common.facts(spark, root))
    wh.write_metrics("forecast_models", found.models, run)
    wh.write_metrics("forecast_errors", found.metrics, run)
    return wh.metrics("forecast_errors", run)


def forecast_training_set(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Examples for training a model of the next return, stored by part in the given or a new warehouse."""
    wh, run = common.new_warehouse(spark, "forecast-examples", warehouse), common.run_label()
    wh.write_examples("next_return", forecasts.training_examples(common.facts(spark, root)), run)
    return wh.examples("next_return", run)


def correlated_symbols(
    spark: SparkSession, root: str, start: dt.date = common.SNAPSHOT_DAY, end: dt.date = common.AS_OF
) -> DataFrame:
    """Per symbol, the five whose daily returns moved most closely with its own between two dates."""
    return correlations.correlated_symbols(daily_returns(spark, root), start, end)


def moving_average_close(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and bar, the trailing 20- and 50-bar mean close."""
    return analytics.moving_average_close(common.facts(spark, root))


def naive_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and year, the error of the previous-close forecast."""
    return analytics.naive_forecast_error(common.facts(spark, root))


def missing_trading_days(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the weekdays inside its history without a bar."""
    return analytics.missing_trading_days(common.facts(spark, root))


def weekend_bar_share(spark: SparkSession, root: str) -> DataFrame:
    """Per market, the share of bars dated on a weekend."""
    facts = common.shared_facts(spark, root)
    return analytics.weekend_bar_share(facts, common.tickers(spark, root, loaded=facts))


def sector_volume_leaders(spark: SparkSession, root: str) -> DataFrame:
    """For each day and sector, the three highest-volume symbols."""
    return analytics.sector_volume_leaders(bars_star_join(spark, root))


def volatility_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per market, approximate median, 90th and 99th percentile bar volatility."""
    facts = common.shared_facts(spark, root)
    return analytics.volatility_quantiles(facts, common.tickers(spark, root, loaded=facts))


def close_forecast_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, a next-day close forecast from an AR(1) model of returns, with holdout error."""
    return analytics.close_forecast_next_day(common.facts(spark, root))


def volume_distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the stability index of recent volume against history and a drift flag."""
    return analytics.volume_distribution_drift(common.facts(spark, root))


# DuckDB statements of the same results over the landing tables, for testing the jobs above.
MONTH_END_CLOSES_SQL = "WITH " + common.LOADED_FACTS_CTE + """
SELECT symbol, month, date AS last_date, close_price AS close, date = last_day(date) AS on_month_end FROM (
  SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
         row_number() OVER (PARTITION BY symbol, date_trunc('month', date) ORDER BY date DESC) AS rn
  FROM facts) WHERE rn = 1
"""

PERIOD_CANDLES_SQL = "WITH " + common.LOADED_FACTS_CTE + """,
dated AS (
  SELECT *, 'week' AS period, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS start FROM facts
  UNION ALL SELECT *, 'month', make_date(year(date), month(date), 1) FROM facts)
SELECT symbol, period, start, arg_min(open_price, date) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, date) AS close_price,
       CAST(sum(volume) AS DECIMAL(38,0)) AS volume, count(*) AS bars
FROM dated GROUP BY symbol, period, start
"""

# The sector in force after each tag is the last accepted one; an interval starts where it differs from the one before.
_SECTOR_HISTORY_CTE = """
tags AS (
  SELECT symbol, assigned_at, regexp_replace(sector, '^\\s+|\\s+$', '', 'g') AS sector,
         row_number() OVER (PARTITION BY symbol, assigned_at
                            ORDER BY regexp_replace(sector, '^\\s+|\\s+$', '', 'g') ASC NULLS LAST) AS rn
  FROM sector_assignments),
accepted AS (SELECT * FROM tags WHERE rn = 1 AND coalesce(length(sector), 0) <= 50),
starts AS (
  SELECT * FROM accepted a WHERE sector IS DISTINCT FROM (
    SELECT arg_max(struct_pack(s := b.sector), b.assigned_at).s FROM accepted b
    WHERE b.symbol = a.symbol AND b.assigned_at < a.assigned_at)),
history AS (
  SELECT symbol, sector, assigned_at AS valid_from,
         (SELECT min(n.assigned_at) FROM starts n WHERE n.symbol = s.symbol AND n.assigned_at > s.assigned_at) AS valid_to
  FROM starts s WHERE sector IS NOT NULL)
"""

SECTOR_ASSIGNMENT_HISTORY_SQL = "WITH " + _SECTOR_HISTORY_CTE + "SELECT * FROM history"

SECTOR_RETURN_INDEX_SQL = "WITH " + common.LOADED_FACTS_CTE + "," + _SECTOR_HISTORY_CTE + """,
returns AS (
  SELECT symbol, date, CAST(close_price AS DOUBLE) / lag(CAST(close_price AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
  FROM facts),
days AS (
  SELECT r.date, lower(h.sector) AS sector, count(*) AS symbols, avg(r.ret) AS ret
  FROM returns r JOIN history h ON h.symbol = r.symbol AND h.valid_from <= r.date AND (h.valid_to IS NULL OR r.date < h.valid_to)
  WHERE r.ret IS NOT NULL GROUP BY ALL)
SELECT *, 100 * product(1 + ret) OVER (PARTITION BY sector ORDER BY date) AS index_level FROM days
"""

DAILY_RETURNS_SQL = "WITH " + common.LOADED_FACTS_CTE + """
SELECT symbol, date, prev_date, CAST(close_price AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 AS ret FROM (
  SELECT symbol, date, close_price,
         lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date,
         lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
  FROM facts) WHERE prev_date IS NOT NULL
"""

CORRELATED_SYMBOLS_SQL = "WITH " + common.LOADED_FACTS_CTE + """,
returns AS (
  SELECT symbol, date, CAST(close_price AS DOUBLE) / lag(CAST(close_price AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
  FROM facts),
recent AS (SELECT * FROM returns WHERE ret IS NOT NULL AND date BETWEEN DATE '2026-01-01' AND DATE '2027-01-08'),
pairs AS (
  SELECT a.symbol, b.symbol AS other_symbol, round(corr(a.ret, b.ret), 6) AS correlation, count(*) AS common_days
  FROM recent a JOIN recent b ON a.date = b.date AND a.symbol <> b.symbol
  GROUP BY ALL HAVING count(*) >= 60 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret))
SELECT symbol, CAST(row_number() OVER w AS INTEGER) AS position, other_symbol, correlation, common_days
FROM pairs WINDOW w AS (PARTITION BY symbol ORDER BY correlation DESC, other_symbol) QUALIFY position <= 5
"""

FORECAST_TRAINING_SET_SQL = "WITH " + common.LOADED_FACTS_CTE + """,
moves AS (
  SELECT symbol, date, volume, CAST(close_price AS DOUBLE) AS c,
         CAST(close_price AS DOUBLE) / lag(CAST(close_price AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
  FROM facts),
examples AS (
  SELECT symbol, date, list(ret) OVER w AS returns, stddev_samp(ret) OVER w AS vol20, c / avg(c) OVER w AS close_to_ma20,
         CASE WHEN sum(volume) OVER w > 0 THEN volume / avg(volume) OVER w END AS volume_to_mean20,
         lead(date) OVER s AS target_date, lead(ret) OVER s AS target, count(ret) OVER w AS n
  FROM moves
  WINDOW s AS (PARTITION BY symbol ORDER BY date), w AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING))
SELECT * EXCLUDE (n), CASE WHEN target_date < DATE '2025-01-01' THEN 'train' WHEN target_date < DATE '2026-01-01' THEN 'validation' ELSE 'test' END AS part
FROM examples WHERE n = 20 AND target_date IS NOT NULL
"""

MOVING_AVERAGE_CLOSE_SQL = "WITH " + common.LOADED_FACTS_CTE + """
SELECT symbol, date,
  CASE WHEN count(*) OVER w20 = 20 THEN CAST(avg(close_price) OVER w20 AS DOUBLE) END AS ma20,
  CASE WHEN count(*) OVER w50 = 50 THEN CAST(avg(close_price) OVER w50 AS DOUBLE) END AS ma50
FROM facts
WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""

NAIVE_FORECAST_ERROR_SQL = "WITH " + common.LOADED_FACTS_CTE + """
SELECT symbol, year, count(*) AS n, avg(abs(CAST(err AS DOUBLE))) AS mae,
       sqrt(avg(CAST(err AS DOUBLE) * CAST(err AS DOUBLE))) AS rmse FROM (
  SELECT symbol, year, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS err FROM facts)
WHERE err IS NOT NULL GROUP BY symbol, year
"""

MISSING_TRADING_DAYS_SQL = "WITH " + common.LOADED_FACTS_CTE + """,
spans AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM facts GROUP BY symbol),
days AS (
  SELECT s.symbol, CAST(d AS DATE) AS day FROM spans s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS t(d)
  WHERE isodow(d) <= 5),
missing AS (SELECT * FROM days WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.symbol = days.symbol AND f.date = days.day))
SELECT symbol, count(*) AS missing, min(day) AS first_missing, max(day) AS last_missing FROM missing GROUP BY symbol
"""

WEEKEND_BAR_SHARE_SQL = "WITH " + common.LOADED_TICKERS_CTE + """
SELECT market, count(*) AS bars, count(*) FILTER (WHERE isodow(f.date) IN (6, 7)) AS weekend_bars,
       CAST(count(*) FILTER (WHERE isodow(f.date) IN (6, 7)) AS DOUBLE) / count(*) AS share
FROM facts f JOIN tickers t ON t.symbol = f.symbol GROUP BY market
"""

MARKET_VOLUME_ROLLUP_SQL = "WITH " + common.LOADED_TICKERS_CTE + """
SELECT CAST(3 - (CASE WHEN grouping(quarter) = 1 THEN 1 ELSE 0 END) - (CASE WHEN grouping(y) = 1 THEN 1 ELSE 0 END)
            - (CASE WHEN grouping(market) = 1 THEN 1 ELSE 0 END) AS INTEGER) AS level,
       market, y AS year, quarter, CAST(sum(volume) AS DECIMAL(38,0)) AS volume, count(*) AS bars
FROM (SELECT t.market, CAST(year(f.date) AS INTEGER) AS y, CAST(quarter(f.date) AS INTEGER) AS quarter, f.volume
      FROM facts f JOIN tickers t ON t.symbol = f.symbol)
GROUP BY ROLLUP (market, y, quarter)
"""

DAILY_MARKET_SNAPSHOT_SQL = "WITH " + common.LOADED_TICKERS_CTE + common.sector_merge_cte() + """,
before AS (
  SELECT symbol, date, close_price, lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
         row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
  FROM facts WHERE date < DATE '2026-01-01')
SELECT t.symbol, t.name, t.market, t.sector, b.date AS last_date, b.close_price AS close, b.prev_close,
       CAST(b.close_price - b.prev_close AS DECIMAL(13,4)) AS change
FROM before b JOIN sector_tickers t ON t.symbol = b.symbol WHERE b.rn = 1
"""

ROLLING_RETURN_VOLATILITY_SQL = "WITH " + common.LOADED_FACTS_CTE + """,
returns AS (
  SELECT symbol, date, prev_date, CAST(close_price AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 AS ret FROM (
    SELECT symbol, date, close_price, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date,
           lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close FROM facts)
  WHERE prev_date IS NOT NULL)
SELECT symbol, date, CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w END AS vol20
FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

SECTOR_VOLUME_LEADERS_SQL = "WITH " + common.LOADED_TICKERS_CTE + common.sector_merge_cte() + """
SELECT date, sector, CAST(rank AS INTEGER) AS rank, symbol, volume FROM (
  SELECT f.date, t.sector, f.symbol, f.volume,
         row_number() OVER (PARTITION BY f.date, t.sector ORDER BY f.volume DESC, f.symbol) AS rank
  FROM facts f JOIN sector_tickers t ON t.symbol = f.symbol WHERE t.sector IS NOT NULL)
WHERE rank <= 3
"""
