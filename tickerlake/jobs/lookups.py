"""Jobs that answer point-in-time and top-k questions over the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.jobs import common
from tickerlake.operators import analytics, bitemporal, lookups, quality
from tickerlake.plans.loads import run_full_load
from tickerlake.plans.schedule import key_versions
from tickerlake.sources import landing
from tickerlake.sources.warehouse_info import table_info


def latest_bar_before(spark: SparkSession, root: str, day: dt.date = common.SNAPSHOT_DAY) -> DataFrame:
    """Every symbol's last stored bar strictly before ``day``."""
    return lookups.latest_bar_before(common.facts(spark, root), day)


def symbol_bars_before(
    spark: SparkSession, root: str, symbol: str = common.HOT_SYMBOL, before: dt.date = common.SNAPSHOT_DAY
) -> DataFrame:
    """All stored bars of one symbol dated strictly before ``before``."""
    return lookups.symbol_bars_before(common.facts(spark, root), symbol, before)


def _answers(spark: SparkSession, root: str, facts: DataFrame | None = None) -> DataFrame:
    requests = landing.read_price_requests(spark, root)
    facts = facts if facts is not None else common.shared_facts(spark, root)
    return lookups.price_request_answers(requests, facts, common.tickers(spark, root, loaded=facts))


def price_request_answers(spark: SparkSession, root: str) -> DataFrame:
    """Each price look-up resolved to a symbol and answered with its last bar before the day."""
    return _answers(spark, root)


def asof_bar_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The last stored bar strictly before each distinct (symbol, day) request."""
    facts = common.shared_facts(spark, root)
    requests = landing.read_price_requests(spark, root)
    resolved = lookups.resolved_requests(requests, common.tickers(spark, root, loaded=facts))
    return lookups.asof_bars(lookups.request_pairs(resolved), facts)


def name_to_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Typed subjects resolved to ticker symbols against the universe."""
    requests = landing.read_price_requests(spark, root)
    return lookups.resolve_subjects(requests, common.universe(spark, root))


def request_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per request day and status, how many price look-ups there were."""
    requests = landing.read_price_requests(spark, root).dropDuplicates(["request_id"])
    days = requests.select("request_id", F.to_date("requested_at").alias("request_date"))
    answers = _answers(spark, root).select("request_id", "status")
    return days.join(answers, "request_id").groupBy("request_date", "status").agg(
        F.count(F.lit(1)).alias("requests")
    )


def changed_price_answers(spark: SparkSession, root: str) -> DataFrame:
    """Price look-ups whose answer today differs from the one they could get when asked."""
    landed, facts = common.deliveries(spark, root), common.shared_facts(spark, root)
    requests = landing.read_price_requests(spark, root)
    resolved = lookups.resolved_requests(requests, common.tickers(spark, root, loaded=facts)).where("symbol is not null")
    asked = requests.dropDuplicates(["request_id"]).select("request_id", "requested_at")
    asked = asked.join(resolved.select("request_id", "symbol", "day"), "request_id").checkpoint()
    versions = key_versions(landed).join(asked.select("symbol").distinct(), "symbol", "left_semi").checkpoint()
    return bitemporal.changed_answers(asked, versions, lookups.asof_bars(lookups.request_pairs(asked), facts, ("close_price",)))


def unmet_lookup_demand(spark: SparkSession, root: str) -> DataFrame:
    """What users ask prices for and no ticker matches, with the reason."""
    universe = common.universe(spark, root)
    requests = landing.read_price_requests(spark, root)
    return lookups.unmet_lookup_demand(requests, common.tickers(spark, root), universe, common.deliveries(spark, root))


def request_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how far back price look-ups reach."""
    return quality.request_latency_report(landing.read_price_requests(spark, root))


def _bounded(k: int) -> int:
    if k > 500:
        raise ValueError("at most 500 bars can be asked for")
    return k


def top_by_volume(spark: SparkSession, root: str, k: int = common.TOP_K) -> DataFrame:
    """The k highest-volume bars, ties by symbol then date."""
    k = _bounded(k)
    return lookups.top_k(common.facts(spark, root), "volume", k, ["symbol", "date", "volume", "close_price"])


def top_by_close(spark: SparkSession, root: str, k: int = common.TOP_K) -> DataFrame:
    """The k highest-close bars, ties by symbol then date."""
    k = _bounded(k)
    return lookups.top_k(common.facts(spark, root), "close_price", k, ["symbol", "date", "close_price", "volume"])


def coverage_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: stored bar count and first and last bar dates, sorted by symbol."""
    return analytics.coverage_stats(common.facts(spark, root))


def bars_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Bars with ticker name, market and sector and calendar attributes.

    The calendar is bounded by its date span and broadcast; the ticker
    dimension is joined by Spark's choice (broadcast below the size threshold).
    """
    facts = common.shared_facts(spark, root)
    tick = common.sector_tickers(spark, root, loaded=facts).select("symbol", "name", "market", "sector")
    cal = common.calendar_for(spark, facts).select(
        "date", F.col("year").alias("cal_year"), "quarter", "day_of_week", "is_weekend", "is_month_end"
    )
    joined = facts.drop("year").join(tick, "symbol").join(cal, "date")
    return joined.select(
        "symbol",
        "date",
        "close_price",
        "volume",
        "volatility",
        "name",
        "market",
        "sector",
        F.col("cal_year").alias("year"),
        "quarter",
        "day_of_week",
        "is_weekend",
        "is_month_end",
    )


def warehouse_table_info(spark: SparkSession, root: str) -> DataFrame:
    """The three warehouse tables after a full load: typed column lists and three sample rows each."""
    wh = common.new_warehouse(spark, "table-info")
    run_full_load(spark, wh, common.deliveries(spark, root), common.universe(spark, root), common.FULL_BUILD_RUN_TS)
    return table_info(wh)


# DuckDB statements of the same results over the landing tables, for testing the jobs above.
LATEST_BAR_BEFORE_SQL = "WITH " + common.LOADED_FACTS_CTE + """
SELECT symbol, date, open_price, close_price, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
  FROM facts WHERE date < DATE '2026-01-01') WHERE rn = 1
"""

SYMBOL_BARS_BEFORE_SQL = "WITH " + common.LOADED_FACTS_CTE + """
SELECT symbol, date, close_price, volume FROM facts WHERE symbol = 'ZBTC-USD' AND date < DATE '2026-01-01'
"""

COVERAGE_STATS_SQL = "WITH " + common.LOADED_FACTS_CTE + """
SELECT symbol, count(*) AS count, min(date) AS first_date, max(date) AS last_date
FROM facts GROUP BY symbol ORDER BY symbol
"""

TOP_BY_VOLUME_SQL = "WITH " + common.LOADED_FACTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY volume DESC, symbol, date) AS INTEGER) AS rank, symbol, date, volume, close_price
FROM facts ORDER BY volume DESC, symbol, date LIMIT 50
"""

TOP_BY_CLOSE_SQL = "WITH " + common.LOADED_FACTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY close_price DESC, symbol, date) AS INTEGER) AS rank, symbol, date, close_price, volume
FROM facts ORDER BY close_price DESC, symbol, date LIMIT 50
"""

NAME_TO_SYMBOL_SQL = "WITH u AS (SELECT symbol, name FROM ticker_universe)" + common.RESOLVE_CTE_TEMPLATE.format(
    source="u"
) + "SELECT subject, symbol, matched_by, candidates FROM resolved"

_ANSWERS_CTE = (
    "WITH "
    + common.LOADED_TICKERS_CTE
    + common.RESOLVE_CTE_TEMPLATE.format(source="tickers")
    + """,
requests AS (
  SELECT DISTINCT request_id, regexp_replace(subject, '^\\s+|\\s+$', '', 'g') AS k, subject,
         coalesce(as_of, CAST(requested_at AS DATE)) AS day, CAST(requested_at AS DATE) AS request_date
  FROM price_requests),
answered AS (
  SELECT q.request_id, q.request_date, r.symbol, q.day, r.matched_by,
         (SELECT max(f.date) FROM facts f WHERE f.symbol = r.symbol AND f.date < q.day) AS bar_date
  FROM requests q LEFT JOIN resolved r ON r.subject = q.subject),
answers AS (
  SELECT a.request_id, a.request_date, a.symbol, a.day, a.bar_date, f.close_price,
         CASE WHEN a.matched_by = 'ambiguous' THEN 'ambiguous' WHEN a.symbol IS NULL THEN 'unknown_subject'
              WHEN a.bar_date IS NULL THEN 'no_bar' ELSE 'ok' END AS status
  FROM answered a LEFT JOIN facts f ON f.symbol = a.symbol AND f.date = a.bar_date)
"""
)

PRICE_REQUEST_ANSWERS_SQL = _ANSWERS_CTE + "SELECT request_id, symbol, day, bar_date, close_price, status FROM answers"

CHANGED_PRICE_ANSWERS_SQL = _ANSWERS_CTE + """,
responses AS (
  SELECT symbol, bar_date AS date, fetched_at, delivery_id, count(DISTINCT (o, h, l, c, v)) AS rows, any_value(c) AS close
  FROM ruled WHERE rule IS NULL GROUP BY symbol, bar_date, fetched_at, delivery_id),
visible AS (
  SELECT *, lead(fetched_at) OVER (PARTITION BY symbol, date ORDER BY fetched_at, delivery_id) AS until FROM responses),
asked AS (
  SELECT DISTINCT a.request_id, p.requested_at, a.symbol, a.day, a.bar_date AS now_date, a.close_price AS now_close
  FROM answers a JOIN price_requests p ON p.request_id = a.request_id WHERE a.symbol IS NOT NULL),
earlier AS (
  SELECT a.request_id, max(v.date) AS then_date, arg_max(v.close, v.date) AS then_close
  FROM asked a JOIN visible v ON v.symbol = a.symbol AND v.date < a.day AND v.fetched_at <= a.requested_at
   AND (v.until IS NULL OR v.until > a.requested_at) AND v.rows = 1
  GROUP BY a.request_id)
SELECT a.request_id, a.requested_at, a.symbol, a.day, t.then_date, t.then_close, a.now_date, a.now_close
FROM asked a LEFT JOIN earlier t ON t.request_id = a.request_id
WHERE t.then_date IS DISTINCT FROM a.now_date OR t.then_close IS DISTINCT FROM a.now_close
"""

REQUEST_OUTCOMES_DAILY_SQL = _ANSWERS_CTE + """
SELECT request_date, status, count(*) AS requests FROM answers GROUP BY request_date, status
"""

UNMET_LOOKUP_DEMAND_SQL = "WITH " + common.LOADED_TICKERS_CTE + """,
asked AS (
  SELECT DISTINCT request_id, requested_at, lower(regexp_replace(subject, '^\\s+|\\s+$', '', 'g')) AS subject
  FROM price_requests),
unmet AS (
  SELECT * FROM asked a WHERE subject <> '' AND NOT EXISTS (
    SELECT 1 FROM tickers t
    WHERE lower(t.symbol) = a.subject OR lower(regexp_replace(t.name, '^\\s+|\\s+$', '', 'g')) = a.subject))
SELECT subject, count(*) AS requests, min(requested_at) AS first_requested, max(requested_at) AS last_requested,
       CASE WHEN subject IN (SELECT lower(symbol) FROM ticker_universe WHERE symbol IS NOT NULL)
              OR subject IN (SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) FROM ticker_universe WHERE name IS NOT NULL)
            THEN 'not_loaded'
            WHEN subject IN (SELECT lower(symbol) FROM bar_deliveries WHERE symbol IS NOT NULL) THEN 'not_listed'
            ELSE 'unknown' END AS reason
FROM unmet GROUP BY subject
"""

REQUEST_LATENCY_REPORT_SQL = """
WITH lags AS (
  SELECT DISTINCT request_id, CAST(requested_at AS DATE) AS request_date,
         CAST(CAST(requested_at AS DATE) - coalesce(as_of, CAST(requested_at AS DATE)) AS INTEGER) AS lag
  FROM price_requests)
SELECT request_date,
       CASE WHEN lag < 0 THEN 'early' WHEN lag = 0 THEN 'same_day' WHEN lag < 5 THEN 'next_days'
            WHEN lag < 31 THEN 'late' ELSE 'very_late' END AS band,
       count(*) AS requests, max(lag) AS max_lag_days
FROM lags GROUP BY ALL
"""

ASOF_BAR_LOOKUP_SQL = _ANSWERS_CTE + """,
pairs AS (SELECT DISTINCT symbol, day FROM answers WHERE symbol IS NOT NULL),
found AS (SELECT p.symbol, p.day, (SELECT max(f.date) FROM facts f WHERE f.symbol = p.symbol AND f.date < p.day) AS bar_date FROM pairs p)
SELECT x.symbol, x.day, x.bar_date, f.close_price, f.volume
FROM found x LEFT JOIN facts f ON f.symbol = x.symbol AND f.date = x.bar_date
"""

BARS_STAR_JOIN_SQL = "WITH " + common.LOADED_TICKERS_CTE + common.sector_merge_cte() + """
SELECT f.symbol, f.date, f.close_price, f.volume, f.volatility, t.name, t.market, t.sector,
       CAST(year(f.date) AS INTEGER) AS year, CAST(quarter(f.date) AS INTEGER) AS quarter,
       CAST(isodow(f.date) - 1 AS INTEGER) AS day_of_week, isodow(f.date) IN (6, 7) AS is_weekend,
       f.date = last_day(f.date) AS is_month_end
FROM facts f JOIN sector_tickers t ON t.symbol = f.symbol
"""
