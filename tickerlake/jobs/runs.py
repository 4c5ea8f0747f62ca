"""Jobs around incremental runs: cursors, plans, batches, upserts and reruns.

The stored state is the warehouse a full load builds from responses fetched
before a cut-off time; the provider's answer is what the loader makes of all
landed responses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.jobs import common
from tickerlake.operators import load, lookback, merge
from tickerlake.plans import incremental
from tickerlake.plans.loads import run_daily_increment, run_full_load, write_fact_batch
from tickerlake.schemas import FACT_COLUMNS, TICKER_COLUMNS
from tickerlake.sources import landing


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return common.facts(spark, root, fetched_before=common.STORED_BEFORE)


def _plan(spark: SparkSession, root: str, as_of: dt.date = common.AS_OF, stored: DataFrame | None = None) -> DataFrame:
    stored = stored if stored is not None else _stored(spark, root)
    return incremental.fetch_plan(common.universe(spark, root), stored, as_of)


def _batch(spark: SparkSession, root: str, as_of: dt.date = common.AS_OF, stored: DataFrame | None = None) -> DataFrame:
    return incremental.range_scan(common.facts(spark, root), _plan(spark, root, as_of, stored))


def load_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored date per symbol; NULL for universe symbols never loaded."""
    return incremental.load_cursor(_stored(spark, root), common.universe(spark, root))


def fetch_plan(spark: SparkSession, root: str, as_of: dt.date = common.AS_OF) -> DataFrame:
    """Per universe symbol: cursor and the inclusive range the next run requests."""
    return _plan(spark, root, as_of)


def provider_window(spark: SparkSession, root: str) -> DataFrame:
    """The planned ranges as ISO date strings with an exclusive end."""
    return incremental.provider_window(_plan(spark, root))


def bars_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Provider bars of each planned symbol within its own range."""
    return _batch(spark, root)


def batch_ticker_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per batch symbol: first and last date, truncated mean volume and row count."""
    return load.batch_summary(_batch(spark, root))


def first_date_carry(spark: SparkSession, root: str) -> DataFrame:
    """Per batch symbol: whether it had stored facts and the first_date its dimension row gets."""
    stored = common.shared_facts(spark, root, fetched_before=common.STORED_BEFORE)
    stored_dim = load.ticker_dimension(stored, common.universe(spark, root), common.STORED_BEFORE)
    cursors = stored.groupBy("symbol").agg(F.max("date").alias("last_date"))
    summary = load.batch_summary(_batch(spark, root, stored=stored))
    return merge.first_date_carry(summary, cursors, stored_dim)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of one daily run per universe symbol."""
    stored = common.shared_facts(spark, root, fetched_before=common.STORED_BEFORE)
    plan = _plan(spark, root, stored=stored)
    batch = incremental.range_scan(common.facts(spark, root), plan)
    return incremental.load_report(plan, load.batch_summary(batch))


def stored_warehouse(spark: SparkSession, root: str, label: str):
    """A warehouse loaded with the responses fetched before the cut-off."""
    wh = common.new_warehouse(spark, label)
    stored_rows = common.deliveries(spark, root, fetched_before=common.STORED_BEFORE)
    run_full_load(spark, wh, stored_rows, common.universe(spark, root), common.STORED_BEFORE)
    return wh


def bars_daily_increment(spark: SparkSession, root: str, as_of: dt.date = common.AS_OF) -> DataFrame:
    """The fact table after one daily run over a warehouse stored before the cut-off."""
    wh = stored_warehouse(spark, root, "daily-increment")
    run_daily_increment(
        spark, wh, common.facts(spark, root), common.universe(spark, root), as_of, common.increment_run_ts(as_of)
    )
    return wh.facts()


def lookback_daily_run(spark: SparkSession, root: str, as_of: dt.date = common.AS_OF) -> DataFrame:
    """What a daily run added and revised that also rereads the days in which bars usually still change."""
    wh = stored_warehouse(spark, root, "lookback-run")
    days = lookback.settling_days(common.deliveries(spark, root, fetched_before=common.STORED_BEFORE), wh.facts()).checkpoint()
    u = common.universe(spark, root)
    run = run_daily_increment(
        spark, wh, common.facts(spark, root), u, as_of, common.increment_run_ts(as_of), lookback_days=days
    )
    return lookback.lookback_report(wh.staged("changes", run.run_label), days)


def bars_increment_restart(spark: SparkSession, root: str, as_of: dt.date = common.AS_OF) -> DataFrame:
    """The ticker dimension after a run stopped before its fact write is run again."""
    wh = stored_warehouse(spark, root, "increment-restart")
    provider = common.facts(spark, root)
    u = common.universe(spark, root)
    run_ts = common.increment_run_ts(as_of)
    run_daily_increment(spark, wh, provider, u, as_of, run_ts, stop_after_dimension=True)
    run_daily_increment(spark, wh, provider, u, as_of, run_ts)
    return wh.tickers()


def fact_year_partition_write(spark: SparkSession, root: str, as_of: dt.date = common.AS_OF) -> DataFrame:
    """The fact table read back after writing one run's batch into its year partitions."""
    wh = stored_warehouse(spark, root, "year-partitions")
    batch = _batch(spark, root, as_of).checkpoint(eager=True)
    write_fact_batch(wh, batch)
    return wh.facts().select("symbol", "date", "close_price", "volume", "year")


def fact_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Facts fetched before a split merged with the facts fetched from it on."""
    old = common.facts(spark, root, fetched_before=common.REVISION_SPLIT)
    new = common.facts(spark, root, fetched_from=common.REVISION_SPLIT)
    return merge.fact_upsert(old, new).select(*[c for c in FACT_COLUMNS if c != "year"])


def sector_assignment_merge(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's sector after merging the latest manual assignments.

    Writes the merged dimension as a new version and a table of rejected
    assignments, and returns the merged sectors read back.
    """
    dim = common.tickers(spark, root)
    merged, rejected = merge.sector_merge(dim, landing.read_sector_assignments(spark, root))
    wh = common.new_warehouse(spark, "sector-merge")
    wh.write_tickers(merged, 1)
    wh.write_report("rejected_sector_assignments", rejected, "1")
    return wh.tickers().select("symbol", "sector")


def rejected_sector_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Winning manual sector assignments the merge rejects, because the trimmed sector is too long."""
    _, rejected = merge.sector_merge(common.tickers(spark, root), landing.read_sector_assignments(spark, root))
    return rejected


def ticker_upsert(spark: SparkSession, root: str) -> DataFrame:
    """A dimension stored before the cut-off merged with a full rebuild of the dimension."""
    old = common.sector_tickers(spark, root, run_ts=common.STORED_BEFORE, fetched_before=common.STORED_BEFORE)
    new = common.tickers(spark, root, run_ts=common.FULL_BUILD_RUN_TS)
    return merge.ticker_upsert(old, new, common.FULL_BUILD_RUN_TS).select(*TICKER_COLUMNS)


def delivery_replay_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply every landed response in fetch order, one fetch year at a time, as upserts."""
    from tickerlake.plans.replay import replay_in_groups

    wh = common.new_warehouse(spark, "replay")
    replay_in_groups(wh, common.deliveries(spark, root), common.universe(spark, root), F.year("fetched_at"))
    return wh.facts()


def scheduled_runs_catchup(spark: SparkSession, root: str) -> DataFrame:
    """The ticker dimension after every weekday 18:00 run from 2026-01-01 through 2027-01-08.

    Starts from the warehouse stored before 2026-01-01; each run sees only
    responses landed by its run time.
    """
    from tickerlake.plans.schedule import catchup_dimension

    u = common.universe(spark, root)
    stored = _stored(spark, root)
    stored_dim = load.ticker_dimension(stored, u, common.STORED_BEFORE)
    out = catchup_dimension(common.deliveries(spark, root), u, stored, stored_dim, dt.date(2026, 1, 1), common.AS_OF)
    return out.select("symbol", "name", "market", "first_date", "last_date", "avg_volume", "created_at")


def warehouse_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bars that a year of daily runs left missing, outdated or unfinished; the warehouse is repaired."""
    from tickerlake.plans.reconcile import reconcile
    from tickerlake.plans.schedule import catchup_facts

    landed, u = common.deliveries(spark, root), common.universe(spark, root)
    wh = common.new_warehouse(spark, "reconciliation")
    wh.write_facts(catchup_facts(landed, u, _stored(spark, root), dt.date(2026, 1, 1), common.AS_OF))
    return reconcile(wh, landed, u)


# DuckDB statements of the same results over the landing tables, for testing the jobs above.
_STORED_FACTS_CTE = common.LOADED_FACTS_CTE.replace(
    "FROM bar_deliveries)", "FROM bar_deliveries WHERE fetched_at < TIMESTAMP '2026-01-01 00:00:00')"
)

LOAD_CURSOR_SQL = "WITH " + _STORED_FACTS_CTE + """
SELECT s.symbol, max(f.date) AS last_date
FROM (SELECT symbol FROM ticker_universe UNION SELECT symbol FROM facts) s LEFT JOIN facts f ON f.symbol = s.symbol
GROUP BY s.symbol
"""

FETCH_PLAN_SQL = "WITH " + _STORED_FACTS_CTE + """,
plan AS (
  SELECT u.symbol, u.name, max(f.date) AS last_date FROM ticker_universe u LEFT JOIN facts f ON f.symbol = u.symbol
  GROUP BY u.symbol, u.name)
SELECT symbol, name, last_date, coalesce(CAST(last_date + 1 AS DATE), DATE '2020-01-01') AS start,
       DATE '2027-01-08' AS "end", coalesce(CAST(last_date + 1 AS DATE), DATE '2020-01-01') > DATE '2027-01-08' AS skip
FROM plan
"""

_RUN_CTE = (
    "WITH "
    + common.loaded_tickers_cte("s_", "fetched_at < TIMESTAMP '2026-01-01 00:00:00'")
    + ",\n"
    + common.loaded_facts_cte("a_")
    + """,
cursors AS (
  SELECT u.symbol, u.name, max(f.date) AS cursor
  FROM ticker_universe u LEFT JOIN s_facts f ON f.symbol = u.symbol GROUP BY u.symbol, u.name),
batch AS (
  SELECT a.* FROM a_facts a JOIN cursors c ON c.symbol = a.symbol
  WHERE a.date > coalesce(c.cursor, DATE '2019-12-31') AND a.date <= DATE '2027-01-08'),
summary AS (
  SELECT symbol, min(date) AS first_date, max(date) AS last_date,
         CAST(sum(volume) // count(*) AS BIGINT) AS avg_volume, count(*) AS rows
  FROM batch GROUP BY symbol)
"""
)

BATCH_TICKER_SUMMARY_SQL = _RUN_CTE + "SELECT symbol, first_date, last_date, avg_volume, rows FROM summary"

BARS_RANGE_SCAN_SQL = _RUN_CTE + """
SELECT symbol, date, open_price, high_price, low_price, close_price, volume, adj_close, volatility FROM batch
"""

PROVIDER_WINDOW_SQL = _RUN_CTE + """
SELECT symbol, strftime(coalesce(cursor + 1, DATE '2020-01-01'), '%Y-%m-%d') AS from_text,
       strftime(DATE '2027-01-09', '%Y-%m-%d') AS until_text
FROM cursors WHERE coalesce(cursor + 1, DATE '2020-01-01') <= DATE '2027-01-08'
"""

LOAD_REPORT_SQL = _RUN_CTE + """
SELECT c.symbol,
       CASE WHEN coalesce(c.cursor + 1, DATE '2020-01-01') > DATE '2027-01-08' THEN 'up_to_date'
            WHEN s.rows > 0 THEN 'loaded' ELSE 'no_new_rows' END AS status,
       c.cursor AS cursor,
       CAST(CASE WHEN coalesce(c.cursor + 1, DATE '2020-01-01') <= DATE '2027-01-08' AND s.rows > 0 THEN s.rows ELSE 0 END AS BIGINT) AS rows,
       CASE WHEN coalesce(c.cursor + 1, DATE '2020-01-01') <= DATE '2027-01-08' AND s.rows > 0 THEN s.last_date END AS last_date
FROM cursors c LEFT JOIN summary s ON s.symbol = c.symbol
"""

FIRST_DATE_CARRY_SQL = _RUN_CTE + """
SELECT s.symbol, c.cursor IS NOT NULL AS had_cursor,
       CASE WHEN c.cursor IS NOT NULL THEN t.first_date ELSE s.first_date END AS first_date
FROM summary s JOIN cursors c ON c.symbol = s.symbol LEFT JOIN s_tickers t ON t.symbol = s.symbol
"""

BARS_DAILY_INCREMENT_SQL = _RUN_CTE + """
SELECT * FROM s_facts UNION ALL SELECT * FROM batch
"""

BARS_INCREMENT_RESTART_SQL = _RUN_CTE + """,
fresh AS (
  SELECT s.symbol, u.name,
         CASE WHEN u.name LIKE '%ETF%' THEN u.name WHEN s.symbol LIKE '%BTC%' THEN 'Crypto' ELSE 'Equity' END AS market,
         CASE WHEN c.cursor IS NOT NULL THEN t.first_date ELSE s.first_date END AS first_date,
         s.last_date, s.avg_volume
  FROM summary s JOIN ticker_universe u ON u.symbol = s.symbol JOIN cursors c ON c.symbol = s.symbol
  LEFT JOIN s_tickers t ON t.symbol = s.symbol
  WHERE u.name IS NOT NULL)
SELECT coalesce(n.symbol, o.symbol) AS symbol,
       CASE WHEN n.symbol IS NOT NULL THEN n.name ELSE o.name END AS name,
       CASE WHEN n.symbol IS NOT NULL THEN n.market ELSE o.market END AS market,
       o.sector AS sector,
       CASE WHEN n.symbol IS NOT NULL THEN n.first_date ELSE o.first_date END AS first_date,
       CASE WHEN n.symbol IS NOT NULL THEN n.last_date ELSE o.last_date END AS last_date,
       CASE WHEN n.symbol IS NOT NULL THEN n.avg_volume ELSE o.avg_volume END AS avg_volume,
       CASE WHEN o.symbol IS NOT NULL THEN TIMESTAMP '2026-01-01 00:00:00' ELSE TIMESTAMP '2027-01-08 18:00:00' END AS created_at
FROM s_tickers o FULL JOIN fresh n ON n.symbol = o.symbol
"""

LOOKBACK_DAILY_RUN_SQL = _RUN_CTE + """,
settled AS (
  SELECT r.symbol, r.bar_date,
         CAST(max(r.fetched_at) FILTER (WHERE r.rule IS NULL) AS DATE) - CAST(min(r.fetched_at) AS DATE) AS days
  FROM s_ruled r JOIN s_facts f ON f.symbol = r.symbol AND f.date = r.bar_date
  GROUP BY r.symbol, r.bar_date HAVING count(DISTINCT r.delivery_id) > 1),
lookback AS (SELECT symbol, CAST(quantile_disc(days, 0.95) AS INTEGER) AS days FROM settled GROUP BY symbol),
reread AS (
  SELECT c.symbol, f.symbol IS NULL AS added,
         (f.open_price, f.high_price, f.low_price, f.close_price, f.volume)
           IS DISTINCT FROM (a.open_price, a.high_price, a.low_price, a.close_price, a.volume) AS differs
  FROM cursors c LEFT JOIN lookback l ON l.symbol = c.symbol JOIN a_facts a ON a.symbol = c.symbol
  LEFT JOIN s_facts f ON f.symbol = a.symbol AND f.date = a.date
  WHERE a.date > coalesce(c.cursor - coalesce(l.days, 0), DATE '2019-12-31') AND a.date <= DATE '2027-01-08')
SELECT c.symbol, c.cursor, coalesce(l.days, 0) AS lookback_days,
       (SELECT count(*) FROM reread r WHERE r.symbol = c.symbol AND added) AS added_bars,
       (SELECT count(*) FROM reread r WHERE r.symbol = c.symbol AND NOT added AND differs) AS revised_bars
FROM cursors c LEFT JOIN lookback l ON l.symbol = c.symbol
"""

_SPLIT_CTE = (
    "WITH "
    + common.loaded_facts_cte("o_", "fetched_at < TIMESTAMP '2026-06-01 00:00:00'")
    + ",\n"
    + common.loaded_facts_cte("n_", "fetched_at >= TIMESTAMP '2026-06-01 00:00:00'")
)

FACT_UPSERT_SQL = _SPLIT_CTE + """
SELECT symbol, date, open_price, high_price, low_price, close_price, volume, adj_close, volatility FROM n_facts
UNION ALL
SELECT o.symbol, o.date, o.open_price, o.high_price, o.low_price, o.close_price, o.volume, o.adj_close, o.volatility
FROM o_facts o WHERE NOT EXISTS (SELECT 1 FROM n_facts n WHERE n.symbol = o.symbol AND n.date = o.date)
"""

SECTOR_ASSIGNMENT_MERGE_SQL = "WITH " + common.LOADED_TICKERS_CTE + common.sector_merge_cte() + """
SELECT symbol, sector FROM sector_tickers
"""

REJECTED_SECTOR_ASSIGNMENTS_SQL = "WITH " + common.LOADED_TICKERS_CTE + """,
ranked AS (
  SELECT symbol, regexp_replace(sector, '^\\s+|\\s+$', '', 'g') AS sector, assigned_at,
         row_number() OVER (PARTITION BY symbol ORDER BY assigned_at DESC,
                            regexp_replace(sector, '^\\s+|\\s+$', '', 'g') ASC NULLS LAST) AS rn
  FROM sector_assignments)
SELECT r.symbol, r.sector, r.assigned_at, 'sector_too_long' AS rule
FROM ranked r JOIN tickers t ON t.symbol = r.symbol WHERE r.rn = 1 AND length(r.sector) > 50
"""

TICKER_UPSERT_SQL = (
    "WITH "
    + common.loaded_tickers_cte("s_", "fetched_at < TIMESTAMP '2026-01-01 00:00:00'")
    + common.sector_merge_cte("s_")
    + ",\n"
    + common.loaded_tickers_cte("a_")
    + """
SELECT coalesce(n.symbol, o.symbol) AS symbol,
       CASE WHEN n.symbol IS NOT NULL THEN n.name ELSE o.name END AS name,
       CASE WHEN n.symbol IS NOT NULL THEN n.market ELSE o.market END AS market,
       o.sector AS sector,
       CASE WHEN n.symbol IS NOT NULL THEN n.first_date ELSE o.first_date END AS first_date,
       CASE WHEN n.symbol IS NOT NULL THEN n.last_date ELSE o.last_date END AS last_date,
       CASE WHEN n.symbol IS NOT NULL THEN n.avg_volume ELSE o.avg_volume END AS avg_volume,
       CASE WHEN o.symbol IS NOT NULL THEN TIMESTAMP '2026-01-01 00:00:00' ELSE TIMESTAMP '2027-01-09 00:00:00' END AS created_at
FROM s_sector_tickers o FULL JOIN a_tickers n ON n.symbol = o.symbol
"""
)
