"""Shared inputs of the jobs: landing tables, derived facts and dimensions.

Every job takes a Spark session and the folder holding the landing tables.
Facts and dimensions that a job needs are derived from the landed rows with
the same operators the loader uses, so a job's work grows with its inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.dates import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, calendar_days
from tickerlake.operators import load, merge
from tickerlake.plans.loads import calendar_through_last_bar
from tickerlake.sources import landing
from tickerlake.sources.warehouse import Warehouse
from tickerlake.session import new_run_dir, shared_dir

# Default parameters of the jobs.
SNAPSHOT_DAY = dt.date(2026, 1, 1)
STORED_BEFORE = dt.datetime(2026, 1, 1, 0, 0)
AS_OF = dt.date(2027, 1, 8)
FULL_BUILD_RUN_TS = dt.datetime(2027, 1, 9, 0, 0)
REVISION_SPLIT = dt.datetime(2026, 6, 1, 0, 0)
HOT_SYMBOL = "ZBTC-USD"
TOP_K = 50


def increment_run_ts(as_of: dt.date) -> dt.datetime:
    """A scheduled run's time: 18:00 on its as-of day."""
    return dt.datetime(as_of.year, as_of.month, as_of.day, 18, 0)


def deliveries(spark: SparkSession, root: str, fetched_before=None, fetched_from=None) -> DataFrame:
    """Landed responses, optionally restricted to a fetch-time window [from, before)."""
    df = landing.read_deliveries(spark, root)
    if fetched_before is not None:
        df = df.where(F.col("fetched_at") < F.lit(fetched_before).cast("timestamp_ntz"))
    if fetched_from is not None:
        df = df.where(F.col("fetched_at") >= F.lit(fetched_from).cast("timestamp_ntz"))
    return df


def universe(spark: SparkSession, root: str) -> DataFrame:
    return landing.read_universe(spark, root)


def facts(spark: SparkSession, root: str, fetched_before=None, fetched_from=None) -> DataFrame:
    """The fact rows a load from empty builds out of the selected responses."""
    return load.load_facts(deliveries(spark, root, fetched_before, fetched_from), universe(spark, root))


def shared_facts(spark: SparkSession, root: str, fetched_before=None, fetched_from=None) -> DataFrame:
    """Facts for a job that reads them more than once, checkpointed to the shared folder.

    Each consumer of a lazily derived fact table would otherwise repeat the
    scan and the key aggregation of the landed rows; the checkpoint makes that
    one pass and cuts the lineage.
    """
    shared_dir(spark)
    return facts(spark, root, fetched_before, fetched_from).checkpoint(eager=True)


def tickers(spark: SparkSession, root: str, run_ts=FULL_BUILD_RUN_TS, fetched_before=None, loaded=None) -> DataFrame:
    """The ticker dimension a load from empty writes (from ``loaded`` facts when given)."""
    loaded = loaded if loaded is not None else facts(spark, root, fetched_before)
    return load.ticker_dimension(loaded, universe(spark, root), run_ts)


def sector_tickers(
    spark: SparkSession, root: str, run_ts=FULL_BUILD_RUN_TS, fetched_before=None, loaded=None
) -> DataFrame:
    """The ticker dimension with sectors merged from the manual assignments."""
    merged, _ = merge.sector_merge(
        tickers(spark, root, run_ts, fetched_before, loaded), landing.read_sector_assignments(spark, root)
    )
    return merged


def calendar_for(spark: SparkSession, bars: DataFrame) -> DataFrame:
    """The default calendar, extended through the last date of ``bars``."""
    return calendar_through_last_bar(spark, bars)


def new_warehouse(spark: SparkSession, label: str, folder: str | None = None) -> Warehouse:
    """The warehouse in ``folder``, or an empty one in a fresh folder under the shared folder."""
    return Warehouse(spark, folder or new_run_dir(spark, label))


def run_label() -> str:
    """The present time as a label that sorts by it."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")


def default_calendar(spark: SparkSession) -> DataFrame:
    return calendar_days(spark, DEFAULT_CALENDAR_START, DEFAULT_CALENDAR_END)


# DuckDB SQL over the landing tables (registered as views under their names):
# the facts a load from empty builds, as a CTE list that other statements
# extend. It restates the load rules row by row with window functions, as an
# independent check of the aggregation-based plan. ``prefix`` names the CTEs
# (the last one is ``{prefix}facts``); ``where`` restricts the landed rows.
_LOADED_FACTS_TEMPLATE = """
{p}base AS (
  SELECT delivery_id, fetched_at, symbol,
         coalesce("Date", CAST("Datetime" AS DATE)) AS bar_date,
         ("Open" IS NULL OR (NOT isfinite("Open") AND NOT isinf("Open")) OR "High" IS NULL OR (NOT isfinite("High") AND NOT isinf("High"))
          OR "Low" IS NULL OR (NOT isfinite("Low") AND NOT isinf("Low")) OR "Close" IS NULL OR (NOT isfinite("Close") AND NOT isinf("Close"))
          OR "Volume" IS NULL OR (NOT isfinite("Volume") AND NOT isinf("Volume"))) AS incomplete,
         TRY_CAST("Open" AS DECIMAL(12,4)) AS o, TRY_CAST("High" AS DECIMAL(12,4)) AS h,
         TRY_CAST("Low" AS DECIMAL(12,4)) AS l, TRY_CAST("Close" AS DECIMAL(12,4)) AS c,
         TRY_CAST(round_even("Volume", 0) AS BIGINT) AS v, "Open" AS raw_open, "Volume" AS raw_volume
  FROM bar_deliveries{where}),
{p}ruled AS (
  SELECT *, CASE
      WHEN incomplete THEN 'incomplete'
      WHEN bar_date IS NULL THEN 'no_date'
      WHEN symbol NOT IN (SELECT symbol FROM ticker_universe WHERE symbol IS NOT NULL) THEN 'unknown_symbol'
      WHEN coalesce(CAST(o AS DOUBLE), raw_open) < 0 OR coalesce(CAST(v AS DOUBLE), raw_volume) < 0 THEN 'negative'
      WHEN o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR v IS NULL THEN 'overflow'
      WHEN c = 0 THEN 'zero_close'
    END AS rule
  FROM {p}base),
{p}latest_fetch AS (
  SELECT *, max(fetched_at) OVER (PARTITION BY symbol, bar_date) AS top_fetch
  FROM {p}ruled WHERE rule IS NULL),
{p}latest_response AS (
  SELECT *, max(delivery_id) OVER (PARTITION BY symbol, bar_date) AS top_delivery
  FROM {p}latest_fetch WHERE fetched_at = top_fetch),
{p}winners AS (
  SELECT symbol, bar_date AS date, delivery_id,
         count(DISTINCT (o, h, l, c, v)) AS versions,
         any_value(o) AS o, any_value(h) AS h, any_value(l) AS l, any_value(c) AS c, any_value(v) AS v
  FROM {p}latest_response WHERE delivery_id = top_delivery
  GROUP BY symbol, bar_date, delivery_id),
{p}units AS (
  SELECT *, CAST((h - l) * 10000 AS BIGINT) AS num, CAST(c * 10000 AS BIGINT) AS den FROM {p}winners WHERE versions = 1),
{p}facts AS (
  SELECT symbol, date, o AS open_price, h AS high_price, l AS low_price, c AS close_price, v AS volume,
         c AS adj_close,
         CASE WHEN den <> 0 AND (abs(num) * 20000 + abs(den)) // (abs(den) * 2) <= 99999999 THEN
           CAST(CAST(sign(num) * sign(den) * ((abs(num) * 20000 + abs(den)) // (abs(den) * 2)) AS DECIMAL(12,0))
                * 0.0001 AS DECIMAL(8,4))
         END AS volatility,
         CAST(year(date) AS INTEGER) AS year
  FROM {p}units)
"""


def loaded_facts_cte(prefix: str = "", where: str | None = None) -> str:
    """The facts CTE list over the landed rows matching ``where``."""
    return _LOADED_FACTS_TEMPLATE.format(p=prefix, where=f" WHERE {where}" if where else "")


LOADED_FACTS_CTE = loaded_facts_cte()

# The ticker dimension a load from empty writes, on top of the facts CTE list.
def loaded_tickers_cte(prefix: str = "", where: str | None = None) -> str:
    """Facts and ``{prefix}tickers`` (no created_at) over the landed rows matching ``where``."""
    return loaded_facts_cte(prefix, where) + f""",
{prefix}tickers AS (
  SELECT f.symbol, u.name,
         CASE WHEN u.name LIKE '%ETF%' THEN u.name WHEN f.symbol LIKE '%BTC%' THEN 'Crypto' ELSE 'Equity' END AS market,
         CAST(NULL AS VARCHAR) AS sector,
         min(f.date) AS first_date, max(f.date) AS last_date,
         CAST(sum(f.volume) // count(*) AS BIGINT) AS avg_volume
  FROM {prefix}facts f JOIN ticker_universe u ON u.symbol = f.symbol
  WHERE u.name IS NOT NULL
  GROUP BY f.symbol, u.name)
"""


LOADED_TICKERS_CTE = loaded_tickers_cte()

# Manual sector assignments merged into a tickers CTE: the latest assignment
# wins, ties by smallest trimmed sector with NULL last; over-long sectors are
# rejected. Appended after a tickers CTE named ``{prefix}tickers``.
SECTOR_MERGE_CTE_TEMPLATE = """,
{p}assigned AS (
  SELECT symbol, sector FROM (
    SELECT symbol, regexp_replace(sector, '^\\s+|\\s+$', '', 'g') AS sector,
           row_number() OVER (PARTITION BY symbol ORDER BY assigned_at DESC,
                              regexp_replace(sector, '^\\s+|\\s+$', '', 'g') ASC NULLS LAST) AS rn
    FROM sector_assignments) WHERE rn = 1),
{p}sector_tickers AS (
  SELECT t.symbol, t.name, t.market,
         CASE WHEN a.symbol IS NULL THEN t.sector WHEN a.sector IS NULL THEN NULL
              WHEN length(a.sector) > 50 THEN t.sector ELSE a.sector END AS sector,
         t.first_date, t.last_date, t.avg_volume
  FROM {p}tickers t LEFT JOIN {p}assigned a ON a.symbol = t.symbol)
"""


def sector_merge_cte(prefix: str = "") -> str:
    return SECTOR_MERGE_CTE_TEMPLATE.format(p=prefix)

# Subjects resolved against a ticker source with (symbol, name): exact symbol,
# else one symbol ignoring case, else one trimmed name ignoring case.
RESOLVE_CTE_TEMPLATE = """,
subjects AS (
  SELECT DISTINCT subject, regexp_replace(subject, '^\\s+|\\s+$', '', 'g') AS k
  FROM price_requests WHERE subject IS NOT NULL),
by_symbol AS (
  SELECT s.subject, count(t.symbol) AS n, min(t.symbol) AS sym
  FROM subjects s LEFT JOIN {source} t ON t.symbol = s.k GROUP BY s.subject),
by_case AS (
  SELECT s.subject, count(t.symbol) AS n, min(t.symbol) AS sym
  FROM subjects s LEFT JOIN {source} t ON lower(t.symbol) = lower(s.k) GROUP BY s.subject),
by_name AS (
  SELECT s.subject, count(t.symbol) AS n, min(t.symbol) AS sym
  FROM subjects s LEFT JOIN {source} t
    ON t.name IS NOT NULL AND lower(regexp_replace(t.name, '^\\s+|\\s+$', '', 'g')) = lower(s.k)
  GROUP BY s.subject),
resolved AS (
  SELECT a.subject,
         CASE WHEN a.n >= 1 THEN a.sym WHEN b.n = 1 THEN b.sym WHEN b.n > 1 THEN NULL WHEN c.n = 1 THEN c.sym END AS symbol,
         CASE WHEN a.n >= 1 THEN 'symbol' WHEN b.n = 1 THEN 'symbol_case' WHEN b.n > 1 THEN 'ambiguous'
              WHEN c.n = 1 THEN 'name' WHEN c.n > 1 THEN 'ambiguous' ELSE 'none' END AS matched_by,
         CAST(CASE WHEN a.n >= 1 THEN a.n WHEN b.n >= 1 THEN b.n ELSE c.n END AS BIGINT) AS candidates
  FROM by_symbol a JOIN by_case b USING (subject) JOIN by_name c USING (subject))
"""
