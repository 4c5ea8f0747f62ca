"""Integrity checks and delivery reports.

Each check returns the violating rows (or their counts) with a rule name, and
the caller decides whether to raise, quarantine or report. Checks aggregate
before they join, so the join sides are per symbol or per day, never per
landed row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.bars import PRICE_COLUMNS, any_missing, bar_date, market_class, storage_price, storage_volume
from tickerlake.functions.dates import iso_date_text
from tickerlake.operators.lookups import trim_space
from tickerlake.schemas import MARKET_MAX_CHARS, NAME_MAX_CHARS, SYMBOL_MAX_CHARS

VALUE_COLUMNS = PRICE_COLUMNS + ("volume",)
RAW_COLUMNS = ("delivery_id", "fetched_at", "symbol", "Date", "Datetime", "Open", "High", "Low", "Close", "Volume")


def key_text(symbol_col: str = "symbol", date_col: str = "date"):
    return F.concat_ws("|", F.col(symbol_col), iso_date_text(F.col(date_col)))


def check_not_null(casted_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per (table, column): how many required values are NULL, listing only columns with some."""

    def nulls(df: DataFrame, table: str, cols) -> DataFrame:
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])
            ).alias("s")
        )
        return stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.nulls")

    bars = nulls(casted_bars, "fact_ohlcv", ("symbol", "date") + VALUE_COLUMNS)
    tick = nulls(tickers, "dim_tickers", ("symbol", "name", "market"))
    return bars.unionByName(tick).where(F.col("nulls") > 0)


def check_non_negative(casted_bars: DataFrame) -> DataFrame:
    """Fitting bars whose open or volume is negative."""
    bad = casted_bars.where("fits").where((F.col("open_price") < 0) | (F.col("volume") < 0))
    rule = F.when(F.col("open_price") < 0, F.lit("open_negative")).otherwise(F.lit("volume_negative"))
    return bad.select("symbol", "date", "open_price", "volume", rule.alias("rule"))


def check_primary_key(casted_with_delivery: DataFrame, universe: DataFrame) -> DataFrame:
    """Keys occurring with different values within one response, and repeated universe symbols.

    Rows without a symbol have no key and are left out.
    """
    versions = casted_with_delivery.where("symbol is not null").groupBy("delivery_id", "symbol", "date").agg(
        F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("copies")
    )
    bars = versions.where(F.col("copies") >= 2).select(
        F.lit("fact_ohlcv").alias("table_name"),
        "delivery_id",
        key_text().alias("key_text"),
        "copies",
    )
    uni = (
        universe.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.lit("ticker_universe").alias("table_name"),
            F.lit(None).cast("bigint").alias("delivery_id"),
            F.col("symbol").alias("key_text"),
            "copies",
        )
    )
    return bars.unionByName(uni)


def check_fk_symbol(complete_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Per landed symbol without a ticker (exact match): rows and date range."""
    per_symbol = complete_bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return per_symbol.join(universe.select("symbol").distinct(), "symbol", "left_anti")


def check_fk_date(complete_bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Bar dates the calendar lacks, with how many rows carry each.

    The calendar is bounded by its date span, so it is broadcast.
    """
    per_date = complete_bars.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    return per_date.join(F.broadcast(calendar.select("date")), "date", "left_anti")


def bar_domain(casted_bars: DataFrame) -> DataFrame:
    """Bars whose values do not fit their storage type, and bars whose rounded close is zero."""
    bar_rules = casted_bars.select(
        key_text().alias("key_text"),
        F.explode(
            F.array(
                F.when(~F.col("fits"), F.lit("price_overflow")),
                F.when(F.col("close_price") == 0, F.lit("zero_close")),
            )
        ).alias("rule"),
    ).where(F.col("rule").isNotNull())
    return bar_rules.groupBy("key_text", "rule").agg(F.count(F.lit(1)).alias("occurrences")).select(
        F.lit("fact_ohlcv").alias("table_name"), "key_text", "rule", "occurrences"
    )


def ticker_domain(tickers: DataFrame) -> DataFrame:
    """Tickers whose symbol, name or market is longer than its column allows (Unicode characters)."""
    tick_rules = tickers.select(
        F.col("symbol").alias("key_text"),
        F.explode(
            F.array(
                F.when(F.char_length("symbol") > SYMBOL_MAX_CHARS, F.lit("symbol_too_long")),
                F.when(F.char_length("name") > NAME_MAX_CHARS, F.lit("name_too_long")),
                F.when(F.char_length("market") > MARKET_MAX_CHARS, F.lit("market_too_long")),
            )
        ).alias("rule"),
    ).where(F.col("rule").isNotNull())
    return tick_rules.groupBy("key_text", "rule").agg(F.count(F.lit(1)).alias("occurrences")).select(
        F.lit("dim_tickers").alias("table_name"), "key_text", "rule", "occurrences"
    )


def check_domain(casted_bars: DataFrame, classified_universe: DataFrame) -> DataFrame:
    """Values that break a storage type's length or precision, and zero closes."""
    return bar_domain(casted_bars).unionByName(ticker_domain(classified_universe))


def classify_universe(universe: DataFrame) -> DataFrame:
    """Universe rows with their market class and whether it fits the column."""
    market = market_class(F.col("name"), F.col("symbol"))
    return universe.select(
        "symbol",
        "name",
        market.alias("market"),
        F.coalesce(F.char_length(market) <= MARKET_MAX_CHARS, F.lit(True)).alias("fits"),
    )


def universe_validation(universe: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per universe symbol with findings: missing, long or shared names, and no landed bars."""
    u = classify_universe(universe)
    norm = F.lower(trim_space(F.col("name")))
    shared = (
        u.where(F.col("name").isNotNull())
        .groupBy(norm.alias("_norm"))
        .agg(F.count_distinct("symbol").alias("_n"))
        .where(F.col("_n") > 1)
        .select("_norm", F.lit(True).alias("_shared"))
    )
    landed = deliveries.select("symbol").distinct().select("symbol", F.lit(True).alias("_landed"))
    joined = u.withColumn("_norm", norm).join(shared, "_norm", "left").join(landed, "symbol", "left")
    findings = F.filter(
        F.array(
            F.when(F.col("name").isNull(), F.lit("name_missing")),
            F.when(F.char_length("name") > NAME_MAX_CHARS, F.lit("name_too_long")),
            F.when(F.char_length("market") > MARKET_MAX_CHARS, F.lit("market_too_long")),
            F.when(F.col("_shared"), F.lit("name_shared")),
            F.when(F.col("_landed").isNull(), F.lit("no_bars")),
        ),
        lambda x: x.isNotNull(),
    )
    return joined.select("symbol", findings.alias("findings")).where(F.size("findings") > 0)


def copy_groups(deliveries: DataFrame) -> DataFrame:
    """Sets of identical landed rows (all ten columns; NaN equals NaN, NULL equals NULL).

    The input is hash-partitioned by ``delivery_id`` once; grouping by all
    columns and then by response reuses that partitioning without another
    shuffle.
    """
    return deliveries.repartition("delivery_id").groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def delivery_duplicate_report(deliveries: DataFrame) -> DataFrame:
    """Per response landed with repeated rows: its symbol, total rows and surplus rows."""
    groups = copy_groups(deliveries)
    per = groups.groupBy("delivery_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("n") - 1).alias("surplus"),
        F.min("symbol").alias("_min"),
        F.max("symbol").alias("_max"),
    )
    return per.where(F.col("surplus") > 0).select(
        "delivery_id",
        F.when(F.col("_min") == F.col("_max"), F.col("_min")).alias("symbol"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("surplus").cast("bigint").alias("surplus"),
    )


def casted_with_delivery(deliveries: DataFrame) -> DataFrame:
    """Complete landed rows rounded to storage types, keeping response identity."""
    complete = deliveries.where(~any_missing([F.col(c) for c in ("Open", "High", "Low", "Close", "Volume")]))
    complete = complete.withColumn("date", bar_date(F.col("Date"), F.col("Datetime"))).where(
        F.col("date").isNotNull()
    )
    out = complete.select(
        "delivery_id",
        "fetched_at",
        "symbol",
        "date",
        *[storage_price(F.col(raw)).alias(c) for raw, c in zip(("Open", "High", "Low", "Close"), PRICE_COLUMNS)],
        storage_volume(F.col("Volume")).alias("volume"),
    )
    fits = None
    for c in VALUE_COLUMNS:
        term = F.col(c).isNotNull()
        fits = term if fits is None else fits & term
    return out.withColumn("fits", fits)


def distinct_versions(deliveries: DataFrame) -> DataFrame:
    """Distinct fitting rows per response and key: each is one version of a bar."""
    return casted_with_delivery(deliveries).where("fits").drop("fits").dropDuplicates()


def bar_revision_history(deliveries: DataFrame) -> DataFrame:
    """Every version of bars delivered in more than one version, in fetch order; rows without a symbol are no bars."""
    v = distinct_versions(deliveries).where("symbol is not null")
    key = Window.partitionBy("symbol", "date")
    order = key.orderBy("fetched_at", "delivery_id", *VALUE_COLUMNS)
    ranked = v.withColumn("_n", F.count(F.lit(1)).over(key)).where(F.col("_n") >= 2)
    ranked = ranked.withColumn("version", F.row_number().over(order).cast("int"))
    prev_close = F.lag("close_price").over(order)
    prev_volume = F.lag("volume").over(order)
    changed = F.when(F.col("version") == 1, F.lit(False)).otherwise(
        (F.col("close_price") != prev_close) | (F.col("volume") != prev_volume)
    )
    return ranked.select(
        "symbol", "date", "version", "delivery_id", "fetched_at", "close_price", "volume", changed.alias("changed")
    )


def lag_band(lag: Column) -> Column:
    """The reporting band of a lag in whole days."""
    return (
        F.when(lag < 0, F.lit("early"))
        .when(lag == 0, F.lit("same_day"))
        .when(lag <= 4, F.lit("next_days"))
        .when(lag <= 30, F.lit("late"))
        .otherwise(F.lit("very_late"))
    )


def late_delivery_report(normalized: DataFrame) -> DataFrame:
    """Per symbol and lateness band: landed bars and the largest lag in days."""
    rows = normalized.where(F.col("bar_date").isNotNull()).withColumn(
        "lag_days", F.datediff(F.to_date("fetched_at"), F.col("bar_date"))
    )
    return rows.groupBy("symbol", lag_band(F.col("lag_days")).alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("lag_days").cast("int").alias("max_lag_days")
    )


def delivery_quality_metrics(deliveries: DataFrame, quarantine_rows: DataFrame) -> DataFrame:
    """Per landing day: rows, incomplete rows, rejected rows, repeated rows and distinct symbols."""
    groups = copy_groups(deliveries).withColumn("fetch_date", F.to_date("fetched_at"))
    incomplete = any_missing([F.col(c) for c in ("Open", "High", "Low", "Close", "Volume")])
    base = groups.groupBy("fetch_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(incomplete, F.col("n")).otherwise(0)).cast("bigint").alias("incomplete"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeated"),
        F.count_distinct("symbol").alias("symbols"),
    )
    rejected = quarantine_rows.groupBy(F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("rejected")
    )
    out = base.join(rejected, "fetch_date", "left")
    return out.select(
        "fetch_date",
        "rows",
        "incomplete",
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        "repeated",
        "symbols",
    )


def hot_symbol_poll_consolidation(deliveries: DataFrame, facts: DataFrame, symbol: str) -> DataFrame:
    """One final bar per date of a polled symbol, with how many distinct valid rows it received."""
    mine = deliveries.where(F.col("symbol") == F.lit(symbol))
    versions = distinct_versions(mine).drop("delivery_id", "fetched_at").dropDuplicates()
    revisions = versions.groupBy("date").agg(F.count(F.lit(1)).alias("revisions"))
    final = facts.where(F.col("symbol") == F.lit(symbol)).select("date", "close_price", "volume")
    return final.join(revisions, "date", "left").select(
        "date", "close_price", "volume", F.coalesce("revisions", F.lit(0)).cast("bigint").alias("revisions")
    )


def request_latency_report(requests: DataFrame) -> DataFrame:
    """Per day of asking and band: price look-ups and how far back the day asked about lies at most."""
    asked = F.to_date("requested_at")
    lags = requests.dropDuplicates(["request_id"]).select(
        asked.alias("request_date"), F.datediff(asked, F.coalesce("as_of", asked)).alias("lag_days")
    )
    return lags.groupBy("request_date", lag_band(F.col("lag_days")).alias("band")).agg(
        F.count(F.lit(1)).alias("requests"), F.max("lag_days").alias("max_lag_days")
    )
