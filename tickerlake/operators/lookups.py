"""Point-in-time lookups over the fact table and name resolution.

All lookups are "strictly before": the answer for a day is the last stored bar
dated before it, which skips weekends and gaps without a holiday list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.schemas import PRICE

# Trim of surrounding Unicode white space (tabs and line breaks included).
_TRIM_PATTERN = r"(?U)^\s+|\s+$"


def trim_space(c: Column) -> Column:
    """Remove surrounding white space of any kind, not only spaces."""
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def latest_bar_before(facts: DataFrame, day, columns=("open_price", "close_price", "volume")) -> DataFrame:
    """Every symbol's fact row with the greatest date strictly before ``day``.

    A per-symbol ``max_by`` aggregation: it combines map-side, and each symbol
    contributes at most one row per day, so no group grows with polling.
    """
    day_col = day if isinstance(day, Column) else F.lit(day).cast("date")
    latest = (
        facts.where(F.col("date") < day_col)
        .groupBy("symbol")
        .agg(F.max_by(F.struct("date", *columns), F.col("date")).alias("bar"))
    )
    return latest.select("symbol", *[F.col(f"bar.{c}").alias(c) for c in ("date",) + tuple(columns)])


def symbol_bars_before(facts: DataFrame, symbol: str, before) -> DataFrame:
    """All fact rows of one symbol (exact match) dated strictly before ``before``."""
    before_col = F.lit(before).cast("date")
    return facts.where((F.col("symbol") == F.lit(symbol)) & (F.col("date") < before_col)).select(
        "symbol", "date", "close_price", "volume"
    )


def asof_bars(requests: DataFrame, facts: DataFrame, value_columns=("close_price", "volume")) -> DataFrame:
    """For each distinct (symbol, day) request, the last fact strictly before the day.

    Requests and facts are unioned and ordered per symbol by date, with
    requests sorted before a fact of the same date, so that the last fact seen
    before a request is the one strictly before its day. Requests are made
    distinct first; a symbol's partition then holds at most one request and
    one fact per day, however many times the symbol is asked for.
    """
    reqs = requests.select("symbol", F.col("day").alias("date")).where(
        F.col("symbol").isNotNull() & F.col("date").isNotNull()
    ).distinct()
    bar = F.struct(F.col("date").alias("bar_date"), *value_columns)
    null_bar = F.lit(None).cast(facts.select(bar).schema[0].dataType)
    req_side = reqs.select("symbol", "date", F.lit(0).alias("_kind"), null_bar.alias("_bar"))
    fact_side = facts.select("symbol", "date", F.lit(1).alias("_kind"), bar.alias("_bar"))
    w = (
        Window.partitionBy("symbol")
        .orderBy("date", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = req_side.unionByName(fact_side).withColumn("_prev", F.last("_bar", ignorenulls=True).over(w))
    return both.where(F.col("_kind") == 0).select(
        "symbol",
        F.col("date").alias("day"),
        F.col("_prev.bar_date").alias("bar_date"),
        *[F.col(f"_prev.{c}").alias(c) for c in value_columns],
    )


def resolve_subjects(subjects: DataFrame, tickers: DataFrame, subject_col: str = "subject") -> DataFrame:
    """Resolve typed subjects to ticker symbols.

    The subject is trimmed of surrounding white space, then matched, in order:
    the exact symbol; else the only symbol equal ignoring case; else the only
    ticker whose trimmed name is equal ignoring case. Two or more matches at
    the deciding step make it ``ambiguous``; no match at all is ``none``.
    Tickers with a NULL name match only by symbol.

    One equi-join on (kind, key) replaces three lookups: each subject offers
    one key per kind and each ticker publishes its symbol, lower-cased symbol
    and lower-cased trimmed name.

    Returns ``subject`` (as given), ``symbol``, ``matched_by`` and
    ``candidates``.
    """
    subj = subjects.select(F.col(subject_col).alias("subject")).where(F.col("subject").isNotNull()).distinct()
    trimmed = trim_space(F.col("subject"))
    offered = subj.select(
        "subject",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("kind"), trimmed.alias("key")),
                F.struct(F.lit(2).alias("kind"), F.lower(trimmed).alias("key")),
                F.struct(F.lit(3).alias("kind"), F.lower(trimmed).alias("key")),
            )
        ).alias("k"),
    ).select("subject", "k.kind", "k.key")
    t = tickers.select("symbol", "name").where(F.col("symbol").isNotNull())
    published = (
        t.select(F.lit(1).alias("kind"), F.col("symbol").alias("key"), "symbol")
        .unionByName(t.select(F.lit(2).alias("kind"), F.lower("symbol").alias("key"), "symbol"))
        .unionByName(
            t.where(F.col("name").isNotNull()).select(
                F.lit(3).alias("kind"), F.lower(trim_space(F.col("name"))).alias("key"), "symbol"
            )
        )
        .distinct()
    )
    matches = offered.join(published, ["kind", "key"], "left")
    per_kind = matches.groupBy("subject", "kind").agg(
        F.count("symbol").alias("n"), F.min("symbol").alias("symbol")
    )
    decided = per_kind.groupBy("subject").agg(
        F.min(F.when(F.col("n") > 0, F.col("kind"))).alias("kind"),
        F.max_by(F.struct("n", "symbol"), F.when(F.col("n") > 0, -F.col("kind"))).alias("m"),
    )
    n = F.col("m.n")
    matched_by = (
        F.when(F.col("kind").isNull(), F.lit("none"))
        .when(n >= 2, F.lit("ambiguous"))
        .when(F.col("kind") == 1, F.lit("symbol"))
        .when(F.col("kind") == 2, F.lit("symbol_case"))
        .otherwise(F.lit("name"))
    )
    return decided.select(
        "subject",
        F.when(F.col("kind").isNotNull() & (n == 1), F.col("m.symbol")).alias("symbol"),
        matched_by.alias("matched_by"),
        F.when(F.col("kind").isNull(), F.lit(0)).otherwise(n).cast("bigint").alias("candidates"),
    )


def resolved_requests(requests: DataFrame, tickers: DataFrame) -> DataFrame:
    """Distinct price requests with their day and resolved subject.

    ``day`` is ``as_of``, or the date of ``requested_at`` when ``as_of`` is
    NULL. Requests logged twice (same ``request_id``) give one row. Subjects
    are resolved once per distinct subject and joined back.
    """
    reqs = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        "subject",
        F.coalesce(F.col("as_of"), F.to_date("requested_at")).alias("day"),
    )
    resolved = resolve_subjects(reqs, tickers).select("subject", "symbol", "matched_by")
    return reqs.join(resolved, "subject", "left")


def request_pairs(resolved: DataFrame) -> DataFrame:
    """The distinct (symbol, day) pairs of requests whose subject resolved to one symbol."""
    return resolved.where(F.col("symbol").isNotNull()).select("symbol", "day").distinct()


def price_request_answers(requests: DataFrame, facts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Answer each distinct price request: resolve the subject, then the as-of bar.

    Status is ``ok``, ``unknown_subject``, ``ambiguous`` or ``no_bar``. The
    as-of lookup runs once per distinct (symbol, day) and is joined back, so
    a hot subject asked many times costs one lookup per day.
    """
    resolved = resolved_requests(requests, tickers)
    bars = asof_bars(request_pairs(resolved), facts, ("close_price",))
    out = resolved.join(bars, ["symbol", "day"], "left")
    status = (
        F.when(F.col("matched_by") == "ambiguous", F.lit("ambiguous"))
        .when(F.col("symbol").isNull(), F.lit("unknown_subject"))
        .when(F.col("bar_date").isNull(), F.lit("no_bar"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "request_id",
        "symbol",
        "day",
        F.col("bar_date"),
        F.col("close_price").cast(PRICE).alias("close_price"),
        status.alias("status"),
    )


def unmet_lookup_demand(requests: DataFrame, tickers: DataFrame, universe: DataFrame, landed: DataFrame) -> DataFrame:
    """Subjects that no ticker matches, with how often and when they were asked for.

    Subjects are counted per lower-cased trimmed text before any join.
    ``reason`` is ``not_loaded`` for a listed symbol or name without loaded
    bars, ``not_listed`` for a symbol that only ``landed`` rows have, else
    ``unknown``.
    """

    def names(df: DataFrame) -> DataFrame:
        symbols = df.select(F.lower("symbol").alias("subject"))
        return symbols.unionByName(df.select(F.lower(trim_space(F.col("name"))).alias("subject"))).distinct()

    asked = (
        requests.dropDuplicates(["request_id"])
        .select(F.lower(trim_space(F.col("subject"))).alias("subject"), "requested_at")
        .where(F.col("subject") != "")
        .groupBy("subject")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("requested_at").alias("first_requested"),
            F.max("requested_at").alias("last_requested"),
        )
    )
    listed = names(universe).withColumn("_listed", F.lit(True))
    delivered = landed.select(F.lower("symbol").alias("subject")).distinct().withColumn("_landed", F.lit(True))
    reason = (
        F.when(F.col("_listed"), F.lit("not_loaded")).when(F.col("_landed"), F.lit("not_listed")).otherwise(F.lit("unknown"))
    )
    return (
        asked.join(names(tickers), "subject", "left_anti")
        .join(listed, "subject", "left")
        .join(delivered, "subject", "left")
        .select("subject", "requests", "first_requested", "last_requested", reason.alias("reason"))
    )


def top_k(facts: DataFrame, order_col: str, k: int, columns) -> DataFrame:
    """The ``k`` first fact rows by ``order_col`` descending, then symbol, then date.

    ``k`` is the feature here (a top-k report): Spark plans a
    ``TakeOrderedAndProject``, which keeps only ``k`` rows per task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    top = facts.orderBy(F.col(order_col).desc(), F.col("symbol").asc(), F.col("date").asc()).limit(k)
    w = Window.orderBy(F.col(order_col).desc(), F.col("symbol").asc(), F.col("date").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)
