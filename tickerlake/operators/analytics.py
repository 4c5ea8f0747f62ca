"""Analytics over the stored fact table.

Per-symbol windows are ordered by date. A symbol holds at most one fact per
day, so a window partition is bounded by the calendar span, not by how often
the symbol was polled or asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import is_month_end, month_start

def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("date")


def _trailing(n: int) -> Window:
    return _by_symbol().rowsBetween(-(n - 1), Window.currentRow)


def coverage_stats(facts: DataFrame) -> DataFrame:
    """Per symbol: fact count, first and last date, ordered by symbol."""
    return (
        facts.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .orderBy("symbol")
    )


def daily_returns(facts: DataFrame) -> DataFrame:
    """Simple return from each bar's previous stored bar of the symbol."""
    prev_close = F.lag("close_price").over(_by_symbol())
    prev_date = F.lag("date").over(_by_symbol())
    out = facts.select(
        "symbol",
        "date",
        prev_date.alias("prev_date"),
        (F.col("close_price").cast("double") / prev_close.cast("double") - 1.0).alias("ret"),
    )
    return out.where(F.col("prev_date").isNotNull())


def rolling_return_volatility(returns: DataFrame, n: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``n`` returns; NULL with fewer."""
    w = _trailing(n)
    return returns.select(
        "symbol",
        "date",
        F.when(F.count("ret").over(w) == n, F.stddev_samp("ret").over(w)).alias(f"vol{n}"),
    )


def moving_average_close(facts: DataFrame, windows=(20, 50)) -> DataFrame:
    """Trailing mean close over each window length; NULL while fewer bars exist."""
    cols = []
    for n in windows:
        w = _trailing(n)
        cols.append(
            F.when(F.count("close_price").over(w) == n, F.avg(F.col("close_price").cast("double")).over(w)).alias(
                f"ma{n}"
            )
        )
    return facts.select("symbol", "date", *cols)


def naive_forecast_error(facts: DataFrame) -> DataFrame:
    """Per symbol and year: error of forecasting each close by the previous close."""
    err = F.col("close_price") - F.lag("close_price").over(_by_symbol())
    errors = facts.select("symbol", F.year("date").alias("year"), err.alias("err")).where(
        F.col("err").isNotNull()
    )
    e = F.col("err").cast("double")
    return errors.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def missing_trading_days(facts: DataFrame) -> DataFrame:
    """Per symbol, the weekdays between its first and last fact that have no fact.

    Only the gaps between consecutive facts are expanded, so the work is
    proportional to the missing days, and no anti-join is needed.
    """
    nxt = F.lead("date").over(_by_symbol())
    gaps = facts.select("symbol", "date", nxt.alias("next_date")).where(
        F.datediff("next_date", "date") > 1
    )
    days = gaps.select(
        "symbol",
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next_date", 1))).alias("day"),
    ).where(F.weekday("day") < 5)
    return days.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("missing"),
        F.min("day").alias("first_missing"),
        F.max("day").alias("last_missing"),
    )


def weekend_bar_share(facts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per market: bar count, weekend bar count and their ratio."""
    joined = facts.select("symbol", "date").join(tickers.select("symbol", "market"), "symbol")
    weekend = F.weekday("date") >= 5
    return joined.groupBy("market").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(weekend, 1)).alias("weekend_bars"),
    ).withColumn("share", F.col("weekend_bars").cast("double") / F.col("bars"))


def market_volume_rollup(facts: DataFrame, tickers: DataFrame) -> DataFrame:
    """Volume by (market, year, quarter) with per (market, year), per market and overall totals.

    ``level`` is 3 for the finest grouping down to 0 for the grand total; it
    comes from ``grouping_id`` so that a rolled-up NULL is never confused with
    a NULL value.
    """
    joined = facts.select("symbol", "date", "volume").join(tickers.select("symbol", "market"), "symbol")
    rolled = (
        joined.select(
            "market",
            F.year("date").alias("year"),
            F.quarter("date").alias("quarter"),
            F.col("volume").cast("decimal(38,0)").alias("volume"),
        )
        .rollup("market", "year", "quarter")
        .agg(
            F.sum("volume").cast("decimal(38,0)").alias("volume"),
            F.count(F.lit(1)).alias("bars"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    )
    return rolled.select(level.cast("int").alias("level"), "market", "year", "quarter", "volume", "bars")


def month_end_closes(facts: DataFrame) -> DataFrame:
    """Per symbol and month: the close of the last bar dated within the month."""
    agg = facts.groupBy("symbol", month_start(F.col("date")).alias("month")).agg(
        F.max_by(F.struct("date", "close_price"), F.col("date")).alias("b")
    )
    return agg.select(
        "symbol",
        "month",
        F.col("b.date").alias("last_date"),
        F.col("b.close_price").alias("close"),
        is_month_end(F.col("b.date")).alias("on_month_end"),
    )


def period_candles(facts: DataFrame) -> DataFrame:
    """Weekly and monthly candles per symbol.

    Weeks start on Monday and stay whole across a month or year end. Each bar
    counts in one week and one month; both are aggregated in the same pass.
    """
    periods = F.array(
        F.struct(F.lit("week").alias("period"), F.trunc("date", "week").alias("start")),
        F.struct(F.lit("month").alias("period"), month_start(F.col("date")).alias("start")),
    )
    bars = facts.withColumn("_in", F.explode(periods))
    return bars.groupBy("symbol", F.col("_in.period").alias("period"), F.col("_in.start").alias("start")).agg(
        F.min_by("open_price", "date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "date").alias("close_price"),
        F.sum(F.col("volume").cast("decimal(28,0)")).alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def top_per_group(df: DataFrame, group_cols, order_cols, k: int) -> DataFrame:
    """Rows ranked 1..k within each group; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def sector_volume_leaders(star: DataFrame, k: int = 3) -> DataFrame:
    """For each day and sector, the ``k`` symbols with the highest volume."""
    rows = star.where(F.col("sector").isNotNull()).select("date", "sector", "symbol", "volume")
    ranked = top_per_group(rows, ["date", "sector"], [F.col("volume").desc(), F.col("symbol").asc()], k)
    return ranked.select("date", "sector", "rank", "symbol", "volume")


def volatility_quantiles(facts: DataFrame, tickers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per market: exact bar count and approximate 50th, 90th and 99th percentile volatility.

    ``percentile_approx`` keeps a bounded sketch per market, with rank error
    at most n / ``accuracy``.
    """
    joined = facts.where(F.col("volatility").isNotNull()).select("symbol", "volatility").join(
        tickers.select("symbol", "market"), "symbol"
    )
    agg = joined.groupBy("market").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("volatility", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "market",
        "n",
        F.col("q")[0].cast("decimal(8,4)").alias("p50"),
        F.col("q")[1].cast("decimal(8,4)").alias("p90"),
        F.col("q")[2].cast("decimal(8,4)").alias("p99"),
    )


def active_symbols_per_month(dated_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols per month of bar date (HyperLogLog++ sketch)."""
    rows = dated_rows.where(F.col("bar_date").isNotNull())
    return rows.groupBy(month_start(F.col("bar_date")).alias("month")).agg(
        F.approx_count_distinct("symbol", rsd).cast("bigint").alias("symbols")
    )


def daily_market_snapshot(facts: DataFrame, tickers: DataFrame, day) -> DataFrame:
    """As of ``day``: each ticker's last bar before it and the change from the bar before that."""
    day_col = day if isinstance(day, Column) else F.lit(day).cast("date")
    before = facts.where(F.col("date") < day_col).select(
        "symbol", "date", "close_price", F.lag("close_price").over(_by_symbol()).alias("prev_close")
    )
    last = before.groupBy("symbol").agg(
        F.max_by(F.struct("date", "close_price", "prev_close"), F.col("date")).alias("b")
    )
    joined = last.join(tickers.select("symbol", "name", "market", "sector"), "symbol")
    return joined.select(
        "symbol",
        "name",
        "market",
        "sector",
        F.col("b.date").alias("last_date"),
        F.col("b.close_price").alias("close"),
        F.col("b.prev_close").alias("prev_close"),
        (F.col("b.close_price") - F.col("b.prev_close")).cast("decimal(13,4)").alias("change"),
    )


def close_forecast_next_day(facts: DataFrame, holdout: int = 20, min_train: int = 30) -> DataFrame:
    """Fit a per-symbol AR(1) model of daily returns and forecast the next close.

    For each symbol, ``r_t = a + b * r_{t-1}`` is fitted by least squares
    from sufficient statistics (sums), a plain grouped aggregation with no
    data brought to one place. The fit uses all but the last ``holdout``
    returns; those are forecast one step ahead to measure the model's mean
    absolute error next to the naive (no-change) forecast. A second fit on all
    returns gives the next-day forecast from the last close. A symbol with
    fewer than ``min_train`` pairs of returns gets the naive forecast, its last
    close; ``method`` says which one it is.
    """
    prev_close = F.lag("close_price").over(_by_symbol())
    r = facts.select(
        "symbol",
        "date",
        F.col("close_price").cast("double").alias("close"),
        prev_close.cast("double").alias("prev"),
    ).withColumn("r", F.col("close") / F.col("prev") - 1.0)
    r = r.withColumn("r_prev", F.lag("r").over(_by_symbol())).withColumn(
        "_from_end", F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("date").desc()))
    )
    pairs = r.where(F.col("r").isNotNull() & F.col("r_prev").isNotNull())

    def fit(df: DataFrame, prefix: str) -> DataFrame:
        x, y = F.col("r_prev"), F.col("r")
        s = df.groupBy("symbol").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(x).alias("sx"),
            F.sum(y).alias("sy"),
            F.sum(x * x).alias("sxx"),
            F.sum(x * y).alias("sxy"),
        )
        var = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
        b = F.when(var != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / var).otherwise(0.0)
        return s.select(
            "symbol",
            F.col("n").alias(f"{prefix}_rows"),
            ((F.col("sy") - b * F.col("sx")) / F.col("n")).alias(f"{prefix}_a"),
            b.alias(f"{prefix}_b"),
        )

    train = fit(pairs.where(F.col("_from_end") > holdout), "train")
    test = pairs.where(F.col("_from_end") <= holdout).join(train, "symbol")
    predicted = F.col("prev") * (1.0 + F.col("train_a") + F.col("train_b") * F.col("r_prev"))
    scores = test.groupBy("symbol").agg(
        F.avg(F.abs(predicted - F.col("close"))).alias("holdout_mae"),
        F.avg(F.abs(F.col("prev") - F.col("close"))).alias("naive_mae"),
        F.count(F.lit(1)).alias("holdout_rows"),
    )
    full = fit(pairs, "full")
    last = r.where(F.col("_from_end") == 1).select(
        "symbol", F.col("date").alias("last_date"), F.col("close").alias("last_close"), F.col("r").alias("last_r")
    )
    modelled = F.coalesce(F.col("full_rows") >= min_train, F.lit(False))
    forecast = F.col("last_close") * (1.0 + F.col("full_a") + F.col("full_b") * F.coalesce(F.col("last_r"), F.lit(0.0)))
    return (
        last.join(full, "symbol", "left")
        .join(scores, "symbol", "left")
        .select(
            "symbol",
            "last_date",
            F.col("last_close").cast("decimal(12,4)").alias("last_close"),
            F.when(modelled, forecast).otherwise(F.col("last_close")).alias("forecast_close"),
            F.when(modelled, F.lit("ar1")).otherwise(F.lit("naive")).alias("method"),
            F.when(modelled, F.col("full_a")).alias("intercept"),
            F.when(modelled, F.col("full_b")).alias("slope"),
            F.coalesce("full_rows", F.lit(0)).alias("train_rows"),
            "holdout_rows",
            "holdout_mae",
            "naive_mae",
        )
    )


def forecast_performance(facts: DataFrame, prior_pairs: int = 60, widest: float = 0.2) -> DataFrame:
    """Per symbol and month, how well a trained next-close forecast did against the naive one.

    The forecast is the previous close moved by ``a + b * r``, where r is the
    last return known then; the naive one is the previous close. For each month
    the line is fitted on all pairs of returns before that month. Those fits
    need no second pass over the history: the sums that least squares uses are
    taken per month and added up along the months.

    Both coefficients are drawn towards zero as ``prior_pairs`` uneventful
    pairs would do, so a young symbol starts with the naive forecast. Returns
    are cut to ``widest`` either way, or one wrong price would rule the fit.
    A close of 0 before a bar gives the naive forecast, too.
    """
    close = F.col("close_price").cast("double")
    bars = facts.select("symbol", "date", F.trunc("date", "month").alias("month"), close.alias("close"), F.lag(close).over(_by_symbol()).alias("prev"))
    cut = F.greatest(F.lit(-widest), F.least(F.lit(widest), F.try_divide(F.col("close") - F.col("prev"), F.col("prev"))))
    bars = bars.withColumn("y", cut).withColumn("x", F.lag("y").over(_by_symbol())).where("prev is not null")

    pair = F.col("x").isNotNull() & F.col("y").isNotNull()
    terms = {"n": F.lit(1.0), "sx": F.col("x"), "sy": F.col("y"), "sxx": F.col("x") * F.col("x"), "sxy": F.col("x") * F.col("y")}
    monthly = bars.groupBy("symbol", "month").agg(*[F.sum(F.when(pair, term)).alias(name) for name, term in terms.items()])
    earlier = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = monthly.select("symbol", "month", *[F.coalesce(F.sum(name).over(earlier), F.lit(0.0)).alias(name) for name in terms])
    n = F.col("n") + prior_pairs
    spread = F.col("sxx") - F.col("sx") * F.col("sx") / n
    b = F.coalesce(F.try_divide(F.col("sxy") - F.col("sx") * F.col("sy") / n, spread), F.lit(0.0)) * F.col("n") / n
    fits = sums.select("symbol", "month", b.alias("b"), ((F.col("sy") - b * F.col("sx")) / n).alias("a"))

    move = F.greatest(F.lit(-widest), F.least(F.lit(widest), F.col("a") + F.col("b") * F.coalesce("x", F.lit(0.0))))
    forecasts = bars.join(fits, ["symbol", "month"]).withColumn("forecast", F.col("prev") * (1 + move))
    errors = forecasts.groupBy("symbol", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("close") - F.col("prev"))).alias("naive_mae"),
        F.avg(F.abs(F.col("close") - F.col("forecast"))).alias("model_mae"),
    )
    return errors.withColumn("retrain", F.col("model_mae") > F.col("naive_mae"))


def volume_distribution_drift(
    facts: DataFrame, recent_days: int = 60, bins: int = 10, threshold: float = 0.2, accuracy: int = 10000
) -> DataFrame:
    """Population stability index of each symbol's recent volume against its history.

    The history (bars older than ``recent_days`` before the symbol's last bar)
    is cut into ``bins`` equal-frequency bins by approximate quantiles; both
    periods are counted per bin, and PSI = sum((r - h) * ln(r / h)) over bins,
    with a small floor on empty shares. ``drift`` flags PSI above
    ``threshold``, the usual cue for retraining. A symbol without older bars
    has a NULL index and no drift.
    """
    last = facts.groupBy("symbol").agg(F.max("date").alias("_last"))
    tagged = facts.select("symbol", "date", "volume").join(last, "symbol").withColumn(
        "recent", F.col("date") > F.date_sub("_last", recent_days)
    )
    probs = [i / bins for i in range(1, bins)]
    edges = tagged.where(~F.col("recent")).groupBy("symbol").agg(
        F.percentile_approx("volume", probs, accuracy).alias("edges")
    )
    binned = tagged.join(edges, "symbol").select(
        "symbol",
        "recent",
        F.size(F.filter("edges", lambda e: e < F.col("volume"))).alias("bin"),
    )
    counts = binned.groupBy("symbol", "bin").agg(
        F.count(F.when(~F.col("recent"), 1)).alias("bin_history"),
        F.count(F.when(F.col("recent"), 1)).alias("bin_recent"),
    )
    totals = tagged.groupBy("symbol").agg(
        F.count(F.when(~F.col("recent"), 1)).alias("history_bars"),
        F.count(F.when(F.col("recent"), 1)).alias("recent_bars"),
    )
    eps = 1e-4
    shares = counts.join(totals, "symbol").select(
        "symbol",
        F.greatest(F.col("bin_history") / F.col("history_bars"), F.lit(eps)).alias("hs"),
        F.greatest(F.col("bin_recent") / F.col("recent_bars"), F.lit(eps)).alias("rs"),
    )
    psi = shares.groupBy("symbol").agg(
        F.sum((F.col("rs") - F.col("hs")) * F.log(F.col("rs") / F.col("hs"))).alias("psi")
    )
    return totals.join(psi, "symbol", "left").select(
        "symbol",
        "history_bars",
        "recent_bars",
        "psi",
        F.coalesce(F.col("psi") > threshold, F.lit(False)).alias("drift"),
    )
