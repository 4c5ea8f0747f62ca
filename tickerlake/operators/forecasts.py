"""Training examples for forecasts of the next bar, and a forecast that is retrained when it falls behind."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SUMS = ("n", "sx", "sy", "sxx", "sxy")
_METRICS = "month date, n bigint, version int, retrained boolean, naive_error double, model_error double"
_MODELS = "version int, trained_before date, intercept double, slope double, pairs bigint"


def training_examples(
    facts: DataFrame,
    steps: int = 20,
    validation_from: dt.date = dt.date(2025, 1, 1),
    test_from: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """One example per bar with ``steps`` returns up to it and a later bar to forecast.

    The inputs are the last returns, oldest first, their volatility, and the
    close and volume relative to their means over as many bars; the target is the
    next bar's return. Nothing after a bar enters its inputs. Examples are divided
    by the target's date, so that no part is trained on a day that another one is
    tested on. All windows share one shuffle and one sort by symbol and date.
    """
    bars = Window.partitionBy("symbol").orderBy("date")
    last = bars.rowsBetween(1 - steps, Window.currentRow)
    close = F.col("close_price").cast("double")
    moves = facts.select("symbol", "date", "volume", close.alias("close"), (F.try_divide(close, F.lag(close).over(bars)) - 1.0).alias("ret"))
    part = F.when(F.col("target_date") < F.lit(validation_from), "train").when(F.col("target_date") < F.lit(test_from), "validation")
    return (
        moves.select(
            "symbol",
            "date",
            F.collect_list("ret").over(last).alias("returns"),
            F.stddev_samp("ret").over(last).alias(f"vol{steps}"),
            F.try_divide("close", F.avg("close").over(last)).alias(f"close_to_ma{steps}"),
            F.try_divide(F.col("volume").cast("double"), F.avg("volume").over(last)).alias(f"volume_to_mean{steps}"),
            F.lead("date").over(bars).alias("target_date"),
            F.lead("ret").over(bars).alias("target"),
        )
        .where((F.size("returns") == steps) & F.col("target_date").isNotNull())
        .withColumn("part", part.otherwise("test"))
    )


class Retraining(NamedTuple):
    metrics: DataFrame
    models: DataFrame


def retrained_forecasts(
    facts: DataFrame, since: dt.date = dt.date(2021, 1, 1), prior_pairs: int = 1000, widest: float = 0.2
) -> Retraining:
    """Forecast every close from ``since`` on, with a new model after each month that the naive forecast won.

    One line for all symbols gives the next return from the last one; the naive
    forecast is the previous close. Errors are relative to the previous close. A
    model sees only bars before the month that it starts in.

    Two passes do for any number of models. The first takes each month's sums for
    least squares; added up, they give the model that every month could start
    with. The second measures all of these on all later months. Which one was in
    force then follows from a table with a row and a column per month, the only
    thing that reaches the driver. Returns enter the fit cut to ``widest`` either
    way, and ``prior_pairs`` uneventful pairs draw the line towards the naive forecast.
    """
    bars = Window.partitionBy("symbol").orderBy("date")
    close = F.col("close_price").cast("double")
    prev = F.lag(close).over(bars)
    moves = facts.select("symbol", "date", F.trunc("date", "month").alias("month"), F.try_divide(close - prev, F.abs(prev)).alias("move"))
    y = F.greatest(F.lit(-widest), F.least(F.lit(widest), F.col("move")))
    moves = moves.withColumn("y", F.when(F.col("move").isNotNull(), y)).withColumn("x", F.lag("y").over(bars)).where("move is not null")
    moves = moves.select("month", "move", "x", "y").checkpoint()

    x, y = F.col("x"), F.col("y")
    terms = dict(zip(_SUMS, (F.lit(1), x, y, x * x, x * y)))
    monthly = moves.where("x is not null").groupBy("month").agg(*[F.sum(term).alias(name) for name, term in terms.items()])
    sums = {row["month"]: [row[name] for name in _SUMS] for row in monthly.collect()}
    months = sorted(row["month"] for row in moves.where(F.col("month") >= F.lit(since)).select("month").distinct().collect())
    starts = sorted({since, *months})
    models = {start: _line([s for month, s in sums.items() if month < start], prior_pairs) for start in starts}

    forecast_from = {start: F.lit(a) + F.lit(b) * F.coalesce(x, F.lit(0.0)) for start, (a, b, _) in models.items()}
    errors = moves.where(F.col("month") >= F.lit(since)).groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("move")).alias("naive"),
        *[F.avg(F.when(F.col("month") >= F.lit(start), F.abs(f - F.col("move")))).alias(str(start)) for start, f in forecast_from.items()],
    )
    by_month = {row["month"]: row for row in errors.collect()}
    metrics, versions = [], [since]
    for month in months:
        if metrics and metrics[-1][5] > metrics[-1][4]:
            versions.append(month)
        retrained = not metrics or len(versions) > metrics[-1][2]
        row = by_month[month]
        metrics.append((month, row["n"], len(versions), retrained, row["naive"], row[str(versions[-1])]))
    spark = facts.sparkSession
    trained = [(k, start, *models[start]) for k, start in enumerate(versions, 1)]
    return Retraining(spark.createDataFrame(metrics, _METRICS), spark.createDataFrame(trained, _MODELS))


def _line(monthly: list[list[float]], prior_pairs: int) -> tuple[float, float, int]:
    """Intercept, slope within -1 and 1, and number of pairs of the least-squares line over some months' sums."""
    pairs, sx, sy, sxx, sxy = [sum(column) for column in zip(*monthly)] or [0] * len(_SUMS)
    n = pairs + prior_pairs
    spread = sxx - sx * sx / n
    slope = (sxy - sx * sy / n) / spread * pairs / n if spread > 0 else 0.0
    slope = max(-1.0, min(1.0, slope))
    return float((sy - slope * sx) / n), float(slope), int(pairs)
