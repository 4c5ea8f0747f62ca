"""The symbols whose daily returns moved most closely together.

Which symbols correlate can't be told without comparing them, so the work grows
with the square of the number of symbols, though not with the length of the log.
It is done as matrix products over blocks of symbols: each task takes two blocks
and hands on only the best partners of each symbol in it.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FOUND = "symbol string, other_symbol string, correlation double, common_days bigint"


def correlated_symbols(
    returns: DataFrame, start: dt.date, end: dt.date, partners: int = 5, least_days: int = 60, block_size: int = 1024
) -> DataFrame:
    """Per symbol, the ``partners`` others with the greatest correlation of returns from ``start`` to ``end``.

    ``returns`` has one return (``ret``) per symbol and date. Two symbols are
    compared on the dates on which both have one: at least ``least_days``, and
    neither may have the same return on all of them. Correlations are rounded to
    six places; ties go to the symbol that sorts first. A symbol that can be
    compared with no other gets no row.

    A task holds two blocks of about ``block_size`` symbols, and each block is
    sent to as many tasks as there are blocks.
    """
    day = F.datediff("date", F.lit(start)).alias("day")
    recent = returns.where(F.col("date").between(F.lit(start), F.lit(end)) & F.col("ret").isNotNull())
    series = recent.groupBy("symbol").agg(F.collect_list(F.struct(day, "ret")).alias("points"))
    series = series.where(F.size("points") >= least_days).select("symbol", "points.day", "points.ret").checkpoint()
    blocks = max(1, math.ceil(series.count() / block_size))
    dealt = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    pairs = dealt.groupBy(F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    best = pairs.applyInPandas(_compare_blocks((end - start).days + 1, partners, least_days), _FOUND)
    order = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "other_symbol")
    ranked = best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= partners)
    return ranked.select("symbol", "position", "other_symbol", "correlation", "common_days")


def _compare_blocks(days: int, partners: int, least_days: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol")
        sides = [rows[rows["block"] == block] for block in key]
        (names, x, has_x), (others, y, has_y) = (_matrix(side, days) for side in sides)
        found, common = correlations(x, has_x, y, has_y, least_days)
        if key[0] == key[1]:
            np.fill_diagonal(found, -np.inf)
            return _best(names, others, found, common, partners)
        return pd.concat([_best(names, others, found, common, partners), _best(others, names, found.T, common.T, partners)])

    return compare


def _matrix(side: pd.DataFrame, days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, returns less their median, and where there is one: a row per symbol, a column per day."""
    values, present = np.zeros((len(side), days)), np.zeros((len(side), days))
    for k, (day, ret) in enumerate(zip(side["day"], side["ret"])):
        values[k, day] = ret - np.median(ret)
        present[k, day] = 1.0
    return side["symbol"].to_numpy(dtype=object), values, present


def correlations(x, has_x, y, has_y, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``x`` with each of ``y`` on their common days, and the number of these.

    Pairs that can't be compared get minus infinity. Where the sums leave too few
    digits to tell a small spread from none, the pair is computed by itself.
    """
    n = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    square_x, square_y = n * ((x * x) @ has_y.T), n * (has_x @ (y * y).T)
    spread_x, spread_y = square_x - sum_x**2, square_y - sum_y**2
    usable = (n >= least_days) & (square_x > 0) & (square_y > 0)
    close = usable & ((spread_x < 1e-6 * square_x) | (spread_y < 1e-6 * square_y))
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (n * (x @ y.T) - sum_x * sum_y) / (np.sqrt(spread_x) * np.sqrt(spread_y))
    for i, j in np.argwhere(close):
        both = (has_x[i] > 0) & (has_y[j] > 0)
        a, b = x[i, both], y[j, both]
        usable[i, j] = np.ptp(a) > 0 and np.ptp(b) > 0
        if usable[i, j]:
            a, b = a - a.mean(), b - b.mean()
            found[i, j] = (a @ b) / (np.sqrt(a @ a) * np.sqrt(b @ b))
    return np.where(usable, np.round(np.clip(found, -1, 1), 6) + 0.0, -np.inf), n.astype("int64")


def _best(names, others, found, common, partners: int) -> pd.DataFrame:
    """The best partners of each name; ``others`` are sorted, so a stable sort settles ties."""
    top = np.argsort(-found, axis=1, kind="stable")[:, :partners]
    row, column = np.repeat(np.arange(len(names)), top.shape[1]), top.ravel()
    known = np.isfinite(found[row, column])
    row, column = row[known], column[known]
    return pd.DataFrame(
        {"symbol": names[row], "other_symbol": others[column], "correlation": found[row, column], "common_days": common[row, column]}
    )
