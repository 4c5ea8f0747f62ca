"""Calling an external bar provider for every planned symbol, in parallel.

The plan is a DataFrame with one row per symbol and its ISO date window
(``symbol``, ``from_text``, ``until_text``; the end is exclusive). Executors
call the caller-supplied ``fetch(symbol, from_text, until_text)`` inside
``mapInPandas``; a call that raises or returns nothing yields no bars and one
outcome row saying so, and the other symbols carry on.

The result is checkpointed before it is split into bars and outcomes, so each
symbol is fetched exactly once even though two DataFrames are read from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.bars import bar_date
from tickerlake.session import ship_package

FETCH_SCHEMA = (
    "kind string, symbol string, Date date, Datetime timestamp_ntz, Open double, High double, "
    "Low double, Close double, Volume double, status string, error string, bars bigint"
)
_BAR_COLUMNS = ["Date", "Datetime", "Open", "High", "Low", "Close", "Volume"]


class FetchResult(NamedTuple):
    bars: DataFrame
    outcomes: DataFrame


def _outcome(symbol: str, status: str, error: str | None, bars: int) -> dict:
    row = {c: None for c in _BAR_COLUMNS}
    row.update(kind="outcome", symbol=symbol, status=status, error=error, bars=bars)
    return row


def _typed(frame: pd.DataFrame) -> pd.DataFrame:
    """Give a provider batch the fetch schema's types, whatever the provider returned.

    A zone-aware ``Datetime`` keeps its wall-clock time in its own zone, so
    its calendar date is the exchange's date.
    """
    stamps = pd.to_datetime(frame["Datetime"], errors="coerce")
    if getattr(stamps.dt, "tz", None) is not None:
        stamps = stamps.dt.tz_localize(None)
    days = pd.to_datetime(frame["Date"], errors="coerce")
    if getattr(days.dt, "tz", None) is not None:
        days = days.dt.tz_localize(None)
    out = frame.copy()
    out["Datetime"] = stamps.astype("datetime64[us]")
    out["Date"] = [d.date() if pd.notna(d) else None for d in days]
    for c in ("Open", "High", "Low", "Close", "Volume"):
        out[c] = pd.to_numeric(frame[c], errors="coerce").astype("float64")
    out["bars"] = pd.array(frame["bars"], dtype="Int64")
    for c in ("kind", "symbol", "status", "error"):
        out[c] = frame[c].astype(object).where(frame[c].notna(), None)
    return out


def _batch(frame: pd.DataFrame) -> pd.DataFrame:
    return _typed(frame[["kind", "symbol", *_BAR_COLUMNS, "status", "error", "bars"]])


def _call_all(fetch: Callable[[str, str, str], pd.DataFrame]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for plan in batches:
            outcomes = []
            for symbol, start, end in zip(plan["symbol"], plan["from_text"], plan["until_text"]):
                try:
                    got = fetch(symbol, start, end)
                except Exception as err:
                    outcomes.append(_outcome(symbol, "error", f"{type(err).__name__}: {err}", 0))
                    continue
                if got is None or len(got) == 0:
                    outcomes.append(_outcome(symbol, "empty", None, 0))
                    continue
                yield _batch(got.reindex(columns=_BAR_COLUMNS).assign(kind="bar", symbol=symbol, status=None, error=None, bars=None))
                outcomes.append(_outcome(symbol, "ok", None, len(got)))
            if outcomes:
                yield _batch(pd.DataFrame(outcomes))

    return run


def fetch_bars(plan: DataFrame, fetch: Callable[[str, str, str], pd.DataFrame], partitions: int | None = None) -> FetchResult:
    """Fetch every planned symbol's bars; returns raw bars and one outcome row per symbol.

    The symbols are dealt over ``partitions`` tasks (by default as many as a
    shuffle has), and a task holds the bars of one symbol at a time. They are
    dealt in turn, not by symbol: a plan that a join has just dealt by symbol
    would keep the join's tasks, which Spark merges into one when rows are few.
    """
    ship_package(plan.sparkSession, "tickerlake")
    owner = (getattr(fetch, "__module__", None) or type(fetch).__module__).split(".")[0]
    if owner not in ("tickerlake", "builtins", "__main__"):
        ship_package(plan.sparkSession, owner)
    partitions = partitions or int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    calls = plan.select("symbol", "from_text", "until_text").repartition(partitions)
    fetched = calls.mapInPandas(_call_all(fetch), FETCH_SCHEMA)
    fetched = fetched.checkpoint(eager=True)
    bars = fetched.where(F.col("kind") == "bar").select(
        "symbol", bar_date(F.col("Date"), F.col("Datetime")).alias("date"), "Open", "High", "Low", "Close", "Volume"
    )
    outcomes = fetched.where(F.col("kind") == "outcome").select("symbol", "status", "error", "bars")
    return FetchResult(bars, outcomes)
