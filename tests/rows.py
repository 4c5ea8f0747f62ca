"""Small hand-built inputs for the tests. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

from tickerlake import schemas

_ids = itertools.count(1)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def bar(symbol, day, o, h, lo, c, v, delivery_id=None, fetched_at="2024-06-01 18:00:00", datetime_=None):
    """One landed row; ``day`` goes to Date unless ``datetime_`` is given."""
    return (
        delivery_id if delivery_id is not None else next(_ids),
        ts(fetched_at),
        symbol,
        d(day) if day else None,
        ts(datetime_) if datetime_ else None,
        None if o is None else float(o),
        None if h is None else float(h),
        None if lo is None else float(lo),
        None if c is None else float(c),
        None if v is None else float(v),
    )


def deliveries(spark, rows):
    return spark.createDataFrame(rows, schemas.BAR_DELIVERIES)


def universe(spark, pairs):
    return spark.createDataFrame(pairs, schemas.TICKER_UNIVERSE)


DEFAULT_UNIVERSE = [
    ("NVDA", "NVIDIA"),
    ("AAPL", "Apple"),
    ("MSFT", "Microsoft"),
    ("BTC-USD", "Bitcoin"),
    ("SPY", "SP500_ETF"),
]
