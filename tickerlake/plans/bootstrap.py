"""Create or reset the warehouse's tables and seed its calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerlake.functions.dates import default_calendar
from tickerlake.operators.merge import insert_missing
from tickerlake.sources.warehouse import CALENDAR, FACTS, TICKERS, Warehouse


def _row_counts(warehouse: Warehouse) -> dict[str, int | None]:
    """Rows of each table; None where the table does not exist."""
    readers = {TICKERS: warehouse.tickers, CALENDAR: warehouse.calendar, FACTS: warehouse.facts}
    return {name: read().count() if warehouse.exists(name) else None for name, read in readers.items()}


def bootstrap(warehouse: Warehouse, version: int, reset: bool = False) -> DataFrame:
    """Make sure that the three tables exist; returns each table's rows before and after.

    Without ``reset`` stored rows stay as they are and missing tables and
    missing days of the default calendar are added, so a second call changes
    nothing. With it all three tables start anew. ``version`` must be above
    those written before.
    """
    before = _row_counts(warehouse)
    warehouse.create(version, reset)
    if before[CALENDAR] is not None and not reset:
        whole = insert_missing(warehouse.calendar(), default_calendar(warehouse.spark), ["date"])
        if whole.count() > before[CALENDAR]:
            warehouse.write_calendar(whole, version)
    after = _row_counts(warehouse)
    rows = [(name, before[name], after[name]) for name in (TICKERS, CALENDAR, FACTS)]
    return warehouse.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")
