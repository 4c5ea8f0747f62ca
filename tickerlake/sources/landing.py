"""Readers for the landing tables, always with explicit schemas.

A landing folder holds one Parquet table per source: ``bar_deliveries``,
``ticker_universe``, ``sector_assignments``, ``sql_statements`` and
``price_requests``. Each reader takes the folder as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerlake import schemas
from tickerlake.session import join_path, local_path

LANDING_TABLES: dict[str, StructType] = {
    "bar_deliveries": schemas.BAR_DELIVERIES,
    "ticker_universe": schemas.TICKER_UNIVERSE,
    "sector_assignments": schemas.SECTOR_ASSIGNMENTS,
    "sql_statements": schemas.SQL_STATEMENTS,
    "price_requests": schemas.PRICE_REQUESTS,
}


def table_path(root: str, name: str) -> str:
    """Location of one landing table under ``root``."""
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    return spark.read.schema(LANDING_TABLES[name]).parquet(table_path(root, name))


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_deliveries")


def read_universe(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticker_universe")


def read_sector_assignments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sector_assignments")


def read_statements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sql_statements")


def read_price_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_requests")


def stream_table(spark: SparkSession, root: str, name: str, max_bytes_per_trigger: int = 8 << 30) -> DataFrame:
    """Read one landing table as a stream of newly landed files.

    A micro-batch takes files up to a size, not a number of them: each has a
    fixed cost, and an upsert rewrites the months that it touches, so a backlog
    of many small files must not become as many micro-batches.

    A table stored as a folder of part files streams from that folder; a
    table stored as a single file streams from the landing folder with a
    file-name filter, since a stream source reads folders.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(LANDING_TABLES[name]).option("maxBytesPerTrigger", max_bytes_per_trigger)
    local = local_path(path)
    if local is not None and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
