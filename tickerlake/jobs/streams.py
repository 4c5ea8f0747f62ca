"""Streaming jobs: landed responses, the SQL log and price requests read as streams.

Each job drains what has arrived and keeps its progress in the warehouse folder
it is given: called again with that folder it goes on where it stopped. Without
a folder it starts a new warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.jobs import common
from tickerlake.operators import audit, lookups
from tickerlake.plans.loads import run_full_load
from tickerlake.sources import landing
from tickerlake.streaming.deliveries import read_latest, run_delivery_stream, stream_checkpoint
from tickerlake.streaming.exactly_once import read_result, run_keyed_stream


def delivery_stream_upsert(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Drain the landed responses as a stream into the warehouse; returns the fact table."""
    wh = common.new_warehouse(spark, "delivery-stream", warehouse)
    stream = landing.stream_table(spark, root, "bar_deliveries")
    run_delivery_stream(stream, wh, common.universe(spark, root), stream_checkpoint(wh, "deliveries"))
    return wh.facts()


def stream_latest_bar(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Drain the landed responses as a stream, keeping each symbol's most recent loaded bar."""
    wh = common.new_warehouse(spark, "latest-bar-stream", warehouse)
    stream = landing.stream_table(spark, root, "bar_deliveries")
    run_delivery_stream(stream, wh, common.universe(spark, root), stream_checkpoint(wh, "deliveries"), track_latest=True)
    return read_latest(spark, wh)


def stream_sql_audit(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Audit the SQL log as a stream: one verdict per statement, never repeated."""
    wh = common.new_warehouse(spark, "sql-audit-stream", warehouse)
    stream = landing.stream_table(spark, root, "sql_statements")
    out = wh.path("sql_verdicts")
    run_keyed_stream(stream, "stmt_id", audit.sql_log_audit, out, stream_checkpoint(wh, "sql_statements"))
    return read_result(spark, out)


def stream_request_answers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Answer price look-ups as they stream in, against a warehouse loaded once."""
    wh = common.new_warehouse(spark, "request-stream", warehouse)
    run_full_load(spark, wh, common.deliveries(spark, root), common.universe(spark, root), common.FULL_BUILD_RUN_TS)
    facts, tickers = wh.facts(), wh.tickers()
    stream = landing.stream_table(spark, root, "price_requests")
    out = wh.path("price_answers")

    def answer(batch: DataFrame) -> DataFrame:
        return lookups.price_request_answers(batch, facts, tickers)

    run_keyed_stream(stream, "request_id", answer, out, stream_checkpoint(wh, "price_requests"))
    return read_result(spark, out)
