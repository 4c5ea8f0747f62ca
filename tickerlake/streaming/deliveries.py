"""Streaming upserts of landed responses into the warehouse.

Each micro-batch is applied with :func:`tickerlake.plans.replay.apply_responses`,
whose per-key merge is idempotent and order-free. With the stream's checkpoint,
a restart resumes from the last committed batch; a batch that ran but was not
committed runs again and changes nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickerlake.operators.normalize import bar_date_normalize
from tickerlake.plans.replay import apply_responses
from tickerlake.session import join_path
from tickerlake.sources.warehouse import Warehouse, periods_of


def latest_per_symbol(facts: DataFrame) -> DataFrame:
    """Each symbol's fact row with the greatest date."""
    agg = facts.groupBy("symbol").agg(F.max_by(F.struct("date", "close_price", "volume"), F.col("date")).alias("b"))
    return agg.select("symbol", "b.date", "b.close_price", "b.volume")


def run_delivery_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    universe: DataFrame,
    checkpoint_location: str,
    track_latest: bool = False,
) -> None:
    """Drain the stream of landed responses into the warehouse (available-now trigger).

    With ``track_latest`` the job also keeps a per-symbol table of the most
    recent loaded bar, updated for the symbols each micro-batch touches.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        years = apply_responses(warehouse, batch, universe, f"batch-{batch_id}")
        if track_latest and years:
            update_latest(warehouse, batch, batch_id)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_path(warehouse: Warehouse) -> str:
    return warehouse.path("latest_bar")


def _latest_versions(warehouse: Warehouse) -> DataFrame:
    """All versions of the latest-bar table; a version without bars has no rows."""
    schema = latest_per_symbol(warehouse.facts()).schema
    schema = StructType([*schema.fields, StructField("version", LongType())])
    return warehouse.spark.read.schema(schema).parquet(latest_path(warehouse))


def update_latest(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Bring the latest-bar table in line with the facts after the landed rows of ``batch`` were applied.

    Only the months that the batch has bars for are read, and only for its
    symbols: a symbol's latest bar is the later one of the known bar and those.
    Older months are read just for symbols that lost their latest bar, as happens
    when a new response contradicts itself.

    The table is versioned by batch id; readers take the highest version.
    """
    rows = bar_date_normalize(batch).where(F.col("symbol").isNotNull() & F.col("bar_date").isNotNull())
    touched, periods = rows.select("symbol").distinct(), periods_of(rows, "bar_date")
    fresh = latest_per_symbol(warehouse.facts(periods).join(touched, "symbol", "left_semi"))
    try:
        old = _latest_versions(warehouse)
        old.schema
        current = old.agg(F.max("version").alias("v")).collect()[0]["v"]
        old = old.where(F.col("version") == current).drop("version")
        in_periods = (F.year("date") * 100 + F.month("date")).isin([year * 100 + month for year, month in periods])
        reread = old.where(in_periods).join(touched, "symbol", "left_semi")
        newest = fresh.select("symbol", F.col("date").alias("newest"))
        lost = reread.join(newest, "symbol", "left").where(F.coalesce(F.col("newest") < F.col("date"), F.lit(True)))
        lost = lost.select("symbol").checkpoint(eager=True)
        known = old.join(reread.select("symbol"), "symbol", "left_anti").unionByName(fresh)
        if not lost.isEmpty():
            known = known.unionByName(latest_per_symbol(warehouse.facts().join(lost, "symbol", "left_semi")))
        merged = latest_per_symbol(known)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        merged = fresh
    merged = merged.checkpoint(eager=True)
    (
        merged.withColumn("version", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(latest_path(warehouse))
    )


def read_latest(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    df = _latest_versions(warehouse)
    current = df.agg(F.max("version").alias("v")).collect()[0]["v"]
    return df.where(F.col("version") == current).drop("version")


def stream_checkpoint(warehouse: Warehouse, name: str) -> str:
    return join_path(warehouse.root, "_streams", name)

