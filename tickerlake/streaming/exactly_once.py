"""Keyed, exactly-once result tables fed by a stream.

Each micro-batch's result is written to its own folder named by the batch id,
with overwrite, so a batch that ran but was not committed before a restart is
rewritten, not appended twice. A micro-batch leaves out the keys that earlier
batches have results for, so the result table itself is the memory of what was
seen. Together with the checkpoint, a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import join_path


def run_keyed_stream(
    stream: DataFrame,
    key: str,
    compute: Callable[[DataFrame], DataFrame],
    result_path: str,
    checkpoint_location: str,
) -> None:
    """Drain ``stream`` (available-now trigger), writing ``compute(rows)`` once per key.

    ``compute`` must return a row with the key for every row it is given.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Texts are small but take long to judge, so they are dealt over all partitions, however few bytes they have.
        partitions = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        batch = batch.repartition(partitions, key).dropDuplicates([key])
        if batch_id:
            earlier = batch.sparkSession.read.parquet(result_path).where(F.col("batch_id") < batch_id)
            seen = earlier.select(F.col(key).alias("_seen"))
            batch = batch.join(seen, F.col(key).eqNullSafe(F.col("_seen")), "left_anti")
        compute(batch).write.mode("overwrite").parquet(join_path(result_path, f"batch_id={batch_id}"))

    def drain(rows: DataFrame) -> None:
        query = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()
        query.awaitTermination()

    try:
        drain(stream)
    except StreamingQueryException as err:
        if "STATEFUL_OPERATOR_NOT_MATCH" not in str(err):
            raise
        # Checkpoints of earlier releases hold a state of keys, and Spark continues them only with it.
        drain(stream.dropDuplicates([key]))


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The result table without its batch folders' column."""
    return spark.read.parquet(result_path).drop("batch_id")
