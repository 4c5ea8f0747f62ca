"""Replayed and streamed upserts end where one load of all responses ends."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.jobs import common
from tickerlake.operators import load
from tickerlake.plans.replay import apply_responses, replay_in_groups
from tickerlake.session import new_run_dir
from tickerlake.sources.warehouse import Warehouse
from tickerlake.streaming.deliveries import read_latest, run_delivery_stream, stream_checkpoint, latest_per_symbol


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_replay_in_any_grouping_equals_the_full_load(spark, sf0001):
    d, u = common.deliveries(spark, sf0001), common.universe(spark, sf0001)
    expected = _sorted(load.load_facts(d, u))
    by_year = Warehouse(spark, new_run_dir(spark, "test-replay-year"))
    replay_in_groups(by_year, d, u, F.year("fetched_at"))
    assert _sorted(by_year.facts()) == expected
    by_quarter_twice = Warehouse(spark, new_run_dir(spark, "test-replay-twice"))
    replay_in_groups(by_quarter_twice, d, u, F.year("fetched_at") * 10 + F.quarter("fetched_at"))
    apply_responses(by_quarter_twice, d.where(F.year("fetched_at") == 2023), u, "again")
    assert _sorted(by_quarter_twice.facts()) == expected


def test_stream_in_split_out_of_order_files_equals_the_full_load(spark, sf0001):
    d, u = common.deliveries(spark, sf0001), common.universe(spark, sf0001)
    expected = _sorted(load.load_facts(d, u))
    landing = tempfile.mkdtemp(prefix="tickerlake-landing-")
    ids = [r.delivery_id for r in d.select("delivery_id").distinct().collect()]
    random.Random(7).shuffle(ids)
    groups = [ids[i::5] for i in range(5)]
    for n, group in enumerate(groups):
        part = d.where(F.col("delivery_id").isin(group))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"part{n}"))
    files = []
    for n in range(5):
        folder = os.path.join(landing, f"part{n}")
        files += [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]
    stream_dir = os.path.join(landing, "stream")
    os.makedirs(stream_dir)
    for i, f in enumerate(files):
        os.link(f, os.path.join(stream_dir, f"batch-{i}.parquet"))
    wh = Warehouse(spark, new_run_dir(spark, "test-stream"))
    stream = spark.readStream.schema(schemas.BAR_DELIVERIES).option("maxFilesPerTrigger", 1).parquet(stream_dir)
    run_delivery_stream(stream, wh, u, stream_checkpoint(wh, "deliveries"), track_latest=True)
    assert _sorted(wh.facts()) == expected
    assert _sorted(read_latest(spark, wh)) == _sorted(latest_per_symbol(load.load_facts(d, u)))
    restarted = spark.readStream.schema(schemas.BAR_DELIVERIES).option("maxFilesPerTrigger", 1).parquet(stream_dir)
    run_delivery_stream(restarted, wh, u, stream_checkpoint(wh, "deliveries"), track_latest=True)
    assert _sorted(wh.facts()) == expected


def test_keyed_stream_remembers_keys_by_its_results_alone(spark):
    from tickerlake.streaming.exactly_once import read_result, run_keyed_stream

    folder = tempfile.mkdtemp(prefix="tickerlake-keys-")
    landing, out, ckpt = (os.path.join(folder, name) for name in ("landing", "out", "ckpt"))
    for keys in ([1, None, 1], [None, 2, 1]):
        spark.createDataFrame([(k,) for k in keys], "k long").coalesce(1).write.mode("append").parquet(landing)
        run_keyed_stream(spark.readStream.schema("k long").parquet(landing), "k", lambda batch: batch, out, ckpt)
    assert sorted(str(r.k) for r in read_result(spark, out).collect()) == ["1", "2", "None"]
    assert not os.path.exists(os.path.join(ckpt, "state"))


def test_many_small_files_are_one_micro_batch(spark):
    from tickerlake.sources.landing import stream_table

    root = tempfile.mkdtemp(prefix="tickerlake-small-files-")
    # Made-up log entries, one in each file.
    rows = [(n, None, "q", "SELECT max(date) FROM fact_ohlcv") for n in range(4)]
    spark.createDataFrame(rows, schemas.SQL_STATEMENTS).repartition(4).write.parquet(os.path.join(root, "sql_statements.parquet"))
    sizes = []
    query = stream_table(spark, root, "sql_statements").writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    query.option("checkpointLocation", os.path.join(root, "progress")).trigger(availableNow=True).start().awaitTermination()
    assert sizes == [4]
