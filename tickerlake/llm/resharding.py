"""Move a corpus from its old shards into new ones of given capacities, moving the fewest bytes.

Shards are the nodes of a flow network: bytes that stay cost nothing, bytes that
move to another shard cost one each. Old shards keep what fits into the new
shard they become; what is left over flows to shards with room. Each flow is a
block of consecutive rows of an old shard.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.tables import write_once
from tickerlake.session import new_run_dir

# Rows of an old shard are placed in lots, so one large shard is many tasks.
LOTS = 256
# Large rows are placed first; smaller ones then even out what those left uneven.
SIZE_QUANTILES = (0.9, 0.5, 0.1)


def plan_transfers(sizes: dict[str, int], capacities: list[int]) -> list[tuple[str, int, int]]:
    """(old shard, new shard, bytes) with the fewest bytes moved; capacities must hold all bytes.

    Keeping the largest old shards in the largest new ones keeps the most bytes
    in place. All other arcs cost the same per byte, so any way to fill the room
    left is a minimum-cost flow; going through both in order needs the fewest
    blocks.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ValueError("the new shards are too small")
    old = sorted(sizes, key=lambda name: (-sizes[name], name))
    new = sorted(range(len(capacities)), key=lambda shard: (-capacities[shard], shard))
    left, room, flows = dict(sizes), list(capacities), []
    for name, shard in zip(old, new):
        flows.append((name, shard, min(left[name], room[shard])))
        left[name] -= flows[-1][2]
        room[shard] -= flows[-1][2]
    targets = iter(new)
    shard = next(targets, None)
    for name in old:
        while left[name]:
            while not room[shard]:
                shard = next(targets)
            flows.append((name, shard, min(left[name], room[shard])))
            left[name] -= flows[-1][2]
            room[shard] -= flows[-1][2]
    return [flow for flow in flows if flow[2]]


def share_out(room: dict[str, dict[int, int]], sizes: dict[str, int], level: int) -> list[tuple[str, int, int, float, float]]:
    """Cut ``sizes`` bytes of every old shard in proportion to the room that its blocks have left.

    Rows of (old shard, level, new shard, first byte, end); the last block of an old shard has no end.
    """
    out = []
    for old, blocks in room.items():
        whole, at = sum(max(0, left) for left in blocks.values()), 0.0
        for to, left in blocks.items():
            end = at + sizes[old] * (max(0, left) / whole if whole else 1 / len(blocks))
            out.append((old, level, to, at, end))
            at = end
        out[-1] = (*out[-1][:4], float("inf"))
    return out


def reshard(docs: DataFrame, shards: int, old_shard: str = "old_shard", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rewrite documents into ``shards`` shards of near equal size and return them as read back.

    A row's size is its text's UTF-8 bytes plus 1 (null: 1). All columns but
    ``old_shard`` are kept; ``size``, ``shard`` and ``slot`` (gapless from 0 in
    each shard) are added and replace columns of these names. Repeated rows are
    rows of their own, a null old shard is a shard, an empty table stays empty.
    A shard whose rows all stay, and which gets no others, is not rewritten.
    """
    kept = [c for c in docs.columns if c.lower() not in (old_shard.lower(), "size", "shard", "slot")]
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    docs = docs.select(*kept, F.coalesce(F.col(old_shard).cast("string"), F.lit("")).alias("__old"), size.alias("size"))
    row_hash = F.xxhash64(id_col, text_col)
    docs = docs.withColumns({"__hash": row_hash, "__lot": F.pmod(row_hash, F.lit(LOTS))})
    narrow = write_once(docs.select("__old", "size", "__hash", "__lot"), "row-sizes")
    sizes = {row[0]: row[1] for row in narrow.groupBy("__old").agg(F.sum("size")).collect()}
    total = sum(sizes.values())
    capacities = [total // shards + (k < total % shards) for k in range(shards)]
    room: dict[str, dict[int, int]] = {}  # bytes left in the blocks of each old shard
    for old, to, flow in plan_transfers(sizes, capacities):
        room.setdefault(old, {})[to] = flow
    limits = sorted({int(x) for x in narrow.approxQuantile("size", list(SIZE_QUANTILES), 0.01)}, reverse=True) if total else []
    level = sum((F.when(F.col("size") <= limit, 1).otherwise(0) for limit in limits), F.lit(0))
    narrow, docs = narrow.withColumn("__level", level), docs.withColumn("__level", level)
    lots = narrow.groupBy("__old", "__level", "__lot").agg(F.sum("size").alias("bytes"))
    before = Window.partitionBy("__old", "__level").orderBy("__lot").rowsBetween(Window.unboundedPreceding, -1)
    lots = write_once(lots.withColumn("before", F.coalesce(F.sum("bytes").over(before), F.lit(0))), "lot-sizes")
    weights = {(row[0], row[1]): row[2] for row in lots.groupBy("__old", "__level").agg(F.sum("bytes")).collect()}
    plan, spark = [], docs.sparkSession
    for step in range(len(limits) + 1):
        # The bytes of this size class are shared out in proportion to the room each block has left.
        fresh = share_out(room, {old: weights.get((old, step), 0) for old in room}, step)
        plan += fresh
        if step < len(limits):
            placed = _place(narrow.where(F.col("__level") == step), lots, _frame(spark, fresh))
            for row in placed.groupBy("__old", "shard").agg(F.sum("size")).collect():
                room[row[0]][row[1]] -= row[2]
    blocks = _frame(spark, plan)
    groups = ["shard", "__old", "__level", "__lot"]
    rows = _place(narrow, lots, blocks).groupBy(groups).agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("shard").orderBy(*groups[1:]).rowsBetween(Window.unboundedPreceding, -1)
    rows = write_once(rows.withColumn("ahead", F.coalesce(F.sum("n").over(ahead), F.lit(0))), "slots").drop("n")
    placed = _place(docs, lots, blocks).join(rows, groups)
    own = Window.partitionBy("__old", "__level", "__lot", "shard").orderBy("__hash", "size")
    placed = placed.withColumn("slot", F.row_number().over(own) - 1 + F.col("ahead"))
    sources = Counter(to for blocks in room.values() for to in blocks)
    still = [to for blocks in room.values() if len(blocks) == 1 for to in blocks if sources[to] == 1]
    placed = placed.select(*kept, "size", "slot", "shard")
    folder = new_run_dir(spark, "shards")
    placed.where(~F.col("shard").isin(still)).write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(placed.schema).parquet(folder)
    return written.union(placed.where(F.col("shard").isin(still))) if still else written


def _frame(spark: SparkSession, blocks: list[tuple]) -> DataFrame:
    """Blocks as a table: one row per flow and size class."""
    return spark.createDataFrame(blocks, "__old string, __level int, shard int, low double, high double")


def _place(rows: DataFrame, lots: DataFrame, blocks: DataFrame) -> DataFrame:
    """Give each row the new shard of the block in which its middle byte lies."""
    keys = ["__old", "__level", "__lot"]
    order = Window.partitionBy(*keys).orderBy("__hash", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__end", F.sum("size").over(order)).join(lots.select(*keys, "before"), keys)
    rows = rows.withColumn("__middle", F.col("before") + F.col("__end") - F.col("size") / 2)
    return rows.join(blocks, ["__old", "__level"]).where("__middle >= low and __middle < high")


def resharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` moved from the files they are in to eight shards of near equal bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", F.col("_metadata.file_path").alias("old_shard"))
    return reshard(docs, 8).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
