"""Exact top-k search by inner product over length buckets.

Vectors are grouped by length, longest first, and split into blocks of bounded
size. A query's k-th best score among the longest vectors is its threshold.
Divided by the query's length and a block's longest vector it becomes a local
cosine threshold: above 1 the block is skipped; a high one prunes candidates by
their coordinate at the query's largest component, a low one by length. Inner
products of the rest are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.tables import write_once
from tickerlake.session import ship_package

BLOCK = 8192
LENGTH_CLASSES = 32
# From this local cosine on, one coordinate tells more than the length.
COORDINATE_COSINE = 0.6
_SLACK = 1e-9


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Whole-number vectors as rows; shorter ones are filled with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors.to_pylist()):
        out[row, : len(vector)] = vector
    return out


def _products(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles while every partial sum is below 2**53, else in whole numbers."""
    bound = np.abs(query).max(initial=0) * np.abs(candidates).max(initial=0) * max(len(query), 1)
    if bound < 2**53:
        return (candidates @ query).astype(np.int64)
    exact = [int(x) for x in query]
    return np.array([sum(a * int(b) for a, b in zip(exact, row)) for row in candidates], np.int64)


def _best(query_id, query, length, threshold, ids, vectors, lengths, k) -> tuple[np.ndarray, np.ndarray]:
    """Up to k best candidates of a block that reach the threshold; candidates are sorted by length, longest first."""
    chosen = slice(None)
    if threshold > -np.inf and length > 0 and len(ids):
        cosine = threshold / (length * max(lengths[0], _SLACK))
        if cosine > 1 + _SLACK:
            return ids[:0], ids[:0]
        if cosine >= COORDINATE_COSINE:
            top = int(np.abs(query).argmax())
            own = query[top] / length
            theirs = np.clip(vectors[:, top] / np.maximum(lengths, _SLACK), -1, 1)
            most = own * theirs + np.sqrt(max(0, 1 - own * own)) * np.sqrt(1 - theirs * theirs)
            chosen = np.flatnonzero(most * lengths * length >= threshold - _SLACK * max(1, abs(threshold)))
        elif cosine > 0:
            chosen = slice(0, int(np.searchsorted(-lengths, -threshold / length * (1 - _SLACK), side="right")))
    ids, scores = ids[chosen], _products(query, vectors[chosen])
    fits = (ids != query_id) & (scores >= threshold)
    ids, scores = ids[fits], scores[fits]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query its k vectors with the highest inner product.

    Both tables have ``vec_id`` (long) and ``vector`` (an array of whole
    numbers). Returns query_id, ``rank`` from 1, vec_id and score; ties go to
    the smaller vec_id. A query never finds rows with its own id, and finds
    fewer than k where there are fewer. Rows with a null id or vector take no
    part. Shorter vectors count as filled with zeros. Empty tables give an
    empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = (_measured(df) for df in (vectors, queries))
    vectors = write_once(vectors, "vectors")
    steps = [i / LENGTH_CLASSES for i in range(1, LENGTH_CLASSES)]
    cuts = sorted(set(vectors.approxQuantile("length", steps, 0.002))) if not vectors.isEmpty() else []
    classed = vectors.withColumn("class", F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c > F.col("length"))) if cuts else F.lit(0))
    sizes = classed.groupBy("class").agg(F.ceil(F.count("*") / BLOCK).alias("lots"))
    blocks = classed.join(F.broadcast(sizes), "class")  # one row per length class
    # Neighbouring classes share a block until it is full, so few small blocks arise.
    blocks = blocks.withColumn("lot", F.pmod(F.xxhash64("vec_id", "vector"), "lots"))
    counts = blocks.groupBy("class", "lot").agg(F.count("*").alias("n"), F.max("length").alias("longest"))
    running = F.sum("n").over(Window.orderBy("class", "lot"))  # one row per block
    counts = write_once(counts.withColumn("block", F.floor((running - 1) / BLOCK)), "blocks")
    blocks = write_once(blocks.join(counts.select("class", "lot", "block"), ["class", "lot"]).select("vec_id", "vector", "length", "block"), "blocked-vectors")
    longest = counts.groupBy("block").agg(F.max("longest").alias("longest"))
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    query_lots = max(1, -(-queries.count() // BLOCK))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        found = found.sort_by([("length", "descending")])
        ids, lengths = found["vec_id"].to_numpy(), found["length"].to_numpy()
        matrix, wanted = _matrix(found["vector"], width), _matrix(asked["vector"], width)
        out = []
        for row, (query_id, length, least) in enumerate(zip(*(asked[c].to_pylist() for c in ("query_id", "length", "least")))):
            least = -np.inf if least is None else least
            near, scores = _best(query_id, wanted[row], length, least, ids, matrix, lengths, k)
            out.append((np.full(len(near), query_id), near, scores))
        columns = [np.concatenate([np.zeros(0, np.int64), *(part[i] for part in out)]).astype(np.int64) for i in range(3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    def against(chosen: DataFrame, asked: DataFrame) -> DataFrame:
        """Search the given (block, query) rows; a task holds one block and one lot of queries."""
        lots = F.explode(F.sequence(F.lit(0), F.lit(query_lots - 1)))
        left = chosen.withColumn("lot", lots)
        right = asked.withColumn("lot", F.pmod(F.xxhash64("query_id"), F.lit(query_lots)).cast("int"))
        grouped = left.groupBy("block", "lot").cogroup(right.groupBy("block", "lot"))
        return write_once(grouped.applyInArrow(search, "query_id long, vec_id long, score long"), "found")

    asked = queries.select(F.col("vec_id").alias("query_id"), "vector", "length")
    first = against(blocks.where("block = 0"), asked.withColumns({"least": F.lit(None).cast("double"), "block": F.lit(0).cast("long")}))
    least = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    open_blocks = asked.join(least, "query_id", "left").withColumn("block", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(max(1, (longest.agg(F.max("block")).first()[0] or 0))).cast("long"))))
    open_blocks = open_blocks.join(longest, "block").where("least is null or least <= length * longest * (1 + 1e-9)").drop("longest")
    found = first.union(against(blocks.where("block > 0"), open_blocks))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _measured(vectors: DataFrame) -> DataFrame:
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return vectors.where("vec_id is not null and vector is not null").select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), F.sqrt(squares).alias("length")
    )


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vector`` = floor(scale * component) for embeddings whose components are all finite."""
    doubles = F.col("embedding").cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(doubles.isNotNull() & finite).select(
        "vec_id", F.transform(doubles, lambda x: F.floor(x * F.lit(scale))).alias("vector")
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth row of ``embeddings``."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
