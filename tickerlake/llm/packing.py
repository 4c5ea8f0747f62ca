"""Pack tokenised documents into fixed-length training sequences.

Only the number of pieces of each length matters for the packing, so the
instance is a histogram with at most one entry per length, whatever the size
of the corpus. Pieces that provably belong together in some optimal packing are
fixed first (Martello and Toth's dominance criterion); best fit packs the rest.
Spark then hands each piece its place by its rank among the pieces of equal
length.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.tables import annotate_texts, write_once
from tickerlake.llm.tokens import ByteBpe, tokenizer_path

END_ID = 0
# Pieces of one length are ranked in this many lots, so that a very common
# length is spread over as many tasks.
LOTS = 1024

Bins = list[tuple[int, list[tuple[int, int]]]]


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity``.

    One row per piece: the id column, ``piece``, ``start`` (the document's ids
    before it), ``length`` and ``ids`` (unsigned 32-bit, little-endian). Every
    document ends with id 0, so a null or empty text is one piece of one id.
    All pieces of a cut document are full but the first.
    """
    piece = T.StructType([T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def start():
        encoder = ByteBpe(tokenizer)

        def annotate(texts: pa.Array):
            out = []
            for text in texts.to_pylist():
                ids = np.append(encoder.ids(text or ""), np.uint32(END_ID)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                cuts = cuts if len(ids) > capacity else [0, len(ids)]
                out.append([{"start": a, "ids": ids[a:b].tobytes()} for a, b in zip(cuts, cuts[1:])])
            return [pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("ids", pa.binary())])))]

        return annotate

    cut = annotate_texts(docs, start, [T.StructField("__pieces", T.ArrayType(piece))], text_col, [id_col])
    cut = cut.select(id_col, F.posexplode("__pieces").alias("piece", "cut"))
    return cut.select(
        id_col, "piece", "cut.start", (F.length("cut.ids") / 4).cast("long").alias("length"), F.col("cut.ids").alias("ids")
    )


def reduce_by_dominance(counts: list[int]) -> Bins:
    """Take out groups of at most two pieces that some optimal packing has as a sequence.

    ``counts[n]`` is the number of pieces of length ``n`` and is lowered in
    place; the capacity is the last index. For a piece, longest first, let
    ``mate`` be the longest other piece that fits beside it. The pair dominates
    every other filling if nothing else fits, if it fills the sequence, if no
    two other pieces fit, or if at most two fit and no two of them are longer
    together than ``mate``: what the mate replaces then fits where it was.
    """
    capacity, bins = len(counts) - 1, []
    present = [n for n in range(1, capacity + 1) if counts[n]]
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            others = [n for n in present if counts[n]]
            space = capacity - length
            at = bisect_right(others, space)
            if not at:
                times = counts[length] + 1
                counts[length] = 0
                bins.append((times, [(length, 1)]))
                break
            mate = others[at - 1]
            if mate != space and not _mate_dominates(counts, others[:at], mate, space):
                counts[length] += 1
                break
            if mate == length:
                times = (counts[length] + 1) // 2
                counts[length] += 1 - 2 * times
                bins.append((times, [(length, 2)]))
            else:
                times = min(counts[length] + 1, counts[mate])
                counts[length] += 1 - times
                counts[mate] -= times
                bins.append((times, [(length, 1), (mate, 1)]))
    return bins


def _mate_dominates(counts: list[int], fitting: list[int], mate: int, space: int) -> bool:
    smallest: list[int] = []
    for n in fitting:
        smallest += [n] * min(counts[n], 3 - len(smallest))
        if len(smallest) == 3:
            break
    if len(smallest) < 2 or sum(smallest[:2]) > space:
        return True
    if len(smallest) == 3 and sum(smallest) <= space:
        return False
    best = 0
    for n in fitting:
        other = bisect_right(fitting, space - n) - 1
        if other >= 0 and fitting[other] == n and counts[n] < 2:
            other -= 1
        if other >= 0:
            best = max(best, n + fitting[other])
    return best <= mate


def best_fit(counts: list[int]) -> Bins:
    """Best-fit decreasing over a histogram: equal sequences are filled together."""
    capacity = len(counts) - 1
    # By free space: (how many sequences, their filling as a linked list).
    free: list[list[tuple[int, tuple | None]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        left, space = counts[length], length
        while left:
            while space < capacity and not free[space]:
                space += 1
            times, filling = free[space].pop() if free[space] else (left, None)
            each = min(space // length, left)
            filled = min(times, left // each)
            if times > filled and filling is not None:
                free[space].append((times - filled, filling))
            free[space - each * length].append((filled, (filling, length, each)))
            left -= filled * each
    bins: Bins = []
    for times, filling in (entry for entries in free for entry in entries):
        lengths = []
        while filling:
            filling, length, each = filling
            lengths.append((length, each))
        bins.append((times, lengths[::-1]))
    return bins


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, by rank.

    Rows of (length, first rank, rank after the last, pieces in each sequence,
    first sequence, offset of the first piece in it).
    """
    counts = [histogram.get(n, 0) for n in range(capacity + 1)]
    rank, sequence, rows = [0] * (capacity + 1), 0, []
    for times, lengths in reduce_by_dominance(counts) + best_fit(counts):
        offset = 0
        for length, each in lengths:
            rows.append((length, rank[length], rank[length] + times * each, each, sequence, offset))
            rank[length] += times * each
            offset += each * length
        sequence += times
    return rows


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``.

    Offsets are gapless from 0 in each sequence. All other columns are kept;
    existing ones named ``sequence_id`` or ``offset`` are replaced. An empty
    table stays empty.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    at = F.monotonically_increasing_id()
    pieces = write_once(pieces.select(*kept, at.alias("__at"), F.pmod(F.xxhash64(at), F.lit(LOTS)).alias("__lot")), "pieces")
    lots = pieces.groupBy("length", "__lot").agg(F.count("*").alias("n"))
    lots = write_once(lots, "piece-lengths")
    histogram = {int(n): count for n, count in lots.groupBy("length").agg(F.sum("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(histogram, capacity),
        "length long, low long, high long, each long, first_sequence long, first_offset long",
    )
    in_order = Window.partitionBy("length").orderBy("__lot").rowsBetween(Window.unboundedPreceding, -1)
    before = lots.select("length", "__lot", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before"))
    ranked = pieces.withColumn("__rank", F.row_number().over(Window.partitionBy("length", "__lot").orderBy("__at")) - 1)
    ranked = ranked.join(before, ["length", "__lot"]).withColumn("__rank", F.col("__rank") + F.col("before"))
    # The plan's size depends on the capacity alone, not on the number of pieces.
    placed = ranked.join(F.broadcast(plan), "length").where("__rank >= low and __rank < high")
    step = F.col("__rank") - F.col("low")
    return placed.select(
        *kept,
        (F.col("first_sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + step % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """Tokenise, cut and pack documents; token ids are replaced by their crc32.

    One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. A loader that tokenises a document again
    finds every piece by start and length and can verify it. Use
    ``token_pieces`` and ``pack_pieces`` to carry the ids themselves.
    """
    pieces = token_pieces(docs, tokenizer, capacity, id_col).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All of ``documents`` packed into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))
