"""Group documents that are nearly equal by their word shingles.

1. Each text becomes the set of its distinct shingles, as 64-bit hashes. Many
   universal hash functions give the set's minima; bands of minima are hashed
   to bucket keys, and one byte of each minimum forms a short signature.
2. Texts with equal sets are one node from here on.
3. Nodes connected through shared buckets form a family: only within it can
   there be links. Each text travels to its family's task once.
4. In a family, nodes of different components are compared by signature, then
   on their full sets, until nothing more can be linked.
5. A family too large for one task is split into lots. All its nodes first meet
   a few pivots, which link most of a group of near copies; only nodes outside
   the largest component then meet the whole family, lot by lot. No link is
   lost, and nodes already connected are never paired.
6. Alternating large-star and small-star steps turn links into groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.components import connected_components
from tickerlake.llm.tables import annotate_texts, write_once
from tickerlake.llm.words import mix, split_words
from tickerlake.session import ship_package

# 28 bands of 5 minima: a pair at similarity 0.85 shares no band once in 10**7,
# one at 0.8 once in 60,000.
BANDS, BAND_MINIMA = 28, 5
# A pair whose signatures agree in fewer places than this share of the wanted
# similarity is not confirmed: for a pair at 0.8 or more that is 6 standard
# deviations below the expected agreement.
SIGNATURE_MARGIN = 0.21

# A task holds about this many shingles; larger families are split.
LOT_SHINGLES = 2_000_000
PIVOTS = 16

_ODD = np.random.default_rng(5).integers(0, 2**62, BANDS * BAND_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, one after the other, and where each text's begin.

    A text of fewer words than ``size`` has its whole word sequence as its one
    shingle; one without words has none.
    """
    words = split_words(texts)
    counts = np.diff(words.first)
    width = np.minimum(counts, size)
    shingles = np.where(counts > 0, counts - width + 1, 0)
    row = np.repeat(np.arange(len(texts)), shingles)
    starts = np.concatenate([[0], np.cumsum(shingles)])
    at = words.first[:-1][row] + np.arange(len(row)) - starts[row]
    hashes = width[row].astype(np.uint64)
    for step in range(size):
        there = step < width[row]
        word = words.hash[np.where(there, at + step, 0)] if len(words.hash) else hashes
        hashes = np.where(there, mix(hashes + word), hashes)
    order = np.lexsort((hashes, row)) if len(texts) > 1 else np.argsort(hashes)
    hashes, row = hashes[order], row[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    hashes, row = hashes[fresh], row[fresh]
    return hashes, np.searchsorted(row, np.arange(len(texts) + 1))


def _minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over every (non-empty) set: one row per function."""
    out = np.empty((len(_ODD), len(starts)), np.uint64)
    product = np.empty_like(hashes)
    for k, odd in enumerate(_ODD):
        np.multiply(hashes, odd, out=product)
        np.minimum.reduceat(product, starts, out=out[k])
    return out


def signatures(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: set size, a 128-bit key of the set, band keys and signature."""
    fields = [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("signature", T.BinaryType()),
    ]

    def annotate(texts: pa.Array):
        hashes, first = shingle_sets(texts, shingle)
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        keys, bands, marks = ([None] * len(texts) for _ in range(3))
        if len(full):
            starts = first[:-1][full]
            minima = _minima(hashes, starts)
            sums = [np.add.reduceat(mix(hashes * odd), starts) for odd in _ODD[:2]]
            grouped = minima.reshape(BANDS, BAND_MINIMA, len(full))
            band = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(full), 1)
            for k in range(BAND_MINIMA):
                band = mix(band + grouped[:, k])
            band, small = band.T.astype(np.int64), mix(minima).T.astype(np.uint8)
            pair = np.stack(sums, 1)
            for k, row in enumerate(full):
                keys[row], bands[row], marks[row] = pair[k].tobytes(), band[k], small[k].tobytes()
        return [
            pa.array(sizes, pa.int64()),
            pa.array(keys, pa.binary()),
            pa.array(bands, pa.list_(pa.int64())),
            pa.array(marks, pa.binary()),
        ]

    return annotate_texts(docs, lambda: annotate, fields, text_col, [id_col])


def _local_links(table: pa.Table, shingle: int, percent: int) -> list[tuple[int, int]]:
    """Links between the probes and the members of one family, until each component hangs together.

    Probes and members at different components are compared by signature and
    then on their full sets; one confirmed link per pair of components is enough.
    """
    node, group = table["node"].to_numpy(), table["group"].to_numpy()
    probe, member = (np.flatnonzero(table[c].to_numpy()) for c in ("is_probe", "is_member"))
    marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(node), -1)
    hashes, first = shingle_sets(table["text"].combine_chunks(), shingle)
    sizes = np.diff(first)
    unique, place = np.unique(hashes, return_inverse=True)
    own = np.zeros(len(unique), bool)
    group = np.unique(group, return_inverse=True)[1]
    least = (percent / 100 - SIGNATURE_MARGIN) * marks.shape[1]
    links = []
    for p in probe:
        low, high = np.minimum(sizes[p], sizes[member]), np.maximum(sizes[p], sizes[member])
        near = member[(group[member] != group[p]) & (low * 100 >= high * percent)]
        near = near[(marks[near] == marks[p]).sum(1) >= least]
        if not len(near):
            continue
        own[place[first[p] : first[p + 1]]] = True
        for m in near:
            if group[m] == group[p]:
                continue
            shared = np.count_nonzero(own[place[first[m] : first[m + 1]]])
            if shared * 100 >= percent * (sizes[p] + sizes[m] - shared):
                links.append((int(node[p]), int(node[m])))
                group[group == group[m]] = group[p]
        own[place[first[p] : first[p + 1]]] = False
    return links


def _confirmed(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links found in every ``task``, which holds whole families or two lots of a large one."""

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by("family")
        family = table["family"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(family)) + 1), len(family)]
        links = [x for a, b in zip(cuts, cuts[1:]) for x in _local_links(table.slice(a, b - a), shingle, percent)]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return write_once(rows.groupBy("task").applyInArrow(confirm, "a long, b long"), "links")


def _families(nodes: DataFrame) -> DataFrame:
    """Nodes that can have a partner: those connected through shared buckets, with their family."""
    members = nodes.select("node", F.explode("bands").alias("key"))
    buckets = members.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = write_once(members.join(buckets, "key").groupBy("node", "first").agg(F.sum("n").alias("n")), "buckets")
    families = connected_components(shared.select(F.col("node").alias("a"), F.col("first").alias("b")))
    common = shared.groupBy("node").agg(F.sum("n").alias("common"))
    return families.withColumnRenamed("component", "family").join(common, "node")


def _links(nodes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) whose components are those of all pairs at the wanted similarity."""
    families = _families(nodes).join(nodes.select("node", "n_shingles", "signature"), "node")
    texts = texts.join(families.select("node"), "node", "left_semi").dropDuplicates(["node"])
    families = write_once(families.join(texts, "node"), "families")
    weights = families.groupBy("family").agg(F.sum("n_shingles").alias("weight"))
    weights = write_once(weights.withColumn("lots", F.ceil(F.col("weight") / LOT_SHINGLES)), "family-weights")
    small, large = weights.where("lots = 1").select("family"), weights.where("lots > 1").select("family", "lots")
    tasks = (small.join(weights, "family").agg(F.sum("weight")).first()[0] or 0) // LOT_SHINGLES + 1
    columns = ["task", "family", "group", "node", "signature", "text", "is_probe", "is_member"]
    both = {"group": F.col("node"), "is_probe": F.lit(True), "is_member": F.lit(True)}
    whole = families.join(small, "family").withColumns(
        both | {"task": F.struct(F.pmod(F.xxhash64("family"), F.lit(tasks)).alias("a"), F.lit(-1).cast("long").alias("b"), F.lit(-1).cast("long").alias("c"))}
    )
    links = _confirmed(whole.select(columns), shingle, percent)
    if large.isEmpty():
        return links
    # Large families: first against a few members with the most common buckets ...
    split = families.join(large, "family").withColumn("lot", F.pmod(F.xxhash64("node"), "lots"))
    pivots = split.groupBy("family", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(PIVOTS)).alias("k"))
    pivots = pivots.agg(F.max_by("node", "common").alias("node")).select("node")
    split = split.withColumn("group", F.col("node"))
    near = _confirmed(_meet(split.join(pivots, "node", "left_semi"), split, F.lit(0), 1, columns), shingle, percent)
    # ... then whatever is not in the family's largest component against all of it.
    groups = connected_components(near).withColumnRenamed("component", "group")
    split = split.drop("group").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    sizes = split.groupBy("family", "group").agg(F.count("*").alias("n"))
    main = sizes.groupBy("family").agg(F.max_by("group", "n").alias("main"))
    rest = split.join(main, "family").where("group != main").drop("main")
    rest_lots = rest.groupBy("family").agg(F.ceil(F.sum("n_shingles") / LOT_SHINGLES).alias("rest_lots"))
    split = split.join(rest_lots, "family")
    rest = rest.join(rest_lots, "family")
    lot = F.pmod(F.xxhash64("node", F.lit(2)), "rest_lots")
    far = _confirmed(_meet(rest, split, lot, F.col("rest_lots"), columns), shingle, percent)
    return links.union(near).union(far)


def _meet(probes: DataFrame, members: DataFrame, lot, probe_lots, columns: list[str]) -> DataFrame:
    """Every lot of probes with every lot of members of the same family, one task for each two lots."""

    def task(a, b):
        return F.struct(F.col("family").alias("a"), a.cast("long").alias("b"), b.cast("long").alias("c"))

    count = probe_lots if not isinstance(probe_lots, int) else F.lit(probe_lots)
    probes = probes.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lots") - 1)))
    probes = probes.withColumns({"task": task(lot, F.col("other")), "is_probe": F.lit(True), "is_member": F.lit(False)})
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1)))
    members = members.withColumns({"task": task(F.col("other"), F.col("lot")), "is_probe": F.lit(False), "is_member": F.lit(True)})
    return probes.select(columns).union(members.select(columns))


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of ``shingle``-word shingles share
    at least ``percent`` percent of their union. ``component_id`` is the
    smallest id reachable over links, and the document with that id is kept.
    Words are separated by ASCII white space; A-Z are lower-cased.

    Documents that are null, empty or without words have no shingles and link
    with nothing. Ids are whole numbers; repeated rows give equal result rows,
    and rows with a null id are kept without a group. An empty table gives an
    empty result. Only the id and the text are read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    signed = write_once(signatures(docs, shingle, "node", "text"), "signatures")
    usable = signed.where("node is not null and n_shingles > 0")
    firsts = write_once(usable.groupBy("set_key").agg(F.min("node").alias("first")), "distinct-sets")
    nodes = usable.join(firsts.select("set_key", F.col("first").alias("node")), ["set_key", "node"], "left_semi")
    nodes = write_once(nodes.select("node", "n_shingles", "bands", "signature").dropDuplicates(["node"]), "nodes")
    links = _links(nodes, docs, shingle, percent)
    copies = usable.join(firsts, "set_key").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.union(copies))
    out = signed.select("node", "n_shingles").join(groups, "node", "left")
    return out.select(
        F.col("node").alias(id_col),
        "n_shingles",
        F.coalesce("component", "node").alias("component_id"),
        F.coalesce(F.col("component") == F.col("node"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-equal texts in ``documents``: three-word shingles, 85 percent shared."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs, shingle=3, percent=85)
