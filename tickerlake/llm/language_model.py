"""Score texts with a hierarchical Pitman-Yor language model of the whole corpus.

Every previous word has a restaurant of its own, whose customers are the words
that follow it. All restaurants share a root restaurant as parent, whose parent
is uniform over the vocabulary; tables of a restaurant are customers of the root.
Sweeps seat every customer anew from the restaurants' conditional distributions,
given the tables of the sweep before. The predictive probabilities of several
sweeps are averaged.

A bucket holds all restaurants of a range of word hashes, with the texts' tokens
that are customers there. Only the root is common to all buckets: in every sweep
they send it their tables by word, and get back the customers and tables of those
words. Restaurants of very frequent words are spread over the buckets by the word
that follows, and share just their totals. At the end each bucket sends every block
of texts one sum for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.tables import crc32_bucket, write_once
from tickerlake.llm.words import slices, split_words
from tickerlake.session import ship_package

BLOCK_BYTES = 8 << 20
BUCKET_TOKENS = 4_000_000
BLOCKS_TOGETHER = 256
BURN_IN, SAMPLES = 1, 3
_STRENGTH = 1.0
_END = np.uint64(0x5851F42D4C957F2D)  # the hash that stands for the end of a text
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

PAIRS = "words binary, contexts binary, fanout binary, at binary, counts binary"
TEXTS = "ids array<long>, held_out array<boolean>, lengths array<int>"
DEALT = f"bucket long, block long, {PAIRS}, tokens binary, by_text binary, {TEXTS}"
STORED = (
    f"bucket long, {PAIRS}, total long, once long, twice long, blocks array<long>, places array<binary>, tokens array<binary>, "
    f"by_text array<binary>, {TEXTS}"
)
SENT = "part long, bucket long, words binary, tables binary, shared array<double>"
SUMS = "block long, bucket long, known binary, base binary, score binary"
ROOT = "bucket long, part long, guests binary, tables binary, n_guests double, n_tables double, shared array<double>"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each ended by an end token, and the number of tokens of each."""
    hashes, lengths = [], []
    for a, b in slices(texts):
        words = split_words(texts.slice(a, b - a))
        hashes.append(np.insert(words.hash, words.first[1:], _END))
        lengths.append(np.diff(words.first) + 1)
    return np.concatenate(hashes), np.concatenate(lengths)


def _pack(values: np.ndarray, kind: type) -> bytes:
    """Compress numbers, all their first bytes before all their second ones and so on."""
    values = np.ascontiguousarray(values, kind)
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack_sorted(values: np.ndarray, kind: type) -> bytes:
    return _pack(np.diff(values.astype(kind), prepend=kind(0)), kind)


def _unpack_sorted(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(_unpack(data, kind), dtype=kind)


def _range_of(hashes: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` equal ranges of hashes each hash is in."""
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _arrow(ddl: str) -> pa.Schema:
    """The Arrow schema of a schema string."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [part.strip().split(" ") for part in ddl.split(",")]
    return pa.schema([(n, pa.list_(kinds[k[6:-1]]) if k.startswith("array") else kinds[k]) for n, k in fields])


def _frequent_words(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes of the words whose restaurants are too large for one bucket, and the number of all tokens.

    A word counts where it makes up a ten-thousandth of a block, so there are never many.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0), BLOCK_BYTES):
                hashes = np.sort(_tokens(batch.column(0).slice(a, b - a))[0])
                first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
                counts = np.diff(first, append=len(hashes))
                often = counts * 10_000 >= len(hashes)
                words = pa.array([None, *hashes[first[often]].view(np.int64).tolist()], pa.int64())
                yield pa.RecordBatch.from_arrays([words, pa.array([len(hashes), *counts[often].tolist()], pa.int64())], ["word", "n"])

    sums = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = sums.where(F.col("word").isNull() | (F.col("n") > BUCKET_TOKENS // 8)).collect()
    words = np.array([r["word"] for r in found if r["word"] is not None], np.int64).view(np.uint64)
    return np.sort(words), sum(r["n"] for r in found if r["word"] is None)


def _deal(number: int, ids: pa.Array, held_out: pa.Array, texts: pa.Array, frequent: np.ndarray, buckets: int) -> Iterator[dict]:
    """A block's row of texts, and for each bucket the block's distinct (previous word, word) pairs there and its tokens."""
    hashes, lengths = _tokens(texts)
    yield {"bucket": -1 - number, "block": number, "ids": ids.to_pylist(), "held_out": held_out.to_pylist(), "lengths": lengths.tolist()}
    before = np.concatenate([[_END], hashes[:-1]])  # the end token precedes a text
    text = np.repeat(np.arange(len(lengths)), lengths)
    learned = ~held_out.to_numpy(zero_copy_only=False).astype(bool)
    bucket = _range_of(np.where(np.isin(before, frequent), hashes, before), buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    for here in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        contexts, context = np.unique(before[here], return_inverse=True)
        words, word = np.unique(hashes[here], return_inverse=True)
        pairs, token = np.unique(context * len(words) + word, return_inverse=True)
        yield {
            "bucket": int(bucket[here[0]]),
            "block": number,
            "words": _pack_sorted(words, np.uint64),
            "contexts": _pack_sorted(contexts, np.uint64),
            "fanout": _pack(np.bincount(pairs // len(words), minlength=len(contexts)), np.uint32),
            "at": _pack(pairs % len(words), np.uint32),
            "counts": _pack(np.bincount(token[learned[text[here]]], minlength=len(pairs)), np.uint32),
            "tokens": _pack(token, np.uint32),
            "by_text": _pack(np.bincount(text[here], minlength=len(lengths)), np.uint32),
        }


def _union(parts: list[np.ndarray], together: int) -> np.ndarray:
    """The distinct values of all parts, in order; takes in a bounded number of parts at a time."""
    while True:
        parts = [np.unique(np.concatenate(parts[k : k + together])) for k in range(0, len(parts), together)]
        if len(parts) == 1:
            return parts[0]


def _merge(rows: list[dict], together: int) -> dict:
    """One bucket's restaurants from the pairs of all blocks, and where each block's pairs are in them."""
    if rows[0]["bucket"] < 0:
        return {name: rows[0][name] for name in ("bucket", "ids", "held_out", "lengths")} | {"blocks": [rows[0]["block"]]}
    rows.sort(key=lambda row: row["block"])
    words, contexts = (_union([_unpack_sorted(row[c], np.uint64) for row in rows], together) for c in ("words", "contexts"))
    keys = []
    for row in rows:
        context = np.searchsorted(contexts, _unpack_sorted(row["contexts"], np.uint64))
        word = np.searchsorted(words, _unpack_sorted(row["words"], np.uint64))
        keys.append(np.repeat(context, _unpack(row["fanout"], np.uint32)) * len(words) + word[_unpack(row["at"], np.uint32)])
    pairs = _union(keys, together)
    counts, places = np.zeros(len(pairs), np.int64), []
    for row, own in zip(rows, keys):
        place = np.searchsorted(pairs, own)
        counts[place] += _unpack(row["counts"], np.uint32)
        places.append(_pack_sorted(place, np.uint32))
    return {
        "bucket": rows[0]["bucket"],
        "words": _pack_sorted(words, np.uint64),
        "contexts": _pack_sorted(contexts, np.uint64),
        "fanout": _pack(np.bincount(pairs // len(words), minlength=len(contexts)), np.uint32),
        "at": _pack(pairs % len(words), np.uint32),
        "counts": _pack(counts, np.int64),
        "total": int(counts.sum()),
        "once": int(np.count_nonzero(counts == 1)),
        "twice": int(np.count_nonzero(counts == 2)),
        "blocks": [row["block"] for row in rows],
        "places": places,
        "tokens": [row["tokens"] for row in rows],
        "by_text": [row["by_text"] for row in rows],
    }


def seat(rng: np.random.Generator, customers: np.ndarray, opening: np.ndarray, discount: float) -> np.ndarray:
    """Seat the customers of many dishes one after the other and count each dish's tables.

    With ``n`` seated at ``t`` tables the next one opens a table with odds
    ``opening`` to ``n - discount * t``. Of many customers, an eighth of those
    seated at a time share one probability.
    """
    tables = np.minimum(customers, 1)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        group = np.minimum(max(1, seated // 8), customers[active] - seated)
        odds = opening[active]
        tables[active] += rng.binomial(group, odds / (odds + seated - discount * tables[active]))
        seated += max(1, seated // 8)
        active = active[customers[active] > seated]
    return tables


@dataclass
class Fit:
    """What all buckets must know: corpus counts, and totals after every sweep so far.

    Entry 0 of the lists is from before the first sweep, when each token counts as a
    customer of the root. ``shared`` has the totals of the ``frequent`` words' restaurants.
    """

    frequent: np.ndarray
    tokens: int
    discount: float
    known: int = 0
    guests: list[float] = field(default_factory=list)
    tables: list[float] = field(default_factory=list)
    shared: list[np.ndarray] = field(default_factory=list)

    def root(self, sweep: int, guests: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The root's probabilities of words with these customers and tables."""
        new = (_STRENGTH + self.discount * self.tables[sweep]) / (self.known + 1)
        return (guests - self.discount * tables + new) / (_STRENGTH + self.guests[sweep])


class Restaurants:
    """The restaurants of one bucket; ``context`` and ``word`` say whose each pair is."""

    def __init__(self, row: dict, frequent: np.ndarray):
        self.bucket, self.words = row["bucket"], _unpack_sorted(row["words"], np.uint64)
        contexts, fanout = _unpack_sorted(row["contexts"], np.uint64), _unpack(row["fanout"], np.uint32)
        self.context, self.word = np.repeat(np.arange(len(contexts)), fanout), _unpack(row["at"], np.uint32)
        self.counts = _unpack(row["counts"], np.int64)
        _, self.spread, self.slot = np.intersect1d(contexts, frequent, assume_unique=True, return_indices=True)
        self.size, self.frequent = len(contexts), len(frequent)

    def totals(self, values: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Sums of a value by restaurant, those of spread restaurants from all buckets."""
        sums = np.bincount(self.context, values, self.size)
        sums[self.spread] = shared[self.slot]
        return sums

    def sweeps(self, fit: Fit, roots: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Replay all sweeps: the probability of each pair after every one, and the tables of the next.

        Sweeps are seeded by bucket, so replaying them needs no stored state.
        """
        d, tables, chances = fit.discount, self.counts, []
        customers = self.totals(self.counts, fit.shared[0])
        for sweep, root in enumerate(roots):
            busy = self.totals(tables, fit.shared[sweep]) if sweep else d * customers
            opening = (_STRENGTH + d * busy)[self.context] * root[self.word]
            chances.append((self.counts - d * tables + opening) / (_STRENGTH + customers)[self.context])
            tables = seat(np.random.default_rng([self.bucket, sweep]), self.counts, opening, d)
        return chances, tables

    def send(self, values: np.ndarray, parts: int) -> list[dict]:
        """A value's sums by word for each part of the root, with the sums of spread restaurants in the first."""
        by_word = np.bincount(self.word, values, len(self.words))
        shared = np.zeros(self.frequent)
        shared[self.slot] = np.bincount(self.context, values, self.size)[self.spread]
        part, rows = _range_of(self.words, parts), []
        for here in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            packed = {"words": _pack_sorted(self.words[here], np.uint64), "tables": _pack(by_word[here], np.int64)}
            rows.append({"part": int(part[here[0]]), "bucket": self.bucket, "shared": None if rows else shared, **packed})
        return rows


def _seat_root(rows: list[dict], fit: Fit, together: int) -> list[dict]:
    """Seat one part of the root's customers, and tell each bucket the customers and tables of its words."""
    own = [_unpack_sorted(row["words"], np.uint64) for row in rows]
    words = _union(own, together)
    places, guests = [np.searchsorted(words, part) for part in own], np.zeros(len(words), np.int64)
    for row, place in zip(rows, places):
        guests[place] += _unpack(row["tables"], np.int64)
    if sweep := len(fit.guests):
        before = fit.tables[-1] if sweep > 1 else fit.known
        opening = np.full(len(words), (_STRENGTH + fit.discount * before) / (fit.known + 1))
        tables = seat(np.random.default_rng([rows[0]["part"], sweep, 1]), guests, opening, fit.discount)
    else:
        tables = np.zeros_like(guests)
    shared = sum((np.array(row["shared"]) for row in rows if row["shared"] is not None), np.zeros(len(fit.frequent)))
    found = [{"bucket": r["bucket"], "part": r["part"], "guests": _pack(guests[p], np.int64), "tables": _pack(tables[p], np.int64)} for r, p in zip(rows, places)]
    found[0] |= {"n_guests": guests.sum(), "n_tables": tables.sum() if sweep else np.count_nonzero(guests), "shared": shared}
    return found


def _roots(answers: pa.Table, fit: Fit) -> tuple[list[np.ndarray], np.ndarray]:
    """The root's probabilities of a bucket's words after every sweep, and the words' counts in the training texts."""
    rows, roots, seen = answers.sort_by([("sweep", "ascending"), ("part", "ascending")]).to_pylist(), [], None
    for sweep in range(len(fit.guests)):
        guests, tables = (np.concatenate([_unpack(r[c], np.int64) for r in rows if r["sweep"] == sweep]) for c in ("guests", "tables"))
        roots.append(fit.root(sweep, guests, tables))
        seen = guests if seen is None else seen
    return roots, seen


def _write(df: DataFrame, label: str) -> DataFrame:
    """Write a table once and free the disk space of its shuffles, which nothing reads again."""
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return write_once(df, label)
    finally:
        conf.set(_FREE_SHUFFLES, before)


def _fit(stored: DataFrame, frequent: np.ndarray, parts: int) -> tuple[Fit, DataFrame]:
    """Run all sweeps; returns the totals, and the root's customers and tables after each for every bucket."""
    sums = stored.agg(*(F.sum(c).alias(c) for c in ("total", "once", "twice"))).first()
    once, twice = sums["once"] or 0, sums["twice"] or 0
    fit = Fit(frequent, sums["total"] or 0, min(max(once / max(once + 2 * twice, 1), 0.1), 0.95))
    sent, root, together = _arrow(SENT), _arrow(ROOT), BLOCKS_TOGETHER
    state = stored.select("bucket", *[c.split()[0] for c in PAIRS.split(", ")])
    roots = None

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            here = Restaurants(row, frequent)
            yield pa.RecordBatch.from_pylist(here.send(here.counts, parts), sent)

    for sweep in range(BURN_IN + SAMPLES + 1):

        def seat_bucket(rows: pa.Table, answers: pa.Table) -> pa.Table:
            here = Restaurants(rows.to_pylist()[0], frequent)
            return pa.Table.from_pylist(here.send(here.sweeps(fit, _roots(answers, fit)[0])[1], parts), sent)

        def seat_part(rows: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(_seat_root(rows.sort_by("bucket").to_pylist(), fit, together), root)

        if sweep:
            tables = state.groupBy("bucket").cogroup(roots.groupBy("bucket")).applyInArrow(seat_bucket, SENT)
        else:
            tables = state.mapInArrow(first, SENT)
        found = _write(tables.groupBy("part").applyInArrow(seat_part, ROOT), "root-tables")
        sums = found.agg(F.sum("n_guests"), F.sum("n_tables")).first()
        shared = np.zeros(len(frequent))
        for r in found.select(F.posexplode("shared")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
            shared[r["pos"]] = r["n"]
        if not sweep:
            fit.known = int(sums[1] or 0)
        fit.guests.append(sums[0] or 0.0)
        fit.tables.append((sums[1] or 0.0) if sweep else 0.0)
        fit.shared.append(shared)
        found = found.select(F.lit(sweep).alias("sweep"), "bucket", "part", "guests", "tables")
        roots = found if roots is None else roots.unionByName(found)
    return fit, roots


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out_col: str = "held_out") -> DataFrame:
    """Learn from all rows that are not held out and score every text.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end
    per text, so null and empty texts have one token. Returns the id (a whole
    number, null stays), ``held_out`` (null: false), ``n_tokens``, ``n_known``
    (tokens that training texts contain), ``train_tokens``, ``base_score`` (log10
    probability under add-one smoothed counts), ``score`` (under this model) and
    ``perplexity``. Every row is scored, repeated ones included, all words
    outside the training texts share the probability of one unknown word, and
    an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    flag = F.coalesce(held_out_col, F.lit(False)).alias("held_out")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), flag, F.col(text_col).alias("text"))
    frequent, total = _frequent_words(docs)
    buckets, together = total // BUCKET_TOKENS + 1, BLOCKS_TOGETHER
    dealt, stored = _arrow(DEALT), _arrow(STORED)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in slices(batch.column(2), BLOCK_BYTES):
                for row in _deal(number, *(batch.column(i).slice(a, b - a) for i in range(3)), frequent, buckets):
                    yield pa.RecordBatch.from_pylist([row], dealt)
                number += 1

    def merge(rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([_merge(rows.to_pylist(), together)], stored)

    rows = _write(docs.mapInArrow(deal, DEALT).groupBy("bucket").applyInArrow(merge, STORED), "restaurants")
    restaurants = rows.where("bucket >= 0")
    fit, roots = _fit(restaurants, frequent, buckets)
    sums = _arrow(SUMS)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        row, (probabilities, seen) = rows.to_pylist()[0], _roots(answers, fit)
        here = Restaurants(row, frequent)
        logs = np.log10(np.mean(here.sweeps(fit, probabilities)[0][BURN_IN + 1 :], 0))
        seen = seen[here.word]
        base, found = np.log10((seen + 1) / (fit.tokens + fit.known + 1)), []
        for block, places, tokens, by_text in zip(row["blocks"], row["places"], row["tokens"], row["by_text"]):
            pair, lengths = _unpack_sorted(places, np.uint32)[_unpack(tokens, np.uint32)], _unpack(by_text, np.uint32)
            text = np.repeat(np.arange(len(lengths)), lengths)
            known, low, high = (np.bincount(text, values[pair], len(lengths)) for values in (seen > 0, base, logs))
            found.append({"block": block, "bucket": row["bucket"], "known": _pack(known, np.uint32), "base": _pack(low, np.float64), "score": _pack(high, np.float64)})
        return pa.Table.from_pylist(found, sums)

    def add(texts: pa.Table, parts: pa.Table) -> pa.Table:
        row, parts = texts.to_pylist()[0], parts.sort_by("bucket").to_pylist()
        found = [sum(_unpack(part[c], kind) for part in parts) for c, kind in (("known", np.uint32), ("base", np.float64), ("score", np.float64))]
        columns = [pa.array(row["ids"], pa.int64()), pa.array(row["held_out"], pa.bool_()), pa.array(row["lengths"], pa.int64())]
        return pa.table([*columns, pa.array(found[0].astype(np.int64)), *map(pa.array, found[1:])], names=["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    by_bucket = _write(restaurants.groupBy("bucket").cogroup(roots.groupBy("bucket")).applyInArrow(score, SUMS), "text-scores")
    texts = rows.where("bucket < 0").select(F.col("blocks")[0].alias("block"), "ids", "held_out", "lengths")
    scored = texts.groupBy("block").cogroup(by_bucket.groupBy("block")).applyInArrow(
        add, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(fit.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all ``documents``, learning from six of every seven."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs.withColumn("held_out", crc32_bucket("doc_id", 7) == 2))
