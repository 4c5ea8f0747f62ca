"""Mine phrases whose words occur together more often than their parts suggest.

A phrase that occurs often has only parts that do, too. So texts are first
counted by hashes of short word windows, to learn which windows can matter, and
then by the phrases themselves, which gives exact counts at a small part of the
data. Those counts form one stream. For the counts of a phrase's left parts the
stream is read in prefix order, for those of its right parts in suffix order,
each merged in lockstep with the sorted requests (a sort-merge join; no hash
table is built). Extensions by one word are found in the same two orders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.tables import write_once
from tickerlake.llm.words import Words, _fold_table, mix, slices, split_words, text_buffer
from tickerlake.session import ship_package

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORD_SEPARATORS = _fold_table(lambda b: b in b" \t" + _BREAKS)
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_STEP = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 20
# A task hands its counts on when it holds this many windows.
TALLY_WINDOWS = 1 << 19
# A filter of windows has 16 bits for each that passed, within these bounds (in bits, as powers of two).
LEAST_FILTER, LARGEST_FILTER = 16, 29


class WindowFilter:
    """A bit for each hash that passed. Others may pass by chance, but none that should is stopped."""

    def __init__(self, bits: np.ndarray):
        self._bits, self._mask = bits, np.uint64(len(bits) * 8 - 1)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & self._mask
        return (self._bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Slice:
    """The words of some texts, with the windows of words that lie within one piece."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.words: Words = split_words(texts, _WORD_SEPARATORS)
        raw, _ = text_buffer(texts)
        breaks = np.concatenate([np.zeros(1, np.int64), np.cumsum(_IS_BREAK[raw])])
        self.piece = breaks[self.words.start] + self.words.row
        encoded = langs.dictionary_encode()
        self.langs = encoded.dictionary.to_pylist()
        self.lang = encoded.indices.to_numpy(zero_copy_only=False)[self.words.row]
        digests = [blake2b(name.encode(), digest_size=8).digest() for name in self.langs]
        self.seed = np.frombuffer(b"".join(digests), np.uint64)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows of ``size`` words begin, and a hash of language and words for each."""
        count = max(len(self.piece) - size + 1, 0)
        at = np.flatnonzero(self.piece[:count] == self.piece[len(self.piece) - count :])
        hashes = self.seed[self.lang[at]]
        for k in range(size):
            hashes = mix(hashes * _STEP + self.words.hash[at + k])
        return at, hashes

    def passing(self, size: int, length: int, known: WindowFilter) -> tuple[np.ndarray, np.ndarray]:
        """The windows of ``size`` words whose parts of ``length`` words all pass a filter."""
        at, hashes = self.windows(size)
        starts, parts = self.windows(length)
        good = np.zeros(len(self.piece), bool)
        good[starts[known(parts)]] = True
        for k in range(size - length + 1):
            keep = good[at + k]
            at, hashes = at[keep], hashes[keep]
        return at, hashes


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
    for batch in batches:
        for a, b in slices(batch.column(1), SLICE_BYTES):
            yield _Slice(batch.column(1).slice(a, b - a), batch.column(0).slice(a, b - a))
        del batch
        pa.default_memory_pool().release_unused()


def _frequent_windows(texts: DataFrame, find: Callable[[_Slice], list[np.ndarray]], least: int) -> WindowFilter:
    """A filter that passes all windows found ``least`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for part in _slices(batches):
            held += [np.unique(hashes, return_counts=True) for hashes in find(part)]
            if sum(len(hashes) for hashes, _ in held) > TALLY_WINDOWS:
                yield _summed(held)
                held = []
        if held:
            yield _summed(held)

    counts = texts.mapInArrow(count, "window long, n long").groupBy("window").agg(F.sum("n").alias("n"))
    frequent = write_once(counts.where(F.col("n") >= least).select("window"), "frequent-windows")
    power = min(max(int(frequent.count() * 16).bit_length(), LEAST_FILTER), LARGEST_FILTER)
    bit = F.col("window").bitwiseAND((1 << power) - 1)
    maps = frequent.select(bit.alias("bit")).groupBy(F.shiftright("bit", 15).alias("part"))
    maps = maps.agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND((1 << 15) - 1)).alias("bits"))
    bits = np.zeros(1 << power - 3, np.uint8)
    for row in maps.toLocalIterator():
        bits[row.part << 12 : (row.part + 1) << 12] = np.frombuffer(row.bits, np.uint8)
    return WindowFilter(bits)


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    hashes, place = np.unique(np.concatenate([h for h, _ in held]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([n for _, n in held])).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["window", "n"])


def count_phrases(
    docs: DataFrame, longest: int = 5, least: int = 100, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times or more.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; a phrase
    lies within one piece. Returns lang, phrase (joined by spaces) and n. The
    empty phrase has the number of all words of its language, whatever that is.
    Null texts are empty and a null language is ``und``. The window filters have
    at most 64 MB: in a very large corpus more rare phrases pass them, which
    costs a larger shuffle but changes no count.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    pairs = _frequent_windows(texts, lambda part: [part.windows(size)[1] for size in (1, 2)], least)
    triples = _frequent_windows(texts, lambda part: [part.passing(3, 2, pairs)[1]], least) if longest > 2 else pairs
    shared = docs.sparkSession.sparkContext.broadcast((pairs, triples))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [shared.value[size > 2] for size in range(longest + 1)]
        for part in _slices(batches):
            langs = list(part.langs)
            phrases = [""] * len(langs)
            counts = np.bincount(part.lang, minlength=len(langs)).tolist()
            for size in range(1, longest + 1):
                at, hashes = part.passing(size, min(size, 3), known[size])
                _, first, times = np.unique(hashes, return_index=True, return_counts=True)
                for k in at[first].tolist():
                    langs.append(part.langs[part.lang[k]])
                    phrases.append(" ".join([part.words.text(k + i) for i in range(size)]))
                counts += times.tolist()
            yield pa.RecordBatch.from_pydict({"lang": langs, "phrase": phrases, "n": counts})

    found = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return found.where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(counts: DataFrame, top: int = 2000, share: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much their words attract each other.

    ``counts`` is as :func:`count_phrases` returns it. A cut of a phrase into a
    first part (l occurrences) and the rest (r) scores floor(1000 * a * n /
    (l * r)), where a is the phrase's count and n that of all words; the lowest
    cut counts, the first of equal ones. A phrase inside a longer one with at
    least ``share`` percent of its count is dropped. Equal scores go by count,
    then by phrase in byte order. Returns lang, rank, phrase, a, l, r, n, score.
    """
    counts = write_once(counts.repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase"), "phrase-counts")
    words = F.size(F.split("phrase", " "))
    phrases = counts.where("phrase <> ''").select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where("words > 1")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", "a", "words", cut).select(
        "*",
        F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("rest"),
    )
    prefixes = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")).hint("merge")
    suffixes = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")).hint("merge")
    total = counts.where("phrase = ''").select("lang", "n")  # one row per language
    scored = cuts.join(prefixes, ["lang", "first"]).join(suffixes, ["lang", "rest"]).join(total, "lang")
    wide = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in ("a", "n", "l", "r")}  # products may pass 64 bits
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # A longer phrase that is common enough has a part, longer by one word, that is as common.
    extensions = cuts.where("k = words - 1").select("lang", F.col("first").alias("phrase"), F.col("a").alias("longer"))
    extensions = extensions.union(cuts.where("k = 1").select("lang", "rest", "a")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(extensions.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))
    )
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language of ``documents``."""
    return collocations(count_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet")))
