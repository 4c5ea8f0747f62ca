"""Find passages of benchmark items inside documents.

One Aho-Corasick automaton over word numbers holds every window of consecutive
words of the normalised questions and answers. Each document is scanned once, and matches
are mapped back to character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.tables import annotate_texts
from tickerlake.llm.words import ALPHANUMERIC, Words, split_words, text_buffer

LEAK = T.StructType(
    [
        T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("item_id", T.StringType()),
    ]
)
# Words of a benchmark are numbered from 1; all others are 0 and end any match.
_OTHER = 0


class WindowIndex:
    """The word windows of some items, ready for an automaton over word numbers."""

    def __init__(self, texts: list[str | None], window: int):
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self._known = np.unique(words.hash)
        numbers = tuple(self._numbers(words).tolist())
        self.windows: dict[tuple[int, ...], list[int]] = {}
        self._shortest = window
        for item in range(len(texts)):
            own = numbers[words.first[item] : words.first[item + 1]]
            size = min(window, len(own))
            self._shortest = min(self._shortest, size or window)
            for first in range(len(own) - size + 1) if size else ():
                items = self.windows.setdefault(own[first : first + size], [])
                if not items or items[-1] != item:
                    items.append(item)

    def _numbers(self, words: Words) -> np.ndarray:
        """The number of every word."""
        if not len(self._known):
            return np.full(len(words.hash), _OTHER)
        at = np.minimum(np.searchsorted(self._known, words.hash), len(self._known) - 1)
        return np.where(self._known[at] == words.hash, at + 1, _OTHER)

    def matches(self, words: Words, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, tuple[int, list[int]]]]:
        """The last word of every window found, and what the automaton says about it.

        Only runs of benchmark words that are long enough for a window are searched.
        """
        numbers = np.concatenate([[_OTHER], self._numbers(words), [_OTHER]])
        edges = np.flatnonzero(np.diff(numbers != _OTHER))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self._shortest
        starts, sizes = starts[long], ends[long] - starts[long] + 1  # each with the other word after it
        place = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        for last, value in automaton.iter(tuple(numbers[place + 1].tolist())) if len(place) else ():
            yield int(place[last]), value

    def automaton(self) -> ahocorasick.Automaton:
        """Finds every window; values are its number of words and the items that have it."""
        out = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, items in self.windows.items():
            out.add_word(window, (len(window), items))
        out.make_automaton()
        return out


def _item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    block, size = [], 0
    for item_id, text in benchmark.toLocalIterator():
        block.append((item_id, text))
        size += len(text or "")
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    keep: list[str] | None = None,
    block_chars: int = 1 << 20,
) -> DataFrame:
    """Append ``n_words`` and ``leaks`` to every document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. A leak is a stretch of the document covered by windows of
    ``window`` consecutive words of one item; an item with fewer words is one
    window. Leaks carry word positions (inclusive), character offsets in the
    original text (end exclusive) and the item's id as text.

    Items are read in blocks of about ``block_chars`` characters with one
    automaton each, of at most about 200 MB, so a benchmark of any size works;
    usual ones fit the first few.

    Null and empty texts have no words and no leaks, as have items without
    words. Repeated documents give equal rows, items with equal texts are all
    reported, and an item with a null id is reported with a null id. An empty
    benchmark gives no leaks. Input columns named ``n_words`` or ``leaks`` are
    replaced.
    """
    items = benchmark.select(
        F.col(item_id_col).cast("string").alias("item_id"), F.col(item_text_col).cast("string").alias("text")
    )
    kept = list(docs.columns if keep is None else keep)
    parts: list[str] = []
    for block in _item_blocks(items, block_chars):
        part = f"__leaks_{len(parts)}"
        docs = _scan(docs, block, window, text_col, [*kept, text_col, *parts], part)
        parts.append(part)
    if not parts:
        parts = ["__leaks_0"]
        docs = _scan(docs, [], window, text_col, [*kept, text_col], parts[0])
    plain = [c for c in dict.fromkeys(kept) if c.lower() not in ("n_words", "leaks")]
    leaks = F.concat(*parts) if len(parts) > 1 else F.col(parts[0])
    return docs.select(*plain, F.col("__n_words").alias("n_words"), leaks.alias("leaks"))


def _scan(docs, block, window, text_col, keep, part) -> DataFrame:
    spark: SparkSession = docs.sparkSession
    shared = spark.sparkContext.broadcast(([item_id for item_id, _ in block], WindowIndex([text for _, text in block], window)))

    def start():
        ids, index = shared.value
        automaton = index.automaton() if index.windows else None

        def annotate(texts: pa.Array):
            words = split_words(texts, ALPHANUMERIC)
            leaks = _leaks(texts, words, index.matches(words, automaton), ids) if automaton and len(words.hash) else [[]] * len(texts)
            return [
                pa.array(np.diff(words.first), pa.int64()),
                pa.array(leaks, pa.list_(_arrow_leak())),
            ]

        return annotate

    fields = [T.StructField("__n_words", T.LongType()), T.StructField(part, T.ArrayType(LEAK))]
    return annotate_texts(docs, start, fields, text_col, list(dict.fromkeys(keep)))


def _arrow_leak() -> pa.StructType:
    return pa.struct([(f.name, pa.string() if f.name == "item_id" else pa.int64()) for f in LEAK.fields])


def _leaks(texts: pa.Array, words: Words, matches: Iterable, ids: list[str | None]) -> list[list[dict]]:
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    spans: dict[tuple[int, int], list[list[int]]] = {}
    for last, (size, items) in matches:
        first = last - size + 1
        row = int(words.row[last])
        if words.row[first] != row:
            continue  # runs from one document into the next
        for item in items:
            merged = spans.setdefault((row, item), [])
            if merged and first <= merged[-1][1] + 1:
                merged[-1][1] = last
            else:
                merged.append([first, last])
    if spans:
        raw, offsets = text_buffer(texts)
    for (row, item), merged in spans.items():
        base = int(words.first[row])
        for first, last in merged:
            start, end = (
                _characters(raw[offsets[row] : place]) for place in (words.start[first], words.end[last])
            )
            found[row].append(
                {"first_word": first - base, "last_word": last - base, "start": start, "end": end, "item_id": ids[item]}
            )
    return found


def _characters(utf8: np.ndarray) -> int:
    return int(np.count_nonzero((utf8 & 0xC0) != 0x80))


def covered_words(leaks: Column) -> Column:
    """How many words lie inside any leak; overlapping leaks count once."""
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("words"), zero.alias("reach"))

    def add(state: Column, leak: Column) -> Column:
        reach = F.greatest(state["reach"], leak["last_word"] + 1)
        fresh = reach - F.greatest(state["reach"], leak["first_word"])
        return F.struct((state["words"] + F.greatest(fresh, zero)).alias("words"), reach.alias("reach"))

    return F.aggregate(F.array_sort(leaks), start, add, lambda state: state["words"])


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of ``documents``: how many of its words repeat ``benchmark`` items, and which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("leaks", lambda leak: leak["item_id"])))
    found = found.withColumns({"n_hit": covered_words(F.col("leaks")), "items": items})
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
