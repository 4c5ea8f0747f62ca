"""Identify the language of texts with unigram models over a fixed public vocabulary.

A word's probability in a language is the sum over all ways to cut it into
vocabulary pieces of the product of the pieces' probabilities. The forward
algorithm computes that sum; forward-backward counts learn the probabilities
(expectation maximisation). Single bytes are pieces too, so any text has a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.tables import annotate_texts, crc32_bucket, write_once
from tickerlake.llm.tokens import tokenizer_path
from tickerlake.llm.words import ALPHANUMERIC, WordCache, Words, slices, split_words, sum_by_text
from tickerlake.session import ship_package

UNKNOWN = "und"
_WORD_START = 1
_RESCALED = 32  # after so many bytes of a word its running sums are scaled up again, so that none vanishes
_SMOOTHING = 0.1
# A text is foreign to a language if a character costs it this many times what
# it costs the language's own texts, and the excess is more than a few odd
# words, a name or a code, could cause.
_FOREIGN_COST = 1.75
_ODD_WORDS = 200.0  # in nats; a key of 40 random digits and letters has up to 150
_TABLE_BITS = 19
# Words of similar length are worked on together: at most so many, with so many bytes.
_BLOCK, _BLOCK_BYTES = 4096, 1 << 17


class Pieces:
    """Vocabulary pieces that can occur in folded words, found by the bytes they consist of."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        found = {bytes([b]) for b in range(256)}
        for k in range(model.get_piece_size()):
            if model.is_byte(k) or model.is_control(k) or model.is_unknown(k):
                continue
            piece = model.id_to_piece(k)
            raw = piece.lstrip("▁").encode()
            folded = ALPHANUMERIC[np.frombuffer(raw, np.uint8)].tobytes()
            if folded == raw and not piece.startswith("▁▁"):
                found.add(bytes([_WORD_START]) * piece.startswith("▁") + raw)
        found.discard(b"")
        keys = np.array([self._key(piece) for piece in sorted(found)], np.uint64)
        self.size, self.longest = len(keys), max(map(len, found))
        self.characters = np.array([sum(byte & 0xC0 != 0x80 for byte in piece) for piece in sorted(found)])
        # Direct lookup by some bits of the key; pieces that collide go to the next table.
        self._tables, left = [], np.arange(self.size)
        while len(left):
            table = np.full(1 << _TABLE_BITS, -1, np.int32)
            slot = self._slot(keys[left], len(self._tables))
            table[slot] = left
            self._tables.append(table)
            left = left[table[slot] != left]
        self._keys = np.append(keys, np.uint64(0))

    @staticmethod
    def _slot(keys: np.ndarray, table: int) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15 + 2 * table)) >> np.uint64(64 - _TABLE_BITS)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(keys.shape, -1, np.int32)
        for k, table in enumerate(self._tables):
            at = table[self._slot(keys, k)]
            np.copyto(found, at, where=self._keys[at] == keys)
        return found

    @staticmethod
    def _key(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * 0x100000001B3 + byte + 1) % (1 << 64)
        return value

    def lattice(self, words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pieces of some words: ``piece[end, length - 1, word]``, -1 where there is none; and each word's size."""
        size = words.end[at] - words.start[at] + 1
        width = int(size.max(initial=0))
        places = words.start[at] - 1 + np.arange(width)[:, None]
        text = words.data[np.clip(places, 0, len(words.data) - 1)].astype(np.uint64)
        text[:1] = _WORD_START
        longest = min(self.longest, width)
        piece = np.full((width + 1, longest, len(at)), -1, np.int32)
        key = np.zeros_like(text)
        for length in range(1, longest + 1):
            # key[s] covers the bytes from s on; extend it by one byte.
            key = key[: width - length + 1] * np.uint64(0x100000001B3) + text[length - 1 :] + np.uint64(1)
            inside = np.arange(length, width + 1)[:, None] <= size
            piece[length:, length - 1] = np.where(inside, self._find(key), -1)
        return piece, size


def _blocks(words: Words, at: np.ndarray) -> Iterator[np.ndarray]:
    """Indices into ``at`` in blocks of words of similar length; a very long word is a block of its own."""
    sizes = words.end[at] - words.start[at] + 1
    order = np.argsort(sizes, kind="stable")
    low = 0
    while low < len(order):
        count = min(_BLOCK, len(order) - low)
        while count > 1 and count * sizes[order[low + count - 1]] > _BLOCK_BYTES:
            count = max(1, min(count - 1, int(_BLOCK_BYTES // sizes[order[low + count - 1]])))
        yield order[low : low + count]
        low += count


def _forward(piece: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of the first bytes of each word, summed over all their segmentations.

    Returns ``total[end, word, language]`` and ``scale`` of the same shape: the
    chance is total * exp(scale).
    """
    ends, longest, words = piece.shape
    total, scale = (np.zeros((ends, words, chance.shape[1])) for _ in range(2))
    total[0] = 1
    used = (piece >= 0).any(axis=2)
    for end in range(1, ends):
        if end % _RESCALED == 0:
            # All ends that a piece can still start from move to a new scale.
            recent = slice(max(0, end - longest), end)
            top = total[recent].max(axis=0)
            top[top == 0] = 1  # the word has ended long before
            total[recent] /= top
            scale[recent] += np.log(top)
        scale[end] = scale[end - 1]
        for length in np.flatnonzero(used[end]) + 1:
            there = np.flatnonzero(piece[end, length - 1] >= 0)
            total[end, there] += total[end - length, there] * chance[piece[end, length - 1, there]]
    return total, scale


def expected_counts(piece: np.ndarray, size: np.ndarray, chance: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words seen ``times`` times."""
    ends, longest, words = piece.shape
    before, scale = (values[:, :, 0] for values in _forward(piece, chance[:, None]))
    after = np.zeros((ends, words))
    after[size, np.arange(words)] = times / before[size, np.arange(words)]
    used_at = (piece >= 0).any(axis=2)
    found, shares = [], []
    for start in range(ends - 2, -1, -1):
        for length in range(1, min(ends - 1 - start, longest) + 1):
            end = start + length
            if not used_at[end, length - 1]:
                continue
            there = np.flatnonzero(piece[end, length - 1] >= 0)
            used = piece[end, length - 1, there]
            share = chance[used] * after[end, there]
            if ends > _RESCALED:
                share *= np.exp(scale[start, there] - scale[end, there])
            after[start, there] += share
            found.append(used)
            shares.append(share * before[start, there])
    return np.bincount(np.concatenate(found), np.concatenate(shares), len(chance))


def train(
    docs: DataFrame, pieces_file: str, docs_per_language: int = 2000, rounds: int = 3, text_col: str = "text", lang_col: str = "lang"
) -> dict[str, np.ndarray]:
    """Learn every language's piece probabilities from about ``docs_per_language`` different texts.

    The sample is drawn by a hash of the text, so it does not depend on row
    order, and repeated texts count once. Rows without a text or language are
    left out.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    docs = docs.withColumn("hash", F.xxhash64("text"))
    sizes = docs.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    sample = docs.join(F.broadcast(sizes), "lang").where(draw * F.col("n") < docs_per_language)
    sample = write_once(sample.dropDuplicates(["lang", "hash"]).select("lang", "text"), "language-sample")
    size = Pieces(pieces_file).size
    chances: dict[str, np.ndarray] = {}
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(chances)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, chances = Pieces(pieces_file), shared.value
            start = np.full(pieces.size, 1 / pieces.size)
            totals: dict[str, np.ndarray] = {}
            for batch in batches:
                names = np.array(batch.column(0).to_pylist(), object)
                for lang in dict.fromkeys(names):
                    texts = batch.column(1).filter(pa.array(names == lang))
                    for a, b in slices(texts):
                        words = split_words(texts.slice(a, b - a), ALPHANUMERIC)
                        _, at, times = np.unique(words.hash, return_index=True, return_counts=True)
                        for block in _blocks(words, at):
                            piece, length = pieces.lattice(words, at[block])
                            found = expected_counts(piece, length, chances.get(lang, start), times[block])
                            totals[lang] = totals.get(lang, 0) + found
            for lang, found in totals.items():
                used = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used)), pa.array(used, pa.int64()), pa.array(found[used])], ["lang", "piece", "n"]
                )

        counts = sample.mapInArrow(count, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n"))
        learned: dict[str, np.ndarray] = {}
        for lang, piece, n in counts.collect():  # languages times vocabulary, whatever the corpus
            learned.setdefault(lang, np.full(size, _SMOOTHING))[piece] += n
        chances = {lang: n / n.sum() for lang, n in sorted(learned.items())}
    return chances


def identify(
    docs: DataFrame, chances: dict[str, np.ndarray], pieces_file: str, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Append ``lang_pred``, ``score`` (its posterior probability, 0 to 1) and ``known`` to every text.

    Texts that are null or have no letter are ``und`` with score 0, as is every
    text if nothing was learned. Ties go to the language first in alphabetical
    order. ``lang_pred`` is the likeliest of the learned languages even for a
    text in none of them; ``known`` tells whether the text is about as probable
    as the texts of a learned language are. If nothing was learned, every text
    with a letter is ``known``. Input columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chances)

    def start():
        names = list(shared.value)
        pieces = Pieces(pieces_file)
        table = np.stack([shared.value[n] for n in names], 1) if names else np.zeros((pieces.size, 0))
        usual = (table * np.log(table)).sum(0) / (pieces.characters @ table)  # log-probability of a character

        def log_chances(words: Words, at: np.ndarray) -> np.ndarray:
            out = np.zeros((len(at), len(names)))
            for block in _blocks(words, at):
                piece, size = pieces.lattice(words, at[block])
                total, scale = (values[size, np.arange(len(size))] for values in _forward(piece, table))
                out[block] = np.log(total) + scale
            return out

        cache = WordCache(log_chances, len(names))

        def annotate(texts: pa.Array):
            words = split_words(texts, ALPHANUMERIC)
            lettered = _has_letter(texts, words)
            if not names:
                return [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts))), pa.array(lettered)]
            values = cache(words)
            logs = sum_by_text(words, values)
            logs -= logs.max(1, keepdims=True)
            best, score = logs.argmax(1), 1 / np.exp(logs).sum(1)
            length = _characters(words)[:, None]
            excess = sum_by_text(words, np.where(length > 0, _FOREIGN_COST * usual * length - values, 0.0))
            return [
                pa.array([names[k] if ok else UNKNOWN for k, ok in zip(best, lettered)], pa.string()),
                pa.array(np.where(lettered, score, 0.0)),
                pa.array(lettered & (excess.min(1) <= _ODD_WORDS)),
            ]

        return annotate

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    fields.append(T.StructField("known", T.BooleanType()))
    return annotate_texts(docs, start, fields, text_col, keep)


def _running(mask: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(mask)])


def _characters(words: Words) -> np.ndarray:
    """Each word's number of characters and its start; 0 for numbers, which belong to no language."""
    begun = _running((words.data & 0xC0) != 0x80)
    digits = _running((words.data >= 48) & (words.data <= 57))
    number = digits[words.end] - digits[words.start] == words.end - words.start
    return np.where(number, 0, begun[words.end] - begun[words.start] + 1)


def _has_letter(texts: pa.Array, words: Words) -> np.ndarray:
    ascii_letters = np.concatenate([[0], np.cumsum((words.data >= 97) & (words.data <= 122))])
    found = np.zeros(len(texts), bool)
    for row, (a, b) in enumerate(zip(words.first, words.first[1:])):
        if a < b:
            found[row] = ascii_letters[words.end[b - 1]] > ascii_letters[words.start[a]] or any(
                c.isalpha() for c in texts[row].as_py()
            )
    return found


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every text of ``documents``, learned from three quarters of its rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", crc32_bucket("doc_id", 4) == 2)
    pieces_file = tokenizer_path("piece_bpe_32k.model")
    chances = train(docs.where("not held_out"), pieces_file)
    return identify(docs, chances, pieces_file, keep=["doc_id", "held_out"]).drop("known")
