"""Vectorised word splitting and hashing over Arrow text columns.

Every operator that works on words reads them from the UTF-8 buffer of an Arrow
column with numpy, so no Python string is made per word. A word gets a 64-bit
hash that depends only on its bytes: the same word has the same hash in every
task, run and machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which bounds memory;
# a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 2048  # short texts fill a slice by number

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def _fold_table(is_separator, fold_case: bool = True) -> np.ndarray:
    """A byte table: separators become 0, A-Z become a-z, all else stays.

    A zero byte that is no separator becomes 255, which UTF-8 never uses.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if fold_case:
        table[65:91] += 32
    table[[b for b in range(256) if is_separator(b)]] = 0
    return table


# Words between ASCII white space (space, tab, line feed to carriage return).
SPACE_SEPARATED = _fold_table(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
SPACE_SEPARATED_AS_IS = _fold_table(lambda b: b == 0x20 or 0x09 <= b <= 0x0D, fold_case=False)
# Words of letters and digits: every other ASCII character separates.
ALPHANUMERIC = _fold_table(lambda b: b < 0x80 and not chr(b).isalnum())


@dataclass
class Words:
    """The words of a slice of texts, in order.

    ``row`` is the text each word belongs to, ``start`` and ``end`` are its byte
    offsets in ``data`` (the folded bytes of all texts), ``first`` has for each
    text the index of its first word, plus the number of words at the end.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def text(self, index: int) -> str:
        return self.data[self.start[index] : self.end[index]].tobytes().replace(b"\xff", b"\0").decode()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < length:
        for slot, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            _powers[slot] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets in them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text and at most SLICE_TEXTS texts that cover all rows."""
    _, offsets = text_buffer(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), start + SLICE_TEXTS, len(texts))
        yield start, stop
        start = stop


def split_words(texts: pa.Array, table: np.ndarray = SPACE_SEPARATED) -> Words:
    """Fold and split a slice of texts into hashed words."""
    raw, offsets = text_buffer(texts)
    data = table[raw]
    inside = data != 0
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverses[start])
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(row, start, end, hashes, first, data)


class WordCache:
    """Values that depend on a word alone, worked out once per task and distinct word.

    ``compute(words, at)`` returns one row of values for the words at the given
    indices. The cache starts anew beyond ``limit`` words, which bounds memory.
    """

    def __init__(self, compute, width: int, limit: int = 1_000_000):
        self._compute, self._width, self._limit = compute, width, limit
        self._clear()

    def _clear(self) -> None:
        self._keys, self._values = np.zeros(0, np.uint64), np.zeros((0, self._width))

    def __call__(self, words: Words) -> np.ndarray:
        """The values of every word of a slice, in order."""
        unique, at, place = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self._keys) > self._limit:
            self._clear()
        slot = np.searchsorted(self._keys, unique)
        known = np.zeros(len(unique), bool)
        known[slot < len(self._keys)] = True
        known[known] = self._keys[slot[known]] == unique[known]
        if not known.all():
            fresh = self._compute(words, at[~known])
            self._keys = np.insert(self._keys, slot[~known], unique[~known])
            self._values = np.insert(self._values, slot[~known], fresh, axis=0)
            slot = np.searchsorted(self._keys, unique)
        return self._values[slot][place]


def sum_by_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` (one per word) for every text; no words give zeros."""
    out = np.zeros((len(words.first) - 1, values.shape[1]))
    full = np.flatnonzero(np.diff(words.first))
    if len(full):
        out[full] = np.add.reduceat(values, words.first[:-1][full])
    return out
