"""Encode texts to byte-level BPE ids with a local rank file, and decode ids to bytes.

``tiktoken`` cuts a text by a regular expression and merges the bytes of each
match. Its expression engine gives up on very long runs of white space, so long
texts are cut beforehand where a match ends whatever stands around: between a
character that is no white space and one that is. The ids are the same.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.tables import annotate_texts
from tickerlake.llm.tokens import SPLIT_PATTERN, tokenizer_path
from tickerlake.session import ship_package

# Texts longer than this many characters are cut; so are runs of white space.
PART_CHARS = 1 << 16

# Unicode white space, as the expression engine of tiktoken has it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BOUNDARY = re.compile(f"[^{_SPACE}][{_SPACE}]")


class RankEncoder:
    """A byte-level BPE of a rank file (lines of base64 token and rank), without special tokens."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN, part_chars: int = PART_CHARS):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._part_chars = part_chars
        self._long_space = re.compile(f"[{_SPACE}]{{{part_chars},}}")

    def ids(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if len(text) <= self._part_chars:
            return self._ids(text)
        parts, at = [], 0
        for run in self._long_space.finditer(text):
            parts += [self._ids(part) for part in self._parts(text, at, run.start())]
            # The last white-space character before a word belongs to what follows.
            at = run.end() - (run.end() < len(text))
            parts.append(np.array(self._encoding._encode_single_piece(text[run.start() : at]), np.uint32))
        parts += [self._ids(part) for part in self._parts(text, at, len(text))]
        return np.concatenate(parts)

    def _ids(self, part: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(part, disallowed_special=())

    def _parts(self, text: str, start: int, end: int) -> Iterator[str]:
        while end - start > self._part_chars:
            cut = _BOUNDARY.search(text, start + self._part_chars - 1, end)
            if not cut:
                break
            yield text[start : cut.start() + 1]
            start = cut.start() + 1
        if start < end:
            yield text[start:end]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; a part of a character is no error."""
        return self._encoding.decode_bytes(ids.tolist())


def encode_texts(docs: DataFrame, ranks: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``ids`` (unsigned 32-bit, little-endian, as binary) and ``n_tokens`` to every text.

    ``ranks`` is the path of the rank file on every executor. A null or empty
    text has no ids. Strings that look like special tokens are ordinary text.
    Input columns with the new names are replaced; an empty table stays empty.
    """

    def start():
        encoder = RankEncoder(ranks)

        def annotate(texts: pa.Array):
            ids = [encoder.ids(text or "").astype("<u4", copy=False) for text in texts.to_pylist()]
            return [pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([len(x) for x in ids], pa.int64())]

        return annotate

    return annotate_texts(docs, start, [T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())], text_col, keep)


def decode_ids(encoded: DataFrame, ranks: str, ids_col: str = "ids") -> DataFrame:
    """Replace ``ids_col`` by ``decoded``: the bytes of each list of ids; null ids stay null.

    An id that the rank file lacks raises an error. All other columns are kept,
    but for one that is already named ``decoded``.
    """
    ship_package(encoded.sparkSession)
    kept = [c for c in encoded.columns if c.lower() not in (ids_col.lower(), "decoded")]
    source = encoded.select(*kept, ids_col)
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = RankEncoder(ranks)
        for batch in batches:
            texts = [None if x is None else encoder.decode(np.frombuffer(x, "<u4")) for x in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], schema.names)

    return source.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` encoded with a vocabulary for many languages and decoded again, as digests."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    encoded = encode_texts(docs, ranks, keep=["doc_id"]).withColumn("ids_sha256", F.sha2("ids", 256))
    return decode_ids(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
