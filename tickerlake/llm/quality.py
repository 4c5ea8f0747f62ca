"""Rate texts by the labels of their nearest labelled neighbours.

A text becomes a latent-semantic vector: hashed character trigrams and repeated
words, weighted by rarity and projected on the main singular directions of a
bounded labelled sample. The sample's vectors are broadcast; exact cosine
products with all of them, block by block, give every text its neighbours, whose
labels vote with their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.tables import annotate_texts, crc32_bucket
from tickerlake.llm.words import split_words, text_buffer

TERMS = 2048
_REPEATED = TERMS - 1  # the term for words that follow themselves
# A text of nothing but repetitions counts this much there, a usual one near 0.
REPEAT_WEIGHT = 20


@dataclass
class Neighbours:
    """Labelled vectors and how to make vectors of the same kind."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(texts: pa.Array) -> np.ndarray:
    """Damped counts of every hashed trigram in each text, and its share of repeated words."""
    raw, offsets = text_buffer(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    codes = raw.astype(np.uint32)
    trigram = (codes[:-2] * np.uint32(65599) + codes[1:-1]) * np.uint32(65599) + codes[2:] if len(raw) > 2 else codes[:0]
    trigram = (trigram * np.uint32(2654435761)) >> np.uint32(12)
    whole = rows[:-2] == rows[2:] if len(raw) > 2 else np.zeros(0, bool)
    places = rows[:-2][whole] * TERMS + trigram[whole] % _REPEATED
    words = split_words(texts)
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1]))
    counts = np.log1p(np.bincount(places, minlength=len(texts) * TERMS).reshape(-1, TERMS).astype(np.float32))
    repeats = np.bincount(words.row[again], minlength=len(texts)) / np.maximum(np.diff(words.first), 1)
    counts[:, _REPEATED] = REPEAT_WEIGHT * repeats
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit(
    docs: DataFrame, labels: DataFrame, per_label: int = 2000, dimensions: int = 64, id_col: str = "doc_id", label_col: str = "label"
) -> Neighbours:
    """Learn the vector space from at most ``per_label`` documents of each label, 0 and 1.

    The sample is drawn by a hash of the id. Labels that are null, other than 0
    and 1, or of no document are left out.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = [chosen.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_label) for k in (0, 1)]
    sample = docs.select(F.col(id_col).alias("id"), "text").join(F.broadcast(chosen[0].union(chosen[1])), "id")

    def annotate(texts: pa.Array):
        return [pa.array([row.astype(np.float16).tobytes() for row in term_counts(texts)], pa.binary())]

    terms = annotate_texts(sample, lambda: annotate, [T.StructField("terms", T.BinaryType())], keep=["id", "label"])
    rows = sorted(terms.collect(), key=lambda row: (row.id, row.label, row.terms))
    counts = np.frombuffer(b"".join(row.terms for row in rows), np.float16).reshape(-1, TERMS).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    weighted = _unit(counts * weights)
    basis = np.random.default_rng(1).normal(size=(TERMS, dimensions + 16)).astype(np.float32)
    for _ in range(6):  # subspace iteration towards the leading right singular vectors
        basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
    turn = np.linalg.svd(weighted @ basis, full_matrices=False)[2] if len(counts) else np.eye(basis.shape[1])
    directions = (basis @ turn.T[:, :dimensions]).astype(np.float32)
    return Neighbours(weights, directions, _unit(weighted @ directions), np.array([row.label for row in rows], np.float32))


def rate(docs: DataFrame, model: Neighbours, neighbours: int = 15, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``score``: the similarity-weighted share of label 1 among the nearest labelled texts.

    Texts without any trigram or repeated word, null and empty ones included,
    resemble nothing; they get the share of label 1 in the whole sample, or 0.5
    if there is no sample. An input column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        usual = float(model.labels.mean()) if len(model.labels) else 0.5
        k = min(neighbours, len(model.labels))

        def annotate(texts: pa.Array):
            scores = np.full(len(texts), usual)
            if k:
                vectors = _unit((term_counts(texts) * model.weights) @ model.directions)
                for low in range(0, len(texts), 512):
                    cosines = vectors[low : low + 512] @ model.vectors.T
                    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
                    weight = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(np.float64) ** 4
                    total = weight.sum(1)
                    vote = (weight * model.labels[near]).sum(1)
                    scores[low : low + 512] = np.where(total > 0, vote / np.maximum(total, 1e-300), usual)
            return [pa.array(np.clip(scores, 0, 1))]

        return annotate

    return annotate_texts(docs, start, [T.StructField("score", T.DoubleType())], text_col, keep)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Neighbours:
    """Fit on ``labels.quality`` of the rows that are not held out (a fifth is, by the id's crc32)."""
    return fit(docs, labels.where(crc32_bucket("doc_id", 5) != 0), label_col="quality")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every text of ``documents`` is of good quality."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    docs = docs.withColumn("held_out", crc32_bucket("doc_id", 5) == 0)
    rated = rate(docs, model, keep=["doc_id", "held_out"])
    return rated.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
