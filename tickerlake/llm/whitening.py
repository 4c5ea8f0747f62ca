"""Whiten embeddings: uncorrelated components of unit variance, from a singular value decomposition.

Rows are centred with exact whole-number sums and reduced by blockwise QR to
one small triangle R, whose singular values are those of all rows. Householder
reflections make R bidiagonal, the differential qd algorithm with shifts (dqds)
finds its singular values to high relative accuracy, and a twisted factorisation
for each value gives its direction. Covariances are never formed for the fit, so
small components keep their digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.tables import write_once
from tickerlake.session import ship_package

# So many triangles meet in one task; more take another level.
FAN_IN = 32
# Singular values below this share of the largest are no direction of the data.
LEAST_SHARE = 1e-10
_TINY = np.finfo(float).tiny
_EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """``n`` rows, their ``sums`` per dimension, and one row of ``directions`` and ``variances`` per component.

    ``total`` is the variance of all dimensions together.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Whole-number rows less their mean, worked out before rounding."""
        return scaled_deviations(rows, self.n, self.sums).astype(float) / self.n

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.directions / np.sqrt(self.variances)[:, None]).T


def scaled_deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - S, exactly: in 64 bits where that holds them, else in Python's whole numbers."""
    largest = max(int(np.abs(rows).max(initial=0)), max((abs(int(s)) // max(n, 1) for s in sums), default=0) + 1)
    if largest * n < 1 << 62:
        return rows * np.int64(n) - sums.astype(np.int64)
    return rows.astype(object) * n - np.array([int(s) for s in sums], object)


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and V of U' R V, upper bidiagonal, by Householder reflections."""
    b, size = r.astype(float).copy(), len(r)
    v = np.eye(size)
    for k in range(size):
        w = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(w, w @ b[k:, k:])
        if k + 2 < size:
            w = _reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _reflector(x: np.ndarray) -> np.ndarray:
    w = x.copy()
    w[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(w)
    return w / length if length else w


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform of q and e; also the d of every step, negative where the shift was too large."""
    d, new_q, new_e, seen = q[0] - shift, [], [], []
    for k in range(len(e)):
        seen.append(d)
        if d < 0:
            return q, e, seen
        total = d + e[k] or _TINY
        ratio = q[k + 1] / total
        new_q.append(total)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*seen, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """The squared singular values of an upper bidiagonal matrix, smallest first, by dqds."""
    q, e = [float(a) ** 2 for a in diagonal], [float(b) ** 2 for b in above]
    found, shifted = [], 0.0
    while q:
        upper = min(q)
        while e and e[-1] > _EPS**2 * (shifted + q[-1]) and q[-1] > 0:
            split = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= _EPS**2 * (shifted + q[k])), None)
            if split is not None:  # two independent parts
                rest = squared_singular_values(np.sqrt(q[split + 1 :]), np.sqrt(e[split + 1 :]))
                found += [shifted + value for value in rest]
                q, e = q[: split + 1], e[:split]
                upper = min(q)
                continue
            # The inverse's trace bounds the smallest value from below; halfway up to the least bound from above is tried first.
            plain = _qd_step(q, e, 0.0)
            upper = min(upper, min(plain[2]))
            if upper <= 0:
                q, e = plain[:2]
                q[-1] = 0.0
                break
            lower = 1 / sum(1 / d for d in plain[2])
            for shift in ((lower + upper) / 2, lower * (1 - 4 * _EPS), 0.0):
                new_q, new_e, seen = _qd_step(*plain[:2], shift)
                if min(seen) >= 0:
                    break
                upper = min(upper, shift)
            q, e, shifted, upper = new_q, new_e, shifted + shift, upper - shift
        found.append(shifted + max(q.pop(), 0.0))
        if e:
            e.pop()
    return sorted(found)


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Unit eigenvectors of B'B for an eigenvalue, from twisted factorisations, best twist first.

    B'B - value is factored from the top and from the bottom; where the two meet,
    at the twist, the remainder is small for an eigenvalue. Later twists give the
    other vectors of a repeated eigenvalue.
    """
    size = len(diagonal)
    d = np.maximum(diagonal**2, _TINY / _EPS)
    low = above * diagonal[:-1] / d[:-1]
    down, up = np.zeros(size - 1), np.zeros(size - 1)
    s, p = np.full(size, -value), np.full(size, d[-1] - value)
    for k in range(size - 1):
        pivot = s[k] + d[k] or _EPS * value
        down[k] = d[k] * low[k] / pivot
        s[k + 1] = down[k] * low[k] * s[k] - value
    for k in range(size - 2, -1, -1):
        p[k + 1] = p[k + 1] or _EPS * value
        pivot = d[k] * low[k] ** 2 + p[k + 1] or _EPS * value
        up[k] = low[k] * d[k] / pivot
        p[k] = p[k + 1] * d[k] / pivot - value
    for twist in np.argsort(np.abs(s + p + value)):
        z = np.zeros(size)
        z[twist] = 1
        for k in range(twist - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(twist, size - 1):
            z[k + 1] = -up[k] * z[k]
        yield z / np.linalg.norm(z)


def right_singular_vectors(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of R and their right vectors, as rows."""
    scale = np.abs(r).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((0, len(r)))
    diagonal, above, v = bidiagonalise(r / scale)
    sides = np.abs(diagonal[:-1]) + np.abs(diagonal[1:])
    above[np.abs(above) <= len(r) * _EPS * sides] = 0  # independent parts
    values = np.array(squared_singular_values(diagonal, above)[::-1])
    values = values[values > LEAST_SHARE**2 * values[0]][:count]
    vectors: list[np.ndarray] = []
    for value in values:
        best, left = None, 0.0
        near = [w for w, other in zip(vectors, values) if other - value < 1e-6 * values[0]]
        for z in twisted_vectors(diagonal, above, value):
            for _ in range(2):
                z = z - sum((w @ z) * w for w in near)
            if np.linalg.norm(z) > left:
                best, left = z, np.linalg.norm(z)
            if left > 0.5 or not near:
                break
        vectors.append(best / left)
    return values * scale**2, np.array(vectors) @ v.T


def _rows(vectors: pa.Array, width: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def fit(vectors: DataFrame, components: int = 32, vector_col: str = "vector") -> Whitening:
    """Learn the whitening of whole-number vectors (an array of long per row, none null).

    Shorter vectors count as filled with zeros. Directions in which the data
    do not vary are left out, so there may be fewer components than asked for,
    and none for an empty table or equal rows. The driver gets sums and one
    triangle, whose size depends on the number of dimensions alone.
    """
    ship_package(vectors.sparkSession)
    source = vectors.select(F.col(vector_col).cast("array<long>").alias("v"))
    at = source.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"))
    sums = np.array([int(r.s) for r in sorted(at.collect())], object)
    n, width = source.count(), len(sums)
    learned = Whitening(n, sums, np.zeros((0, width)), np.zeros(0), 0.0)
    if not width:
        return learned

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, learned.centred(_rows(batch.column(0), width))]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_pydict({"r": [r.tobytes()]})

    def merge(triangles: pa.Table) -> pa.Table:
        r = np.zeros((0, width))
        for part in triangles["r"].to_pylist():
            r = np.linalg.qr(np.vstack([r, np.frombuffer(part).reshape(-1, width)]), mode="r")
        return pa.table({"r": [r.tobytes()]})

    parts = write_once(source.mapInArrow(reduce_rows, "r binary"), "triangles")
    while (left := parts.count()) > 1:
        group = F.monotonically_increasing_id().alias("at")
        lots = parts.select("r", F.pmod(F.xxhash64(group), F.lit(-(-left // FAN_IN))).alias("lot"))
        parts = write_once(lots.groupBy("lot").applyInArrow(merge, "r binary"), "triangles")
    r = np.zeros((width, width))
    found = np.frombuffer(parts.first().r).reshape(-1, width)
    r[: len(found)] = found
    learned.total = float((r**2).sum()) / n
    squares, learned.directions = right_singular_vectors(r, components)
    learned.variances = squares / n
    return learned


def identity_error(vectors: DataFrame, learned: Whitening, vector_col: str = "vector") -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    size, width = len(learned.variances), len(learned.sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.hstack([learned.apply(_rows(batch.column(0), width)), np.ones((batch.num_rows, 1))])
            total += rows.T @ rows
        at = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], ["a", "b", "x"])

    parts = vectors.select(F.col(vector_col).cast("array<long>")).mapInArrow(products, "a long, b long, x double")
    total = np.zeros((size + 1, size + 1))
    for a, b, x in parts.groupBy("a", "b").agg(F.sum("x")).collect():
        total[a, b] = x / learned.n
    mean = total[-1, :-1]
    return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, learned: Whitening, vector_col: str = "vector") -> DataFrame:
    """Replace the vector of every row by ``deviation`` and ``whitened`` (an array, one value per component).

    ``deviation`` is the sum over all dimensions of (n * x - S) squared, exact,
    and null where a 64-bit number cannot hold it. Other columns are kept; one
    that has a new name is replaced. Repeated rows get equal values.
    """
    ship_package(vectors.sparkSession)
    width = len(learned.sums)
    kept = [c for c in vectors.columns if c.lower() not in (vector_col.lower(), "deviation", "whitened")]
    source = vectors.select(*kept, F.col(vector_col).cast("array<long>"))
    new = [T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    schema = T.StructType([*source.schema.fields[:-1], *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column(len(kept)), width)
            scaled = scaled_deviations(rows, learned.n, learned.sums)
            if float(np.abs(scaled).max(initial=0)) ** 2 * max(width, 1) > 2.0**62:
                scaled = scaled.astype(object)
            squares = [int(x) if x < 1 << 63 else None for x in (scaled * scaled).sum(axis=1)]
            white = learned.apply(rows)
            offsets = np.arange(len(rows) + 1) * white.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(squares, pa.int64()), lists], schema.names)

    return source.mapInArrow(run, schema)


def shifted_vectors(embeddings: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``vector`` = floor(scale * component) + offset, for embeddings whose components are all finite.

    A finite component too large for a 64-bit whole number raises an error.
    """
    doubles = F.col("embedding").cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(F.when(finite, doubles), lambda x: F.floor(x * F.lit(scale)) + F.lit(offset))
    return embeddings.select("vec_id", whole.alias("vector")).where("vector is not null")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 32 whitened components of all ``embeddings``, one row per vector and component."""
    vectors = shifted_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    learned = fit(vectors)
    error = identity_error(vectors, learned)
    shares = F.array(*[F.lit(float(v / learned.total)) for v in learned.variances]).cast("array<double>")
    rows = whiten(vectors, learned).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(learned.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
