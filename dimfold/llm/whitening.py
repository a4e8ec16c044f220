"""Whitening embeddings with an exact, bit-sliced scatter matrix.

Entries become whole numbers. In each block of rows a dimension's numbers are
shifted to start at zero and cut into bit planes, and every plane is packed
across the rows into 64-bit words. The sum of products of two dimensions is
then a weighted sum of the set bits that their planes have in common, so all
cross-products are exact. They are centred as whole numbers too; only the
finished covariance becomes floating point, for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.frames import staged

SCALE = 1024
#: Whole numbers stop here, far above any embedding, so that sums fit 38 digits.
_MOST = float(1 << 40)
_BLOCK = 1 << 14


def bit_planes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Planes of a block (rows x dimensions, from 0), packed over the rows; the
    dimension and the power of two of each plane."""
    bits = [int(m).bit_length() for m in numbers.max(0)]
    dims = np.repeat(np.arange(len(bits)), bits)
    powers = np.concatenate([np.arange(b) for b in bits]).astype(np.int64)
    padded = np.zeros((len(dims), -(-len(numbers) // 64) * 64), np.uint8)
    padded[:, : len(numbers)] = numbers.T[dims] >> powers[:, None] & 1
    return np.packbits(padded, axis=1).view(np.uint64), dims, powers


def scatter(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums and cross-products of whole numbers (rows x dimensions), as Python integers."""
    size = numbers.shape[1]
    least = numbers.min(0)
    planes, dims, powers = bit_planes(numbers - least)
    common = np.array([np.bitwise_count(planes & plane).sum(1, dtype=np.int64) for plane in planes]).reshape(len(dims), len(dims))
    fits = len(dims) == 0 or 2 * int(powers.max() + 1) + len(numbers).bit_length() < 63
    weights = np.zeros((len(dims), size), np.int64 if fits else object)
    weights[np.arange(len(dims)), dims] = 1 << powers
    products = (weights.T @ common @ weights).astype(object)
    shifted = (numbers - least).sum(0).astype(object)
    least = least.astype(object)
    sums = shifted + len(numbers) * least
    return sums, products + np.outer(shifted, least) + np.outer(least, sums)


@dataclass
class Whitener:
    """What the fit leaves: rows ``n``, exact ``sums``, and of each component its
    direction (a column of ``directions``), eigenvalue and share of the variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    values: np.ndarray
    explained: np.ndarray


def _numbers(column: pa.ListArray, size: int) -> np.ndarray:
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(entries * SCALE), -_MOST, _MOST).astype(np.int64)


def usable_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector has only finite entries and the usual length.

    The usual length is the most frequent one, of equals the smallest.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), vector.alias("vector")).filter(finite & (F.size(vector) > 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("vector") == (usual["size"] if usual else 0))


def fit(vectors: DataFrame, components: int = 8) -> Whitener | None:
    """Learn the whitening of ``vectors`` (see ``usable_vectors``) from all of them.

    None without rows. Directions without variance are left out, so fewer than
    ``components`` can remain. The driver receives one number for each pair of dimensions.
    """
    first = vectors.select(F.size("vector").alias("size")).first()
    if first is None:
        return None
    size = first["size"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, products = 0, np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            for start in range(0, len(batch), _BLOCK):
                numbers = _numbers(batch.column(0).slice(start, _BLOCK), size)
                s, p = scatter(numbers)
                count, total, products = count + len(numbers), total + s, products + p
        if count:
            a, b = np.triu_indices(size)
            cells = [(-1, -1, count), *((-1, i, x) for i, x in enumerate(total)), *zip(a.tolist(), b.tolist(), products[a, b])]
            a, b, x = zip(*cells)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(map(Decimal, x), pa.decimal128(38, 0))], ["a", "b", "x"])

    cells = vectors.select("vector").mapInArrow(sums, "a long, b long, x decimal(38,0)").groupBy("a", "b").agg(F.sum("x").alias("x"))
    found = {(r["a"], r["b"]): int(r["x"]) for r in cells.collect()}
    n, total = found[-1, -1], [found[-1, i] for i in range(size)]
    centred = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            centred[i, j] = centred[j, i] = (n * found[i, j] - total[i] * total[j]) / n**2
    values, directions = np.linalg.eigh(centred)
    values, directions = values[::-1], directions[:, ::-1]
    trace = float(np.trace(centred))
    kept = min(components, int((values > trace * 1e-12).sum())) if trace > 0 else 0
    directions = directions[:, :kept] * np.sign(directions[np.abs(directions[:, :kept]).argmax(0), np.arange(kept)])
    return Whitener(n, total, directions, values[:kept], values[:kept] / trace if kept else values[:0])


def whiten(vectors: DataFrame, model: Whitener) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one number for each component).

    ``deviation`` is the exact squared distance of ``n`` times the whole-number
    vector from the sum of all, NULL where it exceeds a long.
    """
    n, size = model.n, len(model.sums)
    sums, scaled = np.array(model.sums, object), model.directions / np.sqrt(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(batch.column(1), size)
            reach = n * int(np.abs(numbers).max()) + max(map(abs, sums)) if len(numbers) else 0
            if size * reach**2 < 2**63:
                apart = n * numbers - sums.astype(np.int64)
            else:
                apart = n * numbers.astype(object) - sums
            deviation = [x if x < 2**63 else None for x in (apart * apart).sum(1).tolist()]
            whitened = apart.astype(np.float64) / n @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.int64()), pa.array(list(whitened), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    return vectors.select("vec_id", "vector").mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of ``whitened`` and the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return 0.0
    entry = lambda i: F.get("whitened", i)
    found = whitened.agg(*[F.covar_pop(entry(i), entry(j)).alias(f"c{k}") for k, (i, j) in enumerate(pairs)]).first()
    return max(abs(x - (i == j)) for x, (i, j) in zip(found, pairs))


def whitened_components(rows: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whiten the vectors of ``rows`` and return one row per vector and component.

    Rows whose vector is NULL, empty, of unusual length or not finite are left
    out; NULL and repeated ids stay. No usable rows, or vectors that are all
    equal, give no rows. Columns: ``vec_id``, ``component`` (from 1), ``n``,
    ``deviation``, ``whitened``, ``explained``, ``identity_error``.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    model = fit(vectors, components)
    if model is None:
        model = Whitener(1, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    out = staged(whiten(vectors, model), "whitened-vectors")
    error = identity_error(out, len(model.values))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return out.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
