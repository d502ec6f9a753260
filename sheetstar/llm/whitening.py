"""Whitening of embeddings from exact integer cross-products.

Entries become integers of a fixed step. For each block of rows, every
dimension is shifted to start at 0 and taken apart into bit planes; a plane
is packed across rows into words. The number of rows in which two planes are
both set is the popcount of their AND, and the sum of these numbers, each
weighted by its two bits, is the cross-product of two dimensions. Blocks are
added up and centred as integers, so no digit is lost before the
eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetstar.llm.tables import free_name, written

# Steps beyond this number, either side of 0, count as this number.
MOST_STEPS = 1 << 40
# Rows whose bit planes are held at once.
BLOCK_ROWS = 1 << 16
# Directions with less than this share of all variance count as flat.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What whitening vectors needs: centre, directions, and how well they fit."""

    rows: int
    sums: tuple[int, ...]
    directions: np.ndarray  # one column per component, each over the root of its variance
    explained: tuple[float, ...]
    identity_error: float = float("nan")


NOTHING = Whitening(0, (), np.zeros((0, 0)), ())


def steps(vector: Column, scale: int) -> Column:
    """Entries as whole numbers of 1 / ``scale``, rounded down; null unless all entries are finite."""
    bound = F.lit(float(MOST_STEPS))

    def whole(entry: Column) -> Column:
        return F.floor(F.greatest(-bound, F.least(bound, entry.cast("double") * scale)))

    # A comparison with null is null, and Spark orders NaN above infinity.
    finite = F.forall(vector, lambda entry: F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, whole))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as rows."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def cross_products(block: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers."""
    low = block.min(axis=0)
    shifted = (block - low).astype(np.uint64)
    widths = [int(top).bit_length() for top in shifted.max(axis=0)]
    padding = np.zeros((-len(block) % 64, block.shape[1]), np.uint64)
    shifted = np.vstack([shifted, padding])
    planes, column, weight = [], [], []
    for bit in range(max(widths)):
        wide = np.flatnonzero(np.array(widths) > bit)
        packed = np.packbits((shifted[:, wide] >> np.uint64(bit)).astype(np.uint8) & 1, axis=0)
        planes.append(np.ascontiguousarray(packed.T).view(np.uint64))
        column += wide.tolist()
        weight += [1 << bit] * len(wide)
    products = np.zeros((block.shape[1],) * 2, dtype=object)
    sums = np.zeros(block.shape[1], dtype=object)
    if planes:
        words = np.vstack(planes)
        both = np.zeros((len(words),) * 2, np.int64)
        for i, plane in enumerate(words):
            both[i, i:] = np.bitwise_count(plane & words[i:]).sum(axis=1, dtype=np.int64)
        both += np.triu(both, 1).T
        weights = np.array(weight, dtype=object)
        np.add.at(products, np.ix_(column, column), both * np.outer(weights, weights))
        np.add.at(sums, column, both.diagonal() * weights)
    low = low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(block) * np.outer(low, low)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    held: list[np.ndarray] = []
    for batch in batches:
        if batch.num_rows:
            held.append(matrix(batch.column(0)))
        if sum(map(len, held)) >= BLOCK_ROWS:
            yield np.vstack(held)
            held = []
    if held:
        yield np.vstack(held)


def _with_ones(block: np.ndarray) -> np.ndarray:
    """Another column of ones: its products with the others are their sums, with itself the row count."""
    return np.hstack([block, np.ones((len(block), 1), block.dtype)])


def _upper(total: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    i, j = np.triu_indices(len(total))
    return pa.record_batch([pa.array(i), pa.array(j), pa.array(total[i, j].tolist(), kind)], ["i", "j", "total"])


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """The symmetric matrix of all parts; it has a row per dimension, however many vectors there are."""
    full = np.zeros((size, size), dtype=object)
    for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        full[r["i"], r["j"]] = full[r["j"], r["i"]] = r["total"]
    return full


def fit(distinct: DataFrame, size: int, components: int) -> Whitening:
    """Whitening of a table with one column of distinct integer vectors, all of length ``size``.

    Directions without variance are left out, so there can be fewer than
    ``components``, and none for a single vector.
    """

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(cross_products(_with_ones(block)) for block in _blocks(batches))
        if isinstance(total, np.ndarray):
            yield _upper(total, pa.decimal128(38, 0))

    products = _summed(distinct.mapInArrow(multiplied, "i long, j long, total decimal(38,0)"), size + 1)
    products = np.vectorize(int, otypes=[object])(products)
    rows, sums = products[-1, -1], products[-1, :-1]
    centred = products[:-1, :-1] * rows - np.outer(sums, sums)
    covariance = (centred / (rows * rows)).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST_SHARE * np.trace(covariance)]
    found = Whitening(rows, tuple(sums), directions[:, order] / np.sqrt(variances[order]),
                      tuple((variances[order] / np.trace(covariance)).tolist()))
    if not len(order):
        return found

    def squared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for block in _blocks(batches):
            white = _with_ones(project(block, found))
            total = total + white.T @ white
        if isinstance(total, np.ndarray):
            yield _upper(total, pa.float64())

    measured = _summed(distinct.mapInArrow(squared, "i long, j long, total double"), len(order) + 1).astype(float) / rows
    apart = measured[:-1, :-1] - np.outer(measured[-1, :-1], measured[-1, :-1]) - np.eye(len(order))
    return Whitening(found.rows, found.sums, found.directions, found.explained, float(np.abs(apart).max()))


def project(block: np.ndarray, whitening: Whitening) -> np.ndarray:
    """Whitened rows of integer vectors."""
    centre = [divmod(s, whitening.rows) for s in whitening.sums]
    near = block - np.array([whole for whole, _ in centre])
    return (near - np.array([rest / whitening.rows for _, rest in centre])) @ whitening.directions


def deviations(block: np.ndarray, whitening: Whitening) -> np.ndarray:
    """Exact sum over dimensions of (rows * entry - sum of entries) squared, as Python integers."""
    rows = whitening.rows
    centre = [divmod(s, rows) for s in whitening.sums]
    near, rest = block - np.array([whole for whole, _ in centre]), [r for _, r in centre]
    farthest = int(np.abs(near).max(initial=0))
    if farthest * max(rows, farthest) * len(rest) < 1 << 62:
        near_squared, crossed = (near * near).sum(axis=1), near @ np.array(rest)
    else:
        near = near.astype(object)
        near_squared, crossed = (near * near).sum(axis=1), near @ np.array(rest, dtype=object)
    return near_squared.astype(object) * rows**2 - crossed.astype(object) * 2 * rows + sum(r * r for r in rest)


def whiten(df: DataFrame, vector: str, scale: int = 64, components: int = 16) -> tuple[DataFrame, Whitening]:
    """``df`` with the columns whitened and deviation, and the whitening itself.

    Entries count in steps of 1 / ``scale``. Each distinct vector has a say of
    one in the fit, however often it is repeated. Rows whose vector is null or
    empty or holds a null, NaN or infinite entry are left out, and so are vectors of
    another length than most distinct ones have (of two such lengths, the
    greater). ``whitened`` holds an entry per component, by falling variance;
    its covariance over the distinct vectors is the identity but for
    ``identity_error``. ``deviation`` is the squared distance from the centre
    times the square of the number of distinct vectors, an exact integer.
    Existing columns named whitened or deviation are replaced. An empty table
    stays empty.
    """
    whole = free_name(df, "_steps")
    usable = df.withColumn(whole, steps(F.col(vector), scale)).where(F.size(whole) > 0)
    distinct = written(usable.select(whole).distinct(), "distinct-vectors")
    usual = distinct.groupBy(F.size(whole).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    whitening = fit(distinct.where(F.size(whole) == size), size, components) if size else NOTHING

    @F.arrow_udf("struct<whitened array<double>, deviation decimal(38,0)>")
    def applied(vectors: pa.Array) -> pa.Array:
        block = matrix(vectors)
        white = project(block, whitening)
        ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
             pa.array(deviations(block, whitening).tolist(), pa.decimal128(38, 0))], ["whitened", "deviation"])

    result = free_name(df, "_result")
    done = usable.where(F.size(whole) == size).withColumn(result, applied(F.col(whole)))
    return done.withColumns({c: F.col(result)[c] for c in ("whitened", "deviation")}).drop(whole, result), whitening
