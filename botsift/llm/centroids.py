"""Clusters of vectors around centroids, with exact integer distances found by Walsh-Hadamard progressive search.

Vectors and centroids are integers and are transformed once by a Walsh-Hadamard matrix, which keeps distances but for a
factor of their length. The coefficients come coarse to fine, so the first few tell most centroids apart: the one that leads
after them is measured to the end, and any other is given up as soon as its sum is strictly larger. Centroids that could be as
near are always measured in full, so the nearest is exact and ties go to the smaller number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.llm.storage import store

LARGEST = 1 << 24  # a component's size; sums over the squares of 64 coefficients then fit into 64 bits
COARSE = 8  # coefficients before the leading centroid is chosen
SLICE = 16_384  # vectors compared at once


def walsh(length: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows ordered from few sign changes to many."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < length:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix) != 0).sum(1))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, both given and measured in transformed coefficients."""
    rows, width = np.arange(len(vectors)), vectors.shape[1]
    coarse = ((vectors[:, None, :COARSE] - centroids[None, :, :COARSE])**2).sum(2)
    leading = coarse.argmin(1)
    bar = coarse[rows, leading] + ((vectors[:, COARSE:] - centroids[leading, COARSE:])**2).sum(1)
    vector, centroid = np.nonzero(coarse <= bar[:, None])
    reached, done = coarse[vector, centroid], COARSE
    while done < width:
        upto = min(2 * done, width)
        reached = reached + ((vectors[vector, done:upto] - centroids[centroid, done:upto])**2).sum(1)
        left = reached <= bar[vector]
        vector, centroid, reached, done = vector[left], centroid[left], reached[left], upto
    full = np.full(coarse.shape, np.iinfo(np.int64).max)
    full[vector, centroid] = reached
    best = full.argmin(1)
    return best, full[rows, best]


def transformed(vectors: DataFrame, key: str, vector: str, length: int, scale: int) -> DataFrame:
    """key and coefficients (32-bit integers as binary) of floor(scale * component) of all whole, finite vectors of a length.

    Vectors that are null, of another length, or with a null, infinite or NaN component are left out. A component beyond
    LARGEST after scaling raises an error, since distances would no longer fit into 64 bits.
    """
    matrix = walsh(length)

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            values = np.floor(scale * rows.column("vector").flatten().to_numpy().astype(np.float64)).reshape(-1, length)
            if values.size and np.abs(values).max() > LARGEST:
                raise ValueError(f"components must lie within {LARGEST} / {scale} of zero")
            coefficients = (values.astype(np.int64) @ matrix.T).astype("<i4")
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array([row.tobytes() for row in coefficients], pa.binary())], ["key", "coefficients"])

    x = F.col(f"`{vector}`").cast("array<double>")
    usable = (F.size(x) == length) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    chosen = vectors.select(F.col(f"`{key}`").alias("key"), x.alias("vector")).where(F.coalesce(usable, F.lit(False)))
    return store(chosen.mapInArrow(transform, f"key {vectors.schema[key].dataType.simpleString()}, coefficients binary"), "coefficients")


def cluster(vectors: DataFrame, key: str, vector: str, order: Column, clusters: int = 8, rounds: int = 10,
            length: int = 64, scale: int = 1_024) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every usable vector (key, cluster, distance squared), and the centroids' integer components.

    Centroids start as the `clusters` first vectors by `order`, a column of `key`, equal ones by their coefficients. In each
    round every vector goes to its nearest centroid, and each centroid that has vectors moves to the floor of their mean.
    With fewer vectors there are fewer clusters; without any there are no rows and no centroids. See `transformed` for
    which vectors are usable. `length` must be a power of two, 8 at least.
    """
    matrix, points = walsh(length), transformed(vectors, key, vector, length, scale)
    first = points.withColumn("order", order).orderBy("order", "coefficients").limit(clusters).collect()
    start = np.array([np.frombuffer(row.coefficients, "<i4") for row in first], np.int64).reshape(-1, length)
    centroids = start @ matrix // length  # the matrix is its own inverse but for the factor

    def search(batches: Iterable[pa.RecordBatch], moved: np.ndarray):
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = batch.slice(at, SLICE)
                x = np.frombuffer(b"".join(rows.column("coefficients").to_pylist()), "<i4").reshape(-1, length).astype(np.int64)
                yield rows, x, *nearest(x, moved)

    for _ in range(rounds if len(first) else 0):
        def add_up(batches: Iterable[pa.RecordBatch], moved=centroids @ matrix.T) -> Iterator[pa.RecordBatch]:
            sums, n = np.zeros((len(moved), length), np.int64), np.zeros(len(moved), np.int64)
            for _, x, chosen, _ in search(batches, moved):
                np.add.at(sums, chosen, x)
                n += np.bincount(chosen, minlength=len(moved))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(moved)), length)), pa.array(np.tile(np.arange(length), len(moved))),
                 pa.array(sums.ravel()), pa.array(np.repeat(n, length))], ["cluster", "place", "total", "n"])

        added = points.select("coefficients").mapInArrow(add_up, "cluster long, place long, total long, n long").groupBy(
            "cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
        sums, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for row in added.collect():  # a number for each component of each centroid
            sums[row.cluster, row.place], n[row.cluster] = row.total, row.n
        centroids = np.where(n[:, None] > 0, (sums @ matrix // length) // np.maximum(n, 1)[:, None], centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, chosen, distance in search(batches, centroids @ matrix.T):
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(chosen, pa.int32()), pa.array(distance // length)], ["key", "cluster", "distance"])

    return points.mapInArrow(assign, f"key {points.schema['key'].dataType.simpleString()}, cluster int, distance long"), centroids
