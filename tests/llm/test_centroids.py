"""Progressive search and clustering against measuring every distance in full."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsift.llm import centroids

SCHEMA = "id long, vector array<float>, cluster string"


def _plain(values: np.ndarray, start: np.ndarray, rounds: int):
    centres = start.copy()
    for number in range(rounds + 1):
        distances = ((values[:, None] - centres[None])**2).sum(2)
        chosen = distances.argmin(1)
        if number < rounds:
            for k in set(chosen.tolist()):
                centres[k] = values[chosen == k].sum(0) // (chosen == k).sum()
    return chosen, distances.min(1), centres


def test_the_transform_keeps_distances():
    matrix = centroids.walsh(64)
    assert (matrix @ matrix.T == 64 * np.eye(64)).all()
    assert ((np.diff(matrix) != 0).sum(1) == np.arange(64)).all()


@pytest.mark.parametrize("spread", [1, 3, 4_000])
def test_progressive_search_finds_the_nearest_and_breaks_ties_by_number(spread):
    rng = np.random.default_rng(spread)
    vectors, points = rng.integers(-spread, spread + 1, (500, 64)), rng.integers(-spread, spread + 1, (9, 64))
    points[5], points[8], vectors[:3] = points[2], points[0], points[2]
    matrix = centroids.walsh(64)
    chosen, distances = centroids.nearest(vectors @ matrix.T, points @ matrix.T)
    full = ((vectors[:, None] - points[None])**2).sum(2)
    assert (chosen == full.argmin(1)).all() and (distances == 64 * full.min(1)).all()


def test_clusters_equal_plain_rounds_and_leave_out_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    values = (rng.normal(size=(300, 64)) / 4 + rng.integers(0, 3, (300, 1))).astype(np.float32)
    values[200:260] = values[7]  # a very common vector
    odd = [None, [], [1.0] * 63, [1.0] * 63 + [None], [1.0] * 63 + [float("nan")], [float("-inf")] * 64, [0.5] * 65]
    rows = [(i, row, "x") for i, row in enumerate(values.tolist())] + [(1_000 + i, row, None) for i, row in enumerate(odd)]
    found, centres = centroids.cluster(spark.createDataFrame(rows, SCHEMA).repartition(4), "id", "vector", -F.col("key"), clusters=5, rounds=4)
    whole = np.floor(values.astype(float) * 1_024).astype(np.int64)
    chosen, distances, expected = _plain(whole, whole[::-1][:5], 4)
    assert (centres == expected).all()
    assert sorted(map(tuple, found.collect())) == [(i, int(k), int(d)) for i, (k, d) in enumerate(zip(chosen, distances))]


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(4, [0.5] * 64, None)], SCHEMA)
    found, centres = centroids.cluster(one, "id", "vector", F.col("key"))
    assert [tuple(row) for row in found.collect()] == [(4, 0, 0)] and centres.tolist() == [[512] * 64]
    found, centres = centroids.cluster(one.limit(0), "id", "vector", F.col("key"))
    assert found.isEmpty() and not len(centres)
