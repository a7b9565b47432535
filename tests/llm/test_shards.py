"""Shards of equal size over small made-up records."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from botsift.llm import shards

SCHEMA = "id long, text string, size string, shard long"  # two names that the result adds


def _records(n: int) -> list[tuple]:
    rng = random.Random(n)
    rows = [(i, "x" * int(rng.paretovariate(1) % 900), "old", i) for i in range(n)]
    return rows + [(None, "no key", None, None), (None, None, None, None), *[(3, "again", "old", 0)] * 40, (7, "y" * 700, "old", 0)]


@pytest.mark.parametrize(("n", "most_cuts"), [(0, 4), (900, 1_024), (900, 4)])
def test_shards_hold_every_record_once_in_equal_parts(spark, monkeypatch, n, most_cuts):
    monkeypatch.setattr(shards, "MOST_CUTS", most_cuts)  # with few cuts at a time, ranges are divided again and again
    rows = _records(n)
    records = spark.createDataFrame(rows, SCHEMA).repartition(5)
    placed = shards.into_shards(records, "id", F.octet_length(F.coalesce("text", F.lit(""))) + 1, 7).collect()
    assert collections.Counter((row.id, row.text) for row in placed) == collections.Counter(row[:2] for row in rows)
    assert all(row["size"] == len(row.text or "") + 1 for row in placed)
    total, loads, slots = sum(row["size"] for row in placed), collections.Counter(), collections.defaultdict(list)
    for row in placed:
        loads[row.shard] += row["size"]
        slots[row.shard].append((row.slot, row.id, row["size"]))
    largest = max(row["size"] for row in placed)
    assert set(loads) <= set(range(7)) and max(loads.values()) - min(loads[i] for i in range(7)) <= max(largest if n == 0 else 0, total / 7 / 32)
    for shard in slots.values():
        assert sorted(slot for slot, *_ in shard) == list(range(len(shard)))
        small = [key for _, key, size in sorted(shard) if size <= total / 7 / shards.LARGE]
        assert small == sorted(small, key=lambda key: (key is not None, key))


def test_no_records_make_no_shards_and_a_single_one_makes_one(spark):
    records = spark.createDataFrame([("a", 5)], "id string, n int")
    assert [tuple(row) for row in shards.into_shards(records, "id", F.col("n"), 3).collect()] == [("a", 5, 5, 0, 0)]
    assert shards.into_shards(records.limit(0), "id", F.col("n"), 3).isEmpty()


def test_no_record_passes_through_python(spark):
    records = spark.createDataFrame([("a", 5), ("b", 6)], "id string, n int")
    plan = shards.into_shards(records, "id", F.col("n"), 3)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
