"""Positions within a window, also where a flood of one address is numbered in several tasks."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from botsift.operators.windows import running_count


@pytest.mark.parametrize("busy", [20, 10**6])
def test_positions_follow_arrival(spark, busy):
    rng = random.Random(1)
    rows = [("flood", 100 + i % 10, rng.randrange(10**7)) for i in range(900)] + [("flood", 105, 5)] * 30  # 30 arrive at once
    rows += [(f"ip{i % 40}", rng.randrange(200), rng.randrange(10**7)) for i in range(400)] + [(None, 100, 1)]
    events = spark.createDataFrame(rows, "ip string, t long, micros long").select(
        "ip", F.timestamp_seconds("t").alias("unix_time"), F.timestamp_micros("micros").alias("received_at")).repartition(3)
    counted = running_count(events, busy=busy)
    found = defaultdict(list)
    for row in counted.collect():
        found[row.ip, row.time_from].append((row.requests, row.received_at))
    assert sum(map(len, found.values())) == len(rows) - 1
    for positions in found.values():
        positions.sort()
        assert [n for n, _ in positions] == list(range(1, len(positions) + 1))
        assert [at for _, at in positions] == sorted(at for _, at in positions)
