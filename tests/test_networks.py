"""Addresses compared by value and bursts spread over a network, against Python's own reading of addresses."""

from __future__ import annotations

import ipaddress
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from botsift.functions.addresses import address_and_network
from botsift.operators.suspects import networks_over_threshold
from botsift.plans.detection import rotating_networks

ODD = [
    None, "", " ", "::", "::1", "1::", ":::", "1:::2", "1::2::3", ":1:2:3:4:5:6:7", "1:2:3:4:5:6:7:", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8",
    "1:2:3:4::5:6:7:8", "1:2:3:4:5:6:7:8:9", "FD3C:0001::0a", "fd3c:1:0:0:0:0:0:a", "12345::", "g::", "fe80::1%eth0", "::ffff:1.2.3.4", "::ffff:102:304", "::1.2.3",
    "1.2.3.4::", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "1.2.3.4", " 1.2.3.4 ", "01.2.3.4", "1.2.3.256", "1.2.3", "1.2.3.4.5", "1.2.3.4\n", "255.255.255.255", "0:0:1::2",
    "0:0:0:1::", "10:0:0:100::5", "1:0:0:4:5:0:0:8"]


def _read(text):
    """Value and network of an address, or None."""
    try:
        address = ipaddress.ip_address(text.strip(" "))
    except (ValueError, AttributeError):
        return None
    if getattr(address, "scope_id", None):
        return None
    return address, str(ipaddress.ip_network((address, 24 if address.version == 4 else 64), strict=False))


def test_addresses_are_read_by_value(spark):
    rng = random.Random(2)
    made = [str(ipaddress.IPv6Address(rng.getrandbits(128) & rng.getrandbits(128) & (-1 << rng.choice([0, 40, 70, 90])))) for _ in range(300)]
    texts = ODD + made + [ipaddress.IPv6Address(text).exploded.upper() for text in made]
    rows = spark.createDataFrame([(text,) for text in texts], "ip string").select("ip", address_and_network(F.col("ip")).alias("at")).collect()
    spelled = defaultdict(set)
    for row in rows:
        expected = _read(row.ip)
        assert (row["at"] is None) == (expected is None), row.ip
        if expected:
            assert row["at"].network == expected[1], row.ip
            spelled[expected[0]].add(row["at"].address)
    assert all(len(values) == 1 for values in spelled.values()) and len(set.union(*spelled.values())) == len(spelled)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_networks_that_reach_the_threshold_together(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    counts, together = defaultdict(int), defaultdict(lambda: [0, 0])
    for row in spark.read.parquet(f"{folder}/click_events.parquet").selectExpr("ip", "unix_seconds(unix_time) AS t").dropna().collect():
        if known := _read(row.ip):
            counts[(row.t // 10 * 10, *known)] += 1
    for (start, _, network), n in counts.items():
        if n < 20:
            together[start, network][0] += n
            together[start, network][1] += 1
    expected = {(*key, n, addresses) for key, (n, addresses) in together.items() if n >= 20}
    rows = rotating_networks(spark, folder).withColumn("window_start", F.unix_seconds("window_start")).collect()
    assert {tuple(row) for row in rows} == expected and len(rows) == len(expected)


def test_networks_are_counted_in_all_tasks_of_a_shuffle(spark):
    """However few or many rows there are; else each task's addresses grow with the input."""
    events = spark.range(300).selectExpr("concat('10.0.', id % 10, '.', id % 30) AS ip", "timestamp_seconds(id % 7) AS unix_time")
    found = networks_over_threshold(events)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert {(r.network, r.events, r.addresses) for r in found.collect()} == {(f"10.0.{i}.0/24", 30, 3) for i in range(10)}
