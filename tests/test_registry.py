"""Bot rules at their edges and one-batch list updates, on small made-up traffic."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from botsift.config import SWEEP, TOUCH
from botsift.operators import labels as L
from botsift.operators import registry as R
from botsift.operators import windows as W

T = 1596118430  # start of a 10-second window
EVENTS = "unix_time timestamp, category_id int, ip string, type string, received_at timestamp"
LIST = "ip string, requests bigint, added_time bigint"


def _events(spark, spec):
    rows = []
    for ip, n, t, typ in spec:
        ts = datetime.fromtimestamp(t, tz=timezone.utc)
        rows += [(ts, 1009, ip, typ, ts)] * n
    return spark.createDataFrame(rows, EVENTS)


def _detections(counts, inclusive):
    return {r.ip: r.requests for r in W.distinct_detections(counts, 20, inclusive).collect()}


def test_one_bot_one_user(spark):
    events = _events(spark, [("172.20.0.0", 3, T + s, "click") for s in range(10)]
                     + [("172.10.0.0", 1, T + s, "click") for s in range(10)])
    counts = W.window_counts(events, 10)
    assert {(r.ip, r["count"]) for r in counts.collect()} == {("172.20.0.0", 30), ("172.10.0.0", 10)}
    assert _detections(counts, True) == {"172.20.0.0": 30}
    assert _detections(counts, False) == {"172.20.0.0": 30}
    running = W.running_count(events, 10)
    bot = sorted(r.requests for r in running.filter(F.col("ip") == "172.20.0.0").collect())
    assert bot == list(range(1, 31))
    assert {int(r.time_to.replace(tzinfo=timezone.utc).timestamp()) for r in running.collect()} == {T + 9}


def test_threshold_and_window_edges(spark):
    events = _events(spark, [
        ("a", 19, T, "click"),
        ("b", 20, T, "click"),
        ("c", 20, T, "click"), ("c", 1, T + 9, "click"),
        ("d", 19, T + 9, "click"), ("d", 19, T + 10, "click"),
        ("e", 21, T, "view"),
        ("f", 21, T, "click"), ("f", 25, T + 10, "click"),
    ])
    counts = W.window_counts(events, 10)
    assert _detections(counts, True) == {"b": 20, "c": 21, "e": 21, "f": 25}
    assert _detections(counts, False) == {"c": 21, "e": 21, "f": 25}


def _list(spark, rows):
    return spark.createDataFrame(rows, LIST)


def _as_dict(df):
    return {r.ip: (r.requests, r.added_time) for r in df.collect()}


def test_release_policies_differ_on_a_silent_bot(spark):
    listed = _list(spark, [("a", 21, T + 5), ("b", 21, T + 5), ("c", 21, T + 5), ("z", 30, None)])
    seen = spark.createDataFrame([("a",), ("c",)], "ip string")
    detected = spark.createDataFrame([("c", 21)], "ip string, requests bigint")
    now = T + 606
    sweep = _as_dict(R.step(listed, detected, seen, now, 600, SWEEP))
    touch = _as_dict(R.step(listed, detected, seen, now, 600, TOUCH))
    assert sweep == {"c": (21, now), "z": (30, None)}
    assert touch == {"b": (21, T + 5), "c": (21, now), "z": (30, None)}
    # An age of exactly the release age is not stale.
    assert _as_dict(R.stale(listed, T + 605, 600)) == {}


def test_upsert_refreshes_and_keeps_others(spark):
    listed = _list(spark, [("a", 21, 100), ("b", None, None)])
    detected = spark.createDataFrame([("a", 40), ("n", 22)], "ip string, requests bigint")
    assert _as_dict(R.upsert(listed, detected, 500)) == {"a": (40, 500), "b": (None, None), "n": (22, 500)}


def test_labels_keep_every_event(spark):
    events = _events(spark, [("a", 2, T, "click"), ("b", 1, T, "click")]).unionByName(
        spark.createDataFrame([(None, None, None, None, datetime.fromtimestamp(T, tz=timezone.utc))], EVENTS))
    out = L.label_events(events, _list(spark, [("a", 1, None)]))
    assert sorted((r.ip or "", r.is_bot) for r in out.collect()) == [("", False), ("a", True), ("a", True),
                                                                     ("b", False)]


def test_scan_reads_only_its_prefix(spark):
    # Made-up store dump for the test.
    entries = spark.createDataFrame([
        ("bots:1.2.3.4", "count", "25"), ("bots:1.2.3.4", "added_time", "100"),
        ("bots:fd3c::1", "added_time", "1772409600000"), ("bots:9.9.9.9", "added_time", "x1"),
        ("BOTS:5.5.5.5", "added_time", "1"), ("dbots:1.2.3.4", "requests", "-1"),
        ("dbots:1.2.3.4", "added_time", ""), ("session:1", "user", "u"),
    ], "store_key string, field string, field_value string")
    assert _as_dict(R.scan_windowed(entries)) == {"1.2.3.4": (25, 100), "fd3c::1": (None, 1772409600000),
                                                  "9.9.9.9": (None, None)}
    assert _as_dict(R.scan_running(entries)) == {"1.2.3.4": (-1, None)}
