"""The streaming detectors equal the closed-form replay, also across a restart."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from botsift.config import RUNNING, WINDOWED
from botsift.operators import replay as RP
from botsift.streaming.detectors import start_running_detector, start_windowed_labels, start_windowed_list
from botsift.streaming.store import BatchTable, SnapshotStore

T = 1596118430  # start of a 10-second window; a multiple of the 5-second step
SCHEMA = "unix_time timestamp, category_id int, ip string, type string, received_at timestamp"


def _ts(s: float) -> datetime:
    return datetime.fromtimestamp(s, tz=timezone.utc)


def _batches():
    """Rows per micro-batch, each batch arriving within one 5-second step.

    Three bots detected together, one returns after the release age without
    being detected, one is silent, one is detected again; a late event
    arrives for a closed window; a person browses throughout.
    """
    b0 = [("a", T)] * 21 + [("b", T)] * 21 + [("c", T)] * 21 + [("u", T + 2)]
    b1 = [("a", T + 604), ("u", T + 600)]
    b2 = [("a", T + 605)] + [("c", T + 605)] * 21 + [("u", T + 606)]
    b3 = [("a", T + 3), ("u", T + 611)]
    out = []
    for k, rows in enumerate([b0, b1, b2, b3]):
        arrival = [T + 1, T + 601, T + 606, T + 611][k]
        out.append([(_ts(t), 1009, ip, "click", _ts(arrival + 0.25)) for ip, t in rows])
    return out


def _write_batches(spark, folder, batches):
    for k, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{k:03d}")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
        # The file source takes files oldest first; make the order explicit.
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + k, 1_000_000 + k))


def _clock(batches):
    clocks = [(int(rows[0][4].timestamp()) // 5 + 1) * 5 for rows in batches]
    return lambda batch_id: clocks[min(batch_id, len(clocks) - 1)]


def _stream(spark, folder):
    return (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _closed_form(spark, batches, cfg, running: bool):
    rows = [r for b in batches for r in b]
    events = RP.with_batches(spark.createDataFrame(rows, SCHEMA), "received_at", 5)
    start = spark.createDataFrame([], "ip string, requests bigint, added_time bigint")
    parts = RP.prepare(events, start, cfg)
    labels = RP.label_rows(parts)
    return labels, RP.final_list(parts)


def _label_counter(df):
    return Counter((r.batch_time, r.ip, int(r.unix_time.timestamp()), r.is_bot) for r in df.collect())


def _list_dict(df):
    return {r.ip: (r.requests, r.added_time) for r in df.collect()}


@pytest.fixture()
def workdir(tmp_path):
    return str(tmp_path)


def test_running_detector_stream_equals_replay(spark, workdir):
    batches = _batches()
    src = os.path.join(workdir, "in")
    _write_batches(spark, src, batches)
    store = SnapshotStore(os.path.join(workdir, "list"))
    sink = BatchTable(os.path.join(workdir, "labels"))
    q = start_running_detector(_stream(spark, src), store, sink, os.path.join(workdir, "ckpt"), RUNNING,
                               clock=_clock(batches), trigger={"availableNow": True})
    q.awaitTermination(300)
    got = _label_counter(sink.read(spark))
    expected_labels, expected_list = _closed_form(spark, batches, RUNNING, True)
    assert got == _label_counter(expected_labels)
    assert sum(got.values()) == sum(len(b) for b in batches)
    final = store.read(spark, len(batches) - 1)
    assert _list_dict(final) == _list_dict(expected_list)
    # The silent bot b stays listed under the touch policy.  Without a
    # watermark, a's late event lifts its first window to 22 and detects it again.
    listed = _list_dict(final)
    assert listed["b"] == (21, T + 5)
    assert listed["a"] == (22, _clock(batches)(3))
    assert got[(_clock(batches)(2), "a", T + 605, False)] == 1


def test_running_detector_restart_equals_one_run(spark, workdir):
    batches = _batches()
    src = os.path.join(workdir, "in")
    _write_batches(spark, src, batches[:2])
    store = SnapshotStore(os.path.join(workdir, "list"))
    sink = BatchTable(os.path.join(workdir, "labels"))
    ckpt = os.path.join(workdir, "ckpt")
    clock = _clock(batches)
    q = start_running_detector(_stream(spark, src), store, sink, ckpt, RUNNING, clock=clock,
                               trigger={"availableNow": True})
    q.awaitTermination(300)
    _write_batches_from(spark, src, batches, 2)
    q = start_running_detector(_stream(spark, src), store, sink, ckpt, RUNNING, clock=clock,
                               trigger={"availableNow": True})
    q.awaitTermination(300)
    expected_labels, _ = _closed_form(spark, batches, RUNNING, True)
    assert _label_counter(sink.read(spark)) == _label_counter(expected_labels)


def _write_batches_from(spark, folder, batches, first):
    for k in range(first, len(batches)):
        path = os.path.join(folder, f"part-{k:03d}")
        spark.createDataFrame(batches[k], SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + k, 1_000_000 + k))


def test_windowed_detector_streams_equal_replay(spark, workdir):
    batches = _batches()
    src = os.path.join(workdir, "in")
    _write_batches(spark, src, batches)
    store = SnapshotStore(os.path.join(workdir, "list"))
    sink = BatchTable(os.path.join(workdir, "labels"))
    clock = _clock(batches)
    q = start_windowed_list(_stream(spark, src), store, os.path.join(workdir, "ckpt-list"), WINDOWED,
                            clock=clock, trigger={"availableNow": True})
    q.awaitTermination(300)
    q = start_windowed_labels(_stream(spark, src), store, sink, os.path.join(workdir, "ckpt-label"), pinned=True,
                              clock=clock, trigger={"availableNow": True})
    q.awaitTermination(300)
    expected_labels, expected_list = _closed_form(spark, batches, WINDOWED, False)
    got = _label_counter(sink.read(spark))
    assert got == _label_counter(expected_labels)
    final = store.read(spark, len(batches) - 1)
    assert _list_dict(final) == _list_dict(expected_list)
    # Sweep releases the silent bot b too; c was detected again.
    assert set(_list_dict(final)) == {"c"}
    assert got[(clock(2), "a", T + 605, False)] == 1
