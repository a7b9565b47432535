"""The closed-form replay equals a literal batch-by-batch run of the detectors."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from botsift.config import RUNNING, WINDOWED
from botsift.operators import registry as R
from botsift.plans import replay
from botsift.sources import logs, topic
from botsift.sources.tables import click_events, click_messages, log_lines, registry_entries
from tests.replay_model import simulate

TABLE_SETS = ["sf0.001", "odd"]


def _rows(spark, folder):
    ev = click_events(spark, folder).select(
        "ip", "category_id", "type", F.unix_seconds("unix_time").alias("t"),
        F.unix_seconds("received_at").alias("r"))
    rows = []
    for row in ev.collect():
        d = row.asDict()
        bt = (d["r"] // 5 + 1) * 5
        d.update(bseq=bt, bclock=bt)
        rows.append(d)
    return rows


def _start(spark, folder, running: bool):
    entries = registry_entries(spark, folder)
    lst = R.scan_running(entries) if running else R.scan_windowed(entries)
    return {r.ip: (r.requests, r.added_time) for r in lst.collect()}


def _model(spark, folder, cfg):
    rows = _rows(spark, folder)
    start = _start(spark, folder, cfg.release == "touch")
    res = simulate(rows, start, threshold=cfg.threshold, inclusive=cfg.inclusive, ttl=cfg.ttl_s,
                   watermark=cfg.watermark_s, release=cfg.release, window=cfg.window_s)
    return rows, res


def _sorted(items):
    return sorted(items, key=lambda row: tuple((v is None, "" if v is None else v) for v in row))


def _label_multiset(rows, res):
    return Counter((rows[i]["bclock"], rows[i]["ip"], rows[i]["category_id"], rows[i]["t"], rows[i]["type"], flag)
                   for i, flag in res.labels)


def _spark_labels(df):
    return Counter((r.batch_time, r.ip, r.category_id, None if r.unix_time is None else int(r.unix_time.timestamp()),
                    r.type, r.is_bot) for r in df.collect())


@pytest.fixture(scope="module", params=TABLE_SETS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("job,cfg", [
    (replay.backfill_windowed_labels, replay.WINDOWED_UNBOUNDED),
    (replay.backfill_running_labels, RUNNING),
    (replay.stream_label_events, WINDOWED),
])
def test_labels_match_batch_by_batch_run(spark, folder, job, cfg):
    rows, res = _model(spark, folder, cfg)
    expected = _label_multiset(rows, res)
    got = _spark_labels(job(spark, folder))
    assert sum(got.values()) == len(rows) > 0
    assert got == expected
    assert any(flag for _, flag in res.labels)


@pytest.mark.parametrize("job,cfg", [
    (replay.stream_registry_sweep, WINDOWED),
    (replay.stream_registry_touch, RUNNING),
])
def test_final_list_matches(spark, folder, job, cfg):
    _, res = _model(spark, folder, cfg)
    got = {r.ip: (r.requests, r.added_time) for r in job(spark, folder).collect()}
    assert got == res.final


@pytest.mark.parametrize("job,cfg", [
    (replay.registry_history_sweep, replay.WINDOWED_UNBOUNDED),
    (replay.registry_history_touch, RUNNING),
    (replay.registry_history_windowed_watermark, WINDOWED),
])
def test_history_matches(spark, folder, job, cfg):
    _, res = _model(spark, folder, cfg)
    got = _sorted(tuple(r) for r in job(spark, folder).collect())
    assert got == _sorted(res.history)
    assert {c for _, _, c, _, _ in res.history} >= {"added"}


def test_batch_summary_matches(spark, folder):
    _, res = _model(spark, folder, WINDOWED)
    got = sorted((r.asDict() for r in replay.stream_batch_summary(spark, folder).collect()),
                 key=lambda d: d["batch_time"])
    assert got == sorted(res.summary, key=lambda d: d["batch_time"])


def test_late_events_and_counts_match(spark, folder):
    rows, res = _model(spark, folder, WINDOWED)
    expected_late = Counter((rows[i]["ip"], rows[i]["t"], rows[i]["r"], wm) for i, wm in res.late)
    got_late = Counter((r.ip, int(r.unix_time.timestamp()), int(r.received_at.timestamp()), r.watermark)
                       for r in replay.late_events(spark, folder).collect())
    assert got_late == expected_late
    final_counts = {}
    for _, ws, ip, n in res.updates:
        final_counts[(ws, ip)] = max(final_counts.get((ws, ip), 0), n)
    got = {(int(r.window_start.timestamp()), r.ip): r["count"] for r in replay.stream_late_data(spark, folder).collect()}
    assert got == final_counts


def test_window_updates_match(spark, folder):
    _, res = _model(spark, folder, replay.WINDOWED_UNBOUNDED)
    got = sorted((r.batch_time, int(r.window_start.timestamp()), r.ip, r["count"])
                 for r in replay.stream_window_counts(spark, folder).collect())
    assert got == sorted(res.updates)


@pytest.mark.parametrize("job,cfg", [
    (replay.windowed_bot_detection, WINDOWED),
    (replay.running_bot_detection, RUNNING),
])
def test_topic_labels_match_batch_by_batch_run(spark, folder, job, cfg):
    records = topic.parse_records(click_messages(spark, folder)).select(
        "topic_partition", "msg_offset", "ip", F.unix_seconds("unix_time").alias("t"), F.unix_seconds("log_time").alias("r"))
    rows = [row.asDict() | {"bseq": (row.r // 5 + 1) * 5, "bclock": (row.r // 5 + 1) * 5} for row in records.collect()]
    res = simulate(rows, _start(spark, folder, cfg.release == "touch"), threshold=cfg.threshold, inclusive=cfg.inclusive,
                   ttl=cfg.ttl_s, watermark=cfg.watermark_s, release=cfg.release, window=cfg.window_s)
    expected = Counter((rows[i]["topic_partition"], rows[i]["msg_offset"], rows[i]["bclock"], flag) for i, flag in res.labels)
    got = Counter((r.topic_partition, r.msg_offset, r.batch_time, r.is_bot) for r in job(spark, folder).collect())
    assert got == expected and len(got) > 0


def test_log_labels_match_file_by_file_run(spark, folder):
    lines = logs.parse_lines(logs.distinct_lines(log_lines(spark, folder))).select(
        "file_path", "line_no", "ip", F.unix_seconds("unix_time").alias("t"), F.unix_seconds("file_mtime").alias("bclock"), "file_mtime")
    rows = [row.asDict() for row in lines.collect()]
    order = {name: n for n, (_, name) in enumerate(sorted({(row["file_mtime"], row["file_path"]) for row in rows}))}
    rows = [row | {"bseq": order[row["file_path"]]} for row in rows]
    cfg = replay.WINDOWED_UNBOUNDED
    res = simulate(rows, _start(spark, folder, False), threshold=cfg.threshold, inclusive=cfg.inclusive, ttl=cfg.ttl_s,
                   release=cfg.release, window=cfg.window_s)
    expected = {(rows[i]["file_path"], rows[i]["line_no"]): flag for i, flag in res.labels}
    assert {(r.file_path, r.line_no): r.is_bot for r in replay.log_backfill_labels(spark, folder).collect()} == expected


def test_windows_are_counted_in_all_tasks_of_a_shuffle(spark):
    """However few or many rows there are; else each task's groups grow with the input."""
    rows = spark.range(400).selectExpr("concat('10.0.0.', id % 50) AS ip", "timestamp_seconds(id) AS unix_time", "id div 5 * 5 + 5 AS bseq", "id div 5 * 5 + 5 AS bclock")
    listed = spark.createDataFrame([], "ip string, requests long, added_time long")
    counts = replay.RP.watermarked_counts(replay.RP.prepare(rows, listed, WINDOWED, lists=False))
    assert counts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert counts.agg({"count": "sum"}).first()[0] == 400
