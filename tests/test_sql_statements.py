"""Every job that has a SQL statement of its result equals it, run in DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from botsift.plans import detection, ingest, registry, replay, reports, tuning

TABLES = ("click_events", "click_messages", "log_lines", "registry_entries", "labelled_events", "log_deliveries")

CASES = [
    (detection.window_counts, detection.WINDOW_COUNTS_SQL),
    (detection.assign_window, detection.ASSIGN_WINDOW_SQL),
    (detection.hot_windows_inclusive, detection.HOT_WINDOWS_INCLUSIVE_SQL),
    (detection.hot_windows_strict, detection.HOT_WINDOWS_STRICT_SQL),
    (detection.distinct_detections, detection.DISTINCT_DETECTIONS_SQL),
    (detection.first_detection_per_ip, detection.FIRST_DETECTION_PER_IP_SQL),
    (detection.hot_window_events, detection.HOT_WINDOW_EVENTS_SQL),
    (detection.window_count_histogram, detection.WINDOW_COUNT_HISTOGRAM_SQL),
    (ingest.read_topic_stream, ingest.READ_TOPIC_STREAM_SQL),
    (ingest.parse_topic_messages, ingest.PARSE_TOPIC_MESSAGES_SQL),
    (ingest.topic_window_counts, ingest.TOPIC_WINDOW_COUNTS_SQL),
    (ingest.land_topic_events, ingest.LAND_TOPIC_EVENTS_SQL),
    (ingest.read_log_files, ingest.READ_LOG_FILES_SQL),
    (ingest.parse_log_lines, ingest.PARSE_LOG_LINES_SQL),
    (ingest.log_window_counts, ingest.LOG_WINDOW_COUNTS_SQL),
    (ingest.publish_log_lines, ingest.PUBLISH_LOG_LINES_SQL),
    (registry.registry_scan, registry.REGISTRY_SCAN_SQL),
    (registry.registry_scan_touch, registry.REGISTRY_SCAN_TOUCH_SQL),
    (registry.stale_registry_entries, registry.STALE_REGISTRY_ENTRIES_SQL),
    (registry.registry_upsert, registry.REGISTRY_UPSERT_SQL),
    (registry.expire_sweep, registry.EXPIRE_SWEEP_SQL),
    (registry.expire_on_touch, registry.EXPIRE_ON_TOUCH_SQL),
    (registry.registry_step_sweep, registry.REGISTRY_STEP_SWEEP_SQL),
    (registry.registry_step_touch, registry.REGISTRY_STEP_TOUCH_SQL),
    (registry.registry_prefix_diff, registry.REGISTRY_PREFIX_DIFF_SQL),
    (registry.registry_store_merge, registry.REGISTRY_STORE_MERGE_SQL),
    (registry.label_events, registry.LABEL_EVENTS_SQL),
    (registry.label_events_after_update, registry.LABEL_EVENTS_AFTER_UPDATE_SQL),
    (reports.bot_share_by_category, reports.BOT_SHARE_BY_CATEGORY_SQL),
    (reports.top_flagged_ips, reports.TOP_FLAGGED_IPS_SQL),
    (reports.hourly_bot_share, reports.HOURLY_BOT_SHARE_SQL),
    (reports.threshold_agreement, reports.THRESHOLD_AGREEMENT_SQL),
    (reports.restate_stored_flags, reports.RESTATE_STORED_FLAGS_SQL),
    (tuning.watermark_choice_by_host, tuning.WATERMARK_CHOICE_BY_HOST_SQL),
    (tuning.clock_corrected_detection, tuning.CLOCK_CORRECTED_DETECTION_SQL),
    (detection.behaviour_detection, detection.BEHAVIOUR_DETECTION_SQL),
    (replay.backfill_windowed_labels, replay.BACKFILL_WINDOWED_LABELS_SQL),
    (replay.explain_flags, replay.EXPLAIN_FLAGS_SQL),
    (replay.billable_clicks, replay.BILLABLE_CLICKS_SQL),
    (replay.recover_lost_events, replay.RECOVER_LOST_EVENTS_SQL),
]


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "timestamp"):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return ts.value // 1000
    return v


def _rows(records, columns):
    rows = [tuple(_value(r[c]) for c in columns) for r in records]
    return sorted(rows, key=lambda row: tuple((v is None, str(type(v)), "" if v is None else v) for v in row))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, tables, job, sql):
    folder, con = tables
    df = job(spark, folder)
    res = con.execute(sql)
    columns = [d[0] for d in res.description]
    assert df.columns == columns
    expected = _rows([dict(zip(columns, r)) for r in res.fetchall()], columns)
    got = _rows([r.asDict() for r in df.collect()], columns)
    assert got == expected


def test_peak_per_window_counts_and_latest_event(spark, tables):
    folder, con = tables
    df = detection.peak_per_window(spark, folder)
    res = con.execute(detection.PEAK_PER_WINDOW_COUNTS_SQL)
    columns = [d[0] for d in res.description]
    expected = _rows([dict(zip(columns, r)) for r in res.fetchall()], columns)
    assert _rows([r.asDict() for r in df.select(*columns).collect()], columns) == expected
    latest = con.execute("""
        SELECT ip, epoch_us(unix_time), category_id, type, epoch_us(received_at) FROM click_events
        WHERE unix_time IS NOT NULL AND ip IS NOT NULL""").fetchall()
    events = {(ip, t, c, ty, r) for ip, t, c, ty, r in latest}
    for r in df.collect():
        key = (r.ip, _value(r.unix_time), r.category_id, r.type, _value(r.last_received_at))
        assert key in events
