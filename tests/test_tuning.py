"""Settings reports equal separate batch-by-batch runs of the detector with those settings."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from botsift.operators.registry import scan_windowed
from botsift.plans import tuning
from botsift.sources.tables import click_events, registry_entries
from tests.replay_model import simulate


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_settings_sweep_equals_one_run_per_setting(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    rows = [{"ip": r.ip, "t": r.t, "bseq": (r.r // 5 + 1) * 5, "bclock": (r.r // 5 + 1) * 5} for r in click_events(
        spark, folder).select("ip", F.unix_seconds("unix_time").alias("t"), F.unix_seconds("received_at").alias("r")).collect()]
    start = {r.ip: (r.requests, r.added_time) for r in scan_windowed(registry_entries(spark, folder)).collect()}
    expected = {}
    for window in tuning.WINDOWS:
        for threshold in tuning.THRESHOLDS:
            for age in tuning.RELEASE_AGES:
                run = simulate(rows, start, threshold=threshold, ttl=age, window=window)
                flagged = [rows[i]["ip"] for i, flag in run.labels if flag]
                detected = {ip for _, ip, change, *_ in run.history if change != "released"}
                expected[window, threshold, age] = len(flagged), len(set(flagged)), len(detected)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in tuning.detector_settings_sweep(spark, folder).collect()}
    assert got == expected


def test_settings_sweep_replays_only_addresses_that_can_be_listed(spark, capsys):
    """In all tasks of a shuffle, however few or many rows there are."""
    events = spark.range(3000).selectExpr("if(id < 50, 'busy', concat('slow', id)) AS ip", "timestamp_seconds(id % 7) AS unix_time", "5L AS bclock")
    listed = spark.createDataFrame([("slow99", 1, 0)], "ip string, requests long, added_time long")
    report = tuning.T.settings_sweep(events, listed, (10, 30), (20, 60), (600,))
    report.explain()
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    assert re.search(rf"hashpartitioning\(window_s#\d+, ip#\d+, {parts}\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert sorted(map(tuple, report.collect())) == [(w, n, 600, *((51, 2, 1) if n == 20 else (1, 1, 0))) for w in (10, 30) for n in (20, 60)]


def test_settings_sweep_of_nothing_has_a_row_per_setting(spark):
    events = spark.createDataFrame([], "ip string, unix_time timestamp, bclock long")
    listed = spark.createDataFrame([], "ip string, requests long, added_time long")
    got = tuning.T.settings_sweep(events, listed, (10,), (20, 40), (600,)).collect()
    assert sorted(map(tuple, got)) == [(10, 20, 600, 0, 0, 0), (10, 40, 600, 0, 0, 0)]
