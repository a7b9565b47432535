"""Laws of the jobs whose output is not fixed row for row, checked against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from botsift.plans import approx, detection, model, replay
from botsift.sources.tables import click_events


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _counted(spark, folder):
    ev = click_events(spark, folder).filter(F.col("unix_time").isNotNull() & F.col("ip").isNotNull())
    return [(r.ip, r.t) for r in ev.select("ip", F.unix_seconds("unix_time").alias("t")).collect()]


def test_running_count_runs_one_to_n_in_arrival_order(spark, folder):
    rows = detection.running_count(spark, folder).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.time_from, r.ip)].append((r.received_at, r.requests))
    assert sum(len(v) for v in groups.values()) == len(_counted(spark, folder))
    for items in groups.values():
        assert sorted(n for _, n in items) == list(range(1, len(items) + 1))
        ordered = sorted(items)
        assert all(a[1] < b[1] for a, b in zip(ordered, ordered[1:]) if a[0] < b[0])


def test_stream_running_count_matches_running_count(spark, folder):
    a = detection.running_count(spark, folder).groupBy("time_from", "ip").agg(F.max("requests").alias("n"))
    b = replay.stream_running_count(spark, folder).groupBy("time_from", "ip").agg(F.max("requests").alias("n"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_distinct_ips_estimate_within_bounds(spark, folder):
    exact = defaultdict(set)
    for ip, t in _counted(spark, folder):
        exact[t - t % 10].add(ip)
    got = {int(r.window_start.timestamp()): r.distinct_ips
           for r in approx.approx_distinct_ips_per_window(spark, folder).collect()}
    assert set(got) == set(exact)
    close = 0
    for ws, ips in exact.items():
        n = len(ips)
        err = abs(got[ws] - n)
        assert err <= (1 if n <= 10 else 0.10 * n)
        close += err <= 0.05 * n or (n <= 10 and err <= 1)
    assert close >= 0.95 * len(exact)


def test_heavy_hitters_within_bounds(spark, folder):
    counts = Counter(ip for ip, _ in _counted(spark, folder))
    n = sum(counts.values())
    got = {r.ip: r for r in approx.approx_heavy_hitter_ips(spark, folder).collect()}
    for ip, c in counts.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.009 * n:
            assert ip not in got
    for ip, r in got.items():
        assert abs(r.est_events - counts[ip]) <= 0.001 * n
        assert abs(r.share - r.est_events / n) < 1e-12


def test_quantiles_within_rank_bounds(spark, folder):
    counts = sorted(Counter((ip, t - t % 10) for ip, t in _counted(spark, folder)).values())
    m = len(counts)
    for r in approx.approx_window_count_quantiles(spark, folder).collect():
        lo = sum(1 for c in counts if c < r.value)
        hi = sum(1 for c in counts if c <= r.value)
        target = r.q * m
        assert lo - 0.005 * m <= target <= hi + 0.005 * m


def test_hot_window_estimate_never_misses(spark, folder):
    exact = Counter((ip, t - t % 10) for ip, t in _counted(spark, folder))
    hot = {k for k, c in exact.items() if c >= 20}
    got = {(r.ip, int(r.window_start.timestamp())): r.est_count
           for r in approx.approx_hot_windows(spark, folder).collect()}
    assert hot <= set(got)
    assert all(got[k] >= exact[k] for k in got)


def test_arrival_delay_quantiles_within_rank_bounds(spark, folder):
    delays = [r.d / 1e6 for r in click_events(spark, folder).filter("unix_time IS NOT NULL").select(
        (F.unix_micros("received_at") - F.unix_micros("unix_time")).alias("d")).collect()]
    for r in approx.approx_arrival_delay_quantiles(spark, folder).collect():
        below, upto = sum(d < r.delay_s for d in delays), sum(d <= r.delay_s for d in delays)
        assert below - 0.001 * len(delays) - 1 <= r.q * len(delays) <= upto + 0.001 * len(delays) + 1


def test_preset_diff_rows_disagree(spark, folder):
    diff = replay.preset_label_diff(spark, folder)
    assert diff.filter(F.col("is_bot_windowed") == F.col("is_bot_running")).count() == 0
    w = replay.backfill_windowed_labels(spark, folder)
    r = replay.backfill_running_labels(spark, folder)
    key = ["batch_time", "ip", "category_id", "unix_time", "type"]
    assert diff.count() == w.exceptAll(r).count()


def test_classifier_reports_metrics_and_scores_every_ip(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    metrics = {r.metric: r.value for r in model.bot_classifier_train(spark, folder).collect()}
    assert metrics["auc"] > 0.75 and metrics["accuracy"] > 0.9 and metrics["test_ips"] > 0
    scored = model.bot_score_ips(spark, folder)
    ips = click_events(spark, folder).filter(F.col("ip").isNotNull() & F.col("unix_time").isNotNull())
    assert scored.count() == ips.select("ip").distinct().count()
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
