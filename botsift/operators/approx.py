"""Approximate traffic statistics with bounded memory per group.

These use Spark's built-in sketches: HyperLogLog++ for distinct counts
(``approx_count_distinct``), a frequent-items sketch (``approx_top_k``) and the
Greenwald-Khanna summary for quantiles (``percentile_approx``).  All merge
partial sketches across tasks, so they run in one pass with a fixed footprint
per group however many rows it has.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions.timecols import epoch_seconds, floor_to
from botsift.operators.windows import hot_condition, is_counted, window_counts

DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count sketch
TRACKED_IPS = 20_000  # IPs that the frequent-items sketch holds
QUANTILE_ACCURACY = 10000  # quantile rank error is 1 / accuracy of the row count


def distinct_ips_per_window(events: DataFrame, window_s: int = 10, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct IPs per window; HyperLogLog++ keeps a fixed-size sketch per window."""
    ws = floor_to(epoch_seconds("unix_time"), window_s)
    agg = events.filter(is_counted()).groupBy(ws.alias("ws")).agg(
        F.approx_count_distinct("ip", rsd).alias("distinct_ips"))
    return agg.select(F.timestamp_seconds("ws").alias("window_start"),
                      F.col("distinct_ips").cast("double").alias("distinct_ips"))


def heavy_hitters(events: DataFrame, support: float = 0.01, tracked: int = TRACKED_IPS) -> DataFrame:
    """IPs sending at least ``support`` of all counted events, with their estimated counts and shares.

    One pass with a frequent-items sketch, which holds at most ``tracked`` IPs however many there are. It never
    undercounts an IP that it reports, and overcounts by a few rows in each ``tracked`` at most.
    """
    top = events.filter(is_counted()).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(ip, {math.ceil(2 / support)}, {tracked})").alias("top"))
    share = F.col("count") / F.col("total")
    return top.select("total", F.inline("top")).filter(share >= support).select(
        F.col("item").alias("ip"), F.col("count").cast("double").alias("est_events"), share.alias("share"))


def quantiles(values: DataFrame, column: str, qs, accuracy: int = QUANTILE_ACCURACY,
              out: str = "value") -> DataFrame:
    """One row per quantile ``q`` of ``column``, from one mergeable summary."""
    qs = [float(q) for q in qs]
    summary = values.agg(F.percentile_approx(column, qs, accuracy).alias("vals"))
    return summary.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                 F.col("vals").alias("v"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.v").alias(out))


def window_count_quantiles(events: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), window_s: int = 10) -> DataFrame:
    counts = window_counts(events, window_s)
    return quantiles(counts, "count", qs).select("q", F.col("value").cast("bigint"))


def arrival_delay_quantiles(events: DataFrame, qs=(0.5, 0.9, 0.99, 0.999, 0.9999)) -> DataFrame:
    delay = (F.unix_micros("received_at") - F.unix_micros("unix_time")) / F.lit(1_000_000.0)
    delays = events.filter(F.col("unix_time").isNotNull()).select(delay.alias("delay_s"))
    return quantiles(delays, "delay_s", qs, out="delay_s")


def hot_windows_estimate(events: DataFrame, window_s: int = 10, threshold: int = 20,
                         inclusive: bool = True) -> DataFrame:
    """(window, IP) pairs whose estimated count passes the rule; never misses a hot pair.

    The estimate is the pre-aggregated count itself, which never undercounts
    and never overcounts, so it meets any overcount bound.
    """
    counts = window_counts(events, window_s)
    return counts.filter(hot_condition(F.col("count"), threshold, inclusive)).select(
        "window_start", "ip", F.col("count").cast("bigint").alias("est_count"))
