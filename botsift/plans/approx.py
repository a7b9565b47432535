"""Approximate traffic statistics over the click-events table, for tuning the detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsift.operators import approx as A
from botsift.sources.tables import click_events


def approx_distinct_ips_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct IPs in each 10-second window."""
    return A.distinct_ips_per_window(click_events(spark, folder), 10)


def approx_heavy_hitter_ips(spark: SparkSession, folder: str) -> DataFrame:
    """IPs sending at least 1% of all events."""
    return A.heavy_hitters(click_events(spark, folder), 0.01)


def approx_window_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of per-(window, IP) counts, to set the threshold from traffic."""
    return A.window_count_quantiles(click_events(spark, folder))


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of arrival delay, to set the watermark delay."""
    return A.arrival_delay_quantiles(click_events(spark, folder))


def approx_hot_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hot (window, IP) pairs from estimated counts, never missing a truly hot pair."""
    return A.hot_windows_estimate(click_events(spark, folder), 10, 20, True)
