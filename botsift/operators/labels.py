"""Flagging events against a bot list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.config import WINDOWED, DetectorConfig
from botsift.functions.timecols import epoch_seconds, floor_to
from botsift.operators.windows import hot_condition

LABELLED_COLUMNS = ("ip", "category_id", "unix_time", "type", "is_bot")


def label_events(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Every event with ``is_bot``: whether its IP is on the list, whatever its entry holds.

    A left join on the exact IP string; a null IP never matches, and no event
    is dropped or duplicated because the list has one row per IP.
    """
    listed = registry.select("ip", F.lit(True).alias("listed"))
    joined = events.join(listed, "ip", "left")
    return joined.select("ip", "category_id", "unix_time", "type",
                         F.coalesce(F.col("listed"), F.lit(False)).alias("is_bot"))


def near_hot_window(events: DataFrame, cfg: DetectorConfig = WINDOWED) -> DataFrame:
    """Events with ``near_hot``: sent in or soon after a hot window of the same IP.

    Soon is the release age after the window's end. The latest hot window up to an event decides, so each event meets
    one row of its IP's counts; a null IP is never hot.
    """
    ws = floor_to(epoch_seconds("unix_time"), cfg.window_s)
    counts = events.filter(F.col("ip").isNotNull()).groupBy("ip", ws.alias("ws")).agg(F.count(F.lit(1)).alias("n"))
    hot = F.when(hot_condition(F.col("n"), cfg.threshold, cfg.inclusive), F.col("ws"))
    upto = Window.partitionBy("ip").orderBy("ws").rowsBetween(Window.unboundedPreceding, 0)
    until = F.timestamp_seconds(F.last(hot, True).over(upto) + cfg.window_s + cfg.ttl_s)
    near = counts.select("ip", "ws", until.alias("until")).filter("until >= timestamp_seconds(ws)")
    return events.withColumn("ws", ws).join(near, ["ip", "ws"], "left").select(
        *events.columns, F.coalesce(F.col("unix_time") <= F.col("until"), F.lit(False)).alias("near_hot"))


def restate(labelled: DataFrame, cfg: DetectorConfig = WINDOWED) -> DataFrame:
    """Labelled events with ``is_bot_final``: flagged before, or sent in or soon after a hot window of the same IP."""
    return near_hot_window(labelled, cfg).select(*LABELLED_COLUMNS, (F.col("is_bot") | F.col("near_hot")).alias("is_bot_final"))
