"""Reports over the labelled-events table.

Per-IP figures are aggregated in two steps (first per key and IP, then per
key), which keeps distinct counts exact without an ``Expand`` over every row
and lets a busy IP be pre-aggregated in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.functions.timecols import epoch_seconds, floor_to


def _flag() -> F.Column:
    return F.col("is_bot").cast("int")


def bot_share_by_category(labelled: DataFrame) -> DataFrame:
    """Per category: events, flagged events and their share."""
    agg = labelled.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(_flag()).cast("bigint").alias("bot_events"))
    return agg.withColumn("bot_share", F.col("bot_events") / F.col("events"))


def top_flagged_ips(labelled: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` IPs with most flagged events (ties by IP, ascending code points).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of ``k`` rows per partition, so only the small tail is ranked.
    """
    per_ip = labelled.groupBy("ip").agg(
        F.sum(_flag()).cast("bigint").alias("bot_events"),
        F.count(F.lit(1)).alias("events"))
    top = per_ip.filter(F.col("bot_events") > 0).orderBy(F.desc("bot_events"), F.asc("ip")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("bot_events"), F.asc("ip")))
    return top.select(rank.cast("int").alias("rank"), "ip", "bot_events", "events")


def hourly_bot_share(labelled: DataFrame) -> DataFrame:
    """Per hour of event time (UTC): events, flagged events, IPs and flagged IPs."""
    hour_s = floor_to(epoch_seconds("unix_time"), 3600)
    per_ip = labelled.groupBy(hour_s.alias("hour_s"), "ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(_flag()).alias("bot_events"))
    agg = per_ip.groupBy("hour_s").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("bot_events").cast("bigint").alias("bot_events"),
        F.count("ip").alias("ips"),
        F.count(F.when(F.col("bot_events") > 0, F.col("ip"))).alias("bot_ips"))
    return agg.select(F.timestamp_seconds("hour_s").alias("hour"), "events", "bot_events", "ips", "bot_ips")


def threshold_agreement(labelled: DataFrame, window_s: int = 10, max_threshold: int = 60) -> DataFrame:
    """For thresholds 1..max: how 'some window reaches n' agrees with the stored flags, per IP.

    IPs are first reduced to (peak, flagged) pairs and counted per pair, so
    the threshold sweep works on at most ``2 * (max_threshold + 1)`` rows
    whatever the table size.
    """
    ws = floor_to(epoch_seconds("unix_time"), window_s)
    per_window = labelled.groupBy("ip", ws.alias("ws")).agg(
        F.count(F.lit(1)).alias("n"), F.max("is_bot").alias("flagged"))
    per_ip = per_window.groupBy("ip").agg(F.max("n").alias("peak"), F.max("flagged").alias("flagged"))
    peak = F.least(F.col("peak"), F.lit(max_threshold + 1))
    groups = per_ip.groupBy(peak.alias("peak"), "flagged").agg(F.count(F.lit(1)).alias("ips"))
    swept = groups.select("peak", "flagged", "ips",
                          F.explode(F.sequence(F.lit(1), F.lit(max_threshold))).alias("threshold"))
    predicted = F.col("peak") >= F.col("threshold")

    def total(cond):
        return F.sum(F.when(cond, F.col("ips")).otherwise(0)).cast("bigint")

    agg = swept.groupBy("threshold").agg(
        total(predicted & F.col("flagged")).alias("tp"),
        total(predicted & ~F.col("flagged")).alias("fp"),
        total(~predicted & F.col("flagged")).alias("fn"),
        total(~predicted & ~F.col("flagged")).alias("tn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")

    def ratio(num, den):
        return F.when(den != 0, num / den)

    return agg.select(
        F.col("threshold").cast("int"), "tp", "fp", "fn", "tn",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def billable_traffic(labelled: DataFrame, repeats: tuple[str, ...]) -> DataFrame:
    """Clicks and views per hour and category, all and those to bill.

    ``labelled`` has ``invalid``, true for bot traffic. Rows that are equal in all ``repeats`` columns are one event that was
    loaded again. A null category is a group of its own.
    """
    action = F.lower(F.trim("type"))
    events = labelled.select(*repeats, "invalid").distinct().filter(action.isin("click", "view"))

    def count(kind: str, valid: bool = False):
        return F.count_if((action == kind) & ~F.col("invalid") if valid else action == kind)

    hour = F.timestamp_seconds(floor_to(epoch_seconds("unix_time"), 3600))
    return events.groupBy(hour.alias("hour"), "category_id").agg(
        count("click").alias("clicks"), count("view").alias("views"), count("click", True).alias("billable_clicks"),
        count("view", True).alias("valid_views")).withColumn(
        "click_rate", F.try_divide(F.col("billable_clicks").cast("double"), F.col("valid_views")))
