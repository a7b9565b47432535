"""What other settings of the detector would do to stored traffic."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.config import WINDOWED, DetectorConfig
from botsift.functions.timecols import batch_time, epoch_seconds, floor_to
from botsift.operators.replay import listed_after
from botsift.operators.screen import bloom_filter
from botsift.operators.windows import hot_condition, is_counted, spread
from botsift.session import materialize

UNBOUNDED = Window.unboundedPreceding


def settings_sweep(events: DataFrame, start_list: DataFrame, windows: Sequence[int], thresholds: Sequence[int],
                   ages: Sequence[int], cfg: DetectorConfig = WINDOWED) -> DataFrame:
    """Flagged events, flagged IPs and detected IPs for every combination of settings, without a watermark.

    Only addresses on the starting list, or with enough events for the lowest threshold, are replayed; a Bloom filter finds
    their events. Few others pass it, and those are never flagged. The events are counted by the greatest length that divides
    all windows.
    """
    cell, span = math.gcd(*windows), math.lcm(*windows)
    t = epoch_seconds("unix_time")
    spans = events.filter(is_counted()).select("ip", floor_to(t, span).alias("span"))
    busy = spread(spans, "ip", "span").groupBy("ip", "span").agg(F.count(F.lit(1)).alias("n"))
    able = busy.filter(hot_condition(F.col("n"), min(thresholds), cfg.inclusive)).select("ip").union(start_list.select("ip")).distinct()

    suspect = bloom_filter(materialize(able))(F.col("ip"))
    cells = events.filter(suspect).select("ip", floor_to(t, cell).alias("cell"), "bclock")
    counts = spread(cells, "ip", "cell").groupBy("ip", "cell", "bclock").agg(F.count(F.lit(1)).alias("rows"))
    sized = spread(counts.withColumn("window_s", F.explode(F.array(*map(F.lit, windows)))), "window_s", "ip").groupBy("window_s", "ip", floor_to(F.col("cell"), F.col("window_s")).alias("ws"), "bclock").agg(F.sum("rows").alias("rows"))
    so_far = Window.partitionBy("window_s", "ip", "ws").orderBy("bclock").rowsBetween(UNBOUNDED, 0)
    peaks = sized.withColumn("n", F.when(F.col("ws").isNotNull(), F.sum("rows").over(so_far))).groupBy("window_s", "ip", "bclock").agg(
        F.sum("rows").alias("rows"), F.max("n").alias("peak"))

    judged = peaks.withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds))))
    judged = judged.withColumn("hot", F.coalesce(hot_condition(F.col("peak"), F.col("threshold"), cfg.inclusive), F.lit(False)))
    upto = Window.partitionBy("window_s", "threshold", "ip").orderBy("bclock").rowsBetween(UNBOUNDED, 0)
    judged = judged.withColumn("last_hot", F.last(F.when(F.col("hot"), F.col("bclock")), True).over(upto))
    start = start_list.select("ip", F.col("added_time").alias("a0"), F.lit(True).alias("listed0"))
    judged = judged.join(start, "ip", "left").na.fill(False, ["listed0"])
    per_ip = judged.groupBy("window_s", "threshold", "ip").agg(F.max("hot").alias("detected"), F.array(*(F.struct(
        F.lit(age).alias("ttl_s"), F.sum(F.when(listed_after(cfg.with_(ttl_s=age)), F.col("rows")).otherwise(0)).alias("flagged"))
        for age in ages)).alias("by_age"))
    results = per_ip.select("window_s", "threshold", "detected", F.inline("by_age")).groupBy("window_s", "threshold", "ttl_s").agg(
        F.sum("flagged").alias("flagged_events"), F.count_if(F.col("flagged") > 0).alias("flagged_ips"),
        F.count_if("detected").alias("detected_ips"))

    settings = events.sparkSession.createDataFrame(
        [(w, n, age) for w in windows for n in thresholds for age in ages], "window_s int, threshold int, ttl_s int")
    return settings.join(results, ["window_s", "threshold", "ttl_s"], "left").na.fill(0)


def watermark_losses(lines: DataFrame, delays: Sequence[int], window_s: int = 10, step_s: int = 5) -> DataFrame:
    """Per host and delay: how many lines a watermark shared by all hosts would lose, and one of the host's own.

    ``lines`` needs ``host``, ``unix_time``, ``sent_at`` and ``log_time``. ``skew_s`` is the median time between the two
    clocks. The window over all hosts holds one row per micro-batch.
    """
    t = epoch_seconds("unix_time")
    groups = lines.groupBy("host", batch_time("log_time", step_s).alias("batch"), (floor_to(t, window_s) + window_s).alias("window_end")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(t).alias("newest"))
    own = groups.groupBy("host", "batch").agg(F.max("newest").alias("newest"))
    shared = own.groupBy("batch").agg(F.max("newest").alias("newest")).select(
        "batch", F.max("newest").over(Window.orderBy("batch").rowsBetween(UNBOUNDED, -1)).alias("shared"))
    own = own.select("host", "batch", F.max("newest").over(
        Window.partitionBy("host").orderBy("batch").rowsBetween(UNBOUNDED, -1)).alias("own"))
    timed = groups.join(own, ["host", "batch"]).join(shared, "batch")

    def lost(newest: str, delay: int):
        return F.sum(F.when(F.col("window_end") <= F.col(newest) - delay, F.col("rows")).otherwise(0))

    losses = timed.groupBy("host").agg(F.sum("rows").alias("events"), F.array(*(F.struct(
        F.lit(delay).alias("delay_s"), lost("shared", delay).alias("late_shared"), lost("own", delay).alias("late_own"))
        for delay in delays)).alias("by_delay"))
    return losses.join(_median_skew(lines), "host").select("host", F.inline("by_delay"), "events", "skew_s").select(
        "host", "delay_s", "events", "late_shared", "late_own", "skew_s")


def _median_skew(lines: DataFrame) -> DataFrame:
    """The exact median of ``sent_at - log_time`` per host, from how often each value occurs."""
    apart = (F.unix_micros("sent_at") - F.unix_micros("log_time")).alias("apart")
    times = lines.groupBy("host", apart).agg(F.count(F.lit(1)).alias("n"))
    ranked = times.withColumn("upto", F.sum("n").over(Window.partitionBy("host").orderBy("apart").rowsBetween(UNBOUNDED, 0)))
    ranked = ranked.join(times.groupBy("host").agg(F.sum("n").alias("total")), "host")
    first, second = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    holds = lambda rank: (F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank)
    middle = F.sum(F.col("apart") * (holds(first).cast("int") + holds(second).cast("int")))
    return ranked.filter(holds(first) | holds(second)).groupBy("host").agg((middle / 2_000_000).alias("skew_s"))


def detection_by_two_clocks(lines: DataFrame, window_s: int = 10, threshold: int = 20) -> DataFrame:
    """IPs that are hot by the hosts' clocks or by the broker's, with their highest window count by each.

    ``lines`` needs ``host``, ``ip``, ``unix_time``, ``sent_at`` and ``log_time``. A host's events move by its median skew, in
    whole seconds. ``first_hot_window`` is by the broker's clock, null if the IP isn't hot by it.
    """
    shift = _median_skew(lines).select("host", F.floor(F.col("skew_s") + 0.5).alias("shift"))  # one row per host
    t = epoch_seconds("unix_time")
    seconds = lines.groupBy("host", "ip", t.alias("t")).agg(F.count(F.lit(1)).alias("n")).join(shift, "host")
    clocks = F.array(F.struct(F.lit("logged").alias("clock"), floor_to(F.col("t"), window_s).alias("ws")),
                     F.struct(F.lit("corrected").alias("clock"), floor_to(F.col("t") - F.col("shift"), window_s).alias("ws")))
    counts = seconds.select("ip", "n", F.inline(clocks)).groupBy("clock", "ws", "ip").agg(F.sum("n").alias("n"))
    corrected = F.col("clock") == "corrected"
    peaks = counts.groupBy("ip").agg(
        F.max(F.when(~corrected, F.col("n"))).alias("logged_peak"), F.max(F.when(corrected, F.col("n"))).alias("corrected_peak"),
        F.min(F.when(corrected & (F.col("n") >= threshold), F.timestamp_seconds("ws"))).alias("first_hot_window"))
    return peaks.filter(F.greatest("logged_peak", "corrected_peak") >= threshold)
