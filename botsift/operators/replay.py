"""Closed-form replay of the micro-batch detectors, as one DataFrame plan.

A stream is cut into micro-batches.  Each batch has an order key ``bseq`` and
a clock ``bclock`` (epoch seconds; for fixed-length batches both are
``(floor(arrival / step) + 1) * step``).  In every batch the detectors

1. add the batch's counted events to cumulative per-(window, IP) counts,
   optionally skipping *late* events whose window ended at or before the
   watermark (greatest event time of earlier batches minus a delay);
2. call an IP *hot* when a window the batch added to passes the bot rule;
3. update the bot list: release stale entries (``clock - added_time > ttl``)
   by the *sweep* or the *touch* policy, then upsert hot IPs with
   ``added_time = clock``;
4. flag the batch's events by whether their IP is listed after the update.

Replaying that batch by batch is a loop over thousands of batches.  The same
result has a closed form.  Let ``last_hot`` be the latest batch clock, up to
and including the current one, at which an IP was hot, and ``last_seen`` the
latest at which it had counted events.  Then, after a batch with clock ``b``:

* sweep: the IP is listed iff ``b - last_hot <= ttl``;
* touch: the IP is listed iff ``last_seen - last_hot <= ttl``;

and before its first detection the same tests apply to the starting list's
``added_time`` (a null time never expires).  So the whole replay is:

* one aggregate of the events to (IP, window, batch) rows, of which only
  addresses go on that start on the list or reach the threshold in a window,
* a per-(IP, window) running sum over batches for the cumulative counts,
* per-IP running ``last``/``lag`` window functions over (IP, batch) rows,
* one join back to the events for the labels.

Partitions are (IP, window) and IP groups of *aggregated* rows, whose size is
bounded by the number of batches (17,280 five-second batches per day), not by
the event volume, so a single address sending a third of all traffic still
fits one task.  Per-batch tables (watermark, batch calendar) are bounded the
same way and are the only data a global window or broadcast ever sees.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.config import SWEEP, TOUCH, DetectorConfig
from botsift.functions.timecols import batch_time, epoch_seconds, floor_to
from botsift.operators.screen import bloom_filter
from botsift.operators.windows import hot_condition, spread
from botsift.session import materialize

UNBOUNDED = Window.unboundedPreceding
COUNTS_SCHEMA = "ip string, ws bigint, n bigint"  # events counted per address and window start


def with_batches(events: DataFrame, arrival_col: str, step_s: int = 5) -> DataFrame:
    """Assign fixed-length micro-batches from an arrival time column.

    Adds ``batch_time`` plus the engine's ``bseq`` and ``bclock`` (all equal).
    """
    bt = batch_time(arrival_col, step_s)
    return events.withColumn("batch_time", bt).withColumn("bseq", F.col("batch_time")).withColumn(
        "bclock", F.col("batch_time"))


@dataclass
class ReplayParts:
    """Intermediate tables of one replay; every output is built from these."""

    cfg: DetectorConfig
    events: DataFrame  # the input rows with bseq and bclock
    batches: DataFrame  # bseq, bclock, rows, max_t, wm
    windows: DataFrame  # ip, ws, bseq, bclock, c (counted), late, n (cumulative), hot
    ip_batches: DataFrame  # ip, bseq, bclock, rows, counted, seen, hot, requests, start fields, running state
    start: DataFrame  # ip, r0, a0 (the starting list)
    counts: DataFrame | None = None  # ip, ws, n: what earlier batches counted


def _is_hot(n: Column, cfg: DetectorConfig) -> Column:
    return hot_condition(n, cfg.threshold, cfg.inclusive)


def _with_late(rows: DataFrame, batches: DataFrame, cfg: DetectorConfig) -> DataFrame:
    """Add ``late`` and the counted rows ``c`` to counts by window ``ws`` and batch."""
    late = F.lit(False)
    if cfg.watermark_s is not None:
        rows = rows.join(F.broadcast(batches.select("bseq", "wm")), "bseq", "left")  # one row per batch
        late = F.coalesce(F.col("ws") + F.lit(cfg.window_s) <= F.col("wm"), F.lit(False))
    has_window = F.col("ws").isNotNull()
    return (rows.withColumn("late", has_window & late)
            .withColumn("c", F.when(has_window & ~F.col("late"), F.col("rows")).otherwise(F.lit(0))))


def prepare(events: DataFrame, start_list: DataFrame, cfg: DetectorConfig, lists: bool = True,
            counts: DataFrame | None = None, latest: int | None = None) -> ReplayParts:
    """Build the shared tables of a replay, without running anything yet.

    ``events`` needs ``ip``, ``unix_time``, ``bseq`` and ``bclock``;
    ``start_list`` is a bot list ``(ip, requests, added_time)``.  Outputs
    about the bot list only need the addresses that can ever be on it; with
    ``lists=False`` the window tables hold every address.  A replay that goes
    on after earlier batches gets their ``counts`` (see ``open_counts``) and
    the ``latest`` event time in them.
    """
    t = epoch_seconds("unix_time")
    counted = t.isNotNull() & F.col("ip").isNotNull()
    # One row per batch: bounded by the time span / step, not by data volume.
    batches = events.groupBy("bseq", "bclock").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.when(counted, t)).alias("max_t"))
    if cfg.watermark_s is not None:
        earlier = Window.orderBy("bseq").rowsBetween(UNBOUNDED, -1)
        seen = F.greatest(F.max("max_t").over(earlier), F.lit(latest).cast("bigint"))
        batches = batches.withColumn("wm", seen - F.lit(cfg.watermark_s))
    else:
        batches = batches.withColumn("wm", F.lit(None).cast("bigint"))

    keyed = events.filter(F.col("ip").isNotNull()).select("ip", floor_to(t, cfg.window_s).alias("ws"), "bseq", "bclock")
    keyed = spread(keyed, "ip", "ws").groupBy("ip", "ws", "bseq", "bclock").agg(F.count(F.lit(1)).alias("rows"))
    if lists:
        totals = keyed.filter(F.col("ws").isNotNull()).select("ip", "ws", F.col("rows").alias("n"))
        totals = (totals.unionByName(counts) if counts is not None else totals).groupBy("ip", "ws").agg(F.sum("n").alias("n"))
        candidates = totals.filter(_is_hot(F.col("n"), cfg)).select("ip").union(start_list.select("ip")).distinct()
        keyed = keyed.join(candidates, "ip")
    keyed = _with_late(keyed, batches, cfg)
    cumulative = Window.partitionBy("ip", "ws").orderBy("bseq").rowsBetween(UNBOUNDED, 0)
    before_all = F.lit(0)
    if counts is not None:
        keyed = keyed.join(counts.withColumnRenamed("n", "n0"), ["ip", "ws"], "left")
        before_all = F.coalesce("n0", F.lit(0))
    windows = (keyed.withColumn("n", F.sum("c").over(cumulative) + before_all)
               .withColumn("hot", F.col("ws").isNotNull() & (F.col("c") > 0) & _is_hot(F.col("n"), cfg)))

    per_batch = windows.groupBy("ip", "bseq", "bclock").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("c").cast("bigint").alias("counted"),
        F.max(F.when(F.col("hot"), F.col("n"))).alias("requests"))
    per_batch = (per_batch.withColumn("seen", F.col("counted") > 0)
                 .withColumn("hot", F.col("requests").isNotNull()))

    start = start_list.select("ip", F.col("requests").alias("r0"), F.col("added_time").alias("a0"),
                              F.lit(True).alias("listed0"))
    ipb = per_batch.join(start, "ip", "left").withColumn("listed0", F.coalesce(F.col("listed0"), F.lit(False)))

    by_ip = Window.partitionBy("ip").orderBy("bseq")
    upto = by_ip.rowsBetween(UNBOUNDED, 0)
    before = by_ip.rowsBetween(UNBOUNDED, -1)
    # "First later value" as a running frame over the reversed order: Spark
    # evaluates running frames incrementally, while a frame ending at
    # unbounded following is recomputed per row.
    after = Window.partitionBy("ip").orderBy(F.desc("bseq")).rowsBetween(UNBOUNDED, -1)
    hot_clock = F.when(F.col("hot"), F.col("bclock"))
    hot_req = F.when(F.col("hot"), F.col("requests"))
    seen_clock = F.when(F.col("seen"), F.col("bclock"))
    ipb = ipb.select(
        "*",
        F.last(hot_clock, True).over(upto).alias("last_hot"),
        F.last(seen_clock, True).over(upto).alias("last_seen"),
        F.last(hot_clock, True).over(before).alias("prev_hot"),
        F.last(hot_req, True).over(before).alias("prev_hot_req"),
        F.last(seen_clock, True).over(before).alias("prev_seen"),
        F.last(hot_clock, True).over(after).alias("next_hot"),
    )
    return ReplayParts(cfg, events, batches, windows, ipb, start, counts)


def keep(parts: ReplayParts) -> ReplayParts:
    """Compute the shared tables now, for outputs that read them several times.

    They hold one row per batch, and per batch of an address that can be listed.
    """
    return replace(parts, batches=materialize(parts.batches), ip_batches=materialize(parts.ip_batches))


def listed_after(cfg: DetectorConfig) -> Column:
    """Whether the IP is on the list after the current (IP, batch) row's update."""
    ttl = F.lit(cfg.ttl_s)
    a0, listed0 = F.col("a0"), F.col("listed0")
    if cfg.release == SWEEP:
        since_hot = F.col("bclock") - F.col("last_hot") <= ttl
        initial = listed0 & (a0.isNull() | (F.col("bclock") - a0 <= ttl))
    else:
        since_hot = F.col("last_seen") - F.col("last_hot") <= ttl
        initial = listed0 & (a0.isNull() | F.col("last_seen").isNull() | (F.col("last_seen") - a0 <= ttl))
    return F.when(F.col("last_hot").isNotNull(), since_hot).otherwise(initial)


def _listed_before(cfg: DetectorConfig, prev_batch_clock: Column) -> Column:
    """Whether the IP was on the list after the batch before the current row's batch."""
    ttl = F.lit(cfg.ttl_s)
    a0, listed0 = F.col("a0"), F.col("listed0")
    if cfg.release == SWEEP:
        ref = prev_batch_clock
    else:
        ref = F.col("prev_seen")
    since_hot = ref - F.col("prev_hot") <= ttl
    initial = listed0 & (a0.isNull() | ref.isNull() | (ref - a0 <= ttl))
    return F.when(F.col("prev_hot").isNotNull(), F.coalesce(since_hot, F.lit(True))).otherwise(initial)


def ip_batch_labels(parts: ReplayParts) -> DataFrame:
    """``(ip, bseq, is_bot)`` for the batches in which an IP's rows are flagged; ``is_bot`` is true."""
    listed = parts.ip_batches.select("ip", "bseq", listed_after(parts.cfg).alias("is_bot"))
    return listed.filter("is_bot")


def label_rows(parts: ReplayParts, screened: bool = False) -> DataFrame:
    """Every input row with ``is_bot`` as its batch's update left the list.

    The join is on (IP, batch), so one address's rows are spread over as
    many keys as it has batches; skewed keys are split by adaptive execution.

    With ``screened``, only rows whose IP passes a Bloom filter of the flagged
    ones are joined, and all others go straight to the output.  That spares
    their shuffle but reads the events twice, so it suits stored events, not
    lines that are parsed on the way.
    """
    labels = ip_batch_labels(parts)
    if not screened:
        joined = parts.events.join(labels, ["ip", "bseq"], "left")
        return joined.withColumn("is_bot", F.coalesce(F.col("is_bot"), F.lit(False)))
    labels = materialize(labels)
    suspect = bloom_filter(labels.select("ip"))(F.col("ip"))
    joined = parts.events.filter(suspect).join(labels, ["ip", "bseq"], "left")
    return joined.withColumn("is_bot", F.coalesce(F.col("is_bot"), F.lit(False))).unionByName(
        parts.events.filter(~suspect).withColumn("is_bot", F.lit(False)))


def flag_evidence(parts: ReplayParts) -> DataFrame:
    """Why an IP was listed, for every batch in which its rows are flagged.

    ``(ip, bseq, listed_since, detected_at, requests)``: the batch that put it on
    the list, null if it was there from the start, and its latest detection, the
    starting list's if there is none since.
    """
    cfg = parts.cfg
    previous = parts.batches.select("bseq", F.lag("bclock").over(Window.orderBy("bseq")).alias("prev_clock"))
    rows = parts.ip_batches.join(previous, "bseq", "left")
    upto = Window.partitionBy("ip").orderBy("bseq").rowsBetween(UNBOUNDED, 0)
    added = F.when(F.col("hot") & ~_listed_before(cfg, F.col("prev_clock")), F.col("bclock"))
    detected = F.col("last_hot").isNotNull()
    return rows.select(
        "ip", "bseq", listed_after(cfg).alias("is_bot"), F.last(added, True).over(upto).alias("listed_since"),
        F.when(detected, F.col("last_hot")).otherwise(F.col("a0")).alias("detected_at"),
        F.when(detected, F.last("requests", True).over(upto)).otherwise(F.col("r0")).cast("bigint").alias("requests")).filter("is_bot").drop("is_bot")


def final_list(parts: ReplayParts) -> DataFrame:
    """The bot list after the last batch, one row per IP."""
    cfg = parts.cfg
    ttl = F.lit(cfg.ttl_s)
    per_ip = parts.ip_batches.groupBy("ip").agg(
        F.max(F.when(F.col("hot"), F.struct("bseq", "bclock", "requests"))).alias("h"),
        F.max(F.when(F.col("seen"), F.struct("bseq", "bclock"))).alias("s"))
    merged = per_ip.join(parts.start, "ip", "full_outer")
    h_clock, h_req, s_clock = F.col("h.bclock"), F.col("h.requests"), F.col("s.bclock")
    a0, listed0 = F.col("a0"), F.coalesce(F.col("listed0"), F.lit(False))
    if cfg.release == SWEEP:
        last_clock = parts.batches.select(F.max_by("bclock", "bseq")).scalar()
        since_hot = last_clock - h_clock <= ttl
        initial = listed0 & (a0.isNull() | F.coalesce(last_clock - a0 <= ttl, F.lit(True)))
    else:
        since_hot = s_clock - h_clock <= ttl
        initial = listed0 & (a0.isNull() | s_clock.isNull() | (s_clock - a0 <= ttl))
    listed = F.when(h_clock.isNotNull(), since_hot).otherwise(initial)
    return merged.filter(listed).select(
        "ip",
        F.when(h_clock.isNotNull(), h_req).otherwise(F.col("r0")).cast("bigint").alias("requests"),
        F.when(h_clock.isNotNull(), h_clock).otherwise(a0).cast("bigint").alias("added_time"))


def open_counts(parts: ReplayParts, latest: int | None) -> DataFrame:
    """``(ip, ws, n)``: events counted so far in the windows that later batches can still add to.

    ``latest`` is the greatest event time up to the last batch.  Windows that
    its watermark has closed are left out, and the others were never closed
    before, so none of their events was late.  Without a watermark no window
    closes.
    """
    cfg, ws = parts.cfg, floor_to(epoch_seconds("unix_time"), parts.cfg.window_s)
    counted = parts.events.select("ip", ws.alias("ws"), F.lit(1).cast("bigint").alias("n")).dropna()
    everything = counted.unionByName(parts.counts) if parts.counts is not None else counted
    if cfg.watermark_s is not None and latest is not None:
        everything = everything.filter(F.col("ws") + F.lit(cfg.window_s) > F.lit(latest - cfg.watermark_s))
    return everything.groupBy("ip", "ws").agg(F.sum("n").alias("n"))


def _batch_calendar(parts: ReplayParts) -> DataFrame:
    """For every multiple of the step between the first and last batch clock,
    the first batch clock at or after it.  Rows: time span / step."""
    step = parts.cfg.step_s
    span = parts.batches.agg(F.min("bclock").alias("lo"), F.max("bclock").alias("hi"))
    ticks = span.select(F.explode(F.sequence("lo", "hi", F.lit(step).cast("bigint"))).alias("k"))
    marked = ticks.join(parts.batches.select(F.col("bclock").alias("k"), F.col("bclock").alias("b")), "k", "left")
    onward = Window.orderBy(F.desc("k")).rowsBetween(UNBOUNDED, 0)
    return marked.select("k", F.last("b", True).over(onward).alias("next_clock"))


def history(parts: ReplayParts) -> DataFrame:
    """Every change to the list: ``(batch_time, ip, change, requests, added_time)``.

    ``change`` is ``added`` (not listed before), ``refreshed`` (listed and
    detected again) or ``released``; values are after the change, or before
    a release.  Under the sweep policy a release happens at the first batch
    whose clock passes ``added_time + ttl``, whether or not the IP sent
    traffic, which needs fixed-length batches (clocks on a step grid).
    """
    cfg = parts.cfg
    ttl = F.lit(cfg.ttl_s)
    ipb = parts.ip_batches
    prev_batch = parts.batches.select(
        "bseq", F.lag("bclock").over(Window.orderBy("bseq")).alias("prev_clock"))
    if cfg.release == SWEEP:
        ipb = ipb.join(prev_batch, "bseq", "left")
        listed_before = _listed_before(cfg, F.col("prev_clock"))
    else:
        listed_before = _listed_before(cfg, F.lit(None))
    hot_rows = ipb.filter(F.col("hot")).select(
        F.col("bclock").alias("batch_time"), "ip",
        F.when(listed_before, F.lit("refreshed")).otherwise(F.lit("added")).alias("change"),
        F.col("requests").cast("bigint").alias("requests"),
        F.col("bclock").cast("bigint").alias("added_time"))

    if cfg.release == TOUCH:
        a_prev = F.when(F.col("prev_hot").isNotNull(), F.col("prev_hot")).otherwise(F.col("a0"))
        r_prev = F.when(F.col("prev_hot").isNotNull(), F.col("prev_hot_req")).otherwise(F.col("r0"))
        gone = (F.col("seen") & ~F.col("hot") & listed_before & a_prev.isNotNull()
                & (F.col("bclock") - a_prev > ttl))
        releases = ipb.filter(gone).select(
            F.col("bclock").alias("batch_time"), "ip", F.lit("released").alias("change"),
            r_prev.cast("bigint").alias("requests"), a_prev.cast("bigint").alias("added_time"))
        return hot_rows.unionByName(releases)

    # Sweep: each detection, and each dated starting entry, opens an episode
    # that ends at the first batch past its age limit unless a new detection
    # comes first.
    step = cfg.step_s
    hot_episodes = parts.ip_batches.filter(F.col("hot")).select(
        "ip", F.col("bclock").alias("a"), F.col("requests").alias("r"), "next_hot")
    first_hot = parts.ip_batches.groupBy("ip").agg(F.min(F.when(F.col("hot"), F.col("bclock"))).alias("next_hot"))
    start_episodes = (parts.start.filter(F.col("a0").isNotNull())
                      .join(first_hot, "ip", "left")
                      .select("ip", F.col("a0").alias("a"), F.col("r0").alias("r"), "next_hot"))
    episodes = hot_episodes.unionByName(start_episodes)
    first_clock = parts.batches.select(F.min("bclock")).scalar()
    due = F.greatest(floor_to(F.col("a") + ttl, step) + F.lit(step), first_clock)
    calendar = _batch_calendar(parts)
    ends = episodes.withColumn("k", due).join(calendar, "k", "inner")
    releases = ends.filter(F.col("next_hot").isNull() | (F.col("next_clock") < F.col("next_hot"))).select(
        F.col("next_clock").alias("batch_time"), "ip", F.lit("released").alias("change"),
        F.col("r").cast("bigint").alias("requests"), F.col("a").cast("bigint").alias("added_time"))
    return hot_rows.unionByName(releases)


def window_updates(parts: ReplayParts) -> DataFrame:
    """Per batch, the cumulative count of every (window, IP) it added to."""
    w = parts.cfg.window_s
    return parts.windows.filter(F.col("c") > 0).select(
        F.col("bclock").alias("batch_time"),
        F.timestamp_seconds("ws").alias("window_start"),
        F.timestamp_seconds(F.col("ws") + w).alias("window_end"),
        "ip", F.col("n").cast("bigint").alias("count"))


def watermarked_counts(parts: ReplayParts) -> DataFrame:
    """Final per-(window, IP) counts of the events the watermark let through."""
    w = parts.cfg.window_s
    agg = parts.windows.groupBy("ws", "ip").agg(F.sum("c").cast("bigint").alias("count"))
    return agg.filter(F.col("count") > 0).select(
        F.timestamp_seconds("ws").alias("window_start"),
        F.timestamp_seconds(F.col("ws") + w).alias("window_end"), "ip", "count")


def late_rows(parts: ReplayParts) -> DataFrame:
    """The input rows the watermark kept out of the counts, with their batch's watermark."""
    w = parts.cfg.window_s
    t = epoch_seconds("unix_time")
    tagged = parts.events.join(parts.batches.select("bseq", F.col("wm").alias("watermark")), "bseq", "left")
    late = (t.isNotNull() & F.col("ip").isNotNull()
            & (floor_to(t, w) + F.lit(w) <= F.col("watermark")))
    return tagged.filter(late)


def batch_summary(parts: ReplayParts) -> DataFrame:
    """Per batch: rows, counted and late events, detections, releases, list size, flagged rows."""
    traffic = parts.events.filter(F.col("ip").isNotNull()).groupBy(
        floor_to(epoch_seconds("unix_time"), parts.cfg.window_s).alias("ws"), "bseq").agg(F.count(F.lit(1)).alias("rows"))
    traffic = _with_late(traffic, parts.batches, parts.cfg).groupBy("bseq").agg(
        F.sum("c").cast("bigint").alias("counted"),
        F.sum(F.when(F.col("late"), F.col("rows")).otherwise(0)).cast("bigint").alias("late"))
    ipb = parts.ip_batches.withColumn("is_bot", listed_after(parts.cfg))
    per_batch = ipb.groupBy("bseq").agg(
        F.count(F.when(F.col("hot"), F.lit(1))).alias("hot_ips"),
        F.sum(F.when(F.col("is_bot"), F.col("rows")).otherwise(0)).cast("bigint").alias("flagged"))
    changes = history(parts).groupBy(F.col("batch_time").alias("bclock")).agg(
        F.count(F.when(F.col("change") == "added", F.lit(1))).alias("added"),
        F.count(F.when(F.col("change") == "released", F.lit(1))).alias("released"))
    start_size = parts.start.select(F.count(F.lit(1))).scalar()
    joined = (parts.batches.select("bseq", "bclock", "rows")
              .join(traffic, "bseq", "left")
              .join(per_batch, "bseq", "left")
              .join(changes, "bclock", "left")
              .na.fill(0, ["counted", "late", "hot_ips", "flagged", "added", "released"]))
    running = Window.orderBy("bseq").rowsBetween(UNBOUNDED, 0)
    listed = start_size + F.sum(F.col("added") - F.col("released")).over(running)
    return joined.select(
        F.col("bclock").cast("bigint").alias("batch_time"), "rows", "counted", "late", "hot_ips",
        F.col("released").cast("bigint").alias("released"), listed.cast("bigint").alias("listed"), "flagged")
