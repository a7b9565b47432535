"""Per-IP event counts in tumbling event-time windows, and what follows from them.

An event is *counted* when both its event time and its IP are known; every
action type counts and identical events count each time.  IPs are compared as
exact strings.  Windows are epoch-aligned: a window starting at ``s`` holds
event times ``s <= t < s + w``.  The windowed detector reports a window as
``[start, start + w)``; the running-count detector keys its state by the
inclusive bounds ``[start, start + w - 1]``.

Counting is plain ``groupBy``/``count``, mostly with map-side partial aggregation,
so an IP that sends a large share of the traffic is pre-aggregated in every
task before the shuffle and cannot overload one reducer.  Jobs with nearly as
many groups as events deal them by window first (see ``spread``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.functions.timecols import epoch_seconds, floor_to
from botsift.session import materialize

EVENT_COLUMNS = ("unix_time", "category_id", "ip", "type")


def is_counted() -> Column:
    return F.col("unix_time").isNotNull() & F.col("ip").isNotNull()


def with_window(events: DataFrame, window_s: int = 10, name: str = "ws") -> DataFrame:
    """Add the window start in epoch seconds (null when the event time is)."""
    return events.withColumn(name, floor_to(epoch_seconds("unix_time"), window_s))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by keys into as many tasks as the session has shuffle partitions, to be counted there.

    Where nearly every row has a group of its own, counting before the shuffle only fills memory, and adaptive execution merges
    partitions by their compressed size, so that a task's groups grow with the input. It leaves these partitions as they are.
    Each key must be bounded, such as an address in a window.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def hot_condition(count: Column, threshold: int, inclusive: bool) -> Column:
    """The bot rule: ``count >= threshold`` (inclusive) or ``count > threshold``."""
    return count >= F.lit(threshold) if inclusive else count > F.lit(threshold)


def window_counts(events: DataFrame, window_s: int = 10) -> DataFrame:
    """One row per (window, IP) with its number of counted events.

    Columns: ``window_start``, ``window_end`` (exclusive), ``ip``, ``count``.
    """
    counts = (with_window(events.filter(is_counted()), window_s)
              .groupBy("ws", "ip").agg(F.count(F.lit(1)).alias("count")))
    return counts.select(
        F.timestamp_seconds("ws").alias("window_start"),
        F.timestamp_seconds(F.col("ws") + window_s).alias("window_end"),
        "ip", "count")


def assign_window(events: DataFrame, window_s: int = 10) -> DataFrame:
    """Tag every event that has an event time with its inclusive window bounds."""
    tagged = with_window(events.filter(F.col("unix_time").isNotNull()), window_s)
    return tagged.select(
        F.timestamp_seconds("ws").alias("time_from"),
        F.timestamp_seconds(F.col("ws") + (window_s - 1)).alias("time_to"),
        *[c for c in events.columns])


def hot_windows(counts: DataFrame, threshold: int = 20, inclusive: bool = True) -> DataFrame:
    """The (window, IP) rows of ``window_counts`` that satisfy the bot rule."""
    return counts.filter(hot_condition(F.col("count"), threshold, inclusive))


def hot_windows_inclusive_bounds(counts: DataFrame, window_s: int = 10, threshold: int = 20,
                                 inclusive: bool = False) -> DataFrame:
    """Hot windows keyed by inclusive bounds, with the count named ``requests``."""
    hot = hot_windows(counts, threshold, inclusive)
    return hot.select(
        F.col("window_start").alias("time_from"),
        F.timestamp_seconds(F.unix_seconds("window_start") + (window_s - 1)).alias("time_to"),
        "ip", F.col("count").alias("requests"))


def distinct_detections(counts: DataFrame, threshold: int = 20, inclusive: bool = True) -> DataFrame:
    """One detection per IP: its highest hot window count and where it was.

    On equal counts the earliest window wins, so the result is deterministic.
    Columns: ``ip``, ``requests``, ``window_start``.
    """
    hot = hot_windows(counts, threshold, inclusive)
    best = F.max(F.struct(F.col("count"), (-F.unix_seconds("window_start")).alias("neg_start")))
    return (hot.groupBy("ip").agg(best.alias("best"))
            .select("ip", F.col("best.count").alias("requests"),
                    F.timestamp_seconds(-F.col("best.neg_start")).alias("window_start")))


def first_detection_per_ip(counts: DataFrame, threshold: int = 20, inclusive: bool = True) -> DataFrame:
    """Per detected IP: first and last hot window, hot window count, peak and total events."""
    hot = hot_condition(F.col("count"), threshold, inclusive)
    per_ip = counts.groupBy("ip").agg(
        F.min(F.when(hot, F.col("window_start"))).alias("first_hot_window"),
        F.max(F.when(hot, F.col("window_start"))).alias("last_hot_window"),
        F.count(F.when(hot, F.lit(1))).alias("hot_windows"),
        F.max("count").alias("max_count"),
        F.sum("count").alias("events"),
    )
    return per_ip.filter(F.col("hot_windows") > 0)


def hot_window_events(events: DataFrame, window_s: int = 10, threshold: int = 20,
                      inclusive: bool = True) -> DataFrame:
    """Every counted event of a hot (window, IP), with the window's start and count.

    The hot windows are found by an aggregate and joined back on
    (window, IP); the join side is usually small and adaptive execution turns
    it into a broadcast when its measured size allows.
    """
    hot = (hot_windows(window_counts(events, window_s), threshold, inclusive)
           .select(F.unix_seconds("window_start").alias("ws"), "ip", F.col("count").alias("window_count")))
    tagged = with_window(events.filter(is_counted()), window_s)
    joined = tagged.join(hot, ["ws", "ip"], "inner")
    return joined.select(F.timestamp_seconds("ws").alias("window_start"), "window_count",
                         *[c for c in events.columns])


def window_count_histogram(counts: DataFrame) -> DataFrame:
    """Per distinct window count: how many (window, IP) pairs and distinct IPs have it."""
    per_ip = counts.groupBy("count", "ip").agg(F.count(F.lit(1)).alias("pairs"))
    return per_ip.groupBy("count").agg(F.sum("pairs").alias("windows"), F.count(F.lit(1)).alias("ips"))


BUSY = 1_000_000  # events of one address in one window that a task numbers at most, about


def running_count(events: DataFrame, window_s: int = 10, order_col: str = "received_at", busy: int = BUSY) -> DataFrame:
    """Each counted event with its 1-based arrival position within its (window, IP).

    Positions follow the timestamp ``order_col``; events with equal arrival take
    positions in an unspecified order.  Where an address floods a window, its
    events are cut into spans of arrival that are numbered side by side; the
    number of events in the spans before is then added.
    """
    tagged = with_window(events.filter(is_counted()), window_s)
    arrival = F.unix_micros(order_col)
    spans = _spans_of_busy_windows(tagged, arrival, busy)
    if spans.isEmpty():
        position = F.row_number().over(Window.partitionBy("ws", "ip").orderBy(order_col))
    else:
        key = ["ws", "ip", "span"]
        tagged = tagged.join(spans, ["ws", "ip"], "left").withColumn(
            "span", F.coalesce(F.size(F.filter("cuts", lambda cut: cut < arrival)), F.lit(0))).drop("cuts")
        before = Window.partitionBy("ws", "ip").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)  # one row per span
        earlier = tagged.join(spans, ["ws", "ip"], "left_semi").groupBy(*key).agg(F.count(F.lit(1)).alias("n")).select(
            *key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
        tagged = tagged.join(earlier, key, "left")
        position = F.row_number().over(Window.partitionBy(*key).orderBy(order_col)) + F.coalesce("earlier", F.lit(0))
    return tagged.select(
        F.timestamp_seconds("ws").alias("time_from"),
        F.timestamp_seconds(F.col("ws") + (window_s - 1)).alias("time_to"),
        *[c for c in events.columns],
        position.cast("bigint").alias("requests"))


def _spans_of_busy_windows(tagged: DataFrame, arrival: Column, busy: int) -> DataFrame:
    """``(ws, ip, cuts)``: arrival times that cut each flooded window into spans of about ``busy`` events or fewer.

    They are found in a sample, in which such a window has hundreds of events; one that is missed is only slower.
    """
    share = min(1.0, 1_000 / busy)
    sampled = tagged.select("ws", "ip", arrival.alias("at")).sample(share, seed=7).groupBy("ws", "ip").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("at", [i / 64 for i in range(1, 64)]).alias("cuts"))
    return materialize(sampled.filter(F.col("n") > busy * share / 2).select("ws", "ip", F.array_distinct("cuts").alias("cuts")))


def peak_per_window(events: DataFrame, window_s: int = 10, order_col: str = "received_at") -> DataFrame:
    """Per (window, IP): the event with the highest running count, with the full count.

    That is the latest arrival; ``max_by`` picks it during partial
    aggregation, so no per-window sort is needed.
    """
    tagged = with_window(events.filter(is_counted()), window_s)
    latest = F.max_by(F.struct("unix_time", "category_id", "type"), F.col(order_col))
    agg = tagged.groupBy("ws", "ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max(order_col).alias("last_received_at"),
        latest.alias("latest"))
    return agg.select(
        F.timestamp_seconds("ws").alias("time_from"),
        F.timestamp_seconds(F.col("ws") + (window_s - 1)).alias("time_to"),
        "ip", "requests", "last_received_at",
        F.col("latest.unix_time").alias("unix_time"),
        F.col("latest.category_id").alias("category_id"),
        F.col("latest.type").alias("type"))
