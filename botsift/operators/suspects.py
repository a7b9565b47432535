"""Bots that the count per address misses: slow ones, and bursts spread over a network's addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.functions.addresses import address_and_network
from botsift.functions.timecols import epoch_seconds, floor_to
from botsift.operators.windows import is_counted, spread


def behaving_like_bots(events: DataFrame, span_s: int = 600, categories: int = 10) -> DataFrame:
    """Addresses that at some time had more clicks than views and more than so many ad categories within `span_s`.

    Columns: `ip`, `detected_at` (the earliest such time), and `events`, `clicks`, `views` and `categories` of the span that ends
    there. Each address is first reduced to a row per second, so a span holds at most `span_s` rows however busy it is.
    """
    action = F.lower(F.trim("type"))
    per_second = events.filter(is_counted()).groupBy("ip", epoch_seconds("unix_time").alias("t"), "category_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(action == "click").alias("clicks"), F.count_if(action == "view").alias("views")).groupBy("ip", "t").agg(
        *(F.sum(name).alias(name) for name in ("events", "clicks", "views")), F.collect_list("category_id").alias("seen"))
    span = Window.partitionBy("ip").orderBy("t").rangeBetween(1 - span_s, 0)
    spans = per_second.select("ip", "t", *(F.sum(name).over(span).alias(name) for name in ("events", "clicks", "views")),
                              F.size(F.array_distinct(F.flatten(F.collect_list("seen").over(span)))).cast("bigint").alias("categories"))
    found = spans.filter((F.col("categories") > categories) & (F.col("clicks") > F.col("views")))
    first = found.groupBy("ip").agg(F.min(F.struct("t", "events", "clicks", "views", "categories")).alias("first"))
    return first.select("ip", F.timestamp_seconds("first.t").alias("detected_at"), "first.events", "first.clicks", "first.views", "first.categories")


def networks_over_threshold(events: DataFrame, window_s: int = 10, threshold: int = 20) -> DataFrame:
    """Networks whose addresses together reach the threshold in a window though each stays below it.

    Columns: `window_start`, `network`, `events` and `addresses`. Addresses that reach it on their own are left out of that
    window. A network's events of a window meet in one task, which counts them per address and then together.
    """
    placed = events.filter(is_counted()).select(
        floor_to(epoch_seconds("unix_time"), window_s).alias("ws"), F.array(address_and_network(F.col("ip"))).alias("at"))
    # A filter on the address would be pushed below its projection and parse every address again.
    known = placed.select("ws", F.explode(F.filter("at", lambda at: at.isNotNull())).alias("at")).select("ws", "at.network", "at.address")
    below = spread(known, "ws", "network").groupBy("ws", "network", "address").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") < threshold)
    return (below.groupBy("ws", "network").agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("addresses"))
            .filter(F.col("events") >= threshold)
            .select(F.timestamp_seconds("ws").alias("window_start"), "network", "events", "addresses"))
