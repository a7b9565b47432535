"""The bot list ("registry"): reading it from the key-value dump and updating it.

A list is a keyed table ``(ip string, requests bigint, added_time bigint)``
with one row per listed IP; ``added_time`` is the epoch second of the last
detection.  Each detector keeps its own list in a shared key-value store as
hashes named ``<prefix><ip>``.

Updates are joins, never per-key calls: release is an anti join, an upsert is
an anti join plus a union.  The list has no size bound (every bot ever seen
may be on it), so no side is forced into a broadcast; adaptive execution
broadcasts a side only once its runtime size is measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.config import SWEEP, TOUCH
from botsift.functions.parse import INTEGER_PATTERN

REGISTRY_SCHEMA = "ip string, requests bigint, added_time bigint"
REGISTRY_COLUMNS = ("ip", "requests", "added_time")

# Hash name prefixes and count fields of the two detectors' lists.
WINDOWED_PREFIX = "bots:"
WINDOWED_COUNT_FIELD = "count"
RUNNING_PREFIX = "dbots:"
RUNNING_COUNT_FIELD = "requests"
ADDED_TIME_FIELD = "added_time"
WINDOW_FIELD = "window"


def _integer(value) -> F.Column:
    return F.when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint"))


def scan(entries: DataFrame, prefix: str = WINDOWED_PREFIX, count_field: str = WINDOWED_COUNT_FIELD) -> DataFrame:
    """One row per hash whose name starts with ``prefix`` (case-sensitive).

    ``requests`` is the ``count_field`` field and ``added_time`` the
    ``added_time`` field, each an integer when the whole value is a decimal
    integer and null otherwise or when missing.  Values are kept as stored.
    """
    listed = entries.filter(F.col("store_key").startswith(prefix))
    value = _integer(F.col("field_value"))
    per_key = listed.groupBy("store_key").agg(
        F.max(F.when(F.col("field") == count_field, value)).alias("requests"),
        F.max(F.when(F.col("field") == ADDED_TIME_FIELD, value)).alias("added_time"))
    return per_key.select(
        F.expr(f"substring(store_key, {len(prefix) + 1})").alias("ip"), "requests", "added_time")


def scan_windowed(entries: DataFrame) -> DataFrame:
    return scan(entries, WINDOWED_PREFIX, WINDOWED_COUNT_FIELD)


def scan_running(entries: DataFrame) -> DataFrame:
    return scan(entries, RUNNING_PREFIX, RUNNING_COUNT_FIELD)


def empty_registry(spark) -> DataFrame:
    return spark.createDataFrame([], REGISTRY_SCHEMA)


def stale(registry: DataFrame, now: int, ttl_s: int = 600) -> DataFrame:
    """Entries whose age ``now - added_time`` exceeds ``ttl_s``; a null time is never stale."""
    return registry.filter(F.lit(now) - F.col("added_time") > F.lit(ttl_s))


def upsert(registry: DataFrame, detections: DataFrame, now: int) -> DataFrame:
    """Insert or refresh detected IPs with ``added_time = now``; keep every other entry."""
    fresh = detections.select("ip", F.col("requests").cast("bigint"), F.lit(now).cast("bigint").alias("added_time"))
    kept = registry.join(detections.select("ip"), "ip", "left_anti")
    return kept.select(*REGISTRY_COLUMNS).unionByName(fresh)


def expire_sweep(registry: DataFrame, detections: DataFrame, now: int, ttl_s: int = 600) -> DataFrame:
    """Stale entries this batch did not detect again, whether or not the IP sent traffic."""
    return stale(registry, now, ttl_s).join(detections.select("ip"), "ip", "left_anti")


def expire_on_touch(registry: DataFrame, seen: DataFrame, detections: DataFrame, now: int,
                    ttl_s: int = 600) -> DataFrame:
    """Stale entries whose IP sent traffic in this batch without being detected again."""
    return (stale(registry, now, ttl_s)
            .join(seen.select("ip"), "ip", "left_semi")
            .join(detections.select("ip"), "ip", "left_anti"))


def released(registry: DataFrame, detections: DataFrame, seen: DataFrame | None, now: int,
             ttl_s: int = 600, release: str = SWEEP) -> DataFrame:
    if release == TOUCH:
        return expire_on_touch(registry, seen, detections, now, ttl_s)
    return expire_sweep(registry, detections, now, ttl_s)


def step(registry: DataFrame, detections: DataFrame, seen: DataFrame | None, now: int,
         ttl_s: int = 600, release: str = SWEEP) -> DataFrame:
    """One batch's list update: release stale entries by the policy, then upsert detections."""
    gone = released(registry, detections, seen, now, ttl_s, release).select("ip")
    return upsert(registry.join(gone, "ip", "left_anti"), detections, now)


def changes(registry: DataFrame, detections: DataFrame, seen: DataFrame | None, now: int,
            ttl_s: int = 600, release: str = SWEEP) -> DataFrame:
    """What one batch changes in the list: its rows with ``listed``, false for released ones."""
    gone = released(registry, detections, seen, now, ttl_s, release)
    return (gone.select(*REGISTRY_COLUMNS, F.lit(False).alias("listed"))
            .unionByName(upsert(empty_registry(registry.sparkSession), detections, now).withColumn("listed", F.lit(True))))


def prefix_diff(windowed: DataFrame, running: DataFrame) -> DataFrame:
    """IPs listed by one list only, or by both with different ``added_time``."""
    w = windowed.select("ip", F.lit(True).alias("in_windowed"), F.col("added_time").alias("added_time_windowed"))
    r = running.select("ip", F.lit(True).alias("in_running"), F.col("added_time").alias("added_time_running"))
    both = w.join(r, "ip", "full_outer")
    in_w = F.coalesce(F.col("in_windowed"), F.lit(False))
    in_r = F.coalesce(F.col("in_running"), F.lit(False))
    differs = (in_w != in_r) | ~F.col("added_time_windowed").eqNullSafe(F.col("added_time_running"))
    return both.select("ip", in_w.alias("in_windowed"), in_r.alias("in_running"),
                       "added_time_windowed", "added_time_running").filter(differs)


def merge_into_store(entries: DataFrame, released_ips: DataFrame, detections: DataFrame, now: int,
                     window_s: int = 10, prefix: str = WINDOWED_PREFIX,
                     count_field: str = WINDOWED_COUNT_FIELD) -> DataFrame:
    """Apply one list update to the key-value dump.

    Every field of a released IP's hash is deleted.  A detected IP's hash gets
    ``count``, ``window`` (``[start, end]`` in epoch seconds) and
    ``added_time`` set, replacing or adding those fields; its other fields and
    all other keys stay.  ``detections`` has ``ip``, ``requests`` and
    ``window_start``.
    """
    gone_keys = released_ips.select(F.concat(F.lit(prefix), F.col("ip")).alias("store_key"))
    det = detections.select(
        F.concat(F.lit(prefix), F.col("ip")).alias("store_key"),
        F.col("requests").cast("string").alias("count_value"),
        F.unix_seconds("window_start").alias("ws"))
    written_fields = [count_field, WINDOW_FIELD, ADDED_TIME_FIELD]
    kept = entries.join(gone_keys, "store_key", "left_anti")
    replaced = (kept.join(det.select("store_key", F.lit(True).alias("detected")), "store_key", "left")
                .filter(~(F.coalesce(F.col("detected"), F.lit(False)) & F.col("field").isin(written_fields)))
                .select("store_key", "field", "field_value"))
    window_text = F.concat(F.lit("["), F.col("ws").cast("string"), F.lit(", "),
                           (F.col("ws") + window_s).cast("string"), F.lit("]"))
    new_fields = det.select("store_key", F.explode(F.array(
        F.struct(F.lit(count_field).alias("field"), F.col("count_value").alias("field_value")),
        F.struct(F.lit(WINDOW_FIELD).alias("field"), window_text.alias("field_value")),
        F.struct(F.lit(ADDED_TIME_FIELD).alias("field"), F.lit(str(now)).alias("field_value")),
    )).alias("f")).select("store_key", "f.field", "f.field_value")
    return replaced.unionByName(new_fields)
