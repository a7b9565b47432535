"""Bot-list jobs: scanning the key-value dump, one batch's update, labelling.

A "batch" here is the whole click-events table taken as one micro-batch with
clock ``now``; the streaming jobs apply the same operators per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.config import SWEEP, TOUCH
from botsift.operators import labels as L
from botsift.operators import registry as R
from botsift.operators import windows as W
from botsift.sources.tables import click_events, registry_entries

BATCH_CLOCK = 1772496000  # 2026-03-03 00:00 UTC: the end of the stored day
STALE_CLOCK = 1772409600  # 2026-03-02 00:00 UTC: the start of the stored day
TTL_S = 600  # release age
THRESHOLD = 20

# Bot lists read from the dump: 'bots:' hashes (windowed detector, count in
# field 'count') and 'dbots:' hashes (running-count detector, field 'requests').
_LISTS = r"""
lists AS (
  SELECT store_key,
    max(CASE WHEN field = 'added_time' AND regexp_full_match(field_value, '[+-]?[0-9]+')
             THEN TRY_CAST(field_value AS BIGINT) END) AS added_time,
    max(CASE WHEN field = 'count' AND regexp_full_match(field_value, '[+-]?[0-9]+')
             THEN TRY_CAST(field_value AS BIGINT) END) AS cnt,
    max(CASE WHEN field = 'requests' AND regexp_full_match(field_value, '[+-]?[0-9]+')
             THEN TRY_CAST(field_value AS BIGINT) END) AS req
  FROM registry_entries GROUP BY store_key
), windowed AS (
  SELECT substr(store_key, 6) AS ip, cnt AS requests, added_time FROM lists WHERE starts_with(store_key, 'bots:')
), running AS (
  SELECT substr(store_key, 7) AS ip, req AS requests, added_time FROM lists WHERE starts_with(store_key, 'dbots:')
)"""

# Window counts of the whole table and the detections they make.
_DETECTIONS = """
wc AS (
  SELECT ws, ip, count(*) AS n FROM (
    SELECT (CAST(floor(epoch(unix_time)) AS BIGINT) // 10) * 10 AS ws, ip FROM click_events
    WHERE unix_time IS NOT NULL AND ip IS NOT NULL) GROUP BY ws, ip
), hot_incl AS (
  SELECT ip, max(n) AS requests, arg_min(ws, (-n, ws)) AS ws FROM wc WHERE n >= 20 GROUP BY ip
), hot_strict AS (
  SELECT ip, max(n) AS requests FROM wc WHERE n > 20 GROUP BY ip
), seen AS (
  SELECT DISTINCT ip FROM wc
)"""


def _windowed_list(spark, folder) -> DataFrame:
    return R.scan_windowed(registry_entries(spark, folder))


def _running_list(spark, folder) -> DataFrame:
    return R.scan_running(registry_entries(spark, folder))


def _counts(spark, folder) -> DataFrame:
    return W.window_counts(click_events(spark, folder), 10)


def _detections(spark, folder, inclusive: bool) -> DataFrame:
    return W.distinct_detections(_counts(spark, folder), THRESHOLD, inclusive)


def _seen(spark, folder) -> DataFrame:
    events = click_events(spark, folder)
    return events.filter(W.is_counted()).select("ip").distinct()


def registry_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed detector's bot list as one row per listed IP."""
    return _windowed_list(spark, folder)


REGISTRY_SCAN_SQL = f"WITH {_LISTS} SELECT * FROM windowed"


def registry_scan_touch(spark: SparkSession, folder: str) -> DataFrame:
    """The running-count detector's bot list as one row per listed IP."""
    return _running_list(spark, folder)


REGISTRY_SCAN_TOUCH_SQL = f"WITH {_LISTS} SELECT * FROM running"


def stale_registry_entries(spark: SparkSession, folder: str, now: int = STALE_CLOCK,
                           ttl_s: int = TTL_S) -> DataFrame:
    """Entries of the windowed list older than the release age at clock ``now``."""
    return R.stale(_windowed_list(spark, folder), now, ttl_s)


STALE_REGISTRY_ENTRIES_SQL = f"WITH {_LISTS} SELECT * FROM windowed WHERE 1772409600 - added_time > 600"


def registry_upsert(spark: SparkSession, folder: str, now: int = BATCH_CLOCK) -> DataFrame:
    """The windowed list after inserting or refreshing this batch's detections."""
    return R.upsert(_windowed_list(spark, folder), _detections(spark, folder, True), now)


REGISTRY_UPSERT_SQL = f"""WITH {_LISTS}, {_DETECTIONS}
SELECT w.* FROM windowed w ANTI JOIN hot_incl h ON w.ip = h.ip
UNION ALL SELECT ip, requests, 1772496000 FROM hot_incl"""


def expire_sweep(spark: SparkSession, folder: str, now: int = BATCH_CLOCK, ttl_s: int = TTL_S) -> DataFrame:
    """Windowed-list entries this batch releases: stale and not detected again."""
    return R.expire_sweep(_windowed_list(spark, folder), _detections(spark, folder, True), now, ttl_s)


EXPIRE_SWEEP_SQL = f"""WITH {_LISTS}, {_DETECTIONS}
SELECT w.* FROM windowed w ANTI JOIN hot_incl h ON w.ip = h.ip WHERE 1772496000 - w.added_time > 600"""


def expire_on_touch(spark: SparkSession, folder: str, now: int = BATCH_CLOCK, ttl_s: int = TTL_S) -> DataFrame:
    """Running-list entries this batch releases: stale, sent traffic, not detected again."""
    return R.expire_on_touch(_running_list(spark, folder), _seen(spark, folder),
                             _detections(spark, folder, False), now, ttl_s)


EXPIRE_ON_TOUCH_SQL = f"""WITH {_LISTS}, {_DETECTIONS}
SELECT r.* FROM running r SEMI JOIN seen s ON r.ip = s.ip ANTI JOIN hot_strict h ON r.ip = h.ip
WHERE 1772496000 - r.added_time > 600"""


def registry_step_sweep(spark: SparkSession, folder: str, now: int = BATCH_CLOCK, ttl_s: int = TTL_S) -> DataFrame:
    """The windowed list after one batch: release stale undetected IPs, upsert detections."""
    return R.step(_windowed_list(spark, folder), _detections(spark, folder, True), None, now, ttl_s, SWEEP)


REGISTRY_STEP_SWEEP_SQL = f"""WITH {_LISTS}, {_DETECTIONS}
SELECT w.* FROM windowed w ANTI JOIN hot_incl h ON w.ip = h.ip
WHERE NOT coalesce(1772496000 - w.added_time > 600, false)
UNION ALL SELECT ip, requests, 1772496000 FROM hot_incl"""


def registry_step_touch(spark: SparkSession, folder: str, now: int = BATCH_CLOCK, ttl_s: int = TTL_S) -> DataFrame:
    """The running list after one batch: upsert detections, release returning stale IPs."""
    return R.step(_running_list(spark, folder), _detections(spark, folder, False), _seen(spark, folder),
                  now, ttl_s, TOUCH)


REGISTRY_STEP_TOUCH_SQL = f"""WITH {_LISTS}, {_DETECTIONS}
SELECT r.* FROM running r ANTI JOIN hot_strict h ON r.ip = h.ip
WHERE NOT (coalesce(1772496000 - r.added_time > 600, false) AND r.ip IN (SELECT ip FROM seen))
UNION ALL SELECT ip, requests, 1772496000 FROM hot_strict"""


def registry_prefix_diff(spark: SparkSession, folder: str) -> DataFrame:
    """IPs the two detectors' lists disagree on: membership or detection time."""
    return R.prefix_diff(_windowed_list(spark, folder), _running_list(spark, folder))


REGISTRY_PREFIX_DIFF_SQL = f"""WITH {_LISTS}
SELECT coalesce(w.ip, r.ip) AS ip, w.ip IS NOT NULL AS in_windowed, r.ip IS NOT NULL AS in_running,
       w.added_time AS added_time_windowed, r.added_time AS added_time_running
FROM windowed w FULL OUTER JOIN running r ON w.ip = r.ip
WHERE (w.ip IS NULL) <> (r.ip IS NULL) OR w.added_time IS DISTINCT FROM r.added_time"""


def registry_store_merge(spark: SparkSession, folder: str, now: int = BATCH_CLOCK, ttl_s: int = TTL_S) -> DataFrame:
    """The key-value dump after writing back one batch's windowed-list update."""
    entries = registry_entries(spark, folder)
    current = R.scan_windowed(entries)
    detections = _detections(spark, folder, True)
    gone = R.expire_sweep(current, detections, now, ttl_s)
    return R.merge_into_store(entries, gone, detections, now)


REGISTRY_STORE_MERGE_SQL = f"""WITH {_LISTS}, {_DETECTIONS}, gone AS (
  SELECT 'bots:' || w.ip AS store_key FROM windowed w ANTI JOIN hot_incl h ON w.ip = h.ip
  WHERE 1772496000 - w.added_time > 600
), det AS (
  SELECT 'bots:' || ip AS store_key, requests, ws FROM hot_incl
)
SELECT e.* FROM registry_entries e
WHERE e.store_key NOT IN (SELECT store_key FROM gone)
  AND NOT (e.store_key IN (SELECT store_key FROM det) AND e.field IN ('count', 'window', 'added_time'))
UNION ALL SELECT store_key, 'count', CAST(requests AS VARCHAR) FROM det
UNION ALL SELECT store_key, 'window', '[' || CAST(ws AS VARCHAR) || ', ' || CAST(ws + 10 AS VARCHAR) || ']' FROM det
UNION ALL SELECT store_key, 'added_time', '1772496000' FROM det"""


def label_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event flagged by whether its IP is on the windowed list as it stands."""
    return L.label_events(click_events(spark, folder), _windowed_list(spark, folder))


LABEL_EVENTS_SQL = f"""WITH {_LISTS}
SELECT e.ip, e.category_id, e.unix_time, e.type, w.ip IS NOT NULL AS is_bot
FROM click_events e LEFT JOIN windowed w ON e.ip = w.ip"""


def label_events_after_update(spark: SparkSession, folder: str, policy: str = SWEEP,
                              now: int = BATCH_CLOCK, ttl_s: int = TTL_S) -> DataFrame:
    """Every event flagged against the list after this batch's own update."""
    if policy == TOUCH:
        nxt = registry_step_touch(spark, folder, now, ttl_s)
    else:
        nxt = registry_step_sweep(spark, folder, now, ttl_s)
    return L.label_events(click_events(spark, folder), nxt)


LABEL_EVENTS_AFTER_UPDATE_SQL = f"""WITH nxt AS ({REGISTRY_STEP_SWEEP_SQL})
SELECT e.ip, e.category_id, e.unix_time, e.type, n.ip IS NOT NULL AS is_bot
FROM click_events e LEFT JOIN nxt n ON e.ip = n.ip"""
