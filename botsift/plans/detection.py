"""Detection jobs over the typed click-events table.

Each job takes the folder holding the tables and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over tables
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators import windows as W
from botsift.operators.suspects import behaving_like_bots, networks_over_threshold
from botsift.sources.tables import click_events

WINDOW_S = 10  # tumbling window length
THRESHOLD = 20  # events per window that make an IP a bot

# Counted events with their epoch second and 10-second window start.
_COUNTED = """
counted AS (
  SELECT *, (t // 10) * 10 AS ws FROM (
    SELECT *, CAST(floor(epoch(unix_time)) AS BIGINT) AS t FROM click_events
    WHERE unix_time IS NOT NULL AND ip IS NOT NULL)
), wc AS (
  SELECT ws, ip, count(*) AS n FROM counted GROUP BY ws, ip
)"""


def window_counts(spark: SparkSession, folder: str, window_s: int = WINDOW_S) -> DataFrame:
    """Events per IP in epoch-aligned tumbling windows of ``window_s`` seconds."""
    return W.window_counts(click_events(spark, folder), window_s)


WINDOW_COUNTS_SQL = f"""WITH {_COUNTED}
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, ip, n AS count FROM wc"""


def assign_window(spark: SparkSession, folder: str, window_s: int = WINDOW_S) -> DataFrame:
    """Each event with the inclusive bounds of its window."""
    return W.assign_window(click_events(spark, folder), window_s)


ASSIGN_WINDOW_SQL = """
SELECT to_timestamp(ws) AS time_from, to_timestamp(ws + 9) AS time_to,
       unix_time, category_id, ip, type, received_at
FROM (SELECT *, (CAST(floor(epoch(unix_time)) AS BIGINT) // 10) * 10 AS ws
      FROM click_events WHERE unix_time IS NOT NULL)"""


def hot_windows_inclusive(spark: SparkSession, folder: str, threshold: int = THRESHOLD) -> DataFrame:
    """(window, IP) pairs whose count reaches the threshold: the windowed detector's rule."""
    return W.hot_windows(W.window_counts(click_events(spark, folder), WINDOW_S), threshold, inclusive=True)


HOT_WINDOWS_INCLUSIVE_SQL = f"""WITH {_COUNTED}
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, ip, n AS count
FROM wc WHERE n >= 20"""


def hot_windows_strict(spark: SparkSession, folder: str, threshold: int = THRESHOLD) -> DataFrame:
    """(window, IP) pairs whose count exceeds the threshold, keyed by inclusive bounds:
    the running-count detector's rule."""
    counts = W.window_counts(click_events(spark, folder), WINDOW_S)
    return W.hot_windows_inclusive_bounds(counts, WINDOW_S, threshold, inclusive=False)


HOT_WINDOWS_STRICT_SQL = f"""WITH {_COUNTED}
SELECT to_timestamp(ws) AS time_from, to_timestamp(ws + 9) AS time_to, ip, n AS requests
FROM wc WHERE n > 20"""


def distinct_detections(spark: SparkSession, folder: str, threshold: int = THRESHOLD,
                        inclusive: bool = True) -> DataFrame:
    """One detection per IP: its highest hot window count and the earliest window holding it."""
    return W.distinct_detections(W.window_counts(click_events(spark, folder), WINDOW_S), threshold, inclusive)


DISTINCT_DETECTIONS_SQL = f"""WITH {_COUNTED}
SELECT ip, max(n) AS requests, to_timestamp(arg_min(ws, (-n, ws))) AS window_start
FROM wc WHERE n >= 20 GROUP BY ip"""


def first_detection_per_ip(spark: SparkSession, folder: str, threshold: int = THRESHOLD) -> DataFrame:
    """Per detected IP: first and last hot window, number of hot windows, peak and total events."""
    return W.first_detection_per_ip(W.window_counts(click_events(spark, folder), WINDOW_S), threshold, True)


FIRST_DETECTION_PER_IP_SQL = f"""WITH {_COUNTED}
SELECT ip, to_timestamp(min(ws) FILTER (WHERE n >= 20)) AS first_hot_window,
       to_timestamp(max(ws) FILTER (WHERE n >= 20)) AS last_hot_window,
       count(*) FILTER (WHERE n >= 20) AS hot_windows, max(n) AS max_count, sum(n) AS events
FROM wc GROUP BY ip HAVING count(*) FILTER (WHERE n >= 20) > 0"""


def hot_window_events(spark: SparkSession, folder: str, threshold: int = THRESHOLD) -> DataFrame:
    """Every event of a hot (window, IP), for investigating a detection."""
    return W.hot_window_events(click_events(spark, folder), WINDOW_S, threshold, True)


HOT_WINDOW_EVENTS_SQL = f"""WITH {_COUNTED}
SELECT to_timestamp(c.ws) AS window_start, wc.n AS window_count,
       c.unix_time, c.category_id, c.ip, c.type, c.received_at
FROM counted c JOIN wc ON c.ws = wc.ws AND c.ip = wc.ip WHERE wc.n >= 20"""


def window_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many (window, IP) pairs and distinct IPs have each window count."""
    return W.window_count_histogram(W.window_counts(click_events(spark, folder), WINDOW_S))


WINDOW_COUNT_HISTOGRAM_SQL = f"""WITH {_COUNTED}
SELECT n AS count, count(*) AS windows, count(DISTINCT ip) AS ips FROM wc GROUP BY n"""


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each counted event with its arrival position within its (window, IP)."""
    return W.running_count(click_events(spark, folder), WINDOW_S)


def peak_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per (window, IP): the full count and the latest-arriving event."""
    return W.peak_per_window(click_events(spark, folder), WINDOW_S)


# Checks the deterministic columns; the event fields come from any one of the
# rows sharing the latest arrival, so they are compared by membership in tests.
PEAK_PER_WINDOW_COUNTS_SQL = f"""WITH {_COUNTED}
SELECT to_timestamp(ws) AS time_from, to_timestamp(ws + 9) AS time_to, ip,
       count(*) AS requests, max(received_at) AS last_received_at
FROM counted GROUP BY ws, ip"""


def behaviour_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that click more than they view and roam more categories than people, and whether the count rule finds them."""
    events = click_events(spark, folder)
    hot = W.distinct_detections(W.window_counts(events)).select("ip", F.lit(True).alias("hot"))
    return behaving_like_bots(events).join(hot, "ip", "left").withColumn("hot", F.coalesce("hot", F.lit(False)))


BEHAVIOUR_DETECTION_SQL = """
WITH ev AS (SELECT *, lower(trim(type, ' ')) AS act FROM click_events WHERE unix_time IS NOT NULL AND ip IS NOT NULL
), spans AS (
  SELECT ip, unix_time AS detected_at, count(*) OVER span AS events, count(*) FILTER (WHERE act = 'click') OVER span AS clicks,
    count(*) FILTER (WHERE act = 'view') OVER span AS views, count(DISTINCT category_id) OVER span AS categories
  FROM ev WINDOW span AS (PARTITION BY ip ORDER BY unix_time RANGE BETWEEN INTERVAL 599 SECONDS PRECEDING AND CURRENT ROW)
), first AS (
  SELECT DISTINCT * FROM spans WHERE categories > 10 AND clicks > views QUALIFY rank() OVER (PARTITION BY ip ORDER BY detected_at) = 1
)
SELECT *, ip IN (SELECT ip FROM ev GROUP BY ip, epoch_us(unix_time) // 10000000 HAVING count(*) >= 20) AS hot FROM first"""


def rotating_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Networks that reach the bot threshold in a window together, while each of their addresses stays below it."""
    return networks_over_threshold(click_events(spark, folder))
