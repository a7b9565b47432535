"""Reports over the stored labelled-events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsift.operators import reports as RP
from botsift.operators.labels import restate
from botsift.sources.tables import labelled_events


def bot_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stored events flagged as bot traffic, per ad category."""
    return RP.bot_share_by_category(labelled_events(spark, folder))


BOT_SHARE_BY_CATEGORY_SQL = """
SELECT category_id, count(*) AS events, count(*) FILTER (WHERE is_bot) AS bot_events,
       (count(*) FILTER (WHERE is_bot))::DOUBLE / count(*) AS bot_share
FROM labelled_events GROUP BY category_id"""


def top_flagged_ips(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten IPs with the most flagged stored events."""
    return RP.top_flagged_ips(labelled_events(spark, folder), k)


TOP_FLAGGED_IPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bot_events DESC, ip) AS INTEGER) AS rank, ip, bot_events, events
FROM (SELECT ip, count(*) FILTER (WHERE is_bot) AS bot_events, count(*) AS events
      FROM labelled_events GROUP BY ip HAVING count(*) FILTER (WHERE is_bot) > 0)
ORDER BY bot_events DESC, ip LIMIT 10"""


def hourly_bot_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of event time: traffic, flagged traffic, addresses and flagged addresses."""
    return RP.hourly_bot_share(labelled_events(spark, folder))


HOURLY_BOT_SHARE_SQL = """
SELECT to_timestamp((CAST(floor(epoch(unix_time)) AS BIGINT) // 3600) * 3600) AS hour,
       count(*) AS events, count(*) FILTER (WHERE is_bot) AS bot_events,
       count(DISTINCT ip) AS ips, count(DISTINCT ip) FILTER (WHERE is_bot) AS bot_ips
FROM labelled_events GROUP BY 1"""


def threshold_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate threshold 1..60: agreement of 'some window reaches it' with stored flags."""
    return RP.threshold_agreement(labelled_events(spark, folder), 10, 60)


THRESHOLD_AGREEMENT_SQL = """
WITH per_ip AS (
  SELECT ip, max(n) AS peak, bool_or(flagged) AS flagged FROM (
    SELECT ip, (CAST(floor(epoch(unix_time)) AS BIGINT) // 10) AS w, count(*) AS n, bool_or(is_bot) AS flagged
    FROM labelled_events GROUP BY ip, w) GROUP BY ip
), grid AS (
  SELECT CAST(n AS INTEGER) AS threshold,
    count(*) FILTER (WHERE peak >= n AND flagged) AS tp, count(*) FILTER (WHERE peak >= n AND NOT flagged) AS fp,
    count(*) FILTER (WHERE peak < n AND flagged) AS fn, count(*) FILTER (WHERE peak < n AND NOT flagged) AS tn
  FROM per_ip, range(1, 61) r(n) GROUP BY n
)
SELECT threshold, tp, fp, fn, tn,
  CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM grid"""


def restate_stored_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The stored flags with hindsight: what a bot sent before it was listed counts as bot traffic too."""
    return restate(labelled_events(spark, folder))


RESTATE_STORED_FLAGS_SQL = """
WITH hot AS (
  SELECT ip, epoch_us(unix_time) // 10000000 * 10 AS ws FROM labelled_events GROUP BY ip, ws HAVING count(*) >= 20
)
SELECT *, is_bot OR EXISTS (
  SELECT 1 FROM hot WHERE hot.ip = e.ip AND ws * 1000000 <= epoch_us(unix_time) AND epoch_us(unix_time) <= (ws + 610) * 1000000
) AS is_bot_final
FROM labelled_events e"""
