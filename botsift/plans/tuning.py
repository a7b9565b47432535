"""Jobs that help to choose the detector's settings from stored traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsift.operators import tuning as T
from botsift.operators.registry import scan_windowed
from botsift.operators.replay import with_batches
from botsift.session import materialize
from botsift.sources import logs
from botsift.sources.tables import click_events, first_deliveries, log_lines, registry_entries

WINDOWS = (5, 10, 30, 60)
THRESHOLDS = (10, 20, 40)
RELEASE_AGES = (60, 600, 3600)
WATERMARK_DELAYS = (0, 5, 10, 20, 30, 60, 120, 300, 900)


def detector_settings_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """What the windowed detector would flag on the stored day with other windows, thresholds and release ages."""
    events = with_batches(click_events(spark, folder), "received_at", 5)
    return T.settings_sweep(events, scan_windowed(registry_entries(spark, folder)), WINDOWS, THRESHOLDS, RELEASE_AGES)


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted log lines with host and times of their first delivery, computed once for those who read them repeatedly."""
    lines = logs.parse_lines(logs.distinct_lines(log_lines(spark, folder)))
    return materialize(lines.join(first_deliveries(spark, folder), list(logs.LINE_KEY)).select("host", "ip", "unix_time", "sent_at", "log_time"))


def watermark_choice_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Per front-end host and watermark delay, how many delivered log lines would come too late to be counted."""
    return T.watermark_losses(delivered_lines(spark, folder), WATERMARK_DELAYS)


def clock_corrected_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Which addresses are bots once all hosts' events are on the broker's clock, and which were by the hosts' own."""
    return T.detection_by_two_clocks(delivered_lines(spark, folder))


DELIVERED_LINES_SQL = r"""
first_sent AS (
  SELECT file_path, line_no, unnest(min(struct_pack(log_time, host, sent_at))) FROM log_deliveries GROUP BY file_path, line_no
), src AS (SELECT DISTINCT file_path, line_no, line FROM log_lines
), pieces AS (
  SELECT *, string_split(regexp_replace(translate(line, '[]"{} ', ''), ',+\z', ''), ',') AS p FROM src
), lines AS (
  SELECT host, regexp_extract(p[3], '^[^:]*:([^:]+)', 1) AS ip, epoch_us(sent_at) - epoch_us(log_time) AS apart, (epoch_us(log_time) // 5000000 + 1) * 5 AS batch,
    TRY_CAST(regexp_extract(p[1], '^[^:]*:([^:]+)', 1) AS BIGINT) AS t
  FROM pieces JOIN first_sent USING (file_path, line_no)
  WHERE len(p) >= 4 AND len(list_filter(p, lambda x: NOT regexp_full_match(x, '[^:]*:[^:]+:*'))) = 0
    AND regexp_full_match(regexp_extract(p[1], '^[^:]*:([^:]+)', 1), '[+-]?[0-9]+')
    AND TRY_CAST(regexp_extract(p[1], '^[^:]*:([^:]+)', 1) AS BIGINT) BETWEEN -9223372036854 AND 9223372036854
    AND regexp_full_match(regexp_extract(p[2], '^[^:]*:([^:]+)', 1), '[+-]?[0-9]+')
    AND TRY_CAST(regexp_extract(p[2], '^[^:]*:([^:]+)', 1) AS INTEGER) IS NOT NULL
)"""

WATERMARK_CHOICE_BY_HOST_SQL = f"""WITH {DELIVERED_LINES_SQL}, marked AS (
  SELECT *, max(t) OVER (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS shared,
    max(t) OVER (PARTITION BY host ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS own
  FROM lines
)
SELECT host, CAST(d AS INTEGER) AS delay_s, count(*) AS events,
  count(*) FILTER (WHERE t // 10 * 10 + 10 <= shared - d) AS late_shared,
  count(*) FILTER (WHERE t // 10 * 10 + 10 <= own - d) AS late_own, median(apart) / 1e6 AS skew_s
FROM marked, unnest([0, 5, 10, 20, 30, 60, 120, 300, 900]) AS delays(d) GROUP BY host, d"""

CLOCK_CORRECTED_DETECTION_SQL = f"""WITH {DELIVERED_LINES_SQL}, skew AS (
  SELECT host, CAST(floor(median(apart) / 1e6 + 0.5) AS BIGINT) AS shift FROM lines GROUP BY host
), both_clocks AS (
  SELECT ip, t // 10 AS w, 1 AS logged, 0 AS corrected FROM lines
  UNION ALL SELECT ip, (t - shift) // 10, 0, 1 FROM lines JOIN skew USING (host)
), counts AS (SELECT ip, w, sum(logged) AS a, sum(corrected) AS b FROM both_clocks GROUP BY ip, w)
SELECT ip, CAST(max(a) AS BIGINT) AS logged_peak, CAST(max(b) AS BIGINT) AS corrected_peak,
  to_timestamp(min(w) FILTER (WHERE b >= 20) * 10) AS first_hot_window
FROM counts GROUP BY ip HAVING max(a) >= 20 OR max(b) >= 20"""
