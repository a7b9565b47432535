"""Micro-batch detector results computed over stored tables in one plan.

The streaming detectors (see :mod:`botsift.streaming`) cut arrivals into
five-second micro-batches, count, update the bot list and label each batch.
The jobs here compute the very same outputs for a stored day with the closed
form of :mod:`botsift.operators.replay`: no loop over batches, so a backfill
of a day costs a few aggregates, windows over aggregated rows and one join,
whatever the number of batches.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsift.config import RUNNING, SWEEP, TOUCH, WINDOWED, DetectorConfig
from botsift.functions.timecols import batch_time, epoch_seconds
from botsift.operators import registry as R
from botsift.operators import replay as RP
from botsift.operators import windows as W
from botsift.operators.labels import near_hot_window
from botsift.operators.reports import billable_traffic
from botsift.plans.ingest import PARSE_LOG_LINES_SQL
from botsift.plans.registry import REGISTRY_SCAN_SQL
from botsift.scratch import new_path
from botsift.session import materialize
from botsift.sources import logs, topic
from botsift.sources.tables import (
    EVENT_COLUMNS, LABELLED_COLUMNS, click_events, click_messages, first_deliveries, labelled_events, log_lines, registry_entries)
from botsift.streaming.appended import AppendedTable
from botsift.streaming.resume import CarriedStore, label_new_batches
from botsift.streaming.store import BatchTable, PartTable

STEP_S = 5
# The windowed detector without a watermark, as the backfill and the
# list-history jobs count: every event counts, however late.
WINDOWED_UNBOUNDED = WINDOWED.with_(watermark_s=None)

LABEL_COLUMNS = ("batch_time", "ip", "category_id", "unix_time", "type", "is_bot")


def _events(spark, folder) -> DataFrame:
    return RP.with_batches(click_events(spark, folder), "received_at", STEP_S)


def _start(spark, folder, cfg: DetectorConfig) -> DataFrame:
    entries = registry_entries(spark, folder)
    return R.scan_running(entries) if cfg.release == TOUCH else R.scan_windowed(entries)


def replay_click_events(spark: SparkSession, folder: str, cfg: DetectorConfig, lists: bool = True) -> RP.ReplayParts:
    """The stored click events replayed in micro-batches by arrival time."""
    return RP.prepare(_events(spark, folder), _start(spark, folder, cfg), cfg, lists)


def _labels(parts: RP.ReplayParts) -> DataFrame:
    return RP.label_rows(parts, screened=True).select(*LABEL_COLUMNS)


def stream_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch, the cumulative count of every (window, IP) it added to."""
    return RP.window_updates(replay_click_events(spark, folder, WINDOWED_UNBOUNDED, lists=False))


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts with a 20-second watermark: events of closed windows are not counted."""
    return RP.watermarked_counts(replay_click_events(spark, folder, WINDOWED, lists=False))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """The events the 20-second watermark keeps out of the counts, with their batch's watermark."""
    late = RP.late_rows(replay_click_events(spark, folder, WINDOWED, lists=False))
    return late.select("unix_time", "category_id", "ip", "type", "received_at", "batch_time",
                       F.col("watermark").cast("bigint"))


def stream_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's running count in its (window, IP) across micro-batches, never expiring."""
    counted = W.running_count(_events(spark, folder).drop("bseq", "bclock"), 10)
    return counted.select("batch_time", "time_from", "time_to", "unix_time", "category_id", "ip", "type",
                          "received_at", "requests")


def backfill_windowed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed detector's flags for every stored event, as its stream would set them
    without a watermark."""
    return _labels(replay_click_events(spark, folder, WINDOWED_UNBOUNDED))


def backfill_running_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The running-count detector's flags for every stored event."""
    return _labels(replay_click_events(spark, folder, RUNNING))


def stream_label_events(spark: SparkSession, folder: str, policy: str = SWEEP) -> DataFrame:
    """Each event labelled against the list as its own micro-batch left it."""
    cfg = RUNNING if policy == TOUCH else WINDOWED
    return _labels(replay_click_events(spark, folder, cfg))


def _labelled_table(spark: SparkSession, fmt: str = "parquet") -> AppendedTable:
    """A new table that labelled events are appended to."""
    path = new_path(spark, "labelled")
    return AppendedTable(f"{path}/batches", f"{path}/events", fmt, batch_column="batch_time")


def _last_batch(rows: DataFrame, arrival: str) -> int:
    """The last micro-batch that rows arrived in; 0 if there are none."""
    return rows.select(F.coalesce(batch_time(F.max(arrival), STEP_S), F.lit(0))).first()[0]


def sink_labelled_events(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Append the whole windowed stream to a new labelled-events table in a format of choice, and read the table."""
    table = _labelled_table(spark, fmt)
    table.append(stream_label_events(spark, folder, SWEEP), _last_batch(click_events(spark, folder), "received_at"))
    return table.read(spark).select(*LABEL_COLUMNS)


def restart_after_stop(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Fill the labelled-events table in two runs: one that stops after half of the events, and one that goes on from there."""
    events, table = click_events(spark, folder), _labelled_table(spark, fmt)
    states = CarriedStore(new_path(spark, "replay"), _start(spark, folder, WINDOWED))
    middle = events.select(F.coalesce(F.percentile_approx(F.unix_seconds("received_at"), 0.5), F.lit(0))).first()[0]
    for upto in (middle - middle % STEP_S, None):
        label_new_batches(events, "received_at", WINDOWED, states, table, LABEL_COLUMNS, upto)
    return table.read(spark).select(*LABEL_COLUMNS)


def stream_registry_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed detector's bot list after the last micro-batch."""
    return RP.final_list(replay_click_events(spark, folder, WINDOWED))


def stream_registry_touch(spark: SparkSession, folder: str) -> DataFrame:
    """The running-count detector's bot list after the last micro-batch."""
    return RP.final_list(replay_click_events(spark, folder, RUNNING))


def registry_history_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Every change the windowed detector makes to its list over the day."""
    return RP.history(RP.keep(replay_click_events(spark, folder, WINDOWED_UNBOUNDED)))


def registry_history_windowed_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Every change to the windowed detector's list when late events are not counted, as in live running."""
    return RP.history(RP.keep(replay_click_events(spark, folder, WINDOWED)))


def registry_history_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Every change the running-count detector makes to its list over the day."""
    return RP.history(RP.keep(replay_click_events(spark, folder, RUNNING)))


def stream_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch health of the windowed detector."""
    return RP.batch_summary(RP.keep(replay_click_events(spark, folder, WINDOWED)))


def preset_label_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Events the windowed and running-count detectors label differently."""
    events = _events(spark, folder)
    windowed = RP.prepare(events, _start(spark, folder, WINDOWED_UNBOUNDED), WINDOWED_UNBOUNDED)
    running = RP.prepare(events, _start(spark, folder, RUNNING), RUNNING)
    lw = RP.ip_batch_labels(windowed).withColumnRenamed("is_bot", "is_bot_windowed")
    lr = RP.ip_batch_labels(running).withColumnRenamed("is_bot", "is_bot_running")
    both = lw.join(lr, ["ip", "bseq"], "full_outer").na.fill(False, ["is_bot_windowed", "is_bot_running"])
    differ = both.filter(F.col("is_bot_windowed") != F.col("is_bot_running"))
    return events.join(differ, ["ip", "bseq"], "inner").select(
        "batch_time", "ip", "category_id", "unix_time", "type", "is_bot_windowed", "is_bot_running")


DAY = date(2026, 3, 2)  # the stored day, in UTC


def by_day(labelled: DataFrame) -> DataFrame:
    """Labelled events with their UTC day, the part of the day-by-day table that they belong to."""
    return labelled.withColumn("day", F.date_from_unix_date(F.floor(epoch_seconds("unix_time") / 86400).cast("int")))


def overwrite_day(table: PartTable, labels: DataFrame, day: date) -> None:
    """Put the labelled events of one day in place of those that the table holds for it; other days stay as they are."""
    table.replace(by_day(labels).filter(F.col("day") == F.lit(day)), (str(day),))


def labelled_day_overwrite(spark: SparkSession, folder: str, day: date = DAY) -> DataFrame:
    """Lay out the labelled events by day, write the backfilled day over its stored rows, and read the table."""
    stored = by_day(labelled_events(spark, folder))
    table = PartTable(new_path(spark, "by-day"), "day")
    table.replace(stored)
    overwrite_day(table, backfill_windowed_labels(spark, folder).drop("batch_time"), day)
    return table.read(spark, stored.schema).drop("day")


def append_to_labelled_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the topic's labelled events to a table that holds the stored ones, each micro-batch once."""
    stored, table = labelled_events(spark, folder), _labelled_table(spark)
    table.add_earlier(stored)
    labels = windowed_bot_detection(spark, folder).select(*stored.columns, "batch_time")
    table.append(labels, _last_batch(click_messages(spark, folder), "log_time"))
    return table.read(spark).select(*stored.columns)


def log_backfill_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Flags for every parsed log line, each finished file one batch in modification order."""
    lines = logs.parse_lines(logs.distinct_lines(log_lines(spark, folder)))
    # One row per file; files are bounded by hosts x hours, so ordering them
    # in one window is cheap.
    files = lines.select("file_path", "file_mtime").distinct()
    order = F.row_number().over(Window.orderBy("file_mtime", "file_path"))
    files = files.select("file_path", order.cast("bigint").alias("bseq"),
                         epoch_seconds("file_mtime").cast("bigint").alias("bclock"))
    events = lines.join(files, "file_path", "inner")
    parts = RP.prepare(events, _start(spark, folder, WINDOWED_UNBOUNDED), WINDOWED_UNBOUNDED)
    return RP.label_rows(parts).select("file_path", "line_no", "ip", "category_id", "unix_time", "type", "is_bot")


def _topic_events(spark, folder) -> DataFrame:
    parsed = topic.parse_records(click_messages(spark, folder))
    return RP.with_batches(parsed, "log_time", STEP_S)


TOPIC_LABEL_COLUMNS = ("topic", "topic_partition", "msg_offset", "batch_time", "ip", "category_id",
                       "unix_time", "type", "is_bot")


def windowed_bot_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed detector end to end over the topic: every accepted record with its flag."""
    parts = RP.prepare(_topic_events(spark, folder), _start(spark, folder, WINDOWED), WINDOWED)
    return RP.label_rows(parts).select(*TOPIC_LABEL_COLUMNS)


def running_bot_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The running-count detector end to end over the topic: every accepted record with its flag."""
    parts = RP.prepare(_topic_events(spark, folder), _start(spark, folder, RUNNING), RUNNING)
    return RP.label_rows(parts).select(*TOPIC_LABEL_COLUMNS)


def compact_labelled_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the files that an hour's batches each left in the labelled-events table, and read the table.

    The stored events are its first batch; a batch that is retried after the merge isn't added again.
    """
    stored, table = labelled_events(spark, folder), BatchTable(new_path(spark, "labelled-batches"))
    table.write(stored, 0)
    labels = windowed_bot_detection(spark, folder)
    table.write_batches(labels.select(*stored.columns, F.floor(F.col("batch_time") / 3600).alias("batch_id")))
    table.merge(spark)
    table.remove_replaced(spark)
    return table.read(spark).select(*stored.columns)


def explain_flags(spark: SparkSession, folder: str) -> DataFrame:
    """For every flagged event, the detection that had its address on the bot list, and since when it was listed."""
    parts = replay_click_events(spark, folder, WINDOWED_UNBOUNDED)
    return parts.events.join(RP.flag_evidence(parts), ["ip", "bseq"]).select(
        "batch_time", "ip", "category_id", "unix_time", "type", F.col("listed_since").cast("bigint"), F.col("detected_at").cast("bigint"), "requests")


# The closed form of the replay. `flagged` has every stored event with the detection that decides about it.
FLAGGED_SQL = f"""
ev AS (
  SELECT *, (epoch_us(received_at) // 5000000 + 1) * 5 AS bt, epoch_us(unix_time) // 10000000 AS w FROM click_events
), cumulative AS (
  SELECT ip, bt, sum(count(*)) OVER (PARTITION BY ip, w ORDER BY bt) AS n FROM ev WHERE ip IS NOT NULL GROUP BY ip, w, bt
), hot AS (SELECT ip, bt AS hot_bt, CAST(max(n) AS BIGINT) AS hot_requests FROM cumulative WHERE n >= 20 GROUP BY ip, bt
), start_list AS (SELECT ip AS start_ip, requests AS r0, added_time AS a0 FROM ({REGISTRY_SCAN_SQL})
), decided AS (
  SELECT ev.*, hot_bt, hot_requests, start_ip, r0, a0
  FROM ev ASOF LEFT JOIN hot ON ev.ip = hot.ip AND ev.bt >= hot.hot_bt LEFT JOIN start_list ON ev.ip = start_ip
), flagged AS (
  SELECT *, CASE WHEN hot_bt IS NOT NULL THEN bt - hot_bt <= 600
                 ELSE start_ip IS NOT NULL AND (a0 IS NULL OR bt - a0 <= 600) END AS is_bot FROM decided
)"""

BACKFILL_WINDOWED_LABELS_SQL = f"""WITH {FLAGGED_SQL}
SELECT bt AS batch_time, ip, category_id, unix_time, type, is_bot FROM flagged"""

EXPLAIN_FLAGS_SQL = f"""WITH {FLAGGED_SQL}, clock AS (SELECT bt AS now, lag(bt) OVER (ORDER BY bt) AS before FROM (SELECT DISTINCT bt FROM ev)
), turns AS (
  SELECT ip, hot_bt, before, lag(hot_bt) OVER (PARTITION BY ip ORDER BY hot_bt) AS earlier FROM hot JOIN clock ON now = hot_bt
), added AS (
  SELECT ip, hot_bt AS since FROM turns LEFT JOIN start_list ON ip = start_ip
  WHERE NOT CASE WHEN earlier IS NOT NULL THEN before - earlier <= 600
                 ELSE start_ip IS NOT NULL AND (a0 IS NULL OR before IS NULL OR before - a0 <= 600) END
)
SELECT bt AS batch_time, f.ip, category_id, unix_time, type, since AS listed_since,
  CASE WHEN hot_bt IS NOT NULL THEN hot_bt ELSE a0 END AS detected_at, CASE WHEN hot_bt IS NOT NULL THEN hot_requests ELSE r0 END AS requests
FROM (SELECT * FROM flagged WHERE is_bot) f ASOF LEFT JOIN added ON f.ip = added.ip AND f.bt >= added.since"""


def billable_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and views per hour and category, all and those that advertisers should pay for."""
    parts = replay_click_events(spark, folder, WINDOWED_UNBOUNDED)
    labelled = near_hot_window(RP.label_rows(parts, screened=True)).withColumn("invalid", F.col("is_bot") | F.col("near_hot"))
    return billable_traffic(labelled, EVENT_COLUMNS)


BILLABLE_CLICKS_SQL = f"""WITH {FLAGGED_SQL}, bursts AS (SELECT ip, w FROM ev WHERE ip IS NOT NULL GROUP BY ip, w HAVING count(*) >= 20
), events AS (
  SELECT DISTINCT unix_time, category_id, ip, type, received_at, is_bot OR EXISTS (
    SELECT 1 FROM bursts b WHERE b.ip = f.ip AND b.w <= f.w AND epoch_us(unix_time) <= (b.w * 10 + 610) * 1000000) AS invalid
  FROM flagged f
), acts AS (SELECT *, lower(trim(type, ' ')) AS act FROM events WHERE lower(trim(type, ' ')) IN ('click', 'view'))
SELECT to_timestamp(epoch_us(unix_time) // 3600000000 * 3600) AS hour, category_id, count(*) FILTER (WHERE act = 'click') AS clicks,
  count(*) FILTER (WHERE act = 'view') AS views, count(*) FILTER (WHERE act = 'click' AND NOT invalid) AS billable_clicks,
  count(*) FILTER (WHERE act = 'view' AND NOT invalid) AS valid_views,
  count(*) FILTER (WHERE act = 'click' AND NOT invalid) / nullif(count(*) FILTER (WHERE act = 'view' AND NOT invalid), 0) AS click_rate
FROM acts GROUP BY hour, category_id"""


def recover_lost_events(spark: SparkSession, folder: str) -> DataFrame:
    """Add the events that log shipping lost to the labelled-events table, flagged with hindsight, and return them from it."""
    events = logs.parse_lines(logs.distinct_lines(log_lines(spark, folder)))
    delivered = first_deliveries(spark, folder).select(*logs.LINE_KEY)
    flagged = near_hot_window(events).withColumnRenamed("near_hot", "is_bot")  # over all events, lost or not
    lost = flagged.join(delivered, list(logs.LINE_KEY), "left_anti").select(*logs.LINE_KEY, *LABELLED_COLUMNS)
    table = _labelled_table(spark)
    table.add_earlier(labelled_events(spark, folder).select(
        F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("bigint").alias("line_no"), *LABELLED_COLUMNS))
    table.add_missing(lost, list(logs.LINE_KEY))
    return table.read(spark).filter("file_path IS NOT NULL").select(*lost.columns)


RECOVER_LOST_EVENTS_SQL = f"""WITH events AS ({PARSE_LOG_LINES_SQL}
), bursts AS (SELECT ip, epoch_us(unix_time) // 10000000 * 10 AS ws FROM events GROUP BY ip, ws HAVING count(*) >= 20)
SELECT file_path, line_no, ip, category_id, unix_time, type, EXISTS (
  SELECT 1 FROM bursts b WHERE b.ip = e.ip AND b.ws * 1000000 <= epoch_us(unix_time) AND epoch_us(unix_time) <= (b.ws + 610) * 1000000) AS is_bot
FROM events e ANTI JOIN log_deliveries USING (file_path, line_no)"""
