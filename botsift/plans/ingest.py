"""Ingest jobs: decoding and parsing the click topic and rolled log files.

The jobs here run the ingest operators over the stored topic dump and log
table.  The same operators run live in :mod:`botsift.streaming.ingest` on a
Kafka subscription or a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators import windows as W
from botsift.sources import logs, topic
from botsift.sources.tables import click_messages, log_lines

# The positional parse rule in SQL, shared by the statements below: delete
# framing characters, drop trailing commas, split on commas, require four or
# more 'name:value' pieces and integer time and category.
_POSITIONAL = r"""
pieces AS (
  SELECT *, string_split(regexp_replace(translate(line, '[]"{} ', ''), ',+\z', ''), ',') AS p FROM src
), vals AS (
  SELECT *,
    len(p) >= 4 AND len(list_filter(p, lambda x: NOT regexp_full_match(x, '[^:]*:[^:]+:*'))) = 0 AS shaped,
    regexp_extract(p[1], '^[^:]*:([^:]+)', 1) AS v1, regexp_extract(p[2], '^[^:]*:([^:]+)', 1) AS v2,
    regexp_extract(p[3], '^[^:]*:([^:]+)', 1) AS v3, regexp_extract(p[4], '^[^:]*:([^:]+)', 1) AS v4
  FROM pieces
), parsed AS (
  SELECT *, line IS NOT NULL AND shaped
    AND regexp_full_match(v1, '[+-]?[0-9]+') AND TRY_CAST(v1 AS BIGINT) BETWEEN -9223372036854 AND 9223372036854
    AND regexp_full_match(v2, '[+-]?[0-9]+') AND TRY_CAST(v2 AS INTEGER) IS NOT NULL AS accepted
  FROM vals
)"""

_TOPIC_SRC = """src AS (
  SELECT topic, topic_partition, msg_offset, decode(msg_value) AS line, log_time FROM click_messages
)"""

_LOG_SRC = """src AS (
  SELECT DISTINCT file_path, line_no, line, file_mtime FROM log_lines
)"""


def read_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record with its payload decoded to text, position and broker time kept."""
    return topic.decode(click_messages(spark, folder))


READ_TOPIC_STREAM_SQL = """
SELECT topic, topic_partition, msg_offset, decode(msg_value) AS line, log_time FROM click_messages"""


def parse_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed click events from topic payloads by the positional rule; rejects dropped."""
    return topic.parse_records(click_messages(spark, folder)).drop("log_time")


PARSE_TOPIC_MESSAGES_SQL = f"""WITH {_TOPIC_SRC}, {_POSITIONAL}
SELECT topic, topic_partition, msg_offset, to_timestamp(CAST(v1 AS BIGINT)) AS unix_time,
       CAST(v2 AS INTEGER) AS category_id, v3 AS ip, v4 AS type
FROM parsed WHERE accepted"""


def quarantine_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records the positional rule rejects, with the payload text and a reason."""
    return topic.rejected_records(click_messages(spark, folder))


# The reason's wording is free; the statement fixes which records are listed.
QUARANTINE_KEYS_SQL = f"""WITH {_TOPIC_SRC}, {_POSITIONAL}
SELECT topic, topic_partition, msg_offset, line FROM parsed WHERE NOT coalesce(accepted, false)"""


def parse_topic_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Typed click events from topic payloads read as JSON objects by field name."""
    return topic.parse_records_by_name(click_messages(spark, folder)).drop("log_time")


def topic_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the topic and count events per IP in 10-second windows."""
    return W.window_counts(topic.parse_records(click_messages(spark, folder)), 10)


TOPIC_WINDOW_COUNTS_SQL = f"""WITH {_TOPIC_SRC}, {_POSITIONAL}, ev AS (
  SELECT (CAST(v1 AS BIGINT) // 10) * 10 AS ws, v3 AS ip FROM parsed WHERE accepted
)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, ip, count(*) AS count
FROM ev GROUP BY ws, ip"""


def land_topic_events(spark: SparkSession, folder: str) -> DataFrame:
    """The topic as a typed event table: parsed fields, source position, broker time as arrival."""
    parsed = topic.parse_records(click_messages(spark, folder))
    return parsed.select("topic", "topic_partition", "msg_offset", "unix_time", "category_id", "ip", "type",
                         F.col("log_time").alias("received_at"))


LAND_TOPIC_EVENTS_SQL = f"""WITH {_TOPIC_SRC}, {_POSITIONAL}
SELECT topic, topic_partition, msg_offset, to_timestamp(CAST(v1 AS BIGINT)) AS unix_time,
       CAST(v2 AS INTEGER) AS category_id, v3 AS ip, v4 AS type, log_time AS received_at
FROM parsed WHERE accepted"""


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rolled log lines, one row per (file, line number) even when a file landed twice."""
    return logs.distinct_lines(log_lines(spark, folder))


READ_LOG_FILES_SQL = "SELECT DISTINCT file_path, line_no, line, file_mtime FROM log_lines"


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed click events from log lines by the positional rule; rejects dropped."""
    return logs.parse_lines(logs.distinct_lines(log_lines(spark, folder))).drop("file_mtime")


PARSE_LOG_LINES_SQL = f"""WITH {_LOG_SRC}, {_POSITIONAL}
SELECT file_path, line_no, to_timestamp(CAST(v1 AS BIGINT)) AS unix_time,
       CAST(v2 AS INTEGER) AS category_id, v3 AS ip, v4 AS type
FROM parsed WHERE accepted"""


def log_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the log files and count events per IP in 10-second windows."""
    return W.window_counts(logs.parse_lines(logs.distinct_lines(log_lines(spark, folder))), 10)


LOG_WINDOW_COUNTS_SQL = f"""WITH {_LOG_SRC}, {_POSITIONAL}, ev AS (
  SELECT (CAST(v1 AS BIGINT) // 10) * 10 AS ws, v3 AS ip FROM parsed WHERE accepted
)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, ip, count(*) AS count
FROM ev GROUP BY ws, ip"""


def publish_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records for the log lines: each distinct line's UTF-8 bytes as ``value``."""
    return topic.to_topic_values(logs.distinct_lines(log_lines(spark, folder)))


PUBLISH_LOG_LINES_SQL = "SELECT encode(line) AS value FROM (SELECT DISTINCT file_path, line_no, line FROM log_lines)"
