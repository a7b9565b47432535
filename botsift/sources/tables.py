"""Readers for the stored tables the detectors work on.

Every reader selects only the columns it names, so Parquet scans prune to
them and filters written afterwards are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLICK_EVENTS = "click_events"  # typed landing table of ad events
CLICK_MESSAGES = "click_messages"  # raw records of the click topic
LOG_LINES = "log_lines"  # lines of rolled JSON-array log files
REGISTRY_ENTRIES = "registry_entries"  # dump of the key-value store holding the bot lists
LOG_DELIVERIES = "log_deliveries"  # when the shipping agents sent log lines, and when the topic took them
LABELLED_EVENTS = "labelled_events"  # events stored earlier with their bot flag

EVENT_COLUMNS = ("unix_time", "category_id", "ip", "type", "received_at")
MESSAGE_COLUMNS = ("topic", "topic_partition", "msg_offset", "msg_key", "msg_value", "log_time")
LOG_COLUMNS = ("file_path", "line_no", "line", "file_mtime")
REGISTRY_COLUMNS = ("store_key", "field", "field_value")
LABELLED_COLUMNS = ("ip", "category_id", "unix_time", "type", "is_bot")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def click_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLICK_EVENTS, EVENT_COLUMNS)


def click_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CLICK_MESSAGES, MESSAGE_COLUMNS)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_LINES, LOG_COLUMNS)


def registry_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REGISTRY_ENTRIES, REGISTRY_COLUMNS)


def labelled_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LABELLED_EVENTS, LABELLED_COLUMNS)


def first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Host, sending time and broker time of each log line's first delivery; a line may be sent again."""
    sent = read_table(spark, folder, LOG_DELIVERIES, ("file_path", "line_no", "log_time", "host", "sent_at"))
    return sent.groupBy("file_path", "line_no").agg(F.min(F.struct("log_time", "host", "sent_at")).alias("first")).select(
        "file_path", "line_no", "first.*")
