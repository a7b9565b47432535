"""The click topic: reading records, decoding payloads, publishing lines.

Records carry ``topic``, ``topic_partition``, ``msg_offset``, ``msg_key``,
``msg_value`` (bytes) and ``log_time`` (broker append time).  A live topic is
read through Spark's Kafka source, whose columns are renamed to these; a
stored dump of the topic already has them.  Only the payload is used by the
detectors; the position columns identify a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions.parse import by_name_fields, keep_accepted, keep_rejected, with_positional_fields

RECORD_KEY = ("topic", "topic_partition", "msg_offset")
EVENT_FIELDS = ("unix_time", "category_id", "ip", "type")


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the record columns used here."""
    return df.select(
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("log_time"),
    )


def subscribe(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
              options: dict | None = None) -> DataFrame:
    """Stream the click topic by name from a Kafka cluster.

    ``starting_offsets`` is ``"latest"`` (the default), ``"earliest"`` or a
    JSON offset map; once a query has a checkpoint, the checkpointed offsets
    win so a restart neither skips nor repeats records.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_kafka(reader.load())


def decode(records: DataFrame) -> DataFrame:
    """One row per record: position, broker time and the payload as UTF-8 text.

    The payload is kept unchanged (framing, tabs and carriage returns stay); a
    null payload gives a null line and the row is kept.
    """
    return records.select(
        *RECORD_KEY,
        F.col("msg_value").cast("string").alias("line"),
        "log_time",
    )


def _parsed(records: DataFrame, by_name: bool = False) -> DataFrame:
    lines = decode(records)
    if by_name:
        return lines.withColumn("parsed", by_name_fields(F.col("line")))
    return with_positional_fields(lines, "line", "parsed")


def parse_records(records: DataFrame) -> DataFrame:
    """Typed events from record payloads by the positional rule; rejects dropped."""
    return (keep_accepted(_parsed(records))
            .select(*RECORD_KEY, *[F.col(f"parsed.{f}").alias(f) for f in EVENT_FIELDS], "log_time"))


def rejected_records(records: DataFrame) -> DataFrame:
    """The records the positional rule rejects, with their payload and a reason."""
    return (keep_rejected(_parsed(records))
            .select(*RECORD_KEY, "line", F.col("parsed.reason").alias("reason")))


def parse_records_by_name(records: DataFrame) -> DataFrame:
    """Typed events from record payloads read as JSON objects by field name."""
    return (keep_accepted(_parsed(records, by_name=True))
            .select(*RECORD_KEY, *[F.col(f"parsed.{f}").alias(f) for f in EVENT_FIELDS], "log_time"))


def to_topic_values(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines as topic records: ``value`` is the line's UTF-8 bytes, no key."""
    return lines.select(F.encode(F.col(line_col), "UTF-8").alias("value"))


def publish(values: DataFrame, servers: str, topic: str, checkpoint: str, options: dict | None = None):
    """Start a streaming query that publishes ``value`` records to the topic."""
    writer = (values.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("topic", topic)
              .option("checkpointLocation", checkpoint))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return writer.start()
