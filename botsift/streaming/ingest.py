"""Ingest streams: landing the click topic and rolled log files.

* :func:`start_topic_landing` reads topic records (a Kafka subscription, or
  any stream with the record columns), parses each payload and, per
  micro-batch, appends accepted events to the typed event table and rejected
  payloads to a quarantine table.  Offsets live in the checkpoint and both
  writes are keyed by batch id, so a restart neither loses nor repeats a
  record and a bad payload never fails the job.
* :func:`start_log_shipping` publishes new log lines unchanged to the topic
  (or to any sink format), each finished file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions.parse import keep_accepted, keep_rejected, with_positional_fields
from botsift.sources.topic import RECORD_KEY, decode, to_topic_values
from botsift.streaming.store import BatchTable

EVENT_FIELDS = ("unix_time", "category_id", "ip", "type")


def landed_events(records: DataFrame) -> DataFrame:
    """Accepted records as typed events with their source position and broker time as arrival."""
    parsed = keep_accepted(with_positional_fields(decode(records)))
    return parsed.select(*RECORD_KEY, *[F.col(f"parsed.{f}").alias(f) for f in EVENT_FIELDS],
                         F.col("log_time").alias("received_at"))


def quarantined(records: DataFrame) -> DataFrame:
    parsed = keep_rejected(with_positional_fields(decode(records)))
    return parsed.select(*RECORD_KEY, "line", F.col("parsed.reason").alias("reason"))


def start_topic_landing(records: DataFrame, events: BatchTable, quarantine: BatchTable, checkpoint: str,
                        trigger: dict | None = None):
    """Land the topic: typed events and quarantined payloads, written once per batch id."""

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        events.write(landed_events(batch), batch_id)
        quarantine.write(quarantined(batch), batch_id)
        batch.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_log_shipping(lines: DataFrame, checkpoint: str, fmt: str = "kafka", options: dict | None = None,
                       path: str | None = None, trigger: dict | None = None):
    """Publish log lines unchanged as topic values; the file source reads each file once."""
    writer = to_topic_values(lines).writeStream.format(fmt).option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return writer.start(path) if path else writer.start()
