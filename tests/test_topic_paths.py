"""The paths to and from the click topic: broker records, the by-name parse, and shipping with a restart."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from botsift.plans.ingest import parse_topic_by_name
from botsift.sources.logs import stream_log_lines
from botsift.sources.topic import from_kafka
from botsift.streaming.ingest import landed_events, quarantined, start_log_shipping, start_topic_landing
from botsift.streaming.store import BatchTable

# Made-up payloads: two good ones, one with too few fields, none.
PAYLOADS = ['[{"unix_time": 1772409638, "category_id": 1006, "ip": "10.0.1.119", "type": "view"},',
            '{"unix_time": 1772409639, "category_id": 1007, "ip": "10.0.1.120", "type": "click"}]', '{"unix_time": 1}', None]


@pytest.fixture
def broker_records(spark):
    """Records with the columns and types of Spark's source for the broker."""
    rows = [(None, payload and payload.encode(), "clicks", i % 2, 40 + i, 1_772_409_640 + i, 0) for i, payload in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, at long, timestampType int").withColumn(
        "timestamp", F.timestamp_seconds("at")).drop("at")


def test_broker_records_become_events_with_their_position(broker_records):
    rows = landed_events(from_kafka(broker_records)).orderBy("msg_offset").collect()
    assert [(row.topic, row.topic_partition, row.msg_offset, row.ip, row.category_id, row.type) for row in rows] == [
        ("clicks", 0, 40, "10.0.1.119", 1006, "view"), ("clicks", 1, 41, "10.0.1.120", 1007, "click")]
    assert all((row.received_at - row.unix_time).total_seconds() == 2 for row in rows)
    assert Counter(row.msg_offset for row in quarantined(from_kafka(broker_records)).collect()) == {42: 1, 43: 1}


def test_topic_lands_once_across_a_restart(spark, broker_records, tmp_path):
    topic, events, rejects = str(tmp_path / "topic"), BatchTable(str(tmp_path / "events")), BatchTable(str(tmp_path / "rejects"))
    for n in (1, 2):
        broker_records.where(f"offset % 2 = {n - 1}").coalesce(1).write.mode("append").parquet(topic)
        stream = from_kafka(spark.readStream.schema(broker_records.schema).parquet(topic))
        start_topic_landing(stream, events, rejects, str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination(120)
        assert (events.read(spark).count(), rejects.read(spark).count()) == (n, n)


def test_shipping_sends_each_landed_line_once_across_a_restart(spark, tmp_path):
    landing, topic = tmp_path / "landing", str(tmp_path / "topic")
    landing.mkdir()
    lines = []
    for n in range(2):
        new = [f"[line {n} é,", "", "again,", "again,\r", " last]"]
        (landing / f"{n}.json").write_bytes("\n".join(new).encode())
        lines += new
        start_log_shipping(stream_log_lines(spark, str(landing)), str(tmp_path / "checkpoint"), "parquet", path=topic,
                           trigger={"availableNow": True}).awaitTermination(120)
        assert Counter(bytes(row.value).decode() for row in spark.read.parquet(topic).collect()) == Counter(lines)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_payloads_read_by_name_like_json_objects(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)

    def read(payload):
        """Time, category, address and action of a payload that is one object of the right types, or None."""
        try:
            text = payload.decode().strip().removeprefix("[").rstrip(",]")
            found = json.loads(text)
            values = [found[name] for name in ("unix_time", "category_id", "ip", "type")]
        except (AttributeError, ValueError, KeyError, TypeError):
            return None
        right = [type(value) for value in values] == [int, int, str, str] and values[2] and -2**31 <= values[1] < 2**31
        return tuple(values) if right else None

    stored = spark.read.parquet(f"{folder}/click_messages.parquet").select("topic_partition", "msg_offset", "msg_value").collect()
    expected = Counter((row.topic_partition, row.msg_offset, *values) for row in stored if (values := read(row.msg_value)))
    rows = parse_topic_by_name(spark, folder).select("topic_partition", "msg_offset", F.unix_seconds("unix_time"), "category_id", "ip", "type").collect()
    assert Counter(map(tuple, rows)) == expected and expected
