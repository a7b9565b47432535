"""Parsing rules, log files and topic landing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from botsift.functions.parse import by_name_fields, positional_fields
from botsift.plans import ingest
from botsift.sources import logs
from botsift.sources.tables import click_messages
from botsift.streaming.ingest import start_topic_landing
from botsift.streaming.store import BatchTable

# Made-up log lines for the test, one per parser case.
BASE = '{"unix_time": 1772409638, "category_id": 1013, "ip": "10.4.7.19", "type": "click"}'
POSITIONAL_CASES = [
    (BASE, ("10.4.7.19", "click", 1013)),
    ("[" + BASE + ",", ("10.4.7.19", "click", 1013)),
    (BASE + "]", ("10.4.7.19", "click", 1013)),
    (BASE[:-1] + ', "x": 1}', ("10.4.7.19", "click", 1013)),
    (BASE.replace('"unix_time"', '"ts"'), ("10.4.7.19", "click", 1013)),
    (BASE.replace('"click"', '"page view"'), ("10.4.7.19", "pageview", 1013)),
    (BASE.replace('"click"', '"click:"'), ("10.4.7.19", "click", 1013)),
    (BASE.replace('"click"', "null"), ("10.4.7.19", "null", 1013)),
    (BASE.replace(', "type": "click"', ""), None),
    ("", None),
    (None, None),
    (BASE.replace("10.4.7.19", "2001:db8::1"), None),
    (BASE.replace('"10.4.7.19"', '""'), None),
    (BASE.replace('"click"', '"a,b"'), None),
    (BASE + ",\r", None),
    (BASE.replace("1013", '"abc"'), None),
    (BASE.replace("1013", "3000000000"), None),
    (BASE.replace("1772409638", "1772409638.5"), None),
    (BASE.replace(" 1013", "\t1013"), None),
    ('{"ip": "10.4.7.19", "type": "click", "unix_time": 1772409638, "category_id": 1013}', None),
]


def test_positional_rule_cases(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(POSITIONAL_CASES)], "i int, line string")
    got = {r.i: r.p for r in df.select("i", positional_fields(F.col("line")).alias("p")).collect()}
    for i, (line, expected) in enumerate(POSITIONAL_CASES):
        p = got[i]
        if expected is None:
            assert p.reason is not None and p.ip is None, line
        else:
            assert p.reason is None, (line, p.reason)
            assert (p.ip, p.type, p.category_id) == expected
            assert int(p.unix_time.timestamp()) == 1772409638


def test_by_name_rule_accepts_reordered_keys_and_ipv6(spark):
    lines = [
        '{"ip": "10.4.7.19", "type": "click", "unix_time": 1772409638, "category_id": 1013},',
        '[{"unix_time": 1772409638, "category_id": 1013, "ip": "2001:db8::1", "type": "a, b"}',
        '{"unix_time": 1772409638.5, "category_id": 1013, "ip": "x", "type": "click"}',
        '{"unix_time": 1772409638, "category_id": 3000000000, "ip": "x", "type": "click"}',
        '{"unix_time": 1772409638, "category_id": 1013, "ip": "", "type": "click"}',
        '{"unix_time": 1772409638, "category_id": 1013, "ip": "x", "type": null}',
        '{"unix_time": "1772409638", "category_id": 1013, "ip": "x", "type": "click"}',
        'not json',
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.p for r in df.select("i", by_name_fields(F.col("line")).alias("p")).collect()}
    assert got[0].reason is None and got[0].ip == "10.4.7.19"
    assert got[1].reason is None and got[1].ip == "2001:db8::1" and got[1].type == "a, b"
    assert all(got[i].reason is not None for i in range(2, len(lines)))


def test_parse_and_quarantine_partition_every_record(spark, data_dir):
    folder = f"{data_dir}/odd"
    accepted = ingest.parse_topic_messages(spark, folder).select("topic", "topic_partition", "msg_offset")
    rejected = ingest.quarantine_rejected_messages(spark, folder)
    total = click_messages(spark, folder).count()
    assert accepted.count() + rejected.count() == total
    assert accepted.join(rejected, ["topic", "topic_partition", "msg_offset"]).count() == 0
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    assert rejected.filter(F.col("line").isNull()).count() > 0


def test_log_folder_keeps_line_numbers(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up rolled files for the test: framing, an empty line, a damaged line.
    (folder / "a.json").write_text("[" + BASE + ",\n" + BASE + ",\n\n" + BASE + "]")
    (folder / "b.json").write_text("[" + BASE + ",\nbroken\n" + BASE + "]\n")
    lines = logs.read_log_folder(spark, str(folder))
    got = sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in lines.collect())
    assert [g[:2] for g in got] == [("a.json", 1), ("a.json", 2), ("a.json", 3), ("a.json", 4),
                                    ("b.json", 1), ("b.json", 2), ("b.json", 3)]
    assert got[2][2] == ""
    parsed = logs.parse_lines(lines)
    assert parsed.count() == 5


def test_topic_landing_stream_equals_batch(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    records = click_messages(spark, folder)
    src = str(tmp_path / "topic")
    records.repartition(3).write.parquet(src)
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(src)
    events, quarantine = BatchTable(str(tmp_path / "events")), BatchTable(str(tmp_path / "quarantine"))
    q = start_topic_landing(stream, events, quarantine, str(tmp_path / "ckpt"), trigger={"availableNow": True})
    q.awaitTermination(300)
    key = ["topic", "topic_partition", "msg_offset"]
    landed = events.read(spark).drop("batch_id")
    expected = ingest.land_topic_events(spark, folder)
    assert landed.count() == expected.count() > 0
    assert landed.exceptAll(expected).count() == 0
    assert quarantine.read(spark).select(*key).distinct().count() == records.count() - expected.count()


@pytest.mark.parametrize("name", ["publish_log_lines", "read_log_files"])
def test_log_lines_once_per_file_line(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    out = getattr(ingest, name)(spark, folder)
    distinct = spark.read.parquet(f"{folder}/log_lines.parquet").select("file_path", "line_no").distinct().count()
    assert out.count() == distinct


def test_times_in_milliseconds_are_accepted(spark):
    line = BASE.replace("1772409638", "1772409638123")
    row = spark.createDataFrame([(line,)], "line string").select(
        positional_fields("line").reason.alias("a"), by_name_fields("line").reason.alias("b")).first()
    assert (row.a, row.b) == (None, None)


@pytest.mark.parametrize("tail, accepted", [(",", True), (" ]", True), (" junk", False), ('{"a": 1}', False), (", ]", False), (',{"a": 1}', False)])
def test_by_name_rule_takes_one_object_alone(spark, tail, accepted):
    reason = spark.createDataFrame([(BASE + tail,)], "line string").select(by_name_fields("line").reason).first()[0]
    assert (reason is None) == accepted
