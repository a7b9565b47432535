"""Log files read in splits keep their line numbers."""

from __future__ import annotations

import os

import pytest

from botsift.sources.logs import read_log_folder, stream_log_folder

# Made-up files: without a last newline, with blank lines and carriage returns, a single line, none, and one of many lines.
FILES = {"a.json": "[x,\ny\r\n\n\nz]", "b.json": "only\n", "c.json": "", "d.json": "".join(f"line {i} {'é' * (i % 50)}\n" for i in range(5_000))}


@pytest.fixture
def landed(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def _numbered(rows) -> dict:
    found = {name: {} for name in FILES}
    for row in rows:
        found[os.path.basename(row.file_path)][row.line_no] = row.line
    return found


def test_lines_of_split_files_are_numbered(spark, landed):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        lines = read_log_folder(spark, landed)
        rows = lines.collect()
        assert lines.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {name: dict(enumerate(text.removesuffix("\n").split("\n") if text else [], 1)) for name, text in FILES.items()}
    assert _numbered(rows) == expected and len(rows) == sum(map(len, expected.values()))
    assert all(row.file_mtime is not None for row in rows)


def test_a_stream_of_files_numbers_lines_alike(spark, landed, tmp_path_factory):
    os.remove(f"{landed}/c.json")
    out = str(tmp_path_factory.mktemp("lines"))
    stream_log_folder(spark, landed, 2).writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint").trigger(
        availableNow=True).start(f"{out}/lines").awaitTermination(120)
    assert _numbered(spark.read.parquet(f"{out}/lines").collect()) == _numbered(read_log_folder(spark, landed).collect())
