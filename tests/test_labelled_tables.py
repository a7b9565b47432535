"""Writes to the labelled-events table: complete, repeatable, and without effect on other parts."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from botsift.plans import replay
from botsift.sources.tables import labelled_events
from botsift.streaming.appended import AppendedTable
from botsift.streaming.store import BatchTable, PartTable


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def table(tmp_path):
    return PartTable(str(tmp_path / "table"), "part")


@pytest.mark.parametrize("job", [replay.sink_labelled_events, replay.restart_after_stop])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_written_table_equals_the_stream(spark, data_dir, job, tables):
    folder = f"{data_dir}/{tables}"
    assert _same(job(spark, folder), replay.stream_label_events(spark, folder))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_merging_files_keeps_all_rows(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    assert _same(replay.compact_labelled_table(spark, folder), replay.append_to_labelled_table(spark, folder))


def test_batches_may_come_during_and_again_after_a_merge(spark, tmp_path):
    def files():
        return len(list(tmp_path.rglob("*.parquet")))

    table, expected = BatchTable(str(tmp_path / "batches")), spark.createDataFrame([], "n int")
    for batch in range(6):
        rows = spark.createDataFrame([(batch,), (batch,), (7,)], "n int").repartition(3)
        table.write(rows, batch)
        expected = expected.unionAll(rows)
        if batch in (3, 5):
            table.merge(spark)
            table.write(rows, batch)  # retried, because its end wasn't logged before the merge
            assert _same(table.read(spark).select("n"), expected)
    other = BatchTable(table.root)  # its files belong to another writer
    other.remove_replaced(spark)
    assert _same(other.read(spark).select("n"), expected) and files() > 6
    for _ in range(2):
        table.merge(spark)
        table.remove_replaced(spark)
        assert _same(table.read(spark).select("n"), expected) and files() == 1


def test_missing_rows_are_added_once(spark, tmp_path):
    table = AppendedTable(str(tmp_path / "log"), str(tmp_path / "table"))
    table.add_earlier(spark.createDataFrame([(None, 1), (None, 1), (4, 2)], "line int, n int"))
    for _ in range(2):
        table.add_missing(spark.createDataFrame([(4, 2), (5, 3)], "line int, n int"), ["line"])
        assert sorted(map(str, table.read(spark).select("line", "n").collect())) == [
            "Row(line=4, n=2)", "Row(line=5, n=3)", "Row(line=None, n=1)", "Row(line=None, n=1)"]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_append_keeps_what_the_table_held(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    held = labelled_events(spark, folder)
    new = replay.windowed_bot_detection(spark, folder).select(held.columns)
    assert _same(replay.append_to_labelled_table(spark, folder), held.unionAll(new))


def test_append_goes_on_after_a_stop_and_adds_nothing_when_repeated(spark, table):
    rows = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (3, 20), (4, None)], "n int, part long")
    table.append(rows.filter("part = 10"))
    for _ in range(2):
        table.append(rows)
        assert _same(table.read(spark, rows.schema), rows)


# Made-up events: two on the first day, equal ones on the second.
STORED = [("1.1.1.1", "2026-03-01 08:00:00", False), ("1.1.1.2", "2026-03-01 23:59:59", True),
          ("1.1.1.3", "2026-03-02 00:00:00", False), ("1.1.1.3", "2026-03-02 00:00:00", False)]


@pytest.mark.parametrize("new", [[("1.1.1.4", "2026-03-02 12:00:00", True), ("1.1.1.5", "2026-03-03 00:00:00", True)], []])
def test_day_overwrite_replaces_that_day_only(spark, tmp_path, new):
    def frame(rows):
        return spark.createDataFrame(rows, "ip string, at string, is_bot boolean").select(
            "ip", F.col("at").cast("timestamp").alias("unix_time"), "is_bot")

    table, stored = PartTable(str(tmp_path / "days"), "day"), replay.by_day(frame(STORED))
    table.replace(stored)
    for _ in range(2):
        replay.overwrite_day(table, frame(new), date(2026, 3, 2))
        assert _same(table.read(spark, stored.schema), replay.by_day(frame(STORED[:2] + new[:1])))


def test_stored_day_is_replaced_by_the_backfill(spark, data_dir):
    folder = f"{data_dir}/odd"
    that_day = F.to_date("unix_time") == F.lit(replay.DAY)
    new = replay.backfill_windowed_labels(spark, folder).drop("batch_time").filter(that_day)
    expected = labelled_events(spark, folder).filter(~that_day).unionAll(new)
    assert _same(replay.labelled_day_overwrite(spark, folder), expected)


def test_a_day_is_replaced_at_once_or_not_at_all(spark, tmp_path, monkeypatch):
    def frame(n):
        return spark.createDataFrame([(n, "a"), (n, None)], "n int, part string")

    table = PartTable(str(tmp_path / "table"), "part")
    assert table.read(spark, "n int, part string").isEmpty()
    table.replace(frame(1))
    with monkeypatch.context() as stopped, pytest.raises(OSError):
        stopped.setattr("botsift.streaming.store.put_text", lambda *_: (_ for _ in ()).throw(OSError("made up")))
        table.replace(frame(2))
    reader = table.read(spark, "n int, part string")
    assert _same(reader, frame(1))
    table.replace(frame(3).where("part = 'a'"))
    assert _same(reader, frame(1))  # who reads the old parts still can
    assert _same(table.read(spark, "n int, part string"), spark.createDataFrame([(3, "a"), (1, None)], "n int, part string"))
