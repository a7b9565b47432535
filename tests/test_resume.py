"""Runs that continue each other, and tables that are only appended to, give what one run gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from botsift.config import RUNNING, WINDOWED
from botsift.operators import registry
from botsift.operators import replay as RP
from botsift.sources.tables import click_events, registry_entries
from botsift.streaming.appended import AppendedTable
from botsift.streaming.resume import CarriedStore, label_new_batches

COLUMNS = ("batch_time", "ip", "category_id", "unix_time", "type", "is_bot")
ROWS = "n int, batch_id long"


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def table(tmp_path):
    return AppendedTable(str(tmp_path / "log"), str(tmp_path / "table"))


@pytest.mark.parametrize(("tables", "cfg"), [
    ("sf0.001", WINDOWED), ("odd", WINDOWED), ("odd", RUNNING), ("odd", WINDOWED.with_(watermark_s=None))], ids=["plain", "odd", "running", "unbounded"])
def test_stopping_anywhere_changes_nothing(spark, data_dir, tmp_path, tables, cfg):
    folder = f"{data_dir}/{tables}"
    events = click_events(spark, folder)
    start = (registry.scan_running if cfg is RUNNING else registry.scan_windowed)(registry_entries(spark, folder))
    whole = RP.prepare(RP.with_batches(events, "received_at", cfg.step_s), start, cfg)
    table = AppendedTable(str(tmp_path / "log"), str(tmp_path / "table"), batch_column="batch_time")
    # Stops lie among bursts, so that windows are cut in the middle; two runs find nothing new.
    hot = RP.window_updates(whole).where("count >= 10").select(F.percentile_approx(F.col("batch_time"), [0.2, 0.4, 0.7])).first()[0]
    done = []
    for upto in (hot[0] - 10**6, *hot[1:], hot[-1], None, None):
        states = CarriedStore(str(tmp_path / "states"), start)  # a new process knows the folders only
        done.append(label_new_batches(events, "received_at", cfg, states, table, COLUMNS, upto))
    assert done == sorted(done, key=lambda batch: batch or 0) and done[-1] == done[-2] == table.finished(spark)
    assert _same(table.read(spark), RP.label_rows(whole).select(*COLUMNS))
    assert _same(states.newest(spark).listed, RP.final_list(whole))


def test_a_run_that_stops_before_it_saves_its_state_appends_nothing_twice(spark, data_dir, tmp_path, monkeypatch):
    events, none = click_events(spark, f"{data_dir}/sf0.001"), registry.empty_registry(spark)
    table = AppendedTable(str(tmp_path / "log"), str(tmp_path / "table"), batch_column="batch_time")
    states = CarriedStore(str(tmp_path / "states"), none)
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(CarriedStore, "save", lambda *_: (_ for _ in ()).throw(OSError("made up")))
        label_new_batches(events, "received_at", WINDOWED, states, table, COLUMNS, 1_772_460_000)
    label_new_batches(events, "received_at", WINDOWED, states, table, COLUMNS)
    expected = RP.label_rows(RP.prepare(RP.with_batches(events, "received_at"), none, WINDOWED)).select(*COLUMNS)
    assert _same(table.read(spark), expected)


def test_state_holds_open_windows_only(spark, tmp_path):
    rows = spark.createDataFrame([("a", 100, 101), ("a", 150, 151), ("b", 152, 153), (None, 154, 154)], "ip string, t long, at long").select(
        "ip", F.timestamp_seconds("t").alias("unix_time"), F.timestamp_seconds("at").alias("received_at"), F.lit(1).alias("category_id"), F.lit("view").alias("type"))
    states = CarriedStore(str(tmp_path / "states"), registry.empty_registry(spark))
    table = AppendedTable(str(tmp_path / "log"), str(tmp_path / "table"), batch_column="batch_time")
    assert label_new_batches(rows, "received_at", WINDOWED, states, table, COLUMNS) == 155
    state = states.newest(spark)
    assert (state.upto, state.latest) == (155, 152)
    assert sorted(map(tuple, state.counts.collect())) == [("a", 150, 1), ("b", 150, 1)]


@pytest.mark.parametrize("left_behind", [0, 1, 3])
def test_a_retried_batch_leaves_the_same_table(spark, tmp_path, left_behind):
    def opened():
        return AppendedTable(str(tmp_path / "log"), str(tmp_path / "table"))

    batch = spark.createDataFrame([(5, 1), (5, 1), (6, 1)], ROWS)  # equal rows are all kept
    table = opened()
    table.add_earlier(spark.createDataFrame([(5,)], "n int"))
    table.write(batch.select("n"), 0)
    assert table.begin(spark, 1, {"now": 7}) == {"now": 7}
    if left_behind:  # the first attempt ends within its append
        batch.orderBy("n").limit(left_behind).coalesce(1).write.mode("append").parquet(table.where)
    table = opened()
    assert table.read(spark).count() == 4  # readers don't see the batch yet
    assert table.begin(spark, 1, {"now": 99}) == {"now": 7}
    for _ in range(2):
        table.write(batch.select("n"), 1)
        assert sorted((row.batch_id is None, row.batch_id, row.n) for row in table.read(spark).collect() if row.batch_id is not None) == [
            (False, 0, 5), (False, 0, 5), (False, 0, 6), (False, 1, 5), (False, 1, 5), (False, 1, 6)]
    assert table.read(spark).count() == 7 and table.finished(spark) == 1


def test_catalog_tables_and_other_formats(spark, tmp_path, table):
    rows = spark.createDataFrame([(1,), (2,)], "n int")
    json_table = AppendedTable(str(tmp_path / "json-log"), str(tmp_path / "json"), "json")
    catalog = AppendedTable(str(tmp_path / "catalog-log"), name="appended_events", options={"path": str(tmp_path / "catalog")})
    for target in (table, json_table, catalog):
        for batch in (0, 0, 4, 3):  # a batch that is older than the last finished one was written before
            target.write(rows, batch)
        assert sorted((row.n, row.batch_id) for row in target.read(spark).collect()) == [(1, 0), (1, 4), (2, 0), (2, 4)]
    spark.sql("DROP TABLE appended_events")
