"""The two detectors as Structured Streaming jobs.

Windowed detector (two queries, as deployed):

* the *list* query counts events per (window, IP) with a watermark in update
  mode; each micro-batch's changed counts go to ``foreachBatch``, which finds
  the hot IPs, sweeps stale entries and upserts detections into a new list
  snapshot for that batch id;
* the *label* query reads the same source and flags each micro-batch against
  a list snapshot, appending every event to the labelled table.

Running-count detector (one query): a state store carries a never-expiring
count per (window, IP) and every event gets its running count; ``foreachBatch`` then updates the list (touch release) and labels the
batch against the updated list.

Clocks are injectable: ``clock(batch_id)`` returns the epoch second used as
the batch's ``now``.  Live runs use the wall clock; replays pass the batch
times so results are repeatable.  Every write is keyed by batch id, so a
retried batch rewrites its own output.
"""

from __future__ import annotations

import contextlib
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType

from botsift.config import RUNNING, TOUCH, WINDOWED, DetectorConfig
from botsift.functions.timecols import epoch_seconds, floor_to
from botsift.operators import registry as R
from botsift.operators.windows import hot_condition, is_counted
from botsift.streaming.appended import AppendedTable
from botsift.streaming.store import BatchTable, SnapshotStore


# Keeps counters on disk, so that their number isn't bounded by an executor's memory.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
DETECTION_PARTS = 8  # of a batch's hot addresses, which are few beside its events


def wall_clock(_batch_id: int) -> int:
    return int(time.time())


@contextlib.contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings for the queries started meanwhile, which keep those they start with; others of the session don't get them."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _labelled(events: DataFrame, listed: DataFrame, now: int, extra=()) -> DataFrame:
    flagged = events.join(listed.select("ip", F.lit(True).alias("listed")), "ip", "left")
    return flagged.select(F.lit(now).cast("bigint").alias("batch_time"), *extra, "ip", "category_id", "unix_time",
                          "type", F.coalesce(F.col("listed"), F.lit(False)).alias("is_bot"))


# ---------------------------------------------------------------- windowed


def windowed_counts(events: DataFrame, cfg: DetectorConfig = WINDOWED) -> DataFrame:
    """Streaming per-(window, IP) counts with the watermark, for update mode."""
    counted = events.filter(is_counted())
    if cfg.watermark_s is not None:
        counted = counted.withWatermark("unix_time", f"{cfg.watermark_s} seconds")
    return counted.groupBy(F.window("unix_time", f"{cfg.window_s} seconds"), "ip").count()


def start_windowed_list(events: DataFrame, store: SnapshotStore, checkpoint: str,
                        cfg: DetectorConfig = WINDOWED, clock: Callable[[int], int] = wall_clock,
                        trigger: dict | None = None):
    """Start the list query of the windowed detector.

    A late event belongs to a window that the watermark has closed; it is
    dropped in the batch where the watermark has passed it (one watermark per
    batch, computed from earlier batches).
    """
    spark = events.sparkSession

    def update(changed: DataFrame, batch_id: int) -> None:
        now = clock(batch_id)
        hot = changed.filter(hot_condition(F.col("count"), cfg.threshold, cfg.inclusive))
        # Read several times below; without this, the stateful part would run as often. Each read has as many tasks as there are
        # parts, and each task reports the metrics of the state store to the driver, so the few rows get few parts.
        detections = hot.groupBy("ip").agg(F.max("count").alias("requests")).coalesce(DETECTION_PARTS).persist()
        previous = store.read(spark, batch_id - 1)
        store.write(R.changes(previous, detections, None, now, cfg.ttl_s, cfg.release), batch_id)
        detections.unpersist()

    writer = (windowed_counts(events, cfg).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(update))
    writer = writer.trigger(**(trigger or {"processingTime": f"{cfg.step_s} seconds"}))
    with _settings(spark, {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}):
        return writer.start()


def start_windowed_labels(events: DataFrame, store: SnapshotStore, sink: BatchTable | AppendedTable, checkpoint: str,
                          clock: Callable[[int], int] = wall_clock, trigger: dict | None = None,
                          step_s: int = 5, extra_columns=(), pinned: bool = False):
    """Start the label query: flag each batch against the newest bot list and append it to the labelled table.

    Batch ids of the list query and of this one drift apart while they run. Only a replay of both over the same batches
    may pin each batch to the list of the same id. A batch that is retried uses the clock and list of its first attempt.
    """
    spark = events.sparkSession

    def label(batch: DataFrame, batch_id: int) -> None:
        facts = sink.begin(spark, batch_id, {"now": clock(batch_id), "list": batch_id if pinned else store.newest_batch(spark)})
        sink.write(_labelled(batch, store.read(spark, facts["list"]), facts["now"], extra_columns), batch_id)

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(label)
    return writer.trigger(**(trigger or {"processingTime": f"{step_s} seconds"})).start()


# ----------------------------------------------------------------- running


class RunningCount(StatefulProcessor):
    """Numbers the events of a (window, IP) across micro-batches; a counter is all that is kept.

    Events of a batch arrive in portions and leave as they come, so a busy address is never held whole.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counted = handle.getValueState("counted", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        n = self.counted.get()[0] if self.counted.exists() else 0
        for portion in rows:
            portion["requests"] = range(n + 1, n + 1 + len(portion))
            n += len(portion)
            yield portion
        self.counted.update((n,))

    def close(self) -> None:
        pass


def running_counts(events: DataFrame, cfg: DetectorConfig = RUNNING) -> DataFrame:
    """Per-event running count per (window, IP), carried across micro-batches without expiry.

    Within a batch, events of a (window, IP) are numbered in the order they reach the counter. Those without an address or
    time aren't counted; they belong to no window and have no number. The query needs the state store in ``STATE_STORE``.
    """
    tagged = events.withColumn("ws", floor_to(epoch_seconds("unix_time"), cfg.window_s))
    schema = StructType([*tagged.schema.fields, StructField("requests", LongType())])
    counted = tagged.filter(is_counted()).groupBy("ws", "ip").transformWithStateInPandas(
        RunningCount(), schema, "Append", "None")
    return counted.select(*tagged.columns, "requests").unionByName(
        tagged.filter(~is_counted()).withColumn("requests", F.lit(None).cast("long")))


def start_running_detector(events: DataFrame, store: SnapshotStore, sink: BatchTable | AppendedTable, checkpoint: str,
                           cfg: DetectorConfig = RUNNING, clock: Callable[[int], int] = wall_clock,
                           trigger: dict | None = None, extra_columns=()):
    """Start the running-count detector: count, update the list (touch), then label, per batch."""
    spark = events.sparkSession
    policy = cfg.release

    def step_and_label(batch: DataFrame, batch_id: int) -> None:
        now = sink.begin(spark, batch_id, {"now": clock(batch_id)})["now"]
        batch.persist()
        per_key = batch.groupBy("ws", "ip").agg(F.max("requests").alias("requests"))
        detections = (per_key.filter(hot_condition(F.col("requests"), cfg.threshold, cfg.inclusive))
                      .groupBy("ip").agg(F.max("requests").alias("requests")))
        seen = batch.filter("requests IS NOT NULL").select("ip").distinct() if policy == TOUCH else None
        store.write(R.changes(store.read(spark, batch_id - 1), detections, seen, now, cfg.ttl_s, policy), batch_id)
        sink.write(_labelled(batch, store.read(spark, batch_id), now, extra_columns), batch_id)
        batch.unpersist()

    writer = (running_counts(events, cfg).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(step_and_label))
    writer = writer.trigger(**(trigger or {"processingTime": f"{cfg.step_s} seconds"}))
    with _settings(spark, STATE_STORE):
        return writer.start()
