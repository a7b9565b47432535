"""Labelling stored events in runs that continue each other.

A run replays the micro-batches that came since the last one and appends their labelled events. What later batches depend on
is kept for the next run: the counts of windows that can still get events, the bot list, and the greatest event time, from
which the watermark follows. So a run may stop after any batch, and the next one reads only events that arrived since.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.config import DetectorConfig
from botsift.functions.timecols import epoch_seconds
from botsift.operators import replay
from botsift.operators.registry import REGISTRY_SCHEMA
from botsift.operators.windows import is_counted
from botsift.streaming.appended import AppendedTable
from botsift.streaming.files import get_text, matching, put_text


@dataclass
class Carried:
    """What a replay hands to the one that goes on after it."""

    upto: int | None  # the last batch that was replayed
    latest: int | None  # the greatest event time in it and all before it, in epoch seconds
    counts: DataFrame  # events counted so far in windows that can still get more: ip, ws, n
    listed: DataFrame  # the bot list: ip, requests, added_time


class CarriedStore:
    """The states of finished runs in one folder; a run that fails leaves the last one as it was."""

    def __init__(self, root: str, start_list: DataFrame):
        self.root = root.rstrip("/")
        self.start_list = start_list

    def newest(self, spark: SparkSession) -> Carried:
        """The state after the last finished run; before the first one, nothing was counted and the start list holds."""
        if found := matching(spark, f"{self.root}/*.state"):
            state = json.loads(get_text(spark, found[-1]))
            folder = f"{self.root}/{state['folder']}"
            return Carried(state["upto"], state["latest"], spark.read.schema(replay.COUNTS_SCHEMA).parquet(f"{folder}/counts"),
                           spark.read.schema(REGISTRY_SCHEMA).parquet(f"{folder}/listed"))
        return Carried(None, None, spark.createDataFrame([], replay.COUNTS_SCHEMA), self.start_list)

    def save(self, state: Carried) -> None:
        folder = uuid.uuid4().hex
        state.counts.write.parquet(f"{self.root}/{folder}/counts")
        state.listed.write.parquet(f"{self.root}/{folder}/listed")
        put_text(state.counts.sparkSession, f"{self.root}/{state.upto:020d}.state",
                 json.dumps({"upto": state.upto, "latest": state.latest, "folder": folder}))


def label_new_batches(events: DataFrame, arrival: str, cfg: DetectorConfig, states: CarriedStore, table: AppendedTable,
                      columns: tuple[str, ...], upto: int | None = None) -> int | None:
    """Append the labelled events of all batches since the last run, or of those up to `upto`; returns the last one.

    `arrival` is the column that decides an event's micro-batch, `columns` are those to append, `batch_time` among them.
    A run that stopped between the append and saving its state is replayed, but appends nothing twice.
    """
    state = states.newest(events.sparkSession)
    if state.upto is not None:  # said of the column itself, so that older files and row groups are skipped
        events = events.where(F.col(arrival) >= F.timestamp_seconds(F.lit(state.upto)))
    if upto is not None:
        events = events.where(F.col(arrival) < F.timestamp_seconds(F.lit(upto)))
    events = replay.with_batches(events, arrival, cfg.step_s)
    newest = events.select(F.max("batch_time").alias("batch"), F.max(F.when(is_counted(), epoch_seconds("unix_time"))).alias("time")).first()
    if newest.batch is None:
        table.create(replay.label_rows(replay.prepare(events, state.listed, cfg)).select(*columns))
        return state.upto
    parts = replay.prepare(events, state.listed, cfg, counts=state.counts, latest=state.latest)
    table.append(replay.label_rows(parts, screened=True).select(*columns), newest.batch)
    latest = max((t for t in (state.latest, newest.time) if t is not None), default=None)
    states.save(Carried(newest.batch, latest, replay.open_counts(parts, latest), replay.final_list(parts)))
    return newest.batch
