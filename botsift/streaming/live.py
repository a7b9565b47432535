"""The windowed detector as deployed: its two queries run side by side until the source has no more records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsift.streaming.detectors import start_windowed_labels, start_windowed_list
from botsift.streaming.ingest import landed_events
from botsift.streaming.store import BatchTable, SnapshotStore


def detect_available(records: DataFrame, listed: DataFrame, folder: str, extra_columns=()) -> DataFrame:
    """Label all records that a topic holds now, starting from the bot list `listed`, by the wall clock.

    Bot list, labels and checkpoints lie in `folder`; a second run with the same folder takes only new records.
    """
    events = landed_events(records)
    store, sink = SnapshotStore(f"{folder}/list", initial=listed), BatchTable(f"{folder}/labels")
    once = {"availableNow": True}
    running = [start_windowed_list(events, store, f"{folder}/checkpoint-list", trigger=once),
               start_windowed_labels(events, store, sink, f"{folder}/checkpoint-labels", trigger=once, extra_columns=extra_columns)]
    for query in running:
        query.awaitTermination()
    return sink.read(records.sparkSession).drop("batch_id")
