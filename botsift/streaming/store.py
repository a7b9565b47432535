"""Idempotent per-batch storage for streaming jobs.

Both the bot list and the labelled-events table are written per micro-batch
into a folder of that batch with overwrite, so a batch that Spark retries
after a failure rewrites the same folder instead of adding rows twice.  A
batch never overwrites the list it reads: batch ``n`` reads that of ``n - 1``.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators.registry import REGISTRY_COLUMNS, REGISTRY_SCHEMA
from botsift.streaming.files import exists, get_text, matching, put_text, remove


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:012d}"


def _batch_of(path: str) -> int:
    return int(path.rpartition("batch_id=")[2].partition("/")[0])


class SnapshotStore:
    """The bot list after every batch: a full copy now and then, and the changes of each batch since.

    A batch writes its own changes only, so its cost doesn't grow with the list. After ``full_every`` batches they are merged
    into a new full copy. Copies and changes that this object wrote itself are removed once two newer full copies exist;
    until then a reader that began with an older list can finish.
    """

    def __init__(self, root: str, initial: DataFrame | None = None, full_every: int = 50):
        self.root = root.rstrip("/")
        self.initial = initial
        self.full_every = full_every
        self._written: set[str] = set()

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Store what a batch changes: list rows with ``listed``, which is false for released ones."""
        self._put(changes, "changes", batch_id)
        if (batch_id + 1) % self.full_every == 0:
            # A retry must not read the copy that it writes.
            self._put(self._merged(changes.sparkSession, batch_id, batch_id - 1), "full", batch_id)
            self._clean_up(changes.sparkSession)

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The list after a batch; the initial one before batch 0."""
        return self._merged(spark, batch_id, batch_id)

    def _merged(self, spark: SparkSession, batch_id: int, newest_full: int) -> DataFrame:
        """The list after a batch, from a full copy no newer than `newest_full` and the changes since."""
        full = [path for path in self._complete(spark, "full") if _batch_of(path) <= newest_full]
        since = _batch_of(full[-1]) if full else -1
        changed = [path for path in self._complete(spark, "changes") if since < _batch_of(path) <= batch_id]
        if full:
            listed = spark.read.schema(REGISTRY_SCHEMA).parquet(full[-1])
        else:
            listed = self.initial if self.initial is not None else spark.createDataFrame([], REGISTRY_SCHEMA)
        if not changed:
            return listed
        rows = spark.read.schema(f"{REGISTRY_SCHEMA}, listed boolean").option("basePath", f"{self.root}/changes").parquet(*changed)
        newest = rows.select("ip", F.struct(F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=(\d+)", 1).alias("batch"), "listed",
                                            "requests", "added_time").alias("change")).groupBy("ip").agg(F.max("change").alias("change"))
        kept = listed.join(newest.select("ip"), "ip", "left_anti").select(*REGISTRY_COLUMNS)
        return kept.unionByName(newest.where("change.listed").select("ip", "change.requests", "change.added_time"))

    def newest_batch(self, spark: SparkSession) -> int:
        """The last batch whose changes are complete; -1 if there is none."""
        return max(map(_batch_of, self._complete(spark, "changes") + self._complete(spark, "full")), default=-1)

    def newest(self, spark: SparkSession) -> DataFrame:
        """The newest complete list, whichever batch wrote it; the initial one if there is none."""
        return self.read(spark, self.newest_batch(spark))

    def _complete(self, spark: SparkSession, kind: str) -> list[str]:
        return [path.removesuffix("/_SUCCESS") for path in matching(spark, f"{self.root}/{kind}/batch_id=*/_SUCCESS")]

    def _put(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        path = batch_path(f"{self.root}/{kind}", batch_id)
        if not exists(rows.sparkSession, path):
            self._written.add(path)
        rows.coalesce(1 if kind == "changes" else 8).write.mode("overwrite").parquet(path)

    def _clean_up(self, spark: SparkSession) -> None:
        full = self._complete(spark, "full")
        if len(full) > 2:
            for path in [path for path in self._written if _batch_of(path) < _batch_of(full[-2])]:
                remove(spark, path)
                self._written.discard(path)


class BatchTable:
    """An append-only table of files, written one batch-id folder at a time.

    ``merge`` puts the many small files of past batches into few large ones while the stream goes on. A merged copy
    replaces all batches up to its own: readers take the newest complete copy and the batches after it, so they see every
    row once at any time, and a batch that is retried after its merge has no effect. For stores without folders there is
    :class:`botsift.streaming.appended.AppendedTable`.
    """

    def __init__(self, root: str, fmt: str = "parquet", options: dict | None = None):
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = options or {}
        self._written: set[str] = set()

    def begin(self, spark: SparkSession, batch_id: int, facts: dict) -> dict:
        """A retried batch replaces its folder, so it may use new facts."""
        return facts

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._put(rows, batch_path(self.root, batch_id))

    def write_batches(self, rows: DataFrame) -> None:
        """Write rows of several new batches at once; their column ``batch_id`` says to which they belong."""
        before = matching(rows.sparkSession, f"{self.root}/batch_id=*")
        names = F.lpad(F.col("batch_id").cast("string"), 12, "0")
        rows.withColumn("batch_id", names).write.mode("append").format(self.fmt).options(**self.options).partitionBy("batch_id").save(self.root)
        self._written |= set(matching(rows.sparkSession, f"{self.root}/batch_id=*")) - set(before)

    def read(self, spark: SparkSession) -> DataFrame:
        merged, batches = self._current(spark)
        if not merged:
            return spark.read.format(self.fmt).load(self.root)
        rows = spark.read.format(self.fmt).load(merged)
        if not batches:
            return rows
        since = spark.read.format(self.fmt).schema(rows.schema).option("basePath", self.root).load(batches)
        return rows.unionByName(since.select(rows.columns))

    def merge(self, spark: SparkSession, file_rows: int = 5_000_000) -> None:
        """Merge all batches so far into files of about so many rows."""
        _, batches = self._current(spark)
        if batches:
            rows = self.read(spark)
            self._put(rows.repartition(-(-rows.count() // file_rows) or 1), batch_path(f"{self.root}-merged", _batch_of(batches[-1])))

    def remove_replaced(self, spark: SparkSession) -> None:
        """Remove the files that a merge replaced and this object wrote, once nobody reads them any more."""
        merged, since = self._current(spark)
        for path in self._written - {merged, *since}:
            remove(spark, path)
        self._written &= {merged, *since}

    def _current(self, spark: SparkSession) -> tuple[str | None, list[str]]:
        """The newest complete merged copy, and the folders of all batches after it."""
        done = matching(spark, f"{self.root}-merged/batch_id=*/_SUCCESS")
        since = _batch_of(done[-1]) if done else -1
        batches = [path for path in matching(spark, f"{self.root}/batch_id=*") if _batch_of(path) > since]
        return (done[-1].removesuffix("/_SUCCESS") if done else None), batches

    def _put(self, rows: DataFrame, path: str) -> None:
        known = matching(rows.sparkSession, path)
        rows.write.mode("overwrite").format(self.fmt).options(**self.options).save(path)
        if not known:
            self._written.update(matching(rows.sparkSession, path))


class PartTable:
    """A Parquet table in parts, one per value of a column, of which a write replaces whole ones at once.

    New parts go into a folder of their own. A small file then names the folders that make up the table; it appears at
    once, so readers see all parts of a write or none, and a write that fails or stops changes nothing. Replaced parts stay
    for readers who are still at them.
    """

    def __init__(self, root: str, part: str):
        self.root = root.rstrip("/")
        self.part = part

    def replace(self, rows: DataFrame, parts: tuple[str, ...] = ()) -> None:
        """Put rows in place of the parts that they belong to, and of `parts`, which may have no rows any more."""
        spark, folder = rows.sparkSession, f"{self.root}/{uuid.uuid4().hex}"
        rows.withColumn("_part", F.col(self.part)).hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)
        number, current = self._current(spark)
        new = {path.rpartition("_part=")[2]: path for path in matching(spark, f"{folder}/_part=*")}
        current = {name: path for name, path in current.items() if name not in parts} | new
        if not put_text(spark, f"{self.root}/{number + 1:012d}.parts", json.dumps(current)):
            raise RuntimeError(f"{self.root} was written to by someone else meanwhile")

    def append(self, rows: DataFrame) -> None:
        """Write the parts that the table doesn't have yet; a run that was stopped goes on where it ended."""
        done = self.read(rows.sparkSession, rows.schema).select(F.col(self.part).alias("_done")).distinct()
        self.replace(rows.join(done, F.col(self.part).eqNullSafe(F.col("_done")), "left_anti"))

    def read(self, spark: SparkSession, schema) -> DataFrame:
        _, current = self._current(spark)
        return spark.read.schema(schema).parquet(*current.values()) if current else spark.createDataFrame([], schema)

    def _current(self, spark: SparkSession) -> tuple[int, dict[str, str]]:
        """The number of the newest write, and the folder of each part."""
        written = matching(spark, f"{self.root}/*.parts")
        return (int(written[-1].rpartition("/")[2].partition(".")[0]), json.loads(get_text(spark, written[-1]))) if written else (0, {})
