"""Tables that can only be appended to, filled batch by batch so that each batch ends up in them once.

A wide-column store, a JDBC table or a catalog table takes rows but knows nothing of micro-batches: a batch that is retried after
half of its rows were written would leave these rows twice. A log beside the table says which batches are complete. A batch
is logged as begun before its first row is appended and as finished after its last one. When a begun batch turns up again, the
rows that it left in the table are looked up, and only the others are appended.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.streaming.files import get_text, matching, put_text


class AppendedTable:
    """A table in any format that Spark can append to and read.

    `where` is how the format finds the table: a path, or None if `options` or `name` (a catalog table) say it. Every row
    names its batch in `batch_column`; batches are numbered upwards, and rows without a batch were there before. `log` is a
    folder for this table alone.
    """

    def __init__(self, log: str, where: str | None = None, fmt: str = "parquet", options: dict | None = None,
                 name: str | None = None, batch_column: str = "batch_id"):
        self.log = log.rstrip("/")
        self.where = where
        self.fmt = fmt
        self.options = options or {}
        self.name = name
        self.batch_column = batch_column
        self._new: set[int] = set()  # batches whose first attempt this is

    def finished(self, spark: SparkSession) -> int | None:
        """The last batch that is in the table with all of its rows, and so are all before it."""
        return max((number for number, _ in self._logged(spark, "finished")), default=None)

    def begin(self, spark: SparkSession, batch: int, facts: dict | None = None) -> dict:
        """Log that a batch is about to be appended; returns the facts of its first attempt.

        Facts are what the batch's rows depend on beside its input, such as the clock. A retry that uses those of the
        first attempt makes the same rows.
        """
        for number, path in self._logged(spark, "begun"):
            if number == batch:
                return json.loads(get_text(spark, path))
        put_text(spark, f"{self.log}/{batch:020d}.begun", json.dumps(facts or {}))
        self._new.add(batch)
        return facts or {}

    def append(self, rows: DataFrame, upto: int) -> None:
        """Append the rows of all batches after the last finished one, up to and including `upto`."""
        spark, column = rows.sparkSession, F.col(self.batch_column)
        done = self.finished(spark)
        if done is not None:
            if upto <= done:
                return
            rows = rows.where(column > done)
        left_behind = [number for number, _ in self._logged(spark, "begun") if (done is None or number > done) and number not in self._new]
        if left_behind and self._there(spark):
            held = self._load(spark).where(column.isNotNull() if done is None else column > done)
            rows = rows.exceptAll(held.select(rows.columns))
        self.begin(spark, upto)
        self._save(rows)
        put_text(spark, f"{self.log}/{upto:020d}.finished", "")

    def write(self, rows: DataFrame, batch: int) -> None:
        """Append one batch, for use in `foreachBatch`."""
        self.append(rows.withColumn(self.batch_column, F.lit(batch).cast("long")), batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of finished batches, and those that were there before."""
        done = self.finished(spark)
        known = F.lit(False) if done is None else F.col(self.batch_column) <= done
        return self._load(spark).where(F.col(self.batch_column).isNull() | known)

    def add_earlier(self, rows: DataFrame) -> None:
        """Append rows that belong to no batch, such as those that a table is started with."""
        self._save(rows.withColumn(self.batch_column, F.lit(None).cast("long")))

    def add_missing(self, rows: DataFrame, key: list[str]) -> None:
        """Append those rows, belonging to no batch, whose key no row of the table has; repeating it adds nothing."""
        held = self._load(rows.sparkSession).select(*key).dropna()
        self.add_earlier(rows.join(held, key, "left_anti").select(rows.columns))

    def create(self, rows: DataFrame) -> None:
        """Make the table with the columns of `rows`, without any rows, if it isn't there."""
        if not self._there(rows.sparkSession):
            self._save(rows.limit(0))

    def _logged(self, spark: SparkSession, state: str) -> list[tuple[int, str]]:
        return [(int(path.rsplit("/", 1)[1].partition(".")[0]), path) for path in matching(spark, f"{self.log}/*.{state}")]

    def _there(self, spark: SparkSession) -> bool:
        """Whether the first attempt came as far as making the table."""
        if self.name:
            return spark.catalog.tableExists(self.name)
        return self.where is None or bool(matching(spark, f"{self.where.rstrip('/')}/*"))

    def _load(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name) if self.name else spark.read.format(self.fmt).options(**self.options).load(self.where)

    def _save(self, rows: DataFrame) -> None:
        writer = rows.write.format(self.fmt).options(**self.options).mode("append")
        writer.saveAsTable(self.name) if self.name else writer.save(self.where)
