"""Rolled JSON-array log files from the ad front ends.

Each front end writes one file per host and hour; a file is finished when it
lands in the landing folder, and each of its lines keeps its file and line
number.  A folder of any files is read in splits, so that many tasks share a
large one; how many lines the splits hold then gives each line its number.  A
stream, which can't look at its input twice, takes one file as one task's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsift.functions.parse import keep_accepted, with_positional_fields

LINE_KEY = ("file_path", "line_no")
EVENT_FIELDS = ("unix_time", "category_id", "ip", "type")


def _split_files(files: DataFrame) -> DataFrame:
    """Whole-file rows ``(file_path, file_mtime, value)`` to one row per line."""
    # A final newline ends the last line rather than starting an empty one.
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    lines = F.split(body, "\n", -1)
    return (files.select("file_path", "file_mtime", F.posexplode(lines).alias("pos", "line"))
            .select("file_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line", "file_mtime"))


def _file_rows(reader, path: str) -> DataFrame:
    files = reader.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        "value",
    )


def read_log_folder(spark: SparkSession, path: str) -> DataFrame:
    """All finished log files in a folder, one row per line (batch).

    Spark reads the lines of a split in order, so a line's number is its place in
    the split and the lines of the splits before it.  Lines end with a newline
    alone; carriage returns stay.  An empty file has no lines.
    """
    split = ("file_path", "start")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_modification_time").alias("file_mtime"), F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("place"))
    splits = lines.groupBy(*split).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)  # one row per split
    splits = splits.select(*split, (F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(splits, list(split)).select("file_path", (F.col("place") + F.col("shift")).alias("line_no"), "line", "file_mtime")


def stream_log_folder(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """New finished log files as they land, one row per line (stream).

    The file source records every file path it has taken in its checkpoint,
    so a file landed again under the same path is not read twice, and a
    restarted query resumes after the files it had finished.  Files are taken
    oldest modification time first, ``files_per_batch`` per micro-batch.
    """
    reader = (spark.readStream.option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false"))
    return _split_files(_file_rows(reader, path))


def stream_log_lines(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The lines of new finished log files as they land, for shipping: large files are split, lines have no number."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("lineSep", "\n")
    return reader.text(path).withColumnRenamed("value", "line")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no): a file landed twice counts once."""
    return lines.distinct()  # unlike dropDuplicates on the key, it needs no sort


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed events from log lines by the positional rule; rejects dropped."""
    parsed = with_positional_fields(lines, "line", "parsed")
    return (keep_accepted(parsed)
            .select(*LINE_KEY, *[F.col(f"parsed.{f}").alias(f) for f in EVENT_FIELDS], "file_mtime"))
