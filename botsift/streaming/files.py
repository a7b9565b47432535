"""Small files and listings on any file system that Spark reaches."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, path: str) -> bool:
    files, path = _open(spark, path)
    return bool(files.exists(path))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that a pattern with wildcards matches, in order."""
    files, path = _open(spark, pattern)
    return sorted(status.getPath().toString() for status in files.globStatus(path) or ())


def put_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that appears with all of its text or not at all. False if the file is there already; it stays."""
    files, target = _open(spark, path)
    _, draft = _open(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = files.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    done = not files.exists(target) and bool(files.rename(draft, target))
    if not done:
        files.delete(draft, False)
    return done


def get_text(spark: SparkSession, path: str) -> str:
    files, path = _open(spark, path)
    stream = files.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder. Callers only pass what they wrote themselves in the same run."""
    files, path = _open(spark, path)
    files.delete(path, True)
