"""Tables that the operators keep between two steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from botsift.scratch import new_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and return it as read back: computed once, and safe when executors are lost."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
