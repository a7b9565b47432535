"""Bounded samples of labelled documents for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int, where: Column | None = None) -> DataFrame:
    """text and label (0 or 1) of at most `most` labelled documents, chosen by a hash of their id, half of each kind if there are enough."""
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label")).dropna()
    known = known.where(where) if where is not None else known
    halves = [known.where(F.col("label") == kind).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most // 2) for kind in (0, 1)]
    chosen = F.broadcast(halves[0].unionByName(halves[1]))  # at most `most` rows of two numbers
    return documents.join(chosen, documents.doc_id == chosen.labelled_id).select(F.coalesce("text", F.lit("")).alias("text"), "label")
