"""Severity of toxic language by cumulative-link (proportional odds) ordinal regression.

One weight per word or word beginning serves all grades; ordered thresholds split the weighted sum into grades 0 (none) to 3. The labels
only say whether a text is toxic, so toxic texts are graded by how large a share of their words is typical of toxic
texts: the lower, middle and upper third.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.llm.batches import limit_batches, text_slices, utf8
from botsift.llm.labelled import labelled_sample

GRADES = 4
FITTED_DOCUMENTS = 12_000
VOCABULARY = 1_024
STEM = 4
TOXIC_SHARE = 0.3  # of the labels' weight in the fit
LEAST_TEXTS = 4  # toxic texts of the sample that a word must occur in
PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))


def features_of(text: bytes) -> list[bytes]:
    """A text's words, and the beginnings of the longer ones, so that unseen endings don't hide a word."""
    words = text.decode().lower().encode().translate(PLAIN).split()
    return words + [b"^" + word[:STEM] for word in words if len(word) > STEM]


@dataclass
class SeverityModel:
    words: dict[bytes, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def features(self, text: bytes) -> np.ndarray:
        """1 + log(count) of each known feature."""
        found = [self.words[word] for word in features_of(text) if word in self.words]
        places, counts = np.unique(np.array(found, int), return_counts=True)
        out = np.zeros(len(self.words), np.float32)
        out[places] = 1 + np.log(counts)
        return out

    def above(self, text: bytes) -> np.ndarray:
        """The chance that a text's grade is over 0, over 1 and over 2."""
        found: dict[int, int] = {}
        for word in features_of(text):
            if word in self.words:
                found[self.words[word]] = found.get(self.words[word], 0) + 1
        total = sum(self.weights[place] * (1 + np.log(n)) for place, n in found.items())
        return 1 / (1 + np.exp(np.clip(self.thresholds - total, -50, 50)))


def fit_severity(documents: DataFrame, labels: DataFrame, where: Column | None = None, most: int = FITTED_DOCUMENTS) -> SeverityModel:
    """Fit on at most `most` labelled documents; `where` restricts the labels by labelled_id.

    Toxic labels count TOXIC_SHARE of all however many there are. Without toxic or without other ones, nothing is rated toxic.
    """
    limit_batches(documents.sparkSession)
    sample = labelled_sample(documents, labels, "toxic", most, where)

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            for text, label in zip(utf8(rows.column("text")), rows.column("label").to_pylist()):
                own = sorted(set(features_of(text)))
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), pa.array([label] * len(own), pa.int32())], ["word", "label"])

    totals = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return SeverityModel({}, np.zeros(0), np.full(GRADES - 1, 50.0))
    share = F.col("toxic") / toxic - F.col("clean") / clean
    spread = F.sqrt((F.col("toxic") + F.col("clean") + 1) / (toxic + clean) * (1 / toxic + 1 / clean))
    chosen = (sample.mapInArrow(listed, "word binary, label int").groupBy("word")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
              .where(F.col("toxic") >= LEAST_TEXTS).orderBy((share / spread).desc(), "word").limit(VOCABULARY).collect())
    words = {bytes(row.word): place for place, row in enumerate(chosen)}
    typical = np.array([row.toxic / toxic > 10 * (row.clean + 0.5) / clean for row in chosen], bool)
    model = SeverityModel(words, np.zeros(len(words)), np.zeros(GRADES - 1))

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            texts = utf8(rows.column("text"))
            yield pa.RecordBatch.from_arrays([
                pa.array([model.features(text).astype(np.float16).tobytes() for text in texts], pa.binary()),
                pa.array([len(features_of(text)) for text in texts], pa.int32()), rows.column("label")], ["x", "n", "label"])

    rows = sample.mapInArrow(vectors, "x binary, n int, label int").collect()
    x = np.frombuffer(b"".join(bytes(row.x) for row in rows), np.float16).reshape(len(rows), -1).astype(np.float32)
    label, lengths = np.array([row.label for row in rows]), np.array([max(1, row.n) for row in rows])
    density = np.where(x > 0, np.exp(np.maximum(x, 1) - 1), 0)[:, typical].sum(1) / lengths
    grade = label * (1 + np.searchsorted(np.quantile(density[label == 1], [1 / 3, 2 / 3]), density, side="left"))
    weight = np.where(label == 1, TOXIC_SHARE / label.mean(), (1 - TOXIC_SHARE) / (1 - label.mean()))
    model.weights, model.thresholds = fit_ordinal(x, grade, weight)
    return model


def fit_ordinal(x: np.ndarray, grade: np.ndarray, weight: np.ndarray | float = 1.0, penalty: float = 3e-4,
                steps: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that maximise the penalised likelihood, by Adam on all rows; each counts `weight`."""
    k, n = GRADES - 1, len(x)
    theta = np.concatenate([np.zeros(x.shape[1]), [1.0], np.zeros(k - 1)])  # weights, first threshold, log gaps
    m, v, rows = np.zeros_like(theta), np.zeros_like(theta), np.arange(n)
    for step in range(1, steps + 1):
        weights, gaps = theta[:-k], np.exp(theta[-k + 1:])
        cuts = theta[-k] + np.concatenate([[0], np.cumsum(gaps)])
        below = np.ones((n, k + 2))
        below[:, 0] = 0
        below[:, 1:-1] = 1 / (1 + np.exp(np.clip((x @ weights)[:, None] - cuts, -50, 50)))
        slope = below * (1 - below)
        chance = np.maximum(below[rows, grade + 1] - below[rows, grade], 1e-9)
        upper, lower = weight * slope[rows, grade + 1] / chance, weight * slope[rows, grade] / chance
        on_cuts = np.array([(lower * (grade == c + 1) - upper * (grade == c)).sum() for c in range(k)]) / n
        on_gaps = np.cumsum(on_cuts[::-1])[::-1][1:] * gaps
        gradient = np.concatenate([x.T @ (upper - lower) / n + penalty * weights, [on_cuts.sum()], on_gaps])
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        theta = theta - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return theta[:-k], theta[-k] + np.concatenate([[0], np.cumsum(np.exp(theta[-k + 1:]))])


def severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, severity (expected grade, 0 to 3), grade (the middle one) and toxic (grade over 0) of every document.

    Empty and null texts have the severity that the thresholds give a text without known words.
    """
    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            above = np.array([model.above(text) for text in utf8(rows.column("text"))])
            grade = (above >= 0.5).sum(1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(above.sum(1)), pa.array(grade.astype(np.int32)), pa.array(grade > 0)],
                ["doc_id", "severity", "grade", "toxic"])

    limit_batches(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(rate, f"doc_id {kind}, severity double, grade int, toxic boolean")
