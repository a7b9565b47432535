"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every passage is encoded from its characters; gated
attention learns which passages decide, and the attention-weighted sum of the encodings gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from botsift.llm.batches import limit_batches, text_slices, utf8
from botsift.llm.labelled import labelled_sample

PASSAGE = 1_024  # bytes
KINDS = ("\n", " \t\r", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "#*$%&|<>", "'\"-()")
BINS = 1_024  # for how many different four-byte runs a passage has
WIDTH = 16
FITTED_DOCUMENTS = 6_000

_kind = np.full(256, len(KINDS), np.int64)  # what is left; bytes beyond ASCII are a kind of their own
_kind[128:] = len(KINDS) + 1
for _number, _characters in enumerate(KINDS):
    _kind[list(_characters.encode())] = _number
N_KINDS = len(KINDS) + 2
N_FEATURES = N_KINDS**2 + 2


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and how many each text has; an empty text is one empty passage.

    They are the shares of neighbouring character kinds, the variety of four-byte runs, and the passage's length. A text's
    features depend on that text alone: pairs and runs that would reach into a neighbour don't count.
    """
    sizes = np.array([max(1, len(text)) for text in texts])
    each = -(-sizes // PASSAGE)
    data = np.frombuffer(b"".join(text or b" " for text in texts), np.uint8)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.repeat(sizes, sizes) - place  # bytes to the end of the text
    of = np.repeat(np.cumsum(each) - each, sizes) + place // PASSAGE
    total, kinds = int(each.sum()), _kind[data]
    lengths = np.bincount(of, minlength=total)
    pairs = (of[1:] * N_KINDS**2 + kinds[:-1] * N_KINDS + kinds[1:])[place[1:] > 0]
    pairs = np.bincount(pairs, minlength=total * N_KINDS**2)
    wide = data.astype(np.uint32)
    runs = (wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24) * np.uint32(2654435761) >> 22
    seen = np.zeros(total * BINS, bool)
    seen[(of[:len(runs)] * BINS + runs)[left[:len(runs)] > 3]] = True
    expected = BINS * (1 - np.exp(-np.maximum(lengths, 1) / BINS))
    return np.column_stack([np.sqrt(pairs.reshape(total, -1) / lengths[:, None]), seen.reshape(total, -1).sum(1) / expected,
                            np.log2(lengths + 1) / 10]).astype(np.float32), each


@dataclass
class AttentionModel:
    """Weights by name: E, e encode a passage; V, U, w give its attention; c, b score the weighted sum."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, each: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.weights, np.cumsum(each) - each
        h = np.tanh(x @ p["E"] + p["e"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-h @ p["U"]))
        a = (t * g) @ p["w"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), each))
        a /= np.repeat(np.add.reduceat(a, starts), each)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": 1 / (1 + np.exp(-(z @ p["c"] + p["b"][0])))}


def fit_attention(x: np.ndarray, each: np.ndarray, label: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> AttentionModel:
    """Fit all weights together by Adam on the whole sample, each label counting as much as the other."""
    rng, f, starts = np.random.default_rng(7), x.shape[1], np.cumsum(each) - each
    shapes = {"E": (f, WIDTH), "e": (WIDTH,), "V": (WIDTH, WIDTH), "U": (WIDTH, WIDTH), "w": (WIDTH,), "c": (WIDTH,), "b": (1,)}
    model = AttentionModel({name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()})
    m, v = ({name: np.zeros(shape) for name, shape in shapes.items()} for _ in range(2))
    balance = np.where(label == 1, 0.5 / max(1, (label == 1).sum()), 0.5 / max(1, (label == 0).sum()))
    for step in range(1, steps + 1):
        p, r = model.weights, model.forward(x, each)
        h, t, g, a = r["h"], r["t"], r["g"], r["a"]
        ds = (r["score"] - label) * balance
        dz = np.repeat(ds[:, None] * p["c"], each, axis=0)
        da = (dz * h).sum(1)
        da = a * (da - np.repeat(np.add.reduceat(a * da, starts), each))  # through the softmax
        dt, dg = da[:, None] * p["w"] * g * (1 - t**2), da[:, None] * p["w"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ p["V"].T + dg @ p["U"].T) * (1 - h**2)
        gradient = {"E": x.T @ dh, "e": dh.sum(0), "V": h.T @ dt, "U": h.T @ dg, "w": (t * g).T @ da, "c": r["z"].T @ ds, "b": ds.sum(keepdims=True)}
        for name, d in gradient.items():
            d = d + penalty * p[name]
            m[name], v[name] = 0.9 * m[name] + 0.1 * d, 0.999 * v[name] + 0.001 * d**2
            p[name] = p[name] - 0.02 * (m[name] / (1 - 0.9**step)) / (np.sqrt(v[name] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, where: Column | None = None, most: int = FITTED_DOCUMENTS) -> AttentionModel:
    """Fit on at most `most` labelled documents; `where` restricts the labels by labelled_id. Without labels all scores are alike."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            x, each = passage_features(utf8(rows.column("text")))
            ends = np.cumsum(each)
            yield pa.RecordBatch.from_arrays([pa.array([x[b - n:b].tobytes() for b, n in zip(ends, each)], pa.binary()), rows.column("label")], ["x", "label"])

    limit_batches(documents.sparkSession)
    rows = labelled_sample(documents, labels, "quality", most, where).mapInArrow(encode, "x binary, label int").collect()
    if not rows:
        return fit_attention(np.zeros((1, N_FEATURES)), np.ones(1, int), np.ones(1), steps=0)
    x = [np.frombuffer(row.x, np.float32).reshape(-1, N_FEATURES) for row in rows]
    return fit_attention(np.concatenate(x), np.array(list(map(len, x))), np.array([row.label for row in rows]))


def quality_scores(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and the number of the passage with the most attention."""
    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=2 << 20):
            x, each = passage_features(utf8(rows.column("text")))
            result, starts = model.forward(x, each), np.cumsum(each) - each
            top = np.maximum.reduceat(result["a"], starts)
            places = np.where(result["a"] == np.repeat(top, each), np.arange(len(x)), len(x))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(result["score"]),
                                              pa.array(np.minimum.reduceat(places, starts) - starts)], ["doc_id", "score", "passage"])

    limit_batches(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(rate, f"doc_id {kind}, score double, passage long")
