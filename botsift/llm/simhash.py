"""Near-duplicate groups by SimHash fingerprints, searched with vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to one of them. Two fingerprints that differ in at
most k bits lie in the same half, or one of them lies so close to the boundary that the triangle inequality can't rule
the other half out; it then goes to both. Over all 64 bits most fingerprints would be that close. So there are k + 1
trees, each measuring distances on its own share of the bits: any pair within k bits agrees on one share, where the
bound leaves no doubt at all. Only where many fingerprints agree on a whole share does a tree go on with all 64 bits
and send those near a boundary to both sides. Shards are then searched exactly, on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.llm.batches import limit_batches, text_slices, utf8
from botsift.llm.components import connected_components
from botsift.llm.storage import store

SEED = 42
ALL_BITS = (1 << 64) - 1
SAMPLED_FINGERPRINTS = 20_000  # the trees are built from at most about so many
SHARD = 4_096  # fingerprints that a shard should hold
TOGETHER = 1_024  # fingerprints compared with each other at once


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, text_hash (XXH64, seed 42) and fingerprint (long) of every document.

    Lower-cases A-Z, hashes each run of `words` words and sets the bits that are set in over half the hashes. Shorter
    texts are one run; texts without a word, null too, have fingerprint 0.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=2 << 20):
            texts = utf8(rows.column("text"))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), _signed([xxhash.xxh64_intdigest(text, SEED) for text in texts]),
                _signed(_fingerprints(texts, words))], ["doc_id", "text_hash", "fingerprint"])

    limit_batches(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, text_hash long, fingerprint long")


def _signed(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _fingerprints(texts: list[bytes], n: int) -> np.ndarray:
    digest, hashes, counts = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = text.lower().split()
        joined = b" ".join(words)
        starts = [0, *accumulate(len(word) + 1 for word in words)]
        if len(words) > n:
            own = [digest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[n:])]
        else:
            own = [digest(joined, SEED)] if words else []
        hashes.append(np.array(own, np.uint64))
        counts.append(len(own))
    counts, out = np.array(counts), np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        bits = np.unpackbits(np.concatenate(hashes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums = np.add.reduceat(bits, np.cumsum(counts[some]) - counts[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * sums > counts[some, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


@dataclass
class Node:
    """A ball around a vantage point: what lies within `radius` goes inside, what may have a partner there too."""

    vantage: np.uint64
    mask: np.uint64
    radius: int
    slack: int
    inside: Node | int
    outside: Node | int

    def split(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count((points ^ self.vantage) & self.mask).astype(np.int16)
        return distance <= self.radius + self.slack, distance > self.radius


def plant(points: np.ndarray, mask: int, distance: int, most: int, number: Iterator[int]) -> Node | int:
    """A tree over sampled points; its leaves are shards, numbered by `number`."""
    if len(points) > most:
        for bits, slack in ((mask, 0), (ALL_BITS, distance)):
            for vantage in points[:: max(1, len(points) // 3)][:3]:  # another one may split what the first can't
                apart = np.bitwise_count((points ^ vantage) & np.uint64(bits)).astype(int)
                radius = min(int(np.median(apart)), max(0, int(apart.max()) - 1))
                node = Node(vantage, np.uint64(bits), radius, slack, 0, 0)
                near, far = node.split(points)
                if max(near.sum(), far.sum()) <= 0.9 * len(points):
                    node.inside = plant(points[near], mask, distance, most, number)
                    node.outside = plant(points[far], mask, distance, most, number)
                    return node
    return next(number)


def route(tree: Node | int, points: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The shards of a tree, with the places of the points that belong there."""
    if not len(places):
        return
    if not isinstance(tree, Node):
        yield tree, places
        return
    near, far = tree.split(points[places])
    yield from route(tree.inside, points, places[near])
    yield from route(tree.outside, points, places[far])


def neighbours(points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of points that links within `distance` connect: the linked points, and one point that stands for the group."""
    linked = np.zeros(len(points), bool)
    for first in range(0, len(points), TOGETHER):
        rows = points[first:first + TOGETHER]
        for other in range(first, len(points), TOGETHER):
            near = np.bitwise_count(rows[:, None] ^ points[None, other:other + TOGETHER]) <= distance
            if other == first:
                np.fill_diagonal(near, False)
            linked[first:first + TOGETHER] |= near.any(1)
            linked[other:other + TOGETHER] |= near.any(0)
    left, members, heads = points[linked], [], []
    while len(left):
        head, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for point in front[:TOGETHER]:
                near |= np.bitwise_count(left ^ point) <= distance
            members.append(left[near])
            heads.append(np.full(int(near.sum()), head))
            front, left = np.concatenate([front[TOGETHER:], left[near]]), left[~near]
    nothing = np.zeros(0, np.uint64)
    return np.concatenate([nothing, *members]), np.concatenate([nothing, *heads])


def linked_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links `a`, `b` that connect all fingerprints within `distance` bits of each other, directly or through others."""
    total = distinct.count()
    share = min(1.0, SAMPLED_FINGERPRINTS / max(1, total))
    sample = np.array([row[0] for row in distinct.sample(share, seed=7).collect()], np.int64).view(np.uint64)
    np.random.default_rng(7).shuffle(sample)
    shares = [sum(1 << bit for bit in range(k, 64, distance + 1)) for k in range(distance + 1)]
    number, most = iter(range(1 << 40)), max(8, int(share * SHARD))
    trees = [plant(sample, mask, distance, most, number) for mask in shares]

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            points = rows.column(0).to_numpy().view(np.uint64)
            for shard, places in (x for tree in trees for x in route(tree, points, np.arange(len(points)))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(places), shard)), pa.array(points[places].view(np.int64))], ["shard", "fingerprint"])

    def search(table: pa.Table) -> pa.Table:
        members, heads = neighbours(table.column("fingerprint").to_numpy().view(np.uint64), distance)
        return pa.table({"a": members.view(np.int64), "b": heads.view(np.int64)})

    return distinct.mapInArrow(deal, "shard long, fingerprint long").groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicate_groups(documents: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """Every document with its fingerprint and its group's smallest doc_id.

    Returns doc_id, text_hash, fingerprint, group (one fingerprint of the group) and component_id. Documents link when
    their fingerprints differ in at most `distance` bits; equal ones, those of empty and null texts too, always do.
    Null ids never are a group's smallest, unless it has no other. An empty table gives no rows.
    """
    marked = store(fingerprints(documents, words), "fingerprints")
    distinct = store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), distance))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("group"))
    grouped = store(grouped, "groups")
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    return marked.join(grouped.drop("least").join(least, "group"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "group", "component_id")


def one_of_each_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that stay: of each group the one with the smallest doc_id, nulls last, with all its columns."""
    counted = groups.groupBy("group", "doc_id", "text_hash").count()
    first = counted.groupBy("group").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "count")).alias("it")).select("it.*").drop("last")
    first = store(first, "kept").select(*(F.col(name).alias(f"kept_{name}") for name in ("doc_id", "text_hash", "count")))
    same = documents.doc_id.eqNullSafe(F.col("kept_doc_id")) & (
        F.xxhash64(F.coalesce(documents.text, F.lit(""))) == F.col("kept_text_hash"))
    once = documents.join(first.where("kept_count = 1"), same, "left_semi")
    repeated = documents.join(first.where("kept_count > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated)
