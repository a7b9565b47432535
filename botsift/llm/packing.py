"""Best-fit packing of documents into training sequences of a fixed length.

Only lengths matter to a packing, and there are at most `capacity` different ones. Spark counts the pieces of each
length; that histogram, whose size doesn't depend on the corpus, is packed on the driver; and every piece then finds
its place from its length and its rank among the pieces of that length.

The histogram is packed in two steps. The dominance reduction of Martello and Toth fixes, longest piece first, sets of
up to three pieces that an optimal packing can be assumed to hold: a set that dominates all others with that piece.
What remains is packed by best fit, longest first. Equal sets are fixed many at a time.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.llm.batches import limit_batches, text_slices, utf8
from botsift.llm.storage import store
from botsift.llm.tokens import ID_BYTES, encoder

Bins = list[tuple[list[tuple[int, int]], int]]  # (length, how many in a bin) of each kind of bin, and how many such bins


def pack_lengths(counts: dict[int, int], capacity: int) -> Bins:
    """Pack `counts[length]` pieces of each length into few bins of `capacity`."""
    fixed, rest = fix_dominating_sets(counts, capacity)
    return fixed + best_fit(rest, capacity)


def fix_dominating_sets(counts: dict[int, int], capacity: int) -> tuple[Bins, dict[int, int]]:
    """The bins that the dominance criterion fixes, and the pieces left over."""
    left = {length: n for length, n in counts.items() if n}
    lengths, bins = sorted(left), []
    for longest in sorted(left, reverse=True):
        while longest in left:
            left[longest] -= 1  # the others that may join it
            chosen = _dominating(longest, lengths, left, capacity)
            left[longest] += 1
            if not chosen:
                break  # it stays, also as a partner for shorter ones
            each = {length: chosen.count(length) for length in chosen}
            n = min(left[length] // k for length, k in each.items())
            bins.append((list(each.items()), n))
            for length, k in each.items():
                left[length] -= n * k
                if not left[length]:
                    del left[length]
                    lengths.pop(bisect.bisect_left(lengths, length))
    return bins, left


def _dominating(longest: int, lengths: list[int], left: dict[int, int], capacity: int) -> list[int] | None:
    """The set with one piece of `longest` that dominates all others, if sets of up to three pieces have one."""
    room = capacity - longest
    smallest = []
    for length in lengths:
        smallest += [length] * min(left[length], 3 - len(smallest))
        if len(smallest) == 3:
            break
    if not smallest or smallest[0] > room:
        return [longest]
    partner = next(x for x in reversed(lengths[:bisect.bisect_right(lengths, room)]) if left[x])
    if partner == room or len(smallest) < 2 or sum(smallest[:2]) > room:
        return [longest, partner]
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    best = (0, 0)
    for a in reversed(lengths[:bisect.bisect_right(lengths, room)]):
        if 2 * a < sum(best):
            break
        i = bisect.bisect_right(lengths, min(a, room - a)) - 1
        while i >= 0 and left[lengths[i]] < 1 + (lengths[i] == a):
            i -= 1
        if left[a] and i >= 0:
            best = max(best, (a, lengths[i]), key=sum)
    a, b = best
    if partner >= a + b:
        return [longest, partner]
    between = []  # the shortest pieces that are longer than b and shorter than a
    for length in lengths[bisect.bisect_right(lengths, b):bisect.bisect_left(lengths, a)]:
        between += [length] * min(left[length], 2 - len(between))
        if len(between) == 2:
            break
    if partner == a and (len(between) < 2 or sum(between) > room):
        return [longest, a, b]
    return None


def best_fit(counts: dict[int, int], capacity: int) -> Bins:
    """Best fit, longest first: each piece goes to the fullest bin that has room for it."""
    open_bins: dict[int, list] = defaultdict(list)  # by room left: [what a bin holds, how many such bins]
    rooms: list[int] = []

    def put(room: int, held: list[tuple[int, int]], n: int) -> None:
        if not open_bins[room]:
            bisect.insort(rooms, room)
        open_bins[room].append((held, n))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                held, bins = open_bins[room].pop()
                if not open_bins[room]:
                    rooms.pop(at)
            else:
                room, held, bins = capacity, [], n
            each = min(room // length, n)
            full = min(bins, n // each)
            put(room - each * length, [*held, (length, each)], full)
            n -= full * each
            if bins > full and held:
                put(room, held, bins - full)
    return [kind for room in rooms for kind in open_bins[room]]


class Places:
    """Where the piece of a given length and rank goes: sequence and offset."""

    def __init__(self, bins: Bins):
        runs, sequence = defaultdict(list), 0
        used: dict[int, int] = defaultdict(int)
        for held, n in bins:
            offset = 0
            for length, each in held:
                for _ in range(each):
                    runs[length].append((used[length], sequence, offset))
                    used[length] += n
                    offset += length
            sequence += n
        self.sequences = sequence
        self.runs = {length: np.asarray(x, np.int64).T for length, x in runs.items()}

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequences, offsets = np.empty((2, len(lengths)), np.int64)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            firsts, bases, places = self.runs[int(length)]
            run = np.searchsorted(firsts, ranks[own], side="right") - 1
            sequences[own], offsets[own] = bases[run] + ranks[own] - firsts[run], places[run]
        return sequences, offsets


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode each document, append `end_id` and cut what is longer than `capacity`.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids, little-endian as uint32. Null
    texts are empty; other columns of the documents are left out. `task` and `rank` number the pieces of a length.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ranks, end = TaskContext.get().partitionId(), defaultdict(int), end_id.to_bytes(ID_BYTES, "little")
        step = capacity * ID_BYTES
        for rows in text_slices(batches):
            parents, pieces, starts, sizes, values, order = [], [], [], [], [], []
            for row, ids in enumerate(encoder(tokenizer).encode(utf8(rows.column("text")))):
                ids += end
                for piece, start in enumerate(range(0, len(ids), step)):
                    part = ids[start:start + step]
                    size = len(part) // ID_BYTES
                    parents.append(row)
                    pieces.append(piece)
                    starts.append(start // ID_BYTES)
                    sizes.append(size)
                    values.append(part)
                    order.append(ranks[size])
                    ranks[size] += 1
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(parents)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(values, pa.binary()),
                 pa.array([task] * len(parents), pa.int32()), pa.array(order, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids", "task", "rank"])

    limit_batches(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary, task int, rank long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id (from 0, without gaps) and offset to the rows of `token_pieces`.

    Pieces lie in their sequence one behind another from offset 0. An empty table stays empty.
    """
    pieces = store(pieces, "pieces")
    counted = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counted = store(counted, "lengths")
    histogram = {row.length: row.n for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(pack_lengths(histogram, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counted.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    shared = pieces.sparkSession.sparkContext.broadcast(places)  # bounded by the capacity

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths, ranks):
        import pandas as pd

        sequences, offsets = shared.value.find(lengths.to_numpy(), ranks.to_numpy())
        return pd.DataFrame({"sequence_id": sequences, "offset": offsets})

    return (pieces.join(bases, ["length", "task"])
            .withColumn("place", place("length", F.col("rank") + F.col("base")))
            .select(*(c for c in pieces.columns if c not in ("task", "rank")), "place.sequence_id", "place.offset"))
