"""Removal of long byte strings that occur more than once in a corpus, by sorting suffixes.

Every place where a string of `length` bytes can start is a suffix to compare. Most can't repeat, so they are thinned
out first, without loss: each string of `length` bytes contains 32-byte runs, and the one with the least hash, its
anchor, is the same wherever the string occurs. Only strings whose anchor occurs twice in the corpus are sorted.

Neighbouring starts with the same anchor travel together as one piece of text. Each batch of texts sorts its own pieces
and passes on just one copy of what repeats inside it, so a passage of a million documents reaches the next step about
once per batch. The rest is range-partitioned by the anchor's leading bytes, with splitters that Spark samples, and
every range is sorted again: that compares across the boundaries of batches. Equal leading bytes never lie in two ranges.

Strings that reach over the edge of a very common passage share its anchor but differ from document to document. Where an
anchor has too many strings left to sort in one task, each gets a 128-bit digest instead, and equal digests are counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from botsift.llm.batches import limit_batches, text_slices, utf8
from botsift.llm.storage import store

LENGTH = 200
ANCHOR = 32  # a power of two
WORD = 8  # bytes that the sort looks at together
SLICE = 1 << 20  # bytes of text whose anchors are sought together; each takes about a hundred more meanwhile
SORTED = 400_000  # starts that are sorted together, if anchors allow
HELD = 32 << 20  # bytes of text that are held for it; starts apart from each other bring 200 each
CROWDED = 100_000  # starts of one anchor that are still sorted in one task

_values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start of a string of `length` bytes: where its anchor lies, and the hash of the run at every place."""
    hashes, width, base = _values[data], 1, 0x9E3779B97F4A7C15
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(base) + hashes[width:]
        base, width = base * base % (1 << 64), 2 * width
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)  # the first of equal ones
    span, width = length - ANCHOR + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes


def repeated(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of `length` bytes occur twice or more among those of their group, and which are the first such.

    A multikey quicksort over all groups at once: it looks at one word of the strings at a time, splits the groups in
    which that word differs, and goes on to the next word with what is still tied.
    """
    words = np.ndarray((len(data) - WORD + 1,), ">u8", data, strides=(1,))
    order = np.argsort(groups, kind="stable")
    group = np.cumsum(np.diff(groups[order], prepend=groups[order[:1]]) != 0)
    for depth in [*range(0, length - WORD, WORD), length - WORD, None]:
        tied = np.bincount(group)[group] > 1
        order, group = order[tied], group[tied]
        if depth is None or not len(order):
            break
        key = words[starts[order] + depth].astype(np.uint64)
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(heads, append=len(group))
        differs = key != np.repeat(key[heads], sizes)
        mixed = np.flatnonzero(np.repeat(np.logical_or.reduceat(differs, heads), sizes))
        if len(mixed):
            by = mixed[np.lexsort((key[mixed], group[mixed]))]
            order[mixed], key[mixed] = order[by], key[by]
        group = np.cumsum((np.diff(group, prepend=group[:1]) != 0) | (np.diff(key, prepend=key[:1]) != 0))
    again, first = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    again[order] = True
    first[order[np.flatnonzero(np.diff(group, prepend=-1))]] = True
    return again, first


def _runs(chosen: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of runs of chosen starts within one piece."""
    at = np.flatnonzero(chosen)
    heads = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(piece[at], prepend=-1) != 0))
    return at[heads], np.diff(heads, append=len(at))


def _spread(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """firsts[i], firsts[i] + 1, ... for counts[i] numbers each."""
    return np.repeat(firsts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def split_crowded(pieces: DataFrame, length: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Pieces whose anchor has at most `most` starts, and digest, first and n of the repeated strings of all other anchors.

    Equal strings have equal anchors, so none is split between the two.
    """
    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                rows = batch.slice(at, 1_000)
                n = rows.column("n").to_numpy()
                keys = [blake2b(piece[i:i + length], digest_size=16).digest()
                        for piece, k in zip(rows.column("piece").to_pylist(), n.tolist()) for i in range(k)]
                yield pa.RecordBatch.from_arrays([
                    rows.column("digest").take(pa.array(np.repeat(np.arange(len(n)), n))),
                    pa.array(_spread(rows.column("first").to_numpy(), n)), pa.array(keys, pa.binary())], ["digest", "first", "key"])

    crowded = store(pieces.groupBy("anchor").agg(F.sum("n").alias("starts")).where(F.col("starts") > most).select("anchor"), "crowded")
    strings = store(pieces.join(crowded, "anchor", "left_semi").select("digest", "first", "n", "piece").mapInArrow(
        digests, "digest binary, first long, key binary"), "strings")
    again = strings.groupBy("key").count().where("count > 1").select("key")
    return (pieces.join(crowded, "anchor", "left_anti"),
            strings.join(again, "key", "left_semi").select("digest", "first", F.lit(1).cast("long").alias("n")))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Places of strings of `length` bytes that also start elsewhere, for texts given as `digest` (binary) and `text`.

    Returns digest, first and n: the strings that start at bytes first to first + n - 1 repeat.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=SLICE):
            values = utf8(rows.column("text"))
            sizes = np.array(list(map(len, values)))
            places, hashes = anchors(np.frombuffer(b"".join(values), np.uint8), length)
            text = np.repeat(np.arange(len(values)), sizes)
            whole = text[:len(places)] == text[length - 1:]
            anchor = hashes[places]
            own = text[:len(places)]
            new = np.diff(anchor, prepend=~anchor[:1]) != 0
            new |= (np.diff(own, prepend=-1) != 0) | (np.diff(whole, prepend=~whole[:1]))
            heads = np.flatnonzero(new)
            times = np.add.reduceat(np.diff(places, prepend=-1) != 0, heads, dtype=np.int64)
            n, good = np.diff(heads, append=len(places)), whole[heads]
            heads, n, times = heads[good], n[good], np.maximum(times[good], 1)
            begins = np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_arrays([
                rows.column("digest").take(pa.array(own[heads])), pa.array(anchor[heads].view(np.int64)),
                pa.array(heads - begins[own[heads]]), pa.array(n), pa.array(times)], ["digest", "anchor", "first", "n", "times"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=SLICE):
            values = utf8(rows.column("text"))
            lists, fields = rows.column("pieces"), rows.column("pieces").flatten()
            owner = np.repeat(np.arange(len(values)), lists.value_lengths().to_numpy())
            anchor, first, n = (fields.field(i).to_numpy() for i in range(3))
            begins = np.cumsum([0] + list(map(len, values)))[:-1]
            data = b"".join(values)
            starts, piece = _spread(begins[owner] + first, n), np.repeat(np.arange(len(n)), n)
            again, one = repeated(np.frombuffer(data, np.uint8), starts, anchor[piece], length)
            done, done_n = _runs(again, piece)
            left, left_n = _runs(~again | one, piece)
            at, of = starts[np.concatenate([done, left])], owner[piece[np.concatenate([done, left])]]
            pieces = [None] * len(done) + [data[a:a + k - 1 + length] for a, k in zip(starts[left].tolist(), left_n.tolist())]
            yield pa.RecordBatch.from_arrays([
                rows.column("digest").take(pa.array(of)), pa.array(at - begins[of]), pa.array(np.concatenate([done_n, left_n])),
                pa.array(anchor[piece[np.concatenate([done, left])]]), pa.array(pieces, pa.binary())], names)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for rows in batches:
            held.append(rows)
            if sum(starts_in(x) for x in held) < SORTED and sum(x.nbytes for x in held) < HELD:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            anchor = table.column("anchor").to_numpy()
            ends = np.flatnonzero(np.diff(anchor)) + 1
            if len(ends):  # the last anchor may go on in the next batch
                yield from sort(table.slice(0, int(ends[-1])))
                held = table.slice(int(ends[-1])).to_batches()
        if held:
            yield from sort(pa.Table.from_batches(held))

    def starts_in(rows: pa.RecordBatch) -> int:
        return int(rows.column("n").to_numpy().sum())

    def sort(table: pa.Table) -> Iterator[pa.RecordBatch]:
        values, anchor = table.column("piece").to_pylist(), table.column("anchor").to_numpy()
        n, first = table.column("n").to_numpy(), table.column("first").to_numpy()
        begins, piece = np.cumsum([0] + list(map(len, values)))[:-1], np.repeat(np.arange(len(n)), n)
        starts = _spread(begins, n)
        again, _ = repeated(np.frombuffer(b"".join(values), np.uint8), starts, anchor[piece], length)
        at, count = _runs(again, piece)
        of = piece[at]
        yield pa.RecordBatch.from_arrays([
            table.column("digest").combine_chunks().take(pa.array(of)), pa.array(first[of] + starts[at] - begins[of]), pa.array(count)],
            ["digest", "first", "n"])

    names = ["digest", "first", "n", "anchor", "piece"]
    long = texts.where(F.octet_length("text") >= length)
    found = store(long.mapInArrow(find, "digest binary, anchor long, first long, n long, times long"), "anchors")
    often = found.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    shared = found.join(often, "anchor", "left_semi").groupBy("digest").agg(
        F.collect_set(F.struct("anchor", "first", "n")).alias("pieces"))
    pieces = store(long.join(shared, "digest").select("digest", "text", "pieces").mapInArrow(
        cut, "digest binary, first long, n long, anchor long, piece binary"), "pieces")
    left, counted = split_crowded(pieces.where("piece IS NOT NULL"), length, CROWDED)
    ranges = left.repartitionByRange("anchor").sortWithinPartitions("anchor")
    return pieces.where("piece IS NULL").select("digest", "first", "n").unionByName(counted).unionByName(
        ranges.mapInArrow(compare, "digest binary, first long, n long"))


@F.pandas_udf(StructType([StructField("bytes", BinaryType()), StructField("n_spans", LongType())]))
def _without(texts: pd.Series, spans: pd.Series, lengths: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found, length in zip(texts, spans, lengths):
        data, ends, parts, at = (text or "").encode(), [], [], 0
        for first, n in sorted((x["first"], x["n"]) for x in found) if found is not None else ():
            if ends and first <= ends[-1][1]:
                ends[-1][1] = max(ends[-1][1], first + n - 1 + length)
            else:
                ends.append([first, first + n - 1 + length])
        for first, last in ends:
            parts.append(data[at:first])
            at = last
        rows.append((b"".join([*parts, data[at:]]), len(ends)))
    return pd.DataFrame(rows, columns=["bytes", "n_spans"])


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """All documents with a column `kept` (in place of any they have): the bytes of the text that stay, and n_spans, how many runs were removed.

    A byte goes if a string of `length` bytes over it also starts anywhere else, in the same text or another; every copy
    goes. Texts are UTF-8, null ones empty, and a cut may split a character.
    """
    limit_batches(documents.sparkSession)
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    spans = repeated_spans(documents.select(digest.alias("digest"), "text"), length)
    spans = store(spans.groupBy("digest").agg(F.collect_set(F.struct("first", "n")).alias("_spans")), "spans").withColumnRenamed("digest", "_digest")
    return documents.join(spans, digest == F.col("_digest"), "left").withColumn(
        "kept", _without("text", "_spans", F.lit(length))).drop("_spans", "_digest")
