"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed looks at a few neighbouring words through a fixed mask and ignores the masked-out ones, so a changed word hides
a passage only from the masks that look at it. Where a seed of a document also occurs in a benchmark item, the item is
laid over the document at that place and compared word by word. Words from several such overlays add up, so added or
dropped words don't hide the rest. An item counts as contained when at least `similarity` of its words are there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from botsift.llm.batches import limit_batches, text_slices, utf8

MASKS = ("11111", "1101101", "1011011", "110010011", "1010111")  # each looks at five words
SHORT = ("1", "11", "111", "1111")  # for items of just so many words, all of which have to be there
SIMILARITY = 0.8
ITEMS_AT_ONCE = 20_000  # benchmark items that a pass over the documents looks for
RUN = 3  # words that have to agree in a row to count in an overlay
PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))
FILTER_BITS = 24

_spread = np.random.default_rng(7).integers(1, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: bytes) -> list[bytes]:
    return text.decode().lower().encode().translate(PLAIN).split()


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of what the mask shows at each place; words are numbers."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for place, shown in enumerate(mask):
        if shown == "1":
            out = (out ^ (words[place:place + n] * _spread[place])) * _spread[-1]
            out ^= out >> np.uint64(29)
    return out


class Items:
    """A bounded block of benchmark items, indexed by their seeds."""

    def __init__(self, ids: list, texts: list[bytes]):
        self.ids, split = ids, [words_of(text) for text in texts]
        self.known = {word: n for n, word in enumerate(dict.fromkeys(word for words in split for word in words), 1)}
        self.words = [np.array([self.known[word] for word in words], np.uint64) for words in split]
        seeds, items, places = [], [], []
        lengths = {len(words) for words in self.words}
        self.masks = [(n, mask) for n, mask in enumerate(MASKS + SHORT) if mask in MASKS or len(mask) in lengths]
        for mask_number, mask in self.masks:
            for item, words in enumerate(self.words):
                if mask in SHORT and len(words) != len(mask):
                    continue
                own = _seeds(words, mask)
                seeds.append(own ^ np.uint64(mask_number))
                items.append(np.full(len(own), item))
                places.append(np.arange(len(own)))
        seeds = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.items = np.concatenate([np.zeros(0, np.int64), *items])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *places])[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.seeds >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(item, where in the words it would begin) of all seeds that agree."""
        found = []
        for number, mask in self.masks:
            seeds = _seeds(words, mask) ^ np.uint64(number)
            at = np.flatnonzero(self.filter[seeds >> np.uint64(64 - FILTER_BITS)])
            first, last = (np.searchsorted(self.seeds, seeds[at], side) for side in ("left", "right"))
            counts = last - first
            entry = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            found.append(np.column_stack([self.items[entry], np.repeat(at, counts) - self.places[entry]]))
        return set(map(tuple, np.unique(np.concatenate(found), axis=0).tolist()))

    def contained(self, words: np.ndarray, similarity: float) -> Iterator[tuple[int, float, int, int]]:
        """Item, share of its words and the span of words, for each item that the document contains."""
        overlays: dict[int, list[int]] = {}
        for item, begin in sorted(self.hits(words)):
            overlays.setdefault(item, []).append(begin)
        for item, begins in overlays.items():
            own = self.words[item]
            n = len(own)
            for near in np.split(np.array(begins), np.flatnonzero(np.diff(begins) > n // 4 + 1) + 1):  # each copy on its own
                agreed, first, last = np.zeros(n, bool), len(words), 0
                for begin in near.tolist():
                    a, b = max(0, -begin), min(n, len(words) - begin)
                    same = np.zeros(n, bool)
                    same[a:b] = own[a:b] == words[begin + a:begin + b]
                    if len(near) > 1:  # chance agreement of single words doesn't count
                        edge = np.flatnonzero(np.diff(np.concatenate([[0], same.view(np.int8), [0]])))
                        for x, y in zip(edge[::2], edge[1::2]):
                            if y - x < RUN:
                                same[x:y] = same.sum() >= similarity * n
                    if same.any():
                        places = np.flatnonzero(same)
                        first, last = min(first, begin + int(places[0])), max(last, begin + int(places[-1]) + 1)
                    agreed |= same
                if agreed.sum() >= similarity * n:
                    yield item, float(agreed.sum() / n), first, last


def contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, text_hash (XXH64, seed 42), item_id, similarity, first_word and last_word of every benchmark item in a document.

    Words are runs of letters and digits, in lower case. Items of fewer than five words have to be there word for word;
    those without a word, and null texts, match nothing. A document that contains an item several times has several rows. The benchmark
    is looked for in blocks of at most ITEMS_AT_ONCE items, with a pass over the documents for each.
    """
    session = documents.sparkSession
    limit_batches(session)
    kinds = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, text_hash long, item_id {kinds[1]}, similarity double, first_word long, last_word long"
    hashed = documents.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    result = session.createDataFrame([], schema)
    blocks = max(1, -(-benchmark.count() // (ITEMS_AT_ONCE // 2)))  # a hash fills them unevenly
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        items = session.sparkContext.broadcast(Items([row[0] for row in rows], [(row[1] or "").encode() for row in rows]))

        def search(batches: Iterable[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            known, names = items.value, [field.split()[0] for field in schema.split(", ")]
            for rows in text_slices(batches):
                found = [[] for _ in range(5)]
                for row, text in enumerate(utf8(rows.column("text"))):
                    words = np.array([known.known.get(word, 0) for word in words_of(text)], np.uint64)
                    for item, *values in known.contained(words, similarity):
                        for column, value in zip(found, (row, known.ids[item], *values)):
                            column.append(value)
                if found[0]:
                    parents = pa.array(found[0])
                    yield pa.RecordBatch.from_arrays([
                        rows.column("doc_id").take(parents), rows.column("text_hash").take(parents), pa.array(found[1], item_type),
                        *map(pa.array, found[2:])], names)
        result = result.union(hashed.mapInArrow(search, schema))
    return result


def without_benchmark(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    bad = contaminated(documents, benchmark, similarity).select(
        F.col("doc_id").alias("_bad_id"), F.col("text_hash").alias("_bad_hash")).distinct()
    same = documents.doc_id.eqNullSafe(F.col("_bad_id")) & (
        F.xxhash64(F.coalesce(documents.text, F.lit(""))) == F.col("_bad_hash"))
    return documents.join(bad, same, "left_anti")
