"""Token ids on disk: one compressed frame per document, with a dictionary that all frames share.

A folder of token files holds ``dictionary.zstd``, ``manifest.json`` and the files that the manifest lists, in
ascending order of their documents. A file is

    frames   each document's ids, little-endian, compressed on their own
    index    document ids (int64), 1 where the document id is null (uint8), token counts and frame ends (uint64)
    footer   MAGIC, the dictionary's hash (XXH64), bytes per id, number of documents, start of the index

so one short document costs a read of the index and of a single frame.
"""

from __future__ import annotations

import functools
import json
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.batches import limit_batches, text_slices, utf8
from botsift.llm.tokens import ID_BYTES, encoder
from botsift.scratch import open_folder

MAGIC = b"TOKFILE1"
FOOTER = struct.Struct("<8sQIQQ")
DICTIONARY_BYTES = 112_640
SAMPLED_DOCUMENTS = 2_000  # the dictionary is trained on about so many documents
SAMPLE_BYTES = 8_192  # and on so much of each: it only helps a frame's beginning
LEVEL = 3


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode `text` of every document, append `end_id` and write the files in ascending order of `doc_id`.

    A null text is empty, null ids come first, and rows that repeat an id are all written. An empty table gives a
    manifest without files. `tokenizer` is a file of the tokenizers library.
    """
    limit_batches(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    width = 2 if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    dictionary = _train(documents, tokenizer, width)
    files, path = open_folder(folder)
    files.create_dir(path)
    with files.open_output_stream(f"{path}/dictionary.zstd") as out:
        out.write(dictionary)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{task.partitionId():06d}.tokens"
        written = _write_file(batches, folder, name, f"{name}.{task.taskAttemptId()}", dictionary, tokenizer, end_id, width)
        if written:
            yield pa.RecordBatch.from_pylist([{"file": name, "documents": written[0], "tokens": written[1]}])

    ordered = documents.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    rows = ordered.mapInArrow(write, "file string, documents long, tokens long").collect()  # one row for each file
    with files.open_output_stream(f"{path}/manifest.json") as out:
        out.write(json.dumps({"files": sorted(map(list, rows))}).encode())


def _train(documents: DataFrame, tokenizer: str, width: int) -> bytes:
    """A dictionary from the serialized ids of a bounded sample; plain sample bytes where there is too little to train on."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, documents.count()))

    def serialized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            ids = encoder(tokenizer).encode(utf8(rows.column("text")))
            yield pa.RecordBatch.from_pydict({"ids": [_narrow(x[:SAMPLE_BYTES * ID_BYTES // width], width) for x in ids]})

    rows = documents.select("text").sample(share, seed=7).mapInArrow(serialized, "ids binary").collect()
    samples = [bytes(row.ids) for row in rows if row.ids]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _narrow(ids: bytes, width: int) -> bytes:
    return ids if width == ID_BYTES else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def _write_file(batches, folder, name, draft, dictionary, tokenizer, end_id, width) -> tuple[int, int] | None:
    """Write one task's documents; the file gets its name when it is whole, so a repeated task does no harm."""
    files, path = open_folder(folder)
    shared = zstandard.ZstdCompressionDict(dictionary)
    pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared).compress
    end = end_id.to_bytes(ID_BYTES, "little")
    doc_ids, nulls, counts, ends, at = [], [], [], [], 0
    out = None
    for rows in text_slices(batches):
        out = out or files.open_output_stream(f"{path}/{draft}")
        for ids in encoder(tokenizer).encode(utf8(rows.column("text"))):
            frame = pack(_narrow(ids + end, width))
            out.write(frame)
            at += len(frame)
            counts.append(len(ids) // ID_BYTES + 1)
            ends.append(at)
        column = rows.column("doc_id").cast(pa.int64())
        doc_ids.append(column.fill_null(0).to_numpy())
        nulls.append(column.is_null().to_numpy(zero_copy_only=False))
    if out is None:
        return None
    out.write(np.concatenate(doc_ids).astype("<i8").tobytes() + np.concatenate(nulls).astype("u1").tobytes())
    out.write(np.asarray(counts, "<u8").tobytes() + np.asarray(ends, "<u8").tobytes())
    out.write(FOOTER.pack(MAGIC, xxhash.xxh64_intdigest(dictionary), width, len(ends), at))
    out.close()
    files.move(f"{path}/{draft}", f"{path}/{name}")
    return len(ends), sum(counts)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, folder: str, name: str):
        files, path = open_folder(folder)
        dictionary = _dictionary(folder)
        self.file = files.open_input_file(f"{path}/{name}")
        size = self.file.size()
        magic, key, self.width, n, index = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC or key != xxhash.xxh64_intdigest(dictionary):
            raise ValueError(f"{name} was not written with the dictionary in {folder}")
        raw = self.file.read_at(size - FOOTER.size - index, index)
        self.doc_ids = np.frombuffer(raw, "<i8", n)
        self.nulls = np.frombuffer(raw, "?", n, 8 * n)
        self.counts = np.frombuffer(raw, "<u8", n, 9 * n).astype(np.int64)
        self.ends = np.concatenate([[0], np.frombuffer(raw, "<u8", n, 17 * n).astype(np.int64)])
        self.unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress

    def ids(self, first: int, last: int) -> Iterator[np.ndarray]:
        """The ids of documents first to last - 1, from one read of their frames."""
        start = int(self.ends[first])
        raw = self.file.read_at(int(self.ends[last]) - start, start)
        for a, b in zip(self.ends[first:last] - start, self.ends[first + 1:last + 1] - start):
            yield np.frombuffer(self.unpack(raw[a:b]), f"<u{self.width}")


@functools.lru_cache(maxsize=4)
def _dictionary(folder: str) -> bytes:
    files, path = open_folder(folder)
    with files.open_input_file(f"{path}/dictionary.zstd") as file:
        return file.read()


def _manifest(folder: str) -> list[list]:
    files, path = open_folder(folder)
    with files.open_input_file(f"{path}/manifest.json") as file:
        return json.loads(file.read())["files"]


def read_document(folder: str, doc_id: int) -> np.ndarray | None:
    """One document's ids (any one's, if the id repeats), or None. Reads indexes by bisection and then one frame."""
    names = [name for name, *_ in _manifest(folder)]
    low, high = 0, len(names)
    while low < high:
        file = TokenFile(folder, names[middle := (low + high) // 2])
        known = int(file.nulls.sum())  # null ids come first
        place = known + int(np.searchsorted(file.doc_ids[known:], doc_id))
        if place < len(file.doc_ids) and file.doc_ids[place] == doc_id:
            return next(file.ids(place, place + 1))
        low, high = (middle + 1, high) if place == len(file.doc_ids) else (low, middle)
    return None


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: doc_id, start (ids of all documents before it) and ids, little-endian as uint32."""
    files = _manifest(folder)
    starts = np.cumsum([0] + [tokens for *_, tokens in files]).tolist()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            file, at = TokenFile(folder, files[number][0]), starts[number]
            first = 0
            while first < len(file.counts):  # about 4 MB of ids at a time
                last = max(first + 1, int(np.searchsorted(np.cumsum(file.counts[first:]), 1 << 20)) + first)
                counts = file.counts[first:last]
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.doc_ids[first:last], pa.int64(), mask=file.nulls[first:last]),
                    pa.array(at + np.cumsum(counts) - counts, pa.int64()),
                    pa.array([ids.astype("<u4").tobytes() for ids in file.ids(first, last)], pa.binary()),
                ], ["doc_id", "start", "ids"])
                at, first = at + int(counts.sum()), last

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(read, "doc_id long, start long, ids binary")
