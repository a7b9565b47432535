"""Token counts of documents in flat token files, which hold ids and nothing else.

Such files have no index: a document ends where the end-of-document id stands. Blocks of a file are searched
independently, and a prefix scan over their summaries stitches the documents that cross block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsift.llm.storage import store
from botsift.scratch import open_folder

BLOCK_IDS = 4 << 20


def document_lengths(spark: SparkSession, folder: str, end_id: int, id_bytes: int = 4,
                     block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per document: file, document (from 0 in its file), start (in ids) and n_tokens, end id included.

    Reads every `*.bin` file of the folder as little-endian unsigned ids. Ids after a file's last end id are a
    document without an end. Empty files have no documents; neighbouring end ids make documents of one token.
    A file whose size isn't a multiple of `id_bytes` raises an error.
    """
    files, path = open_folder(folder)
    found = sorted((x.base_name, x.size) for x in files.get_file_info(fs.FileSelector(path)) if x.base_name.endswith(".bin"))
    if broken := [name for name, size in found if size % id_bytes]:
        raise ValueError(f"not whole ids of {id_bytes} bytes: {', '.join(broken[:5])}")
    blocks = np.cumsum([0] + [-(-size // (id_bytes * block_ids)) for _, size in found])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            at = int(np.searchsorted(blocks, number, side="right")) - 1
            name, size = found[at]
            block = number - int(blocks[at])
            first = block * block_ids
            n = min(block_ids, size // id_bytes - first)
            with files.open_input_file(f"{path}/{name}") as file:
                ids = np.frombuffer(file.read_at(n * id_bytes, first * id_bytes), f"<u{id_bytes}")
            ends = first + np.flatnonzero(ids == end_id) + 1
            if first + n == size // id_bytes and (not len(ends) or ends[-1] < first + n):
                ends = np.append(ends, first + n)  # the file's last document may lack its end
            yield pa.RecordBatch.from_pydict(
                {"file": [name], "block": [block], "ends": pa.array([ends.astype(np.int64)], pa.list_(pa.int64()))},
                schema=pa.schema([("file", pa.string()), ("block", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    n = int(blocks[-1])
    found_ends = store(spark.range(0, n, 1, max(1, min(n, 100_000))).mapInArrow(
        search, "file string, block long, ends array<long>").where(F.size("ends") > 0), "document-ends")
    # Only a count and the last end of each block go through the scan.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitches = found_ends.select("file", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last")).select(
        "file", "block", F.coalesce(F.max("last").over(before), F.lit(0)).alias("open_since"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    each = found_ends.join(stitches, ["file", "block"]).select("file", "ends", "open_since", "earlier", F.posexplode("ends").alias("place", "end"))
    start = F.when(F.col("place") == 0, F.col("open_since")).otherwise(F.get("ends", F.col("place") - 1))
    return each.select("file", (F.col("earlier") + F.col("place")).alias("document"), start.alias("start"),
                       (F.col("end") - start).alias("n_tokens"))
