"""Corpus jobs over the stored tables: each reads its whole table in a folder and returns one row per result."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm import (
    centroids, decontamination, main_text, packing, passages, quality_rules, repeats, shards, simhash, token_files, toxicity)
from botsift.llm.storage import store
from botsift.scratch import new_path
from botsift.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SHARDS = 16
TEXT_END, FILE_END = 0, 2  # ids that end a document in packed sequences and in token files


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", ("doc_id", "text"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and digest what reading them gives: start, tokens and CRC-32 of each."""
    files = new_path(spark, "token-files")
    token_files.write_token_files(documents_of(spark, folder), files, tokenizer_file(), FILE_END)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows.column("ids").to_pylist()
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("start"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(map(zlib.crc32, ids), pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_token_files(spark, files).mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: the place and CRC-32 of every piece."""
    pieces = packing.token_pieces(documents_of(spark, folder), tokenizer_file(), TEXT_END, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id that links of at most 2 bits lead to."""
    groups = simhash.near_duplicate_groups(documents_of(spark, folder), words=3, distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word statistics and whether the quality rules keep it."""
    verdicts = quality_rules.judge(read_table(spark, folder, "documents", ("doc_id", "text", "lang", "source")))
    return verdicts.select("doc_id", *(f"verdict.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from two thirds of the labels; `held_out` marks the last third."""
    def third(doc_id):
        return F.crc32(doc_id.cast("string").cast("binary")) % 3

    documents = documents_of(spark, folder)
    model = passages.fit_quality(documents, read_table(spark, folder, "labels"), third(F.col("labelled_id")) != 1)
    return passages.quality_scores(documents, model).select(
        "doc_id", (third(F.col("doc_id")) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity of toxic language."""
    documents = documents_of(spark, folder)
    return toxicity.severity(documents, toxicity.fit_severity(documents, read_table(spark, folder, "labels")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of its words found there."""
    found = decontamination.contaminated(documents_of(spark, folder), read_table(spark, folder, "benchmark"))
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.count("*").alias("places"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    texts = main_text.main_text(read_table(spark, folder, "pages", ("page_id", "url", "html")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when strings of 200 bytes that occur twice are removed."""
    kept = repeats.without_repeats(documents_of(spark, folder))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return kept.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept.bytes")).alias("n_removed"),
                       "kept.n_spans", F.sha2("kept.bytes", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Lay all documents out in 16 shards of equal bytes, a byte being added to each text, and digest what lies where."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    placed = shards.into_shards(documents_of(spark, folder), "doc_id", size, SHARDS)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable embedding, how far it is from the centroid, and how tight the clusters are."""
    vectors = read_table(spark, folder, "embeddings", ("vec_id", "embedding"))
    start = F.sha2(F.concat(F.lit("3:"), F.col("key").cast("string")).cast("binary"), 256)
    members, found = centroids.cluster(vectors, "vec_id", "embedding", start)
    members = store(members, "members")
    digests = [(number, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for number, row in enumerate(found.tolist())]
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(
        spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return members.join(inertia, "cluster").select(
        F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", members.select(F.sum("distance")).scalar().alias("inertia"), "centroid_sha256")
