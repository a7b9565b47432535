"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last return documents with the columns they came
with; between stages the documents are written to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm import decontamination, packing, quality_rules, repeats, simhash
from botsift.llm.queries import SEQUENCE_TOKENS, TEXT_END, tokenizer_file
from botsift.llm.storage import store
from botsift.sources.tables import read_table

USED = ("doc_id", "text", "lang", "source")


def _apart(docs: DataFrame) -> DataFrame:
    """The columns that operators use; the others go into one, where their names can't clash with an operator's."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in USED]
    return docs.select(*USED, (F.struct(*others) if others else F.lit(None)).alias("_others"))


def _together(docs: DataFrame, like: DataFrame) -> DataFrame:
    return docs.select(*(F.col(name if name in USED else f"_others.`{name}`").alias(name) for name in like.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _together(quality_rules.judge(_apart(docs)).where("verdict.kept"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicate_groups(docs, words=3, distance=2)
    return _together(simhash.one_of_each_group(_apart(docs), groups), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 200 bytes that occur twice or more out of the texts; drop texts of which no word is left."""
    kept = repeats.without_repeats(_apart(docs))
    # A cut may leave part of a character, which becomes U+FFFD and goes too.
    text = F.replace(F.make_valid_utf8(F.col("kept.bytes").cast("string")), F.lit("�"), F.lit(""))
    cut = F.col("kept.n_spans") > 0
    kept = kept.withColumn("text", F.when(cut, text).otherwise(F.col("text"))).where(~cut | F.col("text").rlike(r"\S"))
    kept = _together(kept, docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _together(decontamination.without_benchmark(_apart(docs), read_table(spark, folder, "benchmark")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every piece of every document and its place in sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_file(), TEXT_END, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents table in a folder through all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
