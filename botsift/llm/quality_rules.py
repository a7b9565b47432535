"""Quality rules: hard limits on a text's words, then robust outlier detection on its statistics.

Each language and source has its own usual values. They are estimated by the minimum covariance determinant: the mean
and covariance of the three quarters of the documents that lie closest together, found by repeated concentration
steps over all documents. A small group says little about itself, so what is usual in its language, and in turn what is
usual in all documents, always counts as PRIOR documents more: the fewer a group has, the more it is judged by the others.
A document whose transformed statistics lie too far out (Mahalanobis) is rejected.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from botsift.llm.batches import limit_batches
from botsift.llm.storage import store

SPACES, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8: all but a character's first byte
MARKS = b"!?.,;:"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")

CORE = 0.75  # share of a group's documents that the estimate rests on
STEPS = 4  # concentration steps; estimates hardly move after the third
FLOOR = (0.08, 0.035, 0.06, 0.08, 0.12, 0.10)  # least spread of each value, so that mostly constant ones don't reject
LIMIT = 60.0  # squared distance: far beyond what normal values reach in six dimensions (0.999999: 41)
PRIOR = 50  # documents' worth of the language's estimate in that of a source, and of all documents' in that of a language


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_measure((text or "").encode()) for text in texts], columns=STATISTICS)


def _measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    windows, repeated = list(zip(words, words[1:], words[2:])), 0
    if len(set(windows)) < len(windows):
        often, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    count = lambda characters: len(text) - len(text.translate(None, characters))
    return (len(words), len(text.translate(None, SPACES + CONTINUATION)), count(SYMBOLS), len(lines) - len(set(lines)),
            repeated, len(re.findall(rb"[A-Z]|\xc3[\x80-\x9e]", text)), count(MARKS))


def base_failed(s: Column) -> Column:
    return (s.n_words < 50) | (100 * s.n_repeat_words > 50 * s.n_words)


def _values(s: Column) -> list[Column]:
    """Statistics on scales where ordinary documents are spread about evenly, whatever their length."""
    share = lambda n, of: F.sqrt(n / F.greatest(of, F.lit(1)))
    return [F.log(F.greatest(s.word_chars, F.lit(1)) / F.greatest(s.n_words, F.lit(1))), share(s.n_symbols, s.word_chars),
            share(s.n_dup_lines, s.n_words), share(s.n_repeat_words, s.n_words), share(s.n_upper, s.word_chars),
            share(s.n_marks, s.word_chars)]


def _name(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


@F.pandas_udf(StructType([StructField(name, ArrayType(DoubleType())) for name in ("mean", "inverse")]))
def _solve(*levels: pd.Series) -> pd.DataFrame:
    """Mean and inverse covariance from n, sums and products of all documents, the language and the source, in this order.

    The floor keeps every covariance invertible.
    """
    rows = []
    for row in zip(*levels):
        mean, product = 0.0, 0.0
        for n, total, products in zip(row[::3], row[1::3], row[2::3]):
            prior = PRIOR if np.ndim(mean) else 0
            mean = (np.asarray(total) + prior * mean) / (n + prior)
            product = (np.asarray(products) + prior * product) / (n + prior)
        spread = product.reshape(len(mean), -1) - np.outer(mean, mean)
        rows.append((mean.tolist(), np.linalg.inv(spread + np.diag(np.square(FLOOR))).ravel().tolist()))
    return pd.DataFrame(rows, columns=["mean", "inverse"])


def _added(name: str, length: int) -> Column:
    return F.array(*(F.sum(F.col(name)[i]) for i in range(length))).alias(name)


def _distance(values: Column, mean: Column, inverse: Column) -> Column:
    p = len(FLOOR)
    apart = [values[i] - mean[i] for i in range(p)]
    return sum((inverse[i * p + j] * apart[i] * apart[j] * (1 if i == j else 2) for i in range(p) for j in range(i, p)), F.lit(0.0))


def usual_values(documents: DataFrame) -> DataFrame:
    """lang, source, mean and inverse for each group of documents that pass the hard limits."""
    limit_batches(documents.sparkSession)
    stats = text_statistics("text")
    measured = documents.select(_name(documents.lang).alias("lang"), _name(documents.source).alias("source"), stats.alias("s"))
    rows = store(measured.where(~base_failed(F.col("s"))).select("lang", "source", F.array(*_values(F.col("s"))).alias("x")), "values")
    p, group = len(FLOOR), ["lang", "source"]

    def medians(name: str) -> Column:
        return F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in range(p))).alias(name)

    def with_prior(own: str, n: str, prior: Column) -> Column:
        return F.transform(F.arrays_zip(F.col(own).alias("own"), prior.alias("prior")), lambda pair: (
            F.col(n) * pair["own"] + PRIOR * pair["prior"]) / (F.col(n) + PRIOR))

    of_lang = rows.groupBy("lang").agg(F.count("*").alias("n_lang"), medians("own_lang")).withColumn("all", rows.select(medians("all")).scalar())
    start = rows.groupBy(*group).agg(F.count("*").alias("n"), medians("own")).join(of_lang, "lang").withColumn(
        "prior", with_prior("own_lang", "n_lang", F.col("all")))
    usual = store(start.select(
        *group, with_prior("own", "n", F.col("prior")).alias("mean"),
        F.array(*(F.lit(1 / FLOOR[i // p] ** 2 if i % (p + 1) == 0 else 0.0) for i in range(p * p))).alias("inverse")), "usual")
    for _ in range(STEPS):
        far = rows.join(usual, group).select(*group, "x", _distance(F.col("x"), F.col("mean"), F.col("inverse")).alias("far"))
        # Junk that is a source or language of its own is close to itself, but not as close as other documents are to theirs.
        of_lang = far.groupBy("lang").agg(F.percentile_approx("far", CORE).alias("edge_of_lang")).withColumn(
            "edge_of_all", far.select(F.percentile_approx("far", CORE)).scalar())
        edges = far.groupBy(*group).agg(F.percentile_approx("far", CORE).alias("edge_of_source")).join(of_lang, "lang")
        edges = store(edges.select(*group, F.least("edge_of_source", "edge_of_lang", "edge_of_all").alias("edge")), "edges")
        chosen = far.join(edges, group).withColumn("x", F.when(F.col("far") <= F.col("edge"), F.col("x")))
        own = store(chosen.groupBy(*group).agg(
            F.count("x").alias("n"), F.array(*(F.coalesce(F.sum(F.col("x")[i]), F.lit(0.0)) for i in range(p))).alias("sums"),
            F.array(*(F.coalesce(F.sum(F.col("x")[i] * F.col("x")[j]), F.lit(0.0)) for i in range(p) for j in range(p))).alias("products")), "sums")
        adds = F.sum("n").alias("n"), _added("sums", p), _added("products", p * p)
        of_lang = own.groupBy("lang").agg(*adds).select("lang", F.struct("n", "sums", "products").alias("language"))
        everything = own.agg(*adds).select(F.struct("n", "sums", "products")).scalar()
        levels = own.join(of_lang, "lang").withColumn("everything", everything)
        usual = store(levels.select(*group, _solve(*(f"{level}{name}" for level in ("everything.", "language.", "") for name in (
            "n", "sums", "products"))).alias("fit")).select(*group, "fit.*"), "usual")
    return usual


def judge(documents: DataFrame, usual: DataFrame | None = None) -> DataFrame:
    """All documents with a column `verdict` (in place of any they have): the statistics, base_failed, distance and kept.

    Null and empty texts have no words and fail. A null language or source counts as a group of its own. Groups that `usual`
    doesn't know have a null distance, and their documents are kept unless they fail the limits.
    """
    limit_batches(documents.sparkSession)
    usual = usual_values(documents) if usual is None else usual
    own = usual.select(*(F.col(c).alias(f"_own_{c}") for c in ("lang", "source", "mean", "inverse")))
    columns, s = [f"`{name}`" for name in documents.columns if name != "verdict"], F.col("_stats")
    marked = documents.withColumn("_stats", text_statistics("text")).join(
        own, (_name(F.col("lang")) == F.col("_own_lang")) & (_name(F.col("source")) == F.col("_own_source")), "left")
    far = _distance(F.array(*_values(s)), F.col("_own_mean"), F.col("_own_inverse"))
    return marked.select(*columns, F.struct(
        "_stats.*", base_failed(s).alias("base_failed"), far.alias("distance"),
        (~base_failed(s) & F.coalesce(far <= LIMIT, F.lit(True))).alias("kept")).alias("verdict"))
