"""A Bloom filter of keys as a column expression, to keep rows that can't match out of a join's shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
HASHES = 3
WORD = 64
MOST_WORDS = 1 << 21  # 16 MB that every task holds; with more keys, more rows pass without a match


def bloom_filter(keys: DataFrame) -> Callable[[Column], Column]:
    """A test of a value of the same type as the only column of `keys`: true for every key, and for few other values.

    It is false for null. The filter is built by aggregation and reaches tasks as one value, so nothing is collected.
    """
    key = F.col(keys.columns[0])
    n = keys.select(F.approx_count_distinct(key)).first()[0]
    words = min(MOST_WORDS, 1 << max(4, (n * BITS_PER_KEY // WORD).bit_length()))

    def places(value: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(value, F.lit(seed)), F.lit(words * WORD)) for seed in range(HASHES)]

    bits = keys.where(key.isNotNull()).select(F.explode(F.array(*places(key))).alias("bit"))
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("bit", F.lit(WORD)).cast("int"))
    filled = bits.groupBy((F.col("bit") / WORD).cast("int").alias("word")).agg(F.bit_or(one).alias("bits"))
    every = keys.sparkSession.range(words).join(filled, F.col("id") == F.col("word"), "left")
    table = every.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))))["bits"].alias("bits")).scalar()

    def passes(value: Column) -> Column:
        found = F.lit(True)
        for place in places(value):
            found &= F.call_function("bit_get", F.get(table, (place / WORD).cast("int")), F.pmod(place, F.lit(WORD)).cast("int")) == 1
        return value.isNotNull() & found
    return passes
