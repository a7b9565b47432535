"""Shards of nearly equal size, cut from the records in key order at sampled splitters.

Keys are drawn with a chance in proportion to their records' size, so the quantiles of the sample cut the records into
ranges of about equal size. A range that turns out too large is sampled again on its own and cut further. Running sums
within the ranges then give each record its exact place among all bytes, which decides its shard.

Records that fill a noticeable part of a shard can't be cut in order without leaving shards uneven. There are few of them,
whatever the number of records: they are dealt first, largest first, always to the emptiest shard, and the others
fill the shards up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.llm.storage import store

LARGE = 64  # a record over this part of a shard is dealt singly, so there are at most shards * LARGE of them
RANGES = 4  # ranges of a shard, at least
RANGE_BYTES = 1 << 29  # aimed at; one task holds and sorts a range
RECORD_BYTES = 64  # what a record takes beside its content
DRAWS = 32  # sampled keys for each range
MOST_CUTS = 1_024  # that one range gets at once


def into_shards(records: DataFrame, key: str, size: Column, shards: int) -> DataFrame:
    """Add `size` (long), `shard` (from 0) and `slot` (place in the shard, from 0 without gaps) to all records.

    A shard's records come in order of `key`, nulls first, behind the large ones. Sizes of shards differ by about 1/LARGE
    at most, unless a single record is larger than a shard. Records with equal keys may go to different shards; repeated
    ones are placed one by one. `size` must be positive. Input columns with the names of added ones are replaced, and
    an empty table stays empty.
    """
    added = ("size", "shard", "slot")
    columns = [F.col(f"`{name}`") for name in records.columns if name not in added]
    records = store(records.select(
        F.struct(*columns).alias("record"), F.struct(F.col(f"`{key}`").alias("key"), F.monotonically_increasing_id().alias("row")).alias("at"),
        size.cast("long").alias("size"), F.lit(0).cast("long").alias("range")), "records")
    large = _deal_large(records, shards)
    filling = F.when(F.col("large_row").isNull(), F.col("size")).otherwise(0)
    records = records.join(F.broadcast(large), F.col("at.row") == F.col("large_row"), "left").withColumn("filling", filling)

    ranged = _in_ranges(records, _cuts(records, shards))
    sums = ranged.groupBy("range").agg(F.sum("filling").alias("filled"), F.count_if(F.col("filling") > 0).alias("records"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sums = store(sums.select("range", *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in ("filled", "records"))), "ranges")

    levels = _levels(large, records, shards)
    upto = F.array(*(F.lit(row.upto) for row in levels.orderBy("shard").collect()))  # one number per shard
    in_range = Window.partitionBy("range").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("filled_before") + F.sum("filling").over(in_range) - F.col("filling") / 2
    placed = (ranged.join(sums, "range")
              .withColumn("middle", middle)
              .withColumn("number", F.col("records_before") + F.count_if(F.col("filling") > 0).over(in_range))
              .withColumn("shard", F.coalesce("large_shard", F.least(_place(F.col("middle"), upto), F.lit(shards - 1)))))
    first = placed.where("filling > 0").groupBy("shard").agg(F.min("number").alias("first"))
    first = store(levels.select("shard", "n_large").join(first, "shard", "left"), "first-slots")
    slot = F.coalesce("large_slot", F.col("n_large") + F.col("number") - F.col("first"))
    return placed.join(F.broadcast(first), "shard").select("record.*", "size", F.col("shard").cast("int"), slot.cast("long").alias("slot"))


def _deal_large(records: DataFrame, shards: int) -> DataFrame:
    """large_row, large_size, large_shard and large_slot of the records that are dealt singly."""
    bar = records.select(F.sum("size") / (shards * LARGE)).scalar()
    large = records.where(F.col("size") > bar).select(F.struct((-F.col("size")).alias("order"), F.col("at.row").alias("row")).alias("x"))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("chosen"))

    def deal(so_far: Column, record: Column) -> Column:
        emptiest = F.array_position(so_far["loads"], F.array_min(so_far["loads"])).cast("int") - 1
        loads = F.transform(so_far["loads"], lambda load, i: F.when(i == emptiest, load - record["order"]).otherwise(load))
        return F.struct(loads.alias("loads"), F.concat(so_far["chosen"], F.array(emptiest)).alias("chosen"))

    dealt = large.agg(F.array_sort(F.collect_list("x")).alias("x")).select("x", F.aggregate("x", start, deal)["chosen"].alias("chosen"))
    each = dealt.select(F.inline(F.arrays_zip("x", "chosen"))).select(
        F.col("x.row").alias("large_row"), (-F.col("x.order")).alias("large_size"), F.col("chosen").alias("large_shard"))
    slot = F.row_number().over(Window.partitionBy("large_shard").orderBy("large_row")) - 1
    return store(each.withColumn("large_slot", slot), "large-records")


def _levels(large: DataFrame, records: DataFrame, shards: int) -> DataFrame:
    """shard, n_large and upto: where the shard ends among the other records' bytes, so that all shards are filled to one level."""
    loads = large.sparkSession.range(shards).join(large, F.col("id") == F.col("large_shard"), "left").groupBy(
        F.col("id").alias("shard")).agg(F.coalesce(F.sum("large_size"), F.lit(0)).alias("load"), F.count("large_size").alias("n_large"))
    emptiest = Window.orderBy("load", "shard").rowsBetween(Window.unboundedPreceding, 0)  # one row per shard
    rest = F.coalesce(records.select(F.sum("filling")).scalar(), F.lit(0))
    level = (rest + F.sum("load").over(emptiest)) / F.count("*").over(emptiest)
    room = F.greatest(F.min("level").over(Window.partitionBy()) - F.col("load"), F.lit(0.0))
    return store(loads.withColumn("level", level).withColumn("room", room).select(
        "shard", "n_large", F.sum("room").over(Window.orderBy("shard")).alias("upto")), "levels")


def _in_ranges(records: DataFrame, cuts: list[DataFrame]) -> DataFrame:
    """Number the records' ranges in key order; each table of cuts divides ranges of the one before it."""
    for divided in cuts:
        place = F.coalesce(_place(F.col("at"), F.col("cuts")), F.lit(0))
        records = records.join(F.broadcast(divided), "range", "left").withColumn("range", F.col("range") * 2 * MOST_CUTS + place).drop("cuts")
    return records


def _cuts(records: DataFrame, shards: int) -> list[DataFrame]:
    """Tables of range and cuts, the ordered keys at which its parts begin. They hold a key for each range of RANGE_BYTES."""
    weighed = records.select("at", "range", (F.col("filling") + RECORD_BYTES).alias("weight"))
    aim = F.least(F.lit(RANGE_BYTES), weighed.select(F.sum("weight") / (shards * RANGES)).scalar())
    found: list[DataFrame] = []
    while True:
        ranged = _in_ranges(weighed, found)
        total = ranged.groupBy("range").agg(F.sum("weight").alias("total"), F.max("weight").alias("most"))
        overfull = store(total.where(F.col("total") - F.col("most") > 2 * aim).select(
            "range", "total", F.least(F.ceil(F.col("total") / aim), F.lit(MOST_CUTS)).alias("parts")), "overfull")
        if overfull.isEmpty():
            return found
        chance = F.col("weight") * DRAWS * F.col("parts") / F.col("total")
        draws = F.floor(chance + F.pmod(F.xxhash64("at.row", F.lit(len(found))), F.lit(1 << 20)) / (1 << 20))
        sample = ranged.join(F.broadcast(overfull), "range").withColumn("draws", draws).where("draws > 0")
        upto = F.sum("draws").over(Window.partitionBy("range").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
        quantile = F.floor(F.col("upto") / DRAWS) > F.floor((F.col("upto") - F.col("draws")) / DRAWS)
        found.append(store(sample.withColumn("upto", upto).where(quantile).groupBy("range").agg(
            F.array_sort(F.collect_list("at")).alias("cuts")), "cuts"))


def _place(value: Column, ordered: Column) -> Column:
    """How many values of an ordered array are at most `value`, by bisection."""
    steps = F.sequence(F.lit(30), F.lit(0), F.lit(-1))

    def halve(low: Column, power: Column) -> Column:
        high = low + F.call_function("shiftleft", F.lit(1), power)
        return F.when((high <= F.size(ordered)) & (F.get(ordered, high - 1) <= value), high).otherwise(low)

    return F.aggregate(steps, F.lit(0), halve)
