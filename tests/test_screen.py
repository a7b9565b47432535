"""The Bloom filter passes every key, few other values, and leaves labels as they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from botsift.config import RUNNING, WINDOWED
from botsift.operators import replay as RP
from botsift.operators.registry import scan_running, scan_windowed
from botsift.operators.screen import bloom_filter
from botsift.sources.tables import click_events, registry_entries


@pytest.mark.parametrize("n", [0, 1, 5_000])
def test_all_keys_and_few_others_pass(spark, n):
    values = spark.range(20_000).select(F.concat(F.lit("10.0."), F.col("id").cast("string")).alias("ip"), (F.col("id") < n).alias("known"))
    keys = values.where("known").select("ip").union(spark.createDataFrame([(None,)], "ip string"))
    tested = values.union(spark.createDataFrame([(None, False)], "ip string, known boolean")).select("ip", "known", bloom_filter(keys)(F.col("ip")).alias("passes"))
    assert tested.where("known AND NOT passes").isEmpty() and tested.where("passes IS NULL OR (ip IS NULL AND passes)").isEmpty()
    assert tested.where("NOT known AND passes").count() <= 0.01 * 20_000


@pytest.mark.parametrize("cfg", [WINDOWED, RUNNING], ids=["windowed", "running"])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_screened_labels_are_the_same(spark, data_dir, tables, cfg):
    folder = f"{data_dir}/{tables}"
    start = (scan_running if cfg is RUNNING else scan_windowed)(registry_entries(spark, folder))
    parts = RP.prepare(RP.with_batches(click_events(spark, folder), "received_at"), start, cfg)
    screened, plain = RP.label_rows(parts, screened=True), RP.label_rows(parts)
    assert screened.exceptAll(plain.select(screened.columns)).isEmpty() and screened.count() == plain.count()
    assert not screened.where("is_bot").isEmpty()
