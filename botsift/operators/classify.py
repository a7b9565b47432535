"""A per-IP bot classifier trained on stored flags, to back or replace the fixed threshold.

Each IP becomes one feature row built by aggregates over its events (volume,
burstiness, window peaks, action mix, category spread).  The label is
whether any of its stored events was flagged.  Training and scoring use
Spark ML, so both run distributed over the per-IP table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions.timecols import epoch_seconds, floor_to

FEATURES = (
    "log_events",  # log(1 + events)
    "log_peak_window",  # log(1 + highest events in one 10 s window)
    "log_peak_second",  # log(1 + highest events in one second)
    "events_per_window",  # mean events per active 10 s window
    "log_active_windows",  # log(1 + active 10 s windows)
    "click_share",  # share of events whose action is a click
    "category_spread",  # distinct categories / events
)


def ip_features(events: DataFrame, window_s: int = 10) -> DataFrame:
    """One feature row per IP from events with ``ip``, ``unix_time``, ``type``, ``category_id``.

    Aggregation runs in two steps (per IP and second, then per IP) so a
    busy IP is reduced to at most one row per second before its final group.
    """
    t = epoch_seconds("unix_time")
    action = F.lower(F.trim(F.col("type")))
    per_second = (events.filter(F.col("ip").isNotNull() & F.col("unix_time").isNotNull())
                  .groupBy("ip", t.alias("t")).agg(
                      F.count(F.lit(1)).alias("n"),
                      F.count(F.when(action == "click", F.lit(1))).alias("clicks"),
                      F.collect_set("category_id").alias("cats")))
    per_window = per_second.groupBy("ip", floor_to(F.col("t"), window_s).alias("ws")).agg(
        F.sum("n").alias("n"), F.max("n").alias("peak_second"), F.sum("clicks").alias("clicks"),
        F.array_distinct(F.flatten(F.collect_list("cats"))).alias("cats"))
    per_ip = per_window.groupBy("ip").agg(
        F.sum("n").alias("events"), F.max("n").alias("peak_window"), F.max("peak_second").alias("peak_second"),
        F.count(F.lit(1)).alias("active_windows"), F.sum("clicks").alias("clicks"),
        F.size(F.array_distinct(F.flatten(F.collect_list("cats")))).alias("categories"))
    return per_ip.select(
        "ip", "events", "peak_window",
        F.log1p("events").alias("log_events"),
        F.log1p("peak_window").alias("log_peak_window"),
        F.log1p("peak_second").alias("log_peak_second"),
        (F.col("events") / F.col("active_windows")).alias("events_per_window"),
        F.log1p("active_windows").alias("log_active_windows"),
        (F.col("clicks") / F.col("events")).alias("click_share"),
        (F.col("categories") / F.col("events")).alias("category_spread"))


def ip_labels(labelled: DataFrame) -> DataFrame:
    """Whether any stored event of the IP was flagged, as a 0/1 label."""
    return labelled.groupBy("ip").agg(F.max(F.col("is_bot").cast("double")).alias("label"))


def training_set(labelled: DataFrame) -> DataFrame:
    return ip_features(labelled).join(ip_labels(labelled), "ip", "inner")


def holdout_split(rows: DataFrame, test_share: float = 0.2):
    """Deterministic split by a hash of the IP, so a rerun trains on the same rows."""
    bucket = F.pmod(F.xxhash64("ip"), F.lit(1000)) < F.lit(int(test_share * 1000))
    return rows.filter(~bucket), rows.filter(bucket)


def train(rows: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    return Pipeline(stages=[assembler, scaler, lr]).fit(rows)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Bot probability and decision per IP."""
    scored = model.transform(features)
    prob = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select("ip", "events", "peak_window", prob.alias("score"),
                         (F.col("prediction") > 0.5).alias("predicted_bot"))


def evaluate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Held-out metrics as ``(metric, value)`` rows: AUC, accuracy, precision, recall, sizes."""
    scored = model.transform(rows)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    pred, label = F.col("prediction"), F.col("label")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((pred == label).cast("double")).alias("correct"),
        F.sum(((pred == 1) & (label == 1)).cast("double")).alias("tp"),
        F.sum((pred == 1).cast("double")).alias("pp"),
        F.sum((label == 1).cast("double")).alias("p"))
    return stats.select(F.explode(F.array(
        F.struct(F.lit("auc").alias("metric"), F.lit(float(auc)).alias("value")),
        F.struct(F.lit("accuracy").alias("metric"), (F.col("correct") / F.col("n")).alias("value")),
        F.struct(F.lit("precision").alias("metric"), F.try_divide("tp", "pp").alias("value")),
        F.struct(F.lit("recall").alias("metric"), F.try_divide("tp", "p").alias("value")),
        F.struct(F.lit("test_ips").alias("metric"), F.col("n").cast("double").alias("value")),
    )).alias("m")).select("m.metric", "m.value")
