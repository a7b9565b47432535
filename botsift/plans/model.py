"""Training and applying the per-IP bot classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators import classify as C
from botsift.session import materialize
from botsift.sources.tables import click_events, labelled_events


def bot_classifier_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the stored flags (IPs hashed 80/20) and report held-out metrics and weights."""
    rows = materialize(C.training_set(labelled_events(spark, folder)))  # scaling, fitting and evaluation read it again
    train_rows, test_rows = C.holdout_split(rows)
    model = C.train(train_rows)
    lr = model.stages[-1]
    weights = spark.createDataFrame(
        [(f"weight:{name}", float(w)) for name, w in zip(C.FEATURES, lr.coefficients.toArray())]
        + [("intercept", float(lr.intercept))], "metric string, value double")
    return C.evaluate(model, test_rows).unionByName(weights)


def bot_score_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Bot likelihood for every IP in today's click events, from a model trained on stored flags."""
    model = C.train(materialize(C.training_set(labelled_events(spark, folder))))
    today = C.ip_features(click_events(spark, folder))
    return C.score(model, today).select("ip", "events", "peak_window", F.col("score"), "predicted_bot")
