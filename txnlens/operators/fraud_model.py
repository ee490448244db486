"""How likely a payment is fraud, learnt from earlier labelled payments.

A logistic regression over hashed attribute values.  Its features are known when a payment is made:
kind, parties, device, hour, weekday and the size of the amount.  Id, outcome, label and update time
never take part.  The hashed width is fixed, so an attribute with ever new values needs no dictionary.
A model with an intercept reproduces the share of frauds it has seen, so its scores are calibrated as
long as fraud keeps its pattern.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions.text import strip_upper

ATTRIBUTES = (
    "transaction_type",
    "merchant_category",
    "sender_age_group",
    "receiver_age_group",
    "sender_state",
    "sender_bank",
    "receiver_bank",
    "device_type",
    "network_type",
)
HASHED_WIDTH = 4096


def with_features(table: DataFrame) -> DataFrame:
    """``table`` with a vector ``features``; a missing attribute is a value of its own."""
    values = {f"_{c}": F.coalesce(strip_upper(F.col(c)), F.lit("missing")) for c in ATTRIBUTES}
    values["_hour"] = F.coalesce(F.hour("timestamp").cast("string"), F.lit("missing"))
    values["_weekday"] = F.coalesce(F.dayofweek("timestamp").cast("string"), F.lit("missing"))
    amount = F.col("amount_inr").cast("double")
    values["_amount"] = F.when(amount > 0, F.floor(2 * F.log10(amount)).cast("string")).when(amount <= 0, "none").otherwise("missing")
    hasher = FeatureHasher(inputCols=list(values), outputCol="features", numFeatures=HASHED_WIDTH)
    return hasher.transform(table.withColumns(values)).drop(*values)


def train(table: DataFrame, model_path: str) -> str | None:
    """Learn from the rows of ``table`` with a fraud flag and save the model; None without any."""
    labelled = table.where("fraud_flag is not null")
    if labelled.isEmpty():
        return None
    rows = with_features(labelled).select("features", F.col("fraud_flag").cast("double").alias("label"))
    LogisticRegression(maxIter=50, regParam=0.0005).fit(rows).write().overwrite().save(model_path)
    return model_path


def score(table: DataFrame, model_path: str | None) -> DataFrame:
    """``table`` with ``fraud_score``, from 0 to 1, by the model saved at ``model_path``; 0 without one."""
    if model_path is None:
        return table.withColumn("fraud_score", F.lit(0.0))
    scored = LogisticRegressionModel.load(model_path).transform(with_features(table))
    return scored.select(*table.columns, vector_to_array("probability")[1].alias("fraud_score"))


def fraud_scores(table: DataFrame, cutoff: dt.datetime, out_dir: str) -> DataFrame:
    """transaction_id, timestamp, amount_inr, fraud_flag and fraud_score of the rows from ``cutoff`` on.

    The model learns from all rows before it and stays in ``out_dir/model``.  ``out_dir/quality`` gets
    one row: ranking quality (the chance that a fraud outscores another row), mean score, fraud share.
    """
    boundary = F.lit(cutoff).cast("timestamp_ntz")
    model = train(table.where(F.col("timestamp") < boundary), f"{out_dir}/model")
    scored = score(table.where(F.col("timestamp") >= boundary), model).select("transaction_id", "timestamp", "amount_inr", "fraud_flag", "fraud_score")
    scored.write.mode("overwrite").parquet(f"{out_dir}/scored")
    scored = table.sparkSession.read.schema(scored.schema).parquet(f"{out_dir}/scored")

    known = scored.where("fraud_flag is not null").select("fraud_score", F.col("fraud_flag").cast("double").alias("label"))
    quality = known.agg(F.avg("fraud_score").alias("mean_score"), F.avg("label").alias("fraud_share"), F.count_distinct("label").alias("kinds"))
    kinds = quality.first()["kinds"]
    ranking = BinaryClassificationEvaluator(rawPredictionCol="fraud_score").evaluate(known) if kinds == 2 else None
    quality.select(F.lit(ranking).cast("double").alias("ranking_quality"), "mean_score", "fraud_share").write.mode("overwrite").parquet(f"{out_dir}/quality")
    return scored
