"""Which trade reports complete: a classifier trained on past reports.

The label of a report id is whether it occurs among the successful reports
(a left-semi lookup of ids).  Features come from the report itself: size,
price, side, weekday, booking delay, resend flag, currency, whether the
customer is known, and the security.  Training uses reports dated before a
cutoff; every report id with a row on or after the cutoff is scored once
(the mean over its rows).  The fitted pipeline is saved, and the area under
the ROC curve on the scored ids is reported next to it.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CUTOFF = "2024-07-01"

_NUMERIC = ["log_qty", "qty_missing", "last_px_c", "px_missing", "delay_days", "is_resend", "customer_known", "qty_block"]
_CATEGORIES = ["side_c", "weekday_c", "currency_c", "security_c"]


def labelled(trades: DataFrame, successful: DataFrame) -> DataFrame:
    ok_ids = successful.select("trade_report_id").distinct().withColumn("label", F.lit(1.0))
    return trades.join(ok_ids, "trade_report_id", "left").withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))


def features(trades: DataFrame) -> DataFrame:
    qty, px = F.col("last_qty"), F.col("last_px")
    booked = F.to_date(F.try_to_timestamp(F.col("transact_time"), F.lit("yyyyMMdd-HH:mm:ss")))
    return trades.select(
        "*",
        F.log1p(F.greatest(F.coalesce(qty, F.lit(0)), F.lit(0)).cast("double")).alias("log_qty"),
        qty.isNull().cast("double").alias("qty_missing"),
        F.coalesce((qty > 1_000_000).cast("double"), F.lit(0.0)).alias("qty_block"),
        F.coalesce(px, F.lit(0.0)).alias("last_px_c"),
        px.isNull().cast("double").alias("px_missing"),
        F.coalesce(F.datediff(booked, F.col("trade_date")), F.lit(0)).cast("double").alias("delay_days"),
        F.coalesce((F.col("previously_reported") == "Y").cast("double"), F.lit(0.0)).alias("is_resend"),
        F.col("customer_id").isNotNull().cast("double").alias("customer_known"),
        F.coalesce(F.col("side").cast("string"), F.lit("none")).alias("side_c"),
        F.coalesce(F.dayofweek("trade_date").cast("string"), F.lit("none")).alias("weekday_c"),
        F.upper(F.coalesce(F.col("currency"), F.lit("none"))).alias("currency_c"),
        F.coalesce(F.trim(F.col("security_id")), F.lit("none")).alias("security_c"),
    )


def build_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in _CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in _CATEGORIES], outputCols=[f"{c}_vec" for c in _CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=_NUMERIC + [f"{c}_vec" for c in _CATEGORIES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def train_and_score(trades: DataFrame, successful: DataFrame, model_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Fit on reports before ``cutoff``; return (trade_report_id, probability)
    for every report id with a row on or after it."""
    data = features(labelled(trades, successful))
    day = F.lit(cutoff).cast("date")
    train = data.where(F.col("trade_date") < day)
    model = build_pipeline().fit(train)
    model.write().overwrite().save(f"{model_dir}/model")

    scored_rows = model.transform(data.where(F.col("trade_date") >= day))
    p = vector_to_array(F.col("probability"))[1]
    scores = scored_rows.groupBy("trade_report_id").agg(F.avg(p).alias("probability"), F.max("label").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC").evaluate(scores)
    spark = trades.sparkSession
    spark.createDataFrame([(cutoff, float(auc))], "cutoff string, held_out_auc double").write.mode("overwrite").json(f"{model_dir}/metrics")
    return scores.select("trade_report_id", F.least(F.greatest(F.col("probability"), F.lit(0.0)), F.lit(1.0)).alias("probability"))


def load_model(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir}/model")


def held_out_auc(spark, model_dir: str) -> float:
    return json.loads(spark.read.text(f"{model_dir}/metrics").first().value)["held_out_auc"]
