"""Learned views: a fraud classifier and user spending segments (Spark ML).

Features are built with DataFrame operators; history features are per-user
and per-code aggregates of the training period only, joined back by key, so
a scored row never sees its own label or any later label.  Training and
scoring are distributed Spark ML stages.  The fitted pipeline is saved together
with the history tables, so the saved folder alone scores batch or streaming
rows, without the topic it was trained on.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.functions.enrich import real_date
from cardstream.functions.measures import has_error, is_fraud
from cardstream.session import work_root

SPLIT_DATE = "2024-03-01"
NIGHT_HOURS = (0, 1, 2, 3, 4, 5)

_CATEGORICAL = ["use_chip", "amount_category", "mcc"]
_NUMERIC = ["log_amount", "refund", "night", "hour_f", "weekend", "error", "online",
            "user_amount_ratio", "user_history", "mcc_fraud_rate"]
#: What history and features are made from.
_SOURCES = ["user_id", "mcc", "amount", "hour", "is_weekend", "errors", "merchant_city", "use_chip",
            "amount_category", "label"]


class FraudModel(NamedTuple):
    """A fitted pipeline and the history tables that its features need."""

    pipeline: PipelineModel
    history: dict[str, DataFrame]


def labelled(txns: DataFrame) -> DataFrame:
    """Rows with a real date, label 1 for is_fraud exactly 'Yes' else 0."""
    return (txns.withColumn("txn_date", real_date()).where(F.col("txn_date").isNotNull())
            .withColumn("label", F.coalesce(is_fraud(), F.lit(False)).cast("int")))


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("double")


def _row_features(df: DataFrame) -> DataFrame:
    a = F.coalesce(F.col("amount"), F.lit(0.0))
    return df.withColumns({
        "log_amount": F.log1p(F.abs(a)),
        "refund": _flag(a < 0),
        "night": _flag(F.col("hour").isin(*NIGHT_HOURS)),
        "hour_f": F.coalesce(F.col("hour"), F.lit(-1)).cast("double"),
        "weekend": _flag(F.col("is_weekend") == "Yes"),
        "error": _flag(has_error()),
        "online": _flag(F.col("merchant_city") == "ONLINE"),
    })


def history(train: DataFrame) -> dict[str, DataFrame]:
    """Per-key aggregates of the training rows: one row per user and per category code.

    Label-based history is smoothed toward the overall rate and kept to large
    groups (codes), so a training row's own label barely moves its feature.
    """
    users = train.groupBy("user_id").agg(F.avg(F.abs("amount")).alias("_user_avg"),
                                         F.count(F.lit(1)).alias("_user_n"))
    codes = train.groupBy("mcc").agg(
        ((F.sum("label") + F.lit(1.0)) / (F.count(F.lit(1)) + F.lit(50.0))).alias("mcc_fraud_rate"))
    return {"users": users, "codes": codes}


def features(rows: DataFrame, hist: dict[str, DataFrame]) -> DataFrame:
    out = (_row_features(rows)
           .join(hist["users"], "user_id", "left")
           .join(hist["codes"], "mcc", "left"))
    ratio = F.abs(F.coalesce(F.col("amount"), F.lit(0.0))) / F.greatest(F.col("_user_avg"), F.lit(1.0))
    return out.withColumns({
        "user_amount_ratio": F.coalesce(F.log1p(ratio), F.lit(0.0)),
        "user_history": F.log1p(F.coalesce(F.col("_user_n"), F.lit(0)).cast("double")),
        "mcc_fraud_rate": F.coalesce(F.col("mcc_fraud_rate"), F.lit(0.02)),
    })


def fraud_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in _CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in _CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in _CATEGORICAL], handleInvalid="keep")
    asm = VectorAssembler(inputCols=_NUMERIC + [f"{c}_vec" for c in _CATEGORICAL], outputCol="features",
                          handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4,
                        stepSize=0.1, subsamplingRate=0.8, seed=11)
    return Pipeline(stages=idx + [enc, asm, gbt])


def train_fraud_model(train_rows: DataFrame, model_path: str) -> FraudModel:
    """Fit the pipeline on labelled training rows and save all that scoring needs to ``model_path``.

    The features are written there too, so that the many passes of the fit
    read them instead of deriving them again.
    """
    spark = train_rows.sparkSession
    # A stored row has all its columns computed, so only the needed ones are stored.
    train_rows = train_rows.select(*_SOURCES).persist()
    try:
        for name, table in history(train_rows).items():
            table.write.parquet(f"{model_path}/history/{name}")
        (features(train_rows, _saved_history(spark, model_path)).select("label", *_CATEGORICAL, *_NUMERIC)
         .write.parquet(f"{model_path}/training_features"))
    finally:
        train_rows.unpersist()
    fitted = fraud_pipeline().fit(spark.read.parquet(f"{model_path}/training_features"))
    fitted.write().save(f"{model_path}/pipeline")
    return load_fraud_model(spark, model_path)


def _saved_history(spark: SparkSession, model_path: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{model_path}/history/{name}") for name in ("users", "codes")}


def load_fraud_model(spark: SparkSession, model_path: str) -> FraudModel:
    return FraudModel(PipelineModel.load(f"{model_path}/pipeline"), _saved_history(spark, model_path))


def fraud_score(model: FraudModel, rows: DataFrame) -> DataFrame:
    """Probability of fraud for each row (batch or stream) under a fitted model."""
    scored = model.pipeline.transform(features(rows, model.history))
    return scored.withColumn("fraud_score", vector_to_array("probability")[1])


def split(txns: DataFrame, split_date: str = SPLIT_DATE) -> tuple[DataFrame, DataFrame]:
    rows = labelled(txns)
    cut = F.lit(split_date).cast("date")
    return rows.where(F.col("txn_date") < cut), rows.where(F.col("txn_date") >= cut)


def score_stream(model_path: str, stream_rows: DataFrame, split_date: str = SPLIT_DATE) -> DataFrame:
    """Score new enriched rows of a stream with the saved model.

    The history tables are static, so each micro-batch joins them like a
    lookup; rows dated before ``split_date`` belong to the training period
    and are not scored.
    """
    model = load_fraud_model(stream_rows.sparkSession, model_path)
    later = labelled(stream_rows).where(F.col("txn_date") >= F.lit(split_date).cast("date"))
    return fraud_score(model, later).select("log_partition", "log_offset", "fraud_score", "label")


def roc_auc(scored: DataFrame, score: str = "fraud_score", label: str = "label") -> float:
    """Area under the ROC curve, from Spark's evaluator."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                         metricName="areaUnderROC").evaluate(
        scored.withColumn(label, F.col(label).cast("double")))


# Spending segments ----------------------------------------------------------

SEGMENT_FEATURES = ["avg_log_amount", "small_share", "large_share", "night_share", "chip_share",
                    "swipe_share", "online_share", "log_transactions"]


def _share(cond: Column) -> Column:
    return F.avg(F.coalesce(cond, F.lit(False)).cast("double"))


def user_profiles(txns: DataFrame) -> DataFrame:
    """One row per user: amount level, band, hour and entry-method mix."""
    users = txns.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    return users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg(F.log1p(F.abs(F.col("amount")))).alias("avg_log_amount"),
        _share(F.col("amount_category") == "Small").alias("small_share"),
        _share(F.col("amount_category").isin("Large", "Very Large")).alias("large_share"),
        _share(F.col("hour").isin(*NIGHT_HOURS)).alias("night_share"),
        _share(F.col("use_chip") == "Chip Transaction").alias("chip_share"),
        _share(F.col("use_chip") == "Swipe Transaction").alias("swipe_share"),
        _share(F.col("use_chip") == "Online Transaction").alias("online_share"),
    ).withColumn("log_transactions", F.log1p(F.col("transaction_count").cast("double")))


def spend_segments(txns: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster users into ``k`` spending segments with k-means on scaled profiles.

    The profiles are stored once, since scaling, clustering and the result all read them.
    """
    work_root(txns.sparkSession)
    profiles = user_profiles(txns).na.fill(0.0, subset=SEGMENT_FEATURES).checkpoint()
    asm = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[asm, scaler, km]).fit(profiles)
    return model.transform(profiles).select("user_id", F.col("segment").cast("int").alias("segment"),
                                            "transaction_count", *SEGMENT_FEATURES)
