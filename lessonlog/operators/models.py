"""Per-user models: order propensity and behaviour segments, with Spark ML.

Features are built per user with one aggregation over the behaviour table
(counts per event key, active days, completed videos, and the user's
channel, app version and OS); fitting and scoring run as Spark ML
jobs, so both scale with the number of users.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlog.operators.predicates import is_completed_video, key_is
from lessonlog.schema import JOURNEY_KEYS

ORDER_KEYS = ["enterOrderPage", "completeOrder"]
COUNT_KEYS = [k for k in JOURNEY_KEYS if k not in ORDER_KEYS]
CATEGORIES = ["channel", "app_version", "os"]
# Category label for a NULL or empty value.
MISSING = "(none)"


def user_features(df: DataFrame, exclude_orders: bool = True, with_label: bool = False) -> DataFrame:
    """uid plus numeric activity features and the user's channel, app version and OS.

    With ``exclude_orders`` the features come only from rows other than the
    order keys. With ``with_label`` the same aggregation adds ``label``: 1 when
    the user has an exact 'completeOrder' row. A user seen with several values
    of a category gets the greatest one.
    """
    keep = ~F.coalesce(F.col("event_key").isin(ORDER_KEYS), F.lit(False)) if exclude_orders else F.lit(True)

    def category(c: str):
        return F.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit(MISSING)).otherwise(F.col(c))

    label = [F.max(F.when(key_is("completeOrder"), 1).otherwise(0)).cast("int").alias("label")] if with_label else []
    feats = df.groupBy("uid").agg(
        *[F.sum(F.when(keep & key_is(k), 1).otherwise(0)).cast("double").alias(f"n_{k}") for k in COUNT_KEYS],
        F.countDistinct(F.when(keep, F.col("dt"))).cast("double").alias("active_days"),
        F.sum(F.when(keep & is_completed_video(), 1).otherwise(0)).cast("double").alias("completed_videos"),
        F.sum(F.when(keep, 1).otherwise(0)).cast("double").alias("events"),
        *[F.max(F.when(keep, category(c))).alias(c) for c in CATEGORIES],
        *label,
    )
    return feats.fillna(MISSING, subset=CATEGORIES)


NUMERIC = [f"n_{k}" for k in COUNT_KEYS] + ["active_days", "completed_videos", "events"]


def _assembler_stages(scale: bool = True):
    stages = []
    for c in CATEGORIES:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES], outputCols=[f"{c}_oh" for c in CATEGORIES]))
    logs = [f"log_{c}" for c in NUMERIC]
    stages.append(VectorAssembler(inputCols=logs + [f"{c}_oh" for c in CATEGORIES], outputCol="raw" if scale else "features"))
    if scale:
        stages.append(StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True))
    return stages


def _with_logs(df: DataFrame) -> DataFrame:
    for c in NUMERIC:
        df = df.withColumn(f"log_{c}", F.log1p(F.col(c)))
    return df


def order_propensity(df: DataFrame, out_dir: str, test_mod: int = 5):
    """Fit a logistic regression on users with uid mod 5 != 0 and score everyone.

    The fitted pipeline is saved to ``out_dir/model`` and the scores to
    ``out_dir/scores``. Returns (scores, test_auc): scores has uid, label,
    in_test, score, read back from ``out_dir/scores``; the area under the ROC
    curve is measured on the held-out users (uid mod 5 = 0).
    """
    data = _with_logs(user_features(df, with_label=True))
    data = data.withColumn("in_test", (F.col("uid") % test_mod) == 0).persist(StorageLevel.MEMORY_AND_DISK)
    # Logistic regression standardizes features itself, so no scaler stage.
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01)
    model = Pipeline(stages=[*_assembler_stages(scale=False), lr]).fit(data.where(~F.col("in_test")))
    model.write().overwrite().save(f"{out_dir}/model")
    scored = model.transform(data).select(
        "uid", "label", "in_test", vector_to_array("probability")[1].alias("score"), "rawPrediction"
    )
    test = scored.where("in_test")
    labels_seen = test.agg(F.min("label"), F.max("label")).first()
    auc = None
    if labels_seen[0] != labels_seen[1]:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    scored.drop("rawPrediction").write.mode("overwrite").parquet(f"{out_dir}/scores")
    data.unpersist()
    return df.sparkSession.read.parquet(f"{out_dir}/scores"), auc


def user_segments(df: DataFrame, out_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """uid, segment and the profile features, clustered with k-means on scaled log features.

    The fitted pipeline is saved to ``out_dir/model`` and the segments to
    ``out_dir/segments``, which is what is returned.
    """
    feats = _with_logs(user_features(df, exclude_orders=False)).persist(StorageLevel.MEMORY_AND_DISK)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)
    model = Pipeline(stages=[*_assembler_stages(True), km]).fit(feats)
    model.write().overwrite().save(f"{out_dir}/model")
    out = model.transform(feats).select("uid", F.col("segment").cast("int"), *NUMERIC, *CATEGORIES)
    out.write.mode("overwrite").parquet(f"{out_dir}/segments")
    feats.unpersist()
    return df.sparkSession.read.parquet(f"{out_dir}/segments")
