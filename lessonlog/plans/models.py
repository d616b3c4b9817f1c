"""Model jobs over the behaviour table, and identity grouping."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from lessonlog.operators import identity, models, recommend
from lessonlog.plans.common import behavior
from lessonlog.sources.tables import work_dir

log = logging.getLogger(__name__)


def order_propensity_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score each user's likelihood of completing an order; saves the model and its test AUC."""
    root = model_dir or work_dir(spark, "order_propensity")
    scores, auc = models.order_propensity(behavior(spark, base_dir), root)
    spark.createDataFrame([(json.dumps({"test_auc": auc}),)], "value string").coalesce(1).write.mode("overwrite").text(f"{root}/metrics")
    log.info("order propensity test AUC: %s", auc)
    return scores


def user_segments(spark: SparkSession, base_dir: str, k: int = 5, model_dir: str | None = None) -> DataFrame:
    """Users clustered into behaviour segments from their activity profile."""
    root = model_dir or work_dir(spark, "user_segments")
    return models.user_segments(behavior(spark, base_dir), root, k)


def video_recommendations(spark: SparkSession, base_dir: str, k: int = 10, model_dir: str | None = None) -> DataFrame:
    """The ``k`` videos each user may want to watch next; saves the model and how well it does.

    The video each user started last is kept from the model. ``metrics`` beside
    the model has the share of these that were recommended, and the share that
    recommending the most watched videos to everybody would have found.
    """
    root = model_dir or work_dir(spark, "video_recommendations")
    history, held_out = recommend.hold_out_last(recommend.watch_history(behavior(spark, base_dir)))
    history.write.mode("overwrite").parquet(f"{root}/history")
    history = spark.read.parquet(f"{root}/history")
    recommend.fit(history).save(root)
    model = recommend.Recommender.load(spark, root)
    recommend.recommend(history, model, k).write.mode("overwrite").parquet(f"{root}/recommendations")
    best = spark.read.parquet(f"{root}/recommendations")
    found = recommend.share_found(best, held_out)
    plain = recommend.share_found(recommend.most_popular(history, model.popular, k), held_out)
    metrics = json.dumps({"found": found, "found_by_popularity": plain})
    spark.createDataFrame([(metrics,)], "value string").coalesce(1).write.mode("overwrite").text(f"{root}/metrics")
    log.info("share of held-out videos recommended: %s, by popularity alone: %s", found, plain)
    return best


def shared_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts linked transitively through shared phones or IP addresses."""
    return identity.shared_identity_groups(behavior(spark, base_dir))
