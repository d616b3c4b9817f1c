"""Recommending videos from what users have watched together.

The model is a table of neighbours: of the users who watched one video, the
share that watched another. A user's score for a video adds up these shares over
the videos watched, plus the video's popularity, which also ranks videos for
users whose history tells little. Learning and recommending are joins and sums
over (user, video) rows; no user's or video's rows are gathered in one place.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlog.operators.predicates import key_is

#: Accounts with more videos than this say nothing about which belong together, such as load tests; they get recommendations too.
LONGEST_HISTORY = 500
#: Neighbours kept for each video, and users added to each video's viewers so that few do not weigh too much.
NEIGHBOURS, SMOOTHING = 50, 10
#: What the most watched video gets beside its neighbours' shares; the second gets half of it, the third a third.
POPULARITY = 0.1


def watch_history(events: DataFrame) -> DataFrame:
    """uid, video_id, first_start: each video a user started, with the earliest known time."""
    started = events.where(key_is("startVideo") & (F.col("video_id") > 0) & F.col("uid").isNotNull())
    return started.groupBy("uid", "video_id").agg(F.min("event_time").alias("first_start"))


def hold_out_last(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``history`` without each user's last first-started video, and these videos (uid, video_id).

    Users with one video keep it. A video without a time counts as earliest; ties go to the largest video_id.
    """
    # In Spark's order a null comes before all values.
    last = history.groupBy("uid").agg(F.max(F.struct("first_start", "video_id")).alias("last"), F.count(F.lit(1)).alias("n"))
    held = last.where("n > 1").select("uid", F.col("last.video_id").alias("video_id"))
    return history.join(held, ["uid", "video_id"], "left_anti"), held


class Recommender(NamedTuple):
    """``popular`` (video_id, viewers, place) and ``neighbours`` (video_id, other_id, share)."""

    popular: DataFrame
    neighbours: DataFrame

    def save(self, path: str) -> None:
        """Write the model to ``path``, replacing an older one there."""
        self.popular.write.mode("overwrite").parquet(f"{path}/popular")
        self.neighbours.write.mode("overwrite").parquet(f"{path}/neighbours")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recommender:
        return cls(spark.read.parquet(f"{path}/popular"), spark.read.parquet(f"{path}/neighbours"))


def fit(history: DataFrame) -> Recommender:
    """Learn from rows (uid, video_id), each pair once."""
    viewers = history.groupBy("video_id").agg(F.count(F.lit(1)).alias("viewers"))
    # One row per video of the catalogue, so ranking them is a small job however many users there are.
    popular = viewers.withColumn("place", F.row_number().over(Window.orderBy(F.desc("viewers"), "video_id")))
    sizes = history.groupBy("uid").agg(F.count(F.lit(1)).alias("videos")).where(F.col("videos") <= LONGEST_HISTORY)
    telling = history.select("uid", "video_id").join(sizes.select("uid"), "uid")
    together = telling.join(telling.withColumnRenamed("video_id", "other_id"), "uid").where("video_id <> other_id")
    shares = together.groupBy("video_id", "other_id").agg(F.count(F.lit(1)).alias("both")).join(viewers, "video_id")
    shares = shares.select("video_id", "other_id", (F.col("both") / (F.col("viewers") + SMOOTHING)).alias("share"))
    place = F.row_number().over(Window.partitionBy("video_id").orderBy(F.desc("share"), "other_id"))
    return Recommender(popular, shares.withColumn("_place", place).where(F.col("_place") <= NEIGHBOURS).drop("_place"))


def recommend(history: DataFrame, model: Recommender, k: int = 10) -> DataFrame:
    """uid, rank, video_id, score: the ``k`` best videos for every user of ``history`` that they have not watched.

    There are fewer only if the model knows fewer such videos.
    """
    own = history.select("uid", "video_id")
    near = own.join(model.neighbours, "video_id").groupBy("uid", F.col("other_id").alias("video_id")).agg(F.sum("share").alias("near"))
    # Of the k + n most popular videos, a user who has watched n cannot know more than n.
    reach = own.groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    common = reach.select("uid", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))).alias("place"))
    common = common.join(model.popular.select("place", "video_id"), "place").select("uid", "video_id", F.lit(0.0).alias("near"))
    offered = near.unionByName(common).groupBy("uid", "video_id").agg(F.max("near").alias("near"))
    fame = model.popular.select("video_id", (POPULARITY / F.col("place")).alias("fame"))
    scored = offered.join(own, ["uid", "video_id"], "left_anti").join(fame, "video_id")
    scored = scored.select("uid", "video_id", (F.col("near") + F.col("fame")).alias("score"))
    rank = F.row_number().over(Window.partitionBy("uid").orderBy(F.desc("score"), "video_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("uid", "rank", "video_id", "score")


def most_popular(history: DataFrame, popular: DataFrame, k: int = 10) -> DataFrame:
    """uid, video_id: the ``k`` most watched videos each user has not watched, to compare a model with."""
    flat = Recommender(popular, popular.select("video_id", F.col("video_id").alias("other_id"), F.lit(0.0).alias("share")).limit(0))
    return recommend(history, flat, k).select("uid", "video_id")


def share_found(recommended: DataFrame, held_out: DataFrame) -> float:
    """The share of held-out (uid, video_id) rows that were recommended to their user."""
    found = held_out.join(recommended.select("uid", "video_id", F.lit(1).alias("hit")), ["uid", "video_id"], "left")
    return found.agg(F.count("hit") / F.count(F.lit(1))).first()[0] or 0.0
