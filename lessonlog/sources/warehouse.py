"""Writing the behaviour table and the day reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Small jobs that run at the same time.
AT_ONCE = 8


def write_day_partitions(df: DataFrame, path: str, partition: str = "dt", replace_all: bool = False, gathered: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``partition``, replacing only the partitions it holds.

    Dynamic partition overwrite: rerunning one day replaces that day's folder
    and leaves the other days as they are. The rows are first rebalanced on
    the partition column, so each task writes one day (adaptive execution
    splits a large day over several tasks and merges small ones) instead of
    every task writing a small file for every day it happens to hold. With
    ``replace_all`` the partitions that ``df`` lacks go as well. Rows read from
    a table with the same partitions are ``gathered`` already and need no shuffle.
    """
    (
        (df if gathered else df.hint("rebalance", partition))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, covered: DataFrame) -> None:
    """Replace the partitions that ``covered`` lists, its only column being the partition column.

    They then hold the rows of ``df`` and nothing else: a listed partition for
    which ``df`` has no rows left becomes empty, which overwriting alone would
    leave as it was. Partitions that are not listed stay; ``df`` must have no
    rows of theirs. ``df`` is read twice if the table exists already.
    """
    spark, (partition,) = df.sparkSession, covered.columns
    stale = []
    if path_exists(spark, path):
        held = spark.read.schema(df.schema).parquet(path).select(partition).distinct()
        for other, how in ((covered.distinct(), "left_semi"), (df.select(partition).distinct(), "left_anti")):
            other = other.toDF("_other")
            held = held.join(other, held[partition].eqNullSafe(other["_other"]), how)
        stale = [r[0] for r in held.collect()]
    write_day_partitions(df, path, partition)
    empty_partitions(df.drop(partition), path, partition, stale)


def empty_partitions(like: DataFrame, path: str, partition: str, values: list) -> None:
    """Leave the named partitions without rows, but with the columns of ``like``."""
    folder = like.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    nothing = like.sparkSession.createDataFrame([], like.schema)
    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(lambda v: replace_table(nothing, f"{path}/{folder(partition, v)}"), values))


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole content of the Parquet table at ``path``; an empty ``df`` empties it."""
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by the jobs, with its known schema (so an empty table reads too)."""
    return spark.read.schema(schema).parquet(path)
