"""From raw documents to a training mix, in five stages.

Each stage takes the documents its predecessor kept and returns documents with
the same columns. The first adds ``row_id``, which tells rows apart also where
``doc_id`` is missing or repeated; the last drops it and adds how often to use
each document. ``run`` writes every stage's result, so a failed run costs one
stage and row ids stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlog.llm import decontamination, line_dedup, mixing, similarity_join, toxicity
from lessonlog.llm.frames import spare_name
from lessonlog.sources.tables import read_table, written


#: Row ids from here on are not ids of documents.
FIRST_NEW_ID = 1 << 62


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_id``: the doc_id if no other row has it, else a new number above those."""
    repeated = docs.groupBy(F.col("doc_id").alias("other_id")).count().where("count > 1 and other_id is not null")
    # Written first, so that Spark knows how few there are and need not shuffle the texts.
    repeated = written(repeated.select("other_id"), "repeated-ids")
    own = F.col("other_id").isNull() & (F.col("doc_id") < FIRST_NEW_ID)
    row_id = F.when(own, F.col("doc_id")).otherwise(F.monotonically_increasing_id() + FIRST_NEW_ID)
    joined = docs.join(repeated, F.col("doc_id") == F.col("other_id"), "left")
    return joined.withColumn("row_id", row_id).drop("other_id")


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row id as doc_id, for operators that name rows by it."""
    return docs.withColumn("doc_id", F.col("row_id")).drop("row_id")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without those whose row id is a doc_id of ``rows``."""
    return docs.join(rows.select(F.col("doc_id").alias("other_id")), F.col("row_id") == F.col("other_id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not call toxic."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    score = spare_name(docs, "toxicity")
    classifier = toxicity.train(docs, labels)
    return toxicity.score(_with_row_ids(docs), classifier, name=score).where(F.col(score) < 0.5).drop(score)


def drop_common_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in which a line that ten or more of them share stays only where it comes first.

    So one of many copies of a text keeps its lines.
    """
    cut = line_dedup.drop_repeated_lines(docs.drop("n_chars"), keep_first=True, id_col="row_id")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, the one with the smallest row id."""
    groups = similarity_join.near_duplicate_groups(_by_row(docs), shingle=5, percent=80)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    leaks = decontamination.contaminated(_by_row(docs), read_table(spark, base_dir, "benchmark"))
    return _without(docs, leaks)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents the mix takes, with ``copies``: how often to use each so that sources meet their weights."""
    taken = mixing.mix_sources(_by_row(docs)).where("taken > 0")
    copies = taken.select(F.col("doc_id").alias("other_id"), (F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return docs.join(copies, F.col("row_id") == F.col("other_id")).drop("other_id", "row_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
