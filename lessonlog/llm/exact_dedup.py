"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table with one row per text ever seen, bucketed and
sorted by digest. A new batch is reduced to one row per digest, sort-merge
anti-joined with the index (which needs neither shuffle nor sort on the index
side) and what is new is appended. Later batches are thus compared with all
earlier ones without reading their texts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlog.llm.frames import SPACE, id_and_text
from lessonlog.sources.tables import written

#: One row per document: which document stays for its text. DuckDB, over ``documents``.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text):
    """SHA-256, as lowercase hex, of a text whose runs of white space are read as one space."""
    return F.sha2(F.regexp_replace(text, SPACE + "+", " "), 256)


def open_index(spark: SparkSession, table: str, path: str, buckets: int = 64) -> None:
    """Register the digest index at ``path`` as ``table``, creating an empty one if there is none.

    ``buckets`` must stay the same for the life of an index; size it so that
    one bucket of digests fits a task.
    """
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table} (text_sha256 STRING, keep_id BIGINT) USING parquet
        CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {int(buckets)} BUCKETS
        LOCATION '{path}'
    """)


def deduplicate(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Compare ``docs`` with the index table ``index`` and with each other, and add their texts to it.

    Returns a row per row of ``docs``: doc_id; keep_id, the document that
    stays for this text (the one an earlier batch brought, else the smallest
    doc_id here); group_size, the rows of this batch with this text; kept;
    text_sha256. A null text equals an empty one. Rows without an id count in
    group_size and are kept only if no row of their text has an id. Rows that
    repeat the id and text of a kept row are marked kept too. Running a batch
    again gives the same rows and adds nothing.
    """
    spark = docs.sparkSession
    digests = written(
        id_and_text(docs).select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests"
    )
    firsts = written(
        digests.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size")),
        "first-copies",
    )
    known = spark.table(index)
    fresh = firsts.hint("merge").join(known, "text_sha256", "left_anti")
    (
        fresh.select("text_sha256", F.col("first_id").alias("keep_id"))
        .repartition(buckets, "text_sha256")
        .write.mode("append")
        .bucketBy(buckets, "text_sha256")
        .sortBy("text_sha256")
        .saveAsTable(index)
    )
    # Written before the last join, so that Spark can split the rows of a much repeated text over tasks.
    stays = written(firsts.hint("merge").join(spark.table(index), "text_sha256"), "kept-copies")
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return digests.join(stays, "text_sha256").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"
    )
