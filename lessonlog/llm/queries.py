"""Ready-made corpus jobs over the ``documents`` table: ``job(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlog.llm import exact_dedup as exact
from lessonlog.llm import (
    decontamination,
    language_model,
    line_dedup,
    mixing,
    passage_dedup,
    personal_data,
    quality_rules,
    similarity_join,
    token_counts,
    toxicity,
    vector_codes,
)
from lessonlog.sources.tables import read_table, work_dir


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, base_dir, "documents")


def remainder(n: int):
    """CRC-32 of the document's id, written as text, modulo ``n``: a stable way to hold rows out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for every text, from an index that starts empty."""
    path = work_dir(spark, "digest-index")
    table = "digests_" + path.rsplit("-", 1)[-1]
    exact.open_index(spark, table, path)
    return exact.deduplicate(documents(spark, base_dir), table)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, base_dir)
    labels = read_table(spark, base_dir, "labels").where(remainder(5) != 0)
    classifier = toxicity.train(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    scored = toxicity.score(docs.select("doc_id", "text"), classifier)
    return scored.select(
        "doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words to take from each document so that sources reach their target weights."""
    return mixing.mix_sources(documents(spark, base_dir))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder the environment
    variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(documents(spark, base_dir), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents hold."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    cut = line_dedup.drop_repeated_lines(docs)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a model of up to three words in a row, learned from those not held out."""
    held_out = remainder(7) == 2
    scored = language_model.score_texts(documents(spark, base_dir), ~held_out, order=3)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    cut = passage_dedup.drop_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, directly or through others."""
    return similarity_join.near_duplicate_groups(documents(spark, base_dir), shingle=3, percent=90)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    return decontamination.contaminated(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal identifiers of every document: counts by kind and where they are."""
    found = personal_data.find_identifiers(documents(spark, base_dir))
    ranks = F.transform("base", lambda s: s["rank"])
    counts = [
        (F.size("base") - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}")
        for rank, kind in enumerate(personal_data.KINDS)
    ]
    base, spans = personal_data.as_text(F.col("base")), personal_data.as_text(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts that tell prose from junk for every document, and whether it passes the quality rules.

    ``base_failed`` marks documents of under 50 words and those that repeat most of their phrases.
    """
    judged = quality_rules.judge(documents(spark, base_dir))
    too_poor = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        too_poor.alias("base_failed"), (~too_poor & (F.size("failed") == 0)).alias("kept"), "failed",
    )


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, what they lose, and how much is lost per label."""
    codes, books = vector_codes.compress(read_table(spark, base_dir, "embeddings"), keep=("label",))
    lost = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    text = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    joined = codes.join(lost, codes["label"].eqNullSafe(lost["of_label"]))
    return joined.select("vec_id", text.alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
