"""Shared table access for the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlog.sources.tables import read_table


def behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warehouse behaviour table, one row per event, partition column ``dt``."""
    return read_table(spark, base_dir, "user_behavior")


def ip_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The IP geography table: inclusive numeric ranges with a region per language."""
    return read_table(spark, base_dir, "ip_ranges")


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event topic as a table of messages."""
    return read_table(spark, base_dir, "behavior_messages")


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw log lines with the file and line number they came from."""
    return read_table(spark, base_dir, "behavior_log_lines")
