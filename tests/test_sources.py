"""Text logs, catalog report tables, the serving store upsert and Kafka starting offsets.

Lines and values below are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lessonlog.plans.logs import clean_event_log_files
from lessonlog.sources.serving import upsert
from lessonlog.sources.tables import overwrite_day_report, read_event_log

FIELDS = ["20001", "bob", "M", "1", "0", "ios", "auto", "wifi", "59.48.116.0", "18701420001",
          "1", "300", "1554163200", "1554163500", "1.0", "endVideo", "1554163200"]


def test_clean_text_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    good = "\t".join(FIELDS)
    lines = [
        good,
        good + "\t\t",                      # trailing tabs: kept, dropped from the output
        good[:-1] + "1\r",                  # a carriage return stays in the last field
        "\t".join(FIELDS[:16]),             # 16 fields
        "junk without tabs",
        "",
    ]
    for i in range(4):
        with open(os.path.join(src, f"part{i}.log"), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    out = os.path.join(scratch_dir, "out")
    clean_event_log_files(spark, src, out)
    got = sorted(r.value for r in read_event_log(spark, out).collect())
    masked = good.replace("18701420001", "187xxx0001")
    assert got == sorted([masked, masked, masked[:-1] + "1\r"] * 4)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) <= 3
    with pytest.raises(AnalysisException):
        clean_event_log_files(spark, src, out)


def test_overwrite_day_report_in_catalog(spark):
    schema = "watch_video_count long, complete_video_count long, dt string"
    name = "app_course_study_analysis_20190402"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    overwrite_day_report(spark.createDataFrame([(5, 3, "20190402")], schema), name)
    overwrite_day_report(spark.createDataFrame([(7, 1, "20190402")], schema), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(7, 1, "20190402")]
    overwrite_day_report(spark.createDataFrame([], schema), name)
    assert spark.table(name).count() == 0


def test_upsert_keys_with_nulls(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    cur = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], schema)
    new = spark.createDataFrame([(None, 20), ("c", 30)], schema)
    assert sorted(map(tuple, upsert(cur, new, ["k"]).collect()), key=repr) == sorted(
        [("a", 1), (None, 20), ("b", 3), ("c", 30)], key=repr
    )


def test_command_line_clean_and_report(spark, sf0001, scratch_dir):
    from lessonlog.cli import main
    from lessonlog.plans.reports import REPORT_SCHEMA

    src = os.path.join(scratch_dir, "logs")
    os.makedirs(src)
    with open(os.path.join(src, "a.log"), "w", encoding="utf-8", newline="") as f:
        f.write("\t".join(FIELDS) + "\n" + "bad line\n")
    out = os.path.join(scratch_dir, "clean")
    assert main(["clean", src, out]) == 0
    assert [r.value for r in read_event_log(spark, out).collect()] == ["\t".join(FIELDS).replace("18701420001", "187xxx0001")]
    root = os.path.join(scratch_dir, "reports")
    assert main(["report", "20260315", "--base", sf0001, "--report-root", root]) == 0
    rows = spark.read.schema(REPORT_SCHEMA).parquet(os.path.join(root, "app_course_study_analysis")).collect()
    assert len(rows) <= 1 and all(r.dt == "20260315" for r in rows)
    with pytest.raises(ValueError):
        main(["report", "20260230", "--base", sf0001, "--report-root", root])
