"""The course report: day checks, completion rules, rerun replacement and emptying.

Rows are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from lessonlog.operators.engagement import course_study_counts
from lessonlog.plans.reports import REPORT_SCHEMA, check_day, write_course_report
from lessonlog.schema import BEHAVIOR_SCHEMA


def events(spark, rows):
    full = []
    for uid, key, length, start, end, dt in rows:
        full.append((uid, "u", "F", 1, 0, "ios", "auto", "4G", "1.1.1.1", "18700000000", 1, length, start, end, "1.0", key, 0, dt))
    return spark.createDataFrame(full, BEHAVIOR_SCHEMA)


@pytest.mark.parametrize("day", ["2019042", "20191345", "1 or 1=1", "20190230", "", "２０１９０４０２"])
def test_bad_days_rejected(day):
    with pytest.raises(ValueError):
        check_day(day)


def test_completion_rules(spark):
    df = events(spark, [
        (1, "endVideo", 300, 0, 299, "20190402"),      # 299 s of 300: not complete
        (2, "endVideo", 300, 0, 300, "20190402"),      # exactly the length: complete
        (3, "endVideo", 300, 0, 301, "20190402"),      # more: complete
        (4, "endVideo", 0, 0, 0, "20190402"),          # all zero: complete
        (5, "endVideo", 300, None, 400, "20190402"),   # NULL time: not complete
        (6, "startVideo", 300, 5, 0, "20190402"),
        (6, "startVideo", 300, 6, 0, "20190402"),
        (7, "EndVideo", 300, 0, 300, "20190402"),      # wrong case: ignored
        (8, "startApp", 0, 0, 0, "20190403"),          # a day with no video rows: no report row
    ])
    rows = {r.dt: (r.watch_video_count, r.complete_video_count) for r in course_study_counts(df).collect()}
    assert rows == {"20190402": (1, 3)}


def test_rerun_replaces_and_empties(spark, scratch_dir):
    root = os.path.join(scratch_dir, "reports")
    first = events(spark, [(1, "startVideo", 300, 0, 0, "20190402"), (2, "startVideo", 300, 0, 0, "20190402")])
    path = write_course_report(first, "20190402", root)
    assert spark.read.schema(REPORT_SCHEMA).parquet(path).collect()[0].watch_video_count == 2
    write_course_report(events(spark, [(1, "startApp", 0, 0, 0, "20190402")]), "20190402", root)
    assert spark.read.schema(REPORT_SCHEMA).parquet(path).count() == 0
    with pytest.raises(ValueError):
        write_course_report(first, "20190431", root)


def test_rerun_of_a_day_replaces_only_that_day(spark, scratch_dir):
    from lessonlog.sources.warehouse import write_day_partitions

    path = os.path.join(scratch_dir, "table")
    schema = "uid long, dt string"
    write_day_partitions(spark.createDataFrame([(1, "d1"), (2, "d1"), (3, "d2")], schema), path)
    write_day_partitions(spark.createDataFrame([(9, "d1")], schema), path)
    got = sorted((r.uid, r.dt) for r in spark.read.parquet(path).collect())
    assert got == [(3, "d2"), (9, "d1")]
