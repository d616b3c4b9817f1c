"""Line validation, parsing, cleaning and masking on hand-built lines.

All lines, phones and names below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lessonlog.functions.masking import mask_phone, repair_username
from lessonlog.operators.records import clean_lines, parse_events, quarantine_invalid_lines

FIELDS = ["20001", "alice", "F", "2", "0", "ios", "auto", "4G", "59.48.116.0", "18701420001",
          "1", "300", "1554163200", "1554163500", "1.0", "endVideo", "1554163200"]


def line(fields=FIELDS, tail=""):
    return "\t".join(fields) + tail


def lines_df(spark, values):
    return spark.createDataFrame([(v, "f", i) for i, v in enumerate(values)], "value string, log_file string, line_no long")


def test_field_count_rules(spark):
    values = [
        line(),                          # valid
        line(tail="\t\t"),               # trailing tabs: valid, tabs dropped
        line(FIELDS[:16]),               # 16 fields
        line(FIELDS + ["x"]),            # 18 fields
        "",                              # empty
        line(FIELDS[:16] + [""]),        # empty 17th field
        line(FIELDS[:16], tail="\t"),    # 16 fields and a trailing tab
        line(["007"] + FIELDS[1:]),      # uid with leading zeros
    ]
    out = clean_lines(lines_df(spark, values), keep=["line_no"]).orderBy("line_no").collect()
    assert [r.line_no for r in out] == [0, 1, 7]
    assert out[1].line == line().replace("18701420001", "187xxx0001")
    assert out[2].line.startswith("007\t")
    bad = {r.line_no: r.reason for r in quarantine_invalid_lines(lines_df(spark, values)).collect()}
    assert bad == {2: "too_few_fields", 3: "too_many_fields", 4: "empty", 5: "too_few_fields", 6: "too_few_fields"}


def test_quote_and_empty_fields_pass_through(spark):
    f = list(FIELDS)
    f[1], f[6] = 'a"b', ""
    out = clean_lines(lines_df(spark, [line(f)])).first().line
    assert out.split("\t")[1] == 'a"b' and out.split("\t")[6] == ""


@pytest.mark.parametrize(
    ("phone", "masked"),
    [("13812345678", "138xxx5678"), ("1381234567899", "138xxx5678"), ("", ""), ("12345", "xxx"),
     ("Null", "xxx"), ("138xxx5678", "138xxx5678"), (None, None), ("１３８１２３４５６７８", "１３８xxx５６７８")],
)
def test_mask_phone(spark, phone, masked):
    df = spark.createDataFrame([(phone,)], "p string")
    got = df.select(mask_phone(F.col("p")).alias("m"), mask_phone(mask_phone(F.col("p"))).alias("mm")).first()
    assert got.m == masked and got.mm == masked


@pytest.mark.parametrize(("name", "fixed"), [("ab\ncd", "abcd"), ("", ""), ("Null", "Null"), ("x\r\n", "x\r"), (None, None)])
def test_repair_username(spark, name, fixed):
    df = spark.createDataFrame([(name,)], "u string")
    assert df.select(repair_username(F.col("u")).alias("r")).first().r == fixed


def test_parse_typed_fields(spark):
    f = list(FIELDS)
    f[0], f[3], f[11], f[16] = "007", "abc", "99999999999999999999", "1554163200\r"
    row = parse_events(lines_df(spark, [line(f)])).first()
    assert row.uid == 7 and row.user_level is None and row.video_length is None
    assert row.event_time is None and row.username == "alice"
    f[4] = "-3"
    assert parse_events(lines_df(spark, [line(f)])).first().user_flag == -3


def test_cleaning_is_idempotent(spark):
    f = list(FIELDS)
    f[1] = "bob\nby"
    once = clean_lines(lines_df(spark, [line(f), line(tail="\t")]))
    twice = clean_lines(once.withColumnRenamed("line", "value"))
    assert sorted(r.line for r in once.collect()) == sorted(r.line for r in twice.collect())
    assert all(len(r.line.split("\t")) == 17 for r in twice.collect())
