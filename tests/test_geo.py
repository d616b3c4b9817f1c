"""Region lookup boundaries, range validation and the join plan. Ranges are made up for the tests."""

from __future__ import annotations

import pytest

from lessonlog.operators.geo import OverlappingRangesError, validate_ip_ranges, with_region

RANGES = [
    (16777216, 16777471, "CN", "A"),       # 1.0.0.0 - 1.0.0.255
    (16777472, 17039359, "CN", "B"),       # 1.0.1.0 - 1.3.255.255, spans four /16 blocks
    (16777216, 17039359, "EN", "b"),
]


def ranges_df(spark, rows=RANGES):
    return spark.createDataFrame(rows, "ip_start long, ip_end long, lang string, region string")


@pytest.mark.parametrize(
    ("ip", "region"),
    [("1.0.0.0", "A"), ("1.0.0.255", "A"), ("1.0.1.0", "B"), ("1.2.0.7", "B"), ("1.3.255.255", "B"),
     ("1.4.0.0", "未知"), ("999.1.1.1", "未知"), ("::1", "未知"), ("", "未知"), (None, "未知"),
     (" 1.0.0.1", "未知"), ("1.0.0", "未知"), ("01.0.0.1", "A"), ("1.0.0.1\n", "未知")],
)
def test_lookup(spark, ip, region):
    df = spark.createDataFrame([(ip,)], "ip string")
    out = with_region(df, ranges_df(spark)).collect()
    assert len(out) == 1 and out[0].region == region


def test_one_row_out_per_row_in(spark):
    df = spark.createDataFrame([("1.2.3.4",)] * 5 + [("x",)] * 3, "ip string")
    assert with_region(df, ranges_df(spark)).count() == 8


def test_lookup_plans_a_hash_join(spark):
    df = spark.createDataFrame([("1.2.3.4",)], "ip string")
    plan = with_region(df, ranges_df(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_overlap_fails_lookup(spark):
    bad = RANGES + [(16777300, 16777500, "CN", "C")]
    df = spark.createDataFrame([("1.0.0.1",)], "ip string")
    with pytest.raises(OverlappingRangesError):
        with_region(df, ranges_df(spark, bad))


def test_validate_finds_every_problem(spark):
    rows = RANGES + [
        (16777300, 16777500, "CN", "C"),       # overlaps A and B
        (50, 10, "CN", "D"),                   # inverted
        (-5, 3, "EN", "E"),                    # outside
        (4294967290, 4294967300, "EN", "F"),   # outside
    ]
    found = {(r.lang, r.ip_start, r.problem) for r in validate_ip_ranges(ranges_df(spark, rows)).collect()}
    assert found == {
        ("CN", 16777216, "overlap"), ("CN", 16777472, "overlap"), ("CN", 16777300, "overlap"),
        ("CN", 50, "inverted"), ("EN", -5, "outside"), ("EN", 4294967290, "outside"),
    }


def test_clean_ranges_have_no_problems(spark):
    assert validate_ip_ranges(ranges_df(spark)).count() == 0


def test_repeated_range_rows_are_one_range(spark):
    df = spark.createDataFrame([("1.0.0.7",)], "ip string")
    out = with_region(df, ranges_df(spark, RANGES + [RANGES[0]])).collect()
    assert [r.region for r in out] == ["A"]


def test_whole_address_space_range(spark):
    rows = [(0, 4294967295, "EN", "world"), (16777216, 16777471, "EN", "inside"), (0, 4294967295, "CN", "all")]
    found = {(r.lang, r.ip_start, r.problem) for r in validate_ip_ranges(ranges_df(spark, rows)).collect()}
    assert found == {("EN", 0, "overlap"), ("EN", 16777216, "overlap")}
    df = spark.createDataFrame([("255.255.255.255",), ("0.0.0.0",), ("8.8.8.8",)], "ip string")
    assert {r.region for r in with_region(df, ranges_df(spark, rows)).collect()} == {"all"}


def test_shuffled_join_when_ranges_are_large(spark):
    df = spark.createDataFrame([("1.0.0.9",), ("1.2.3.4",), ("9.9.9.9",), (None,)], "ip string")
    small = sorted(r.region for r in with_region(df, ranges_df(spark)).collect())
    joined = with_region(df, ranges_df(spark), broadcast_rows=0)
    assert sorted(r.region for r in joined.collect()) == small == ["A", "B", "未知", "未知"]
