"""Nightly runs in any order leave what one run over everything leaves.

All log lines are made up for the tests, malformed ones included.
"""

from __future__ import annotations

import pytest

from lessonlog.plans.logs import load_lines
from lessonlog.plans.nightly import REJECTED_SCHEMA, run_days, run_summary

SCHEMA = "value string, log_file string, line_no long"


def _line(uid, key: str, start="0", end="0", length="60", time="1772600000") -> str:
    return "\t".join([str(uid), "ann", "f", "1", "0", "ios", "web", "wifi", "10.0.0.1", "10012345678", "7", length, start, end, "1.0", key, time])


def _logs(spark, days: dict[str, list[str]]):
    rows = [(v, f"logs/{day}/app.log", i) for day, lines in days.items() for i, v in enumerate(lines, 1)]
    return spark.createDataFrame(rows, SCHEMA)


FIRST = [_line(1, "startVideo"), _line("007", "startVideo"), _line("anon", "startVideo"), _line(1, "endVideo", "100", "160"), "junk"]
SECOND = [_line(1, "endVideo", "100", "159"), _line(2, "startApp", time="abc"), _line(2, "endVideo", "", "160")]
DAYS = {"2026-03-01": FIRST, "2026-03-02": SECOND, "2026-02-30": [_line(5, "startVideo")], "tmp": ["x"]}
EXPECTED = {"20260301": (5, 4, 1, 2, 1), "20260302": (3, 3, 0, 0, 0), None: (2, 0, 2, 0, 0)}


def _summary(spark, root):
    return {r.dt: tuple(r)[1:] for r in run_summary(spark, root).collect()}


def test_order_and_repeats_of_runs_do_not_matter(spark, scratch_dir):
    logs = _logs(spark, DAYS)
    run_days(logs, f"{scratch_dir}/all")
    assert _summary(spark, f"{scratch_dir}/all") == EXPECTED
    for day in ("20260302", "20260301", "20260302"):
        run_days(logs, f"{scratch_dir}/single", day)
    assert _summary(spark, f"{scratch_dir}/single") == {d: c for d, c in EXPECTED.items() if d}


def test_grown_log_is_loaded_whole_and_an_emptied_day_leaves_nothing(spark, scratch_dir):
    run_days(_logs(spark, DAYS), scratch_dir)
    run_days(_logs(spark, DAYS | {"2026-03-02": [*SECOND, _line(9, "startVideo")]}), scratch_dir, "20260302")
    assert _summary(spark, scratch_dir) == EXPECTED | {"20260302": (4, 4, 0, 1, 0)}
    run_days(_logs(spark, DAYS | {"2026-03-01": ["broken"]}), scratch_dir, "20260301")
    assert _summary(spark, scratch_dir)["20260301"] == (1, 0, 1, 0, 0)
    run_days(_logs(spark, {"2026-03-02": SECOND}), scratch_dir, "20260301")
    assert "20260301" not in _summary(spark, scratch_dir)
    reasons = spark.read.schema(REJECTED_SCHEMA).parquet(f"{scratch_dir}/rejected").where("dt IS NULL").collect()
    assert sorted(r.reason for r in reasons) == ["no_log_day", "too_few_fields"]
    with pytest.raises(ValueError):
        run_days(_logs(spark, DAYS), scratch_dir, "20260230")


def test_reloading_a_day_without_usable_lines_empties_its_partition(spark, scratch_dir):
    table, bad = f"{scratch_dir}/table", f"{scratch_dir}/bad"
    load_lines(_logs(spark, {"a": [_line(1, "startApp")], "b": [_line(1, "startApp", time="abc")]}), table, bad, "20260304")
    assert (spark.read.parquet(table).count(), spark.read.parquet(bad).count()) == (1, 1)
    load_lines(_logs(spark, {"a": ["junk"], "b": ["junk"]}), table, bad, "20260304")
    assert (spark.read.parquet(f"{table}/dt=20260304").count(), spark.read.option("mergeSchema", "true").parquet(bad).count()) == (0, 0)
