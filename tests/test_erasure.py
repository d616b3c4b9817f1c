"""Erasing accounts: what goes, what stays, and what a run that breaks off leaves.

All events and log lines are made up for the tests, malformed ones included.
"""

from __future__ import annotations

import pytest

from lessonlog.plans import erasure
from lessonlog.schema import BEHAVIOR_SCHEMA

REST = "\t".join(["ann", *"abcdefghijklmno"])
LOGS = {
    "d/1.log": [
        f"7\t{REST}", "8\tbro", f"ken{REST}", f"007\t{REST}", "7", "7\tbro", "\t".join("abcdefghijklmnop") + "\t\t",
        "7\tbro", "no rest", "77\tx", "", None, "7 \tx", "7\ta\tb", "\t".join("abcdefghijklmnop"),
    ],
    "d/2.log": ["\t".join("abcdefghijklmnop"), "9\tx"],
    "d/3.log": ["7"],
}
GONE = {("d/1.log", n) for n in (1, 4, 5, 6, 7, 8, 14)} | {("d/3.log", 1)}


@pytest.fixture()
def root(spark, scratch_dir):
    rows = [(uid, dt) for dt, uids in {"20260301": [7, 7, 8, None], "20260302": [8], "20260303": [7]}.items() for uid in uids]
    events = spark.createDataFrame([(u, *[None] * 16, dt) for u, dt in rows], BEHAVIOR_SCHEMA)
    lines = spark.createDataFrame([(v, f, i) for f, vs in LOGS.items() for i, v in enumerate(vs, 1)], erasure.SCHEMAS["behavior_log_lines"])
    erasure.lay_out({"user_behavior": events, "behavior_log_lines": lines}, scratch_dir)
    return scratch_dir


def _left(spark, root):
    lines = erasure.read_source(spark, root, "behavior_log_lines").collect()
    assert all(r.value == LOGS[r.log_file][r.line_no - 1] for r in lines)
    events = erasure.read_source(spark, root, "user_behavior").collect()
    return sorted((r.dt, r.uid or 0) for r in events), {(r.log_file, r.line_no) for r in lines}


AFTER = ([("20260301", 0), ("20260301", 8), ("20260302", 8)], {(f, i) for f, vs in LOGS.items() for i in range(1, len(vs) + 1)} - GONE)


def test_account_is_gone_and_everything_else_stays(spark, root):
    removed = {tuple(r) for r in erasure.erase(spark, root, [7, 12345]).collect()}
    assert removed == {
        ("user_behavior", "20260301", 4, 2), ("user_behavior", "20260303", 1, 1),
        ("behavior_log_lines", "d/1.log", 15, 7), ("behavior_log_lines", "d/3.log", 1, 1),
    }
    assert _left(spark, root) == AFTER
    assert erasure.erase(spark, root, [7]).count() == 0
    assert spark.read.schema(BEHAVIOR_SCHEMA).parquet(f"{root}/staged/user_behavior").count() == 0


def test_a_run_that_breaks_off_is_finished_by_the_next(spark, root, monkeypatch):
    def broken(*args):
        raise OSError("broken off for the test")

    with monkeypatch.context() as m:
        # The parts of both tables are replaced in part only.
        m.setattr(erasure, "empty_partitions", broken)
        with pytest.raises(OSError):
            erasure.erase(spark, root, [7])
    assert _left(spark, root) == AFTER
    assert erasure.erase(spark, root, []).count() == 0
    assert _left(spark, root) == AFTER
    assert spark.read.schema(BEHAVIOR_SCHEMA).parquet(f"{root}/user_behavior").where("uid = 7").isEmpty()


def test_few_accounts_are_sent_to_the_rows(spark, root, monkeypatch):
    plans = []

    def noting(mark):
        def run(rows, accounts):
            marked = mark(rows, accounts)
            plans.append(marked._jdf.queryExecution().executedPlan().toString())
            return marked

        return run

    monkeypatch.setattr(erasure, "_MARK", {source: noting(mark) for source, mark in erasure._MARK.items()})
    erasure.erase(spark, root, [7])
    assert len(plans) == 4 and not any("SortMergeJoin" in plan for plan in plans)
