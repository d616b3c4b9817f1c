"""The acceptance run notices a job that counts wrongly; overlapping cohorts count each user once."""

from __future__ import annotations

import pytest

from lessonlog.plans import acceptance


def test_overlapping_cohorts_and_a_missing_row(spark):
    # Made-up cohorts: the second lies within the first, the third reaches beyond it.
    layout = "first_uid long, users long, steps array<string>, watch_seconds long, video_length long, ip string, event_day string"
    steps = ["startVideo", "endVideo", "completeOrder", "completeOrder"]
    rows = [(10, 10, steps, 5, 5, "10.0.0.1", "2026-03-01"), (12, 3, steps, 4, 5, "x", "2026-03-01"), (15, 10, steps[:1], 9, 5, "x", "2026-03-01"), (1, 0, steps, 9, 5, "x", "2026-03-02")]
    ranges = spark.createDataFrame([(167772160, 167772170, "CN", "north")], "ip_start long, ip_end long, lang string, region string")
    expected = acceptance.expected_numbers(spark.createDataFrame(rows, layout), ranges)
    got = {(r.measure, r.province): r.n for r in expected.where("n > 0").collect()}
    assert got == {("lines", None): 62, ("viewers", None): 15, ("completers", None): 10, ("orders", "north"): 20, ("orders", "未知"): 6}
    assert acceptance.compare(expected, expected).count() == 5
    with pytest.raises(acceptance.AcceptanceFailed):
        acceptance.compare(expected, expected.where("measure <> 'viewers'"))
