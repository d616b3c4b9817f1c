"""Physical plans: no Python in batch jobs, one pruned scan for a day, partial top-k, narrow cleaning."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from lessonlog.operators.engagement import course_study_counts
from lessonlog.operators.records import clean_lines
from lessonlog.plans import activity, engagement, geo, messages, orders, quality, users
from lessonlog.plans.common import behavior, log_lines

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _batch_jobs():
    out = []
    for mod in (activity, engagement, geo, messages, orders, quality, users):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "base_dir"]:
                out.append(pytest.param(fn, id=f"{mod.__name__.split('.')[-1]}.{name}"))
    return out


@pytest.mark.parametrize("job", _batch_jobs())
def test_batch_plans_stay_in_the_jvm(spark, sf0001, job):
    assert not PYTHON_NODES.search(plan_of(job(spark, sf0001)))


def test_day_report_scans_once_and_prunes(spark, sf0001):
    plan = plan_of(course_study_counts(behavior(spark, sf0001).where(F.col("dt") == "20260315")))
    assert plan.count("FileScan parquet") == 1
    assert "EqualTo(dt,20260315)" in plan


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in plan_of(engagement.top_watchers_daily(spark, sf0001))


def test_cleaning_is_narrow(spark, sf0001):
    plan = plan_of(clean_lines(log_lines(spark, sf0001)).coalesce(3))
    assert "Exchange" not in plan
    assert plan.count("split(") == 1


def test_rows_are_shuffled_before_they_are_compared(spark, sf001):
    for query in (quality.dedup_behavior_events, quality.duplicate_event_report):
        scan = plan_of(query(spark, sf001)).rsplit("Exchange", 1)[1]
        assert "FileScan" in scan and "Aggregate" not in scan
