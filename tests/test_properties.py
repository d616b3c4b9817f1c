"""Laws of cleaning, checked on generated lines (all made up by the generator)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lessonlog.operators.records import clean_lines, quarantine_invalid_lines

FIELD = st.one_of(
    st.text(alphabet=st.characters(blacklist_characters="\t\n"), max_size=12),
    st.sampled_from(["", "Null", "007", "12345", "13812345678", "138xxx5678", "abc\r", "１３８１２３４５６７８"]),
)
NAME = st.one_of(FIELD, st.text(alphabet="ab\n\r", max_size=6))


@st.composite
def log_line(draw):
    n = draw(st.sampled_from([0, 1, 15, 16, 17, 17, 17, 18]))
    fields = [draw(FIELD) for _ in range(n)]
    if n >= 2:
        fields[1] = draw(NAME)
    return "\t".join(fields) + draw(st.sampled_from(["", "", "\t", "\t\t", "\r"]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(log_line(), min_size=1, max_size=60))
def test_cleaning_laws(spark, lines):
    df = spark.createDataFrame([(v, "f", i) for i, v in enumerate(lines)], "value string, log_file string, line_no long")
    once = clean_lines(df, keep=["line_no"])
    out = {r.line_no: r.line for r in once.collect()}
    assert all(len(line.split("\t")) == 17 for line in out.values())
    twice = {r.line_no: r.line for r in clean_lines(once.withColumnRenamed("line", "value"), keep=["line_no"]).collect()}
    assert twice == out
    rejected = {r.line_no for r in quarantine_invalid_lines(df).collect()}
    assert rejected.isdisjoint(out) and rejected | set(out) == set(range(len(lines)))
