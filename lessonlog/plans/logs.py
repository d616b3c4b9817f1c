"""Jobs over raw log lines: cleaning, quarantine, parsing and loading the behaviour table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlog.functions.dates import day_text, utc_day
from lessonlog.functions.fields import is_valid_line, log_fields, nth_field, strict_long
from lessonlog.functions.masking import mask_phone, repair_username
from lessonlog.operators.records import clean_lines, parse_events as parse_lines, quarantine_invalid_lines as rejected, typed_fields
from lessonlog.plans.common import behavior, log_lines
from lessonlog.schema import BEHAVIOR_COLUMNS, EVENT_FIELDS, EVENT_TIME, MAX_EVENT_TIME
from lessonlog.sources.tables import read_event_log, work_dir, write_lines
from lessonlog.plans.reports import check_day
from lessonlog.sources.warehouse import read_back, replace_partitions, replace_table, write_day_partitions

_SPLIT = "string_split(rtrim(value, chr(9)), chr(9))"


def _mask_sql(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} = '' THEN '' "
        f"WHEN length({x}) = 10 AND substr({x}, 4, 3) = 'xxx' THEN {x} "
        f"WHEN length({x}) >= 11 THEN substr({x}, 1, 3) || 'xxx' || substr({x}, 8, 4) ELSE 'xxx' END)"
    )


def _typed_sql(prefix: str = "f") -> str:
    cols = []
    for i, (name, dtype) in enumerate(EVENT_FIELDS, start=1):
        x = f"{prefix}[{i}]"
        if dtype.typeName() == "long":
            cols.append(f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN try_cast({x} AS BIGINT) END AS {name}")
        elif dtype.typeName() == "integer":
            cols.append(f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN try_cast({x} AS INTEGER) END AS {name}")
        else:
            cols.append(f"{x} AS {name}")
    return ",\n  ".join(cols)


_REPAIRED_NAME = "CASE WHEN f[2] IN ('', 'Null') THEN f[2] ELSE replace(f[2], chr(10), '') END"

CLEAN_EVENT_LOG_SQL = f"""
WITH p AS (SELECT {_SPLIT} AS f FROM behavior_log_lines)
SELECT array_to_string(list_concat([f[1], {_REPAIRED_NAME}], f[3:9], [{_mask_sql('f[10]')}], f[11:17]), chr(9)) AS line
FROM p WHERE len(f) = 17
"""

PARSE_EVENTS_SQL = f"""
WITH p AS (SELECT log_file, line_no, {_SPLIT} AS f FROM behavior_log_lines)
SELECT {_typed_sql()}, log_file, line_no FROM p WHERE len(f) = 17
"""

QUARANTINE_INVALID_LINES_SQL = f"""
WITH p AS (SELECT log_file, line_no, value, len({_SPLIT}) AS n FROM behavior_log_lines)
SELECT log_file, line_no, value,
  CASE WHEN value IS NULL THEN 'null_value' WHEN value = '' THEN 'empty'
       WHEN n < 17 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason
FROM p WHERE value IS NULL OR n <> 17
"""

_CLEANED = f"""
WITH p AS (SELECT log_file, line_no, {_SPLIT} AS f FROM behavior_log_lines),
c AS (SELECT log_file, line_no, list_concat([f[1], {_REPAIRED_NAME}], f[3:9], [{_mask_sql('f[10]')}], f[11:17]) AS f
      FROM p WHERE len(f) = 17),
t AS (SELECT {_typed_sql()}, log_file, line_no FROM c)
"""

LOAD_BEHAVIOR_TABLE_SQL = _CLEANED + """
SELECT * EXCLUDE (log_file, line_no), strftime(DATE '1970-01-01' + CAST(floor(event_time / 86400) AS INTEGER), '%Y%m%d') AS dt,
  log_file, line_no
FROM t WHERE event_time BETWEEN 0 AND 253402300799
"""

MASK_PHONE_NUMBERS_SQL = f"""
SELECT * REPLACE ({_mask_sql('phone')} AS phone) FROM user_behavior
"""

LOADED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in EVENT_FIELDS]
    + [
        T.StructField("dt", T.StringType(), True),
        T.StructField("log_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
)


FILTER_VALID_RECORDS_SQL = f"""
SELECT log_file, line_no, value FROM behavior_log_lines WHERE len({_SPLIT}) = 17
"""

FORMAT_EVENTS_SQL = f"""
WITH p AS (SELECT log_file, line_no, {_SPLIT} AS f FROM behavior_log_lines),
t AS (SELECT {_typed_sql()}, log_file, line_no FROM p WHERE len(f) = 17)
SELECT log_file, line_no, concat_ws(chr(9), coalesce(CAST(uid AS VARCHAR), ''), coalesce(username, ''), coalesce(gender, ''),
  coalesce(CAST(user_level AS VARCHAR), ''), coalesce(CAST(user_flag AS VARCHAR), ''), coalesce(os, ''), coalesce(channel, ''),
  coalesce(network, ''), coalesce(ip, ''), coalesce(phone, ''), coalesce(CAST(video_id AS VARCHAR), ''),
  coalesce(CAST(video_length AS VARCHAR), ''), coalesce(CAST(start_video_time AS VARCHAR), ''),
  coalesce(CAST(end_video_time AS VARCHAR), ''), coalesce(app_version, ''), coalesce(event_key, ''),
  coalesce(CAST(event_time AS VARCHAR), '')) AS line
FROM t
"""


def filter_valid_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw log lines of exactly 17 fields (after trailing tabs), unchanged."""
    from lessonlog.operators.records import filter_valid_lines

    return filter_valid_lines(log_lines(spark, base_dir)).select("log_file", "line_no", "value")


def format_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid raw lines parsed and written back as canonical lines (numbers in plain decimal)."""
    from lessonlog.operators.records import format_events as fmt

    return fmt(parse_lines(log_lines(spark, base_dir), keep=["log_file", "line_no"]), keep=["log_file", "line_no"])


def clean_event_log_files(spark: SparkSession, input_path: str, output_path: str, files: int | None = 3) -> None:
    """Clean a folder of raw log text into a new folder of masked lines.

    Reads plain lines (only a line feed ends a line, so a carriage return at
    the end of a line stays part of its last field), keeps valid lines, masks
    phones, repairs user names and writes at most ``files`` files; fails if
    ``output_path`` exists.
    """
    write_lines(clean_lines(read_event_log(spark, input_path)), output_path, files)


def clean_event_log(spark: SparkSession, base_dir: str, files: int = 3) -> DataFrame:
    """Cleaned log lines of the raw log table, written to a new folder and read back."""
    out = work_dir(spark, "clean_event_log")
    write_lines(clean_lines(log_lines(spark, base_dir)), out, files)
    return read_event_log(spark, out).select(F.col("value").alias("line"))


def parse_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid raw log lines as typed events, with their log file and line number."""
    return parse_lines(log_lines(spark, base_dir), keep=["log_file", "line_no"])


def quarantine_invalid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected raw line with the reason, written to a quarantine folder and read back."""
    out = work_dir(spark, "quarantine")
    bad = rejected(log_lines(spark, base_dir)).select("log_file", "line_no", "value", "reason")
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def cleaned_events(lines: DataFrame) -> DataFrame:
    """Valid lines, cleaned and typed, with ``dt`` (UTC day of event time, yyyyMMdd) and ``_usable``.

    A line is usable when its event time lies in 0 .. 9999-12-31 23:59:59 UTC.
    """
    keep = ["log_file", "line_no"]
    # The event time is the last field, which cleaning leaves alone: the usable
    # test reads it from the raw line, so a filter on it stays cheap after pushdown.
    raw_time = strict_long(nth_field("value", EVENT_TIME))
    usable = F.coalesce(raw_time.between(0, MAX_EVENT_TIME), F.lit(False))
    split = lines.where(is_valid_line("value")).select(*keep, usable.alias("_usable"), log_fields("value").alias("_f"))
    edited = split.select(
        *keep,
        "_usable",
        F.concat(
            F.slice("_f", 1, 1), F.array(repair_username(F.get(F.col("_f"), 1))), F.slice("_f", 3, 7),
            F.array(mask_phone(F.get(F.col("_f"), 9))), F.slice("_f", 11, 7),
        ).alias("_f"),
    )
    typed = edited.select(*typed_fields(F.col("_f")), *keep, "_usable")
    return typed.withColumn("dt", day_text(utc_day(F.col("event_time"))))


def load_lines(lines: DataFrame, table_path: str, quarantine_path: str, day: str | None = None) -> None:
    """Load raw lines into the day-partitioned behaviour table at ``table_path``.

    With ``day`` (yyyyMMdd) only the events of that day are loaded and only its
    partition is replaced, also when no event of the day is left; late events
    of other days in the same log leave those days alone. Without it the lines
    are taken as the whole history and replace the whole table. Valid lines
    with an unusable event time go to ``quarantine_path``, a folder per log
    file, which a rerun replaces. The two writes read the input separately, so
    the input should be a stable table or files.
    """
    events = cleaned_events(lines)
    loaded = events.where("_usable").select(*BEHAVIOR_COLUMNS, "log_file", "line_no")
    if day is None:
        write_day_partitions(loaded, table_path, replace_all=True)
    else:
        replace_table(loaded.where(F.col("dt") == check_day(day)).drop("dt"), f"{table_path}/dt={day}")
    replace_partitions(events.where(~F.col("_usable")).drop("_usable", "dt"), quarantine_path, lines.select("log_file"))


def load_behavior_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw log lines loaded into a new day-partitioned behaviour table, read back."""
    root = work_dir(spark, "behavior_table")
    table, quarantine = f"{root}/user_behavior", f"{root}/quarantine"
    load_lines(log_lines(spark, base_dir), table, quarantine)
    return read_back(spark, table, LOADED_SCHEMA).select(*[f.name for f in LOADED_SCHEMA.fields])


def mask_phone_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The behaviour table with phones masked to the first three and last four digits."""
    df = behavior(spark, base_dir)
    return df.withColumn("phone", mask_phone(F.col("phone"))).select(*BEHAVIOR_COLUMNS)


__all__ = [
    "clean_event_log",
    "clean_event_log_files",
    "load_behavior_table",
    "load_lines",
    "mask_phone_numbers",
    "parse_events",
    "quarantine_invalid_lines",
    "read_event_log",
]
