"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from lessonlog.functions.dates import day_text, local_day, parse_day, utc_day, utc_hour_start
from lessonlog.functions.fields import (
    event_time_value,
    field,
    field_count,
    is_valid_line,
    log_fields,
    nth_field,
    strict_int,
    strict_long,
    trimmed,
    unsigned_long,
)
from lessonlog.functions.ipv4 import ipv4_number, is_ipv4
from lessonlog.functions.masking import clean_fields_line, mask_phone, repair_username

__all__ = [
    "clean_fields_line",
    "day_text",
    "event_time_value",
    "field",
    "field_count",
    "ipv4_number",
    "is_ipv4",
    "is_valid_line",
    "local_day",
    "log_fields",
    "mask_phone",
    "nth_field",
    "parse_day",
    "repair_username",
    "strict_int",
    "strict_long",
    "trimmed",
    "unsigned_long",
    "utc_day",
    "utc_hour_start",
]
