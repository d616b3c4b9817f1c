"""Validating, quarantining, parsing and cleaning raw log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlog.functions.fields import field_count, is_valid_line, log_fields, strict_int, strict_long
from lessonlog.functions.masking import clean_fields_line
from lessonlog.schema import EVENT_FIELDS, FIELD_COUNT


def filter_valid_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Keep lines of exactly 17 fields after removing trailing tabs."""
    return df.where(is_valid_line(value))


def rejection_reason(value: Column) -> Column:
    """Why a line is rejected: 'null_value', 'empty', 'too_few_fields', 'too_many_fields', or NULL."""
    n = field_count(value)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(value == "", F.lit("empty"))
        .when(n < FIELD_COUNT, F.lit("too_few_fields"))
        .when(n > FIELD_COUNT, F.lit("too_many_fields"))
    )


def quarantine_invalid_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose line is not valid, with a ``reason`` column; valid lines are absent."""
    return df.withColumn("reason", rejection_reason(F.col(value))).where(F.col("reason").isNotNull())


def typed_fields(fields: Column) -> list[Column]:
    """The 17 fields as typed columns: numbers strictly parsed (else NULL), text unchanged."""
    cols = []
    for i, (name, dtype) in enumerate(EVENT_FIELDS):
        text = F.get(fields, i)
        if dtype.typeName() == "long":
            c = strict_long(text)
        elif dtype.typeName() == "integer":
            c = strict_int(text)
        else:
            c = text
        cols.append(c.alias(name))
    return cols


def format_events(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed events back to log lines: the 17 fields joined by tabs, numbers in plain decimal.

    A NULL field becomes an empty field, so every line keeps 17 positions.
    """
    keep = keep or []
    fields = [F.coalesce(F.col(n).cast("string"), F.lit("")) for n, _ in EVENT_FIELDS]
    return df.select(*keep, F.concat_ws("\t", *fields).alias("line"))


def parse_events(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Valid lines to typed events by position; ``keep`` columns are carried along.

    The line is split once into an array column and every field is read from
    it, so the split is not repeated per field.
    """
    keep = keep or []
    valid = df.where(is_valid_line(value)).select(*keep, log_fields(value).alias("_fields"))
    return valid.select(*typed_fields(F.col("_fields")), *keep)


def clean_lines(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Valid lines rejoined with the phone masked and line feeds removed from the user name."""
    keep = keep or []
    valid = df.where(is_valid_line(value)).select(*keep, log_fields(value).alias("_fields"))
    return valid.select(*keep, clean_fields_line(F.col("_fields")).alias("line"))


def repair_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Remove line feeds from the user-name field of valid lines; others unchanged.

    The repaired line is rejoined with tabs, trailing tabs dropped. Invalid
    lines and NULL values pass through as they are.
    """
    from lessonlog.functions.masking import repair_username

    cols = [c for c in df.columns if c != value]
    split = df.select(*cols, value, F.when(is_valid_line(value), log_fields(value)).alias("_f"))
    repaired = F.concat_ws(
        "\t",
        F.get(F.col("_f"), 0),
        repair_username(F.get(F.col("_f"), 1)),
        F.slice(F.col("_f"), 3, FIELD_COUNT - 2),
    )
    out = F.when(F.col("_f").isNotNull(), repaired).otherwise(F.col(value))
    return split.select(*[out.alias(value) if c == value else F.col(c) for c in df.columns])
