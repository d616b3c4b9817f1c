"""Erasing accounts from the behaviour table and the raw logs.

Both are kept as Parquet tables with a folder per part: a day of the behaviour
table, a file of the raw log. An erasure first writes what stays of the parts
that lose rows into a staging table and checks it. Then it notes these parts in
a journal, replaces them, and clears the note and the staging table. While a
part is noted, ``read_source`` takes it from the staging table, so readers find
every part whole at any time; a run that breaks off is finished by the next.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlog.functions.fields import field_count
from lessonlog.schema import BEHAVIOR_SCHEMA
from lessonlog.sources.serving import SnapshotStore
from lessonlog.sources.tables import read_table, work_dir, written
from lessonlog.sources.warehouse import empty_partitions, path_exists, read_back, replace_table, write_day_partitions

#: The account of the load tests.
LOAD_TEST_UID = 900000000

#: The partition column of each table.
PARTS = {"user_behavior": "dt", "behavior_log_lines": "log_file"}
SCHEMAS = {
    "user_behavior": BEHAVIOR_SCHEMA,
    "behavior_log_lines": T.StructType().add("value", "string").add("log_file", "string").add("line_no", "long"),
}
_NOTED = T.StructType().add("source", "string").add("part", "string")

#: What erasing the load-test account removes, in DuckDB.
ERASE_ACCOUNTS_SQL = f"""
WITH l AS (
  SELECT log_file, line_no, string_split(rtrim(value, chr(9)), chr(9)) AS f, string_split(value, chr(9)) AS raw FROM behavior_log_lines),
o AS (SELECT *, coalesce(regexp_full_match(raw[1], '0*{LOAD_TEST_UID}'), false) AS own FROM l),
r AS (
  SELECT o.log_file, o.own OR (len(o.f) = 16 AND p.log_file IS NOT NULL) AS gone
  FROM o LEFT JOIN o p ON p.log_file = o.log_file AND p.line_no + 1 = o.line_no AND p.own AND len(p.raw) = 2),
a AS (
  SELECT 'user_behavior' AS source, dt AS part, coalesce(uid = {LOAD_TEST_UID}, false) AS gone FROM user_behavior
  UNION ALL SELECT 'behavior_log_lines', log_file, coalesce(gone, false) FROM r)
SELECT source, part, count(*) AS rows_before, count(*) FILTER (WHERE gone) AS rows_erased
FROM a GROUP BY ALL HAVING rows_erased > 0
"""


class ErasureIncomplete(RuntimeError):
    """Rows of an erased account would have stayed."""


def mark_events(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """``events`` with ``_erase``: whether the row belongs to one of ``accounts`` (a column uid)."""
    gone = accounts.select(F.col("uid").alias("_uid")).distinct()
    return events.join(gone, events["uid"] == gone["_uid"], "left").withColumn("_erase", F.col("_uid").isNotNull()).drop("_uid")


def mark_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Raw log lines with ``_erase``: whether the line belongs to one of ``accounts``.

    The text before the first tab names the account, also in malformed lines.
    A line feed inside a user name breaks an event in two; the second half
    names no account and goes with the first.
    """
    first = F.substring_index("value", "\t", 1)
    number = F.when(first.rlike(r"^[0-9]+\z"), F.regexp_replace(first, "^0+(?=[0-9])", ""))
    gone = accounts.select(F.col("uid").cast("string").alias("_uid")).distinct()
    own = lines.join(gone, number == gone["_uid"], "left").withColumn("_own", F.col("_uid").isNotNull()).drop("_uid")
    tabs = F.length("value") - F.length(F.replace("value", F.lit("\t"), F.lit("")))
    halves = own.where(F.col("_own") & (tabs == 1)).select(F.col("log_file").alias("_file"), (F.col("line_no") + 1).alias("_line")).distinct()
    # Written first, so that Spark knows how few there are and need not shuffle the log.
    halves = written(halves, "broken-lines")
    joined = own.join(halves, (F.col("log_file") == F.col("_file")) & (F.col("line_no") == F.col("_line")), "left")
    second = F.col("_file").isNotNull() & F.coalesce(field_count("value") == 16, F.lit(False))
    return joined.withColumn("_erase", F.col("_own") | second).drop("_own", "_file", "_line")


_MARK = {"user_behavior": mark_events, "behavior_log_lines": mark_lines}


def _journal(spark: SparkSession, root: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{root}/journal", {"noted": _NOTED})


def _staged(root: str, source: str) -> str:
    return f"{root}/staged/{source}"


def read_source(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Table ``source`` under ``root``, every part whole, also while an erasure replaces it or after one broke off."""
    table = read_back(spark, f"{root}/{source}", SCHEMAS[source]).select(*SCHEMAS[source].names)
    noted = _journal(spark, root).read("noted").where(F.col("source") == source).select(F.col("part").alias("_part"))
    if noted.isEmpty():
        return table
    # One row per part, so it is broadcast.
    settled = table.join(F.broadcast(noted), table[PARTS[source]].eqNullSafe(F.col("_part")), "left_anti")
    return settled.unionByName(read_back(spark, _staged(root, source), SCHEMAS[source]))


def finish_erasure(spark: SparkSession, root: str) -> None:
    """Replace the parts that the journal notes by their staged rows, then clear the journal and the staging tables."""
    journal = _journal(spark, root)
    noted = journal.read("noted").collect()
    for source in sorted({r.source for r in noted}):
        kept, column = read_back(spark, _staged(root, source), SCHEMAS[source]), PARTS[source]
        write_day_partitions(kept, f"{root}/{source}", column, gathered=True)
        filled = {r[0] for r in kept.select(column).distinct().collect()}
        emptied = [r.part for r in noted if r.source == source and r.part not in filled]
        empty_partitions(kept.drop(column), f"{root}/{source}", column, emptied)
    if noted:
        journal.commit({"noted": spark.createDataFrame([], _NOTED)})
    for source, schema in SCHEMAS.items():
        if path_exists(spark, _staged(root, source)):
            replace_table(spark.createDataFrame([], schema), _staged(root, source))


def stage_erasure(spark: SparkSession, root: str, accounts: DataFrame) -> list[tuple[str, str, int, int]]:
    """Stage and note the parts that lose rows; returns (source, part, rows before, rows erased) of each."""
    removed = []
    for source, column in PARTS.items():
        marked = _MARK[source](read_source(spark, root, source), accounts)
        counts = marked.groupBy(column).agg(F.count(F.lit(1)).alias("n"), F.count_if("_erase").alias("gone")).where("gone > 0").collect()
        if not counts:
            continue
        removed += [(source, r[column], r.n, r.gone) for r in counts]
        touched = spark.createDataFrame([(r[column],) for r in counts], "_part string")
        kept = marked.where(~F.col("_erase")).drop("_erase").join(F.broadcast(touched), F.col(column).eqNullSafe(F.col("_part")), "left_semi")
        write_day_partitions(kept, _staged(root, source), column, replace_all=True, gathered=True)
        staged = read_back(spark, _staged(root, source), SCHEMAS[source])
        if staged.count() != sum(r.n - r.gone for r in counts) or not _MARK[source](staged, accounts).where("_erase").isEmpty():
            raise ErasureIncomplete(f"{source}: the staged parts are not the old ones without the erased rows")
    if removed:
        _journal(spark, root).commit({"noted": spark.createDataFrame([r[:2] for r in removed], _NOTED)})
    return removed


def erase(spark: SparkSession, root: str, uids: Iterable[int]) -> DataFrame:
    """Erase accounts from both tables under ``root``; one row per part that lost anything.

    Only parts that lose rows are rewritten. Erasing the same accounts again
    finds nothing. Rows without an account stay.
    """
    finish_erasure(spark, root)
    # Written, so that Spark knows their number: few accounts are sent to the rows, not the rows shuffled to them.
    accounts = written(spark.createDataFrame([(u,) for u in uids], "uid long"), "accounts")
    removed = stage_erasure(spark, root, accounts)
    finish_erasure(spark, root)
    return spark.createDataFrame(removed, "source string, part string, rows_before long, rows_erased long")


def lay_out(tables: dict[str, DataFrame], root: str) -> None:
    """Write the tables under ``root`` the way ``erase`` expects them, a folder per part."""
    for source, df in tables.items():
        write_day_partitions(df.select(*SCHEMAS[source].names), f"{root}/{source}", PARTS[source])


def erase_accounts(spark: SparkSession, base_dir: str, uids: Iterable[int] = (LOAD_TEST_UID,)) -> DataFrame:
    """What erasing ``uids`` removes from each day and log file, carried out on a copy of the tables."""
    root = work_dir(spark, "erasure")
    lay_out({source: read_table(spark, base_dir, source) for source in PARTS}, root)
    return erase(spark, root, uids)
