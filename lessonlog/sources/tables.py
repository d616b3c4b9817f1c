"""Reading the named Parquet tables and raw text logs; writing text and Parquet outputs."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Where the tables lie that ``written`` has made.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table by name; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read log files as plain lines (``value``), no header, no quoting.

    Only a line feed ends a line, so a carriage return at the end of a line
    stays part of its last field. The CSV reader is not used because it pads
    short rows and unquotes fields.
    """
    return spark.read.option("lineSep", "\n").text(path)


def compact_files(df: DataFrame, files: int | None = 3) -> DataFrame:
    """At most ``files`` output partitions, merged without a shuffle (``coalesce``).

    Coalescing also limits the last stage to ``files`` tasks; ``None`` keeps
    the input partitioning, the right choice for large inputs.
    """
    return df if files is None else df.coalesce(files)


def write_lines(df: DataFrame, path: str, files: int | None = 3, column: str = "line") -> None:
    """Write one text line per row into a new folder; fails if the folder exists."""
    out = compact_files(df.select(F.col(column).alias("value")), files)
    out.write.mode("errorifexists").option("lineSep", "\n").text(path)


write_event_log = write_lines


def read_behavior_table(spark: SparkSession, name: str = "dwd.user_behavior") -> DataFrame:
    """The behaviour table by its catalog name (Hive or in-memory catalog)."""
    return spark.table(name)


def overwrite_day_report(df: DataFrame, table: str) -> None:
    """Replace the whole content of a catalog report table, creating it if absent.

    Columns bind by position, as ``INSERT OVERWRITE`` does; an empty ``df``
    leaves the table empty. Static overwrite is used so no stale rows stay.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.write.insertInto(table, overwrite=True)
    else:
        df.write.mode("overwrite").saveAsTable(table)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's intermediate output or streaming checkpoint.

    It lives under the shared folder the session names in ``spark.checkpoint.dir``.
    Where that is unset and Spark runs in local mode, a folder is created under
    the system temp directory and registered as the checkpoint dir; on a
    cluster an unset setting is an error, since executors would not share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="lessonlog-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/lessonlog/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    Cuts lineage: a lost executor costs the tasks it ran, not the steps before.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables made by ``written``, once all that was built from them is written itself."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
