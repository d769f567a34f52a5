"""Tables replaced whole by writing a new version folder.

A table is a folder of versions ``v=<timestamp>-<id>``.  A version becomes
visible only when Spark's commit has written its ``_SUCCESS`` marker, so a job
stopped part-way leaves the previous version in force and a rerun never
appends.  Readers take the newest committed version.  Old versions are kept;
removing them is left to the operator's retention policy.

Every landing folder has a warehouse of its own.  A job marked ``stored_as``
replaces its table there; other jobs read the table through ``current``, in this
session or a later one.

A table can be given to SQL users as a view in Spark's catalog (``publish_view``).
The view shows one version, and every later write of the table moves it on.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable
from functools import wraps
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from resultlake import __version__
from resultlake.session import warehouse_root

Job = Callable[[SparkSession, str], DataFrame]

# View property that names the table a view shows.
SHOWN_TABLE = "resultlake.table"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _stamp(milliseconds: int) -> str:
    """A point in time as version names hold it; later times sort after earlier ones."""
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime(milliseconds // 1000))}{milliseconds % 1000:03d}"


def new_version(table_path: str) -> str:
    """Path of a version that begins now."""
    return f"{table_path.rstrip('/')}/v={_stamp(time.time_ns() // 1_000_000)}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    fs, jvm = _fs(spark, table_path)
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(status.getPath().toString())
    return sorted(out)


def write_version(df: DataFrame, table_path: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new version of the table and return the version's path."""
    version = new_version(table_path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(version)
    if _shown_table(df.sparkSession, view_name(df.sparkSession, table_path)) == table_path:
        publish_view(df.sparkSession, table_path)
    return version


def view_name(spark: SparkSession, table_path: str) -> str:
    """Quoted catalog name of a table's view: ``dwd/notes`` is shown as ``dwd_notes`` in the current database.

    The database is part of the name, so that a temporary view of one session never hides the stored one.
    """
    name = "_".join(table_path.rstrip("/").split("/")[-2:]).replace("`", "``")
    return f"`{spark.catalog.currentDatabase()}`.`{name}`"


def _shown_table(spark: SparkSession, view: str) -> str | None:
    if not spark.catalog.tableExists(view):
        return None
    return next((r.value for r in spark.sql(f"SHOW TBLPROPERTIES {view}").collect() if r.key == SHOWN_TABLE), None)


def publish_view(spark: SparkSession, table_path: str) -> str:
    """Show the table's newest version as a view in Spark's catalog, open to every session, and return the view's name.

    Partitions are named one by one, since Spark would read a folder ``suite=02030`` as a number.
    """
    version = committed_versions(spark, table_path)[-1]
    fs, jvm = _fs(spark, version)
    folders = sorted(name for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(version)) if "=" in (name := status.getPath().getName()))
    parts = [f"SELECT {_text(unquote(value))} AS `{column}`, * FROM parquet.`{version}/{column}={value}`" for column, value in (f.split("=", 1) for f in folders)]
    shown = " UNION ALL ".join(parts) or f"SELECT * FROM parquet.`{version}`"
    view = view_name(spark, table_path)
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ({_text(SHOWN_TABLE)} = {_text(table_path)}) AS {shown}")
    return view


def _text(value: str) -> str:
    """A SQL text literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_version(spark: SparkSession, version: str) -> DataFrame:
    """A version as it was written.  A column that it is partitioned by is text and comes first.

    Left to itself, Spark would read a folder ``suite=02030`` as the number 2030.
    """
    fs, jvm = _fs(spark, version)
    names = (status.getPath().getName() for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(version)))
    column = next((name.split("=")[0] for name in names if "=" in name), None)
    found = spark.read.parquet(version)
    if column is None:
        return found
    others = [f for f in found.schema.fields if f.name != column]
    return spark.read.schema(T.StructType([T.StructField(column, T.StringType()), *others])).parquet(version).select(column, *(f"`{f.name}`" for f in others))


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    versions = committed_versions(spark, table_path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_path}")
    return read_version(spark, versions[-1])


def warehouse_of(spark: SparkSession, input_dir: str) -> str:
    """Folder of the tables that this release of the library makes from the landing folder ``input_dir``."""
    return f"{warehouse_root(spark)}/{__version__}/{re.sub(r'[^A-Za-z0-9.]+', '-', input_dir).strip('-.') or 'landing'}"


def stored_as(table: str, partition_by: str | None = None) -> Callable[[Job], Job]:
    """Make a job replace ``table`` in the warehouse of its landing folder with its result, and return what it stored."""

    def storing(job: Job) -> Job:
        @wraps(job)
        def run(spark: SparkSession, input_dir: str) -> DataFrame:
            return read_version(spark, write_version(job(spark, input_dir), f"{warehouse_of(spark, input_dir)}/{table}", partition_by))

        run.table = table
        return run

    return storing


def last_landing(spark: SparkSession, input_dir: str) -> str:
    """When a landing table was last replaced or added to, as version names hold it."""
    fs, jvm = _fs(spark, input_dir)
    tables = fs.listStatus(jvm.org.apache.hadoop.fs.Path(input_dir))
    return _stamp(max((status.getModificationTime() for status in tables), default=0))


def current(job: Job, spark: SparkSession, input_dir: str) -> DataFrame:
    """The table that ``job`` stores.  The job runs first if it has stored nothing since the last landing."""
    versions = committed_versions(spark, f"{warehouse_of(spark, input_dir)}/{job.table}")
    if versions and versions[-1].rsplit("/v=", 1)[1] > last_landing(spark, input_dir):
        return read_version(spark, versions[-1])
    return job(spark, input_dir)
