"""Result files on storage: every file of a store listed and read, the suite registry as text.

Stored results live under ``<root>/results/<suite>/<TYPE>/<file name>``.  Spark's
readers pass over empty files and names that begin with ``.`` or ``_``, and those
are the files that an audit looks for.  So tasks list the folders and open the
files themselves, on any file system that pyarrow reaches; names are taken as
they are, spaces, ``+`` and ``%`` included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.session import ship_package, stage

# Bytes that one task reads, about.
TASK_BYTES = 64 << 20


def open_store(root: str):
    """(file system, plain path) of a store's top folder."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    if root.startswith("file:"):
        root = "/" + root[len("file:") :].lstrip("/")
    return (LocalFileSystem(), root.rstrip("/")) if root.startswith("/") else FileSystem.from_uri(root)


def list_stored_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` at any depth: (path below it, suite, file_type, file_name, size_bytes, modified_at).

    Suite and type are the names of the two folders that hold the file.  One round per level of folders; each round deals the folders it found out to tasks.
    """
    ship_package()

    def listing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSelector, FileType

        store, top = open_store(root)
        for batch in batches:
            for folder in batch["path"]:
                entries = store.get_file_info(FileSelector(f"{top}/{folder}"))
                rows = [(e.type == FileType.Directory, f"{folder}/{e.base_name}".lstrip("/"), e.size or 0, e.mtime.astimezone(dt.timezone.utc).replace(tzinfo=None)) for e in entries]
                yield pd.DataFrame(rows, columns=["is_folder", "path", "size_bytes", "modified_at"]).astype({"modified_at": "datetime64[us]"})

    tasks = 4 * spark.sparkContext.defaultParallelism
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not levels or not folders.isEmpty():
        found = folders.repartition(tasks, "path").mapInPandas(listing, "is_folder boolean, path string, size_bytes long, modified_at timestamp_ntz")
        levels.append(stage(found, "store-listing"))
        folders = levels[-1].where("is_folder").select("path")
    parts = F.split("path", "/")
    return reduce(DataFrame.unionByName, levels).where("NOT is_folder").select(
        "path", F.try_element_at(parts, F.lit(-3)).alias("suite"), F.try_element_at(parts, F.lit(-2)).alias("file_type"),
        F.element_at(parts, -1).alias("file_name"), "size_bytes", "modified_at",
    )


def read_report_files(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """(path, fetched_at, html) of every file below ``root``, or of ``files``, the rows of an earlier listing.

    ``fetched_at`` is the file's modification time and ``html`` its whole content as text.

    Bytes that are no UTF-8 become replacement characters.  A file that has gone or
    may not be read has no content; any other failure stops the task, and Spark tries it again.
    """
    ship_package()

    def content(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = open_store(root)
        for batch in batches:
            for i, path in enumerate(batch["path"]):
                try:
                    with store.open_input_stream(f"{top}/{path}") as file:
                        text = file.read().decode("utf-8", "replace")
                except (FileNotFoundError, PermissionError):
                    text = None
                yield pd.DataFrame({"path": [path], "fetched_at": batch["modified_at"].iloc[i : i + 1].array, "html": [text]})

    files = list_stored_files(spark, root) if files is None else files
    tasks = max(4 * spark.sparkContext.defaultParallelism, (files.agg(F.sum("size_bytes")).first()[0] or 0) // TASK_BYTES)
    wanted = files.select("path", "modified_at").repartition(tasks, "path")
    return wanted.mapInPandas(content, "path string, fetched_at timestamp_ntz, html string")


def write_registry_text(entries: DataFrame, path: str) -> None:
    """Write ``suite|full_name`` lines (trimmed, in ``line_no`` order) as one text file."""
    lines = entries.orderBy("line_no").select(F.concat_ws("|", F.trim("suite"), F.trim("full_name")).alias("value"))
    lines.coalesce(1).write.mode("errorifexists").text(path)


def read_registry_text(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a registry text file, numbered from 1 in file order."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("_pos", "line"))
    return lines.select((F.col("_pos") + 1).cast("int").alias("line_no"), "line")
