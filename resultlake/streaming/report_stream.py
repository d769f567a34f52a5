"""Streaming ingestion of landed report files.

Both jobs read the landing log as a file stream and process each micro-batch
with ``foreachBatch``, which appends the batch's rows, tagged with the batch id,
to the store; nothing is ever deleted.  A batch replayed after a stop reads
the same files (the streaming checkpoint records them) and appends the same
rows again, which the readers below absorb:

* documents: the landing with the greatest ``fetched_at`` per path wins, so
  rows arriving late, or older than what is stored, never replace newer ones;
* landing counts: each (batch, suite, day, path) row counted once, then sums
  per (suite, day) and distinct paths, so a path landing in several batches
  counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resultlake.functions.text import path_result_id, path_suite
from resultlake.operators.report_extract import extract_documents
from resultlake.plans.reports import latest_per_path
from resultlake.session import fresh_path
from resultlake.sources.tables import read_table
from resultlake.sources.versioned import read_current, write_version

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)
INGEST_COLUMNS = ["path", "fetched_at", "result_id", "hardware_vendor", "system", "base_result", "failed"]


def landing_stream(spark: SparkSession, pages_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing log as a file stream.  A folder is watched for new files; a single file is
    read through its parent folder with a name filter (file streams watch folders)."""
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pages_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(pages_path)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_reports(spark: SparkSession, pages_path: str, store: str, checkpoint: str, available_now: bool = True):
    """Start the ingestion stream; each landing is parsed once, in the batch that brings it."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        docs = latest_per_path(extract_documents(batch))
        docs.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(store)

    return _run(landing_stream(spark, pages_path), upsert, checkpoint, available_now)


def stored_report_documents(spark: SparkSession, store: str) -> DataFrame:
    """The stored documents: newest landing per path over every batch."""
    docs = latest_per_path(spark.read.parquet(store).drop("batch_id"))  # replayed rows are equal copies
    return docs.withColumn("result_id", path_result_id(F.col("path")))


def compact_documents(spark: SparkSession, table: str) -> str:
    """Write the newest document of each path as the new version of ``table`` and return its folder.

    ``table`` holds versions of a document store; the newest complete one
    counts, so a stop part-way leaves the old store in force.  Stop the stream
    first and start it again, with its checkpoint, on the returned folder.
    """
    return write_version(latest_per_path(read_current(spark, table)), table)


def count_landings(spark: SparkSession, pages_path: str, store: str, checkpoint: str, available_now: bool = True):
    def append(batch: DataFrame, batch_id: int) -> None:
        per_path = batch.groupBy(
            path_suite(F.col("path")).alias("suite"), F.to_date("fetched_at").alias("day"), "path"
        ).agg(F.count(F.lit(1)).alias("landings"), F.sum(F.octet_length("html")).alias("bytes"))
        per_path.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(store)

    return _run(landing_stream(spark, pages_path), append, checkpoint, available_now)


def stored_landing_counts(spark: SparkSession, store: str) -> DataFrame:
    # A replayed batch appends the same rows again; count each (batch, suite, day, path) once.
    rows = spark.read.parquet(store).dropDuplicates(["batch_id", "suite", "day", "path"])
    return rows.groupBy("suite", "day").agg(
        F.sum("landings").cast("bigint").alias("landings"),
        F.count_distinct("path").alias("paths"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


def incremental_report_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the landing log to the end into a fresh store and return the stored documents."""
    store, checkpoint = fresh_path(spark, "report-store"), fresh_path(spark, "report-stream-checkpoint")
    ingest_reports(spark, f"{input_dir.rstrip('/')}/report_pages.parquet", store, checkpoint).awaitTermination()
    docs = stored_report_documents(spark, store).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    return docs.select(*INGEST_COLUMNS)


def compact_report_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store a document for every landing, compact the store, and return what it holds then."""
    table = fresh_path(spark, "report-store")
    landings = extract_documents(read_table(spark, input_dir, "report_pages")).withColumn("batch_id", F.lit(0))
    stored = spark.read.parquet(write_version(landings, table))
    removed = stored.groupBy("path").agg((F.count("*") - 1).alias("removed"))
    docs = stored_report_documents(spark, compact_documents(spark, table)).join(removed, "path")
    return docs.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")).select(*INGEST_COLUMNS, "removed")


def report_landing_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    store, checkpoint = fresh_path(spark, "landing-counts"), fresh_path(spark, "landing-counts-checkpoint")
    count_landings(spark, f"{input_dir.rstrip('/')}/report_pages.parquet", store, checkpoint).awaitTermination()
    return stored_landing_counts(spark, store)


# Reference SQL (DuckDB) over the whole landing table: what the stream must end with.
LANDING_COUNTS_SQL = """
SELECT split_part(path, '/', 2) AS suite, CAST(fetched_at AS DATE) AS day, count(*) AS landings,
       count(DISTINCT path) AS paths, CAST(sum(strlen(html)) AS BIGINT) AS bytes
FROM report_pages GROUP BY 1, 2"""
