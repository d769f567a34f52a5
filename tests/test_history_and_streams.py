"""Dump merging and version history; streaming ingestion with restarts and late rows."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from resultlake.plans import reports
from resultlake.sources.tables import read_table
from resultlake.streaming import report_stream


def view_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def split_landings(spark, odd, folder, parts):
    """Write the landing log as several files in shuffled order, so batches arrive out of time order."""
    pages = read_table(spark, odd, "report_pages").withColumn("_k", (F.rand(3) * parts).cast("int"))
    keys = list(range(parts))
    random.Random(1).shuffle(keys)
    for i, k in enumerate(keys):
        pages.filter(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(parts)]


def test_streaming_ingest_survives_a_restart_and_keeps_the_newest_landing(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-", dir=os.environ.get("TMPDIR"))
    incoming = f"{root}/incoming"
    os.makedirs(incoming)
    batches = split_landings(spark, odd, f"{root}/staged", 6)
    store, checkpoint = f"{root}/store", f"{root}/checkpoint"
    for i, staged in enumerate(batches):
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                os.rename(f"{staged}/{name}", f"{incoming}/{i:03d}-{name}")
        if i in (1, 4):  # stop and restart the stream part-way
            report_stream.ingest_reports(spark, incoming, store, checkpoint).awaitTermination()
    report_stream.ingest_reports(spark, incoming, store, checkpoint).awaitTermination()
    got = view_rows(report_stream.stored_report_documents(spark, store).select(*report_stream.INGEST_COLUMNS))
    expected = view_rows(reports.report_documents(read_table(spark, odd, "report_pages")).select(*report_stream.INGEST_COLUMNS))
    assert got == expected

    counts_store, counts_checkpoint = f"{root}/counts", f"{root}/counts-checkpoint"
    report_stream.count_landings(spark, incoming, counts_store, counts_checkpoint).awaitTermination()
    got_counts = view_rows(report_stream.stored_landing_counts(spark, counts_store))
    pages = read_table(spark, odd, "report_pages")
    expected_counts = pages.groupBy(F.split_part("path", F.lit("/"), F.lit(2)).alias("suite"), F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("landings"), F.count_distinct("path").alias("paths"), F.sum(F.octet_length("html")).cast("bigint").alias("bytes")
    )
    assert got_counts == view_rows(expected_counts)
