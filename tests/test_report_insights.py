"""Disagreements, recomputed scores, flag use, workload pairs, refresh and compaction against plain recomputation."""

from __future__ import annotations

import math
import os
import random
import statistics
import tempfile
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from resultlake.plans import  reports
from resultlake.sources.tables import read_table
from resultlake.sources.versioned import write_version
from resultlake.streaming import report_stream
from tests.conftest import as_multiset


def scratch() -> str:
    return tempfile.mkdtemp(prefix="insights-", dir=os.environ.get("TMPDIR"))


def test_compaction_keeps_the_newest_landing(spark, odd):
    pages = read_table(spark, odd, "report_pages")
    landed = Counter(r.path for r in pages.select("path").collect())
    got = report_stream.compact_report_documents(spark, odd)
    assert {r.path: r.removed for r in got.collect()} == {p: n - 1 for p, n in landed.items()}
    newest = reports.report_documents(pages).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    columns = report_stream.INGEST_COLUMNS
    assert as_multiset(got.select(*columns).collect()) == as_multiset(newest.select(*columns).collect())


def test_landings_after_compaction_still_upsert(spark, odd):
    folder = scratch()
    pages = read_table(spark, odd, "report_pages").select("path", "fetched_at", "html")
    write_version(report_stream.extract_documents(pages).withColumn("batch_id", F.lit(0)), f"{folder}/store")
    store = report_stream.compact_documents(spark, f"{folder}/store")
    one = pages.orderBy("path").limit(1).withColumn("fetched_at", F.lit("2999-01-01").cast("timestamp_ntz")).withColumn("html", F.lit(""))
    one.write.parquet(f"{folder}/incoming")
    report_stream.ingest_reports(spark, f"{folder}/incoming", store, f"{folder}/checkpoint").awaitTermination()
    docs = {r.path: r for r in report_stream.stored_report_documents(spark, store).select("path", "fetched_at", "failed").collect()}
    assert len(docs) == pages.select("path").distinct().count()
    assert [(r.path, r.failed) for r in docs.values() if r.fetched_at.year == 2999] == [(min(docs), True)]
