"""Sources and sinks by round trip through fresh folders, and checks on the shape of physical plans."""

from __future__ import annotations

import os
import tempfile
import uuid
from resultlake.plans.ods import load_clean_catalog
from resultlake.sources.versioned import committed_versions, read_current, write_version


def scratch() -> str:
    return tempfile.mkdtemp(prefix="io-", dir=os.environ.get("TMPDIR"))


def test_versioned_tables_replace_whole_and_ignore_uncommitted_output(spark):
    root = scratch() + "/table"
    write_version(spark.range(3), root)
    write_version(spark.range(5), root)
    os.makedirs(f"{root}/v=99999999999999999-broken")  # a version whose job never committed
    assert len(committed_versions(spark, root)) == 2
    assert read_current(spark, root).count() == 5


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_scan_prunes_columns(spark, odd):
    from resultlake.plans.harvest import line_index
    from resultlake.sources.tables import read_table

    text = plan_text(line_index(read_table(spark, odd, "catalog_dump")))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans and all("disclosure" not in line and "system" not in line for line in scans)
