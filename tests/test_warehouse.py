"""Result identities of absolute links, and tables that jobs store for one another."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from resultlake.operators.anchors import anchors, result_id_from_anchors
from resultlake.plans import harvest, ods
from resultlake.plans.harvest import line_result_ids
from resultlake.sources.tables import read_table
from resultlake.sources.versioned import committed_versions, warehouse_of
from tests.test_catalog_ops import T1, dump_rows

LINKS = {
    '<a href="https://host.example.test/c/r/x-1.html">HTML</a>': "c_r_x-1",
    '<a href="//host.example.test/c/r/x-1.html">HTML</a>': "c_r_x-1",
    '<a href="/c/r/x-1.html">HTML</a> <a href="https://host.example.test">PS</a>': "c_r_x-1",
    '<a href="/c/r/x-1.html">HTML</a> <a href="https://h.example/zz">PS</a>': "c_r_x-1",
    '<a href="https://h.example/a.b/c.pdf">PDF</a>': "a.b_c",
    '<a href="c/r/x-1.html">HTML</a>': "r_x-1",
    '<a href="https://host.example.test">HTML</a>': None,
}


def test_identity_of_absolute_links(spark):
    cells = spark.createDataFrame([(cell,) for cell in LINKS], "cell string")
    assert {r.cell: r.id for r in cells.select("cell", result_id_from_anchors(anchors(F.col("cell"))).alias("id")).collect()} == LINKS


def test_no_identity_holds_a_host(spark, sf001):
    ids = line_result_ids(read_table(spark, sf001, "catalog_dump"))
    assert ids.where("result_id LIKE '%example.test%'").isEmpty() and not ids.where("result_id IS NOT NULL").isEmpty()


@pytest.fixture
def landing(spark) -> str:
    folder = tempfile.mkdtemp(prefix="landing-", dir=os.environ.get("TMPDIR"))
    land(spark, folder, {"system": "old"})
    return folder


def land(spark, folder: str, *lines: dict) -> None:
    rows = [(suite, T1, i, cells) for suite in ("02030", "t") for i, cells in enumerate(lines)]
    dump_rows(spark, rows).write.mode("append").parquet(f"{folder}/catalog_dump.parquet")


def test_suite_names_stay_text(spark, landing):
    assert {r.suite for r in ods.ods_catalog(spark, landing).collect()} == {"02030", "t"}
    assert ods.load_clean_catalog(spark, landing).columns == ods.CLEAN_CATALOG_COLUMNS
    assert ods.load_clean_catalog(spark, landing).where("suite = '02030'").count() == 1


def test_jobs_replace_their_table_and_others_read_it(spark, landing):
    table = f"{warehouse_of(spark, landing)}/ods/catalog"
    first = ods.load_clean_catalog(spark, landing)
    versions = committed_versions(spark, table)
    assert len(versions) == 1 and ods.load_clean_catalog(spark, landing).inputFiles() == first.inputFiles()
    again = ods.ods_catalog(spark, landing)
    assert again.count() == 2 and set(again.inputFiles()).isdisjoint(first.inputFiles())
    assert ods.load_clean_catalog(spark, landing).inputFiles() == again.inputFiles()


def test_tables_follow_later_landings(spark, landing):
    assert harvest.load_raw_catalog(spark, landing).count() == 2
    time.sleep(0.01)
    rows = [("t", T1, 7, {"disclosure": '<a href="/a/b.ps">PS</a>'})]
    dump_rows(spark, rows).write.mode("append").parquet(f"{landing}/catalog_dump.parquet")
    assert ods.load_clean_catalog(spark, landing).where("suite = 't'").count() == 2
    assert [tuple(r) for r in harvest.load_file_types(spark, landing).collect()] == [("t", "PS")]
