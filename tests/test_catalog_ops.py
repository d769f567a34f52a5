"""Catalog operators on small made-up dumps, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from resultlake.operators.catalog_lines import current_lines, dense_index, order_cuts, with_slice
from resultlake.plans.harvest import RAW_CATALOG_COLUMNS, UPSTREAM_CELLS, harvest, line_anchors
from resultlake.plans.ods import CLEAN_CATALOG_COLUMNS, clean_catalog

T1, T2 = dt.datetime(2022, 3, 7), dt.datetime(2024, 8, 19)


def dump_rows(spark, rows):
    """rows: (suite, dumped_at, dump_pos, overrides) -> a catalog_dump-shaped DataFrame."""
    cols = ["suite", "dump_pos", "dumped_at", *UPSTREAM_CELLS]
    data = []
    for suite, at, pos, cells in rows:
        rec = {c: None for c in UPSTREAM_CELLS}
        rec.update(cells)
        data.append((suite, pos, at, *[rec[c] for c in UPSTREAM_CELLS]))
    schema = "suite string, dump_pos bigint, dumped_at timestamp_ntz, " + ", ".join(f"{c} string" for c in UPSTREAM_CELLS)
    return spark.createDataFrame(data, schema).select(*cols)


def test_dense_index_matches_sorting_with_a_dominant_group(spark):
    rng = random.Random(5)
    rows = [("big", p) for p in rng.sample(range(100_000), 3000)] + [("small", p) for p in rng.sample(range(1000), 40)]
    df = spark.createDataFrame(rows, "suite string, dump_pos bigint").repartition(13)
    got = {(r.suite, r.dump_pos): r.row_index for r in dense_index(df, "suite", "dump_pos").collect()}
    expected = {}
    for suite in ("big", "small"):
        for i, p in enumerate(sorted(p for s, p in rows if s == suite)):
            expected[(suite, p)] = i
    assert got == expected


def test_current_dump_copies_and_odd_anchors(spark):
    anchors = (
        '<A HREF=""/cpu/r/a/x-1.html"">HTML</A> <a href=/cpu/r/a/x-1.ps> ps </a> '
        '<A HREF="/cpu/r/a/x-1.pdf">PDF</A> <A HREF="/cpu/r/a/x-2.pdf">PDF</A> <a name="n">no href</a>'
    )
    rows = [
        ("s", T1, 10, {"disclosure": anchors, "system": "old"}),
        ("s", T2, 30, {"disclosure": anchors, "system": "  B  "}),
        ("s", T2, 30, {"disclosure": anchors, "system": "  B  "}),  # an exact copy of a line
        ("s", T2, 20, {"disclosure": None, "system": "A"}),
        ("t", T1, 5, {"disclosure": '<A HREF="nodot">HTML</A>', "benchmark": "NA"}),
    ]
    dump = dump_rows(spark, rows)
    assert current_lines(dump).count() == 3
    raw = {(r.suite, r.row_index): r for r in harvest(dump).collect()}
    assert sorted(raw) == [("s", 0), ("s", 1), ("t", 0)]
    first, second, other = raw[("s", 0)], raw[("s", 1)], raw[("t", 0)]
    assert (first.system, first.result_id, first.html_link) == ("A", None, "")
    assert second.system == "  B  " and second.result_id == "cpu_r_a_x-2"
    assert (second.html_link, second.ps_link, second.pdf_link, second.csv_link) == ("/cpu/r/a/x-1.html", "/cpu/r/a/x-1.ps", "/cpu/r/a/x-2.pdf", "")
    assert other.result_id is None and other.html_link == "nodot"
    labels = [(r.position, r.label) for r in line_anchors(dump).filter("suite = 's'").orderBy("position").collect()]
    assert labels == [(1, "HTML"), (2, "PS"), (3, "PDF"), (4, "PDF")]
    assert list(harvest(dump).columns) == RAW_CATALOG_COLUMNS


def test_clean_catalog_rules_on_odd_cells(spark):
    cells = {
        "benchmark": "XINT2030", "system": None, "base_result": "NC", "peak_result": "12.5", "cores": "2300.5",
        "parallel": "", "peak_pointer_size": "64-bit Not Applicable", "cache_l1": "redacted", "other_cache": "N/A",
        "cpus_orderable": "1, 2 Chip(s)", "test_sponsor": "Hollin Inc", "hw_avail": "March-2021", "sw_avail": "Q3 2021",
        "published": "3/15/2021", "updated": "null", "license": "0042",
        "disclosure": '<A HREF="/cpu/r/a/x-1.html">HTML</A> <A HREF="https://elsewhere.test/y.csv">CSV</A>',
    }
    clean = clean_catalog(harvest(dump_rows(spark, [("s", T1, 1, cells)])))
    assert clean.columns == CLEAN_CATALOG_COLUMNS
    r = clean.collect()[0]
    assert (r.system, r.base_result, r.peak_result, r.number_of_cores) == ("<null>", None, 12.5, 2300)
    assert r.parallel is True and r.peak_pointer_size == "64-bit <null>" and r.cache_1st_level == "<null>"
    assert (r.other_cache, r.cpus_orderable, r.test_sponsor, r.license) == ("<null>", "1,2chip(s)", "Hollin Inc.", "0042")
    assert (r.hardware_avail_date, r.software_avail_date, r.published_date, r.updated_date) == ("2021-03", None, "2021-03", None)
    assert r.html_link == "https://results.example.test/cpu/r/a/x-1.html"
    assert r.csv_link == "https://elsewhere.test/y.csv" and r.pdf_link == "https://results.example.test/"


def test_harvest_is_independent_of_partitioning(spark, sf001):
    from resultlake.sources.tables import read_table

    dump = read_table(spark, sf001, "catalog_dump")
    a = sorted(map(tuple, harvest(dump).collect()), key=repr)
    b = sorted(map(tuple, harvest(dump.repartition(29)).collect()), key=repr)
    assert a == b


def test_far_off_value_leaves_slices_filled(spark):
    scores = spark.range(20_000).select(F.lit("s").alias("suite"), F.when(F.col("id") == 7, 1e15).otherwise(F.col("id") / 8).alias("score"))
    sizes = with_slice(scores, order_cuts(scores, "suite", "score"), "suite", "score").groupBy("_ix_slice").count()
    assert sizes.count() > 900
    assert sizes.agg(F.max("count")).first()[0] < 100
    ranked = dense_index(scores, "suite", "score").orderBy("score").collect()
    assert [r.row_index for r in ranked] == list(range(20_000))
