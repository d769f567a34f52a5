"""Run flattening rules, warehouse joins and analytics, on made-up rows and against brute force."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from resultlake.operators.reshape import flatten_runs
from resultlake.plans import dwd, reports
from resultlake.plans.ods import load_clean_catalog

ROWS_SCHEMA = "path string, result_id string, tuning string, row_no int, cells map<string, array<string>>"


def flatten(spark, rows):
    return flatten_runs(spark.createDataFrame(rows, ROWS_SCHEMA), ["path", "result_id", "tuning"]).orderBy("row_no", "run_index").collect()


def test_flatten_rules(spark):
    rows = [
        # absent headers count as one sentinel cell; NC is not a number; padded runs are 0.0
        ("p", "r", "base", 1, {"benchmark": ["502.gcc_r"], "copies": ["8"], "seconds": ["100", "NC"], "ratio": ["10.5", "<null>"]}),
        # copies present but empty: the row is dropped
        ("p", "r", "peak", 2, {"benchmark": ["502.gcc_r"], "copies": [], "seconds": []}),
        # sentinel copies become 0, non-integers NULL; equal runs stay
        ("p", "r", "base", 3, {"benchmark": ["x"], "copies": ["<null>"], "threads": ["2.5"], "seconds": ["5", "5"]}),
    ]
    got = flatten(spark, rows)
    assert [(r.row_no, r.run_index, r.copies, r.threads, r.seconds, r.ratio, r.energy_kj) for r in got] == [
        (1, 1, 8, 0, 100.0, 10.5, 0.0),
        (1, 2, 8, 0, None, 0.0, 0.0),
        (3, 1, 0, None, 5.0, 0.0, 0.0),
        (3, 2, 0, None, 5.0, 0.0, 0.0),
    ]


def test_runs_match_long_form_cells(spark, odd):
    docs = reports.load_documents(spark, odd)
    runs = reports.runs_of(docs)
    cells = reports.result_cells_of(docs).filter(F.col("header") == "seconds")
    seconds_cells = cells.groupBy("path", "tuning", "row_no").agg(F.max("occurrence").alias("n"))
    per_row = runs.groupBy("path", "tuning", "row_no").agg(F.count(F.lit(1)).alias("runs"))
    joined = per_row.join(seconds_cells, ["path", "tuning", "row_no"])
    # rows whose only measure is seconds have one run per seconds cell
    assert joined.filter(F.col("runs") < F.col("n")).count() == 0


def test_base_runs_pair_every_fact_with_every_run(spark, odd):
    facts = dwd.load_facts(spark, odd)
    runs = reports.runs_of(reports.load_documents(spark, odd)).filter("tuning = 'base'")
    expected = facts.groupBy("result_id").count().join(runs.groupBy("result_id").count().withColumnRenamed("count", "n"), "result_id")
    total = expected.select(F.sum(F.col("count") * F.col("n"))).collect()[0][0]
    assert dwd.dwd_base_runs(spark, odd).count() == total
