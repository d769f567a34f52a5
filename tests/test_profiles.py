"""Exact quantiles, and fields of documents, against plain counts over rows made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from resultlake.operators import quantiles
from resultlake.operators.quantiles import exact_quantiles
from resultlake.plans.reports import fields_of, load_documents, notes_of, result_cells_of, system_info_of
from resultlake.sources.documents import read_documents


def test_quartiles_of_a_million_distinct_scores(spark):
    scores = spark.range(0, 1_000_000, 1, 8).select((F.pow(F.col("id") + 1, F.lit(1.7)) % 977_777).alias("score"), F.lit(None).cast("double").alias("none"))
    expected = np.quantile(scores.select("score").toPandas()["score"], [0.25, 0.5, 0.75])
    found = exact_quantiles(scores, ["score", "none"], [0.25, 0.5, 0.75])
    assert found == {"score": pytest.approx(expected, rel=1e-12), "none": [None] * 3}


def test_quantiles_of_ties_and_far_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SETTLE", 3)
    r = random.Random(2)
    for _ in range(6):
        values = [r.choice([r.choice([1.0, 2.0]), r.gauss(0, 1), 1e300, -1e300]) for _ in range(r.randint(1, 400))]
        rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "`a b` double")
        shares = [0.0, 0.1, 0.5, 0.9, 1.0]
        assert exact_quantiles(rows, ["a b"], shares)["a b"] == pytest.approx(np.quantile(values, shares), rel=1e-9)


def test_document_fields_equal_a_plain_count(spark, odd):
    docs = load_documents(spark, odd)
    holders: dict[tuple, set] = {}
    for r in system_info_of(docs).collect():
        holders.setdefault(("system_info", r.section, r.key), set()).add(r.path)
    for r in result_cells_of(docs).collect():
        holders.setdefault((r.tuning, "", r.header), set()).add(r.path)
    for r in notes_of(docs).collect():
        holders.setdefault(("notes", "", r.title), set()).add(r.path)
    found = {(r.part, r.section, r.name): r for r in fields_of(docs).where("part != 'flags'").collect()}
    assert {k: len(v) for k, v in holders.items()} == {k: r.documents for k, r in found.items()}
    extracted = docs.where("NOT failed").count()
    assert all(r.share == r.documents / extracted and r.first_fetched_at <= r.last_fetched_at for r in found.values())
    assert Counter(k[0] for k in found)["base"] > 3


def test_a_key_of_one_document_is_found(spark):
    for fmt in ("json", "parquet"):
        folder = tempfile.mkdtemp(prefix="docs-", dir=os.environ.get("TMPDIR"))
        spark.range(0, 100_000, 1, 4).select("id").write.format(fmt).save(f"{folder}/all")
        spark.range(1).selectExpr("-1L AS id", "'x' AS rare").write.mode("append").format(fmt).save(f"{folder}/all")
        assert read_documents(spark, f"{folder}/all", fmt, infer=True).where("rare = 'x'").count() == 1
