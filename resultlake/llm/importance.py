"""Importance resampling: choose the documents that most resemble a target text.

Texts are modelled as bags of hashed words and word pairs.  A document's weight is
the ratio of its probability under the target model to that under the model of
all documents.  Adding seeded Gumbel noise to the log weights and taking the
highest ones samples without replacement in proportion to the weights.

The models are two vectors of ``BUCKETS`` counts, summed per task before they
meet.  The cut of the sample is found by counting: each round looks closer at the
interval that holds it, so no ranking of all documents is needed.

Defined cases: a null or blank text has log weight 0; repeated rows are weighed
each, and of equal ones all or none may be taken only if their keys differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.session import ship_package, stage

BUCKETS = 10_000
SEED = 11
# Labelled documents that the target model is fitted on, at most.
TARGET_DOCUMENTS = 20_000


def buckets_of(text: bytes | None) -> np.ndarray:
    """Buckets of the words and word pairs of a text, lower-cased."""
    words = (text or b"").lower().split()
    ones = np.fromiter(map(crc32, words), np.uint64, len(words))
    twos = (ones[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ ones[1:]) >> np.uint64(7)
    return (np.concatenate([ones, twos]) % np.uint64(BUCKETS)).astype(np.int64)


def log_ratios(documents: DataFrame, is_target: Column, text: str = "text") -> np.ndarray:
    """Log ratio of target to overall probability per bucket, from all ``documents``."""
    ship_package()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for body, target in zip(batch["text"], batch["target"]):
                found = np.bincount(buckets_of(body), minlength=BUCKETS)
                totals[0] += found
                if target:
                    totals[1] += found
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "overall": totals[0], "target": totals[1]})

    rows = documents.select(F.col(text).cast("binary").alias("text"), F.coalesce(is_target, F.lit(False)).alias("target"))
    counts = rows.mapInPandas(count, "bucket int, overall long, target long").groupBy("bucket").agg(F.sum("overall").alias("overall"), F.sum("target").alias("target"))
    model = np.ones((2, BUCKETS))
    for r in counts.collect():  # one row per bucket
        model[:, r.bucket] += r.overall, r.target
    model /= model.sum(axis=1, keepdims=True)
    return np.log(model[1] / model[0])


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log importance weight of a text column."""
    ship_package()

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratios[buckets_of(t)].sum()) for t in texts], dtype="float64")

    return weigh(text.cast("binary"))


def gumbel(seed: int, *key: Column) -> Column:
    """Standard Gumbel noise that depends on the seed and the key only."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def highest_cut(rows: DataFrame, value: str, tie: str, wanted: int, bins: int = 4096, settle: int = 10_000) -> tuple[float, object] | None:
    """(value, tie) of the ``wanted``-th row by falling ``value`` and rising ``tie``; null when there are not so many."""
    low, high, total = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if wanted <= 0 or total < wanted:
        return None
    inside = rows
    while total > settle and high > low:
        width = (high - low) / bins
        cell = F.least(F.floor((F.col(value) - low) / width), F.lit(bins - 1))
        counts = inside.groupBy(cell.alias("cell")).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for r in sorted(counts.collect(), key=lambda r: -r["cell"]):  # at most ``bins`` rows
            if wanted <= r["n"]:
                break
            wanted -= r["n"]
        low, high, total = r["low"], r["high"], r["n"]
        inside = rows.where(F.col(value).between(low, high))
    last = inside.orderBy(F.desc(value), tie).limit(wanted).orderBy(value, F.desc(tie)).first()
    return last[value], last[tie]


def resample(documents: DataFrame, is_target: Column, share: float, text: str = "text", key: str = "doc_id", seed: int = SEED) -> DataFrame:
    """``key``, ``log_weight`` and ``kept`` of every document; ``share`` of them are kept."""
    ratios = log_ratios(documents, is_target, text)
    weighed = documents.select(F.col(key).alias("key"), log_weight(F.col(text), ratios).alias("log_weight"))
    scored = stage(weighed.withColumn("score", F.col("log_weight") + gumbel(seed, F.col("key"))), "importance")
    cut = highest_cut(scored, "score", "key", round(share * scored.count()))
    kept = F.lit(False) if cut is None else (F.col("score") > cut[0]) | ((F.col("score") == cut[0]) & (F.col("key") <= cut[1]))
    return scored.select(F.col("key").alias(key), "log_weight", F.coalesce(kept, F.lit(False)).alias("kept"))


def document_importance(spark: SparkSession, input_dir: str, target_documents: int = TARGET_DOCUMENTS) -> DataFrame:
    """Weigh every document against those labelled good; as large a share is kept as the labels call good."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    share = labels.agg(F.avg(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("double"))).first()[0] or 0.0
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    sample = stage(good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_documents), "target-documents")
    marked = documents.join(F.broadcast(sample), "doc_id", "left")  # at most target_documents numbers
    return resample(marked, F.col("good"), share)
