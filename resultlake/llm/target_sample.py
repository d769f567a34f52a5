"""Importance resampling towards a target text, with every line counted once.

Texts are bags of hashed features: runs of up to ``longest`` consecutive words.
A bucket's gain is the logarithm of how much likelier it is in the target than in
the documents.  A document weighs as much as its features gain on average; with
Gumbel noise added, the highest scores are a sample in proportion to the weights.

Newlines cut texts into lines, and lines recur: menus, licences, quoted
passages.  Each task therefore works out a line's features once and multiplies
them by how often the line occurs.  Runs of words that cross a newline are added
on their own.  A line common enough to matter turns up in every task, so no text
has to be moved for this, and a task forgets its lines when they are too many.

Gains, noise and scores are whole numbers (thousandths), so that reruns agree and
the sample can be cut and ranked by counting scores.

Defined cases: letters A-Z are lower-cased; a null or wordless text has no
features and weight 0; texts with fewer than ``min_words`` words are weighed but
never drawn, like those without a key; repeated rows are weighed each and rank
one after another; an empty table gives an empty result.  Texts of any length
count whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resultlake.session import ship_package, stage

BUCKETS = 10_000
LONGEST = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
# Different lines, or different features, that a task remembers.
REMEMBERED = 100_000

# Bytes of words: letters, digits and everything beyond ASCII.  Others separate words.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def line_runs(words: list[bytes], longest: int) -> list[bytes]:
    """Runs of 1 to ``longest`` words within a line."""
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return runs


def crossing_runs(lines: list[tuple[list[bytes], list[bytes]]], longest: int) -> Iterator[bytes]:
    """Runs that begin in one line and end in a later one, from the first and last ``longest - 1`` words of each line."""
    before: list[bytes] = []
    for first, last in lines:
        for i in range(len(before)):
            for j in range(1, min(len(first), longest - len(before) + i) + 1):
                yield b" ".join(before[i:] + first[:j])
        before = (before + last)[-(longest - 1) :]


class Lines:
    """Sums of a value per feature over texts, each different line worked out once."""

    def __init__(self, value: Callable[[list[bytes]], object], longest: int):
        self.value, self.longest = value, longest
        self.known: dict[bytes, tuple] = {}

    def line(self, line: bytes) -> tuple[int, object, list[bytes], list[bytes]]:
        """(features, value, first words, last words)"""
        if line not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            words = line.translate(_WORD_BYTES).split()
            runs, edge = line_runs(words, self.longest), self.longest - 1
            self.known[line] = len(runs), self.value(runs), words[:edge], words[-edge:] if edge else []
        return self.known[line]

    def crossing(self, text_lines: list[bytes]) -> list[bytes]:
        if self.longest == 1:
            return []
        return list(crossing_runs([self.line(line)[2:] for line in text_lines], self.longest))


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How often the features of all texts fall into each bucket."""
    ship_package()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, np.int64)
        lines: Counter[bytes] = Counter()
        runs: Counter[bytes] = Counter()
        reader = Lines(lambda _: None, longest)

        def settle() -> None:
            for line, times in lines.items():
                for run in line_runs(line.translate(_WORD_BYTES).split(), longest):
                    runs[run] += times
            lines.clear()
            for run, times in runs.items():
                totals[crc32(run) % buckets] += times
            runs.clear()

        for batch in batches:
            for body in batch["text"]:
                own = (body or b"").split(b"\n")
                lines.update(own)
                runs.update(reader.crossing(own))
                if len(lines) + len(runs) >= REMEMBERED:
                    settle()
        settle()
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": totals})

    rows = texts.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
    result = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        result[r.bucket] = r.n
    return result


def gains(target: np.ndarray, overall: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed shares."""
    t_all, s_all, buckets = float(target.sum()), float(overall.sum()), len(target)
    return [math.floor(1000 * math.log((t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets)))) for t, s in zip(target.tolist(), overall.tolist())]


def weighed(text: Column, bucket_gains: list[int], longest: int = LONGEST) -> Column:
    """Struct of a text's ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its features."""
    ship_package()

    class Gain(dict):
        def __missing__(self, run: bytes) -> int:
            if len(self) >= 10 * REMEMBERED:
                self.clear()
            self[run] = gain = bucket_gains[crc32(run) % len(bucket_gains)]
            return gain

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        gain_of = Gain().__getitem__
        reader = Lines(lambda runs: (sum(map(gain_of, runs)), len(runs)), longest)
        for texts in batches:
            rows = []
            for body in texts:
                own = (body or b"").split(b"\n")
                crossing = reader.crossing(own)
                features, total = len(crossing), sum(map(gain_of, crossing))
                for line, times in Counter(own).items():
                    n, (gain, _), *_ = reader.line(line)
                    features += n * times
                    total += gain * times
                words = features if longest == 1 else sum(len(line.translate(_WORD_BYTES).split()) for line in own)
                rows.append((words, features, total // features if features else 0))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weigh(text.cast("binary"))


def noise(key: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise drawn from the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def with_ranks(scored: DataFrame, able: Column, percent: int) -> DataFrame:
    """``scored`` with ``rank``, 1 for the highest score, for the drawn ``percent`` of the ``able`` rows; null for others.

    Scores are thousandths of logarithms, so there are at most some tens of thousands of them, and counting each
    tells where its ranks begin.
    """
    candidates = scored.where(able & F.col("score").isNotNull())
    counts = sorted(((r.score, r.n) for r in candidates.groupBy("score").agg(F.count("*").alias("n")).collect()), reverse=True)
    wanted, before, starts = percent * sum(n for _, n in counts) // 100, 0, []
    for score, n in counts:
        if before >= wanted:
            break
        starts.append((score, before))
        before += n
    first = F.broadcast(scored.sparkSession.createDataFrame(starts, "at long, before long"))
    order = Window.partitionBy("score").orderBy("key")
    drawn = candidates.join(first, F.col("score") == F.col("at")).withColumn("rank", F.row_number().over(order) + F.col("before"))
    drawn = drawn.where(F.col("rank") <= wanted).select(F.col("row").alias("drawn"), "rank")
    return scored.join(drawn, F.col("row") == F.col("drawn"), "left").drop("drawn")


def resample(
    documents: DataFrame,
    target: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; a rank means that it is drawn.

    ``target`` is any table with a ``text`` column that shows what the sample should resemble.
    """
    worth = gains(bucket_counts(target, "text", longest, buckets), bucket_counts(documents, text, longest, buckets))
    rows = documents.select(F.col(key).alias("key"), weighed(F.col(text), worth, longest).alias("w")).select("key", "w.*")
    scored = rows.withColumns({"score": F.col("weight") + noise(F.col("key"), seed), "row": F.monotonically_increasing_id()})
    ranked = with_ranks(stage(scored, "target-scores"), F.col("n_words") >= min_words, percent)
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def document_target_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weigh every document against the benchmark texts and draw a tenth of those long enough."""
    return resample(spark.read.parquet(f"{input_dir}/documents.parquet"), spark.read.parquet(f"{input_dir}/benchmark.parquet"))
