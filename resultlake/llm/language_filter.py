"""Language of whole texts by one filter that knows the n-grams of every language.

Texts become letters with single spaces between words, cut into overlapping runs
of ``GRAM`` bytes.  A run belongs to a language when it makes up at least ``SHARE``
of that language's runs, which bounds the model however much text it has seen.

The runs of all languages share one Bloom filter whose slots hold a bit per
language.  Looking a run up means combining a few slots with AND, and the result
names every language that has it at once.  Per language, the bits of a text's
runs are counted and corrected for those that the filter sets by chance; the
largest count decides.

Defined cases: a null text or one without a letter has the language ``und`` and
score 0, and so has every text if nothing was learned; when no language has any
of the runs, or several have as many, the one with most training text wins;
texts without a language are not learned from; repeated rows count each; texts
of any length are read whole, a part at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.session import ship_package, stage

GRAM = 4
# Least share of a language's runs; a language keeps 1 / SHARE different ones at most.
SHARE = 2e-5
HASHES = 4
SLOTS_PER_GRAM = 12
UNKNOWN = "und"
# Runs looked up at a time, and runs a task gathers before it counts them.
AT_ONCE = 1 << 18
GATHERED = 1 << 22
_LETTERS = re.compile(r"[^\W\d_]+")


def runs_of(text: str | None) -> np.ndarray:
    """The byte runs of a text as numbers; none without a letter."""
    words = _LETTERS.findall((text or "").lower())
    if not words:
        return np.zeros(0, np.uint64)
    line = np.frombuffer(f" {' '.join(words)} ".encode("utf-8", "replace"), np.uint8)
    count = max(len(line) - GRAM + 1, 1)
    runs = np.zeros(count, np.uint64)
    for part in (line[i : i + count] for i in range(min(GRAM, len(line)))):
        runs <<= np.uint64(8)
        runs |= part
    return runs


class LanguageFilter:
    """Bloom filter with a bit per language in every slot."""

    def __init__(self, languages: list[str], runs: np.ndarray, owners: np.ndarray):
        """``runs[i]`` belongs to language number ``owners[i]``; a run may be listed for several."""
        self.languages = languages
        self.bits = max(10, int(len(np.unique(runs)) * SLOTS_PER_GRAM).bit_length())
        self.slots = np.zeros((1 << self.bits, -(-len(languages) // 8)), np.uint8)
        for at in self._places(runs):
            np.bitwise_or.at(self.slots, (at, owners // 8), (1 << (owners % 8)).astype(np.uint8))
        filled = np.array([self._count(self.slots[i : i + AT_ONCE]) for i in range(0, len(self.slots), AT_ONCE)]).sum(axis=0)
        # Chance that a run unknown to the language finds its bit in all slots.
        self.by_chance = (filled / len(self.slots)) ** HASHES

    def _places(self, runs: np.ndarray) -> Iterator[np.ndarray]:
        """Slots of each run, one array per hash function."""
        mixed = runs * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        for odd in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)[:HASHES]:
            yield (mixed * np.uint64(odd)) >> np.uint64(64 - self.bits)

    def _count(self, masks: np.ndarray) -> np.ndarray:
        return np.unpackbits(masks, axis=1, count=len(self.languages), bitorder="little").sum(axis=0, dtype=np.int64)

    def languages_of(self, runs: np.ndarray) -> np.ndarray:
        """Bit mask of the languages of each run, a byte per eight languages."""
        first, *others = self._places(runs)
        masks = self.slots[first]
        for at in others:
            masks &= self.slots[at]
        return masks

    def shares(self, runs: np.ndarray) -> np.ndarray:
        """Share of ``runs`` that each language has, without those found by chance."""
        found = sum(self._count(self.languages_of(runs[i : i + AT_ONCE])) for i in range(0, len(runs), AT_ONCE))
        return (found / len(runs) - self.by_chance) / (1 - self.by_chance)

    def language(self, text: str | None) -> tuple[str, float]:
        """(language, share of the text's runs that it has)"""
        runs = runs_of(text)
        if not len(runs) or not self.languages:
            return UNKNOWN, 0.0
        shares = self.shares(runs)
        best = int(shares.argmax())
        return self.languages[best], float(min(max(shares[best], 0.0), 1.0))


def learn(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageFilter:
    """Count the runs of all texts with a language and keep each language's usual ones."""
    ship_package()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[str, list[np.ndarray]] = {}
        gathered = 0

        def counted() -> pd.DataFrame:
            parts = [(name, *np.unique(np.concatenate(runs), return_counts=True)) for name, runs in waiting.items()]
            waiting.clear()
            return pd.concat(
                [pd.DataFrame({"lang": name, "run": runs.view(np.int64), "n": n}) for name, runs, n in parts]
                or [pd.DataFrame({"lang": [], "run": [], "n": []})]
            )

        for batch in batches:
            for name, body in zip(batch["lang"], batch["text"]):
                runs = runs_of(body)
                if len(runs):
                    waiting.setdefault(name, []).append(runs)
                    gathered += len(runs)
                if gathered >= GATHERED:
                    yield counted()
                    gathered = 0
        yield counted()

    texts = labelled.select(F.col(language).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = stage(texts.mapInPandas(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")), "language-runs")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    # 1 / SHARE runs per language at most.
    kept = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= SHARE * F.col("total")).select("lang", "run", "total").toPandas()
    by_size = kept.drop_duplicates("lang").sort_values(["total", "lang"], ascending=[False, True])["lang"].tolist()
    numbers = {name: i for i, name in enumerate(by_size)}
    return LanguageFilter(by_size, kept["run"].to_numpy(np.int64).view(np.uint64), kept["lang"].map(numbers).to_numpy(np.int64))


def language_of(spark: SparkSession, text: Column, model: LanguageFilter) -> Column:
    """Struct of the ``lang_pred`` and ``score`` of a text column."""
    ship_package()
    shared = spark.sparkContext.broadcast(model)  # bounded by SHARE and the number of languages

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(shared.value.language, texts), columns=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)).alias("held_out")
    )
    model = learn(documents.where("NOT held_out"))
    return documents.select("doc_id", "held_out", language_of(spark, F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")
