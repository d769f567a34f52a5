"""Mixing sources to target weights, by subset sums over document lengths.

Every source gets a word budget from its weight, at most ``max_epochs`` times its
own size; what a capped source cannot use goes to the others by weight.  Whole
passes over a source come first.  For the part pass that remains, documents are
counted by exact length.  Each length first gives its proportional share, and a
bounded-knapsack search over the lengths fills what is left of the budget, so the
words taken match it as closely as whole documents allow.  Which documents of a
length are taken follows from a seeded hash, so reruns agree.

Only counts by length meet in one task per source, never documents.  Documents
of one length are ranked by slices of their hash, so a length that a third of
all rows share is split too.

Defined cases: a null text has size 0; a null source is a source of its own, last
in order; documents without words are never taken; repeated rows count each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resultlake.llm.words import word_count
from resultlake.session import ship_package, stage

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 7
# Largest rest of a budget that the exact search fills; above it, whole documents are taken by length first.
SEARCHED = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sizes(source, source_size)`` with each source's ``target``.

    Filling up to the caps has a closed form: in order of cap per weight, a
    source is capped while the level that the rest would share lies above its
    cap.  The windows hold one row per source.
    """
    every = Window.partitionBy()
    order = every.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    cap = max_epochs * F.col("source_size")
    by_level = every.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, onwards = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    left = total_share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    leveled = sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("level", left / F.sum("weight").over(onwards))
    free = F.col("cap") / F.col("weight") > F.col("level")
    return leveled.withColumn("shared", F.max(F.when(free, F.col("level"))).over(every)).select(
        "source", "source_size", F.coalesce(F.least(F.col("shared") * F.col("weight"), F.col("cap")), F.col("cap")).alias("target")
    )


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come nearest to ``budget`` from below."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    picks = np.floor(counts * (max(0, budget - SEARCHED) / total)).astype(np.int64)
    rest = budget - int((sizes * picks).sum())
    for i in np.argsort(-sizes, kind="stable"):
        if rest <= SEARCHED:
            break
        more = min(int(counts[i] - picks[i]), 1 if sizes[i] <= rest else 0)
        picks[i] += more
        rest -= more * int(sizes[i])
    # Reachable sums as the bits of one number; counts are split into powers of two.
    reached, steps, within = 1, [], (1 << (rest + 1)) - 1
    for i in np.argsort(-sizes, kind="stable"):
        size, spare, chunk = int(sizes[i]), int(min(counts[i] - picks[i], rest // max(int(sizes[i]), 1))), 1
        while size and spare > 0 and not reached >> rest & 1:
            take = min(chunk, spare)
            steps.append((i, take, reached))
            reached |= (reached << (take * size)) & within
            spare, chunk = spare - take, chunk * 2
    at = reached.bit_length() - 1
    for i, take, before in reversed(steps):
        if not before >> at & 1:
            picks[i] += take
            at -= take * int(sizes[i])
    return picks


def mix(documents: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", keep: list[str] | None = None, seed: int = SEED, **targets) -> DataFrame:
    """``row`` (the columns ``keep``, all by default), ``size``, ``source_size``, ``target`` and ``copies``, the times the mix takes it."""
    ship_package()
    keep = documents.columns if keep is None else keep
    stored = stage(
        documents.select(
            F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
            F.struct(F.xxhash64(F.lit(seed), F.col(key)).alias("hash"), F.monotonically_increasing_id().alias("at")).alias("ticket"),
        ),
        "sized-documents",
    )
    lengths = stage(stored.groupBy("source", "size").agg(F.count("*").alias("n")), "length-counts")
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    budgets = stage(source_targets(sizes, **targets), "source-targets")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        target, total = float(rows["target"].iloc[0]), int(rows["source_size"].iloc[0])
        epochs = int(target // total) if total else 0
        picks = fill_budget(rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), round(target - epochs * total))
        return rows.assign(epochs=epochs, picks=picks)[["source", "size", "n", "source_size", "target", "epochs", "picks"]]

    chosen = stage(
        _same(lengths, budgets, "source").groupBy("source").applyInPandas(choose, "source string, size long, n long, source_size long, target double, epochs long, picks long"),
        "chosen-lengths",
    )
    cuts = stage(chosen.join(_last_tickets(stored, chosen), _equal("source", "size"), "left").drop("source_", "size_"), "chosen-documents")
    placed = _same(stored, cuts.drop("n"), "source", "size")
    taken = F.when(F.col("size") == 0, 0).otherwise(F.col("epochs") + F.coalesce(F.col("ticket") <= F.col("last"), F.lit(False)).cast("long"))
    return placed.select("row", "size", "source_size", "target", taken.cast("long").alias("copies"))


def _equal(*columns: str) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).eqNullSafe(F.col(f"{c}_"))
    return condition


def _same(left: DataFrame, right: DataFrame, *columns: str) -> DataFrame:
    """Join on equal or both null columns, kept once."""
    return left.join(right.withColumnsRenamed({c: f"{c}_" for c in columns}), _equal(*columns)).drop(*(f"{c}_" for c in columns))


def _last_tickets(stored: DataFrame, chosen: DataFrame) -> DataFrame:
    """``(source_, size_, last)``: the highest ticket taken of each length that gives any documents.

    Tickets are counted by slices of the hash; only the slice in which the last
    one lies is ranked row by row.
    """
    part = chosen.where("picks > 0").select("source", "size", "picks")
    tickets = _same(stored.select("source", "size", "ticket"), part, "source", "size").withColumn("slice", F.shiftright(F.col("ticket.hash"), 48))
    order = Window.partitionBy("source", "size").orderBy("slice")
    slices = tickets.groupBy("source", "size", "picks", "slice").agg(F.count("*").alias("n")).withColumn("upto", F.sum("n").over(order))
    last_slice = slices.where((F.col("upto") >= F.col("picks")) & (F.col("upto") - F.col("n") < F.col("picks")))
    needed = last_slice.select("source", "size", "slice", (F.col("picks") - F.col("upto") + F.col("n")).alias("needed"))
    ranked = _same(tickets.drop("picks"), needed, "source", "size", "slice").withColumn(
        "rank", F.row_number().over(Window.partitionBy("source", "size").orderBy("ticket"))
    )
    return ranked.where("rank = needed").select(F.col("source").alias("source_"), F.col("size").alias("size_"), F.col("ticket").alias("last"))


def document_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    return mix(documents, keep=["doc_id"]).select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeat_by_mix(documents: DataFrame) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with its columns unchanged."""
    return mix(documents).where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
