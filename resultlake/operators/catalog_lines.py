"""Catalog dump lines: the current dump of each suite, copies removed, numbered in file order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resultlake.session import stored_lookup

LINE_KEY = ["suite", "dumped_at", "dump_pos"]
# Rows of a group are numbered in up to this many slices, squared.
STEP = 32


def distinct_lines(dump: DataFrame) -> DataFrame:
    """Rows equal in (suite, dumped_at, dump_pos) are copies of one line; keep one."""
    return dump.dropDuplicates(LINE_KEY)


def latest_dumps(dump: DataFrame) -> DataFrame:
    """(suite, dumped_at) of each suite's newest dump: one row per suite, map-side combined."""
    return dump.groupBy("suite").agg(F.max("dumped_at").alias("dumped_at"))


def current_rows(dump: DataFrame) -> DataFrame:
    """Rows of each suite's latest dump, copies not yet removed.

    The per-suite table is tiny, so it is broadcast after a size check and the
    dump is filtered map-side, before any shuffle.
    """
    latest = stored_lookup(latest_dumps(dump.select("suite", "dumped_at")))
    return dump.join(latest, ["suite", "dumped_at"], "left_semi")


def current_lines(dump: DataFrame) -> DataFrame:
    """Lines of each suite's latest dump, one row per distinct line."""
    return distinct_lines(current_rows(dump))


def order_cuts(pairs: DataFrame, group: str, order: str) -> DataFrame:
    """Per ``group``, the values that cut its rows into slices of about equal size, and every ``STEP``-th of them."""
    shares = [i / STEP**2 for i in range(1, STEP**2)]
    cuts = pairs.groupBy(group).agg(F.percentile_approx(order, shares, 10 * STEP**2).alias("_ix_cuts"))
    coarse = F.transform(F.sequence(F.lit(STEP), F.lit(STEP**2 - STEP), F.lit(STEP)), lambda i: F.element_at("_ix_cuts", i))
    return cuts.withColumn("_ix_coarse", coarse)


def with_slice(df: DataFrame, cuts: DataFrame, group: str, order: str) -> DataFrame:
    """``df`` with ``_ix_slice``, the number of its group's cuts below the row's ``order``."""

    def below(values: Column) -> Column:
        return F.coalesce(F.size(F.filter(values, lambda cut: cut < F.col(order))), F.lit(0))

    coarse = df.join(cuts, group).withColumn("_ix_slice", STEP * below(F.col("_ix_coarse")))
    fine = below(F.slice("_ix_cuts", F.col("_ix_slice") + 1, F.lit(STEP - 1)))
    return coarse.withColumn("_ix_slice", F.col("_ix_slice") + fine).drop("_ix_cuts", "_ix_coarse")


def dense_index(
    df: DataFrame,
    group: str,
    order: str,
    out: str = "row_index",
    dedupe: list[str] | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Number rows 0, 1, 2, ... within ``group`` in ``order`` order.

    A window over ``group`` alone would send a whole suite to one task, and one
    suite can hold most of the rows.  Instead each group is cut at approximate
    quantiles of its order, so far-off values do not crowd the others together.
    Rows are numbered inside their (group, slice), and each slice is shifted by
    the row counts of the earlier slices of its group.  The cuts are stored
    once, so the numbering does not depend on how partitions are planned,
    coalesced or recomputed.

    With ``dedupe``, rows equal in ``order`` within a group are copies of one
    line and only one is kept.  ``keys`` is an optional cheaper source of the
    same (group, order) pairs (e.g. a column-pruned scan), used for the range
    statistics and slice sizes so the full rows are shuffled only once.
    """
    pairs = (keys if keys is not None else df).select(group, order)
    cuts = stored_lookup(order_cuts(pairs, group, order))

    counted = pairs.distinct() if dedupe else pairs
    sizes = with_slice(counted, cuts, group, order).groupBy(group, "_ix_slice").agg(F.count(F.lit(1)).alias("_ix_count"))
    earlier = Window.partitionBy(group).orderBy("_ix_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_ix_slice", F.coalesce(F.sum("_ix_count").over(earlier), F.lit(0)).alias("_ix_offset"))

    keyed = with_slice(df, cuts, group, order)
    w = Window.partitionBy(group, "_ix_slice").orderBy(order)
    if dedupe:
        previous = F.lag(F.col(order)).over(w)
        keyed = keyed.withColumn("_ix_prev", previous).filter(F.col("_ix_prev").isNull() | (F.col("_ix_prev") != F.col(order))).drop("_ix_prev")
    ranked = keyed.withColumn("_ix_seq", F.row_number().over(w))
    return (
        ranked.join(offsets, [group, "_ix_slice"])
        .withColumn(out, (F.col("_ix_offset") + F.col("_ix_seq") - 1).cast("bigint"))
        .drop("_ix_slice", "_ix_seq", "_ix_offset")
    )
