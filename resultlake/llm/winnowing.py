"""Document fingerprints by winnowing, as DataFrame expressions.

Every run of ``GRAM`` words is hashed, and of each ``WINDOW`` consecutive hashes
the smallest is kept, the rightmost one among equals, with its position.  Two
texts that share a passage of at least ``WINDOW + GRAM - 1`` words therefore
always share a kept hash, and the positions say where.

Defined cases: a null or blank text keeps nothing; a text shorter than a gram
keeps the hash of all its words; texts with fewer hashes than a window keep the
smallest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resultlake.llm.words import words_of

GRAM = 5
WINDOW = 16


def with_marks(rows: DataFrame, text: Column, name: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``rows`` plus the array column ``name`` of kept (position, hash), positions in words from 0."""
    words, hashes = f"_{name}_words", f"_{name}_hashes"
    hashed = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + j) for j in range(1, gram))))
    whole = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    grams = F.when(F.size(words) < gram, whole).otherwise(F.slice(hashed, 1, F.greatest(F.size(words) - gram + 1, F.lit(0))))

    # A hash is some window's minimum when no smaller one comes within a window's width around it.
    left = f"least(i, {_run(f'get({hashes}, i - {{}}) < x', window)})"
    right = f"least(size({hashes}) - 1 - i, {_run(f'get({hashes}, i + {{}}) <= x', window)})"
    smallest = f"{left} + {right} + 1 >= least({window}, size({hashes}))"
    kept = F.expr(f"filter(transform({hashes}, (x, i) -> IF({smallest}, struct(i AS at, x AS hash), NULL)), m -> m IS NOT NULL)")
    return rows.withColumn(words, words_of(text)).withColumn(hashes, grams).withColumn(name, kept).drop(words, hashes)


def _run(stops: str, window: int) -> str:
    """How many neighbours, from the nearest, come before one for which ``stops`` holds; at most ``window - 1``."""
    return f"CASE {' '.join(f'WHEN {stops.format(j)} THEN {j - 1}' for j in range(1, window))} ELSE {window - 1} END"


def hashes_of(marks: Column) -> Column:
    """The distinct kept hashes, without positions."""
    return F.array_distinct(F.transform(marks, lambda m: m["hash"]))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two arrays of distinct hashes: 1 for equal sets (two empty ones too), 0 for disjoint ones."""
    shared = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - shared
    return F.when(every == 0, 1.0).otherwise(shared / every)


def written(marks: Column) -> Column:
    """Marks as text: position:hash in order, comma-joined."""
    return F.array_join(F.transform(marks, lambda m: F.concat_ws(":", m["at"], F.lower(F.hex(m["hash"])))), ",")
