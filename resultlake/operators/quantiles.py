"""Exact order statistics of columns of any size."""

from __future__ import annotations

from dataclasses import dataclass
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accuracy of the sketches that narrow the search, and values few enough to be sorted in one place.
ACCURACY = 10_000
SETTLE = 10_000


@dataclass
class _Search:
    """The value at ``rank`` (from 0) among the ``count`` values of ``column`` strictly between ``low`` and ``high``."""

    column: str
    rank: int
    count: int
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def inside(self) -> Column:
        c = F.col(f"`{self.column}`")
        held = c.isNotNull()
        if self.low is not None:
            held &= c > self.low
        return held if self.high is None else held & (c < self.high)

    def candidates(self) -> Column:
        return F.when(self.inside(), F.col(f"`{self.column}`"))

    def narrow(self, a: float, b: float, below: int, at_a: int, between: int, at_b: int) -> None:
        """Go on where the rank lies: below ``a``, at it, between both, at ``b`` or above."""
        steps = [(below, self.low, a, None), (at_a, a, a, a), (between, a, b, None), (at_b, b, b, b)]
        for count, low, high, value in steps:
            if self.rank < count:
                self.count, self.low, self.high, self.value = count, low, high, value
                return
            self.rank -= count
        self.count, self.low = self.count - below - at_a - between - at_b, b


def values_at(df: DataFrame, ranks: list[tuple[str, int, int]]) -> list[float]:
    """The values at the given ranks, each as (column, rank from 0, non-null values of the column).

    A sketch of all values names two that enclose the rank, counting shows how
    many lie where, and the search goes on between them.  A few passes do for any
    number of values, and no task holds more than a sketch or ``SETTLE`` values.
    """
    searches = [_Search(*r) for r in ranks]
    while large := [s for s in searches if s.value is None and s.count > SETTLE]:
        near = 2 / ACCURACY
        shares = [[max(0.0, s.rank / s.count - near), min(1.0, s.rank / s.count + near)] for s in large]
        found = df.agg(*(F.percentile_approx(s.candidates(), share, ACCURACY).alias(f"q{i}") for i, (s, share) in enumerate(zip(large, shares)))).first()
        counts = []
        for i, s in enumerate(large):
            (a, b), v = found[i], s.candidates()
            counts += [F.count_if(v < a), F.count_if(v == a), F.count_if((v > a) & (v < b)), F.count_if((v == b) & F.lit(a != b))]
        counted = df.agg(*(c.alias(f"n{i}") for i, c in enumerate(counts))).first()
        for i, s in enumerate(large):
            s.narrow(*found[i], *counted[4 * i : 4 * i + 4])
    if few := [s for s in searches if s.value is None]:
        rest = df.agg(*(F.sort_array(F.collect_list(s.candidates()))[s.rank].alias(f"v{i}") for i, s in enumerate(few))).first()
        for s, value in zip(few, rest):
            s.value = value
    return [s.value for s in searches]


def exact_quantiles(df: DataFrame, columns: list[str], shares: list[float]) -> dict[str, list[float | None]]:
    """Quantiles per column by linear interpolation between closest ranks; null for a column without values."""
    counts = df.agg(*(F.count(F.col(f"`{c}`")) for c in columns)).first()
    wanted, places = [], {}
    for column, count in zip(columns, counts):
        for share in shares if count else ():
            position = share * (count - 1)
            places[column, share] = len(wanted), position - floor(position)
            wanted += [(column, floor(position), count), (column, min(floor(position) + 1, count - 1), count)]
    values = values_at(df, wanted)

    def between(at: int, part: float) -> float:
        low, high = values[at : at + 2]
        return low if part == 0 or low == high else low + part * (high - low)

    return {c: [between(*places[c, s]) if (c, s) in places else None for s in shares] for c in columns}
