"""Sizes written in free text, such as ``1,024 GB (16 x 64 GB)`` or ``32 KB I + 48 KB D on chip per core``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from resultlake.functions.text import collapse_ws

# A number, with commas between thousands or a decimal fraction, and a unit as a whole word.
SIZE = r"(?<![0-9])(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)? ?[kmgt]b(?![\p{L}\p{N}_])"
# Text before the first word "per", and the word after it.
SCOPE = r"(?Us)^(?>(.*?)\bper\b)\W+(core|chip)\b"


def _plain(text: Column) -> Column:
    return collapse_ws(F.lower(text))


def sizes_kb(text: Column) -> Column:
    """Every size in ``text``, in KB and in order; each unit is 1024 of the one before."""

    def kilobytes(size: Column) -> Column:
        number = F.replace(F.regexp_extract(size, "^[0-9.,]+", 0), F.lit(","), F.lit("")).cast("double")
        unit = F.substring(size, -2, 1)
        return number * F.when(unit == "k", 1.0).when(unit == "m", 1024.0).when(unit == "g", 1024.0**2).otherwise(1024.0**3)

    return F.transform(F.regexp_extract_all(_plain(text), F.lit(SIZE), F.lit(0)), kilobytes)


def first_size_gb(text: Column) -> Column:
    """The first size in ``text`` in GB; NULL if there is none."""
    return F.try_element_at(sizes_kb(text), F.lit(1)) / 1024**2


def total_cache_kb(text: Column, cores: Column, chips: Column) -> Column:
    """The system's whole cache in KB: the sizes before the first ``per``, for each core or chip.

    NULL without a size there, without ``per core`` or ``per chip``, or without the count that it needs.
    """
    before, scope = (F.regexp_extract(_plain(text), SCOPE, group) for group in (1, 2))
    sizes = sizes_kb(before)
    each = F.when(F.size(sizes) > 0, F.aggregate(sizes, F.lit(0.0), lambda total, size: total + size))
    return each * F.when(scope == "core", cores).when(scope == "chip", chips)
