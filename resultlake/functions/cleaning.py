"""Catalog cleaning rules: missing tokens, lenient casts, placeholders and spellings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from resultlake.settings import NA_TOKENS, SENTINEL, SPONSOR_ALIASES


def na_to_null(c: Column, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Whole cells equal to a missing-value token become NULL (exact match, no trimming)."""
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def to_double(c: Column) -> Column:
    """Lenient double: text that is not a plain decimal number gives NULL (Java suffixes such as ``7f`` too)."""
    return F.when(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), c.try_cast("double"))


def to_long_truncated(c: Column) -> Column:
    """Lenient bigint that drops a decimal fraction (``2300.5`` gives 2300)."""
    return F.coalesce(c.try_cast("bigint"), to_double(c).try_cast("bigint"))


def to_int_strict(c: Column) -> Column:
    """Integer text to int; any other text gives NULL."""
    return c.try_cast("int")


def yes_no_to_bool(c: Column) -> Column:
    """False only for exactly ``No``; ``Yes``, other text and NULL are true."""
    return ~c.eqNullSafe(F.lit("No"))


def mask_placeholder(c: Column, token: str, sentinel: str = SENTINEL) -> Column:
    """Replace every occurrence of ``token`` inside the text with the sentinel; NULL stays NULL."""
    return F.replace(c, F.lit(token), F.lit(sentinel))


def compact_lower(c: Column) -> Column:
    """Remove plain spaces and lower-case."""
    return F.lower(F.replace(c, F.lit(" "), F.lit("")))


def canonical_sponsor(c: Column, aliases: tuple[str, ...] = SPONSOR_ALIASES) -> Column:
    """``<alias>`` with or without a following dot becomes ``<alias>.`` (a substring rule)."""
    for alias in aliases:
        c = F.regexp_replace(c, re.escape(alias) + r"\.?", alias.replace("\\", "\\\\").replace("$", "\\$") + ".")
    return c


def normalize_chips(c: Column) -> Column:
    """Remove all white space, then replace everything from the first ``chip`` with ``chips``."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)\s+", ""), r"(?s)chip.*$", "chips")
