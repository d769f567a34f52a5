"""Text normalisation with Unicode white space (the no-break space included)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from resultlake.settings import NULL_LIKE, SENTINEL

_WS = r"(?U)\s+"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """White-space runs become one space; the ends are trimmed."""
    return strip_ws(F.regexp_replace(c, _WS, " "))


def remove_ws(c: Column) -> Column:
    """Remove every white-space character."""
    return F.regexp_replace(c, _WS, "")


def slug(c: Column) -> Column:
    """Trim, turn white-space runs into ``_`` and lower-case."""
    return F.lower(F.regexp_replace(strip_ws(c), _WS, "_"))


def standardize_null(c: Column, sentinel: str = SENTINEL, null_like: tuple[str, ...] = NULL_LIKE) -> Column:
    """The sentinel for NULL or a null-like trimmed value; any other value unchanged (untrimmed).

    One match from the start of the text, which most values fail at once, so long texts are not trimmed to be compared.
    """
    missing = r"(?U)\A\s*+(?:" + "|".join(map(re.escape, null_like)) + r")\s*+\z"
    return F.when(c.isNull() | c.rlike(missing), F.lit(sentinel)).otherwise(c)


def path_result_id(path: Column) -> Column:
    """Result identity of a stored report: the file name with every ``.html`` removed."""
    return F.replace(F.substring_index(path, "/", -1), F.lit(".html"), F.lit(""))


def path_suite(path: Column) -> Column:
    """Suite folder of a stored result path ``results/<suite>/<TYPE>/<file>``."""
    return F.split_part(path, F.lit("/"), F.lit(2))
