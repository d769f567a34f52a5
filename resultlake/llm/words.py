"""Words as column expressions: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tab, line feed, vertical tab, form feed, carriage return and space, as a character class.
SPACES = r"[\x09-\x0D\x20]"
NOT_SPACE = r"[^\x09-\x0D\x20]"


def words_of(text: Column) -> Column:
    """The words of a text in order; a null or blank text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACES}+"), "")


def word_count(text: Column) -> Column:
    """Number of words, as a long; 0 for null."""
    return F.size(words_of(text)).cast("long")
