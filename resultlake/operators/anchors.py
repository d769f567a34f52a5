"""Download anchors in a catalog's disclosure cell.

Double quotes are removed from the cell first (the dumps double them), so an
``href`` value ends at white space or ``>``.  Tag and attribute names match in
any case.  The label is the anchor text, trimmed and upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resultlake.functions.text import strip_ws
from resultlake.settings import FILE_TYPES

# An anchor with an href attribute: group 1 is the href value, single-quoted or bare, group 2 the anchor text,
# which ends with the anchor, before the next one, or with the cell.
ANCHOR_PATTERN = r"(?is)<a\b[^>]*?\bhref\s*=\s*'?((?<=')[^']*|[^\s>]*)[^>]*>(.*?)(?:</a\s*>|(?=<a\b)|\z)"

# Scheme and host of an absolute link.
HOST_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*"


def anchors(disclosure: Column) -> Column:
    """Array of structs (href, label) in cell order; NULL or anchor-free cells give an empty array."""
    cell = F.coalesce(F.replace(disclosure, F.lit('"'), F.lit("")), F.lit(""))
    hrefs = F.regexp_extract_all(cell, F.lit(ANCHOR_PATTERN), 1)
    texts = F.regexp_extract_all(cell, F.lit(ANCHOR_PATTERN), 2)
    pairs = F.arrays_zip(hrefs.alias("href"), texts.alias("text"))
    return F.transform(
        pairs,
        lambda a: F.struct(
            a["href"].alias("href"),
            F.upper(strip_ws(F.regexp_replace(a["text"], r"<[^>]*>", ""))).alias("label"),
        ),
    )


def explode_anchors(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per anchor: ``keys``, 1-based ``position``, ``label``, ``href``."""
    return df.select(*keys, F.posexplode(anchors(F.col("disclosure"))).alias("_pos", "_a")).select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_a.label").alias("label"),
        F.col("_a.href").alias("href"),
    )


def link_of_type(anchor_array: Column, label: str) -> Column:
    """Href of the last anchor with ``label``, or the empty string."""
    matching = F.filter(anchor_array, lambda a: a["label"] == F.lit(label))
    return F.coalesce(F.try_element_at(matching, F.lit(-1))["href"], F.lit(""))


def link_columns(anchor_array: Column, types: tuple[str, ...] = FILE_TYPES) -> dict[str, Column]:
    """``<type>_link`` columns bound by label, never by position."""
    return {f"{t.lower()}_link": link_of_type(anchor_array, t) for t in types}


def result_id_from_anchors(anchor_array: Column) -> Column:
    """Identity from the last href holding a ``/`` followed later by a ``.``.

    An absolute link first loses its scheme and host.  What counts is the text
    after the first ``/`` and before the last ``.``, with ``/`` turned into ``_``;
    no such href gives NULL.
    """
    paths = F.transform(anchor_array, lambda a: F.regexp_replace(a["href"], HOST_PATTERN, ""))
    href = F.try_element_at(F.filter(paths, lambda path: path.rlike(r"(?s)/.*\.")), F.lit(-1))
    return F.translate(F.regexp_extract(href, r"(?s)^[^/]*/(.*)\.[^.]*$", 1), "/", "_")
