"""Month dates: lenient parsing over a closed list of spellings, ``yyyy-MM`` rendering."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from resultlake.settings import DATE_FORMATS


def _shape(fmt: str) -> str:
    """A permissive regular expression for values a format could parse (letters, digits, separators)."""
    out = []
    for m in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", fmt):
        run = m.group(0)
        if run[0].isalpha():
            out.append("[A-Za-z]+" if run[0] == "M" and len(run) >= 3 else r"\d+")
        else:
            out.append(re.escape(run))
    return "^" + "".join(out) + "$"


def parse_mixed_date(c: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """The first format that parses the whole value wins; no format gives NULL.

    Each format is tried only on values of its shape, which saves the failed
    parse attempts without changing any result.
    """
    return F.coalesce(*[F.when(c.rlike(_shape(fmt)), F.try_to_timestamp(c, F.lit(fmt))) for fmt in formats])


def year_month(c: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Render a mixed-format date as ``yyyy-MM``; unparsable gives NULL."""
    return F.date_format(parse_mixed_date(c, formats), "yyyy-MM")


def year_part(c: Column) -> Column:
    """The integer before the dash of ``yyyy-MM``."""
    return F.split_part(c, F.lit("-"), F.lit(1)).try_cast("int")


def month_part(c: Column) -> Column:
    """The integer after the dash of ``yyyy-MM``."""
    return F.split_part(c, F.lit("-"), F.lit(2)).try_cast("int")


def with_year_month_parts(df, columns):
    """Add ``<c>_year`` and ``<c>_month`` for each ``yyyy-MM`` column."""
    return df.withColumns(
        {name: expr for c in columns for name, expr in ((f"{c}_year", year_part(F.col(c))), (f"{c}_month", month_part(F.col(c))))}
    )
