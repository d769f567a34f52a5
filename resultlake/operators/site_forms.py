"""Suite choices offered by the result site's selection form.

Every ``option`` inside a ``select`` whose ``name`` attribute is exactly ``URL``
gives one choice: its trimmed ``value`` and its text with entities decoded and
only the ends trimmed.  Tag and attribute names match in any case.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from resultlake.operators.html_tree import Document
from resultlake.session import ship_package

OPTION_SCHEMA = T.StructType(
    [
        T.StructField("page_url", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("suite", T.StringType()),
        T.StructField("full_name", T.StringType()),
    ]
)


def form_options(page: str | None) -> list[tuple[str, str]]:
    """(value, text) of each option of the ``URL`` select(s), in page order."""
    if not page:
        return []
    doc = Document(page)
    out = []
    for select in doc.all("select"):
        if select.attrs.get("name") != "URL":
            continue
        for option in select.find_all("option"):
            out.append(((option.attrs.get("value") or "").strip(), option.text().strip()))
    return out


def _option_batches(batches):
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(OPTION_SCHEMA)
    for batch in batches:
        cols = batch.to_pydict()
        rows = []
        for url, page in zip(cols["page_url"], cols["html"]):
            for pos, (value, text) in enumerate(form_options(page), start=1):
                rows.append({"page_url": url, "position": pos, "suite": value, "full_name": text})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def extract_options(pages: DataFrame) -> DataFrame:
    """(page_url, html) -> one row per offered suite."""
    ship_package()
    return pages.select("page_url", "html").mapInArrow(_option_batches, OPTION_SCHEMA)
