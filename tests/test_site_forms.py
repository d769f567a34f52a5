"""The result site's selection form, on made-up pages."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from resultlake.operators.site_forms import extract_options, form_options
from resultlake.plans.registry import write_registry_from_site
from resultlake.sources.files import read_registry_text

LIST_PAGE = """<html><body><form><select name="order"><option value="asc">Ascending</option></select>
<SELECT NAME=URL size=3><option value="cpu2030">
   Central Processor  Suite 2030
</option><OPTION VALUE='cpu2024'>Central &amp; Suite 2024</OPTION><option value= mail2025 >Mail</option>
<option value="cpu2030">Central Processor  Suite 2030 &amp; Energy</option></SELECT></form></body></html>"""


def test_options_of_the_url_select_only():
    assert form_options(LIST_PAGE) == [
        ("cpu2030", "Central Processor  Suite 2030"),
        ("cpu2024", "Central & Suite 2024"),
        ("mail2025", "Mail"),
        ("cpu2030", "Central Processor  Suite 2030 & Energy"),
    ]
    assert form_options("") == [] and form_options("<p>no form</p>") == []
    assert form_options('<select name="url"><option value="x">X</option></select>') == []


def test_registry_is_written_from_the_newest_page_with_options(spark):
    pages = spark.createDataFrame(
        [
            ("https://site/list", dt.datetime(2026, 11, 20), 200, LIST_PAGE),
            ("https://site/old", dt.datetime(2021, 6, 1), 200, '<select name="URL"><option value="old">Old</option></select>'),
            ("https://site/down", dt.datetime(2026, 12, 1), 503, ""),
        ],
        "page_url string, fetched_at timestamp_ntz, http_status int, html string",
    )
    assert extract_options(pages).count() == 5
    path = tempfile.mkdtemp(prefix="registry-", dir=os.environ.get("TMPDIR")) + "/text"
    write_registry_from_site(pages, path)
    lines = [r.line for r in read_registry_text(spark, path).orderBy("line_no").collect()]
    assert lines == ["cpu2030|Central Processor  Suite 2030", "cpu2024|Central & Suite 2024", "mail2025|Mail", "cpu2030|Central Processor  Suite 2030 & Energy"]
