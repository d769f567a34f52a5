"""File sources and document collections by round trip through fresh folders (made-up files)."""

from __future__ import annotations

import os
import tempfile
import uuid
from resultlake.sources.files import list_stored_files, read_registry_text, read_report_files, write_registry_text
from tests.test_report_extract import COMBINED


def scratch() -> str:
    return tempfile.mkdtemp(prefix="src-", dir=os.environ.get("TMPDIR"))


def test_report_files_and_inventory(spark):
    root = scratch()
    os.makedirs(f"{root}/s1/HTML")
    os.makedirs(f"{root}/s1/PDF")
    with open(f"{root}/s1/HTML/a b+c%41.html", "w") as fh:
        fh.write(COMBINED)
    open(f"{root}/s1/HTML/empty.html", "w").close()
    with open(f"{root}/s1/PDF/r 1.pdf", "wb") as fh:
        fh.write(b"%PDF")
    pages = read_report_files(spark, f"{root}/s1/HTML").collect()
    assert {p.path: p.html for p in pages} == {"a b+c%41.html": COMBINED, "empty.html": ""}
    inventory = {(r.suite, r.file_type, r.file_name): r.size_bytes for r in list_stored_files(spark, root).collect()}
    assert inventory[("s1", "HTML", "a b+c%41.html")] == len(COMBINED)
    assert inventory[("s1", "PDF", "r 1.pdf")] == 4 and inventory[("s1", "HTML", "empty.html")] == 0


def test_registry_text_round_trip(spark):
    entries = spark.createDataFrame([(2, "b2030", "Suite B"), (1, "a2030", " Suite A ")], "line_no int, suite string, full_name string")
    path = scratch() + "/registry"
    write_registry_text(entries, path)
    assert [tuple(r) for r in read_registry_text(spark, path).collect()] == [(1, "a2030|Suite A"), (2, "b2030|Suite B")]


def test_landing_tables_read_with_declared_schemas(spark, odd):
    from resultlake.sources.tables import LANDING_TABLES, SCHEMAS, read_table

    for name in LANDING_TABLES:
        df = read_table(spark, odd, name)
        assert df.schema == SCHEMAS[name]
        assert df.count() > 0
