"""Stores of result files: listing, extraction and audit on files that the tests make up."""

from __future__ import annotations

import os
import tempfile
from resultlake.plans.reports import stored_file_documents
from resultlake.sources.files import list_stored_files, read_report_files

PAGE = """<table class="titlebarcontainer"><tr><td><p>Acme é</p><p>Box 1</p></td></tr></table>"""


def make_store(files: dict[str, bytes]) -> str:
    root = tempfile.mkdtemp(prefix="store %41+-", dir=os.environ.get("TMPDIR"))
    for path, content in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "wb") as file:
            file.write(content)
    return root


ODD_NAMES = ["results/s/HTML/.hidden.html", "results/s/HTML/_x y+z%20.html", "results/_s/HTML/é=1.html", "top.html", "results/s/HTML/deep/er/a.html"]


def test_every_file_is_listed_and_read_under_its_own_name(spark):
    files = {name: f"{name} €".encode() for name in ODD_NAMES} | {"results/s/HTML/empty.html": b"", "results/s/HTML/bytes.html": b"a\xffb"}
    root = make_store(files)
    for at in (root, f"file:{root}", f"file://{root}/"):
        found = list_stored_files(spark, at)
        assert {r.path: r.size_bytes for r in found.collect()} == {name: len(content) for name, content in files.items()}
    texts = {r.path: r.html for r in read_report_files(spark, root, found).collect()}
    assert texts == {name: content.decode("utf-8", "replace") for name, content in files.items()}
    assert list_stored_files(spark, make_store({})).isEmpty()


def test_files_that_cannot_be_extracted_give_failed_documents(spark, odd):
    good = spark.read.parquet(f"{odd}/report_pages.parquet").where("length(html) > 5000").first()
    root = make_store({"results/s/HTML/a b.html": good.html.encode(), "results/s/HTML/_b.html": b"", ".c.html": PAGE.encode()[:40]})
    docs = {r.path: r for r in stored_file_documents(spark, root).collect()}
    assert {path: (d.result_id, d.size_bytes, d.failed) for path, d in docs.items()} == {
        "results/s/HTML/a b.html": ("a b", len(good.html.encode()), False), "results/s/HTML/_b.html": ("_b", 0, True), ".c.html": (".c", 40, True),
    }
