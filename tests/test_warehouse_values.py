"""Warehouse tables and datasets of a tiny result site, with every expected value written by hand.  All of it is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from resultlake.plans import  dwd, tracing
from resultlake.plans.ods import load_clean_catalog
from resultlake.plans.reports import load_documents
from resultlake.sources.tables import SCHEMAS
from tests.test_catalog_ops import T1, dump_rows


def page(sections: dict[str, dict[str, str]], base: list[list[str]], peak: list[list[str]]) -> str:
    boxes = "".join(
        f"<table><thead><tr><th>{name}</th></tr></thead><tbody>{''.join(f'<tr><th>{k}:</th><td>{v}</td></tr>' for k, v in pairs.items())}</tbody></table>"
        for name, pairs in sections.items()
    )
    table = lambda rows: "<table><thead><tr><th>Benchmark</th><th>Copies</th><th>Seconds</th><th>Ratio</th><th>Seconds</th><th>Ratio</th></tr></thead><tbody>" + "".join(
        f"<tr>{''.join(f'<td>{cell}</td>' for cell in row)}</tr>" for row in rows
    ) + "</tbody></table>"
    return f"""<table class="titlebarcontainer"><tr><td><p>Acme</p><p>Box</p></td><td><p>R = <span class="value">10</span></p></td></tr>
<tr><td><p>R = <span class="value">11</span></p></td></tr></table>
<table class="datebar"><tr><td>1</td><td>May-2024</td></tr><tr><td>Acme</td><td>Apr-2024</td></tr><tr><td>Acme</td><td>May-2024</td></tr></table>
<div class="infobox">{boxes}</div><div class="resultstable"><h2>Base Results Table</h2>{table(base)}<h2>Peak Results Table</h2>{table(peak)}</div>
<div class="notes"><h2>Platform Notes</h2><pre>quiet</pre></div><div class="flags"><h2>Base Flags</h2> -O3 </div>"""


FULL = page(
    {
        "Hardware": {"CPU Name": "Acme X1", "Max MHz": "3000", "Nominal": "2100", "Enabled": "None"},
        "Software": {"Firmware": "1.2", "System State": "Run level 3", "Power Management": "none"},
        "Power": {"Max. Power (W)": "350", "Power Supply": "redacted"},
        "Power Analyzer": {"PTDaemon&trade; Version": "1.8"},
        "Power-Relevant Hardware": {"Fan": "None"},
        "Power Settings": {"Mode": "quiet"},
    },
    base=[["500.lexer_r", "4", "10", "1.5", "11", "1.6"], ["501.router_r", "4", "20", "2.5"]],
    peak=[["500.lexer_r", "8", "9", "1.75"]],
)
BARE = page({"Hardware": {"CPU Name": "Acme X2"}}, base=[["500.lexer_r", "2", "30", "0.5"]], peak=[])
CELLS = {
    "hardware_vendor": "Acme", "cores": "64", "chips": "2", "threads_per_core": "1", "processor": "X", "processor_mhz": "2100", "cpus_orderable": "1, 2 Chips", "parallel": "No",
    "memory": "1 TB", "storage": "disk", "operating_system": "OS 9", "compiler": "cc", "hw_avail": "Jan-2021", "sw_avail": "Feb-2021", "test_sponsor": "Hollin Inc",
    "tested_by": "Acme", "test_date": "Mar-2021", "published": "Apr-2021", "base_result": "10", "peak_result": "11", "license": "1",
}
FILES = [("results/s/PS/c_r_a.ps", "s", "PS", "c_r_a.ps", 5, T1), ("results/s/HTML/c_r_a.html", "s", "HTML", "c_r_a.html", 0, T1)]


@pytest.fixture(scope="module")
def site(spark) -> str:
    """Three results: one complete, one without software, one without a page; two sub-suites share a workload."""
    folder = tempfile.mkdtemp(prefix="site-", dir=os.environ.get("TMPDIR"))
    line = lambda name, suite, **cells: CELLS | {"benchmark": suite, "system": f"Box {name}", "disclosure": f'<a href="/c/r/{name}.html">HTML</a> <a href="/c/r/{name}.ps">PS</a>'} | cells
    lines = [line("a", "XINT"), line("b", "XFP", base_result="NC"), line("gone", "XFP"), line("d", "XFP", parallel="Yes", test_date="TBD")]
    dump_rows(spark, [("s", T1, i, cells) for i, cells in enumerate(lines)]).write.parquet(f"{folder}/catalog_dump.parquet")
    at = dt.datetime(2024, 1, 1)
    pages = [("results/s/HTML/c_r_a.html", at, FULL), ("results/s/HTML/c_r_b.html", at, BARE), ("results/s/HTML/c_r_d.html", at, FULL), ("results/s/HTML/c_r_e.html", at, "")]
    tables = {
        "report_pages": pages,
        "workload_areas": [("500.lexer_r", "Parsing")],
        "file_inventory": FILES,
        "registry_lines": [(1, "s|Suite S")],
        "fetch_requests": [(1, at, "s", "PS", [0, 0, 1, 99]), (2, at, "s", "HTML", [0]), (3, at, "t", "PS", [0]), (4, at, "s", "PS", None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*(f"`{c}`" for c in columns or df.columns)).collect()), key=repr)


def test_hardware(spark, site):
    found = dwd.dwd_hardware(spark, site)
    assert rows(found, "result_id", "system", "cpu_name", "enabled", "max_mhz", "nominal_mhz", "number_of_cores", "memory", "hardware_avail_date_year", "hardware_avail_date_month") == [
        ("c_r_a", "Box a", "Acme X1", "<null>", "3000", 2100, 64, "1 TB", 2021, 1),
        ("c_r_b", "Box b", "Acme X2", "<null>", None, None, 64, "1 TB", 2021, 1),
        ("c_r_d", "Box d", "Acme X1", "<null>", "3000", 2100, 64, "1 TB", 2021, 1),
    ]


def test_software(spark, site):
    found = dwd.dwd_software(spark, site)
    assert rows(found, "result_id", "parallel", "compiler", "firmware", "other", "power_management", "system_state", "software_avail_date_month") == [
        ("c_r_a", False, "cc", "1.2", "<null>", "<null>", "Run level 3", 2), ("c_r_d", True, "cc", "1.2", "<null>", "<null>", "Run level 3", 2),
    ]


def test_tables_with_a_column_per_key(spark, site):
    two = lambda *values: [("c_r_a", *values), ("c_r_d", *values)]
    assert rows(dwd.dwd_power(spark, site), "result_id", "max_power_w", "power_supply") == two("350", "<null>")
    assert rows(dwd.dwd_power_analyzer(spark, site), "result_id", "ptdaemon_tm_version") == two("1.8")
    assert rows(dwd.dwd_power_hardware(spark, site), "result_id", "fan") == two("None")
    assert rows(dwd.dwd_power_settings(spark, site), "result_id", "mode") == two("quiet")
    assert rows(dwd.dwd_notes(spark, site), "result_id", "platform_notes") == [(f"c_r_{i}", "quiet") for i in "abd"]
    assert rows(dwd.dwd_flags(spark, site), "result_id", "base_flags") == [(f"c_r_{i}", "Base Flags -O3 ") for i in "abd"]


def test_runs(spark, site):
    columns = ("result_id", "main_benchmark", "benchmark", "copies", "seconds", "ratio", "test_sponsor")
    runs = lambda i, suite: [
        (f"c_r_{i}", suite, "500.lexer_r", 4, 10.0, 1.5, "Hollin Inc."), (f"c_r_{i}", suite, "500.lexer_r", 4, 11.0, 1.6, "Hollin Inc."),
        (f"c_r_{i}", suite, "501.router_r", 4, 20.0, 2.5, "Hollin Inc."),
    ]
    assert rows(dwd.dwd_base_runs(spark, site), *columns) == [*runs("a", "XINT"), ("c_r_b", "XFP", "500.lexer_r", 2, 30.0, 0.5, "Hollin Inc."), *runs("d", "XFP")]
    assert rows(dwd.dwd_peak_runs(spark, site), *columns[:6]) == [("c_r_a", "XINT", "500.lexer_r", 8, 9.0, 1.75), ("c_r_d", "XFP", "500.lexer_r", 8, 9.0, 1.75)]


def test_lost_results(spark, site):
    assert rows(tracing.trace_lost_results(spark, site)) == [
        ("s", 0, "c_r_a", None, 1, 6), ("s", 1, "c_r_b", "no software", 0, 0), ("s", 2, "c_r_gone", "no page", 0, 0), ("s", 3, "c_r_d", None, 1, 6),
    ]


def test_more_titles_than_one_pass_of_code_generation_holds(spark):
    titles = {f"title_{i}": str(i) for i in range(5_200)}
    docs = spark.createDataFrame([("r", False, titles), ("q", False, {})], "result_id string, failed boolean, ordinary_notes map<string,string>")
    wide = dwd.titled_table(docs, "ordinary_notes")
    assert len(wide.columns) == 5_201
    assert rows(wide, "result_id", "title_0", "title_5199") == [("q", "<null>", "<null>"), ("r", "0", "5199")]
