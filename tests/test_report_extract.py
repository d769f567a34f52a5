"""Golden pages for report extraction, written by hand (all content is made up for the tests)."""

from __future__ import annotations

import datetime as dt
import gc
import weakref

from pyspark.sql import functions as F
from resultlake.operators.html_tree import Document
from resultlake.plans.reports import report_documents

COMBINED = """
<table class="titlebarcontainer">
  <tr><td><p>Acme (Sponsor: Beta)</p><p>Box   9 (2.1 GHz)</p></td>
      <td><p>base = <span class="value">10.5<span>hidden</span></span></p></td></tr>
  <tr><td><p>peak = <span class="value">Not Run</span></p></td></tr>
</table>
<table class="datebar">
  <tr><th>License:</th><td>0042</td><th>Test Date:</th><td>Mar-2021</td></tr>
  <tr><th>Sponsor:</th><td>Beta</td><th>Hardware:</th><td>Jan-2021</td></tr>
  <tr><th>Tested by:</th><td>Acme</td><th>Software:</th><td>Feb-2021</td></tr>
</table>
<div class="infobox">
  <table><thead><tr><th>Hardware</th></tr></thead><tbody>
    <tr><th>CPU Name:</th><td> Acme X1 </td></tr>
    <tr><th>&nbsp;&nbsp;Nominal.:</th><td>2100</td></tr></tbody></table>
  <table><thead><tr><th>Power</th></tr></thead><tbody>
    <tr><th>Max. Power (W):</th><td>350</td></tr></tbody></table>
</div>
<div class="resultstable"><h2>Results Table</h2><table>
  <thead><tr><th>Benchmark</th><th>Base</th><th>Peak</th></tr>
    <tr><th class="basecol">Copies</th><th class="basecol">Seconds</th><th class="basecol">Ratio</th>
        <th class="basecol">Seconds</th><th class="basecol">Ratio</th>
        <th class="peakcol">Copies</th><th class="peakcol">Seconds</th></tr></thead>
  <tbody><tr><td class="bm">502.gcc_r</td><td class="basecol">8</td>
    <td class="basecol time">100</td><td class="basecol">10.5</td>
    <td class="basecol">NC</td><td class="basecol">&nbsp;</td></tr></tbody>
</table></div>
<div class="notes"><h2>Submit Notes</h2><pre> one</pre><pre>two </pre></div>
<div class="notes flags"><h2>Base Flags</h2> -O3 </div>
"""

SPLIT = """<html><body>
<table class="titlebarcontainer">
<tr><td><p>Zed &amp; Co</p><p>Node   7</p></td><td><p>R = <span class="value">129</span></p><p>E = <span class="value"> 219.3 </span></p></td></tr>
<tr><td><p>R = <span class="value"></span></p></td></tr>
</table>
<table class="datebar">
<tr><td>1</td><td>May-2024</td></tr><tr><td>Zed</td><td>Apr-2024</td></tr><tr><td>Zed</td><td>May-2024</td></tr>
</table>
<div class="infobox"><table><thead><tr><th>Power Analyzer</th></tr></thead><tbody>
<tr><th>PTDaemon&trade; Version:</th><td>1.8</td></tr>
<tr><th>Model:</th><td>A</td></tr><tr><th>Model:</th><td>B</td></tr>
</tbody></table></div>
<div class="resultstable">
<h2>Base Results Table</h2>
<table><thead><tr><th>Benchmark</th><th>Copies</th><th>Seconds</th><th>Energy<br>(kJ)</th><th>Seconds</th><th>Energy<br>(kJ)</th></tr></thead>
<tbody><tr><td>500.lexer_r</td><td>4</td><td>10</td><td>1.5</td><td>11</td><td>1.6</td><td>extra</td></tr>
<tr><td>501.router_r</td><td>4</td><td>20</td></tr></tbody></table>
<h2>Peak Results Table</h2>
<table><thead><tr><th>Benchmark</th><th>Copies</th><th>Seconds</th></tr></thead>
<tbody><tr><td>500.lexer_r</td><td></td><td></td></tr></tbody></table>
</div>
<div class="notes"><h2>Platform Notes</h2><pre>first</pre></div>
<div class="notes"><h2>Platform  Notes</h2><pre>second</pre></div>
<div class="flags"><h2>Peak Flags</h2> -Ofast </div>
</body></html>"""


def test_tree_text_and_class_lookup():
    doc = Document("<DIV Class='a b'><p>x<b>y</b>&lt;z&gt;</p><!-- gone --></div><span class=c>t</span>")
    div = doc.first("div", "b")
    assert div is not None and div.text() == "xy<z>"
    assert doc.first("span", "c").text() == "t"
    assert doc.first("div", "c") is None


def test_a_parsed_page_leaves_memory_with_its_last_use():
    gc.disable()
    try:
        page = Document("<div><p>text</p></div>")
        assert page.first("p").text() == "text"
        held = weakref.ref(page)
        del page
        assert held() is None
    finally:
        gc.enable()


def test_pages_of_a_single_row_group_are_parsed_by_many_tasks(spark):
    # Made-up landings: 200 pages in one partition, one of them fetched again with other content.
    first, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [(f"results/s/HTML/r{i}.html", first, COMBINED) for i in range(200)] + [("results/s/HTML/r7.html", later, SPLIT)]
    pages = spark.createDataFrame(rows, "path string, fetched_at timestamp_ntz, html string").coalesce(1)
    docs = report_documents(pages)
    assert docs.select("path").distinct().count() == docs.count() == 200
    assert [r.hardware_vendor for r in docs.where("result_id = 'r7'").collect()] == ["Zed & Co"]
    found = docs.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(found) > spark.sparkContext.defaultParallelism and max(r["count"] for r in found) < 40
