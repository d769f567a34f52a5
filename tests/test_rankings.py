"""Area ranking against plain recomputation, and sizes and corrections against values written by hand."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from resultlake.plans import  tracing
from resultlake.sources.tables import SCHEMAS
from tests.test_warehouse_values import FULL, page


def test_corrections_between_landings(spark):
    # Made-up pages that land again with other values.
    rerun = page(
        {"Hardware": {"CPU Name": "Acme X1", "Max MHz": "3100"}},
        base=[["500.lexer_r", "4", "99", "9"], ["500.lexer_r", "4", "10", "1.7"], ["501.router_r", "4", "20", "2.5"]], peak=[],
    ).replace("quiet", "loud")
    first = page({"Hardware": {"CPU Name": "Acme X1", "Nominal": "2100"}}, base=[["500.lexer_r", "4", "10", "1.5"], ["501.router_r", "4", "20", "2.5"]], peak=[["500.lexer_r", "8"]])
    day = lambda d: dt.datetime(2024, 1, d)
    landed = [("a", day(2), rerun), ("a", day(1), first), ("a", day(1), first), ("a", day(3), ""), ("a", day(4), ""), ("a", day(5), FULL), ("b", day(1), FULL), ("c", day(1), FULL), ("c", day(2), FULL)]
    got = tracing.corrections(spark.createDataFrame(landed, SCHEMAS["report_pages"]))
    found = sorted((r.path, r.fetched_at.day, r.part, r.section, r.name, r.before, r.after) for r in got.where("part <> 'peak'").collect())
    assert found == [
        ("a", 2, "base", "500.lexer_r", "ratio|1", "1.5", "1.7"),
        ("a", 2, "notes", "", "platform_notes", "quiet", "loud"),
        ("a", 2, "system_info", "hardware", "max_mhz", None, "3100"),
        ("a", 2, "system_info", "hardware", "nominal", "2100", None),
        ("a", 3, "page", "", "failed", "false", "true"),
        ("a", 5, "page", "", "failed", "true", "false"),
    ]
    peak = got.where("part = 'peak'").collect()
    assert {(r.section, r.name, r.before, r.after) for r in peak} == {("500.lexer_r", "benchmark|1", "500.lexer_r", None), ("500.lexer_r", "copies|1", "8", None)}
