"""Column functions on small made-up values, including a property test of link resolution."""

from __future__ import annotations

import time
from urllib.parse import urljoin

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from resultlake.functions.cleaning import (
    canonical_sponsor,
    compact_lower,
    mask_placeholder,
    na_to_null,
    normalize_chips,
    to_double,
    to_long_truncated,
    yes_no_to_bool,
)
from resultlake.functions.dates import month_part, year_month, year_part
from resultlake.functions.links import absolute_url
from resultlake.functions.text import collapse_ws, path_result_id, path_suite, remove_ws, slug, standardize_null

BASE = "https://results.example.test/"


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_parse_listed_spellings_only(spark):
    values = ["Mar-2021", "March-2021", "Mar 2021", "March 2021", "2021-03", "2021-03-15", "3/15/2021", "TBD", "Q3 2021", "", None]
    assert one_column(spark, values, year_month) == ["2021-03"] * 7 + [None] * 4
    assert one_column(spark, ["2021-03", None], year_part) == [2021, None]
    assert one_column(spark, ["2021-03", None], month_part) == [3, None]


def test_cleaning_rules(spark):
    assert one_column(spark, ["Yes", "No", "no", "", None], yes_no_to_bool) == [True, False, True, True, True]
    assert one_column(spark, ["1 MB redacted", None], lambda c: mask_placeholder(c, "redacted")) == ["1 MB <null>", None]
    assert one_column(spark, ["1, 2 Chip(s)"], compact_lower) == ["1,2chip(s)"]
    assert one_column(spark, ["1, 2 Chip(s)", "1 to 2\tchips per node"], normalize_chips) == ["1,2Chip(s)", "1to2chips"]
    sponsors = ["Hollin Inc", "Hollin Inc.", "Hollin Incorporated", "Other Inc"]
    assert one_column(spark, sponsors, canonical_sponsor) == ["Hollin Inc.", "Hollin Inc.", "Hollin Inc.orporated", "Other Inc"]
    assert one_column(spark, ["N/A", "NA", "null", " N/A", "x", ""], na_to_null) == [None, None, None, " N/A", "x", None]
    assert one_column(spark, ["2100.5", "NC", "7", None], to_long_truncated) == [2100, None, 7, None]
    assert one_column(spark, ["10.5", "NC", None, "12.5d", "7f", " .5e2 "], to_double) == [10.5, None, None, None, None, 50.0]


def test_standardize_null_is_case_sensitive_and_keeps_other_values_untrimmed(spark):
    values = [" None ", "NULL", " x ", None, "Not Applicable", "redacted ", " "]
    assert one_column(spark, values, standardize_null) == ["<null>", "NULL", " x ", "<null>", "<null>", "<null>", "<null>"]
    twice = one_column(spark, values, lambda c: standardize_null(standardize_null(c)))
    assert twice == one_column(spark, values, standardize_null)


def test_standardize_null_takes_no_longer_for_white_space_inside_a_text(spark):
    values = ["x" + " " * 300_000 + "y", " " * 300_000 + "none", " " * 300_000 + "x"]
    began = time.monotonic()
    assert one_column(spark, values, standardize_null) == [values[0], "<null>", values[2]]
    assert time.monotonic() - began < 8


def test_text_forms(spark):
    assert one_column(spark, ["  Max.  Power (W) "], collapse_ws) == ["Max. Power (W)"]
    assert one_column(spark, [" Not\n Run "], remove_ws) == ["NotRun"]
    assert one_column(spark, [" Power Settings "], slug) == ["power_settings"]
    paths = ["results/cpu2030/HTML/cpu2030_x.html.html", "results/a/HTML/b.htm"]
    assert one_column(spark, paths, path_result_id) == ["cpu2030_x", "b.htm"]
    assert one_column(spark, paths, path_suite) == ["cpu2030", "a"]


def test_absolute_url_examples(spark):
    links = ["/a", "a/b", "//h/x", "/a/../b", "", "https://other.test/x/../y", "/a/./b/", "../x", "?q=1", "/a//b"]
    expected = [urljoin(BASE, link) for link in links]
    expected[5] = "https://other.test/x/../y"  # an absolute link passes through as written
    assert one_column(spark, links, absolute_url) == expected


segment = st.sampled_from(["a", "b", "c.html", ".", "..", ""])
relative_links = st.lists(segment, min_size=1, max_size=6).map("/".join)
links = st.one_of(relative_links, relative_links.map(lambda s: "/" + s))


@settings(max_examples=60, deadline=None)
@given(st.lists(links, min_size=1, max_size=20))
def test_absolute_url_equals_urljoin(spark, values):
    assert one_column(spark, values, absolute_url) == [urljoin(BASE, v) for v in values]


texts = st.text(alphabet=st.sampled_from(list("aB. :\t\n -x(")), max_size=12)
