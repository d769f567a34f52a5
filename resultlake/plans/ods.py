"""Operational layer, catalog side: the raw catalog cleaned into 42 typed columns.

Rules, in order: whole-cell missing tokens become NULL; scores parse as double,
counts and clock speeds as bigint with a fraction dropped; ``parallel`` is false
only for exactly ``No``; placeholders are masked with the sentinel; NULL
``system``, ``other_cache`` and ``cpus_orderable`` become the sentinel; sponsor
aliases are unified; links resolve against the site root; the five month dates
become ``yyyy-MM``.  No row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.functions.cleaning import (
    canonical_sponsor,
    compact_lower,
    mask_placeholder,
    na_to_null,
    to_double,
    to_long_truncated,
    yes_no_to_bool,
)
from resultlake.functions.dates import year_month
from resultlake.functions.links import absolute_url
from resultlake.plans.harvest import RAW_CATALOG_CTE, UPSTREAM_CELLS, harvest, load_raw_catalog
from resultlake.settings import BASE_URL, DATE_FORMATS, NA_TOKENS, PLACEHOLDER_MASKS, SENTINEL, SPONSOR_ALIASES
from resultlake.sources.versioned import current, stored_as

# Upstream cell -> clean column name, in clean-column order (disclosure cells are dropped).
CLEAN_NAMES = {
    "benchmark": "benchmark",
    "hardware_vendor": "hardware_vendor",
    "system": "system",
    "peak_result": "peak_result",
    "base_result": "base_result",
    "energy_peak_result": "energy_peak_result",
    "energy_base_result": "energy_base_result",
    "cores": "number_of_cores",
    "chips": "number_of_chips",
    "threads_per_core": "number_of_enabled_threads_per_core",
    "processor": "processor",
    "processor_mhz": "processor_mhz",
    "cpus_orderable": "cpus_orderable",
    "parallel": "parallel",
    "base_pointer_size": "base_pointer_size",
    "peak_pointer_size": "peak_pointer_size",
    "cache_l1": "cache_1st_level",
    "cache_l2": "cache_2nd_level",
    "cache_l3": "cache_3rd_level",
    "other_cache": "other_cache",
    "memory": "memory",
    "storage": "storage",
    "operating_system": "operating_system",
    "file_system": "file_system",
    "compiler": "compiler",
    "hw_avail": "hardware_avail_date",
    "sw_avail": "software_avail_date",
    "license": "license",
    "tested_by": "tested_by",
    "test_sponsor": "test_sponsor",
    "test_date": "test_date",
    "published": "published_date",
    "updated": "updated_date",
}
SCORE_COLUMNS = ["peak_result", "base_result", "energy_peak_result", "energy_base_result"]
COUNT_COLUMNS = ["number_of_cores", "number_of_chips", "number_of_enabled_threads_per_core", "processor_mhz"]
DATE_COLUMNS = ["hardware_avail_date", "software_avail_date", "test_date", "published_date", "updated_date"]
FILLED_COLUMNS = ["system", "other_cache", "cpus_orderable"]
CLEAN_LINK_ORDER = ["csv_link", "ps_link", "text_link", "config_link", "pdf_link", "html_link"]
CLEAN_CATALOG_COLUMNS = ["suite", "row_index", "result_id", *CLEAN_NAMES.values(), *CLEAN_LINK_ORDER]

assert set(CLEAN_NAMES) == set(UPSTREAM_CELLS) - {"disclosure", "disclosures"}


def clean_cell(
    c: F.Column,
    name: str,
    sentinel: str = SENTINEL,
    sponsor_aliases: tuple[str, ...] = SPONSOR_ALIASES,
    date_formats: tuple[str, ...] = DATE_FORMATS,
) -> F.Column:
    """A raw cell as the clean column ``name`` holds it."""
    c = na_to_null(c)
    if name in SCORE_COLUMNS:
        c = to_double(c)
    elif name in COUNT_COLUMNS:
        c = to_long_truncated(c)
    elif name == "parallel":
        c = yes_no_to_bool(c)
    elif name in DATE_COLUMNS:
        c = year_month(c, date_formats)
    if name in PLACEHOLDER_MASKS:
        c = mask_placeholder(c, PLACEHOLDER_MASKS[name], sentinel)
    if name in FILLED_COLUMNS:
        c = F.coalesce(c, F.lit(sentinel))
    if name == "cpus_orderable":
        c = compact_lower(c)
    if name == "test_sponsor":
        c = canonical_sponsor(c, sponsor_aliases)
    return c


def clean_catalog(raw: DataFrame, base_url: str = BASE_URL, **options) -> DataFrame:
    """Raw catalog (``harvest`` output or a CSV re-read) -> the clean 42-column catalog; ``options`` go to ``clean_cell``."""
    cells = [clean_cell(F.col(cell), name, **options).alias(name) for cell, name in CLEAN_NAMES.items()]
    # One expression for all links keeps the plan, and the time to build it, small.
    links = F.transform(F.array(*CLEAN_LINK_ORDER), lambda link: absolute_url(link, base_url))
    resolved = raw.withColumn("_links", links)
    return resolved.select("suite", "row_index", "result_id", *cells, *(F.col("_links")[i].alias(name) for i, name in enumerate(CLEAN_LINK_ORDER)))


def catalog_from_dump(dump: DataFrame, **options) -> DataFrame:
    return clean_catalog(harvest(dump), **options)


@stored_as("ods/catalog", partition_by="suite")
def ods_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """The whole cleaning job: replaces the clean catalog table, one for all suites and partitioned by suite."""
    return clean_catalog(load_raw_catalog(spark, input_dir))


def load_clean_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stored clean catalog table."""
    return current(ods_catalog, spark, input_dir)


# Reference SQL (DuckDB) over the landing tables, used to check the jobs above ---------------


def _sql_na(x: str) -> str:
    return f"(CASE WHEN {x} IN ({', '.join(repr(t) for t in NA_TOKENS)}) THEN NULL ELSE {x} END)"


def _sql_clean(raw: str, name: str) -> str:
    c = _sql_na(raw)
    if name in SCORE_COLUMNS:
        c = f"TRY_CAST({c} AS DOUBLE)"
    elif name in COUNT_COLUMNS:
        c = (f"(CASE WHEN regexp_matches({c}, '^\\s*[+-]?\\d+\\s*$') THEN TRY_CAST({c} AS BIGINT) "
             f"ELSE TRY_CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS BIGINT) END)")
    elif name == "parallel":
        c = f"({c} IS DISTINCT FROM 'No')"
    elif name in DATE_COLUMNS:
        c = (
            f"strftime(coalesce("
            f"CASE WHEN regexp_matches({c}, '^[A-Za-z]+-\\d+$') THEN coalesce(try_strptime({c}, '%b-%Y'), try_strptime({c}, '%B-%Y')) END, "
            f"CASE WHEN regexp_matches({c}, '^[A-Za-z]+ \\d+$') THEN coalesce(try_strptime({c}, '%b %Y'), try_strptime({c}, '%B %Y')) END, "
            f"CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}$') THEN try_strptime({c}, '%Y-%m') END, "
            f"CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime({c}, '%Y-%m-%d') END, "
            f"CASE WHEN regexp_matches({c}, '^\\d+/\\d+/\\d{{4}}$') THEN try_strptime({c}, '%m/%d/%Y') END), '%Y-%m')"
        )
    if name in PLACEHOLDER_MASKS:
        c = f"replace({c}, '{PLACEHOLDER_MASKS[name]}', '{SENTINEL}')"
    if name in FILLED_COLUMNS:
        c = f"coalesce({c}, '{SENTINEL}')"
    if name == "cpus_orderable":
        c = f"lower(replace({c}, ' ', ''))"
    if name == "test_sponsor":
        for alias in SPONSOR_ALIASES:
            c = f"regexp_replace({c}, '{alias}\\.?', '{alias}.', 'g')"
    return f"{c} AS {name}"


def sql_url(link: str) -> str:
    """Link resolution for the link forms found in catalogs (empty, absolute, host-relative, plain paths)."""
    origin = BASE_URL.rstrip("/")
    return (
        f"(CASE WHEN {link} = '' THEN '{BASE_URL}' "
        f"WHEN regexp_matches({link}, '^[A-Za-z][A-Za-z0-9+.\\-]*:') THEN {link} "
        f"WHEN regexp_matches({link}, '^//[^/?#]') THEN 'https:' || {link} "
        f"WHEN starts_with({link}, '/') AND NOT regexp_matches({link}, '(^|/)\\.\\.?(/|$|[?#])') THEN '{origin}' || {link} END)"
    )


CLEAN_CATALOG_CTE = f"""{RAW_CATALOG_CTE},
clean_catalog AS (
    SELECT suite, row_index, result_id,
           {", ".join(_sql_clean(raw, name) for raw, name in CLEAN_NAMES.items())},
           {", ".join(sql_url(link) + " AS " + link for link in CLEAN_LINK_ORDER)}
    FROM raw_catalog
)"""

CLEAN_CATALOG_SQL = f"WITH {CLEAN_CATALOG_CTE} SELECT * FROM clean_catalog"
