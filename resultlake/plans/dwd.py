"""Warehouse layer: result facts, dimensions from report sections, run facts, notes and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.functions.cleaning import normalize_chips, to_long_truncated
from resultlake.functions.dates import with_year_month_parts
from resultlake.functions.text import standardize_null
from resultlake.operators.reshape import discover_keys, widen_map
from resultlake.plans.ods import CLEAN_CATALOG_CTE, load_clean_catalog
from resultlake.plans.reports import load_documents, runs_of
from resultlake.sources.versioned import stored_as

FACT_TAIL = [
    "test_sponsor", "tested_by", "test_date", "published_date", "updated_date", "license",
    "base_result", "peak_result", "energy_base_result", "energy_peak_result",
    "updated_date_year", "updated_date_month", "test_date_year", "test_date_month",
    "published_date_year", "published_date_month",
]
FACT_COLUMNS = ["result_id", "benchmark", "system", "hardware_vendor", *FACT_TAIL]


def result_facts(catalog: DataFrame) -> DataFrame:
    """One row per clean catalog row, with year and month parts of three dates."""
    parts = with_year_month_parts(catalog, ["updated_date", "test_date", "published_date"])
    return parts.select(*FACT_COLUMNS)


@stored_as("dwd/result_facts")
def dwd_result_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return result_facts(load_clean_catalog(spark, input_dir))

# Dimensions from report sections ----------------------------------------------------------


HARDWARE_COLUMNS = [
    "hardware_avail_date", "processor", "memory", "storage", "cache_1st_level", "cache_2nd_level",
    "cache_3rd_level", "other_cache", "processor_mhz", "number_of_chips", "number_of_cores",
    "number_of_enabled_threads_per_core", "cpus_orderable", "cpu_name", "enabled", "max_mhz", "nominal_mhz",
    "hardware_avail_date_year", "hardware_avail_date_month",
]
SOFTWARE_COLUMNS = [
    "file_system", "parallel", "software_avail_date", "base_pointer_size", "peak_pointer_size", "compiler",
    "operating_system", "firmware", "other", "power_management", "system_state",
    "software_avail_date_year", "software_avail_date_month",
]
RUN_COLUMNS = [
    "average_power", "energy_kj", "energy_ratio", "maximum_power", "ratio", "seconds",
    "benchmark", "copies", "threads", "result_id", "main_benchmark",
]
POWER_RENAMES = {
    "max._power_(w)": "max_power_w",
    "idle_power_(w)": "idle_power_w",
    "min._temperature_(c)": "min_temperature_c",
    "elevation_(m)": "elevation_m",
}
POWER_ANALYZER_RENAMES = {"ptdaemon®_version": "ptdaemon_r_version", "ptdaemon™_version": "ptdaemon_tm_version"}


def pages_with_section(docs: DataFrame, section: str) -> DataFrame:
    """Page files whose system information has at least one key in ``section``."""
    return docs.filter(F.size(F.col("system_info")[section]) > 0)


def hardware_dimension(catalog: DataFrame, docs: DataFrame) -> DataFrame:
    """Catalog hardware columns joined with each page's hardware section (inner, on result_id)."""
    hw = pages_with_section(docs, "hardware").select("result_id", F.col("system_info")["hardware"].alias("_hw"))
    joined = with_year_month_parts(catalog.join(hw, "result_id"), ["hardware_avail_date"])
    section = F.col("_hw")
    derived = {
        "cpus_orderable": normalize_chips(F.col("cpus_orderable")),
        "cpu_name": standardize_null(section["cpu_name"]),
        "enabled": standardize_null(section["enabled"]),
        "max_mhz": section["max_mhz"],
        "nominal_mhz": to_long_truncated(section["nominal"]),
    }
    columns = [derived[c].alias(c) if c in derived else F.col(c) for c in HARDWARE_COLUMNS]
    return joined.select("result_id", "system", "hardware_vendor", *columns)


def software_dimension(catalog: DataFrame, docs: DataFrame) -> DataFrame:
    """Catalog software columns joined with each page's software section (inner, on result_id)."""
    sw = pages_with_section(docs, "software").select("result_id", F.col("system_info")["software"].alias("_sw"))
    joined = with_year_month_parts(catalog.join(sw, "result_id"), ["software_avail_date"])
    from_report = {"firmware", "other", "power_management", "system_state"}
    return joined.select(
        "result_id", "system",
        *[standardize_null(F.col("_sw")[c]).alias(c) if c in from_report else F.col(c) for c in SOFTWARE_COLUMNS],
    )


def section_dimension(
    docs: DataFrame, section: str, renames: dict[str, str] | None = None, standardize: bool = True,
    keys: list[str] | None = None,
) -> DataFrame:
    """One row per page with the section; one column per key found on any page."""
    pages = pages_with_section(docs, section).select("result_id", F.col("system_info")[section].alias("_s"))
    keys = keys if keys is not None else discover_keys(pages, F.col("_s"))
    named = pages.withColumn("result_id", standardize_null(F.col("result_id"))) if standardize else pages
    return widen_map(named, "_s", keys, renames, standardize)


def titled_table(docs: DataFrame, map_name: str, keys: list[str] | None = None) -> DataFrame:
    """One row per extracted page; one column per title found on any page, standardised."""
    pages = docs.filter(~F.col("failed")).select("result_id", F.col(map_name).alias("_m"))
    keys = keys if keys is not None else discover_keys(pages, F.col("_m"))
    return widen_map(pages.withColumn("result_id", standardize_null(F.col("result_id"))), "_m", keys, standardize=True)


def run_facts(facts: DataFrame, runs: DataFrame, tuning: str) -> DataFrame:
    """Facts x runs of one tuning on result_id; the run index is not kept."""
    tuned = runs.filter(F.col("tuning") == tuning).select("result_id", *RUN_COLUMNS[:9])
    joined = facts.withColumnRenamed("benchmark", "main_benchmark").join(tuned, "result_id")
    return joined.select("system", "hardware_vendor", *FACT_TAIL, *RUN_COLUMNS)


def load_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return result_facts(load_clean_catalog(spark, input_dir))


@stored_as("dwd/hardware")
def dwd_hardware(spark: SparkSession, input_dir: str) -> DataFrame:
    return hardware_dimension(load_clean_catalog(spark, input_dir), load_documents(spark, input_dir))


@stored_as("dwd/software")
def dwd_software(spark: SparkSession, input_dir: str) -> DataFrame:
    return software_dimension(load_clean_catalog(spark, input_dir), load_documents(spark, input_dir))


@stored_as("dwd/power_analyzer")
def dwd_power_analyzer(spark: SparkSession, input_dir: str) -> DataFrame:
    return section_dimension(load_documents(spark, input_dir), "power_analyzer", POWER_ANALYZER_RENAMES)


@stored_as("dwd/power")
def dwd_power(spark: SparkSession, input_dir: str) -> DataFrame:
    return section_dimension(load_documents(spark, input_dir), "power", POWER_RENAMES)


@stored_as("dwd/power_hardware")
def dwd_power_hardware(spark: SparkSession, input_dir: str) -> DataFrame:
    return section_dimension(load_documents(spark, input_dir), "power-relevant_hardware", standardize=False)


@stored_as("dwd/power_settings")
def dwd_power_settings(spark: SparkSession, input_dir: str) -> DataFrame:
    return section_dimension(load_documents(spark, input_dir), "power_settings", standardize=False)


@stored_as("dwd/notes")
def dwd_notes(spark: SparkSession, input_dir: str) -> DataFrame:
    return titled_table(load_documents(spark, input_dir), "ordinary_notes")


@stored_as("dwd/flags")
def dwd_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    return titled_table(load_documents(spark, input_dir), "flag_notes")


@stored_as("dwd/base_runs")
def dwd_base_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_facts(load_facts(spark, input_dir), runs_of(load_documents(spark, input_dir)), "base")


@stored_as("dwd/peak_runs")
def dwd_peak_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_facts(load_facts(spark, input_dir), runs_of(load_documents(spark, input_dir)), "peak")


# Reference SQL (DuckDB), used to check the jobs above --------------------------------------


def _sql_parts(c: str) -> str:
    return f"TRY_CAST(split_part({c}, '-', 1) AS INTEGER) AS {c}_year, TRY_CAST(split_part({c}, '-', 2) AS INTEGER) AS {c}_month"


FACTS_CTE = f"""{CLEAN_CATALOG_CTE},
facts AS (
    SELECT result_id, benchmark, system, hardware_vendor, test_sponsor, tested_by, test_date, published_date, updated_date,
           license, base_result, peak_result, energy_base_result, energy_peak_result,
           {_sql_parts("updated_date")}, {_sql_parts("test_date")}, {_sql_parts("published_date")}
    FROM clean_catalog
)"""

RESULT_FACTS_SQL = f"WITH {FACTS_CTE} SELECT * FROM facts"
