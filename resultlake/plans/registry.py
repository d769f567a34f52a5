"""Suite registry: choices on the result site, the stored registry text and crawl configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.functions.text import strip_ws
from resultlake.operators.site_forms import extract_options
from resultlake.session import fresh_path
from resultlake.settings import BASE_URL, CATALOG_DUMP_QUERY
from resultlake.sources.tables import read_table


def parse_registry(lines: DataFrame) -> DataFrame:
    """Registry lines ``name|full name`` -> (line_no, suite, full_name); blank lines are skipped.

    The name is the trimmed text before the first ``|``; the full name is the
    trimmed rest (further ``|`` kept), NULL without a ``|``.
    """
    kept = lines.filter(strip_ws(F.col("line")) != "")
    has_bar = F.col("line").contains("|")
    rest = F.substring(F.col("line"), F.instr(F.col("line"), "|") + 1, F.length(F.col("line")))
    return kept.select(
        "line_no",
        strip_ws(F.substring_index(F.col("line"), "|", 1)).alias("suite"),
        F.when(has_bar, strip_ws(rest)).alias("full_name"),
    )


def catalog_urls(configs: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """One catalog dump URL per comma-separated item of each configuration, empty items included."""
    items = configs.select("config_id", F.posexplode(F.split(F.col("suites_to_fetch"), ",")).alias("_pos", "_item"))
    suite = F.substring_index(strip_ws(F.col("_item")), "|", 1)
    template = base_url + CATALOG_DUMP_QUERY
    prefix, suffix = template.split("{suite}")
    return items.select(
        "config_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        suite.alias("suite"),
        F.concat(F.lit(prefix), suite, F.lit(suffix)).alias("catalog_url"),
    )


def registry_suites(spark: SparkSession, input_dir: str) -> DataFrame:
    return parse_registry(read_table(spark, input_dir, "registry_lines"))


def write_registry_from_site(site_pages: DataFrame, path: str) -> None:
    """Write the registry text: one ``suite|full_name`` line per option of the newest fetched page
    that offers any option."""
    options = extract_options(site_pages)
    fetched = site_pages.select("page_url", "fetched_at")
    with_time = options.join(fetched, "page_url")
    newest = with_time.agg(F.max_by("page_url", "fetched_at").alias("page_url"))
    lines = with_time.join(newest, "page_url").orderBy("position")
    lines.select(F.concat_ws("|", "suite", "full_name").alias("value")).coalesce(1).write.mode("errorifexists").text(path)


def extract_suite_options(spark: SparkSession, input_dir: str) -> DataFrame:
    """Options of every site page; the newest page's are also written as registry text."""
    pages = read_table(spark, input_dir, "site_pages")
    write_registry_from_site(pages, fresh_path(spark, "suite-registry"))
    return extract_options(pages)


def suite_registry_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    return registry_suites(spark, input_dir)


def suite_catalog_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    return catalog_urls(read_table(spark, input_dir, "crawl_configs"))


# Reference SQL (DuckDB), used to check the jobs above --------------------------------------

_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"

REGISTRY_ENTRIES_SQL = f"""
SELECT line_no,
       {_STRIP.format(x="split_part(line, '|', 1)")} AS suite,
       CASE WHEN contains(line, '|') THEN {_STRIP.format(x="substr(line, strpos(line, '|') + 1)")} END AS full_name
FROM registry_lines
WHERE {_STRIP.format(x="line")} <> ''"""

CATALOG_URLS_SQL = f"""
WITH items AS (
    SELECT config_id, string_split(suites_to_fetch, ',') AS parts FROM crawl_configs
), numbered AS (
    SELECT config_id, parts, unnest(generate_series(1, len(parts))) AS position FROM items
), suites AS (
    SELECT config_id, CAST(position AS INTEGER) AS position, split_part({_STRIP.format(x="parts[position]")}, '|', 1) AS suite
    FROM numbered
)
SELECT config_id, position, suite,
       '{BASE_URL + CATALOG_DUMP_QUERY.split("{suite}")[0]}' || suite || '{CATALOG_DUMP_QUERY.split("{suite}")[1]}' AS catalog_url
FROM suites"""
