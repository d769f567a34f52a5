"""Catalog harvesting: current catalog lines with row index, result identity and link columns.

A suite's current catalog is its latest dump.  Each line keeps its 35 upstream
cells exactly as stored; the download anchors of its disclosure cell give the
result identity and one link column per file type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.operators.anchors import anchors, explode_anchors, link_columns, result_id_from_anchors
from resultlake.operators.catalog_lines import LINE_KEY, current_lines, current_rows, dense_index, distinct_lines
from resultlake.settings import FILE_TYPES
from resultlake.sources.tables import UPSTREAM_CELLS, read_table
from resultlake.sources.versioned import current, stored_as, warehouse_of

LINK_COLUMNS = [f"{t.lower()}_link" for t in FILE_TYPES]
RAW_CATALOG_COLUMNS = ["suite", "row_index", "result_id", *UPSTREAM_CELLS, *LINK_COLUMNS]


def harvest(dump: DataFrame) -> DataFrame:
    """The raw catalog: one row per current line, none dropped (a NULL identity included)."""
    return harvest_with_types(dump).drop("file_types")


def harvest_with_types(dump: DataFrame) -> DataFrame:
    """The raw catalog and, per line, the file types that its anchors offer."""
    rows = current_rows(dump)
    lines = rows.withColumn("_anchors", anchors(F.col("disclosure")))
    # Anchors are parsed map-side, before the numbering shuffle, so the exchange
    # separates the regular expressions from every later use of their results.
    parsed = lines.select(
        *LINE_KEY,
        result_id_from_anchors(F.col("_anchors")).alias("result_id"),
        *UPSTREAM_CELLS,
        *[c.alias(name) for name, c in link_columns(F.col("_anchors")).items()],
        F.array_distinct("_anchors.label").alias("file_types"),
    )
    indexed = dense_index(parsed, "suite", "dump_pos", dedupe=LINE_KEY, keys=rows.select("suite", "dump_pos"))
    return indexed.select(*RAW_CATALOG_COLUMNS, "file_types")


def line_index(dump: DataFrame) -> DataFrame:
    """(suite, dump_pos, row_index) of every current line."""
    keys = current_rows(dump).select(*LINE_KEY)
    return dense_index(keys, "suite", "dump_pos", dedupe=LINE_KEY).select("suite", "dump_pos", "row_index")


def line_links(dump: DataFrame) -> DataFrame:
    """(suite, dump_pos) and one link column per file type, bound by anchor label."""
    lines = current_lines(dump).select("suite", "dump_pos", anchors(F.col("disclosure")).alias("_a"))
    return lines.select("suite", "dump_pos", *[c.alias(n) for n, c in link_columns(F.col("_a")).items()])


def line_result_ids(dump: DataFrame) -> DataFrame:
    """(suite, dump_pos, result_id) of every current line."""
    lines = current_lines(dump)
    return lines.select("suite", "dump_pos", result_id_from_anchors(anchors(F.col("disclosure"))).alias("result_id"))


def line_anchors(dump: DataFrame) -> DataFrame:
    """One row per download anchor of a current line."""
    return explode_anchors(current_lines(dump).select("suite", "dump_pos", "disclosure"), ["suite", "dump_pos"])


def suite_file_types(dump: DataFrame) -> DataFrame:
    """Distinct (suite, file_type) among the anchor labels of each suite's current lines."""
    return line_anchors(dump).select("suite", F.col("label").alias("file_type")).distinct()


def all_dump_lines(dump: DataFrame) -> DataFrame:
    """Every distinct line of every dump with its result identity, NULL where it has none."""
    return distinct_lines(dump).withColumn("result_id", result_id_from_anchors(anchors(F.col("disclosure"))))


# Jobs over a landing folder ---------------------------------------------------------------


@stored_as("ods/raw_catalog")
def store_raw_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Harvest the current dumps and replace the stored raw catalog."""
    return harvest_with_types(read_table(spark, input_dir, "catalog_dump"))


def load_raw_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stored raw catalog."""
    return current(store_raw_catalog, spark, input_dir).select(*RAW_CATALOG_COLUMNS)


def load_file_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct (suite, file_type) that the stored raw catalog offers."""
    return current(store_raw_catalog, spark, input_dir).select("suite", F.explode("file_types").alias("file_type")).distinct()


def harvest_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """The whole harvesting job: brings the stored raw catalog up to date and replaces its headed CSV, one folder per suite."""
    from resultlake.sources.catalog_csv import write_catalog_csv

    raw = load_raw_catalog(spark, input_dir)
    write_catalog_csv(raw, f"{warehouse_of(spark, input_dir)}/ods/raw_catalog_csv")
    return raw


def assign_row_index(spark: SparkSession, input_dir: str) -> DataFrame:
    return line_index(read_table(spark, input_dir, "catalog_dump"))


def derive_result_id(spark: SparkSession, input_dir: str) -> DataFrame:
    return line_result_ids(read_table(spark, input_dir, "catalog_dump"))


def explode_links(spark: SparkSession, input_dir: str) -> DataFrame:
    return line_anchors(read_table(spark, input_dir, "catalog_dump"))


def pivot_links(spark: SparkSession, input_dir: str) -> DataFrame:
    return line_links(read_table(spark, input_dir, "catalog_dump"))


def supported_file_types(spark: SparkSession, input_dir: str) -> DataFrame:
    return suite_file_types(read_table(spark, input_dir, "catalog_dump"))


# Reference SQL (DuckDB) over the landing tables, used to check the jobs above ---------------

# Closed anchors with bare or double-quoted links, the only form in well-formed cells.
_ANCHOR_PATTERN = r"(?is)<a\b[^>]*?\bhref\s*=\s*([^\s>]*)[^>]*>(.*?)</a\s*>"

# A link without scheme and host.
_PATH = r"regexp_replace({x}, '^([A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*', '')"
_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
CURRENT_LINES_CTE = f"""
latest AS (SELECT suite, max(dumped_at) AS dumped_at FROM catalog_dump GROUP BY suite),
lines AS (
    SELECT * EXCLUDE (copy_no) FROM (
        SELECT d.*, row_number() OVER (PARTITION BY d.suite, d.dumped_at, d.dump_pos) AS copy_no
        FROM catalog_dump d JOIN latest l ON d.suite = l.suite AND d.dumped_at = l.dumped_at
    ) WHERE copy_no = 1
),
indexed AS (SELECT *, row_number() OVER (PARTITION BY suite ORDER BY dump_pos) - 1 AS row_index FROM lines),
anchor_lists AS (
    SELECT suite, dump_pos,
           regexp_extract_all(coalesce(replace(disclosure, '"', ''), ''), '{_ANCHOR_PATTERN}', 1) AS hrefs,
           regexp_extract_all(coalesce(replace(disclosure, '"', ''), ''), '{_ANCHOR_PATTERN}', 2) AS texts
    FROM lines
),
numbered AS (SELECT suite, dump_pos, hrefs, texts, unnest(generate_series(1, len(hrefs))) AS position FROM anchor_lists),
links AS (
    SELECT suite, dump_pos, CAST(position AS INTEGER) AS position,
           upper({_STRIP.format(x="regexp_replace(texts[position], '<[^>]*>', '', 'g')")}) AS label,
           hrefs[position] AS href,
           {_PATH.format(x="hrefs[position]")} AS path
    FROM numbered
)
"""

ROW_INDEX_SQL = f"WITH {CURRENT_LINES_CTE} SELECT suite, dump_pos, row_index FROM indexed"

ANCHORS_SQL = f"WITH {CURRENT_LINES_CTE} SELECT suite, dump_pos, position, label, href FROM links"

LINK_COLUMNS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT l.suite, l.dump_pos,
{",".join(f"    coalesce(max_by(k.href, k.position) FILTER (WHERE k.label = '{t}'), '') AS {t.lower()}_link" for t in FILE_TYPES)}
FROM lines l LEFT JOIN links k ON l.suite = k.suite AND l.dump_pos = k.dump_pos
GROUP BY l.suite, l.dump_pos"""

RESULT_ID_SQL = f"""WITH {CURRENT_LINES_CTE},
last_usable AS (
    SELECT l.suite, l.dump_pos, max_by(k.path, k.position) FILTER (WHERE regexp_matches(k.path, '/.*\\.')) AS href
    FROM lines l LEFT JOIN links k ON l.suite = k.suite AND l.dump_pos = k.dump_pos
    GROUP BY l.suite, l.dump_pos
)
SELECT suite, dump_pos, replace(regexp_extract(href, '^[^/]*/(.*)\\.[^.]*$', 1), '/', '_') AS result_id FROM last_usable"""

FILE_TYPES_SQL = f"WITH {CURRENT_LINES_CTE} SELECT DISTINCT suite, label AS file_type FROM links"

RAW_CATALOG_CTE = f"""{CURRENT_LINES_CTE},
line_links AS (
    SELECT l.suite, l.dump_pos,
           max_by(k.path, k.position) FILTER (WHERE regexp_matches(k.path, '/.*\\.')) AS id_href,
{",".join(f"           coalesce(max_by(k.href, k.position) FILTER (WHERE k.label = '{t}'), '') AS {t.lower()}_link" for t in FILE_TYPES)}
    FROM lines l LEFT JOIN links k ON l.suite = k.suite AND l.dump_pos = k.dump_pos
    GROUP BY l.suite, l.dump_pos
),
raw_catalog AS (
    SELECT i.suite, i.row_index, replace(regexp_extract(ll.id_href, '^[^/]*/(.*)\\.[^.]*$', 1), '/', '_') AS result_id,
           {", ".join("i." + c for c in UPSTREAM_CELLS)},
           {", ".join("ll." + c for c in LINK_COLUMNS)}
    FROM indexed i JOIN line_links ll ON i.suite = ll.suite AND i.dump_pos = ll.dump_pos
)"""

RAW_CATALOG_SQL = f"WITH {RAW_CATALOG_CTE} SELECT * FROM raw_catalog"

# Every distinct line of every dump with its result identity (NULL identities dropped).
ALL_LINES_CTE = f"""
all_distinct AS (
    SELECT * EXCLUDE (copy_no) FROM (
        SELECT d.*, row_number() OVER (PARTITION BY d.suite, d.dumped_at, d.dump_pos) AS copy_no FROM catalog_dump d
    ) WHERE copy_no = 1
),
all_anchor_lists AS (
    SELECT *, regexp_extract_all(coalesce(replace(disclosure, '"', ''), ''), '{_ANCHOR_PATTERN}', 1) AS _hrefs FROM all_distinct
),
all_lines AS (
    SELECT * EXCLUDE (_hrefs, _href) FROM (
        SELECT *, replace(regexp_extract(_href, '^[^/]*/(.*)\\.[^.]*$', 1), '/', '_') AS result_id
        FROM (SELECT *, list_filter(list_transform(_hrefs, lambda h: {_PATH.format(x="h")}), lambda h: regexp_matches(h, '/.*\\.'))[-1] AS _href FROM all_anchor_lists)
    ) WHERE result_id IS NOT NULL
)"""
