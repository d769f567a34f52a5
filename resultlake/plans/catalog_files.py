"""The raw catalog stored as per-suite CSV files and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resultlake.plans.harvest import RAW_CATALOG_COLUMNS, RAW_CATALOG_CTE, load_raw_catalog
from resultlake.session import fresh_path
from resultlake.sources.catalog_csv import read_catalog_csv, write_catalog_csv


def store_raw_catalog(spark: SparkSession, input_dir: str, path: str) -> DataFrame:
    """Write the harvested catalog as CSV under ``path`` and return the re-read table."""
    write_catalog_csv(load_raw_catalog(spark, input_dir), path)
    return read_catalog_csv(spark, path)


def catalog_csv_roundtrip(spark: SparkSession, input_dir: str) -> DataFrame:
    return store_raw_catalog(spark, input_dir, fresh_path(spark, "raw-catalog-csv"))


# Reference SQL (DuckDB): the raw catalog with empty cells read back as NULL.
ROUNDTRIP_SQL = f"""WITH {RAW_CATALOG_CTE}
SELECT {", ".join(c if c in ("suite", "row_index") else f"nullif({c}, '') AS {c}" for c in RAW_CATALOG_COLUMNS)} FROM raw_catalog"""
