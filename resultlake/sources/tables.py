"""Landing tables stored as Parquet, one file or folder per table under an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDING_TABLES = (
    "catalog_dump",
    "report_pages",
    "file_inventory",
    "fetch_requests",
    "registry_lines",
    "site_pages",
    "crawl_configs",
    "workload_areas",
)


# Cells of a catalog dump line, in upstream order.
UPSTREAM_CELLS = [
    "benchmark", "hardware_vendor", "system", "peak_result", "base_result", "energy_peak_result",
    "energy_base_result", "cores", "chips", "threads_per_core", "processor", "processor_mhz",
    "cpus_orderable", "parallel", "base_pointer_size", "peak_pointer_size", "cache_l1", "cache_l2",
    "cache_l3", "other_cache", "memory", "storage", "operating_system", "file_system", "compiler",
    "hw_avail", "sw_avail", "license", "tested_by", "test_sponsor", "test_date", "published",
    "updated", "disclosure", "disclosures",
]

# Declared schemas of the landing tables: every upstream cell is text.
SCHEMAS = {
    "catalog_dump": T.StructType(
        [T.StructField("suite", T.StringType()), T.StructField("dump_pos", T.LongType()), T.StructField("dumped_at", T.TimestampNTZType())]
        + [T.StructField(c, T.StringType()) for c in UPSTREAM_CELLS]
    ),
    "report_pages": T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("html", T.StringType())]
    ),
    "file_inventory": T.StructType(
        [
            T.StructField("path", T.StringType()), T.StructField("suite", T.StringType()), T.StructField("file_type", T.StringType()),
            T.StructField("file_name", T.StringType()), T.StructField("size_bytes", T.LongType()),
            T.StructField("modified_at", T.TimestampNTZType()),
        ]
    ),
    "fetch_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampNTZType()),
            T.StructField("suite", T.StringType()), T.StructField("file_type", T.StringType()),
            T.StructField("indices", T.ArrayType(T.LongType())),
        ]
    ),
    "registry_lines": T.StructType([T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())]),
    "site_pages": T.StructType(
        [
            T.StructField("page_url", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("http_status", T.IntegerType()), T.StructField("html", T.StringType()),
        ]
    ),
    "crawl_configs": T.StructType(
        [T.StructField("config_id", T.IntegerType()), T.StructField("created_at", T.TimestampNTZType()), T.StructField("suites_to_fetch", T.StringType())]
    ),
    "workload_areas": T.StructType([T.StructField("workload", T.StringType()), T.StructField("application_area", T.StringType())]),
}

# Tables whose size grows with the number of results.
GROWING_TABLES = ("catalog_dump", "report_pages", "file_inventory")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read landing table ``name`` from ``input_dir`` (``<input_dir>/<name>.parquet``).

    Files written with few row groups give few scan tasks.  The setting
    ``spark.resultlake.scanPartitions`` deals the growing tables out to that many
    tasks, for the costly parsing after the scan; unset, nothing is shuffled.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get("spark.resultlake.scanPartitions", None)
    return df.repartition(int(partitions)) if partitions and name in GROWING_TABLES else df
