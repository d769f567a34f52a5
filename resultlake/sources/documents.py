"""Document collections: nested report documents stored as Parquet or JSON lines.

Reading uses the declared document schema by default, so no key is lost to
schema sampling; ``infer=True`` finds the schema in all files and all documents,
so that a key held by a single one survives.  A collection is
written once to a new folder; replacing one is a new folder (see ``sources.versioned``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resultlake.operators.report_extract import DOCUMENT_SCHEMA

FORMATS = ("parquet", "json")


def write_documents(docs: DataFrame, path: str, fmt: str = "parquet") -> None:
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    docs.write.mode("errorifexists").format(fmt).save(path)


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet", infer: bool = False) -> DataFrame:
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    reader = spark.read.format(fmt).option("mergeSchema", infer).option("samplingRatio", 1.0)
    if not infer:
        from pyspark.sql import types as T

        schema = T.StructType([T.StructField("result_id", T.StringType()), *DOCUMENT_SCHEMA.fields])
        reader = reader.schema(schema)
    return reader.load(path)
