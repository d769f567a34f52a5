"""From raw documents to packed training sequences, in five stored stages.

Each stage takes the documents that the one before it left, written as Parquet
and read again, so a lost executor costs no more than the running stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from resultlake.llm import mixing, packing, private_data, quality_rules, simhash, token_counts
from resultlake.session import stage


def quality(spark: SparkSession, documents: DataFrame, input_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(documents)


def deduplicate(spark: SparkSession, documents: DataFrame, input_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_first(documents)


def mask_private_data(spark: SparkSession, documents: DataFrame, input_dir: str) -> DataFrame:
    """Documents with personal data and secrets masked."""
    return private_data.mask_documents(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, input_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source meets its share."""
    return mixing.repeat_by_mix(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, input_dir: str) -> DataFrame:
    """Training sequences with their text, measured in tokens."""
    return packing.pack_documents(documents, vocabulary=token_counts.vocabulary_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("near-duplicates", deduplicate),
    ("private data", mask_private_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    for name, step in STAGES:
        documents = stage(step(spark, documents, input_dir), name.replace(" ", "-"))
    return documents
