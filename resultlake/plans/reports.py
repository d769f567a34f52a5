"""Operational layer, report side: stored HTML reports -> documents and their long-form views.

A page file is the latest landing of a path.  Parsing costs far more than moving
a page, so the latest landings are dealt out evenly and parsed where they are
written; documents are not moved again.  Pages that cannot be extracted keep a row with ``failed`` set
and NULL values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.functions.text import path_result_id
from resultlake.operators.report_extract import DOCUMENT_SCHEMA, extract_documents
from resultlake.operators.reshape import flatten_runs
from resultlake.session import stage
from resultlake.sources.files import list_stored_files, read_report_files
from resultlake.sources.tables import read_table
from resultlake.sources.versioned import current, stored_as

DOCUMENT_COLUMNS = ["path", "result_id", *[f.name for f in DOCUMENT_SCHEMA.fields if f.name != "path"]]


def latest_per_path(df: DataFrame) -> DataFrame:
    """Keep the row with the greatest ``fetched_at`` of each path (equal ones are copies)."""
    cols = [c for c in df.columns if c != "path"]
    return df.groupBy("path").agg(F.max_by(F.struct(*cols), "fetched_at").alias("_d")).select("path", "_d.*")


def report_documents(pages: DataFrame) -> DataFrame:
    """One document per page file, with ``result_id`` from the file name.

    Which landing is a path's latest shows in two small columns, so documents are
    neither sorted nor compared; the list of latest landings is the hashed side.
    The latest pages are then dealt out to a few tasks for each core, however few row groups their files have.
    """
    landings = pages.groupBy("path", "fetched_at").agg(F.count("*").alias("copies"))
    latest = stage(landings.groupBy("path").agg(F.max(F.struct("fetched_at", "copies")).alias("l")).select("path", "l.*"), "latest-landings")
    newest = pages.join(latest.drop("copies").hint("shuffle_hash"), ["path", "fetched_at"], "left_semi")
    docs = extract_documents(newest.repartition(4 * pages.sparkSession.sparkContext.defaultParallelism, "path"))
    if not latest.where("copies > 1").isEmpty():
        return newest_documents(docs)
    return docs.withColumn("result_id", path_result_id(F.col("path"))).select(*DOCUMENT_COLUMNS)


def stored_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per file of the store at ``root``, with ``size_bytes``.  Empty and broken files give failed documents."""
    files = list_stored_files(spark, root)
    docs = extract_documents(read_report_files(spark, root, files)).withColumn("result_id", path_result_id(F.col("path")))
    return docs.join(files.select("path", "size_bytes").hint("shuffle_hash"), "path").select("size_bytes", *DOCUMENT_COLUMNS)


def newest_documents(landings: DataFrame) -> DataFrame:
    """The document of each path's latest landing."""
    docs = latest_per_path(landings)
    return docs.withColumn("result_id", path_result_id(F.col("path"))).select(*DOCUMENT_COLUMNS)


def identity_of(docs: DataFrame) -> DataFrame:
    return docs.select("path", "result_id", "hardware_vendor", "system")


def scores_of(docs: DataFrame) -> DataFrame:
    return docs.select("path", "result_id", "base_result", "energy_base_result", "peak_result", "energy_peak_result")


def datebar_of(docs: DataFrame) -> DataFrame:
    return docs.select(
        "path", "result_id", "license", "test_date", "test_sponsor", "hardware_avail_date", "tested_by", "software_avail_date"
    )


def system_info_of(docs: DataFrame) -> DataFrame:
    """(path, result_id, section, key, value), one row per key of a section."""
    sections = docs.select("path", "result_id", F.explode("system_info").alias("section", "pairs"))
    return sections.select("path", "result_id", "section", F.explode("pairs").alias("key", "value"))


def workload_rows(docs: DataFrame) -> DataFrame:
    """(path, result_id, tuning, row_no, cells) for every row of both result tables."""
    tunings = F.array(
        F.struct(F.lit("base").alias("tuning"), F.col("result_tables.base").alias("rows")),
        F.struct(F.lit("peak").alias("tuning"), F.col("result_tables.peak").alias("rows")),
    )
    by_tuning = docs.select("path", "result_id", F.inline(tunings))
    rows = by_tuning.select("path", "result_id", "tuning", F.posexplode("rows").alias("_pos", "cells"))
    return rows.select("path", "result_id", "tuning", (F.col("_pos") + 1).cast("int").alias("row_no"), "cells")


def result_cells_of(docs: DataFrame) -> DataFrame:
    """(path, result_id, tuning, row_no, header, occurrence, value) for every table cell."""
    headers = workload_rows(docs).select("path", "result_id", "tuning", "row_no", F.explode("cells").alias("header", "values"))
    cells = headers.select("path", "result_id", "tuning", "row_no", "header", F.posexplode("values").alias("_pos", "value"))
    return cells.select(
        "path", "result_id", "tuning", "row_no", "header", (F.col("_pos") + 1).cast("int").alias("occurrence"), "value"
    )


def notes_of(docs: DataFrame) -> DataFrame:
    return docs.select("path", "result_id", F.explode("ordinary_notes").alias("title", "note"))


def flags_of(docs: DataFrame) -> DataFrame:
    return docs.select("path", "result_id", F.explode("flag_notes").alias("title", "flags"))


def fields_of(docs: DataFrame) -> DataFrame:
    """(part, section, name, documents, share, first_fetched_at, last_fetched_at) of every field that any extracted document holds.

    Each document names its own fields once, so that a field costs one row per
    document and rare ones count like others.
    """
    field = lambda part, section, name: F.struct(F.lit(part).alias("part"), section.alias("section"), name.alias("name"))
    named = lambda part, names: F.transform(names, lambda name: field(part, F.lit(""), name))
    sections = F.flatten(F.transform(F.map_entries("system_info"), lambda s: F.transform(F.map_keys(s["value"]), lambda key: field("system_info", s["key"], key))))
    headers = lambda tuning: F.flatten(F.transform(F.col(f"result_tables.{tuning}"), lambda row: F.map_keys(F.map_filter(row, lambda _, values: F.size(values) > 0))))
    parts = [sections, *(named(tuning, headers(tuning)) for tuning in ("base", "peak")), named("notes", F.map_keys("ordinary_notes")), named("flags", F.map_keys("flag_notes"))]
    nothing = F.array().cast("array<struct<part:string,section:string,name:string>>")
    extracted = docs.where("NOT failed")
    held = extracted.select("fetched_at", F.inline(F.array_distinct(F.concat(*(F.coalesce(p, nothing) for p in parts)))))
    found = held.groupBy("part", "section", "name").agg(
        F.count("*").alias("documents"), F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at")
    )
    return found.crossJoin(F.broadcast(extracted.agg(F.count("*").alias("all")))).select(
        "part", "section", "name", "documents", (F.col("documents") / F.col("all")).alias("share"),
        F.col("first_fetched_at").cast("timestamp").alias("first_fetched_at"), F.col("last_fetched_at").cast("timestamp").alias("last_fetched_at"),
    )


def parse_errors_of(docs: DataFrame) -> DataFrame:
    return docs.select("path", "result_id", "failed", F.col("parse_error").alias("error"))


def runs_of(docs: DataFrame) -> DataFrame:
    """One row per run of every workload row of both tunings, with typed measures."""
    return flatten_runs(workload_rows(docs.select("path", "result_id", "result_tables")), ["path", "result_id", "tuning"])


# Jobs over a landing folder ---------------------------------------------------------------


@stored_as("ods/report_documents")
def extract_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """The whole extraction job: parses every page once and replaces the stored report documents."""
    return report_documents(read_table(spark, input_dir, "report_pages"))


def load_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stored report documents."""
    return current(extract_reports, spark, input_dir)


def report_identity(spark: SparkSession, input_dir: str) -> DataFrame:
    return identity_of(load_documents(spark, input_dir))


def report_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    return scores_of(load_documents(spark, input_dir))


def report_datebar(spark: SparkSession, input_dir: str) -> DataFrame:
    return datebar_of(load_documents(spark, input_dir))


def report_system_info(spark: SparkSession, input_dir: str) -> DataFrame:
    return system_info_of(load_documents(spark, input_dir))


def report_result_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    return result_cells_of(load_documents(spark, input_dir))


def report_notes(spark: SparkSession, input_dir: str) -> DataFrame:
    return notes_of(load_documents(spark, input_dir))


def report_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    return flags_of(load_documents(spark, input_dir))


def report_parse_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    return parse_errors_of(load_documents(spark, input_dir))


def flatten_report_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    return runs_of(load_documents(spark, input_dir))


def report_document_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    return fields_of(load_documents(spark, input_dir))
