"""Follow results and pages over time and through the warehouse: where results are lost, and what publishers corrected."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resultlake.operators.report_extract import TUNINGS, extract_documents
from resultlake.plans.datasets import dataset_base_details, dataset_summary
from resultlake.plans.dwd import dwd_base_runs, dwd_hardware, dwd_software
from resultlake.plans.ods import load_clean_catalog
from resultlake.plans.reports import load_documents
from resultlake.session import stage
from resultlake.sources.tables import read_table
from resultlake.sources.versioned import current

# Single values of a report page, by the part of the page that states them.
PAGE_FIELDS = {
    "identity": ("hardware_vendor", "system"),
    "scores": ("base_result", "energy_base_result", "peak_result", "energy_peak_result"),
    "datebar": ("license", "test_date", "test_sponsor", "hardware_avail_date", "tested_by", "software_avail_date"),
}


def lost_results(catalog: DataFrame, docs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every catalog line with its row counts in both datasets and the first step at which its result is lost.

    ``tables`` holds ``hardware``, ``software``, ``base_runs``, ``summary`` and
    ``base_details``.  All tables are counted per result in one aggregation, so
    the catalog is joined once.
    """
    found = [docs.select("result_id", F.when(F.col("failed"), "failed").otherwise("extracted").alias("seen_in"))]
    found += [table.select("result_id", F.lit(name).alias("seen_in")) for name, table in tables.items()]
    counts = [F.count_if(F.col("seen_in") == name).alias(f"_{name}") for name in ("failed", "extracted", *tables)]
    seen = reduce(DataFrame.unionByName, found).dropna().groupBy("result_id").agg(*counts)
    n = lambda name: F.coalesce(F.col(f"_{name}"), F.lit(0))
    lost_at = (
        F.when(F.col("result_id").isNull(), "no result id")
        .when(n("failed") + n("extracted") == 0, "no page")
        .when((n("hardware") == 0) & (n("extracted") == 0), "failed page")
        .when(n("hardware") == 0, "no hardware")
        .when(n("software") == 0, "no software")
        .when(n("base_runs") == 0, "no base runs")
    )
    return catalog.select("suite", "row_index", "result_id").join(seen, "result_id", "left").select(
        "suite", "row_index", "result_id", lost_at.alias("lost_at"), n("summary").alias("summary_rows"), n("base_details").alias("detail_rows")
    )


def _item(part: str, section: Column, name: Column, text: Column) -> Column:
    return F.struct(F.lit(part).alias("part"), section.alias("section"), name.alias("name"), text.alias("text"))


def _cell_items(tuning: str) -> Column:
    """Cells of a result table by workload, header and occurrence; of rows of the same workload only the last counts."""
    rows = F.col(f"result_tables.{tuning}")
    workloads = F.transform(rows, lambda row: F.coalesce(F.try_element_at(row["benchmark"], F.lit(1)), F.lit("")))
    last = F.filter(
        F.arrays_zip(workloads.alias("workload"), rows.alias("cells")),
        lambda row, i: ~F.array_contains(F.slice(workloads, i + 2, F.size(rows)), row["workload"]),
    )
    cells = lambda row: F.transform(F.map_entries(row["cells"]), lambda header: F.transform(
        header["value"], lambda text, i: _item(tuning, row["workload"], F.concat_ws("|", header["key"], i + 1), text)
    ))
    return F.flatten(F.transform(last, lambda row: F.flatten(cells(row))))


def page_items() -> Column:
    """Everything an extracted page states, as an array of (part, section, name, text)."""
    none = F.lit("")
    fields = F.array(*(_item(part, none, F.lit(name), F.col(name)) for part, names in PAGE_FIELDS.items() for name in names))
    titled = lambda part, texts: F.transform(F.map_entries(texts), lambda e: _item(part, none, e["key"], e["value"]))
    system = F.flatten(F.transform(F.map_entries("system_info"), lambda s: F.transform(
        F.map_entries(s["value"]), lambda e: _item("system_info", s["key"], e["key"], e["value"])
    )))
    page = F.array(_item("page", none, F.lit("failed"), F.col("failed").cast("string")))
    parts = [fields, titled("notes", "ordinary_notes"), titled("flags", "flag_notes"), system, *map(_cell_items, TUNINGS)]
    nothing = F.array().cast("array<struct<part:string,section:string,name:string,text:string>>")
    return F.concat(page, *(F.coalesce(part, nothing) for part in parts))


def corrections(pages: DataFrame) -> DataFrame:
    """Each value in which a landing of a page differs from the landing before it.

    Only pages that landed more than once are parsed.  A landing's items are set
    beside those of its neighbours by one aggregation.  Where either landing
    could not be extracted, only that fact is compared.  Copies of a landing count once.
    """
    times = pages.groupBy("path").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    repeated = stage(times.where("first < last").select("path"), "repeated-pages")
    docs = extract_documents(pages.join(repeated, "path", "left_semi")).select("path", "fetched_at", "failed", page_items().alias("items"))
    in_time = Window.partitionBy("path").orderBy("fetched_at")
    landings = docs.withColumn("earlier", F.lag("fetched_at").over(in_time)).where("earlier IS NULL OR earlier < fetched_at")
    beside = landings.withColumns({
        "later": F.lead("fetched_at").over(in_time), "earlier_failed": F.lag("failed").over(in_time), "later_failed": F.lead("failed").over(in_time),
    })
    side = lambda at, newer, failed: F.struct(at.alias("at"), F.lit(newer).alias("newer"), F.col(failed).alias("other_failed"))
    sides = F.array(
        side(F.when(F.col("earlier").isNotNull(), F.col("fetched_at")), True, "earlier_failed"), side(F.col("later"), False, "later_failed")
    )
    compared = beside.select("path", "failed", "items", F.inline(sides)).where("at IS NOT NULL")
    items = F.filter("items", lambda item: ~(F.col("failed") | F.col("other_failed")) | (item["part"] == "page"))
    values = compared.select("path", "at", "newer", F.inline(items)).groupBy("path", "at", "part", "section", "name").agg(
        F.max(F.when(~F.col("newer"), F.col("text"))).alias("before"), F.max(F.when(F.col("newer"), F.col("text"))).alias("after")
    )
    return values.where("NOT before <=> after").select("path", F.col("at").cast("timestamp").alias("fetched_at"), "part", "section", "name", "before", "after")


# Jobs over a landing folder ---------------------------------------------------------------


def trace_lost_results(spark: SparkSession, input_dir: str) -> DataFrame:
    jobs = {"hardware": dwd_hardware, "software": dwd_software, "base_runs": dwd_base_runs, "summary": dataset_summary, "base_details": dataset_base_details}
    tables = {name: current(job, spark, input_dir) for name, job in jobs.items()}
    return lost_results(load_clean_catalog(spark, input_dir), load_documents(spark, input_dir), tables)


def report_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    return corrections(read_table(spark, input_dir, "report_pages"))
