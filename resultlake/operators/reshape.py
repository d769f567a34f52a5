"""Reshaping nested report content: map widening and per-run flattening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resultlake.functions.cleaning import to_double
from resultlake.functions.text import standardize_null
from resultlake.settings import SENTINEL


def discover_keys(df: DataFrame, map_col: Column) -> list[str]:
    """Distinct keys of a map column over the whole table, sorted.

    Each becomes a column, so the driver needs their names; only these reach it.
    """
    return sorted(r.k for r in df.select(F.explode(F.map_keys(map_col)).alias("k")).distinct().collect())


def discover_section_keys(df: DataFrame, nested: Column) -> dict[str, list[str]]:
    """Keys of every section of a map-of-maps column in one distinct pass: section -> sorted keys."""
    pairs = df.select(F.explode(nested).alias("section", "m")).select("section", F.explode(F.map_keys("m")).alias("k")).distinct()
    return {r.section: sorted(r["keys"]) for r in pairs.groupBy("section").agg(F.collect_list("k").alias("keys")).collect()}


def widen_map(df: DataFrame, map_name: str, keys: list[str], renames: dict[str, str] | None = None, standardize: bool = False) -> DataFrame:
    """``df`` with its map column replaced by one column per key, named by the key (or its rename).

    A key absent from a row gives NULL.  With ``standardize``, absent and
    null-like values become the sentinel.  Values are looked up in one expression,
    so thousands of keys stay quick to plan.
    """
    def value(key: Column) -> Column:
        found = F.col(map_name)[key]
        return standardize_null(found) if standardize else found

    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    others = [quoted(c) for c in df.columns if c != map_name]
    looked_up = df.withColumn(map_name, F.transform(F.lit(keys) if keys else F.array().cast("array<string>"), value))
    return looked_up.selectExpr(*others, *(f"{quoted(map_name)}[{i}] AS {quoted((renames or {}).get(k, k))}" for i, k in enumerate(keys)))


MEASURES = {
    "average_power": "averagepower",
    "energy_kj": "energy(kj)",
    "energy_ratio": "energyratio",
    "maximum_power": "maximumpower",
    "ratio": "ratio",
    "seconds": "seconds",
}


def _cells(row: Column, header: str, sentinel: str) -> Column:
    """A header absent from the table counts as one sentinel cell."""
    return F.coalesce(row[header], F.array(F.lit(sentinel)))


def _measure(cells: Column, run: Column, sentinel: str) -> Column:
    v = F.try_element_at(cells, run)
    return F.when(v.isNull() | (v == sentinel), F.lit(0.0)).otherwise(to_double(v))


def _count(cells: Column, sentinel: str) -> Column:
    v = F.try_element_at(cells, F.lit(1))
    return F.when(v == sentinel, F.lit(0)).otherwise(v.try_cast("int"))


def flatten_runs(rows: DataFrame, keys: list[str], sentinel: str = SENTINEL) -> DataFrame:
    """Workload rows (``keys``, ``row_no``, ``cells`` map header -> cell list) -> one row per run.

    A row is dropped when ``benchmark``, ``copies`` or ``threads`` is a table
    header with no cell.  Runs number 1..n, n being the most cells of any
    measure; a measure past its list's end, or the sentinel, is 0.0 and other
    non-numbers are NULL.  Equal runs stay separate rows.
    """
    m = F.col("cells")
    ident = {h: _cells(m, h, sentinel) for h in ("benchmark", "copies", "threads")}
    measures = {name: _cells(m, header, sentinel) for name, header in MEASURES.items()}
    n_runs = F.greatest(*[F.size(c) for c in measures.values()])
    kept = rows.filter(F.size(ident["benchmark"]) > 0).filter(F.size(ident["copies"]) > 0).filter(F.size(ident["threads"]) > 0)
    kept = kept.withColumn("_n", n_runs).filter(F.col("_n") > 0)
    runs = kept.withColumn("run_index", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    run = F.col("run_index")
    return runs.select(
        *keys,
        "row_no",
        run.cast("int").alias("run_index"),
        F.element_at(ident["benchmark"], 1).alias("benchmark"),
        _count(ident["copies"], sentinel).alias("copies"),
        _count(ident["threads"], sentinel).alias("threads"),
        *[_measure(c, run, sentinel).alias(name) for name, c in measures.items()],
    )
