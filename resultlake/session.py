"""Session helpers: scratch space on shared storage and stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the cluster's checkpoint directory.

    Executors and the driver must both reach it.  Only a session that runs in one
    process, where both are the same, may leave it unset and gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        root = tempfile.mkdtemp(prefix="resultlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the scratch root."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    spark.sparkContext.setCheckpointDir(scratch_root(spark))


def stored_lookup(df: DataFrame) -> DataFrame:
    """Write a small table once and read it back, so that Spark chooses its join by the stored size."""
    return stage(df, "lookup")


def warehouse_root(spark: SparkSession) -> str:
    """Folder of the stored result tables: the setting ``spark.resultlake.warehouse``, or a folder under the scratch root."""
    return (spark.conf.get("spark.resultlake.warehouse", None) or f"{scratch_root(spark)}/warehouse").rstrip("/")


def ship_package() -> None:
    """Send this package's code with the Python functions Spark runs on executors.

    Executors then need no installed copy of the package; a deployment that
    installs it everywhere loses nothing.
    """
    import resultlake
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(resultlake)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the scratch root and read it back.

    Cuts the lineage (a lost executor recomputes from the stored files) and
    makes the row count a cheap metadata read, e.g. before a broadcast.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
