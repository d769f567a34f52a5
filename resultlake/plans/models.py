"""Models over the clean catalog, trained with Spark ML (distributed, iterative).

* Hardware clusters: k-means over standardised log-scaled core, chip,
  thread-per-core and clock features of current results.
* Base score model: gradient-boosted trees predicting the log of the base score
  from the hardware configuration and the sub-suite; results whose identity ends
  in ``0`` are held out from training.  The fitted pipeline is saved for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resultlake.plans.ods import load_clean_catalog
from resultlake.session import fresh_path

HARDWARE_FEATURES = ["number_of_cores", "number_of_chips", "number_of_enabled_threads_per_core", "processor_mhz"]


def _log_features(df: DataFrame) -> DataFrame:
    return df.withColumns({f"_log_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in HARDWARE_FEATURES})


def hardware_clusters(catalog: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cluster id per current result; results missing a feature keep their row with a NULL cluster."""
    rows = catalog.select("suite", "row_index", "result_id", *HARDWARE_FEATURES)
    complete = F.lit(True)
    for c in HARDWARE_FEATURES:
        complete = complete & F.col(c).isNotNull()
    usable = _log_features(rows.filter(complete))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_log_{c}" for c in HARDWARE_FEATURES], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    model = pipeline.fit(usable)
    clustered = model.transform(usable).select("suite", "row_index", F.col("cluster").cast("int"))
    return rows.join(clustered, ["suite", "row_index"], "left")


def score_model_rows(catalog: DataFrame) -> DataFrame:
    eligible = catalog.filter((F.col("base_result") > 0) & F.col("result_id").isNotNull() & F.col("benchmark").isNotNull())
    for c in HARDWARE_FEATURES:
        eligible = eligible.filter(F.col(c).isNotNull())
    return _log_features(eligible).withColumn("held_out", F.col("result_id").endswith("0"))


def fit_score_model(rows: DataFrame, seed: int = 11) -> PipelineModel:
    train = rows.filter(~F.col("held_out")).withColumn("_label", F.log(F.col("base_result")))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="benchmark", outputCol="_bench_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_bench_idx"], outputCols=["_bench_vec"]),
            VectorAssembler(inputCols=[f"_log_{c}" for c in HARDWARE_FEATURES] + ["_bench_vec"], outputCol="_features"),
            GBTRegressor(featuresCol="_features", labelCol="_label", predictionCol="_log_pred", maxIter=60, maxDepth=5, seed=seed),
        ]
    )
    return pipeline.fit(train)


def score_results(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("suite", "row_index", "result_id", "held_out", "base_result", F.exp("_log_pred").alias("predicted_base"))


def base_score_predictions(catalog: DataFrame, model_path: str) -> DataFrame:
    rows = score_model_rows(catalog)
    model = fit_score_model(rows)
    model.write().save(model_path)
    return score_results(PipelineModel.load(model_path), rows)


def hardware_config_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    return hardware_clusters(load_clean_catalog(spark, input_dir))


def base_score_model(spark: SparkSession, input_dir: str) -> DataFrame:
    return base_score_predictions(load_clean_catalog(spark, input_dir), fresh_path(spark, "base-score-model"))
