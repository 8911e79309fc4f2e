"""Jobs that look back on served forecasts: interval calibration, answered requests, overload warnings, explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import outcomes
from hostlens.operators.forecasts import actual_vs_predicted
from hostlens.operators.incidents import overload_incidents
from hostlens.plans import stages
from hostlens.plans.serving import with_cores
from hostlens.sources.tables import read_table


def _followed(spark: SparkSession, data_dir: str) -> DataFrame:
    return actual_vs_predicted(read_table(spark, data_dir, "forecast_log"), stages.clean_rows(spark, data_dir))


def interval_calibration(spark: SparkSession, data_dir: str, check_from: str = "2026-03-08T00:00:00Z") -> DataFrame:
    """90 % forecast intervals from the errors before ``check_from``, checked on the forecasts after it."""
    return outcomes.calibrated_intervals(_followed(spark, data_dir), read_table(spark, data_dir, "model_versions"),
                                         F.lit(check_from).cast("timestamp"), stages.cut(spark))


def traced_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, responses, versions = (read_table(spark, data_dir, t) for t in ("api_requests", "forecast_responses", "model_versions"))
    return outcomes.request_outcomes(requests, responses, versions, stages.clean_rows(spark, data_dir))


def cpu_overloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return overload_incidents(stages.clean_rows(spark, data_dir), _followed(spark, data_dir))


def forecast_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = read_table(spark, data_dir, "model_weights")
    used = weights.filter("kind = 'coefficient' and feature is not null").select("feature").distinct()
    names = sorted(r["feature"] for r in used.collect())  # of the registry's models, which share some dozens of features
    rows = with_cores(spark, data_dir, stages.feature_rows(spark, data_dir), names)
    return outcomes.explained_forecasts(read_table(spark, data_dir, "forecast_log"), rows, weights, names)
