"""Jobs that score feature rows with registered predictors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import serving as sv
from hostlens.operators.dashboard import latest_per_agent
from hostlens.operators.features import FEATURE_COLUMNS
from hostlens.operators.quantiles import grouped_medians
from hostlens.operators.registry import metric_value, model_selection
from hostlens.operators.series import RANK, SLICE, previous_row
from hostlens.plans import stages
from hostlens.sources.tables import read_table

ROW_COLUMNS = [c for c in FEATURE_COLUMNS if c != "agent_id"]


def with_cores(spark: SparkSession, data_dir: str, rows: DataFrame, features: Iterable[str] | None = None) -> DataFrame:
    """Feature rows with their samples' ``per_cpu``, unless none of ``features`` is a core's usage."""
    if features is not None and not any(sv.CORE_FEATURE.match(f) for f in features):
        return rows
    return rows.join(stages.flat_rows(spark, data_dir).select("seq", "per_cpu"), "seq", "left")


def newest_linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = read_table(spark, data_dir, "model_weights")
    versions = read_table(spark, data_dir, "model_versions")
    vid = sv.newest_linear_version(weights, versions)
    intercept, coefs = sv.version_weights(weights, vid)
    rows = stages.feature_rows(spark, data_dir)
    scored = rows.select("seq", "agent_id", "ts", F.lit(vid).alias("version_id"),
                         sv.linear_score(rows, intercept, coefs).alias("prediction"))
    by_core = {name: weight for name, weight in coefs.items() if sv.CORE_FEATURE.match(name)}
    if not by_core:
        return scored
    # what the cores add is worked out on its own, so the join is of narrow rows
    cores = stages.flat_rows(spark, data_dir).select("seq", "per_cpu")
    added = cores.select("seq", sv.linear_score(cores, 0.0, by_core).alias("_cores"))
    return scored.join(added, "seq", "left").withColumn(
        "prediction", F.col("prediction") + F.coalesce("_cores", F.lit(0.0))).select(*scored.columns)


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = read_table(spark, data_dir, "model_weights")
    versions = read_table(spark, data_dir, "model_versions")
    events = read_table(spark, data_dir, "champion_events")
    vid = sv.champion_linear_version(weights, versions, events)
    intercept, coefs = sv.version_weights(weights, vid)
    latest = with_cores(spark, data_dir, latest_per_agent(stages.feature_rows(spark, data_dir)), coefs)
    return sv.forecast_with_interval(latest, vid, intercept, coefs, versions)


def request_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU forecast for each predict request from the agent's latest feature row at or
    before the request time, with the champion linear predictor and its interval."""
    weights = read_table(spark, data_dir, "model_weights")
    versions = read_table(spark, data_dir, "model_versions")
    events = read_table(spark, data_dir, "champion_events")
    vid = sv.champion_linear_version(weights, versions, events)
    intercept, coefs = sv.version_weights(weights, vid)
    requests = (read_table(spark, data_dir, "api_requests")
                .filter(F.col("endpoint").isin("predict_cpu", "predict_enhanced") & (F.size("agent_ids") >= 1))
                .select("request_id", F.col("agent_ids")[0].alias("agent_id"), F.col("requested_at").alias("at")))
    latest = with_cores(spark, data_dir, sv.as_of_rows(stages.feature_rows(spark, data_dir), requests, ROW_COLUMNS,
                                                           cut=stages.cut(spark)), coefs)
    return sv.forecast_with_interval(latest, vid, intercept, coefs, versions)


def sampling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median seconds between consecutive clean rows of each agent."""
    rows = stages.clean_rows(spark, data_dir).select("agent_id", "ts", SLICE, RANK)
    gaps = previous_row(rows, ["agent_id"], [RANK], ["ts"]).select(
        "agent_id", ((F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6).alias("value"))
    return grouped_medians(gaps, ["agent_id"], cut=stages.cut(spark)).select("agent_id", F.col("median").alias("interval"))


def request_forecasts_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction request answered by the model version it asked for.

    The version comes from ``model_selection`` (for basic predictions the champion of that
    time); if it has no coefficients, the newest version that has some answers.
    """
    weights, versions, events, all_requests = (read_table(spark, data_dir, t) for t in (
        "model_weights", "model_versions", "champion_events", "api_requests"))
    basic = F.col("endpoint") == "predict_cpu"
    requests = all_requests.filter(F.col("endpoint").isin("predict_cpu", "predict_enhanced"))
    chosen = model_selection(requests.withColumn("model_type", F.when(~basic, F.col("model_type")))
                             .withColumn("endpoint", F.lit("predict_enhanced")), versions, events)
    asked = requests.join(chosen.select("request_id", F.col("version_id").alias("selected_version")), "request_id").select(
        "request_id", F.get("agent_ids", F.lit(0)).alias("agent_id"), F.col("requested_at").alias("at"), "selected_version",
        basic.alias("_basic"), F.coalesce("horizon_minutes", F.lit(10)).cast("long").alias("_minutes"))

    names, coefs = sv.version_coefficients(weights)
    usable = (versions.filter(F.col("model_type") == "cpu_predictor").join(coefs, "version_id")
              .select("version_id", "created_at", "coef", metric_value(F.col("metadata"), "test_mae").alias("_mae")))
    fits = ((F.col("version_id") == F.col("selected_version")) | (F.col("created_at") <= F.col("at")))
    answering = (asked.select("request_id", "at", "selected_version").join(F.broadcast(usable.drop("coef", "_mae")), fits)
                 .groupBy("request_id")
                 .agg(F.max_by("version_id", F.struct(F.coalesce(F.col("version_id") == F.col("selected_version"), F.lit(False)),
                                                      "created_at", "version_id")).alias("version_id")))
    latest = with_cores(spark, data_dir, sv.as_of_rows(
        stages.feature_rows(spark, data_dir), asked.filter(F.col("agent_id").isNotNull()).select("request_id", "agent_id", "at"),
        ROW_COLUMNS, cut=stages.cut(spark)), names)
    found = latest.select("request_id", F.col("ts").alias("feature_ts"), sv.feature_values(latest, names).alias("_x"))

    terms = F.zip_with(F.slice("coef", 2, len(names) + 1), F.col("_x"), lambda a, b: a * b)
    predicted = F.when(F.col("_x").isNotNull(), F.get("coef", F.lit(0)) + F.aggregate(terms, F.lit(0.0), lambda s, t: s + t))
    margin = F.when(F.col("_basic"), F.lit(5.0)).otherwise(sv.forecast_range(F.col("_mae")))
    steps = F.greatest(F.lit(1), F.floor(F.col("_minutes") * 60 / F.col("interval") + 0.5)).cast("long")
    return (asked.join(answering, "request_id", "left").join(F.broadcast(usable.drop("created_at")), "version_id", "left")
            .join(found, "request_id", "left").join(sampling_intervals(spark, data_dir), "agent_id", "left")
            .withColumn("_p", predicted).withColumn("_r", margin)
            .select("request_id", "agent_id", "selected_version", "version_id", "feature_ts",
                    F.when(F.col("interval") > 0, steps).alias("horizon_steps"), F.round("_p", 2).alias("predicted_cpu"),
                    F.when(F.col("_p").isNotNull(), F.round(F.greatest(F.lit(0.0), F.col("_p") - F.col("_r")), 2)).alias("lower"),
                    F.when(F.col("_p").isNotNull(), F.round(F.least(F.lit(100.0), F.col("_p") + F.col("_r")), 2)).alias("upper")))
