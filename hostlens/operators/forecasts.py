"""Served forecasts against what followed: residuals, bands, accuracy, trends and
z-score anomalies of forecasts against each agent's history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.config import ROWS_PER_SLICE
from hostlens.functions.display import capacity_level
from hostlens.operators.series import RANK, previous_row, running_totals, time_slices


def actual_vs_predicted(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """Each forecast with the sample ``horizon_steps`` rows after its base sample.

    ``clean`` carries the series ``_rank``; both lookups are equi-joins.
    """
    base = clean.select("agent_id", F.col("ts").alias("feature_ts"), F.col(RANK).alias("_base"))
    target = clean.select("agent_id", F.col(RANK).alias("_target"), F.col("ts").alias("actual_ts"),
                          F.col("cpu_usage_percent").alias("actual"))
    return (forecasts.join(base, ["agent_id", "feature_ts"], "left")
            .withColumn("_target", F.col("_base") + F.col("horizon_steps"))
            .join(target, ["agent_id", "_target"], "left")
            .select("forecast_id", "agent_id", "feature_ts", "actual_ts", "predicted_cpu", "actual",
                    (F.col("actual") - F.col("predicted_cpu")).alias("residual"),
                    "version_id", "horizon_steps", "served_at"))


def error_band(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    current = clean.select("agent_id", F.col("ts").alias("feature_ts"),
                           F.col("cpu_usage_percent").alias("current"))
    diff = F.col("predicted_cpu") - F.col("current")
    band = (F.when(diff.isNull(), F.lit(None).cast("string"))
            .when(F.abs(diff) < 2, F.lit("normal")).when(F.abs(diff) < 5, F.lit("warning"))
            .otherwise(F.lit("critical")))
    return (forecasts.join(current, ["agent_id", "feature_ts"], "left")
            .select("forecast_id", "current", diff.alias("difference"), band.alias("band")))


def regression_summary(df: DataFrame, keys: list[str], actual: str, predicted: str) -> DataFrame:
    """n, MAE, RMSE, R-squared (null when the actuals are constant) per key."""
    e = F.col(actual) - F.col(predicted)
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.sum(e * e).alias("_sse"),
        (F.var_pop(F.col(actual)) * F.count(F.lit(1))).alias("_sst"))
    return out.withColumn("r2", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))).drop(
        "_sse", "_sst")


def forecast_accuracy(avp: DataFrame) -> DataFrame:
    rows = avp.filter(F.col("actual").isNotNull() & F.col("predicted_cpu").isNotNull())
    return regression_summary(rows, ["version_id", "horizon_steps"], "actual", "predicted_cpu")


def alert_outcomes(avp: DataFrame) -> DataFrame:
    """How often each alert level a version forecast met each level that followed, and how long ahead."""
    lead = (F.unix_micros("actual_ts") - F.unix_micros("feature_ts")) / 1e6
    return (avp.filter(F.col("predicted_cpu").isNotNull() & F.col("actual").isNotNull())
            .groupBy("version_id", capacity_level(F.col("predicted_cpu")).alias("predicted_level"),
                     capacity_level(F.col("actual")).alias("actual_level"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(lead).alias("avg_lead_seconds")))


def prediction_trend(forecasts: DataFrame, threshold: float = 0.1,
                     rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Change of each agent's forecast from its previous one, labelled up/down/flat."""
    rows = forecasts.filter(F.col("predicted_cpu").isNotNull())
    sliced = time_slices(rows, ["agent_id"], "served_at", rows_per_slice)
    t = F.col("predicted_cpu") - F.col("prev_predicted_cpu")
    label = (F.when(t.isNull(), F.lit(None).cast("string")).when(t > threshold, F.lit("up"))
             .when(t < -threshold, F.lit("down")).otherwise(F.lit("flat")))
    return previous_row(sliced, ["agent_id"], ["served_at", "forecast_id"], ["predicted_cpu"]).select(
        "forecast_id", "agent_id", t.alias("trend"), label.alias("label"))


def zscore_anomaly(forecasts: DataFrame, clean: DataFrame,
                   rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Distance of each forecast from the agent's CPU history up to its feature time.

    Forecasts are merged into the agent's sample series as marker rows placed
    after all samples at or before ``feature_ts``; running count, sum and sum of
    squares then give the history's mean and sample deviation at each marker, an
    as-of join done with one ordered pass. Sums are of distances from the agent's
    first reading, so a constant history has a deviation of exactly 0.
    """
    x = F.col("cpu_usage_percent")
    first = clean.filter(x.isNotNull()).groupBy("agent_id").agg(F.min_by(x, F.struct("ts", "seq")).alias("_base"))
    samples = clean.select("agent_id", "ts", F.lit(0).alias("_marker"), F.col("seq").alias("_tie"),
                           x.alias("_cpu"), F.lit(None).cast("long").alias("forecast_id"),
                           F.lit(None).cast("double").alias("predicted_cpu"))
    marks = (forecasts.filter(F.col("predicted_cpu").isNotNull())
             .select("agent_id", F.col("feature_ts").alias("ts"), F.lit(1).alias("_marker"),
                     F.col("forecast_id").alias("_tie"), F.lit(None).cast("double").alias("_cpu"),
                     "forecast_id", "predicted_cpu"))
    shifted = (samples.unionByName(marks).join(first, "agent_id", "left")
               .withColumn("_x", F.col("_cpu") - F.col("_base")).drop("_cpu"))
    both = time_slices(shifted, ["agent_id"], "ts", rows_per_slice)
    sums = {"_n": F.col("_x").isNotNull().cast("long"), "_s1": F.col("_x"), "_s2": F.col("_x") * F.col("_x")}
    run = running_totals(both, ["agent_id"], ["ts", "_marker", "_tie"], sums).filter(F.col("_marker") == 1)
    n = F.col("_n")
    mean = F.when(n > 0, F.col("_base") + F.col("_s1") / n)
    var = F.when(n > 1, F.greatest(F.lit(0.0), (F.col("_s2") - F.col("_s1") * F.col("_s1") / n) / (n - 1)))
    std = F.sqrt(var)
    score = (F.when(std.isNull() | (std == 0), F.lit(0.1))
             .otherwise(F.least(F.lit(1.0), F.abs(F.col("predicted_cpu") - mean) / std / 3)))
    return run.select("forecast_id", "agent_id", F.col("ts").alias("feature_ts"),
                      n.alias("n_history"), mean.alias("mean"), std.alias("std"),
                      score.alias("score"), (score > 0.7).alias("is_anomaly"))


def anomaly_summary(scores: DataFrame, threshold: float = 0.7) -> DataFrame:
    s = F.col("score")
    return scores.agg(
        F.count(s).alias("n"), F.avg(s).alias("mean"), F.stddev_pop(s).alias("std"),
        F.count_if(s >= threshold).cast("long").alias("n_anomalies"),
        F.min(s).alias("min"), F.max(s).alias("max"),
    ).withColumn("pct_anomalies", F.when(F.col("n") > 0, F.col("n_anomalies") / F.col("n") * 100)).select(
        "n", "mean", "std", "n_anomalies", "pct_anomalies", "min", "max")


def anomaly_regions(scores: DataFrame, threshold: float = 0.7,
                    rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Maximal runs of consecutive forecasts of an agent scoring at least the threshold.

    Rows between runs are counted with a running total; every flagged row of one
    run shares that count, which keys the run. Runs are numbered by a second
    running total over the (smaller) table of runs.
    """
    keys = ["agent_id"]
    flagged = F.col("score") >= threshold
    sliced = time_slices(scores, keys, "feature_ts", rows_per_slice)
    run = running_totals(sliced, keys, ["feature_ts", "forecast_id"],
                         {"_gaps": (~flagged).cast("long")})
    regions = (run.filter(flagged).groupBy("agent_id", "_gaps")
               .agg(F.min_by("feature_ts", F.struct("feature_ts", "forecast_id")).alias("start_ts"),
                    F.max_by("feature_ts", F.struct("feature_ts", "forecast_id")).alias("end_ts"),
                    F.count(F.lit(1)).alias("n_rows"), F.max("score").alias("max_score")))
    numbered = running_totals(time_slices(regions, keys, "start_ts", rows_per_slice), keys, ["_gaps"],
                              {"region_no": F.lit(1).cast("long")})
    return numbered.select("agent_id", F.col("region_no").cast("int"), "start_ts", "end_ts",
                           "n_rows", "max_score")
