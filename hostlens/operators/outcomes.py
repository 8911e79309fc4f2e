"""What became of served forecasts: whether intervals held, requests were answered well, and why a model said what it did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.operators.quantiles import grouped_order_statistics
from hostlens.operators.registry import metric_value
from hostlens.operators.serving import as_of_rows, feature_values, forecast_range

MODEL = ["version_id", "horizon_steps"]


def calibrated_intervals(outcomes: DataFrame, versions: DataFrame, check_from: Column, cut) -> DataFrame:
    """Half widths of 90 % forecast intervals from past errors, and how often they and the usual ones held afterwards.

    ``outcomes`` are forecasts with their ``residual`` and ``actual_ts``; those before ``check_from``
    calibrate. The half width is the error at place ceil(0.9 * (n + 1)) of the n calibration errors in
    order (split conformal prediction); with too few errors for that place there is none. ``cut``
    materialises a frame that is read more than once.
    """
    known = outcomes.filter(F.col("residual").isNotNull() & ~F.isnan("residual"))
    errors = cut(known.select(*MODEL, F.abs("residual").alias("value"), (F.col("actual_ts") >= check_from).alias("_check")))

    def place(n: Column) -> Column:
        return F.array(F.floor((n * 9 + 18) / 10) - 1)

    past, later = errors.filter(~F.col("_check")), errors.filter("_check")
    widths = grouped_order_statistics(past, MODEL, place, cut).withColumnRenamed("value", "half_width")
    usual = versions.select("version_id", forecast_range(metric_value(F.col("metadata"), "test_mae")).alias("_usual"))
    models = (errors.groupBy(*MODEL).agg(F.count_if(~F.col("_check")).alias("n_calibration"), F.count_if("_check").alias("n_check"))
              .join(widths, MODEL, "left").join(usual, "version_id", "left")
              .withColumn("default_half_width", F.coalesce("_usual", F.lit(5.0))).drop("_usual"))

    def share(width: str) -> Column:
        return F.avg((F.col("value") <= F.col(width)).cast("double"))

    held = later.join(models, MODEL).groupBy(*MODEL).agg(
        share("half_width").alias("coverage"), share("default_half_width").alias("default_coverage"))
    return models.join(held, MODEL, "left").select(*MODEL, "n_calibration", "half_width", "default_half_width", "n_check",
                                                   "coverage", "default_coverage")


def request_outcomes(requests: DataFrame, responses: DataFrame, versions: DataFrame, clean: DataFrame) -> DataFrame:
    """Every CPU prediction request with its answer, the model behind it and the usage that followed.

    The answer is the earliest successful response with a forecast. The usage is that of the first clean
    row at or after the time the forecast was made for. What is missing is null; the request stays.
    """
    asked = requests.filter(F.col("endpoint").isin("predict_cpu", "predict_enhanced"))
    good = (F.col("status") == 200) & F.col("predicted_cpu").isNotNull() & ~F.isnan("predicted_cpu")
    answer = F.struct("responded_at", "agent_id", "feature_ts", "version_id", "predicted_cpu", "lower", "upper")
    answers = responses.groupBy("request_id").agg(
        F.count("*").alias("_n"), F.min_by(answer, F.when(good, F.struct("responded_at", "response_id"))).alias("_answer"))
    answered = asked.join(answers, "request_id", "left").select("request_id", "requested_at", "model_type", "horizon_minutes", "_n", "_answer.*")
    at = F.timestamp_micros(F.unix_micros("feature_ts") + F.coalesce("horizon_minutes", F.lit(10)).cast("long") * 60_000_000)
    marks = answered.select("request_id", "agent_id", at.alias("at")).filter("agent_id is not null and at is not null")
    followed = as_of_rows(clean, marks, ["ts", "cpu_usage_percent"], following=True).select(
        "request_id", F.col("ts").alias("actual_ts"), F.col("cpu_usage_percent").alias("actual"))
    algorithms = versions.select("version_id", F.col("metadata")["algorithm"].alias("_algorithm"))
    bounds_known = F.col("actual").isNotNull() & F.col("lower").isNotNull() & F.col("upper").isNotNull()
    return (answered.join(followed, "request_id", "left").join(algorithms, "version_id", "left").select(
        "request_id", F.coalesce("_n", F.lit(0)).cast("long").alias("n_responses"),
        ((F.unix_micros("responded_at") - F.unix_micros("requested_at")) / 1e6).alias("response_seconds"),
        "version_id", "predicted_cpu",
        F.when(F.col("model_type") != "auto", F.col("_algorithm") == F.col("model_type")).alias("as_requested"),
        "actual_ts", "actual", F.when(bounds_known, F.col("actual").between(F.col("lower"), F.col("upper"))).alias("within_interval")))


def coefficient_arrays(weights: DataFrame, names: list[str]) -> DataFrame:
    """Per version with coefficients its ``_intercept`` and ``_coefs``, one for each name, null where it has none.

    Equal rows count once; different weights of one feature, and different intercepts, add up.
    """
    once = weights.filter(F.col("kind").isin("coefficient", "intercept")).distinct()
    coefficient = F.col("kind") == "coefficient"
    summed = once.groupBy("version_id", "kind", "feature").agg(F.sum("weight").alias("weight"))
    pairs = F.collect_list(F.when(coefficient & F.col("feature").isNotNull(), F.struct("feature", "weight")))
    return (summed.groupBy("version_id").agg(
        F.coalesce(F.sum(F.when(~coefficient, F.col("weight"))), F.lit(0.0)).alias("_intercept"),
        F.map_from_entries(pairs).alias("_weights")).filter(F.size("_weights") > 0)
        .select("version_id", "_intercept", F.transform(
            F.array(*[F.lit(n) for n in names]), lambda n: F.try_element_at("_weights", n)).alias("_coefs")))


def explained_forecasts(forecasts: DataFrame, rows: DataFrame, weights: DataFrame, names: list[str], top: int = 5) -> DataFrame:
    """The ``top`` features that moved each forecast's model furthest from its output for an average row.

    A contribution is the coefficient times the feature's distance from its mean over all ``rows``.
    ``base_value`` plus all contributions is ``model_output``. ``names`` are the features of all models.
    """
    valued = rows.select("agent_id", F.col("ts").alias("feature_ts"), feature_values(rows, names).alias("_x"))
    means = valued.agg(*[F.avg(F.get("_x", F.lit(i))) for i in range(len(names))]).first()
    average = F.array(*[F.lit(float(m or 0.0)) for m in means]).cast("array<double>")
    labels = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    found = (forecasts.select("forecast_id", "version_id", "agent_id", "feature_ts")
             .join(coefficient_arrays(weights, names), "version_id").join(valued, ["agent_id", "feature_ts"]))

    def effect(i: Column) -> Column:
        moved = F.get("_coefs", i) * (F.get("_x", i) - F.get(average, i))
        return F.struct((-F.abs(moved)).alias("order"), F.get(labels, i).alias("feature"), F.get("_x", i).alias("value"),
                        moved.alias("contribution"))

    def output(values: Column) -> Column:
        terms = F.zip_with("_coefs", values, lambda c, v: F.coalesce(c * v, F.lit(0.0)))
        return F.col("_intercept") + F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)

    own = F.filter(F.sequence(F.lit(0), F.lit(len(names) - 1)), lambda i: F.get("_coefs", i).isNotNull())
    ranked = F.slice(F.array_sort(F.transform(own, effect)), 1, top)
    return (found.select("forecast_id", output(average).alias("base_value"), output(F.col("_x")).alias("model_output"),
                         F.posexplode(ranked).alias("_place", "_effect"))
            .select("forecast_id", (F.col("_place") + 1).alias("rank"), "_effect.feature", "_effect.value", "_effect.contribution",
                    "base_value", "model_output"))
