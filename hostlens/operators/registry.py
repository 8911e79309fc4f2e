"""The model registry as tables: versions, promotion log and saved weights.

The registry tables are small and do not grow with the telemetry; lookups
against them from request tables broadcast them.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.functions.timeparse import utc_time_format

MODEL_TYPES = ("cpu_predictor", "isolation_forest")
REGRESSORS = ("linear_regression", "ridge", "lasso", "random_forest")
WEIGHT_KINDS = ("coefficient", "importance")


def version_id_for(model_type: Column, created_at: Column) -> Column:
    """``<model_type>_yyyyMMdd_HHmmss_ffffff`` from the creation time in UTC."""
    return F.concat(model_type, F.lit("_"), utc_time_format(created_at, "yyyyMMdd_HHmmss_SSSSSS"))


def metric_value(metadata: Column, key: str) -> Column:
    """A metadata entry parsed as a number; null when absent or not a number, such as ``NaN`` or ``12d``."""
    text = F.trim(metadata[key])
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def champions(events: DataFrame) -> DataFrame:
    """Current champion per model type: latest promotion, ties by larger event id."""
    return (events.groupBy("model_type")
            .agg(F.max_by(F.struct("version_id", "promoted_at"),
                          F.struct("promoted_at", "event_id")).alias("_c"))
            .select("model_type", "_c.version_id", "_c.promoted_at"))


def registry_champion(events: DataFrame, versions: DataFrame) -> DataFrame:
    paths = versions.select("version_id", "model_path")
    return champions(events).join(F.broadcast(paths), "version_id", "left").select(
        "model_type", "version_id", "promoted_at", "model_path")


def _newest_first(partition: str = "model_type") -> Window:
    return Window.partitionBy(partition).orderBy(F.col("created_at").desc(), F.col("version_id").desc())


def registry_list(versions: DataFrame, events: DataFrame) -> DataFrame:
    champ = champions(events).select("model_type", F.col("version_id").alias("_champ"))
    return (versions.join(F.broadcast(champ), "model_type", "left")
            .select("model_type", F.row_number().over(_newest_first()).alias("position"),
                    "version_id", "created_at",
                    F.coalesce(F.col("version_id") == F.col("_champ"), F.lit(False)).alias("is_champion"),
                    (F.col("version_id") == version_id_for(F.col("model_type"), F.col("created_at")))
                    .alias("id_matches")))


def registry_metrics(versions: DataFrame) -> DataFrame:
    m = F.col("metadata")
    return versions.select(
        "version_id", "model_type", m["algorithm"].alias("algorithm"),
        metric_value(m, "feature_count").try_cast("int").alias("feature_count"),
        metric_value(m, "train_samples").try_cast("long").alias("train_samples"),
        metric_value(m, "test_mae").alias("test_mae"), metric_value(m, "test_rmse").alias("test_rmse"),
        metric_value(m, "test_r2").alias("test_r2"),
        metric_value(m, "contamination").alias("contamination"))


def registry_compare(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Champion (v1) against the newest other version (v2) of each type."""
    champ = champions(events).select("model_type", F.col("version_id").alias("v1"))
    v = versions.select("version_id", "model_type", "created_at", "file_size", "model_hash",
                        metric_value(F.col("metadata"), "test_mae").alias("mae"))
    one = v.select(F.col("version_id").alias("v1"), *[F.col(c).alias(f"{c}_1") for c in
                                                     ("created_at", "file_size", "model_hash", "mae")])
    others = (v.join(champ, "model_type").filter(F.col("version_id") != F.col("v1"))
              .withColumn("_pos", F.row_number().over(_newest_first())).filter(F.col("_pos") == 1))
    return (others.join(one, "v1").select(
        "model_type", "v1", F.col("version_id").alias("v2"),
        ((F.unix_micros("created_at") - F.unix_micros("created_at_1")) / 1e6).alias("seconds_apart"),
        (F.col("file_size") - F.col("file_size_1")).alias("size_diff"),
        (F.col("model_hash") == F.col("model_hash_1")).alias("same_hash"),
        (F.col("mae") - F.col("mae_1")).alias("mae_diff")))


def champion_history(events: DataFrame) -> DataFrame:
    w = Window.partitionBy("model_type").orderBy("promoted_at", "event_id")
    nxt = F.lead("promoted_at").over(w)
    return events.select("event_id", "model_type", "version_id", F.col("promoted_at").alias("from_ts"),
                         nxt.alias("to_ts")).withColumn(
        "seconds", (F.unix_micros("to_ts") - F.unix_micros("from_ts")) / 1e6)


def registry_retention(versions: DataFrame, events: DataFrame, keep_count: int = 5) -> DataFrame:
    """keep/delete per version: the champion first, then newest, up to keep_count per type."""
    champ = champions(events).select("model_type", F.col("version_id").alias("_champ"))
    is_champ = F.coalesce(F.col("version_id") == F.col("_champ"), F.lit(False))
    w = Window.partitionBy("model_type").orderBy(is_champ.desc(), F.col("created_at").desc(),
                                                 F.col("version_id").desc())
    return (versions.join(F.broadcast(champ), "model_type", "left")
            .select("version_id", "model_type", "created_at",
                    F.when(F.row_number().over(w) <= keep_count, F.lit("keep"))
                    .otherwise(F.lit("delete")).alias("action")))


def feature_weights(weights: DataFrame) -> DataFrame:
    """One coefficient or importance per version and feature; of a weight stored twice with other values the largest counts."""
    return (weights.filter(F.col("kind").isin(*WEIGHT_KINDS)).groupBy("version_id", "feature")
            .agg(F.max_by("weight", F.struct(F.abs("weight"), "weight")).alias("weight")))


def ranked_weights(weights: DataFrame) -> DataFrame:
    """Feature weights ranked per version by |weight|, ties by feature."""
    w = Window.partitionBy("version_id").orderBy(F.abs("weight").desc(), F.col("feature").asc())
    return feature_weights(weights).withColumn("rank", F.row_number().over(w).cast("int"))


def importance_topk(weights: DataFrame, k: int = 10) -> DataFrame:
    return ranked_weights(weights).filter(F.col("rank") <= k).select(
        "version_id", "rank", "feature", "weight", F.abs("weight").alias("abs_weight"))


def importance_compare(weights: DataFrame, versions: DataFrame, k: int = 10) -> DataFrame:
    """Top-k features of the newest CPU predictor with their weight in the one before it."""
    order = Window.orderBy(F.col("created_at").desc(), F.col("version_id").desc())
    pair = (versions.filter(F.col("model_type") == "cpu_predictor")
            .select("version_id", F.row_number().over(order).alias("_age"))
            .filter(F.col("_age") <= 2)
            .groupBy().agg(F.max(F.when(F.col("_age") == 1, F.col("version_id"))).alias("version_a"),
                           F.max(F.when(F.col("_age") == 2, F.col("version_id"))).alias("version_b")))
    top = importance_topk(weights, k)
    b = feature_weights(weights).select(
        F.col("version_id").alias("version_b"), "feature", F.col("weight").alias("_wb"))
    return (top.join(F.broadcast(pair), top["version_id"] == pair["version_a"])
            .join(b, ["version_b", "feature"], "left")
            .select("rank", "feature", "version_a", "version_b", F.col("weight").alias("weight_a"),
                    F.coalesce(F.col("_wb"), F.lit(0.0)).alias("weight_b")))


def model_selection(requests: DataFrame, versions: DataFrame, events: DataFrame) -> DataFrame:
    """Version each enhanced-prediction request would use, and whether it fell back."""
    reqs = requests.filter(F.col("endpoint") == "predict_enhanced").select(
        "request_id", "requested_at", "model_type")
    cpu = versions.filter(F.col("model_type") == "cpu_predictor").select(
        "version_id", "created_at", F.col("metadata")["algorithm"].alias("algorithm"))
    by_name = (reqs.join(F.broadcast(cpu), (reqs["model_type"] == cpu["algorithm"])
                         & (cpu["created_at"] <= reqs["requested_at"])
                         & reqs["model_type"].isin(*REGRESSORS))
               .groupBy("request_id")
               .agg(F.max_by("version_id", F.struct("created_at", "version_id")).alias("_named")))
    promos = events.filter(F.col("model_type") == "cpu_predictor").select(
        F.col("version_id").alias("_v"), "promoted_at", "event_id")
    champ = (reqs.join(F.broadcast(promos), promos["promoted_at"] <= reqs["requested_at"])
             .groupBy("request_id")
             .agg(F.max_by("_v", F.struct("promoted_at", "event_id")).alias("_champ")))
    named = F.col("_named").isNotNull()
    return (reqs.join(by_name, "request_id", "left").join(champ, "request_id", "left")
            .select("request_id", "model_type",
                    F.when(named, F.col("_named")).otherwise(F.col("_champ")).alias("version_id"),
                    F.when(named, F.lit(False))
                    .otherwise(F.col("model_type").isNotNull() & (F.col("model_type") != "auto"))
                    .alias("fallback")))


def registration_row(spark: SparkSession, model_type: str, model_path: str, file_bytes: bytes,
                     created_at: datetime, description: str | None,
                     metadata: dict[str, str]) -> DataFrame:
    """One registry row for a new model file; unknown model types fail."""
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type: {model_type}")
    created = created_at.astimezone(timezone.utc)
    version_id = f"{model_type}_{created.strftime('%Y%m%d_%H%M%S_%f')}"
    row = (version_id, model_type, model_path, model_path, len(file_bytes),
           hashlib.sha256(file_bytes).hexdigest(), created, description, dict(metadata))
    from hostlens.sources.tables import MODEL_VERSIONS
    return spark.createDataFrame([row], MODEL_VERSIONS)


def register_version(versions: DataFrame, events: DataFrame, new_row: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(versions with the new row appended, events with its promotion appended).

    Fails when the version id already exists.
    """
    clash = versions.join(new_row.select("version_id"), "version_id", "left_semi").limit(1).count()
    if clash:
        raise ValueError("version id already registered")
    next_event = events.agg(F.coalesce(F.max("event_id"), F.lit(0)).alias("_m"))
    promo = (new_row.crossJoin(next_event)
             .select((F.col("_m") + 1).alias("event_id"), "model_type", "version_id",
                     F.col("created_at").alias("promoted_at")))
    return versions.unionByName(new_row), events.unionByName(promo)


def promote_version(versions: DataFrame, events: DataFrame, model_type: str, version_id: str) -> DataFrame:
    """The promotion log with the version's promotion as its newest event.

    Fails when the type is unknown or the version isn't registered under it.
    """
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type: {model_type}")
    chosen = versions.filter((F.col("model_type") == model_type) & (F.col("version_id") == version_id))
    if chosen.isEmpty():
        raise ValueError(f"{version_id} is not a registered {model_type}")
    last = events.agg(F.coalesce(F.max("event_id"), F.lit(0)).alias("_id"), F.max("promoted_at").alias("_at"))
    promotion = chosen.limit(1).crossJoin(last).select(
        (F.col("_id") + 1).alias("event_id"), "model_type", "version_id",
        F.greatest("_at", "created_at").alias("promoted_at"))
    return events.unionByName(promotion)


def most_accurate_version(versions: DataFrame, model_type: str = "cpu_predictor") -> str | None:
    """The version with the smallest finite test error; of equals the newest."""
    error = F.col("test_mae")
    finite = error.isNotNull() & ~F.isnan(error) & (F.abs(error) < F.lit(float("inf")))
    best = (versions.filter(F.col("model_type") == model_type)
            .select("version_id", "created_at", metric_value(F.col("metadata"), "test_mae").alias("test_mae"))
            .filter(finite).orderBy("test_mae", F.desc("created_at"), F.desc("version_id")).first())
    return best["version_id"] if best else None


def registry_state(versions: DataFrame, events: DataFrame) -> DataFrame:
    """One row per version with its hash, size and whether it is its type's champion."""
    champ = champions(events).select("model_type", F.col("version_id").alias("_champ"))
    return (versions.join(F.broadcast(champ), "model_type", "left")
            .select("version_id", "model_type", "created_at", "model_hash", "file_size",
                    F.coalesce(F.col("version_id") == F.col("_champ"), F.lit(False)).alias("is_champion")))
