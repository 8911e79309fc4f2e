"""Jobs over the model registry tables."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.config import new_folder
from hostlens.operators import registry as reg
from hostlens.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def current_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_champion(_t(spark, data_dir, "champion_events"), _t(spark, data_dir, "model_versions"))


def version_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_list(_t(spark, data_dir, "model_versions"), _t(spark, data_dir, "champion_events"))


def version_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_metrics(_t(spark, data_dir, "model_versions"))


def champion_vs_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_compare(_t(spark, data_dir, "model_versions"), _t(spark, data_dir, "champion_events"))


def champion_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.champion_history(_t(spark, data_dir, "champion_events"))


def retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_retention(_t(spark, data_dir, "model_versions"), _t(spark, data_dir, "champion_events"))


def top_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.importance_topk(_t(spark, data_dir, "model_weights"))


def newest_predictor_weights_vs_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.importance_compare(_t(spark, data_dir, "model_weights"), _t(spark, data_dir, "model_versions"))


def request_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.model_selection(_t(spark, data_dir, "api_requests"), _t(spark, data_dir, "model_versions"),
                               _t(spark, data_dir, "champion_events"))


def most_accurate_promoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after the CPU predictor with the smallest test error is made champion."""
    versions, events = _t(spark, data_dir, "model_versions"), _t(spark, data_dir, "champion_events")
    best = reg.most_accurate_version(versions)
    if best is not None:
        events = reg.promote_version(versions, events, "cpu_predictor", best)
    return reg.registry_state(versions, events).select("version_id", "model_type", "is_champion")


def champion_registered_anew(spark: SparkSession, data_dir: str, models_dir: str | None = None) -> DataFrame:
    """The registry after the weights of the champion CPU predictor are saved as a new model file and registered.

    The new version is created one second after the newest one and becomes champion. Its
    file is written below ``models_dir``, by default a new folder, and its ``model_path`` names it.
    """
    versions, events, weights = (_t(spark, data_dir, n) for n in ("model_versions", "champion_events", "model_weights"))
    champion = reg.champions(events).filter(F.col("model_type") == "cpu_predictor")
    own = reg.feature_weights(weights.join(champion.select("version_id"), "version_id", "left_semi")).orderBy("feature").collect()
    newest = versions.agg(F.max(F.unix_micros("created_at"))).first()[0] or 0
    created = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=newest + 1_000_000)
    path = f"{models_dir or new_folder(spark, 'models')}/cpu_predictor_{created:%Y%m%d_%H%M%S_%f}"
    text = json.dumps({r["feature"]: r["weight"] for r in own})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    stored = bytes(spark.read.format("binaryFile").load(f"{path}/*.txt").first()["content"])
    new = reg.registration_row(spark, "cpu_predictor", path, stored, created, "champion weights registered anew",
                               {"algorithm": "linear_regression", "feature_count": str(len(own))})
    return reg.registry_state(*reg.register_version(versions, events, new))
