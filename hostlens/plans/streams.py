"""Streaming jobs run over the stored tables until every file is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.config import new_folder
from hostlens.operators import serving as sv
from hostlens.plans.stages import cut
from hostlens.sources.tables import read_table
from hostlens.streaming import jobs


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def streamed_post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = new_folder(spark, "stream")
    _run(jobs.start_post_ingest(jobs.table_stream(spark, data_dir, "metric_posts"), ws, f"{ws}/_ck"))
    return jobs.ingested_post_table(spark, ws)


def streamed_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = new_folder(spark, "stream")
    _run(jobs.start_latest_snapshot(jobs.table_stream(spark, data_dir, "metric_samples"), ws, f"{ws}/_ck"))
    return jobs.snapshot_table(spark, ws)


def streamed_agent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = new_folder(spark, "stream")
    _run(jobs.start_agent_features(jobs.table_stream(spark, data_dir, "metric_samples"), ws, f"{ws}/_ck"))
    return jobs.agent_feature_table(spark, ws)


def streamed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = read_table(spark, data_dir, "model_weights")
    vid = sv.champion_linear_version(weights, read_table(spark, data_dir, "model_versions"),
                                     read_table(spark, data_dir, "champion_events"))
    intercept, coefs = sv.version_weights(weights, vid) if vid else (0.0, {})
    ws = new_folder(spark, "stream")
    _run(jobs.start_scoring(jobs.table_stream(spark, data_dir, "metric_samples"), ws, f"{ws}/_ck",
                            vid, intercept, coefs, cut(spark)))
    return jobs.scored_table(spark, ws)


def streamed_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = new_folder(spark, "stream")
    _run(jobs.start_rollups(jobs.table_stream(spark, data_dir, "metric_samples"), ws, f"{ws}/_ck"))
    return jobs.rollup_table(spark, ws)
