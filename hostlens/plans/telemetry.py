"""Telemetry jobs from the stored tables: each function takes the session and the
folder holding the tables, and returns the job's result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import clean as clean_ops
from hostlens.operators import dashboard, profile, uptime
from hostlens.operators.features import FEATURE_COLUMNS, SOURCES, block_ema
from hostlens.operators.series import BLOCK, OWN, RANK, halo_blocks, ranked_series
from hostlens.plans import stages
from hostlens.sources import posts as post_ops
from hostlens.sources.samples import FLAT_COLUMNS, checked_samples, quarantined, sample_outcomes
from hostlens.sources.tables import read_table

FLAT_WITH_CORES = FLAT_COLUMNS + ["per_cpu"]


def ingested_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted samples as flat rows (one per sample_seq), per-core array last."""
    return stages.flat_rows(spark, data_dir).select(*FLAT_WITH_CORES)


def rejected_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined(checked_samples(read_table(spark, data_dir, "metric_samples")))


def cleaned_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.clean_rows(spark, data_dir).select(*FLAT_COLUMNS)


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.feature_rows(spark, data_dir).select(*FEATURE_COLUMNS)


def latest_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.latest_per_agent(stages.clean_rows(spark, data_dir).select(*dashboard.LATEST_COLUMNS))


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.recent_n(stages.clean_rows(spark, data_dir), 50)


def cpu_sparklines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sparkline_levels(stages.clean_rows(spark, data_dir))


def network_rate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.format_bytes(stages.clean_rows(spark, data_dir))


def agent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_snapshot(stages.clean_rows(spark, data_dir))


def capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.capacity_alert(stages.clean_rows(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hourly_profile(stages.clean_rows(spark, data_dir))


def metric_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(stages.clean_rows(spark, data_dir))


def approximate_metric_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(stages.clean_rows(spark, data_dir), approx=True)


def agent_usage_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_by_agent(stages.clean_rows(spark, data_dir), cut=stages.cut(spark))


def cpu_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(stages.clean_rows(spark, data_dir), "cpu_usage_percent", 50)


def flat_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.completeness(ingested_samples(spark, data_dir))


def flat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.data_profile(ingested_samples(spark, data_dir))


def raw_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_values(read_table(spark, data_dir, "metric_samples"))


def repeated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_count(read_table(spark, data_dir, "metric_samples"))


def clipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.clip_report(stages.flat_rows(spark, data_dir))


def repeated_timestamps_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.removed_repeats(stages.flat_rows(spark, data_dir))


def per_core_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the per-core columns: (seq, core, usage) per array position."""
    return ingested_samples(spark, data_dir).select(
        "seq", F.posexplode("per_cpu").alias("core", "usage")).withColumn("core", F.col("core").cast("int"))


def clean_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    from hostlens.sources.json_lines import telemetry_json
    return telemetry_json(cleaned_telemetry(spark, data_dir))


def post_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_ops.envelope_unwrap(read_table(spark, data_dir, "metric_posts"))


def post_payload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_ops.validate_payload(read_table(spark, data_dir, "metric_posts"))


def ingested_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _, _ = post_ops.ingest_posts(read_table(spark, data_dir, "metric_posts"))
    return accepted


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected counts per source and reason for both ingest jobs."""
    checked = checked_samples(read_table(spark, data_dir, "metric_samples"))
    samples = (sample_outcomes(checked).groupBy(F.col("outcome").alias("reason"))
               .agg(F.count(F.lit(1)).alias("n")).withColumn("source", F.lit("samples")))
    accepted, bad_records, bad_bodies = post_ops.ingest_posts(read_table(spark, data_dir, "metric_posts"))
    posts = (accepted.select(F.lit("accepted").alias("reason"))
             .unionByName(bad_records.select("reason")).unionByName(bad_bodies.select("reason"))
             .groupBy("reason").agg(F.count(F.lit(1)).alias("n")).withColumn("source", F.lit("posts")))
    return samples.unionByName(posts).select("source", "reason", "n")


def global_series(spark: SparkSession, data_dir: str, rows_per_slice: int | None = None,
                  rows_per_block: int = 2048) -> DataFrame:
    """Lag 12, rolling deviation 12 and EMA 12 of CPU over all agents as one series.

    The single series is ranked through time slices and windowed in blocks of
    ranks with a halo, so no task holds the whole series.
    """
    from hostlens.config import ROWS_PER_SLICE, ema_horizon
    clean = cleaned_telemetry(spark, data_dir).select("seq", "ts", "cpu_usage_percent")
    ranked = ranked_series(clean, [], "ts", ["ts", "seq"], rows_per_slice or ROWS_PER_SLICE)
    horizon = ema_horizon()
    blocks = halo_blocks(ranked, rows_per_block, back=horizon)
    from pyspark.sql import Window
    w = Window.partitionBy(BLOCK).orderBy(RANK)
    x = F.col(SOURCES["cpu"])
    origin = F.col(BLOCK) * F.lit(rows_per_block) - F.lit(horizon)
    return (blocks.select(
        "seq", "ts", "cpu_usage_percent", OWN,
        F.lag(x, 12).over(w).alias("cpu_lag_12"),
        F.stddev_samp(x).over(w.rowsBetween(-11, 0)).alias("cpu_rolling_std_12"),
        block_ema(x, w, F.col(RANK), origin).alias("cpu_ema_12"))
        .filter(F.col(OWN)).drop(OWN))


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of a UTC 'YYYY-MM-DD HH:MM:SS' text."""
    from datetime import datetime, timezone
    dt = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * 1_000_000 + dt.microsecond


def agent_reboots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restarts seen in the samples' uptimes and in the watchdogs' reports, each source on its own."""
    samples = uptime.sample_readings(checked_samples(read_table(spark, data_dir, "metric_samples")))
    return uptime.reboots(samples.unionByName(uptime.report_readings(read_table(spark, data_dir, "uptime_reports"))))


def exhaustion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return uptime.exhaustion(stages.clean_rows(spark, data_dir))


def merged_flat(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-06 00:00:00") -> DataFrame:
    """Existing flat table (samples received before the cutoff) merged with the rest."""
    from hostlens.operators.upsert import merge_flat, flat_snapshot
    flat = stages.flat_rows(spark, data_dir)
    cut_ts = F.timestamp_micros(F.lit(utc_micros(cutoff)))
    existing = flat_snapshot(flat.filter(F.col("received_at") < cut_ts))
    return merge_flat(existing, flat.filter(F.col("received_at") >= cut_ts))


def first_landed_samples(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n landed samples by landing sequence, as stored."""
    from hostlens.sources.json_source import sample_head
    return sample_head(read_table(spark, data_dir, "metric_samples"), n)
