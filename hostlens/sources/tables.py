"""Declared schemas and readers for the stored tables.

Every reader takes the folder that holds the tables; nothing here names a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CPU = T.StructType([
    T.StructField("usage_percent", T.DoubleType()),
    T.StructField("per_cpu", T.ArrayType(T.DoubleType())),
    T.StructField("count", T.IntegerType()),
])
MEMORY = T.StructType([T.StructField(n, T.DoubleType()) for n in (
    "usage_percent", "available_mb", "used_mb", "free_mb",
    "total_bytes", "available_bytes", "used_bytes")])
DISK = T.StructType([
    T.StructField("read_mbps", T.DoubleType()),
    T.StructField("write_mbps", T.DoubleType()),
    T.StructField("read_count", T.IntegerType()),
    T.StructField("write_count", T.IntegerType()),
])
NETWORK = T.StructType(
    [T.StructField("bytes_sent", T.DoubleType()), T.StructField("bytes_recv", T.DoubleType())]
    + [T.StructField(n, T.IntegerType()) for n in (
        "packets_sent", "packets_recv", "errin", "errout", "dropin", "dropout")])
UPTIME = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("boot_time", T.StringType()),
    T.StructField("uptime", T.DoubleType()),
])
PROCESSES = T.StructType([T.StructField(n, T.IntegerType()) for n in (
    "count", "running", "sleeping", "zombie", "stopped")])
SYSTEM = T.StructType([
    T.StructField("cpu", CPU), T.StructField("memory", MEMORY), T.StructField("disk", DISK),
    T.StructField("network", NETWORK), T.StructField("uptime", UPTIME),
    T.StructField("processes", PROCESSES),
])
METRICS = T.StructType([T.StructField("system", SYSTEM)])

METRIC_SAMPLES = T.StructType([
    T.StructField("sample_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("agent_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("metrics", METRICS),
])

METRIC_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("source_addr", T.StringType()),
    T.StructField("body", T.StringType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("agent_ids", T.ArrayType(T.StringType())),
    T.StructField("lookback_minutes", T.IntegerType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("metrics", T.ArrayType(T.StringType())),
    T.StructField("model_type", T.StringType()),
    T.StructField("sensitivity", T.StringType()),
    T.StructField("horizon_minutes", T.IntegerType()),
    T.StructField("lookback_points", T.IntegerType()),
])

FORECAST_LOG = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("served_at", T.TimestampType()),
    T.StructField("agent_id", T.StringType()),
    T.StructField("feature_ts", T.TimestampType()),
    T.StructField("horizon_steps", T.IntegerType()),
    T.StructField("version_id", T.StringType()),
    T.StructField("predicted_cpu", T.DoubleType()),
])

FORECAST_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("responded_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("agent_id", T.StringType()),
    T.StructField("feature_ts", T.TimestampType()),
    T.StructField("version_id", T.StringType()),
    T.StructField("predicted_cpu", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
])

UPTIME_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("agent_id", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("uptime_seconds", T.DoubleType()),
])

MODEL_VERSIONS = T.StructType([
    T.StructField("version_id", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("original_path", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("model_hash", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("description", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])

CHAMPION_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("version_id", T.StringType()),
    T.StructField("promoted_at", T.TimestampType()),
])

MODEL_WEIGHTS = T.StructType([
    T.StructField("version_id", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "metric_samples": METRIC_SAMPLES,
    "metric_posts": METRIC_POSTS,
    "api_requests": API_REQUESTS,
    "forecast_log": FORECAST_LOG,
    "forecast_responses": FORECAST_RESPONSES,
    "uptime_reports": UPTIME_REPORTS,
    "model_versions": MODEL_VERSIONS,
    "champion_events": CHAMPION_EVENTS,
    "model_weights": MODEL_WEIGHTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table through its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
