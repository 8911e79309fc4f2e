"""Clean telemetry written back as nested records in JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions.timeparse import iso_utc_text


def telemetry_json(clean: DataFrame) -> DataFrame:
    """(seq, json) with the nested record of each clean row; nulls are kept as JSON null."""
    c = F.col
    system = F.struct(
        F.struct(c("cpu_usage_percent").alias("usage_percent"), c("cpu_core_count").alias("count")).alias("cpu"),
        F.struct(c("memory_usage_percent").alias("usage_percent"),
                 c("memory_available_mb").alias("available_mb"), c("memory_used_mb").alias("used_mb")).alias("memory"),
        F.struct(c("disk_read_mbps").alias("read_mbps"), c("disk_write_mbps").alias("write_mbps")).alias("disk"),
        F.struct(c("network_bytes_sent").alias("bytes_sent"), c("network_bytes_recv").alias("bytes_recv")).alias("network"),
        F.struct(c("uptime_seconds").alias("uptime")).alias("uptime"),
        F.struct(c("process_count").alias("count")).alias("processes"))
    record = F.struct(c("agent_id"), iso_utc_text(c("ts")).alias("timestamp"),
                      F.struct(system.alias("system")).alias("metrics"))
    return clean.select("seq", F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(clean: DataFrame, path: str) -> None:
    """Write the records as JSON-lines files."""
    telemetry_json(clean).select(F.col("json").alias("value")).write.mode("overwrite").text(path)
