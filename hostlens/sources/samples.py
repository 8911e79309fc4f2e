"""Ingest of landed metric samples.

A landed sample is a nested record (agent id, sample time text, metrics struct).
The ingest keeps exact copies once, rejects samples that cannot be placed in a
series, and flattens the rest into one row per sample with fixed defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions.timeparse import parse_sample_time

# Reject reasons, first matching rule wins.
MISSING_AGENT_ID = "missing_agent_id"
BAD_TIMESTAMP = "bad_timestamp"
MISSING_METRICS = "missing_metrics"

BYTES_PER_MB = 1048576.0

# Flat metric columns in table order (per_cpu is kept separately).
FLAT_METRICS = [
    "cpu_usage_percent", "cpu_core_count", "memory_usage_percent", "memory_available_mb",
    "memory_used_mb", "disk_read_mbps", "disk_write_mbps", "network_bytes_sent",
    "network_bytes_recv", "uptime_seconds", "process_count",
]
FLAT_COLUMNS = ["seq", "agent_id", "ts"] + FLAT_METRICS
INT_METRICS = {"cpu_core_count", "process_count"}


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def _leaf(c: Column, default: float = 0.0) -> Column:
    """A double leaf: NaN becomes null, an absent or null leaf takes the default."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.coalesce(c, F.lit(default)))


def memory_percent(mem: Column) -> Column:
    """usage_percent, else used share of total_bytes, else 0."""
    up = mem["usage_percent"]
    total = nan_to_null(mem["total_bytes"])
    avail = mem["available_bytes"]
    derived = (total - avail) / total * F.lit(100.0)
    return (F.when(up.isNotNull(), nan_to_null(up))
            .when(total.isNotNull() & avail.isNotNull() & (total > 0), nan_to_null(derived))
            .otherwise(F.lit(0.0)))


def memory_mb(mem: Column, name: str) -> Column:
    """The ``_mb`` value, else the ``_bytes`` value, else 0, divided by 1048576.

    The division applies to both forms, as the source service does.
    """
    raw = F.coalesce(mem[f"{name}_mb"], mem[f"{name}_bytes"])
    return F.coalesce(nan_to_null(raw) / F.lit(BYTES_PER_MB), F.when(raw.isNull(), F.lit(0.0)))


def flat_projection(system: Column) -> list[Column]:
    """Flat metric columns from a ``metrics.system`` struct."""
    cpu, mem = system["cpu"], system["memory"]
    disk, net = system["disk"], system["network"]
    return [
        _leaf(cpu["usage_percent"]).alias("cpu_usage_percent"),
        F.coalesce(cpu["count"], F.lit(1)).cast("int").alias("cpu_core_count"),
        memory_percent(mem).alias("memory_usage_percent"),
        memory_mb(mem, "available").alias("memory_available_mb"),
        memory_mb(mem, "used").alias("memory_used_mb"),
        _leaf(disk["read_mbps"]).alias("disk_read_mbps"),
        _leaf(disk["write_mbps"]).alias("disk_write_mbps"),
        _leaf(net["bytes_sent"]).alias("network_bytes_sent"),
        _leaf(net["bytes_recv"]).alias("network_bytes_recv"),
        _leaf(system["uptime"]["uptime"]).alias("uptime_seconds"),
        F.coalesce(system["processes"]["count"], F.lit(0)).cast("int").alias("process_count"),
    ]


def reject_reason(agent_id: Column, ts: Column, metrics: Column) -> Column:
    return (F.when(agent_id.isNull() | (F.trim(agent_id) == ""), F.lit(MISSING_AGENT_ID))
            .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
            .when(metrics.isNull(), F.lit(MISSING_METRICS)))


def checked_samples(raw: DataFrame) -> DataFrame:
    """Landed samples with parsed time ``ts`` and reject ``reason`` (copies still present)."""
    parsed = raw.withColumn("ts", parse_sample_time(F.col("timestamp")))
    return parsed.withColumn("reason", reject_reason(F.col("agent_id"), F.col("ts"), F.col("metrics")))


def accepted_flat(checked: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Flat rows of accepted samples, then per_cpu and the landing time.

    Copies of a sample are equal in every column, so their flat rows are equal too
    and a hash ``distinct`` over the flat columns keeps each sample once, without
    sorting the nested records. Streams pass ``drop_copies=False`` and skip copies
    in their own state.
    """
    system = F.col("metrics.system")
    per_cpu = F.coalesce(system["cpu"]["per_cpu"], F.array().cast("array<double>"))
    flat = (checked.filter(F.col("reason").isNull())
            .select(F.col("sample_seq").alias("seq"), "agent_id", "ts",
                    *flat_projection(system), per_cpu.alias("per_cpu"), "received_at"))
    return flat.distinct() if drop_copies else flat


def quarantined(checked: DataFrame) -> DataFrame:
    """Rejected samples with their reason, as stored, each sample once."""
    return (checked.filter(F.col("reason").isNotNull())
            .select(F.col("sample_seq").alias("seq"), "received_at", "agent_id", "timestamp", "reason")
            .distinct())


def sample_outcomes(checked: DataFrame) -> DataFrame:
    """(seq, outcome) per distinct sample: its reject reason or 'accepted'."""
    return checked.select(F.col("sample_seq").alias("seq"),
                          F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome")).distinct()


def ingest_samples(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted flat rows, rejected samples with reason), each sample once."""
    checked = checked_samples(raw)
    return accepted_flat(checked), quarantined(checked)
