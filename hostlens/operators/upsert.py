"""Idempotent merge of newly landed samples into the flat telemetry table.

The table keeps one row per (agent_id, ts): the sample with the smallest seq.
Merging is a union with the existing rows followed by a keyed ``min_by``
aggregate, so rerunning a slice, or merging in several slices, gives the same
table; the aggregate combines map-side, so a hot agent is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPSERT_COLUMNS = ["agent_id", "ts", "seq", "cpu_usage_percent", "memory_usage_percent",
                  "disk_read_mbps", "disk_write_mbps", "network_bytes_sent", "network_bytes_recv",
                  "uptime_seconds", "process_count"]


def flat_snapshot(flat: DataFrame) -> DataFrame:
    """One row per (agent_id, ts) with the smallest seq."""
    values = [c for c in UPSERT_COLUMNS if c not in ("agent_id", "ts")]
    return (flat.groupBy("agent_id", "ts")
            .agg(F.min_by(F.struct(*values), F.col("seq")).alias("_r"))
            .select("agent_id", "ts", "_r.*"))


def merge_flat(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    return flat_snapshot(existing.select(*UPSERT_COLUMNS).unionByName(new_rows.select(*UPSERT_COLUMNS)))
