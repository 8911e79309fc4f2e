import math

from hostlens.sources.samples import ingest_samples
from hostlens.sources.tables import METRIC_SAMPLES


def _metrics(cpu=50.0, per_cpu=(40.0, 60.0), count=2, memory=None, disk=(1.0, 2.0), uptime=100.0, procs=10):
    mem = memory if memory is not None else (70.0, 512.0, 256.0, 100.0, None, None, None)
    return ((
        (cpu, list(per_cpu) if per_cpu is not None else None, count),
        mem,
        (disk[0], disk[1], 1, 2) if disk is not None else None,
        (1000.0, 2000.0, 1, 2, 0, 0, 0, 0),
        ("2026-03-02T00:00:00Z", "2026-03-01T00:00:00Z", uptime),
        (procs, 1, 1, 0, 0) if procs is not None else None,
    ),)


def test_defaults_rejects_and_copies(spark):
    # Made-up samples covering the edge cases of the ingest rules.
    rows = [
        (1, None, "ag-a", "2026-03-02T00:00:00Z", _metrics()),
        (1, None, "ag-a", "2026-03-02T00:00:00Z", _metrics()),                       # exact copy
        (2, None, "ag-a", "1772409610", _metrics(cpu=float("nan"))),                 # epoch text, NaN cpu
        (3, None, "ag-b", "2026-03-02T00:00:20", _metrics(
            memory=(None, None, None, None, 1024.0 ** 3, 256.0 * 1024 ** 2, None),
            per_cpu=None, count=None, disk=None, procs=None)),                        # bytes-only memory
        (4, None, "  ", "2026-03-02T00:00:30Z", _metrics()),                         # blank agent
        (5, None, "ag-c", "not a time", _metrics()),
        (6, None, "ag-c", "2026-03-02T00:00:40Z", None),
    ]
    raw = spark.createDataFrame(rows, METRIC_SAMPLES)
    acc, rej = ingest_samples(raw)
    got = {r["seq"]: r for r in acc.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["memory_available_mb"] == 512.0 / 1048576
    assert got[2]["cpu_usage_percent"] is None and math.isclose(got[2]["memory_usage_percent"], 70.0)
    b = got[3]
    assert b["memory_usage_percent"] == 75.0
    assert b["memory_available_mb"] == 256.0
    assert b["cpu_core_count"] == 1 and b["per_cpu"] == [] and b["disk_read_mbps"] == 0.0
    assert b["process_count"] == 0
    reasons = {r["seq"]: r["reason"] for r in rej.collect()}
    assert reasons == {4: "missing_agent_id", 5: "bad_timestamp", 6: "missing_metrics"}
