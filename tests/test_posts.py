import json

from hostlens.sources.posts import envelope_unwrap, ingest_posts, validate_payload
from hostlens.sources.tables import METRIC_POSTS


def record(agent="ag-x", ts="2026-03-02T00:00:00Z", cpu=10.0, **system):
    sysd = {"cpu": {"usage_percent": cpu, "per_cpu": [cpu], "count": 1},
            "memory": {"usage_percent": 50.0, "available_mb": 1.0, "used_mb": 1.0, "free_mb": 1.0},
            "disk": {"read_mbps": 1.0, "write_mbps": 1.0}, "network": {"bytes_sent": 5.0, "bytes_recv": 6.0},
            "uptime": {"uptime": 9.0}, "processes": {"count": 3}}
    sysd.update(system)
    return {"agent_id": agent, "timestamp": ts, "metrics": {"system": sysd}}


def test_envelopes_and_strict_records(spark):
    # Made-up collector bodies, including invalid and oddly shaped ones.
    bodies = [
        (1, json.dumps(record())),
        (2, json.dumps({"data": [record(cpu=1.0), record(cpu="12.5")]})),
        (3, json.dumps({"telemetry": record()})),
        (4, json.dumps([record(), {"agent_id": 5, "timestamp": "x", "metrics": {}}])),
        (5, '{"agent_id": "ag-x", "timestamp": 1772409600, "metrics": {"system": {"memory": null}}}'),
        (6, '{"truncated": '),
        (7, "42"),
        (8, "[]"),
        (9, json.dumps({"status": "ok", "count": 1, "data": [record(cpu="x")]})),
        (10, json.dumps([1, record()])),
        (11, json.dumps(record()) + " xyz"),
        (12, json.dumps(record()) + "] xyz"),
        (13, json.dumps(record()) + "} xyz"),
        (14, json.dumps(record()) + "," + json.dumps(record())),
        (15, json.dumps([record(cpu="12d"), record(cpu="NaN"), record(cpu=" -1.5e1 ")])),
        (16, json.dumps(record(ts=100_000_000_000)) + "\n"),
        (17, ""),
    ]
    posts = spark.createDataFrame([(i, None, "application/json", "10.0.0.1", b) for i, b in bodies], METRIC_POSTS)
    shapes = {r["post_id"]: (r["shape"], r["n_records"]) for r in envelope_unwrap(posts).collect()}
    assert shapes[1] == ("object", 1) and shapes[2] == ("data", 2) and shapes[3] == ("telemetry", 1)
    assert shapes[4] == ("array", 2) and shapes[6] == ("invalid", 0) and shapes[7] == ("other", 0)
    assert shapes[8] == ("array", 0)

    acc, bad_rec, bad_body = ingest_posts(posts)
    accepted = {(r["post_id"], r["rec_index"]): r for r in acc.select("post_id", "rec_index", "cpu_usage_percent").collect()}
    assert set(accepted) == {(1, 0), (2, 0), (2, 1), (3, 0), (4, 0), (15, 2), (16, 0)}
    assert accepted[(2, 1)]["cpu_usage_percent"] == 12.5
    assert {(r["post_id"], r["rec_index"]) for r in bad_rec.collect()} == {(4, 1), (5, 0), (9, 0), (15, 0), (15, 1)}
    assert {r["post_id"] for r in bad_body.collect()} == {6, 7, 8, 10, 11, 12, 13, 14, 17}

    reasons = {(r["post_id"], r["rec_index"]): r["reason"] for r in validate_payload(posts).collect()}
    assert reasons[(1, 0)] is None
    assert reasons[(4, 1)] == "missing_system"
    assert reasons[(5, 0)] == "missing_system_field"
