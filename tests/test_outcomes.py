"""What became of forecasts and requests, against plain loops over the same tables."""

from datetime import datetime, timedelta
from math import ceil, isclose, isnan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hostlens.operators import incidents, outcomes
from hostlens.plans import stages
from hostlens.plans import outcomes as jobs
from hostlens.sources.tables import read_table

START = datetime(2026, 3, 2)


def minute(m):
    return START + timedelta(minutes=m)


@pytest.mark.parametrize("size", [1, 3, 100])
def test_overloads_and_their_warnings(spark, size):
    # Made-up usage: a run across slices, a null that ends one, a run at the end, and an agent without any.
    usage = {"a": [10, 81, 90, 96, 80, 85, None, 85, 99], "b": [80, 1]}
    clean = spark.createDataFrame([(a, minute(i), i + 1, None if v is None else float(v)) for a, vs in usage.items() for i, v in enumerate(vs)],
                                  "agent_id string, ts timestamp, _rank long, cpu_usage_percent double")
    served = [("a", 2, 0, 88.0), ("a", 2, 0, 88.0), ("a", 3, 1, 99.0), ("a", 3, 0, 80.0), ("a", 1, -2, float("nan")), ("a", 8, 6, 81.0), ("b", 0, -1, 99.0)]
    log = spark.createDataFrame([(a, minute(t), minute(s), p) for a, t, s, p in served],
                                "agent_id string, actual_ts timestamp, served_at timestamp, predicted_cpu double")
    got = [tuple(r) for r in incidents.overload_incidents(clean, log, rows_per_slice=size).orderBy("agent_id", "incident_no").collect()]
    assert got == [("a", 1, minute(1), minute(3), 3, 96.0, "critical", 2, minute(0), 60.0),
                   ("a", 2, minute(5), minute(5), 1, 85.0, "warning", 0, None, None),
                   ("a", 3, minute(7), minute(8), 2, 99.0, "critical", 1, minute(6), 60.0)]


def test_calibrated_half_widths_are_order_statistics(spark):
    rng = np.random.default_rng(3)
    check_from = minute(100)
    rows = [(f"v{v}", 6, minute(int(rng.integers(0, 130))), float(np.round(rng.normal(), 1))) for v, n in enumerate([400, 12, 9]) for _ in range(n)]
    rows += [("few", 1, minute(m), -2.0) for m in range(8)] + [("new", 1, minute(120), 4.0), ("v0", 6, minute(1), None), ("v0", 6, minute(1), float("nan"))]
    log = spark.createDataFrame(rows, "version_id string, horizon_steps int, actual_ts timestamp, residual double")
    versions = spark.createDataFrame([("v0", {"test_mae": "0.1"}), ("v1", {"test_mae": "n/a"})], "version_id string, metadata map<string,string>")
    got = outcomes.calibrated_intervals(log, versions, F.lit(check_from), stages.cut(spark)).collect()
    assert len(got) == 5
    for r in got:
        known = [(t, abs(e)) for v, _, t, e in rows if v == r["version_id"] and e is not None and not isnan(e)]
        past, later = sorted(e for t, e in known if t < check_from), [e for t, e in known if t >= check_from]
        k = ceil(9 * (len(past) + 1) / 10)
        width, usual = past[k - 1] if k <= len(past) else None, 2.0 if r["version_id"] == "v0" else 5.0

        def share(w):
            return sum(e <= w for e in later) / len(later) if later and w is not None else None
        assert (r["n_calibration"], r["n_check"], r["half_width"], r["default_half_width"]) == (len(past), len(later), width, usual)
        assert r["coverage"] == share(width) and r["default_coverage"] == share(usual)


def test_requests_are_traced_to_what_followed(spark, tiny_dir):
    requests, responses = (read_table(spark, tiny_dir, t).collect() for t in ("api_requests", "forecast_responses"))
    algorithm = {r["version_id"]: (r["metadata"] or {}).get("algorithm") for r in read_table(spark, tiny_dir, "model_versions").collect()}
    usage = {}
    for r in stages.clean_rows(spark, tiny_dir).select("agent_id", "ts", "cpu_usage_percent").orderBy("ts").collect():
        usage.setdefault(r["agent_id"], []).append((r["ts"], r["cpu_usage_percent"]))
    got = {r["request_id"]: r for r in jobs.traced_requests(spark, tiny_dir).collect()}
    asked = [q for q in requests if q["endpoint"] in ("predict_cpu", "predict_enhanced")]
    assert len(got) == len(asked) > 0
    for q in asked:
        mine = [r for r in responses if r["request_id"] == q["request_id"]]
        good = [r for r in mine if r["status"] == 200 and r["predicted_cpu"] is not None and not isnan(r["predicted_cpu"])]
        row = got[q["request_id"]]
        assert row["n_responses"] == len(mine)
        if not good:
            assert all(row[c] is None for c in ("response_seconds", "version_id", "predicted_cpu", "actual_ts", "actual", "within_interval"))
            continue
        answer = min(good, key=lambda r: (r["responded_at"], r["response_id"]))
        assert row["predicted_cpu"] == answer["predicted_cpu"] and row["version_id"] == answer["version_id"]
        assert isclose(row["response_seconds"], (answer["responded_at"] - q["requested_at"]).total_seconds(), abs_tol=1e-6)
        known = algorithm.get(answer["version_id"])
        assert row["as_requested"] == (None if q["model_type"] in (None, "auto") or known is None else known == q["model_type"])
        after = [] if answer["feature_ts"] is None else [
            u for u in usage.get(answer["agent_id"], []) if u[0] >= answer["feature_ts"] + timedelta(minutes=q["horizon_minutes"] or 10)]
        assert (row["actual_ts"], row["actual"]) == (after[0] if after else (None, None))
        if after and None not in (answer["lower"], answer["upper"]):
            assert row["within_interval"] == (answer["lower"] <= after[0][1] <= answer["upper"])


def test_explanations_add_up_to_the_output(spark):
    rows = spark.createDataFrame([("a", minute(0), 1.0, 10.0, [5.0]), ("a", minute(1), 3.0, float("inf"), None), ("b", minute(0), None, 2.0, [1.0, 2.0])],
                                 "agent_id string, ts timestamp, x double, y double, per_cpu array<double>")
    core, names = "cpu_core_0_usage_percent", ["cpu_core_0_usage_percent", "gone", "x", "y"]
    weights = spark.createDataFrame(
        [("m", None, "intercept", 1.0), ("m", None, "intercept", 2.0), ("m", "x", "coefficient", 2.0), ("m", "x", "coefficient", 1.0),
         ("m", "x", "coefficient", 1.0), ("m", "y", "coefficient", -1.0), ("m", core, "coefficient", 0.5), ("m", "gone", "coefficient", 9.0),
         ("other", "x", "importance", 1.0), ("short", "y", "coefficient", 1.0)], "version_id string, feature string, kind string, weight double")
    log = spark.createDataFrame([(1, "m", "a", minute(0)), (2, "m", "a", minute(1)), (3, "other", "a", minute(0)), (4, "m", "a", minute(9)), (5, "short", "b", minute(0))],
                                "forecast_id long, version_id string, agent_id string, feature_ts timestamp")
    got = {}
    for r in outcomes.explained_forecasts(log, rows, weights, names).orderBy("forecast_id", "rank").collect():
        got.setdefault(r["forecast_id"], []).append(r)
    mean = {"x": 4 / 3, "y": 4.0, core: 2.0, "gone": 0.0}
    coef = {"x": 3.0, "y": -1.0, core: 0.5, "gone": 9.0}
    assert sorted(got) == [1, 2, 5] and [r["feature"] for r in got[5]] == ["y"] and got[5][0]["base_value"] == 4.0
    for forecast, values in ((1, {"x": 1.0, "y": 10.0, core: 5.0, "gone": 0.0}), (2, {"x": 3.0, "y": 0.0, core: 0.0, "gone": 0.0})):
        want = sorted(((-abs(coef[f] * (v - mean[f])), f) for f, v in values.items()))
        assert [r["feature"] for r in got[forecast]] == [f for _, f in want] and [r["rank"] for r in got[forecast]] == [1, 2, 3, 4]
        for r in got[forecast]:
            assert r["value"] == values[r["feature"]] and isclose(r["base_value"], 3 + sum(coef[f] * mean[f] for f in coef))
            assert isclose(r["model_output"], 3 + sum(coef[f] * v for f, v in values.items()))
        assert isclose(got[forecast][0]["base_value"] + sum(r["contribution"] for r in got[forecast]), got[forecast][0]["model_output"])
