"""Reports over the telemetry, served forecasts and the registry, each worked out again in plain Python."""

import math
from collections import Counter, defaultdict
from datetime import timezone
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean, median, stdev

import numpy as np
import pytest
from pyspark.sql import types as T

from hostlens.operators.training import TRAINING_FEATURES
from hostlens.plans import learning, registry, serving, stages, telemetry
from hostlens.sources.samples import FLAT_COLUMNS
from hostlens.sources.tables import read_table


@pytest.fixture(scope="module")
def clean(spark, tiny_dir):
    """Clean rows per agent in the order of their times."""
    series = defaultdict(list)
    for r in sorted(stages.clean_rows(spark, tiny_dir).collect(), key=lambda r: (r["ts"], r["seq"])):
        series[r["agent_id"]].append(r)
    return series


@pytest.fixture(scope="module")
def flat(spark, tiny_dir):
    return stages.flat_rows(spark, tiny_dir).collect()


@pytest.fixture(scope="module")
def features(spark, tiny_dir):
    return {r["seq"]: r for r in stages.feature_rows(spark, tiny_dir).collect()}


def by(df, *keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}
    assert len(found) == len(rows)
    return found


def same(a, b):
    return a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def rate_text(v):
    if v is None:
        return None
    for size, unit in ((1e9, "GB"), (1e6, "MB"), (1e3, "KB")):
        if v >= size:
            return f"{Decimal(repr(v / size)).quantize(Decimal('0.01'), ROUND_HALF_UP)} {unit}"
    return f"{Decimal(repr(v)).quantize(Decimal(1), ROUND_HALF_UP)} B"


def level_of(cpu):
    return None if cpu is None else "critical" if cpu > 95 else "warning" if cpu > 80 else "ok"


def finite(v):
    return float(v) if v is not None and math.isfinite(v) else None


def test_latest_rows_and_snapshots(spark, tiny_dir, clean):
    latest, snapshots = by(telemetry.latest_clean_rows(spark, tiny_dir), "agent_id"), by(telemetry.agent_snapshots(spark, tiny_dir), "agent_id")
    assert set(latest) == set(snapshots) == set(clean)
    for agent, rows in clean.items():
        last, s = rows[-1], snapshots[agent]
        assert latest[agent]["seq"] == last["seq"]
        assert (s["ts"], s["cpu"], s["memory"], s["process_count"]) == (last["ts"], last["cpu_usage_percent"], last["memory_usage_percent"], last["process_count"])
        assert same(s["disk_total_mbps"], last["disk_read_mbps"] + last["disk_write_mbps"])
        assert same(s["network_total"], last["network_bytes_sent"] + last["network_bytes_recv"])
        assert same(s["uptime_hours"], last["uptime_seconds"] / 3600) and s["capacity"] == level_of(s["cpu"])
        assert (s["sent_text"], s["recv_text"]) == (rate_text(last["network_bytes_sent"]), rate_text(last["network_bytes_recv"]))


def test_recent_rows_and_sparklines(spark, tiny_dir, clean):
    recent, lines = by(telemetry.recent_history(spark, tiny_dir), "agent_id", "rank"), by(telemetry.cpu_sparklines(spark, tiny_dir), "agent_id", "position")
    assert len(recent) == sum(min(50, len(rows)) for rows in clean.values())
    assert len(lines) == sum(min(10, len(rows)) for rows in clean.values() if len(rows) >= 5)
    for agent, rows in clean.items():
        for rank, r in enumerate(rows[::-1][:50], 1):
            assert recent[agent, rank]["seq"] == r["seq"]
        tail = rows[-10:] if len(rows) >= 5 else []
        cpus = [r["cpu_usage_percent"] for r in tail if r["cpu_usage_percent"] is not None]
        for position, r in enumerate(tail, 1):
            cpu, spread = r["cpu_usage_percent"], (max(cpus) - min(cpus)) or 1
            assert lines[agent, position]["seq"] == r["seq"]
            assert lines[agent, position]["level"] == (None if cpu is None else min(7, math.floor((cpu - min(cpus)) / spread * 8)))


def test_rate_texts_of_every_row(spark, tiny_dir, clean):
    got = by(telemetry.network_rate_texts(spark, tiny_dir), "seq")
    want = {r["seq"]: (rate_text(r["network_bytes_sent"]), rate_text(r["network_bytes_recv"])) for rows in clean.values() for r in rows}
    assert {k: (r["sent_text"], r["recv_text"]) for k, r in got.items()} == want


def test_alerts_and_hourly_load(spark, tiny_dir, clean):
    alerts, hours = by(telemetry.capacity_alerts(spark, tiny_dir), "agent_id"), by(telemetry.hourly_load_profile(spark, tiny_dir), "agent_id", "hour_of_day")
    want = defaultdict(list)
    for agent, rows in clean.items():
        levels = Counter(level_of(r["cpu_usage_percent"]) for r in rows)
        critical = [r["ts"] for r in rows if level_of(r["cpu_usage_percent"]) == "critical"]
        a = alerts[agent]
        assert (a["n_rows"], a["n_warning"], a["n_critical"], a["last_critical_ts"]) == (
            len(rows), levels["warning"], levels["critical"], max(critical, default=None))
        for r in rows:
            want[agent, r["ts"].astimezone(timezone.utc).hour].append(r)
    assert set(hours) == set(want)
    for key, rows in want.items():
        cpus = [r["cpu_usage_percent"] for r in rows]
        assert hours[key]["n"] == len(rows) and same(hours[key]["avg_cpu"], mean(cpus)) and hours[key]["max_cpu"] == max(cpus)
        assert same(hours[key]["avg_memory"], mean(r["memory_usage_percent"] for r in rows))


def test_usage_description_of_each_agent(spark, tiny_dir, clean):
    got = by(telemetry.agent_usage_description(spark, tiny_dir), "agent_id", "metric")
    assert len(got) == 2 * len(clean)
    for (agent, metric), r in got.items():
        values = [x[metric] for x in clean[agent] if x[metric] is not None]
        assert (r["count"], r["min"], r["max"]) == (len(values), min(values), max(values))
        assert same(r["mean"], mean(values)) and same(r["p50"], median(values)) and same(r["std"], stdev(values) if len(values) > 1 else None)


def test_profile_completeness_and_cores_of_flat_rows(spark, tiny_dir, flat):
    profile = telemetry.flat_profile(spark, tiny_dir).collect()[0]
    assert (profile["n_rows"], profile["n_agents"]) == (len(flat), len({r["agent_id"] for r in flat}))
    assert (profile["min_ts"], profile["max_ts"]) == (min(r["ts"] for r in flat), max(r["ts"] for r in flat))
    complete = defaultdict(list)
    for r in flat:
        whole = all(r[c] is not None for c in FLAT_COLUMNS)
        complete[r["agent_id"]].append(whole)
        complete[None].append(whole)
    got = by(telemetry.flat_completeness(spark, tiny_dir), "agent_id")
    assert {a: (r["n_rows"], r["n_complete"]) for a, r in got.items()} == {a: (len(v), sum(v)) for a, v in complete.items()}
    assert all(same(r["completeness_pct"], 100 * r["n_complete"] / r["n_rows"]) for r in got.values())
    cores = by(telemetry.per_core_usage(spark, tiny_dir), "seq", "core")
    assert {k: r["usage"] for k, r in cores.items()} == {(r["seq"], i): u for r in flat for i, u in enumerate(r["per_cpu"] or [])}


def test_missing_values_and_copies_of_raw_samples(spark, tiny_dir):
    samples = read_table(spark, tiny_dir, "metric_samples")
    rows, nulls, nans = samples.collect(), Counter(), Counter()

    def leaves(kind, path=()):
        for f in kind.fields:
            yield from leaves(f.dataType, (*path, f.name)) if isinstance(f.dataType, T.StructType) else [(*path, f.name)]

    paths = list(leaves(samples.schema))
    for row in rows:
        for path in paths:
            value = row
            for name in path:
                value = None if value is None else value[name]
            nulls[".".join(path)] += value is None
            nans[".".join(path)] += isinstance(value, float) and math.isnan(value)
    got = {r["field"]: r for r in telemetry.raw_missing_values(spark, tiny_dir).collect()}
    for path in map(".".join, paths):
        assert (got[path]["n_rows"], got[path]["n_null"], got[path]["n_nan"]) == (len(rows), nulls[path], nans[path]), path
    distinct = {str(r): r for r in rows}.values()
    times = [(r["agent_id"], r["timestamp"]) for r in distinct if r["agent_id"] is not None and r["timestamp"] is not None]
    copies = telemetry.repeated_samples(spark, tiny_dir).collect()[0]
    assert tuple(copies) == (len(rows), len(distinct), len(rows) - len(distinct), len(times) - len(set(times)))


def test_reigns_and_models_chosen_for_requests(spark, tiny_dir):
    versions, events, requests = (read_table(spark, tiny_dir, t).collect() for t in ("model_versions", "champion_events", "api_requests"))
    reigns = by(registry.champion_reigns(spark, tiny_dir), "event_id")
    assert len(reigns) == len(events)
    for e in events:
        later = [(x["promoted_at"], x["event_id"]) for x in events if x["model_type"] == e["model_type"] and (x["promoted_at"], x["event_id"]) > (e["promoted_at"], e["event_id"])]
        end = min(later)[0] if later else None
        assert (reigns[e["event_id"]]["from_ts"], reigns[e["event_id"]]["to_ts"]) == (e["promoted_at"], end)
        assert same(reigns[e["event_id"]]["seconds"], (end - e["promoted_at"]).total_seconds() if end else None)
    chosen = by(registry.request_model_choice(spark, tiny_dir), "request_id")
    asked = [q for q in requests if q["endpoint"] == "predict_enhanced"]
    assert len(chosen) == len(asked) > 0
    for q in asked:
        at, wanted = q["requested_at"], q["model_type"]
        visible = [v for v in versions if v["model_type"] == "cpu_predictor" and v["created_at"] <= at
                   and wanted in ("linear_regression", "ridge", "lasso", "random_forest") and (v["metadata"] or {}).get("algorithm") == wanted]
        champion = max(((e["promoted_at"], e["event_id"], e["version_id"]) for e in events if e["model_type"] == "cpu_predictor" and e["promoted_at"] <= at), default=(None,) * 3)[2]
        want = (max((v["created_at"], v["version_id"]) for v in visible)[1], False) if visible else (champion, wanted not in (None, "auto"))
        assert (chosen[q["request_id"]]["version_id"], chosen[q["request_id"]]["fallback"]) == want


def test_top_weights_of_each_version(spark, tiny_dir):
    weights = defaultdict(set)
    for w in read_table(spark, tiny_dir, "model_weights").collect():
        if w["kind"] in ("coefficient", "importance"):
            weights[w["version_id"]].add((-abs(w["weight"]), w["feature"], w["weight"]))
    got = by(registry.top_weights(spark, tiny_dir), "version_id", "rank")
    want = {(v, i): (f, x) for v, ws in weights.items() for i, (_, f, x) in enumerate(sorted(ws)[:10], 1)}
    assert {k: (r["feature"], r["weight"]) for k, r in got.items()} == want


def test_newest_predictor_scores_every_row(spark, tiny_dir, features, flat):
    weights = read_table(spark, tiny_dir, "model_weights").collect()
    linear = {w["version_id"] for w in weights if w["kind"] == "coefficient"}
    newest = max((v["created_at"], v["version_id"]) for v in read_table(spark, tiny_dir, "model_versions").collect()
                 if v["model_type"] == "cpu_predictor" and v["version_id"] in linear)[1]
    own = [w for w in weights if w["version_id"] == newest]
    cores = {r["seq"]: r["per_cpu"] or [] for r in flat}
    got = by(serving.newest_linear_predictions(spark, tiny_dir), "seq")
    assert set(got) == set(features)
    for seq, row in features.items():
        values = row.asDict() | {f"cpu_core_{i}_usage_percent": u for i, u in enumerate(cores[seq])}
        terms = [w["weight"] * (1 if w["kind"] == "intercept" else finite(values.get(w["feature"])) or 0) for w in own]
        assert got[seq]["version_id"] == newest and math.isclose(got[seq]["prediction"], math.fsum(terms), rel_tol=1e-9, abs_tol=1e-9 * max(map(abs, terms)))


def test_deviations_and_correlations_of_features(spark, tiny_dir, features):
    table = np.array([[np.nan if finite(r[f]) is None else finite(r[f]) for f in TRAINING_FEATURES] for r in features.values()])
    spread = np.nanstd(table, axis=0)
    deviation = abs(table - np.nanmean(table, axis=0)) / np.where(spread == 0, 1, spread)
    got = by(learning.deviation_explanations(spark, tiny_dir), "seq", "rank")
    for seq, row in zip(features, deviation):
        for rank, d in enumerate(sorted(row[~np.isnan(row)], reverse=True)[:5], 1):
            r = got[seq, rank]
            assert math.isclose(r["deviation"], d, rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(r["deviation"], row[TRAINING_FEATURES.index(r["feature"])], rel_tol=1e-6, abs_tol=1e-9)
    widest = sorted(range(len(spread)), key=lambda i: (-spread[i], TRAINING_FEATURES[i]))[:15]
    pairs = by(learning.feature_correlations(spark, tiny_dir), "f1", "f2")
    assert len(pairs) == 15 * 15
    for i in widest:
        for j in widest:
            both = ~np.isnan(table[:, i]) & ~np.isnan(table[:, j])
            r = pairs[TRAINING_FEATURES[i], TRAINING_FEATURES[j]]["r"]
            assert math.isclose(r, np.corrcoef(table[both, i], table[both, j])[0, 1], rel_tol=1e-6, abs_tol=1e-9)


def test_target_mean_and_median(spark, tiny_dir, clean):
    targets = [r["cpu_usage_percent"] for rows in clean.values() for r in rows[6:]]
    r = learning.target_summary(spark, tiny_dir).collect()[0]
    assert r["n"] == len(targets) and same(r["mean"], mean(targets)) and same(r["median"], median(targets))
