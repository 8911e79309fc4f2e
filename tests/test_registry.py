from datetime import datetime, timedelta

import pytest

from hostlens.operators import registry as reg
from hostlens.sources.tables import CHAMPION_EVENTS, MODEL_VERSIONS


def _versions(spark, n, model_type="cpu_predictor"):
    # Made-up registry rows for the test: hourly versions with ids built from their times.
    t0 = datetime(2026, 2, 1)
    rows = []
    for i in range(n):
        t = t0 + timedelta(hours=i)
        vid = f"{model_type}_{t.strftime('%Y%m%d_%H%M%S_%f')}"
        rows.append((vid, model_type, f"m/{vid}", f"o/{vid}", 100 + i, f"h{i}", t, None,
                     {"algorithm": "ridge", "test_mae": "n/a" if i == 0 else str(1.0 + i)}))
    return spark.createDataFrame(rows, MODEL_VERSIONS), rows


def test_retention_keeps_champion_and_newest(spark):
    versions, rows = _versions(spark, 7)
    oldest = rows[0][0]
    events = spark.createDataFrame([(1, "cpu_predictor", rows[6][0], rows[6][6]),
                                    (2, "cpu_predictor", oldest, rows[6][6] + timedelta(hours=1))], CHAMPION_EVENTS)
    plan = {r["version_id"]: r["action"] for r in reg.registry_retention(versions, events, 5).collect()}
    assert plan[oldest] == "keep"
    assert sum(a == "keep" for a in plan.values()) == 5
    assert plan[rows[1][0]] == "delete" and plan[rows[2][0]] == "delete"
    listing = {r["version_id"]: r for r in reg.registry_list(versions, events).collect()}
    assert listing[rows[6][0]]["position"] == 1 and listing[oldest]["is_champion"]
    assert all(r["id_matches"] for r in listing.values())
    cmp = reg.registry_compare(versions, events).first()
    assert cmp["v1"] == oldest and cmp["v2"] == rows[6][0] and cmp["mae_diff"] is None
    assert cmp["seconds_apart"] == 6 * 3600.0


def test_register_rejects_unknown_type_and_promotes(spark):
    versions, rows = _versions(spark, 2)
    events = spark.createDataFrame([(1, "cpu_predictor", rows[0][0], rows[0][6])], CHAMPION_EVENTS)
    with pytest.raises(ValueError):
        reg.registration_row(spark, "other", "p", b"x", datetime(2026, 3, 1), None, {})
    new = reg.registration_row(spark, "isolation_forest", "p", b"abc", datetime(2026, 3, 1), None, {})
    v2, e2 = reg.register_version(versions, events, new)
    state = {r["version_id"]: r for r in reg.registry_state(v2, e2).collect()}
    vid = "isolation_forest_20260301_000000_000000"
    assert state[vid]["is_champion"] and state[vid]["file_size"] == 3
    assert state[vid]["model_hash"] == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    with pytest.raises(ValueError):
        reg.register_version(v2, e2, new)


def test_most_accurate_version_becomes_champion(spark, tiny_dir):
    from hostlens.plans import registry
    from hostlens.sources.tables import read_table
    rows = read_table(spark, tiny_dir, "model_versions").where("model_type = 'cpu_predictor'").collect()

    def error(r):
        try:
            return float(r["metadata"]["test_mae"])
        except (KeyError, TypeError, ValueError):
            return float("inf")
    least = min(map(error, rows))
    champion = registry.most_accurate_promoted(spark, tiny_dir).where("is_champion and model_type = 'cpu_predictor'").collect()
    assert len(champion) == 1
    assert champion[0]["version_id"] in {r["version_id"] for r in rows if error(r) == least}


def test_a_weight_stored_twice_takes_one_rank(spark):
    from datetime import datetime
    # made-up weights: each feature of both versions is stored twice, one of them with another value
    weights = [(v, f"f{i}", "coefficient", float(w)) for v, sign in (("new", 1), ("old", -1)) for i in range(12) for w in (sign * i, sign * i)]
    weights += [("new", "f3", "coefficient", -20.0), ("new", None, "intercept", 99.0)]
    table = spark.createDataFrame(weights, "version_id string, feature string, kind string, weight double")
    versions = spark.createDataFrame([("new", "cpu_predictor", datetime(2026, 2, 1)), ("old", "cpu_predictor", datetime(2026, 1, 1))],
                                     "version_id string, model_type string, created_at timestamp")
    want = [("f3", -20.0), *((f"f{i}", float(i)) for i in (11, 10, 9, 8, 7, 6, 5, 4, 2))]
    top = reg.importance_topk(table).filter("version_id = 'new'").orderBy("rank").collect()
    assert [(r["rank"], r["feature"], r["weight"]) for r in top] == [(i, *w) for i, w in enumerate(want, 1)]
    pairs = reg.importance_compare(table, versions).orderBy("rank").collect()
    assert [(r["feature"], r["weight_b"]) for r in pairs] == [(f, -float(f[1:])) for f, _ in want]


def test_metadata_text_that_is_no_number(spark):
    row = spark.createDataFrame([({"a": "NaN", "b": "12d", "c": " 1.5e1 ", "d": "-.5", "e": "n/a"},)], "m map<string,string>")
    got = row.select(*[reg.metric_value(row["m"], k).alias(k) for k in "abcdef"]).first()
    assert list(got) == [None, None, 15.0, -0.5, None, None]


def test_registering_stores_the_model_file(spark, tiny_dir, scratch_dir):
    import hashlib
    import json
    import os

    from hostlens.plans import registry
    from hostlens.sources.tables import read_table
    before = {r["version_id"]: r for r in read_table(spark, tiny_dir, "model_versions").collect()}
    state = {r["version_id"]: r for r in registry.champion_registered_anew(spark, tiny_dir, scratch_dir).collect()}
    (new,) = set(state) - set(before)
    assert new == os.listdir(scratch_dir)[0] and new > max(v for v in before if v.startswith("cpu_predictor"))
    (file,) = [f for f in os.listdir(f"{scratch_dir}/{new}") if f.endswith(".txt")]
    with open(f"{scratch_dir}/{new}/{file}", "rb") as f:
        content = f.read()
    assert (state[new]["model_hash"], state[new]["file_size"]) == (hashlib.sha256(content).hexdigest(), len(content))
    assert len(json.loads(content)) > 0
    assert [v for v, r in state.items() if r["is_champion"] and r["model_type"] == "cpu_predictor"] == [new]
