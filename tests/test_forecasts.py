import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hostlens.operators import forecasts as fc
from hostlens.plans import stages
from hostlens.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    clean = stages.clean_rows(spark, small_dir)
    return clean, read_table(spark, small_dir, "forecast_log")


def test_zscore_matches_brute_force(inputs):
    clean, log = inputs
    got = fc.zscore_anomaly(log, clean, rows_per_slice=71).toPandas().set_index("forecast_id")
    c = clean.select("agent_id", "ts", "cpu_usage_percent").toPandas()
    f = log.filter(F.col("predicted_cpu").isNotNull()).toPandas()
    assert len(got) == len(f)
    for _, row in f.sample(60, random_state=1).iterrows():
        hist = c[(c.agent_id == row.agent_id) & (c.ts <= row.feature_ts)]["cpu_usage_percent"].dropna()
        g = got.loc[row.forecast_id]
        assert g["n_history"] == len(hist)
        if len(hist) > 1 and hist.std() > 0:
            want = min(1.0, abs(row.predicted_cpu - hist.mean()) / hist.std() / 3)
            assert np.isclose(g["score"], want, rtol=1e-7)


def test_actual_vs_predicted_matches_brute_force(inputs):
    clean, log = inputs
    got = fc.actual_vs_predicted(log, clean).toPandas().set_index("forecast_id")
    c = clean.select("agent_id", "ts", "cpu_usage_percent").toPandas().sort_values(["agent_id", "ts"])
    series = {a: g.reset_index(drop=True) for a, g in c.groupby("agent_id")}
    for _, row in log.toPandas().sample(80, random_state=2).iterrows():
        s = series.get(row.agent_id)
        idx = s.index[s.ts == row.feature_ts] if s is not None else []
        g = got.loc[row.forecast_id]
        if len(idx) and idx[0] + row.horizon_steps < len(s):
            assert g["actual_ts"] == s.ts[idx[0] + row.horizon_steps]
        else:
            assert pd.isna(g["actual_ts"])


def test_regions_and_trend(spark):
    rows = [(i, "a", i, s) for i, s in enumerate([0.1, 0.8, 0.9, 0.2, 0.75, 0.1, 0.9, 0.95, 0.99])]
    df = spark.createDataFrame(rows, "forecast_id long, agent_id string, t long, score double").withColumn(
        "feature_ts", F.timestamp_seconds("t"))
    reg = fc.anomaly_regions(df, rows_per_slice=2).orderBy("region_no").collect()
    assert [(r["region_no"], r["n_rows"]) for r in reg] == [(1, 2), (2, 1), (3, 3)]
    log = df.select("forecast_id", "agent_id", F.col("feature_ts").alias("served_at"),
                    F.col("score").alias("predicted_cpu"))
    trend = {r["forecast_id"]: r["label"] for r in fc.prediction_trend(log, rows_per_slice=3).collect()}
    assert trend[0] is None and trend[1] == "up" and trend[3] == "down" and trend[8] == "flat"


def test_constant_history_scores_lowest(spark):
    """Readings made up for the test: whatever the value and length, no spread means 0.1."""
    t0 = datetime.datetime(2026, 3, 2)
    clean, forecasts = [], []
    for a, (value, n) in enumerate([(33.7, 41), (7.7, 41), (0.1, 7), (99.9, 300)]):
        clean += [(f"a{a}", t0 + datetime.timedelta(seconds=i), 1000 * a + i, value) for i in range(n)]
        forecasts.append((a, f"a{a}", t0 + datetime.timedelta(hours=1), 50.0))
    clean = spark.createDataFrame(clean, "agent_id string, ts timestamp, seq long, cpu_usage_percent double")
    forecasts = spark.createDataFrame(forecasts, "forecast_id long, agent_id string, feature_ts timestamp, predicted_cpu double")
    rows = fc.zscore_anomaly(forecasts, clean).collect()
    assert len(rows) == 4 and all(r["std"] == 0 and r["score"] == 0.1 and not r["is_anomaly"] for r in rows)
