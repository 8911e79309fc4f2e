"""Reboots, exhaustion, alert outcomes and answered requests against pandas on the same tables."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from hostlens.plans import  serving, stages, telemetry
from hostlens.sources.tables import read_table


def test_exhaustion_equals_a_fitted_line(spark, tiny_dir):
    clean = telemetry.cleaned_telemetry(spark, tiny_dir).toPandas()
    got = telemetry.exhaustion_forecast(spark, tiny_dir).toPandas().set_index(["agent_id", "metric"])
    assert len(got) == 2 * (clean.groupby("agent_id").size() >= 2).sum()
    for (agent, metric), r in got.iterrows():
        rows = clean[clean["agent_id"] == agent]
        hours = (rows["ts"] - rows["ts"].max()).dt.total_seconds() / 3600
        slope, level = np.polyfit(hours, rows[metric], 1)
        assert np.isclose(r["slope_per_hour"], slope) and np.isclose(r["level"], level)
        want = 0.0 if level >= 95 else (95 - level) / slope if slope > 0 else np.nan
        assert np.isclose(r["hours_to_critical"], want, equal_nan=True)


def test_request_forecasts_agree_with_the_champions_forecasts(spark, small_dir):
    by_model = serving.request_forecasts_by_model(spark, small_dir).toPandas().set_index("request_id")
    champion = serving.request_forecasts(spark, small_dir).toPandas().set_index("request_id")
    same = by_model[by_model["version_id"].isin(champion["version_id"]) & by_model["feature_ts"].notna()]
    assert len(same)
    assert np.allclose(same["predicted_cpu"], champion.loc[same.index, "predicted_cpu"], atol=0.011)
    clean = telemetry.cleaned_telemetry(spark, small_dir).toPandas().sort_values("ts")
    interval = clean.groupby("agent_id")["ts"].apply(lambda t: t.diff().dt.total_seconds().median())
    minutes = read_table(spark, small_dir, "api_requests").select("request_id", "horizon_minutes").toPandas().set_index("request_id")
    for request, r in by_model[by_model["horizon_steps"].notna()].iterrows():
        asked = minutes.loc[request, "horizon_minutes"]
        steps = (10 if pd.isna(asked) else asked) * 60 / interval[r["agent_id"]]
        assert r["horizon_steps"] == max(1, np.floor(steps + 0.5))
