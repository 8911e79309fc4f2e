import numpy as np
import pytest
from hostlens.operators import training as tr
from hostlens.plans import stages


def test_targets_stay_inside_an_agents_series(spark, tiny_dir):
    rows = stages.feature_rows(spark, tiny_dir)
    got = tr.with_targets(rows, [("cpu_usage_percent", 3), ("memory_usage_percent", 1)], rows_per_block=5).toPandas()
    got = got.sort_values(["agent_id", "ts"])
    series = got.groupby("agent_id")
    assert len(got) == rows.count()
    assert got["target_cpu_usage_percent_3"].equals(series["cpu_usage_percent"].shift(-3))
    assert got["target_memory_usage_percent_1"].equals(series["memory_usage_percent"].shift(-1))
    assert got["target_ts_3"].equals(series["ts"].shift(-3))
    with pytest.raises(ValueError):
        tr.with_targets(rows, [("no_such_metric", 1)])
