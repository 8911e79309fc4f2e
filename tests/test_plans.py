import re

from hostlens.operators.clean import clean_with_slices
from hostlens.operators.features import feature_table
from hostlens.sources.samples import ingest_samples
from hostlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_windows_share_one_exchange_and_never_use_one_partition(spark, tiny_dir):
    flat, _ = ingest_samples(read_table(spark, tiny_dir, "metric_samples"))
    clean = clean_with_slices(flat)
    plan = _plan(feature_table(clean))
    assert "SinglePartition" not in plan
    window_exchanges = re.findall(r"Exchange hashpartitioning\(agent_id#\d+, _block#\d+", plan)
    assert len(window_exchanges) >= 1
    assert not re.search(r"Window \[.*windowspecdefinition\(agent_id#\d+, _rank", plan)


def test_clean_pass_uses_one_exchange_for_its_windows(spark, tiny_dir):
    flat, _ = ingest_samples(read_table(spark, tiny_dir, "metric_samples"))
    plan = _plan(clean_with_slices(flat))
    assert "SinglePartition" not in plan
    slice_exchanges = re.findall(r"Exchange hashpartitioning\(agent_id#\d+, _slice#\d+L?, \d+\), REPARTITION", plan)
    assert len(slice_exchanges) >= 1
    assert not re.search(r"Exchange hashpartitioning\(agent_id#\d+, _slice#\d+L?, ts#", plan)
