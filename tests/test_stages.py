import os

import pytest

from hostlens.plans import learning, stages
from hostlens.sources.tables import read_table, table_path


def test_new_samples_give_new_rows(spark, tiny_dir, scratch_dir):
    """The stored table gains a file within one session."""
    table = table_path(scratch_dir, "metric_samples")
    os.makedirs(table)
    samples = read_table(spark, tiny_dir, "metric_samples")
    half = samples.selectExpr("percentile_approx(sample_seq, 0.5)").first()[0]
    samples.where(samples["sample_seq"] <= half).write.mode("append").parquet(table)
    before = stages.flat_rows(spark, scratch_dir).count()
    assert stages.flat_rows(spark, scratch_dir) is stages.flat_rows(spark, scratch_dir)
    samples.where(samples["sample_seq"] > half).write.mode("append").parquet(table)
    assert before < stages.flat_rows(spark, scratch_dir).count() == stages.flat_rows(spark, tiny_dir).count()


@pytest.fixture
def stored(monkeypatch):
    """The columns of each frame that a stage stores from now on."""
    frames, cut = [], stages.cut
    monkeypatch.setattr(stages, "cut", lambda spark: lambda df: frames.append(df.columns) or cut(spark)(df))
    return frames


def test_clean_rows_are_stored_once(spark, tiny_dir, scratch_dir, stored):
    read_table(spark, tiny_dir, "metric_samples").write.parquet(table_path(scratch_dir, "metric_samples"))
    flat = stages.flat_rows(spark, scratch_dir)
    stored.clear()
    assert stages.clean_rows(spark, scratch_dir).count() <= flat.count()
    assert len(stored) == 1


def test_feature_rows_are_stored_once(spark, tiny_dir, scratch_dir, stored):
    read_table(spark, tiny_dir, "metric_samples").write.parquet(table_path(scratch_dir, "metric_samples"))
    clean = stages.clean_rows(spark, scratch_dir)
    stored.clear()
    assert stages.feature_rows(spark, scratch_dir).count() == clean.count()
    assert len(stored) == 1


def test_model_jobs_store_no_scaled_copy_of_the_rows(spark, tiny_dir, scratch_dir, stored):
    read_table(spark, tiny_dir, "metric_samples").write.parquet(table_path(scratch_dir, "metric_samples"))
    assert "is_test" in learning.scaled_rows(spark, scratch_dir).columns
    assert stored and not any("is_test" in columns for columns in stored)


def test_feature_rows_know_when_their_target_was_measured(spark, tiny_dir):
    rows = stages.feature_rows(spark, tiny_dir).toPandas().sort_values(["agent_id", "_rank"])
    assert rows["_target_ts"].equals(rows.groupby("agent_id")["ts"].shift(-6))
    assert rows["_target_cpu"].equals(rows.groupby("agent_id")["cpu_usage_percent"].shift(-6))
