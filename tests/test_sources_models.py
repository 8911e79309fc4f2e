import numpy as np
import pytest
from pyspark.sql import functions as F
from hostlens.sources.json_source import read_records, require_rows, sample_head
from hostlens.sources.samples import ingest_samples
from hostlens.sources.tables import read_table


def test_json_lines_round_trip(spark, tiny_dir, scratch_dir):
    raw = read_table(spark, tiny_dir, "metric_samples").dropDuplicates(["sample_seq"])
    path = f"{scratch_dir}/records"
    raw.orderBy("sample_seq").select(F.to_json(F.struct("agent_id", "timestamp", "metrics")).alias("value")) \
        .coalesce(1).write.text(path)
    back = read_records(spark, path)
    a, _ = ingest_samples(raw)
    b, _ = ingest_samples(back)
    cols = [c for c in a.columns if c not in ("seq", "received_at")]
    def key(r):
        return (r["agent_id"], r["ts"], str(r))
    assert sorted(a.select(cols).collect(), key=key) == sorted(b.select(cols).collect(), key=key)


def test_json_errors(spark, scratch_dir):
    bad = f"{scratch_dir}/bad"
    # Made-up malformed record text for the test.
    spark.createDataFrame([('{"agent_id": "a", "timestamp": "x"}',), ("{not json",)], "value string") \
        .coalesce(1).write.text(bad)
    with pytest.raises(Exception):
        read_records(spark, bad).collect()
    kept = read_records(spark, bad, strict=False)
    rows = kept.select("agent_id", "_corrupt_record").collect()
    assert sum(r["_corrupt_record"] is not None for r in rows) == 1
    with pytest.raises(Exception):
        read_records(spark, f"{scratch_dir}/missing").collect()
    with pytest.raises(ValueError):
        require_rows(kept.filter(F.lit(False)))


def test_array_file_and_head(spark, scratch_dir, tiny_dir):
    path = f"{scratch_dir}/array.json"
    with open(path, "w") as fh:
        fh.write('[{"agent_id": "a", "timestamp": "2026-03-02T00:00:00Z", "metrics": {"system": {}}},'
                 ' {"agent_id": "b", "timestamp": "1772409600", "metrics": {"system": {}}}]')
    assert read_records(spark, path, array_file=True).count() == 2
    head = sample_head(read_table(spark, tiny_dir, "metric_samples"), 5).collect()
    assert [r["sample_seq"] for r in head] == sorted(r["sample_seq"] for r in head)
