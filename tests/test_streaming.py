import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hostlens.plans import stages, streams
from hostlens.sources.samples import accepted_flat, checked_samples
from hostlens.sources.tables import read_table, table_path
from hostlens.streaming import jobs


def split_table(src: str, dest: str, name: str, order: str, parts: int) -> None:
    """Copy a stored table into several files in arrival order (test input for streams)."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    bounds = np.linspace(0, n, parts + 1).astype(int)
    for i in range(parts):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{dest}/{name}-{i:03d}.parquet")


def batch_features(rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in rows.sort_values("seq").groupby("agent_id"):
        x = g["cpu_usage_percent"]
        g = g.assign(prev_cpu=x.shift(1), cpu_rolling_mean_12=x.rolling(12, min_periods=1).mean(),
                     cpu_rolling_std_12=x.rolling(12, min_periods=1).std(),
                     cpu_ema_12=x.ewm(span=12, adjust=True).mean())
        g["trend"] = x - g["prev_cpu"]
        out.append(g)
    return pd.concat(out).set_index("seq").sort_index()


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def interleave_table(src: str, dest: str, name: str, parts: int) -> None:
    """Copy a stored table into several files that each hold every so-many-th row (test input for streams)."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src)
    for i in range(parts):
        pq.write_table(table.take(np.arange(i, table.num_rows, parts)), f"{dest}/{name}-{i:03d}.parquet")


def flat_samples(spark, folder):
    return accepted_flat(checked_samples(read_table(spark, folder, "metric_samples")))


@pytest.mark.parametrize("interleaved", [False, True])
def test_agent_features_equal_batch_in_any_order_and_survive_restart(spark, tiny_dir, scratch_dir, interleaved):
    src, name = f"{scratch_dir}/in", "metric_samples"
    if interleaved:
        interleave_table(table_path(tiny_dir, name), src, name, 3)
    else:
        split_table(table_path(tiny_dir, name), src, name, "sample_seq", 4)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    # The first run stops after one file; the second goes on from the checkpoint.
    held = [f for f in sorted(os.listdir(src))[1:]]
    first = f"{scratch_dir}/arriving"
    os.makedirs(first)
    os.link(f"{src}/{sorted(os.listdir(src))[0]}", f"{first}/{name}-000.parquet")
    _run(jobs.start_agent_features(jobs.table_stream(spark, first, name, files_per_batch=1), out, ck))
    for f in held:
        os.link(f"{src}/{f}", f"{first}/{f}")
    _run(jobs.start_agent_features(jobs.table_stream(spark, first, name, files_per_batch=1), out, ck))
    got = jobs.agent_feature_table(spark, out).toPandas().set_index("seq").sort_index()
    rows = (flat_samples(spark, tiny_dir).filter(F.col("cpu_usage_percent").isNotNull())
            .select("seq", "agent_id", F.least(F.greatest(F.col("cpu_usage_percent"), F.lit(0.0)), F.lit(100.0))
                    .alias("cpu_usage_percent")).toPandas())
    want = batch_features(rows)
    assert list(got.index) == list(want.index)
    for c in ["prev_cpu", "cpu_rolling_mean_12", "cpu_rolling_std_12", "cpu_ema_12", "trend"]:
        assert np.allclose(got[c].to_numpy(float), want[c].to_numpy(float), equal_nan=True), c


@pytest.mark.parametrize("late", [False, True])
def test_rollups_count_late_samples_whatever_the_batches(spark, tiny_dir, scratch_dir, late):
    src, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    if late:  # the newest samples come first, so all later files lie behind the watermark
        newest = pq.read_table(table_path(tiny_dir, "metric_samples")).sort_by([("sample_seq", "descending")])
        os.makedirs(src)
        for i in range(4):
            pq.write_table(newest.slice(i * newest.num_rows // 4, newest.num_rows // 4 + 4), f"{src}/metric_samples-{i}.parquet")
    else:
        interleave_table(table_path(tiny_dir, "metric_samples"), src, "metric_samples", 3)
    query = jobs.start_rollups(jobs.table_stream(spark, src, "metric_samples", 1), out, f"{out}/_ck", delay="10 minutes")
    _run(query)
    # state holds minutes of the week, not all of it
    held = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress]
    assert held[-1] < flat_samples(spark, tiny_dir).count() / 10
    got = jobs.rollup_table(spark, out).toPandas()
    rows = flat_samples(spark, tiny_dir).toPandas().sort_values("seq").drop_duplicates(["agent_id", "ts"])
    for c in ("cpu_usage_percent", "memory_usage_percent"):
        rows[c] = rows[c].clip(0, 100)
    for grain, width in (("5m", "5min"), ("1h", "1h")):
        want = rows.groupby(["agent_id", rows["ts"].dt.floor(width)]).agg(
            n=("seq", "size"), avg_cpu=("cpu_usage_percent", "mean"), max_cpu=("cpu_usage_percent", "max"),
            avg_memory=("memory_usage_percent", "mean"), max_memory=("memory_usage_percent", "max"))
        part = got[got["grain"] == grain].set_index(["agent_id", "bucket_start"])
        assert len(part) == len(want)
        assert np.allclose(part.loc[want.index, want.columns].to_numpy(float), want.to_numpy(float), equal_nan=True)


def test_scores_in_batches_equal_the_stored_features(spark, tiny_dir, scratch_dir):
    rows = stages.feature_rows(spark, tiny_dir).toPandas().set_index("seq")
    coefs = {"cpu_ema_12": 0.5, "memory_lag_6": 0.25, "cpu_momentum": -1.0, "hour_sin": 3.0}
    want = 2.0 + sum(w * rows[f].fillna(0) for f, w in coefs.items())
    src, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    # Samples in order of time: then all that a feature looks back on has arrived.
    table = flat_samples(spark, tiny_dir).select(F.col("seq").alias("sample_seq"), "ts")
    ordered = read_table(spark, tiny_dir, "metric_samples").join(table, "sample_seq").dropDuplicates(["sample_seq"]).orderBy("ts")
    cuts = table.agg(F.percentile_approx("ts", [0.4, 0.7])).first()[0]
    for i, part in enumerate([F.col("ts") <= cuts[0], (F.col("ts") > cuts[0]) & (F.col("ts") <= cuts[1]), F.col("ts") > cuts[1]]):
        os.makedirs(f"{src}{i}")
        ordered.filter(part).drop("ts").coalesce(1).write.parquet(f"{src}{i}/part")
    os.makedirs(src)
    for i in range(3):
        file = next(f for f in os.listdir(f"{src}{i}/part") if f.endswith(".parquet"))
        os.link(f"{src}{i}/part/{file}", f"{src}/metric_samples-{i}.parquet")
    stream = jobs.table_stream(spark, src, "metric_samples", 1)
    _run(jobs.start_scoring(stream, out, f"{out}/_ck", "v1", 2.0, coefs, stages.cut(spark)))
    got = jobs.scored_table(spark, out).toPandas().set_index("seq")
    assert set(got.index) == set(rows.index)
    # The first rows of a series take values from later ones, which a stream can't know yet.
    settled = rows.index[rows["_rank"] > 12]
    assert len(settled) and np.allclose(got.loc[settled, "predicted_cpu"], want[settled])


def test_post_ingest_does_not_depend_on_batches(spark, tiny_dir, scratch_dir):
    results = []
    for parts, per_batch in [(1, None), (5, 1)]:
        src = f"{scratch_dir}/posts{parts}"
        split_table(table_path(tiny_dir, "metric_posts"), src, "metric_posts", "received_at", parts)
        out = f"{scratch_dir}/out{parts}"
        _run(jobs.start_post_ingest(jobs.table_stream(spark, src, "metric_posts", per_batch), out, f"{out}/_ck"))
        results.append(jobs.ingested_post_table(spark, out).orderBy("agent_id", "ts").collect())
    assert results[0] == results[1] and len(results[0]) > 0


def test_latest_snapshot_keeps_newest(spark, tiny_dir, scratch_dir):
    src = f"{scratch_dir}/in"
    split_table(table_path(tiny_dir, "metric_samples"), src, "metric_samples", "sample_seq", 3)
    out = f"{scratch_dir}/snap"
    _run(jobs.start_latest_snapshot(jobs.table_stream(spark, src, "metric_samples", 1), out, f"{out}/_ck"))
    snap = {r["agent_id"]: r for r in jobs.snapshot_table(spark, out).collect()}
    flat = flat_samples(spark, tiny_dir).toPandas()
    for agent, g in flat.groupby("agent_id"):
        top = g.sort_values(["ts", "seq"]).iloc[-1]
        assert snap[agent]["seq"] == top["seq"]


def test_running_features_do_not_depend_on_chunks():
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"seq": np.arange(200) * 3, "agent_id": "a", "ts": pd.Timestamp("2026-03-02"), "cpu_usage_percent": rng.random(200) * 100})
    state, parts = (-1, [], 0.0, 0.0), []
    for a, b in [(0, 1), (1, 5), (5, 90), (80, 200)]:  # ten rows come twice
        part, *state = jobs.fold_cpu_features(rows[a:b], *state)
        parts.append(part)
    got = pd.concat([p[~p["late"].astype(bool)] for p in parts]).set_index("seq")
    want = batch_features(rows)
    for c in ["prev_cpu", "cpu_rolling_mean_12", "cpu_rolling_std_12", "cpu_ema_12", "trend"]:
        assert np.allclose(got[c].to_numpy(float), want[c].to_numpy(float), equal_nan=True), c
    assert sum(len(p) for p in parts) == 210


def folder_tables(src: str, dest: str, streamed: str, others: tuple[str, ...] = ()) -> str:
    """A folder of tables in which the streamed one is a folder of three part files itself."""
    split_table(table_path(src, streamed), table_path(dest, streamed), "part", "received_at", 3)
    for name in others:
        os.symlink(table_path(src, name), table_path(dest, name))
    return dest


def test_posts_stored_in_many_files_are_ingested(spark, tiny_dir, scratch_dir):
    stored = folder_tables(tiny_dir, f"{scratch_dir}/in", "metric_posts")
    want, got = (streams.streamed_post_ingest(spark, d).orderBy("agent_id", "ts").collect() for d in (tiny_dir, stored))
    assert got == want and got


def test_snapshots_of_samples_stored_in_many_files(spark, tiny_dir, scratch_dir):
    stored = folder_tables(tiny_dir, f"{scratch_dir}/in", "metric_samples")
    want, got = (streams.streamed_latest_snapshot(spark, d).orderBy("agent_id").collect() for d in (tiny_dir, stored))
    assert got == want and got


def test_rollups_of_samples_stored_in_many_files(spark, tiny_dir, scratch_dir):
    stored = folder_tables(tiny_dir, f"{scratch_dir}/in", "metric_samples")
    want, got = (streams.streamed_rollups(spark, d).select("agent_id", "grain", "bucket_start", "n", "max_cpu").orderBy(
        "agent_id", "grain", "bucket_start").collect() for d in (tiny_dir, stored))
    assert got == want and got


def test_scores_of_samples_stored_in_many_files(spark, tiny_dir, scratch_dir):
    stored = folder_tables(tiny_dir, f"{scratch_dir}/in", "metric_samples", ("model_weights", "model_versions", "champion_events"))
    want, got = (streams.streamed_scores(spark, d).select("seq", "version_id", "is_anomaly").orderBy("seq").collect() for d in (tiny_dir, stored))
    assert got == want and got
