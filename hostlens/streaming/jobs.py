"""Streaming jobs over arriving posts and samples.

Every job is checkpointed and restartable. Most write through Spark's file sink,
whose metadata log commits each micro-batch exactly once; scoring and rollups append
rows with their batch number. Keyed results (one row per agent, sample or bucket) are
folded again when read, so batch boundaries and replays never change the final table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from hostlens.config import EMA_DECAY, ROWS_PER_SLICE, ema_horizon
from hostlens.operators.clean import CLIP_BOUNDS, clean_with_slices, clip_value
from hostlens.operators.dashboard import last_rows
from hostlens.operators.features import block_ema, feature_table
from hostlens.operators.series import BLOCK, OWN, RANK, halo_blocks, ranked_series
from hostlens.operators.serving import linear_score
from hostlens.sources.posts import ingest_posts
from hostlens.sources.samples import accepted_flat, checked_samples
from hostlens.sources.tables import SCHEMAS

WINDOW = 12


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of one stored table from ``folder``: each ``<name>*.parquet`` is a file or a folder of files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def clip_columns(df: DataFrame) -> DataFrame:
    for name, (lo, hi) in CLIP_BOUNDS.items():
        if name in df.columns:
            df = df.withColumn(name, clip_value(F.col(name), lo, hi).cast(df.schema[name].dataType))
    return df


INGEST_COLUMNS = ["agent_id", "ts", "post_id", "rec_index", "cpu_usage_percent", "memory_usage_percent",
                  "disk_read_mbps", "disk_write_mbps", "network_bytes_sent", "network_bytes_recv",
                  "uptime_seconds", "process_count"]


def post_outcome_stream(posts: DataFrame) -> DataFrame:
    """Accepted (clipped) records and rejected records and bodies as one stream, by ``kind``."""
    accepted, bad_records, bad_bodies = ingest_posts(posts)
    acc = clip_columns(accepted).select(*INGEST_COLUMNS).withColumn("reason", F.lit(None).cast("string"))
    nulls = [F.lit(None).cast(accepted.schema[c].dataType).alias(c) for c in INGEST_COLUMNS
             if c not in ("post_id", "rec_index")]
    rec = bad_records.select("post_id", "rec_index", "reason", *nulls)
    body = bad_bodies.select("post_id", F.lit(None).cast("int").alias("rec_index"), "reason", *nulls)
    rejected = rec.unionByName(body)
    return (acc.withColumn("kind", F.lit("accepted"))
            .unionByName(rejected.select(*INGEST_COLUMNS, "reason").withColumn("kind", F.lit("quarantine"))))


def start_post_ingest(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Unwrap, validate, flatten and clip posts; accepted rows and rejects go to one
    exactly-once sink partitioned by kind (accepted / quarantine)."""
    writer = (post_outcome_stream(posts).writeStream.format("parquet").outputMode("append")
              .partitionBy("kind").option("path", f"{out}/posts").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_post_table(spark: SparkSession, out: str) -> DataFrame:
    """One row per (agent_id, ts): the record with the smallest (post_id, rec_index)."""
    rows = spark.read.parquet(f"{out}/posts").filter(F.col("kind") == "accepted")
    values = [c for c in INGEST_COLUMNS if c not in ("agent_id", "ts")]
    return (rows.groupBy("agent_id", "ts")
            .agg(F.min_by(F.struct(*values), F.struct("post_id", "rec_index")).alias("_r"))
            .select("agent_id", "ts", "_r.*"))


def post_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/posts").filter(F.col("kind") == "quarantine").select(
        "post_id", "rec_index", "reason")


SNAPSHOT_COLUMNS = ["seq", "ts", "cpu_usage_percent", "memory_usage_percent", "process_count"]
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("agent_id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("cpu_usage_percent", T.DoubleType()),
    T.StructField("memory_usage_percent", T.DoubleType()), T.StructField("process_count", T.IntegerType()),
])
SNAPSHOT_STATE = "ts_us long, seq long"


def newer_snapshot(key, batches, state):
    """Emit the agent's newest sample of the batch only when it is newer, by (ts, seq),
    than the snapshot held in state; late or repeated samples emit nothing.

    Rows come in chunks, and only the newest row so far is kept of them.
    """
    current, newest = tuple(state.get) if state.exists else None, None
    for pdf in batches:
        top = pdf.assign(_us=pdf["ts"].astype("int64") // 1000).nlargest(1, ["_us", "seq"]).iloc[0] if len(pdf) else None
        if top is not None and (current is None or (int(top["_us"]), int(top["seq"])) > current):
            current, newest = (int(top["_us"]), int(top["seq"])), top
    if newest is not None:
        state.update(current)
        yield pd.DataFrame([{"agent_id": key[0], **{c: newest[c] for c in SNAPSHOT_COLUMNS}}])


def start_latest_snapshot(samples: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Stateful update per agent: a new snapshot row whenever a newer sample arrives."""
    flat = clip_columns(accepted_flat(checked_samples(samples), drop_copies=False))
    rows = flat.select("agent_id", *SNAPSHOT_COLUMNS)
    updates = rows.groupBy("agent_id").applyInPandasWithState(
        newer_snapshot, SNAPSHOT_SCHEMA, SNAPSHOT_STATE, "append", GroupStateTimeout.NoTimeout)
    writer = (updates.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out}/updates").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def snapshot_table(spark: SparkSession, out: str) -> DataFrame:
    """Current snapshot: the last update per agent."""
    rows = spark.read.parquet(f"{out}/updates")
    return (rows.groupBy("agent_id")
            .agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS), F.struct("ts", "seq")).alias("_r"))
            .select("agent_id", *[F.col(f"_r.{c}") for c in SNAPSHOT_COLUMNS]))


FEATURE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("agent_id", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("cpu_usage_percent", T.DoubleType()),
    T.StructField("prev_cpu", T.DoubleType()), T.StructField("cpu_rolling_mean_12", T.DoubleType()),
    T.StructField("cpu_rolling_std_12", T.DoubleType()), T.StructField("cpu_ema_12", T.DoubleType()),
    T.StructField("trend", T.DoubleType()), T.StructField("late", T.BooleanType()),
])
AGENT_FEATURES = [f.name for f in FEATURE_SCHEMA.fields if f.name != "late"]


def fold_cpu_features(pdf: pd.DataFrame, last_seq: int, recent: list[float], num: float, den: float):
    """Features of one chunk of an agent's samples, and what the next chunk has to know.

    ``last_seq`` is the last seq seen, ``recent`` the last 11 values, ``num`` and ``den``
    are the exponential average's sums. Rows at or below the last seq are copies or come
    late; they pass on without features.
    """
    pdf = pdf.drop_duplicates("seq").sort_values("seq")
    names = [f.name for f in FEATURE_SCHEMA.fields]
    late = pdf[pdf["seq"] <= last_seq].assign(late=True).reindex(columns=names)
    pdf = pdf[pdf["seq"] > last_seq]
    if pdf.empty:
        return late, last_seq, recent, num, den
    x = pdf["cpu_usage_percent"].to_numpy(float)
    known = np.concatenate([np.full(WINDOW - 1 - len(recent), np.nan), np.array(recent, dtype=float), x])
    windows = np.lib.stride_tricks.sliding_window_view(known, WINDOW)
    n = np.isfinite(windows).sum(axis=1)
    mean = np.nansum(windows, axis=1) / n
    squares = np.nansum((windows - mean[:, None]) ** 2, axis=1)
    ema = []
    for value in x.tolist():
        num, den = value + EMA_DECAY * num, 1.0 + EMA_DECAY * den
        ema.append(num / den)
    previous = windows[:, -2]
    done = pdf.assign(prev_cpu=previous, cpu_rolling_mean_12=mean,
                      cpu_rolling_std_12=np.where(n > 1, np.sqrt(squares / np.maximum(n - 1, 1)), np.nan),
                      cpu_ema_12=ema, trend=x - previous, late=False)[names]
    out = done if late.empty else pd.concat([late.astype(done.dtypes), done])
    return out, int(pdf["seq"].iloc[-1]), known[np.isfinite(known)][-(WINDOW - 1):].tolist(), num, den


class RunningCpuFeatures(StatefulProcessor):
    """Per agent: previous value, 12-row mean and deviation, and exact EMA in order of arrival.

    A batch's rows are folded one chunk at a time, so memory doesn't grow with them.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getListState("recent", "cpu double")
        self.sums = handle.getValueState("sums", "last_seq long, num double, den double")

    def handleInputRows(self, key, rows, timerValues):
        last_seq, num, den = self.sums.get() if self.sums.exists() else (-1, 0.0, 0.0)
        recent = [r[0] for r in self.recent.get()] if self.recent.exists() else []
        for pdf in rows:
            out, last_seq, recent, num, den = fold_cpu_features(pdf, last_seq, recent, num, den)
            yield out
        self.sums.update((last_seq, num, den))
        if recent:
            self.recent.put([(x,) for x in recent])

    def close(self) -> None:
        pass


def _start_with_rocksdb(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query whose state needs the RocksDB store; the session's own choice stays for other queries."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def start_agent_features(samples: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Write each arriving sample with its running CPU features; read them with ``agent_feature_table``."""
    flat = accepted_flat(checked_samples(samples), drop_copies=False)
    cpu = clip_value(F.col("cpu_usage_percent"), 0.0, 100.0)
    rows = flat.filter(F.col("cpu_usage_percent").isNotNull()).select(
        "seq", "agent_id", "ts", cpu.alias("cpu_usage_percent"))
    features = rows.groupBy("agent_id").transformWithStateInPandas(RunningCpuFeatures(), FEATURE_SCHEMA, "Append", "None")
    writer = (features.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out}/features").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start_with_rocksdb(writer, samples.sparkSession)


def arrival_features(rows: DataFrame, rows_per_slice: int = ROWS_PER_SLICE, rows_per_block: int = 2048) -> DataFrame:
    """The running CPU features of all ``rows`` at once, in order of ``seq``, from blocks of each agent's series."""
    placed = rows.select("seq", "agent_id", "ts", "cpu_usage_percent", F.timestamp_micros("seq").alias("_arrival"))
    ranked = ranked_series(placed, ["agent_id"], "_arrival", ["seq"], rows_per_slice)
    horizon = ema_horizon()
    w = Window.partitionBy("agent_id", BLOCK).orderBy(RANK)
    last = w.rowsBetween(1 - WINDOW, 0)
    x = F.col("cpu_usage_percent")
    origin = F.col(BLOCK) * F.lit(rows_per_block) - F.lit(horizon)
    return (halo_blocks(ranked, rows_per_block, back=horizon)
            .select("seq", "agent_id", "ts", x, F.lag(x).over(w).alias("prev_cpu"),
                    F.avg(x).over(last).alias("cpu_rolling_mean_12"), F.stddev_samp(x).over(last).alias("cpu_rolling_std_12"),
                    block_ema(x, w, F.col(RANK), origin).alias("cpu_ema_12"), OWN)
            .withColumn("trend", x - F.col("prev_cpu")).filter(F.col(OWN)).select(*AGENT_FEATURES))


def agent_feature_table(spark: SparkSession, out: str) -> DataFrame:
    """One row per sample with its features, whatever the order in which the files came.

    A sample that came after a higher seq of its agent changes the features of later
    ones, so agents with such samples are computed again from all their stored rows.
    """
    log = spark.read.schema(FEATURE_SCHEMA).parquet(f"{out}/features")
    on_time = log.filter(~F.col("late"))
    late = log.filter("late").dropDuplicates(["seq"]).join(on_time.select("seq"), "seq", "left_anti").select(*log.columns)
    agents = late.select("agent_id").distinct()
    again = on_time.join(agents, "agent_id", "left_semi").unionByName(late)
    return (on_time.join(agents, "agent_id", "left_anti").select(*AGENT_FEATURES)
            .unionByName(arrival_features(again)))


def start_scoring(samples: DataFrame, out: str, checkpoint: str, version_id: str | None,
                  intercept: float, coefs: dict[str, float], cut: Callable[[DataFrame], DataFrame],
                  available_now: bool = True) -> StreamingQuery:
    """Score arriving samples with all features of a saved linear predictor and flag unusual CPU readings.

    Each batch joins the last rows of every agent, as many as the longest feature looks
    back, and goes through the same cleaning and feature steps as stored telemetry. A
    sample older than those rows is scored from what is left of its past. Batches that
    run again after a failure add equal rows, which ``scored_table`` reads once.
    """
    spark = samples.sparkSession

    def score(batch: DataFrame, batch_id: int) -> None:
        new = cut(accepted_flat(checked_samples(batch)))
        known = new
        if batch_id:
            tail = spark.read.schema(new.schema).parquet(f"{out}/recent/batch={batch_id - 1}").dropDuplicates(["seq"])
            known = cut(tail.unionByName(new).dropDuplicates(["seq"]))
        clean = cut(clean_with_slices(known))
        last = last_rows(clean.select("seq", "agent_id", RANK), ema_horizon() + WINDOW)
        known.join(last.select("seq"), "seq", "left_semi").write.mode("append").parquet(f"{out}/recent/batch={batch_id}")
        rows = feature_table(clean).join(new.select("seq", "per_cpu"), "seq")
        std = F.col("cpu_rolling_std_12")
        z = F.abs(F.col("cpu_usage_percent") - F.col("cpu_rolling_mean_12")) / std / 3
        anomaly = F.when(std.isNull() | (std == 0), F.lit(0.1)).otherwise(F.least(F.lit(1.0), z))
        (rows.select("seq", "agent_id", "ts", "cpu_usage_percent", "cpu_ema_12", F.lit(version_id).cast("string").alias("version_id"),
                     linear_score(rows, intercept, coefs).alias("predicted_cpu"), anomaly.alias("anomaly_score"),
                     (anomaly > 0.7).alias("is_anomaly"), F.lit(batch_id).cast("long").alias("batch"))
         .write.mode("append").parquet(f"{out}/scored"))

    writer = samples.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def scored_table(spark: SparkSession, out: str) -> DataFrame:
    """Each scored sample once, as scored when it first arrived."""
    rows = spark.read.parquet(f"{out}/scored")
    values = [c for c in rows.columns if c not in ("seq", "batch")]
    return rows.groupBy("seq").agg(F.min_by(F.struct(*values), "batch").alias("_r")).select("seq", "_r.*")


ROLLUP_METRICS = {"cpu": "cpu_usage_percent", "memory": "memory_usage_percent"}


def _bucket(ts: Column, seconds: int) -> Column:
    width = seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width)).cast("long"))


def _bucket_sums(rows: DataFrame) -> DataFrame:
    """Number of samples, and number, sum and maximum of each metric, per agent and five minutes."""
    sums = [F.count("*").alias("n")]
    for name, metric in ROLLUP_METRICS.items():
        sums += [F.count(metric).alias(f"n_{name}"), F.max(metric).alias(f"max_{name}"),
                 F.coalesce(F.sum(metric), F.lit(0.0)).alias(f"sum_{name}")]
    return rows.groupBy("agent_id", "bucket_start").agg(*sums)


def start_rollups(samples: DataFrame, out: str, checkpoint: str, delay: str = "2 hours", available_now: bool = True) -> StreamingQuery:
    """Keep five-minute sums of each agent's CPU and memory; read them with ``rollup_table``.

    The first sample of each agent and time adds to its bucket. State holds the times of
    the last ``delay`` only: a sample that isn't new, or comes after the watermark has
    passed it, has its bucket computed again from the stored samples of that day, where
    of one time the sample with the smallest seq counts. Each batch writes folders of
    its own, so one that runs again after a failure replaces what it wrote.
    """
    spark = samples.sparkSession
    flat = clip_columns(accepted_flat(checked_samples(samples), drop_copies=False))
    rows = flat.select("agent_id", "ts", "seq", *ROLLUP_METRICS.values(), _bucket(F.col("ts"), 300).alias("bucket_start"))
    first = rows.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["agent_id", "ts"])
    both = rows.withColumn("first", F.lit(False)).union(first.withColumn("first", F.lit(True)))

    def add(batch: DataFrame, batch_id: int) -> None:
        kept = f"{out}/arrived/batch={batch_id}"
        batch.withColumn("day", F.to_date("bucket_start")).write.mode("overwrite").partitionBy("first", "day").parquet(kept)
        arrived = spark.read.schema(batch.schema.add("day", "date")).parquet(kept)
        new = arrived.filter("first")
        ids = ["agent_id", "ts", "seq"]
        # a copy of a new sample is no reason to compute its bucket again
        other = (arrived.filter("not first").select(*ids, "bucket_start", "day").distinct()
                 .join(new.select(*[F.col(c).alias(f"_{c}") for c in ids]), [F.col(c) == F.col(f"_{c}") for c in ids], "left_anti"))
        again = other.select("agent_id", "bucket_start", "day").distinct()
        days = [r[0] for r in again.select("day").distinct().collect()]
        sums = _bucket_sums(new).withColumn("whole", F.lit(False))
        if days:
            stored = (spark.read.schema(arrived.schema.add("batch", "long")).parquet(f"{out}/arrived")
                      .filter(~F.col("first") & F.col("day").isin(days) & (F.col("batch") <= batch_id))
                      .join(again, ["agent_id", "bucket_start", "day"], "left_semi"))
            values = F.struct(*ROLLUP_METRICS.values())
            one = stored.groupBy("agent_id", "bucket_start", "ts").agg(F.min_by(values, "seq").alias("r")).select("agent_id", "bucket_start", "r.*")
            sums = sums.union(_bucket_sums(one).withColumn("whole", F.lit(True)))
        sums.write.mode("overwrite").parquet(f"{out}/rollups/batch={batch_id}")

    writer = both.writeStream.outputMode("append").foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rollup_table(spark: SparkSession, out: str) -> DataFrame:
    """Five-minute and hourly rollups: each bucket's last whole sums and what later batches added to them."""
    rows = spark.read.parquet(f"{out}/rollups")
    values = [c for c in rows.columns if c not in ("agent_id", "bucket_start", "whole", "batch")]
    last = F.max(F.when(F.col("whole"), F.col("batch"))).over(Window.partitionBy("agent_id", "bucket_start"))
    valid = rows.withColumn("_last", last).filter(
        F.col("_last").isNull() | (F.col("batch") > F.col("_last")) | (F.col("whole") & (F.col("batch") == F.col("_last"))))
    added = [(F.max(c) if c.startswith("max") else F.sum(c)).alias(c) for c in values]
    fine = valid.groupBy("agent_id", F.lit("5m").alias("grain"), "bucket_start").agg(*added)
    hours = fine.groupBy("agent_id", F.lit("1h").alias("grain"), _bucket(F.col("bucket_start"), 3600).alias("bucket_start")).agg(*added)
    return fine.unionByName(hours).select("agent_id", "grain", "bucket_start", "n", *[
        c for name in ROLLUP_METRICS for c in (
            F.when(F.col(f"n_{name}") > 0, F.col(f"sum_{name}") / F.col(f"n_{name}")).alias(f"avg_{name}"), f"max_{name}")])
