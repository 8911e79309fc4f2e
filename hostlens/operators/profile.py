"""Data-quality profiles and summary statistics of telemetry tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.sources.samples import FLAT_METRICS

# The numeric metrics described by the profile reports.
DESCRIBED = FLAT_METRICS


def _unpivot(wide: DataFrame, rows: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def data_profile(flat: DataFrame) -> DataFrame:
    """Rows, distinct agents, time range and column count of the flat table."""
    return flat.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("agent_id").alias("n_agents"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
    ).withColumn("n_columns", F.lit(len(flat.columns)).cast("int"))


def leaf_fields(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Top-level columns and every non-struct leaf below them, as dotted paths."""
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            if not prefix:
                out.append((path, f.dataType))
            out += leaf_fields(f.dataType, path + ".")
        else:
            out.append((path, f.dataType))
    return out


def missing_values(raw: DataFrame) -> DataFrame:
    """Per field: rows where it (or an enclosing struct) is null, and NaN doubles."""
    fields = leaf_fields(raw.schema)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, (path, dtype) in enumerate(fields):
        c = F.col(path)
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        nan = F.count_if(F.isnan(c)) if isinstance(dtype, (T.DoubleType, T.FloatType)) else F.lit(0)
        aggs.append(nan.cast("long").alias(f"_nan{i}"))
    wide = raw.agg(*aggs)
    rows = [F.struct(F.lit(path).alias("field"), F.col("_n").alias("n_rows"),
                     F.col(f"_null{i}").cast("long").alias("n_null"),
                     F.col(f"_nan{i}").alias("n_nan"))
            for i, (path, _) in enumerate(fields)]
    return _unpivot(wide, rows)


def _stack(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Long form (keys..., metric, value) of numeric columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                      for c in cols])
    return df.select(*keys, F.explode(pairs).alias("p")).select(*keys, "p.metric", "p.value")


def describe(clean: DataFrame, cols: Sequence[str] = DESCRIBED, approx: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """count, mean, std (n-1), min, quartiles, max per metric over non-null values.

    Exact quartiles (linear between order statistics) come from a distributed
    selection (``quantiles``) that never holds a whole column in one task;
    ``approx=True`` uses ``percentile_approx`` in the same pass as the moments.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        if approx:
            aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    wide = clean.agg(*aggs)
    if not approx:
        from hostlens.operators.quantiles import exact_quartiles
        first = wide.first()
        quart = exact_quartiles(_stack(clean, cols), {c: first[f"c{i}"] for i, c in enumerate(cols)})
        spark = clean.sparkSession
        qdf = spark.createDataFrame([(c, *quart.get(c, [None] * 3)) for c in cols],
                                    "metric string, p25 double, p50 double, p75 double")
        rows = [F.struct(F.lit(c).alias("metric"), F.col(f"c{i}").alias("count"),
                         F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                         F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                for i, c in enumerate(cols)]
        return (_unpivot(wide, rows).join(F.broadcast(qdf), "metric")
                .select("metric", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))
    rows = [F.struct(F.lit(c).alias("metric"), F.col(f"c{i}").alias("count"),
                     F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                     F.col(f"lo{i}").alias("min"), F.col(f"q{i}")[0].alias("p25"),
                     F.col(f"q{i}")[1].alias("p50"), F.col(f"q{i}")[2].alias("p75"),
                     F.col(f"hi{i}").alias("max"))
            for i, c in enumerate(cols)]
    return _unpivot(wide, rows)


def describe_by_agent(clean: DataFrame, cut,
                      cols: Sequence[str] = ("cpu_usage_percent", "memory_usage_percent")) -> DataFrame:
    """Per agent and metric: count, mean, std (n-1), min, median, max.

    Moments combine map-side; exact medians come from a range-partitioned ranking
    (``quantiles.grouped_medians``), so a hot agent spreads over many tasks.
    """
    from hostlens.operators.quantiles import grouped_medians
    long = _stack(clean, cols, ["agent_id"])
    v = F.col("value")
    moments = long.groupBy("agent_id", "metric").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    medians = grouped_medians(long, ["agent_id", "metric"], cut=cut)
    return (moments.join(medians, ["agent_id", "metric"], "left")
            .select("agent_id", "metric", "count", "mean", "std", "min", F.col("median").alias("p50"), "max"))


def completeness(flat: DataFrame) -> DataFrame:
    """Complete rows (no null column, per_cpu excluded) per agent and overall (agent_id null)."""
    cols = [c for c in flat.columns if c not in ("per_cpu", "received_at")]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    out = (flat.rollup("agent_id")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(complete).cast("long").alias("n_complete")))
    return out.withColumn("completeness_pct", F.col("n_complete") / F.col("n_rows") * 100.0)


def duplicate_count(raw: DataFrame) -> DataFrame:
    """Exact copies among stored rows, and re-sent samples that share agent and time."""
    distinct = raw.distinct()
    keyed = F.col("agent_id").isNotNull() & F.col("timestamp").isNotNull()
    groups = (distinct.filter(keyed).groupBy("agent_id", "timestamp")
              .agg(F.count(F.lit(1)).alias("_k")))
    n_rows = raw.agg(F.count(F.lit(1)).alias("n_rows"))
    n_distinct = distinct.agg(F.count(F.lit(1)).alias("n_distinct"))
    n_conflicting = groups.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long")
                               .alias("n_conflicting"))
    return (n_rows.crossJoin(n_distinct).crossJoin(n_conflicting)
            .select("n_rows", "n_distinct",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicates"), "n_conflicting"))


def histogram(values: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram between min and max, empty bins included.

    The maximum falls in the last bin; a constant column spans [v-0.5, v+0.5].
    """
    x = F.col(col).cast("double")
    data = values.select(x.alias("x")).filter(F.col("x").isNotNull())
    bounds = (data.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
              .select(F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                      F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
              .withColumn("width", (F.col("hi") - F.col("lo")) / bins))
    counts = (data.crossJoin(F.broadcast(bounds))
              .select(F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")), F.lit(bins - 1))
                      .cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    all_bins = bounds.select("lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * F.col("width") + F.col("width")).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def hourly_profile(clean: DataFrame) -> DataFrame:
    """Per agent and UTC hour of day: rows, mean and max CPU, mean memory."""
    from hostlens.functions.timeparse import utc_hour
    return (clean.groupBy("agent_id", utc_hour(F.col("ts")).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("cpu_usage_percent").alias("avg_cpu"),
                 F.max("cpu_usage_percent").alias("max_cpu"),
                 F.avg("memory_usage_percent").alias("avg_memory")))
