"""Cleaning of flat telemetry, per agent series ordered by (ts, seq).

Steps, in this order: fill every metric's nulls from the last earlier value of
the same agent (else the next later one); of rows sharing (agent_id, ts) keep
the one with the smallest seq; clip metrics to their valid ranges. Values never
cross from one agent to another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.config import ROWS_PER_SLICE
from hostlens.operators.series import (RANK, SLICE, part_carries, part_edges, resolve_fills,
                                       time_slices, within_part_fills)
from hostlens.sources.samples import FLAT_COLUMNS, FLAT_METRICS

SERIES_KEYS = ["agent_id"]
SERIES_ORDER = ["ts", "seq"]

# Valid range per clipped metric: (lower, upper); None means unbounded.
CLIP_BOUNDS = {
    "cpu_usage_percent": (0.0, 100.0),
    "memory_usage_percent": (0.0, 100.0),
    "disk_read_mbps": (0.0, None),
    "disk_write_mbps": (0.0, None),
    "network_bytes_sent": (0.0, None),
    "network_bytes_recv": (0.0, None),
    "process_count": (1, None),
}


def clip_value(c: Column, lo, hi) -> Column:
    """Clip to [lo, hi]; a null stays null."""
    v = c
    if lo is not None:
        v = F.greatest(F.lit(lo), v)
    if hi is not None:
        v = F.least(F.lit(hi), v)
    return F.when(c.isNull(), c).otherwise(v)


def clip_metrics(df: DataFrame) -> DataFrame:
    """Clip every bounded metric, in one projection."""
    def clipped(c: str) -> Column:
        if c not in CLIP_BOUNDS:
            return F.col(c)
        lo, hi = CLIP_BOUNDS[c]
        return clip_value(F.col(c), lo, hi).cast(df.schema[c].dataType).alias(c)
    return df.select(*[clipped(c) for c in df.columns])


def _filled_in_slices(sliced: DataFrame) -> DataFrame:
    """Rows with the nearest values in their slice, ``_dup_rank`` and ``_local``, the running count of kept rows."""
    keys = SERIES_KEYS
    # One exchange by (agent, slice) serves every window below: each window's
    # partition keys include these two columns.
    df = sliced.repartition(*keys, SLICE)
    running = Window.partitionBy(*keys, SLICE).orderBy(*SERIES_ORDER).rowsBetween(
        Window.unboundedPreceding, 0)
    first_at_ts = Window.partitionBy(*keys, SLICE, "ts").orderBy("seq")
    rows = df.withColumn("_dup_rank", F.row_number().over(first_at_ts))
    rows = rows.withColumn("_local", F.sum((F.col("_dup_rank") == 1).cast("long")).over(running))
    return within_part_fills(rows, keys, SLICE, SERIES_ORDER, FLAT_METRICS)


def filled_with_ranks(flat: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """All flat rows with gaps filled, ``_dup_rank`` (1 = first row at its (agent_id, ts))
    and ``_rank`` (position among first rows in the agent's series).

    One window pass per slice serves the fills, the repeat ranking and the running
    count of kept rows. Only series of several slices have values to carry from one to
    another; these carries and rank offsets come from the two edge rows of each slice.
    Such slices are large and hence few, so their carries are broadcast.
    """
    keys = SERIES_KEYS
    sliced = time_slices(flat.select(*FLAT_COLUMNS), keys, "ts", rows_per_slice)
    long = sliced.filter(F.col(SLICE) > 0).select(*keys).distinct()
    edges = part_edges(_filled_in_slices(sliced.join(F.broadcast(long), keys, "left_semi")), keys, SLICE, FLAT_METRICS,
                       extra=[F.max(F.when(F.col("_pos_down") == 1, F.col("_local"))).alias("_kept")])
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumn("_offset", F.coalesce(F.sum("_kept").over(before), F.lit(0)))
    carries = part_carries(edges, keys, SLICE, FLAT_METRICS, keep=["_offset"])
    rows = _filled_in_slices(sliced).join(F.broadcast(carries), [*keys, SLICE], "left")
    rows = rows.withColumn(RANK, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("long")).drop(
        "_offset", "_local")
    return resolve_fills(rows, FLAT_METRICS, prefer="earlier")


def clean_with_slices(flat: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Clean rows plus the internal ``_slice`` and ``_rank`` columns."""
    kept = (filled_with_ranks(flat, rows_per_slice)
            .filter(F.col("_dup_rank") == 1).drop("_dup_rank"))
    return clip_metrics(kept)


def clean_telemetry(flat: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Clean flat telemetry in the flat table's columns (per_cpu dropped)."""
    return clean_with_slices(flat, rows_per_slice).select(*FLAT_COLUMNS)


def removed_repeats(flat: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """One row: number of rows removed as repeated (agent_id, ts)."""
    return (filled_with_ranks(flat, rows_per_slice)
            .agg(F.count_if(F.col("_dup_rank") > 1).cast("long").alias("n_removed")))


def clip_report(flat: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Per clipped metric: range before and after clipping and values moved."""
    before = filled_with_ranks(flat, rows_per_slice).filter(F.col("_dup_rank") == 1)
    aggs = []
    for name, (lo, hi) in CLIP_BOUNDS.items():
        c = F.col(name).cast("double")
        after = clip_value(c, lo, hi)
        aggs += [F.min(c).alias(f"{name}__old_min"), F.max(c).alias(f"{name}__old_max"),
                 F.min(after).alias(f"{name}__new_min"), F.max(after).alias(f"{name}__new_max"),
                 F.count_if(c.isNotNull() & (after != c)).alias(f"{name}__n")]
    wide = before.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("column_name"),
                     F.col(f"{name}__old_min").alias("old_min"),
                     F.col(f"{name}__old_max").alias("old_max"),
                     F.col(f"{name}__new_min").alias("new_min"),
                     F.col(f"{name}__new_max").alias("new_max"),
                     F.col(f"{name}__n").cast("long").alias("n_clipped"))
            for name in CLIP_BOUNDS]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
