"""Engineered time-series features per agent.

For cpu and memory usage: lags 1, 2, 3, 6, 12; rolling mean and sample standard
deviation over 3, 6 and 12 rows; first difference; percent change; exponential
moving average (span 12, adjusted weights); momentum (x minus lag 12) and
volatility (12-row deviation, only with a full window). Plus calendar encodings
of the sample time (UTC) and two cpu/memory interactions. Engineered nulls are
finally filled from the next later value of the series, else the last earlier one.

All windows share one specification, so Spark plans them as one sort over one
shuffle. Series are laid out in blocks of ranks with a halo of earlier rows (see
``series``), which keeps a hot agent from landing in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.config import EMA_DECAY, ema_horizon
from hostlens.functions.timeparse import utc_hour, utc_weekday
from hostlens.operators.series import BLOCK, OWN, RANK, fill_gaps, halo_blocks
from hostlens.sources.samples import FLAT_COLUMNS

LAGS = [1, 2, 3, 6, 12]
ROLLING = [3, 6, 12]
SOURCES = {"cpu": "cpu_usage_percent", "memory": "memory_usage_percent"}

TIME_FEATURES = ["hour_of_day", "day_of_week", "is_weekend", "is_business_hour",
                 "hour_sin", "hour_cos", "day_sin", "day_cos"]


def engineered_columns() -> list[str]:
    """The 42 engineered feature names, in table order."""
    names = list(TIME_FEATURES)
    for k in LAGS:
        names += [f"cpu_lag_{k}", f"memory_lag_{k}"]
    for w in ROLLING:
        for c in SOURCES:
            names += [f"{c}_rolling_mean_{w}", f"{c}_rolling_std_{w}"]
    names += ["cpu_diff_1", "memory_diff_1", "cpu_pct_change_1", "memory_pct_change_1",
              "cpu_memory_interaction", "load_indicator", "cpu_ema_12", "memory_ema_12",
              "cpu_momentum", "memory_momentum", "cpu_volatility", "memory_volatility"]
    return names


ENGINEERED = engineered_columns()
FILLED_ENGINEERED = [c for c in ENGINEERED if c not in TIME_FEATURES]
FEATURE_COLUMNS = FLAT_COLUMNS + ENGINEERED


def pct_change(x: Column, prev: Column) -> Column:
    """x/prev - 1; with prev 0: null when x is 0, else infinity with the sign of x."""
    return (F.when(x.isNull() | prev.isNull(), F.lit(None).cast("double"))
            .when(prev != 0, x / prev - 1)
            .when(x == 0, F.lit(None).cast("double"))
            .when(x > 0, F.lit(float("inf")))
            .when(x < 0, F.lit(float("-inf"))))


def block_ema(x: Column, w: Window, rank: Column, origin: Column, decay: float = EMA_DECAY) -> Column:
    """Adjusted EMA as a ratio of two running sums inside a block.

    With e = rank - origin, numerator and denominator of the EMA at row r are
    decay**e_r * sum(decay**-e_j * x_j) and decay**e_r * sum(decay**-e_j) over the
    rows j <= r of the block (halo included); the common factor cancels. Null
    values are skipped by position. Running sums over an unbounded-preceding frame
    cost O(1) per row.
    """
    scale = F.pow(F.lit(decay), -(rank - origin).cast("double"))
    frame = w.rowsBetween(Window.unboundedPreceding, 0)
    num = F.sum(F.when(x.isNotNull(), scale * x)).over(frame)
    den = F.sum(F.when(x.isNotNull(), scale)).over(frame)
    return num / den


def time_features(ts: Column) -> list[Column]:
    h, d = utc_hour(ts), utc_weekday(ts)
    two_pi = 2.0 * math.pi
    return [
        h.alias("hour_of_day"), d.alias("day_of_week"),
        (d >= 5).cast("int").alias("is_weekend"),
        h.between(8, 18).cast("int").alias("is_business_hour"),
        F.sin(F.lit(two_pi) * h / 24).alias("hour_sin"), F.cos(F.lit(two_pi) * h / 24).alias("hour_cos"),
        F.sin(F.lit(two_pi) * d / 7).alias("day_sin"), F.cos(F.lit(two_pi) * d / 7).alias("day_cos"),
    ]


def window_features(w: Window, origin: Column) -> dict[str, Column]:
    """Engineered series columns over a window spec ordered by series rank.

    ``origin`` is a rank at or before the first row of each window partition.
    """
    out: dict[str, Column] = {}
    for c, src in SOURCES.items():
        x = F.col(src)
        for k in LAGS:
            out[f"{c}_lag_{k}"] = F.lag(x, k).over(w)
        for n in ROLLING:
            frame = w.rowsBetween(-(n - 1), 0)
            out[f"{c}_rolling_mean_{n}"] = F.avg(x).over(frame)
            out[f"{c}_rolling_std_{n}"] = F.stddev_samp(x).over(frame)
        prev = F.lag(x, 1).over(w)
        out[f"{c}_diff_1"] = x - prev
        out[f"{c}_pct_change_1"] = pct_change(x, prev)
        out[f"{c}_ema_12"] = block_ema(x, w, F.col(RANK), origin)
        out[f"{c}_momentum"] = x - F.lag(x, 12).over(w)
        f12 = w.rowsBetween(-11, 0)
        out[f"{c}_volatility"] = F.when(F.count(x).over(f12) == 12, F.stddev_samp(x).over(f12))
    cpu, mem = F.col(SOURCES["cpu"]), F.col(SOURCES["memory"])
    out["cpu_memory_interaction"] = cpu * mem / 100
    out["load_indicator"] = (cpu + mem) / 2
    return out


def max_block_rows(decay: float = EMA_DECAY) -> int:
    """Largest block for which the EMA running sums stay far inside double range."""
    return int(600.0 / -math.log(decay)) - ema_horizon(decay)


FEATURE_BLOCK_ROWS = 2048


# Engineered columns whose nulls can occur anywhere in a clean series (0 after 0).
ANYWHERE_NULLS = ["cpu_pct_change_1", "memory_pct_change_1"]
# Longest lookback among the other engineered columns: their nulls lie in the first
# HEAD_ROWS rows of a series, and the next later value is at most that far ahead.
HEAD_ROWS = max(LAGS)


TARGET_COLUMN = "_target_cpu"
TARGET_TIME = "_target_ts"


def feature_table(clean: DataFrame, rows_per_block: int = FEATURE_BLOCK_ROWS,
                  keys: tuple[str, ...] = ("agent_id",),
                  target_horizon: int = 6) -> DataFrame:
    """Feature rows from clean rows that carry their series ``_rank``.

    Series are cut into blocks of ``rows_per_block`` ranks, each with a halo of
    the earlier rows the longest lookback needs (the EMA horizon, beyond which the
    remaining weight is below double precision). All windows then run per
    (agent, block): a hot agent spreads over many tasks.

    The final fill (next later value, else last earlier one) relies on the input
    being clean: a clean series has no gaps, so engineered nulls other than
    percent change only occur at its head (the first 12 rows, before the first
    value of the column), where the first value of the first block fills them; percent-change nulls (0 after 0) can occur anywhere and use the
    unbounded fill with carries across blocks. Output: the clean columns, the 42
    engineered columns, ``_rank`` and ``_target_cpu`` (CPU usage ``target_horizon``
    rows later, from a forward halo, for the training set) with its time ``_target_ts``.
    """
    keys = list(keys)
    horizon = ema_horizon()
    if not max(horizon, HEAD_ROWS + 1) <= rows_per_block <= max_block_rows():
        raise ValueError(f"rows_per_block must lie in [{horizon}, {max_block_rows()}]")
    blocks = halo_blocks(clean, rows_per_block, back=horizon, forward=target_horizon)
    w = Window.partitionBy(*keys, BLOCK).orderBy(RANK)
    origin = F.col(BLOCK) * F.lit(rows_per_block) - F.lit(horizon)
    feats = window_features(w, origin)
    computed = blocks.select(
        *[F.col(c) for c in FLAT_COLUMNS], F.col(RANK), F.col(BLOCK), F.col(OWN),
        *time_features(F.col("ts")),
        *[feats[n].alias(n) for n in ENGINEERED if n in feats],
        F.lead(F.col(SOURCES["cpu"]), target_horizon).over(w).alias(TARGET_COLUMN),
        F.lead("ts", target_horizon).over(w).alias(TARGET_TIME))
    # Head nulls precede the first non-null value of their column, and only the
    # first block holds a series head: that value, taken over the whole block
    # (computed once per partition), is the next later value of every head null.
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_block = F.col(BLOCK) == 0
    head_filled = computed.select(*[
        F.coalesce(F.col(c), F.when(first_block, F.first(F.when(F.col(OWN), F.col(c)), ignorenulls=True)
                                    .over(whole))).alias(c)
        if c in FILLED_ENGINEERED and c not in ANYWHERE_NULLS else F.col(c)
        for c in computed.columns])
    filled = fill_gaps(head_filled, keys, BLOCK, [RANK], ANYWHERE_NULLS, prefer="later", use=F.col(OWN))
    return filled.filter(F.col(OWN)).select(*FEATURE_COLUMNS, RANK, TARGET_COLUMN, TARGET_TIME)
