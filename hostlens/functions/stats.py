"""Means, variances and correlations of many columns from one pass over the rows.

Every task folds its batches into co-moments: for each pair of columns the number of
rows that have both, the mean and squared deviation of either over these rows, and their
joint deviation. Such tables merge exactly (Chan, Golub and LeVeque, 1979), so missing
values need no second pass, and only one small table per task is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGE_GROUPS = 256
# What is left of equal values by rounding:
EQUAL = 1e-12      # squared deviations below this share of the squares that they are the rest of
ROUNDING = 1e-13   # a deviation below this share of the mean


def number_table(columns: Sequence[pa.Array]) -> np.ndarray:
    """One row of doubles per column; null is NaN."""
    return np.stack([c.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False) for c in columns])


def _batch_moments(x: np.ndarray) -> np.ndarray:
    """Co-moments of a table whose missing values are NaN: counts, means, squared and joint deviations,
    each a matrix in which [i, j] is about column i over the rows that have j too."""
    known = ~np.isnan(x)
    has = known.astype(float)
    first = x[known.argmax(axis=0), np.arange(x.shape[1])]
    centre = np.where(np.isnan(first), 0.0, first)
    centre = centre + np.where(known, x - centre, 0.0).sum(axis=0) / np.maximum(known.sum(axis=0), 1)
    z = np.where(known, x - centre, 0.0)
    n, sums = has.T @ has, z.T @ has
    rows = np.maximum(n, 1)
    raw = (z * z).T @ has
    squares = raw - sums * sums / rows
    squares[squares <= EQUAL * raw] = 0.0
    return np.stack([n, np.where(n > 0, centre[:, None] + sums / rows, 0.0), squares, z.T @ z - sums * sums.T / rows])


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    n = a[0] + b[0]
    rows = np.maximum(n, 1)
    apart, weight = b[1] - a[1], a[0] * b[0] / rows
    return np.stack([n, np.where(a[0] > 0, a[1] + apart * b[0] / rows, b[1]), a[2] + b[2] + apart * apart * weight,
                     a[3] + b[3] + apart * apart.T * weight])


def co_moments(df: DataFrame, cols: dict[str, Column]) -> np.ndarray:
    """The co-moments of the named expressions, in their order; null, NaN and infinite values are missing.

    The columns leave Spark as they are: code generated for expressions on dozens of them
    grows too long for the JVM to compile and runs many times slower.
    """
    p = len(cols)

    def fold(tables: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros((4, p, p))
        for t in tables:
            total = _merged(total, t)
        return total

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (number_table(b.columns).T for b in batches if b.num_rows)
        tables = (_batch_moments(np.where(np.isfinite(x), x, np.nan)) for x in values)
        yield pa.RecordBatch.from_arrays([pa.array([fold(tables).ravel()], pa.list_(pa.float64()))], ["moments"])

    def of_tables(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"moments": [fold(m.reshape(4, p, p) for m in pdf["moments"]).ravel()]})

    parts = df.select(*[e.alias(f"_{i}") for i, e in enumerate(cols.values())]).mapInArrow(of_rows, "moments array<double>")
    merged = parts.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("group")).applyInPandas(of_tables, "moments array<double>")
    return fold(np.array(r["moments"]).reshape(4, p, p) for r in merged.collect())


def _variances(moments: np.ndarray) -> np.ndarray:
    n, means, squares, _ = moments
    spread = squares / np.maximum(n, 1)
    return np.where(np.sqrt(spread) <= ROUNDING * np.abs(means), 0.0, spread)


def column_variances(df: DataFrame, cols: dict[str, Column]) -> dict:
    """{name: (n, mean, population variance)} over the values that aren't missing; mean and variance are null without any."""
    moments = co_moments(df, cols)
    variances = _variances(moments)
    return {name: (int(n), float(moments[1, i, i]), float(variances[i, i])) if (n := moments[0, i, i]) else (0, None, None)
            for i, name in enumerate(cols)}


def correlations(df: DataFrame, cols: dict[str, Column]) -> dict:
    """{(a, b): (n, r)} for every ordered pair of names: the rows that have both, and Pearson's r over them
    (1 for a column with itself), which is null if either is constant there."""
    moments = co_moments(df, cols)
    n, variances, joint = moments[0], _variances(moments), moments[3]
    out = {}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = None
            if variances[i, j] > 0 and variances[j, i] > 0:
                r = 1.0 if i == j else float(np.clip(joint[i, j] / n[i, j] / np.sqrt(variances[i, j] * variances[j, i]), -1.0, 1.0))
            out[a, b] = (int(n[i, j]), r)
    return out
