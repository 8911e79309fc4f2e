"""Means, variances and correlations against numpy, with values missing and constant."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hostlens.functions.stats import column_variances, correlations


def test_moments_with_missing_values_in_any_partitioning(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(700, 6)) * [1, 1e-3, 1e4, 1, 1, 1] + [0, 1e6, -5, 0, 0, 0]
    x[:, 2] += 1e4 * x[:, 0]
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 3] = 0.1                                     # constant
    x[:, 4] = np.where(np.isnan(x[:, 0]), x[:, 4], 0.7)  # constant where the first column is known
    x[:, 5] = np.nan
    names = list("abcdef")
    for parts in (1, 7, 300):
        df = spark.createDataFrame(pd.DataFrame(x, columns=names)).repartition(parts)
        cols = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in names}
        stats, found = column_variances(df, cols), correlations(df, cols)
        for i, a in enumerate(names[:5]):
            own = x[~np.isnan(x[:, i]), i]
            assert stats[a][0] == len(own) and np.isclose(stats[a][1], own.mean()) and np.isclose(stats[a][2], own.var(), rtol=1e-6)
            for j, b in enumerate(names[:5]):
                both = x[~np.isnan(x[:, i]) & ~np.isnan(x[:, j])]
                n, r = found[a, b]
                constant = len(set(both[:, i])) == 1 or len(set(both[:, j])) == 1
                assert n == len(both) and (r is None if constant else np.isclose(r, np.corrcoef(both[:, i], both[:, j])[0, 1], atol=1e-9)), (a, b)
        assert stats["d"][2] == 0 and stats["f"] == (0, None, None) and found["a", "f"] == (0, None)


def test_moments_of_no_rows(spark):
    empty = spark.createDataFrame([], "a double, b double")
    cols = {c: F.col(c) for c in "ab"}
    assert column_variances(empty, cols) == {"a": (0, None, None), "b": (0, None, None)}
    assert correlations(empty, cols)["a", "b"] == (0, None)


def test_infinite_values_are_missing(spark):
    df = spark.createDataFrame([(1.0, 2.0), (float("inf"), 5.0), (3.0, 6.0), (None, 0.0)], "a double, b double")
    cols = {c: F.col(c) for c in df.columns}
    assert column_variances(df, cols)["a"] == (2, 2.0, 1.0)
    assert correlations(df, cols)["a", "b"] == (2, 1.0)
