"""The random forest on rows made up for these tests."""

import numpy as np
from pyspark.sql import functions as F
from hostlens.plans import learning


def _rows(spark, n=2000):
    """Targets of 0, 20, 40 and 60 in equal parts, told by two of the features; the others repeat little numbers."""
    other = [F.pmod(F.col("id") * (i + 3), F.lit(7)).cast("double").alias(f) for i, f in enumerate(learning.FEATS[2:])]
    steps = [(F.floor(F.col("id") / k) % 2).cast("double").alias(f) for k, f in zip((1, 2), learning.FEATS)]
    return spark.range(n).select((F.col("id") % 4 * 20).cast("double").alias("target"), *steps, *other)


def test_partitions_do_not_change_the_forest(spark):
    rows = _rows(spark)
    one, many = (learning._forest(rows.repartition(n)) for n in (1, 7))
    scored = [learning._forest_scored(m, rows.limit(40).orderBy("target")).toPandas()["prediction"].to_numpy() for m in (one, many)]
    assert np.array_equal(*scored)
