"""Column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pin(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add columns computed once per row.

    Spark's optimiser inlines a projected expression into every later expression
    that refers to it, which would parse a body or walk a variant again for each
    reference. A generator output (exploding a one-element array) is an attribute
    that later expressions read instead.
    """
    packed = F.struct(*[e.alias(n) for n in exprs for e in [exprs[n]]])
    out = df.select("*", F.explode(F.array(packed)).alias("_pinned"))
    return out.select(*df.columns, *[F.col(f"_pinned.{n}").alias(n) for n in exprs])
