"""Exact quantiles without holding a whole column in one task.

A mergeable KLL sketch of every metric, built in one scan, tells between which two
values a wanted order statistic lies. Another scan counts the values below that bracket
and fetches the distinct ones inside it with their counts. Where a bracket would hold
too many rows, a sketch of its own narrows it first. So up to a hundred million values
of a metric take two scans, and up to 10^10 three. Quartiles are linear between the
order statistics at positions floor((n-1)q) and the next one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLLECT_LIMIT = 200_000
SKETCH_SIZE = 4000
BRACKET = ["metric", "low", "high"]


def _within(data: DataFrame, asked: DataFrame) -> DataFrame:
    """Values of each bracket as ``inside``; it is null for the smaller ones of the metric."""
    brackets = asked.select(*BRACKET).distinct()  # at most one for each wanted statistic
    return data.join(F.broadcast(brackets), "metric").filter(F.col("value") <= F.col("high")).withColumn(
        "inside", F.when(F.col("value") >= F.col("low"), F.col("value")))


def _narrowed(data: DataFrame, asked: DataFrame, sketch_size: int, error: float) -> list[tuple]:
    """``metric``, ``k``, a narrower ``low`` and ``high``, and the rows that the bracket held so far."""
    steps = math.ceil(1 / error)
    sketches = _within(data, asked).groupBy(*BRACKET).agg(
        F.count_if(F.col("inside").isNull()).alias("below"), F.count("inside").alias("n"),
        F.kll_sketch_agg_double("inside", F.lit(sketch_size)).alias("sketch")).filter("n > 0")
    points = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(i / steps) for i in range(steps + 1)]))
    out = []
    for r in asked.join(sketches.select(*BRACKET, "below", "n", points.alias("points")), BRACKET).collect():
        at = min(max((r["k"] - r["below"]) / r["n"], 0.0), 1.0) * steps
        out.append((r["metric"], r["k"], r["points"][max(math.floor(at) - 1, 0)], r["points"][min(math.ceil(at) + 2, steps)], r["n"]))
    return out


def order_statistics(long: DataFrame, wanted: list[tuple[str, int]], collect_limit: int = COLLECT_LIMIT,
                     sketch_size: int = SKETCH_SIZE) -> dict:
    """Exact k-th smallest value (0-based) per (metric, k) over non-null values of
    a long (metric, value) frame. Returns {(metric, k): value}.

    ``k`` must be below the metric's number of values.
    """
    spark = long.sparkSession
    data = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    error = 4 / sketch_size  # share of the rows by which a rank may be misjudged; about three times the usual error
    table = lambda rows: spark.createDataFrame([r[:4] for r in rows], "metric string, k long, low double, high double")
    found: dict = {}
    while wide := [(m, k, -math.inf, math.inf) for m, k in wanted if (m, k) not in found]:
        ready = []
        while wide:
            before = set(r[:4] for r in wide)
            narrower = _narrowed(data, table(wide), sketch_size, error)
            # a bracket that stays as it is holds few different values
            wide = [r for r in narrower if 4 * error * r[4] > collect_limit and r[2] < r[3] and r[:4] not in before]
            ready += [r for r in narrower if r not in wide]
        counts = defaultdict(list)
        for r in _within(data, table(ready)).groupBy(*BRACKET, "inside").count().collect():
            counts[r["metric"], r["low"], r["high"]].append((-math.inf if r["inside"] is None else r["inside"], r["count"]))
        for values in counts.values():
            values.sort()
        for metric, k, low, high, _ in ready:
            upto = 0
            for value, n in counts[metric, low, high]:
                upto += n
                if upto > k:
                    if value > -math.inf:
                        found[metric, k] = value
                    break
        error = min(4 * error, 1.0)  # for the rare statistic outside its bracket
    return found


def exact_quartiles(long: DataFrame, counts: dict[str, int], qs=(0.25, 0.5, 0.75)) -> dict:
    """{metric: [quantile per q]} with linear interpolation between order statistics."""
    wanted = set()
    plan = {}
    for metric, n in counts.items():
        if not n:
            continue
        for q in qs:
            pos = (n - 1) * q
            k = int(math.floor(pos))
            k2 = min(k + 1, n - 1)
            plan[(metric, q)] = (k, k2, pos - k)
            wanted.update({(metric, k), (metric, k2)})
    stats = order_statistics(long, sorted(wanted))
    out = {}
    for metric, n in counts.items():
        vals = []
        for q in qs:
            if (metric, q) not in plan:
                vals.append(None)
                continue
            k, k2, frac = plan[(metric, q)]
            a, b = stats[(metric, k)], stats[(metric, k2)]
            vals.append(a + (b - a) * frac)
        out[metric] = vals
    return out


def grouped_medians(long: DataFrame, groups: list[str], cut, partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts)."""
    def middle(n: Column) -> Column:
        return F.array_distinct(F.array(F.floor((n - 1) / 2), F.floor(n / 2)))
    return grouped_order_statistics(long, groups, middle, cut, partitions).withColumnRenamed("value", "median")


def grouped_order_statistics(long: DataFrame, groups: list[str], ranks: Callable[[Column], Column], cut,
                             partitions: int | None = None) -> DataFrame:
    """Per group the mean of its sorted values at the places ``ranks(row count)``, an array counted from 0.

    Nulls and NaN don't count; a group that has none of the places gives no row.
    Rows are range-partitioned by (groups, value), so a group holding a large share
    of all rows is spread over many tasks, and sorted within partitions. A row's
    rank inside its group is the count of the group's rows in earlier partitions
    plus its position within the partition, both from small per-(partition, group)
    tables. ``cut`` materialises the ranked rows (range bounds come from sampling,
    so the ranking must be computed once).
    """
    data = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    n_parts = partitions or int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = cut(data.repartitionByRange(n_parts, *groups, "value").sortWithinPartitions(*groups, "value")
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_pos", F.monotonically_increasing_id()))
    parts = ranked.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_c"), F.min("_pos").alias("_first"))
    from pyspark.sql import Window
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(*groups)
    parts = (parts.withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0)))
             .withColumn("_n", F.sum("_c").over(total)))
    # Partitions holding a wanted rank of their group, with the local positions.
    wanted = (parts.withColumn("_k", F.explode(ranks(F.col("_n"))))
              .filter((F.col("_k") >= F.col("_offset")) & (F.col("_k") < F.col("_offset") + F.col("_c")))
              .select("_pid", *groups, (F.col("_first") + F.col("_k") - F.col("_offset")).alias("_pos")))
    picked = ranked.join(wanted, ["_pid", *groups, "_pos"])
    return picked.groupBy(*groups).agg(F.avg("value").alias("value"))
