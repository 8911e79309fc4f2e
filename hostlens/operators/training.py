"""Supervised training set for CPU forecasting, its split, scalers and feature statistics.

The training set pairs each feature row with the CPU usage six samples later in
the same agent's series (an equi-join on the series rank), keeps the 11 flat
metrics and the 42 engineered features, turns infinite values into nulls and
standard-scales every feature with population statistics.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions.stats import column_variances, correlations

from hostlens.operators.features import ENGINEERED
from hostlens.operators.series import BLOCK, OWN, RANK, halo_blocks
from hostlens.sources.samples import FLAT_METRICS

TRAINING_FEATURES = FLAT_METRICS + ENGINEERED
HORIZON = 6
TEST_SIZE = 0.2
SEED = 42


def finite(c: Column) -> Column:
    """The value as double, null when infinite or NaN."""
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)


def check_features(requested: Sequence[str] | None) -> list[str]:
    if requested is None:
        return list(TRAINING_FEATURES)
    unknown = [f for f in requested if f not in TRAINING_FEATURES]
    if unknown:
        raise ValueError(f"no such training features: {', '.join(unknown)}")
    return list(requested)


def with_targets(features: DataFrame, pairs: Sequence[tuple[str, int]], rows_per_block: int = 2048) -> DataFrame:
    """Feature rows with ``target_<column>_<h>`` per (column, h): the column's value h rows later in the
    agent's series, and ``target_ts_<h>``, that row's time. Both are null where the series ends before.

    Blocks of ranks with the next rows as a margin keep a hot agent spread over many tasks.
    """
    unknown = sorted({c for c, _ in pairs} - set(features.columns))
    if unknown:
        raise ValueError(f"no such target columns: {', '.join(unknown)}")
    steps = sorted({h for _, h in pairs})
    blocks = halo_blocks(features, rows_per_block, back=0, forward=max(steps))
    w = Window.partitionBy("agent_id", BLOCK).orderBy(RANK)
    return blocks.select(*features.columns, OWN, *[F.lead("ts", h).over(w).alias(f"target_ts_{h}") for h in steps],
                         *[F.lead(c, h).over(w).cast("double").alias(f"target_{c}_{h}") for c, h in pairs]
                         ).filter(F.col(OWN)).drop(OWN)


def scaler_stats(rows: DataFrame, feats: Sequence[str]) -> DataFrame:
    """(feature, mean, std): population statistics of finite non-null values; std 0 -> 1.

    One pass over the rows; only the per-feature numbers reach the driver.
    """
    stats = column_variances(rows, {f: F.col(f) for f in feats})
    out = []
    for f in feats:
        n, mean, var = stats[f]
        std = var ** 0.5 if var is not None else None
        out.append((f, mean, 1.0 if std == 0 else std))
    return rows.sparkSession.createDataFrame(out, "feature string, mean double, std double")


def stats_map(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """{feature: (mean, std)} from a scaler table (one row per feature, bounded)."""
    return {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}


def standardised(feature: str, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std of the finite value, with the fitted numbers as literals."""
    if mean is None or std is None:
        return F.lit(None).cast("double")
    return (finite(F.col(feature)) - F.lit(float(mean))) / F.lit(float(std))


def scaled_wide(rows: DataFrame, stats: DataFrame, feats: Sequence[str]) -> DataFrame:
    """seq, agent_id, ts, target and one standard-scaled column per feature."""
    m = stats_map(stats)
    return rows.select("seq", "agent_id", "ts", "target",
                       *[standardised(f, *m.get(f, (None, None))).alias(f) for f in feats])


def training_long(rows: DataFrame, stats: DataFrame, feats: Sequence[str]) -> DataFrame:
    """One row per (seq, feature): raw and scaled value.

    Values are scaled after the rows are spread out, by one expression for all features.
    """
    m = stats_map(stats)
    fitted = [m.get(f, (None, None)) for f in feats]
    names, means, stds = (F.array(*[F.lit(v) for v in values]) for values in (feats, *zip(*fitted)))
    values = F.posexplode(F.array(*[F.col(f).cast("double") for f in feats])).alias("_at", "_value")
    at = F.col("_at")
    return (rows.select("seq", "agent_id", "ts", "target", values)
            .select("seq", "agent_id", "ts", "target", F.get(names, at).alias("feature"), finite(F.col("_value")).alias("raw_value"), at)
            .select("seq", "agent_id", "ts", "target", "feature", "raw_value",
                    ((F.col("raw_value") - F.get(means.cast("array<double>"), at)) / F.get(stds.cast("array<double>"), at)).alias("scaled_value")))


def _split_hash(seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("seq").cast("string")))


def _hashed(seqs: DataFrame, seed: int, prefix_chars: int) -> DataFrame:
    """Each seq once with its hash ``_h`` and bucket ``_b``, the hash's first digits."""
    return seqs.select("seq").distinct().withColumn("_h", _split_hash(seed)).withColumn("_b", F.substring("_h", 1, prefix_chars))


def split_limits(seqs: DataFrame, ranks: Callable[[int], Sequence[int]], seed: int = SEED,
                 prefix_chars: int = 4) -> tuple[int, list[tuple[str, int]]]:
    """The number of different seqs, and the hash and seq that stand at some ranks of the order of ``split_ranks``.

    ``ranks`` gives these ranks for that number. ``split_cell`` then tells from a row alone
    between which of them it lies, so wide rows need not be joined with their ranks.
    """
    rows = _hashed(seqs, seed, prefix_chars)
    buckets = sorted(tuple(r) for r in rows.groupBy("_b").count().collect())
    ends = list(accumulate(n for _, n in buckets))
    total = ends[-1] if ends else 0
    wanted = list(ranks(total))
    places = {}
    for r in wanted:
        if r > 0:
            i = bisect_left(ends, r)
            places[r] = (buckets[i][0], r - ends[i] + buckets[i][1])
    found = {}
    if places:
        local = F.row_number().over(Window.partitionBy("_b").orderBy("_h", "seq"))
        near = rows.filter(F.col("_b").isin(sorted({b for b, _ in places.values()}))).withColumn("_local", local)
        at = F.concat_ws(":", "_b", "_local").isin([f"{b}:{i}" for b, i in places.values()])
        found = {(r["_b"], r["_local"]): (r["_h"], r["seq"]) for r in near.filter(at).collect()}
    return total, [found[places[r]] if r > 0 else ("", 0) for r in wanted]


def split_cell(limits: Sequence[tuple[str, int]], seed: int = SEED) -> Column:
    """How many of the ascending ``limits`` a row comes after in the order of ``split_ranks``."""
    h = _split_hash(seed)
    after = [(h > digest) | ((h == digest) & (F.col("seq") > seq)) for digest, seq in limits]
    return sum((a.cast("int") for a in after), F.lit(0))


def held_out_rows(n: int, test_size: float = TEST_SIZE) -> int:
    """How many of ``n`` rows, the first in the order of ``split_ranks``, are for tests."""
    return math.floor(n * test_size)


def split_ranks(seqs: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED,
                prefix_chars: int = 4) -> DataFrame:
    """(seq, split_rank, is_test): rows ordered by md5('<seed>:<seq>'), ties by seq.

    The rank is global but computed without a global sort: rows are grouped by
    the first ``prefix_chars`` hex digits of the hash (uniform buckets), ranked
    inside their bucket, and offset by the row count of all smaller buckets.
    """
    rows = _hashed(seqs, seed, prefix_chars)
    local = rows.withColumn("_local", F.row_number().over(Window.partitionBy("_b").orderBy("_h", "seq")))
    counts = rows.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                            F.sum("_c").over(Window.partitionBy()).alias("_n"))
    out = local.join(F.broadcast(offsets) if prefix_chars <= 4 else offsets, "_b")
    n_test = F.floor(F.col("_n") * F.lit(test_size))
    return out.select("seq", (F.col("_off") + F.col("_local")).cast("long").alias("split_rank"),
                      ((F.col("_off") + F.col("_local")) <= n_test).alias("is_test"),
                      n_test.cast("long").alias("n_test"), F.col("_n").cast("long").alias("n"))


def minmax_long(rows: DataFrame, feats: Sequence[str]) -> DataFrame:
    """Per (seq, feature): fitted lo, hi and (x-lo)/(hi-lo) (0 when hi = lo)."""
    aggs = []
    for i, f in enumerate(feats):
        aggs += [F.min(finite(F.col(f))).alias(f"lo{i}"), F.max(finite(F.col(f))).alias(f"hi{i}")]
    bounds = rows.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), finite(F.col(f)).alias("x"),
                               F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"))
                      for i, f in enumerate(feats)])
    x, lo, hi = F.col("c.x"), F.col("c.lo"), F.col("c.hi")
    scaled = F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))
    return (rows.crossJoin(F.broadcast(bounds)).select("seq", F.explode(cells).alias("c"))
            .select("seq", F.col("c.feature").alias("feature"), lo.alias("lo"), hi.alias("hi"), scaled.alias("scaled")))


def f_regression(rows: DataFrame, feats: Sequence[str], target: str = "target") -> DataFrame:
    """Univariate F statistic of each feature against the target, ranked."""
    cols = {f: F.col(f) for f in feats}
    cols["__target"] = F.col(target).cast("double")
    found = correlations(rows, cols)
    out = []
    for f in feats:
        n, r = found[f, "__target"]
        f_stat = r * r / (1 - r * r) * (n - 2) if r is not None and r * r < 1 else None
        out.append((f, n, r, f_stat))
    out.sort(key=lambda t: (t[3] is None, -(t[3] or 0.0), t[0]))
    ranked = [t + (i + 1,) for i, t in enumerate(out)]
    return rows.sparkSession.createDataFrame(ranked, "feature string, n bigint, r double, f_stat double, rank int")


def top_variance_features(rows: DataFrame, feats: Sequence[str], k: int = 15) -> list[str]:
    """Names of the k features with the largest population variance (ties by name)."""
    stats = column_variances(rows, {f: F.col(f) for f in feats})
    scored = [(f, stats[f][2]) for f in feats if stats[f][2] is not None]
    scored.sort(key=lambda t: (-t[1], t[0]))
    return [f for f, _ in scored[:k]]


def corr_matrix(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of the named features (pairwise complete rows)."""
    out = [(a, b, r) for (a, b), (_, r) in correlations(rows, {f: F.col(f) for f in names}).items()]
    return rows.sparkSession.createDataFrame(out, "f1 string, f2 string, r double")


def top_deviations(stats: dict[str, tuple[float, float]], feats: Sequence[str], n: int = 5) -> Column:
    """The n features of a row that deviate most from the population, in standard deviations."""
    items = []
    for f in feats:
        x = finite(F.col(f))
        mean, std = stats[f]
        if mean is None:
            continue
        dev = F.abs(x - F.lit(float(mean))) / F.lit(float(std))
        items.append(F.when(x.isNotNull(), F.struct((-dev).alias("k"), F.lit(f).alias("feature"),
                                                    x.alias("value"), dev.alias("deviation"))))
    return F.slice(F.sort_array(F.filter(F.array(*items), lambda e: e.isNotNull())), 1, n)


def explain_topn(rows: DataFrame, feats: Sequence[str], n: int = 5) -> DataFrame:
    """One row per row and rank: the features that ``top_deviations`` names."""
    ranked = top_deviations(stats_map(scaler_stats(rows, feats)), feats, n)
    return (rows.select("seq", F.posexplode(ranked).alias("rank", "e"))
            .select("seq", (F.col("rank") + 1).cast("int").alias("rank"), "e.feature", "e.value", "e.deviation"))
