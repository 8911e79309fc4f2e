import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hostlens.operators import profile
from hostlens.operators import training as tr


def test_split_rank_matches_sorted_hashes(spark):
    seqs = spark.range(1, 2001).select(F.col("id").alias("seq"))
    got = tr.split_ranks(seqs, prefix_chars=2).toPandas().sort_values("split_rank")
    want = sorted(range(1, 2001), key=lambda s: (hashlib.md5(f"42:{s}".encode()).hexdigest(), s))
    assert got["seq"].tolist() == want
    assert int(got["is_test"].sum()) == 400
    assert got[got["is_test"]]["split_rank"].max() == 400


def test_f_regression_and_minmax(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"seq": np.arange(300), "a": rng.normal(size=300), "b": np.ones(300),
                        "c": rng.normal(size=300)})
    pdf["target"] = 2 * pdf["a"] + rng.normal(scale=0.5, size=300)
    pdf.loc[5, "c"] = np.inf
    df = spark.createDataFrame(pdf)
    got = {r["feature"]: r for r in tr.f_regression(df, ["a", "b", "c"]).collect()}
    r = np.corrcoef(pdf["a"], pdf["target"])[0, 1]
    assert np.isclose(got["a"]["f_stat"], r * r / (1 - r * r) * 298)
    assert got["b"]["r"] is None and got["b"]["rank"] == 3 and got["a"]["rank"] == 1
    assert got["c"]["n"] == 299
    mm = tr.minmax_long(df, ["a", "b"]).toPandas()
    assert mm[mm.feature == "b"]["scaled"].eq(0).all()
    a = mm[mm.feature == "a"]
    assert np.isclose(a["scaled"].min(), 0) and np.isclose(a["scaled"].max(), 1)


def test_describe_and_histogram_match_numpy(spark):
    rng = np.random.default_rng(2)
    vals = rng.normal(50, 20, size=501)
    pdf = pd.DataFrame({"cpu_usage_percent": vals})
    pdf.loc[3, "cpu_usage_percent"] = None
    df = spark.createDataFrame(pdf)
    d = profile.describe(df, ["cpu_usage_percent"]).first()
    x = pdf["cpu_usage_percent"].dropna().to_numpy()
    assert d["count"] == 500 and np.isclose(d["std"], x.std(ddof=1))
    assert np.allclose([d["p25"], d["p50"], d["p75"]], np.quantile(x, [0.25, 0.5, 0.75]))
    h = profile.histogram(df, "cpu_usage_percent", 50).orderBy("bin").toPandas()
    counts, _ = np.histogram(x, bins=50)
    assert h["n"].tolist() == counts.tolist()
    const = profile.histogram(spark.createDataFrame([(7.0,), (7.0,)], "v double"), "v", 50).toPandas()
    assert const["n"].sum() == 2 and np.isclose(const["bin_lo"].min(), 6.5)


def test_exact_order_statistics_by_refinement(spark):
    from hostlens.operators.quantiles import order_statistics
    rng = np.random.default_rng(5)
    a = rng.normal(size=4000)
    b = np.repeat([1.0, 2.0, 3.0], 700)
    long = spark.createDataFrame(pd.DataFrame({"metric": ["a"] * len(a) + ["b"] * len(b),
                                               "value": np.concatenate([a, b])}))
    wanted = [("a", 0), ("a", 1999), ("a", 3999), ("b", 699), ("b", 700), ("b", 2099)]
    got = order_statistics(long, wanted, collect_limit=40, sketch_size=200)
    sa = np.sort(a)
    assert got[("a", 0)] == sa[0] and got[("a", 1999)] == sa[1999] and got[("a", 3999)] == sa[3999]
    assert (got[("b", 699)], got[("b", 700)], got[("b", 2099)]) == (1.0, 2.0, 3.0)


def test_grouped_medians_with_a_hot_group(spark):
    from hostlens.operators.quantiles import grouped_medians
    from hostlens.plans.stages import cut
    rng = np.random.default_rng(9)
    parts = [pd.DataFrame({"g": "hot", "value": rng.normal(size=5000)})]
    for i in range(30):
        parts.append(pd.DataFrame({"g": f"g{i}", "value": rng.integers(0, 5, size=int(rng.integers(1, 40))).astype(float)}))
    pdf = pd.concat(parts, ignore_index=True)
    pdf.loc[3, "value"] = np.nan
    got = grouped_medians(spark.createDataFrame(pdf), ["g"], cut=cut(spark), partitions=7).toPandas()
    want = pdf.dropna().groupby("g")["value"].median()
    got = got.set_index("g")["median"].sort_index()
    assert np.allclose(got.to_numpy(), want.sort_index().to_numpy())


def test_limits_split_rows_as_their_ranks_do(spark):
    seqs = spark.range(0, 3000, 7).withColumnRenamed("id", "seq").union(spark.range(70).toDF("seq"))
    marks = [0, 1, 50, 51, 200, 486]
    n, limits = tr.split_limits(seqs, lambda n: marks, prefix_chars=2)
    ranked = tr.split_ranks(seqs, prefix_chars=2).withColumn("cell", tr.split_cell(limits)).toPandas()
    assert n == len(ranked) == 489
    assert ranked["cell"].tolist() == [sum(m < r for m in marks) for r in ranked["split_rank"]]
