"""Forecasting and feature-analysis jobs on the supervised training set."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import linear
from hostlens.operators import training as tr
from hostlens.operators.forest import RegressionForest, fit_regression_forest
from hostlens.operators.models import recommendation
from hostlens.plans import stages

FEATS = tr.TRAINING_FEATURES
N_FOLDS = 5
RIDGE_ALPHA = 1.0
LASSO_ALPHA = 0.1
MODEL_ORDER = ["linear_regression", "ridge", "lasso", "random_forest"]


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows that have a target six samples ahead (raw feature values)."""
    from hostlens.operators.features import TARGET_COLUMN

    def build():
        feats = stages.feature_rows(spark, data_dir)
        return feats.filter(F.col(TARGET_COLUMN).isNotNull()).withColumnRenamed(TARGET_COLUMN, "target")
    return stages._stage(spark, ("training_rows", data_dir), build)


def scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        return stages.cut(spark)(tr.scaler_stats(training_rows(spark, data_dir), FEATS))
    return stages._stage(spark, ("scaler", data_dir), build)


def scaled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled wide training rows with is_test, which each row gets from its own hash without a join."""
    def build():
        rows = training_rows(spark, data_dir)
        _, limits = tr.split_limits(rows, lambda n: [tr.held_out_rows(n)])
        wide = tr.scaled_wide(rows, scaler(spark, data_dir), FEATS)
        return wide.withColumn("is_test", tr.split_cell(limits) == 0)
    return stages._stage(spark, ("scaled_rows", data_dir), build)


def scaled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled wide training rows with split_rank, is_test, n_test and n."""
    rows = scaled_rows(spark, data_dir).drop("is_test")
    return rows.join(tr.split_ranks(rows), "seq")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.training_long(training_rows(spark, data_dir), scaler(spark, data_dir), FEATS)


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaler(spark, data_dir)


def split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.split_ranks(training_rows(spark, data_dir)).select("seq", "split_rank", "is_test")


def minmax_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.minmax_long(training_rows(spark, data_dir), FEATS)


def feature_f_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.f_regression(training_rows(spark, data_dir), FEATS)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = stages.feature_rows(spark, data_dir)
    return tr.corr_matrix(feats, tr.top_variance_features(feats, FEATS, 15))


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from hostlens.operators.quantiles import exact_quartiles
    rows = training_rows(spark, data_dir).select("seq", "target").dropDuplicates(["seq"])
    first = rows.agg(F.count(F.lit(1)).alias("n"), F.count("target").alias("k"), F.avg("target").alias("mean")).first()
    long = rows.select(F.lit("target").alias("metric"), F.col("target").cast("double").alias("value"))
    median = exact_quartiles(long, {"target": first["k"]}, qs=(0.5,))["target"][0] if first["k"] else None
    return spark.createDataFrame([(first["n"], first["mean"], median)], "n bigint, mean double, median double")


def deviation_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.explain_topn(stages.feature_rows(spark, data_dir), FEATS, 5)


def _train_test(spark, data_dir):
    data = scaled_rows(spark, data_dir)
    return data.filter(~F.col("is_test")), data.filter(F.col("is_test"))


def _train_triangle(spark, data_dir) -> np.ndarray:
    train, _ = _train_test(spark, data_dir)
    return linear.keyed_triangles(train, F.lit("train"), FEATS)["train"]


def _metrics(df: DataFrame, coef: np.ndarray, feats=FEATS) -> dict:
    return df.select(F.col("target"), linear.prediction(coef, feats).alias("_p")) \
        .transform(lambda d: linear.error_metrics(d, F.col("_p"))).first().asDict()


def least_squares_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS with intercept on the train rows: sample counts and train/test errors."""
    train, test = _train_test(spark, data_dir)
    coef = linear.solve_subset(_train_triangle(spark, data_dir), range(len(FEATS)))
    tm, te = _metrics(train, coef), _metrics(test, coef)
    row = (int(tm["n"]), int(te["n"]), len(FEATS), tm["mae"], te["mae"], te["rmse"], te["r2"])
    return spark.createDataFrame([row], "n_train bigint, n_test bigint, feature_count int, train_mae double, "
                                        "test_mae double, test_rmse double, test_r2 double")


def ridge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test = _train_test(spark, data_dir)
    coef = linear.solve_subset(_train_triangle(spark, data_dir), range(len(FEATS)), ridge=RIDGE_ALPHA)
    mae = _metrics(test, coef)["mae"]
    rows = [("(intercept)", float(coef[0]), mae)] + [(f, float(c), mae) for f, c in zip(FEATS, coef[1:])]
    return spark.createDataFrame(rows, "feature string, weight double, test_mae double")


def lasso_report(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    r = _train_triangle(spark, data_dir)
    n = int(round(r[0, 0] ** 2))
    coef, objective = linear.lasso_from_triangle(r, n, LASSO_ALPHA)
    tm, te = _metrics(train, coef), _metrics(test, coef)
    nz = int(np.sum(np.abs(coef[1:]) > 1e-12))
    return spark.createDataFrame([(objective, tm["mae"], te["mae"], nz)],
                                 "objective double, train_mae double, test_mae double, n_nonzero int")


def _fold_bounds(m: int, folds: int = N_FOLDS) -> list[tuple[int, int]]:
    q, r = divmod(m, folds)
    out, start = [], 0
    for k in range(folds):
        size = q + 1 if k < r else q
        out.append((start, size))
        start += size
    return out


def cross_validated_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous folds of the train rows (by split rank); OLS per held-out fold."""
    train, _ = _train_test(spark, data_dir)
    m = train.count()
    if m < 10:
        return spark.createDataFrame([], "fold int, n_fit bigint, n_eval bigint, mae double, cv_mean double, cv_std double")
    _, limits = tr.split_limits(train, lambda n: [start for start, _ in _fold_bounds(n)])
    rows = train.withColumn("fold", tr.split_cell(limits))
    tri = linear.keyed_triangles(rows, F.col("fold"), FEATS)
    coefs = {}
    for k in range(1, N_FOLDS + 1):
        fit = linear.stack_triangles([tri[str(j)] for j in range(1, N_FOLDS + 1) if j != k and str(j) in tri])
        coefs[str(k)] = linear.solve_subset(fit, range(len(FEATS)))
    sums = linear.error_sums(rows, coefs, FEATS, F.col("fold"))
    held = {k: sums[k, str(k)] for k in range(1, N_FOLDS + 1)}
    mae = {k: total / n for k, (n, total) in held.items()}
    values = list(mae.values())
    return spark.createDataFrame(
        [(k, m - held[k][0], held[k][0], mae[k], float(np.mean(values)), float(np.std(values))) for k in held],
        "fold int, n_fit bigint, n_eval bigint, mae double, cv_mean double, cv_std double")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/validation MAE of OLS on growing prefixes of each fold's fit rows.

    Rows are cut into cells that lie whole inside or outside of every fold and prefix.
    Each cell is factored once and scored once with all models; folds and prefixes are
    put together from cells.
    """
    data = scaled_rows(spark, data_dir)
    m = data.count()
    fractions = [c / 10 for c in range(1, 11)]
    blocks = {k: (start, start + size) for k, (start, size) in enumerate(_fold_bounds(m), 1)}
    ends = {}  # where the first rows outside of a block end, by fold and fraction
    for k, (start, end) in blocks.items():
        for f in fractions:
            n = math.floor(f * (m - (end - start)))
            ends[k, f] = n if n <= start else n + end - start
    bounds = sorted({0, m, *(x for block in blocks.values() for x in block), *ends.values()})
    cells = list(zip(bounds, bounds[1:]))
    _, limits = tr.split_limits(data, lambda n: bounds[1:-1])
    cell = tr.split_cell(limits)
    fit = {(k, f): [i for i, (a, b) in enumerate(cells) if b <= end and not (blocks[k][0] <= a < blocks[k][1])]
           for (k, f), end in ends.items()}
    triangles = linear.keyed_triangles(data.withColumn("_cell", cell), F.col("_cell"), FEATS)
    coefs = {key: linear.solve_subset(linear.stack_triangles([triangles[str(i)] for i in own]), range(len(FEATS)))
             for key, own in fit.items() if own}
    sums = linear.error_sums(data, coefs, FEATS, cell)

    def mae(key: tuple, own: list[int]) -> float:
        parts = [sums[i, key] for i in own]
        return sum(total for _, total in parts) / sum(n for n, _ in parts)

    rows = []
    for f in fractions:
        keys = [(k, f) for k in blocks if (k, f) in coefs]
        train = [mae(key, fit[key]) for key in keys]
        test = [mae(key, [i for i, (a, _) in enumerate(cells) if blocks[key[0]][0] <= a < blocks[key[0]][1]]) for key in keys]
        if keys:
            rows.append((f, math.floor(f * (m - blocks[1][1])), *(float(x) for e in (train, test) for x in (np.mean(e), np.std(e)))))
    return spark.createDataFrame(rows, "fraction double, n_train bigint, train_mae_mean double, train_mae_std double, "
                                       "test_mae_mean double, test_mae_std double")


def best_k_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS on the k best features by F statistic (computed on train rows), k = 1..10; all are scored in one pass."""
    data = scaled_rows(spark, data_dir)
    train = data.filter(~F.col("is_test"))
    ranked = [r["feature"] for r in tr.f_regression(train, FEATS).orderBy("rank").collect()]
    triangle = _train_triangle(spark, data_dir)
    coefs = {}
    for k in range(1, min(len(FEATS) - 1, 10) + 1):
        own = [FEATS.index(f) for f in ranked[:k]]
        coefs[k] = np.zeros(len(FEATS) + 1)
        coefs[k][[0, *(i + 1 for i in own)]] = linear.solve_subset(triangle, own)
    sums = linear.error_sums(data, coefs, FEATS, F.col("is_test"))
    mae = {key: total / n for key, (n, total) in sums.items()}
    return spark.createDataFrame([(k, ranked[:k], mae.get((0, k)), mae.get((1, k))) for k in coefs],
                                 "k int, features array<string>, train_mae double, test_mae double")


def _forest_inputs() -> list:
    return [F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in FEATS]


def _forest(train: DataFrame, seed: int = 42) -> RegressionForest:
    return fit_regression_forest(train.select("target", *_forest_inputs()), FEATS, stages.cut(train.sparkSession), seed=seed)


def _forest_scored(model: RegressionForest, df: DataFrame) -> DataFrame:
    return df.select("target", model.prediction(_forest_inputs()).alias("prediction"))


def forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees, depth 10, seed 42): test errors and feature importances."""
    train, test = _train_test(spark, data_dir)
    model = _forest(train)
    te = linear.error_metrics(_forest_scored(model, test), F.col("prediction")).first()
    imp = model.importances()
    rows = [(f, float(v), te["mae"], te["rmse"], te["r2"]) for f, v in zip(FEATS, imp)]
    return spark.createDataFrame(rows, "feature string, importance double, test_mae double, "
                                       "test_rmse double, test_r2 double")


def forecaster_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four forecasters on one split; a failure marks its model and the others go on."""
    return stages._stage(spark, ("comparison", data_dir), lambda: _compared(spark, data_dir))


def _compared(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    results, r = [], None
    for name in MODEL_ORDER:
        try:
            if name == "random_forest":
                m = linear.error_metrics(_forest_scored(_forest(train), test), F.col("prediction")).first().asDict()
            else:
                r = _train_triangle(spark, data_dir) if r is None else r
                if name == "linear_regression":
                    coef = linear.solve_subset(r, range(len(FEATS)))
                elif name == "ridge":
                    coef = linear.solve_subset(r, range(len(FEATS)), ridge=RIDGE_ALPHA)
                else:
                    coef, _ = linear.lasso_from_triangle(r, int(round(r[0, 0] ** 2)), LASSO_ALPHA)
                m = _metrics(test, coef)
            results.append([name, m["mae"], m["rmse"], m["r2"], False])
        except Exception:
            results.append([name, None, None, None, True])
    ok = [(r[1], i) for i, r in enumerate(results) if not r[4] and r[1] is not None and not math.isnan(r[1])]
    best = min(ok)[1] if ok else -1
    rows = [tuple(r) + (i == best,) for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "model string, test_mae double, test_rmse double, test_r2 double, "
                                       "failed boolean, is_best boolean")


def recommended_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kind of forecaster to use, from the comparison of all four."""
    return recommendation(forecaster_comparison(spark, data_dir))
