"""Model reports against plain numpy least squares on the same scaled rows."""

import numpy as np
import pytest
from hostlens.plans import learning


@pytest.fixture(scope="module")
def rows(spark, tiny_dir):
    data = learning.scaled_split(spark, tiny_dir).select("split_rank", "is_test", "target", *learning.FEATS).toPandas()
    return data.sort_values("split_rank").reset_index(drop=True)


def mae(fit, rows, feats=learning.FEATS):
    """Error on ``rows`` of least squares with an intercept, fitted on ``fit``."""
    design = lambda d: np.column_stack([np.ones(len(d)), d[list(feats)].fillna(0).to_numpy(float)])
    coef = np.linalg.lstsq(design(fit), fit["target"].to_numpy(float), rcond=None)[0]
    return float(np.abs(rows["target"] - design(rows) @ coef).mean())


def test_cross_validation(spark, tiny_dir, rows):
    train = rows[~rows["is_test"]].reset_index(drop=True)
    blocks = np.array_split(np.arange(len(train)), 5)
    want = [mae(train.drop(index=b), train.loc[b]) for b in blocks]
    got = learning.cross_validated_mae(spark, tiny_dir).orderBy("fold").toPandas()
    assert np.allclose(got["mae"], want) and got["n_eval"].tolist() == [len(b) for b in blocks]
    assert np.allclose(got["cv_mean"], np.mean(want)) and np.allclose(got["cv_std"], np.std(want))
    assert set(got["n_fit"] + got["n_eval"]) == {len(train)}


def test_learning_curve(spark, tiny_dir, rows):
    got = learning.learning_curve(spark, tiny_dir).orderBy("fraction").toPandas()
    blocks = np.array_split(np.arange(len(rows)), 5)
    for i in (0, 4, 9):
        errors = []
        for b in blocks:
            rest = rows.drop(index=b)
            fit = rest.iloc[:int(np.floor((i + 1) / 10 * len(rest)))]
            errors.append((mae(fit, fit), mae(fit, rows.loc[b])))
        train, test = np.array(errors).T
        assert np.allclose(got.loc[i, ["train_mae_mean", "train_mae_std", "test_mae_mean", "test_mae_std"]].to_numpy(float),
                           [train.mean(), train.std(), test.mean(), test.std()], rtol=1e-5)


def test_best_features(spark, tiny_dir, rows):
    train, test = rows[~rows["is_test"]], rows[rows["is_test"]]
    for r in learning.best_k_features(spark, tiny_dir).collect():
        assert len(r["features"]) == r["k"]
        assert np.allclose([r["train_mae"], r["test_mae"]], [mae(train, train, r["features"]), mae(train, test, r["features"])])
