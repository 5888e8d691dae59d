import numpy as np
from pyspark.ml.linalg import Vectors

from tessera.operators import logistic


def made_rows(seed: int = 3, n: int = 300, shared: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a few shared features, every third with one that no other row holds."""
    rng = np.random.default_rng(seed)
    x = np.where(rng.random((n, shared)) < 0.3, rng.random((n, shared)), 0.0)
    own = np.zeros((n, n // 3))
    own[np.arange(0, n, 3), np.arange(n // 3)] = 0.8
    y = (x[:, 0] + x[:, 1] - x[:, 2] + rng.normal(0, 0.3, n) > 0.1).astype(float)
    return np.hstack([own, x]), y


def frame(spark, x, y):
    rows = [(float(b), Vectors.sparse(len(a), [(int(j), float(a[j])) for j in np.flatnonzero(a)])) for a, b in zip(x, y)]
    return spark.createDataFrame(rows, ["label", "features"]).repartition(3)


def slope(x, y, model, c):
    w = model.coefficients.toArray()
    error = 1 / (1 + np.exp(-(x.dot(w) + model.intercept))) - y
    return np.append(c * (x * error[:, None]).sum(0) + w, c * error.sum())


def test_weights_are_optimal(spark):
    x, y = made_rows()
    model = logistic.fit_logistic(frame(spark, x, y), 12.0)
    assert np.abs(slope(x, y, model, 12.0)).max() < 1e-5


def test_weights_are_optimal_with_few_frequent_features(spark, monkeypatch):
    monkeypatch.setattr(logistic, "FREQUENT", 4)
    x, y = made_rows(seed=5)
    model = logistic.fit_logistic(frame(spark, x, y), 12.0)
    assert np.abs(slope(x, y, model, 12.0)).max() < 1e-5


def test_rounds_gather_only_what_rows_share(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(logistic, "_minimum", lambda table, c, size: sizes.append(size) or np.zeros(size))
    x, y = made_rows()
    logistic.fit_logistic(frame(spark, x, y), 12.0)
    assert sizes == [13] and x.shape[1] == 112


def test_one_class_is_certain(spark):
    x, _ = made_rows(n=30)
    model = logistic.fit_logistic(frame(spark, x, np.zeros(30)), 12.0)
    assert model.intercept == -np.inf and not model.coefficients.toArray().any()
