"""L2 logistic regression over many sparse features, solved exactly.

The objective is C * total log-loss + ||w||^2 / 2 with an unpenalised intercept.

* A feature that only one row holds has the weight C * error * value at the
  optimum, so it follows from that row alone. Only the features that rows share
  are sought, and only their sums travel each round, once for each feature.
* Steps are quasi-Newton. They start from the curvature among the most frequent
  features, which takes few rounds however many rows there are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

# Features whose joint curvature is gathered; of the others, each one's own.
FREQUENT = 600
# Every weight is within this distance of the optimum.
TOLERANCE = 1e-6
MAX_ROUNDS = 500
# Quasi-Newton steps from one curvature, and pairs of steps that are remembered.
STEPS = 6


def fit_logistic(rows: DataFrame, c: float, features: str = "features", label: str = "label") -> LogisticRegressionModel:
    """The model of 0/1 labels and sparse vectors."""
    seen = rows.agg(F.count_if(F.col(label) == 1).alias("ones"), F.count(F.lit(1)).alias("n"),
                    F.max(F.unwrap_udt(features)["size"]).alias("size")).first()
    weights = np.zeros(seen.size or 0)
    if seen.ones in (0, seen.n):
        return logistic_model(weights, np.inf if seen.ones else -np.inf, features)
    vector = F.unwrap_udt(features)
    shared = rows.select(F.explode(vector["indices"]).alias("feature")).groupBy("feature").count() \
        .where("count > 1").orderBy(F.desc("count"), "feature").select("feature").toArrow()["feature"].to_numpy()
    # Stored, so that no round prepares the rows again.
    ensure_checkpoint_dir(rows.sparkSession)
    table = rows.select(F.when(F.col(label) == 1, 1.0).otherwise(-1.0).alias("sign"),
                        vector["indices"].alias("index"), vector["values"].alias("value")) \
        .mapInArrow(_divided(shared), "sign double, index array<int>, value array<double>, own double, "
                                      "own_index array<int>, own_value array<double>") \
        .checkpoint().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = _minimum(table, c, len(shared) + 1)
        own = table.where("own > 0").mapInArrow(_own_weights(found, c), "feature long, weight double").toArrow()
    finally:
        table.unpersist()
    weights[shared] = found[1:]
    weights[own["feature"].to_numpy()] = own["weight"].to_numpy()
    return logistic_model(weights, found[0], features)


def logistic_model(weights: np.ndarray, intercept: float, features: str = "features") -> LogisticRegressionModel:
    """A Spark model with weights that are already known, to predict with and to save."""
    spark = SparkSession.active()
    made = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        f"logReg_{uuid.uuid4().hex[:12]}", _py2java(spark.sparkContext, Vectors.dense(weights)), float(intercept))
    return LogisticRegressionModel(made).setFeaturesCol(features)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All items, and the row that each belongs to."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lists)), sizes)


def _lists(items: np.ndarray, row: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(items, kind))


def _divided(shared: np.ndarray) -> Callable:
    """Number shared features from 1 by frequency (0 is the intercept), apart from a row's own ones."""
    order = np.argsort(shared)
    known = shared[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = b.num_rows
            (index, row), value = _flat(b["index"]), b["value"].flatten().to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(known, index), max(len(known) - 1, 0))
            common = known[at] == index if len(known) else np.zeros(len(index), bool)
            # The intercept is a feature that every row holds.
            rows = np.concatenate([np.arange(n), row[common]])
            by_row = np.argsort(rows, kind="stable")
            numbers = np.concatenate([np.zeros(n, int), order[at[common]] + 1])[by_row]
            values = np.concatenate([np.ones(n), value[common]])[by_row]
            own_row, own_value = row[~common], value[~common]
            yield pa.RecordBatch.from_arrays([
                b["sign"], _lists(numbers, rows, n, pa.int32()), _lists(values, rows, n, pa.float64()),
                pa.array(np.bincount(own_row, own_value ** 2, minlength=n)),
                _lists(index[~common], own_row, n, pa.int32()), _lists(own_value, own_row, n, pa.float64()),
            ], names=["sign", "index", "value", "own", "own_index", "own_value"])
    return run


def _margins(b: pa.RecordBatch, weights: np.ndarray, c: float) -> tuple[np.ndarray, ...]:
    """Per row: the margin with the best weights for its own features, its error (the
    probability of the wrong class) and what own features add per error; then the items."""
    (index, row), value = _flat(b["index"]), b["value"].flatten().to_numpy(zero_copy_only=False)
    sign, pull = b["sign"].to_numpy(), c * b["own"].to_numpy()
    base = sign * np.bincount(row, weights[index] * value, minlength=b.num_rows)
    # margin = base + pull * error(margin) has one solution, between these bounds.
    low, high = base, base + pull
    margin = base + pull * _error(high)
    if pull.any():
        for _ in range(100):
            error = _error(margin)
            gap = margin - base - pull * error
            low, high = np.where(gap < 0, margin, low), np.where(gap > 0, margin, high)
            step = margin - gap / (1 + pull * error * (1 - error))
            step = np.where((step < low) | (step > high), (low + high) / 2, step)
            done = np.abs(step - margin).max() <= 1e-14 * (1 + np.abs(margin).max())
            margin = step
            if done:
                break
    return sign, margin, _error(margin), pull, index, row, value


def _error(margin: np.ndarray) -> np.ndarray:
    small = np.exp(-np.abs(margin))
    return np.where(margin > 0, small, 1.0) / (1 + small)


def _slopes(weights: np.ndarray, c: float) -> Callable:
    """The loss (as feature -1) and its slope along every feature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope = 0.0, np.zeros(len(weights))
        for b in batches:
            sign, margin, error, pull, index, row, value = _margins(b, weights, c)
            loss += c * float((np.logaddexp(0, -margin) + pull * error ** 2 / 2).sum())
            slope -= c * np.bincount(index, (sign * error)[row] * value, minlength=len(weights))
        held = np.flatnonzero(slope)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(slope[held], loss))],
                                         names=["feature", "total"])
    return run


def _curvatures(weights: np.ndarray, c: float, frequent: int) -> Callable:
    """Curvature between frequent features (cell a * frequent + b, a <= b), then of each other one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joint, single = np.zeros(frequent * frequent), np.zeros(len(weights))
        for b in batches:
            _, _, error, pull, index, row, value = _margins(b, weights, c)
            bend = error * (1 - error)
            bend = c * bend / (1 + pull * bend)
            single += np.bincount(index, bend[row] * value ** 2, minlength=len(weights))
            kept = index < frequent
            index, row, value = index[kept], row[kept], value[kept]
            held = np.bincount(row, minlength=b.num_rows)
            start = np.cumsum(held) - held
            # Pair every item with all items of its row.
            times = held[row]
            first = np.repeat(np.arange(len(row)), times)
            second = np.arange(len(first)) - np.repeat(np.cumsum(times) - times, times) + start[row[first]]
            upper = index[first] <= index[second]
            first, second = first[upper], second[upper]
            joint += np.bincount(index[first].astype(np.int64) * frequent + index[second],
                                 bend[row[first]] * value[first] * value[second], minlength=len(joint))
        cells, rest = np.flatnonzero(joint), np.flatnonzero(single[frequent:])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([cells, rest + len(joint)])),
            pa.array(np.concatenate([joint[cells], single[frequent:][rest]]))], names=["feature", "total"])
    return run


def _own_weights(weights: np.ndarray, c: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sign, _, error, *_ = _margins(b, weights, c)
            (index, row), value = _flat(b["own_index"]), b["own_value"].flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(index.astype(np.int64)), pa.array(c * (sign * error)[row] * value)],
                                             names=["feature", "weight"])
    return run


def _sums(table: DataFrame, part: Callable, size: int) -> np.ndarray:
    """What the parts of the table add up to; cell -1 is the last."""
    found = table.mapInArrow(part, "feature long, total double").groupBy("feature").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(size)
    out[found["feature"].to_numpy()] = found["total"].to_numpy()
    return out


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Without BLAS, whose threads can hang in a process that has started Spark."""
    return float((a * b).sum())


def _inverse(a: np.ndarray) -> np.ndarray:
    """Of a positive definite matrix, by sweeping out one column after the other; without BLAS, like `_dot`."""
    a = a.copy()
    for k in range(len(a)):
        pivot, row, column = a[k, k], a[k] / a[k, k], a[:, k].copy()
        a -= column[:, None] * row
        a[k], a[:, k], a[k, k] = row, -column / pivot, 1 / pivot
    return a


def _minimum(table: DataFrame, c: float, size: int) -> np.ndarray:
    """Weights of the shared features, the intercept first."""
    frequent = min(FREQUENT, size)
    penalised = np.ones(size)
    penalised[0] = 0.0

    def look(w: np.ndarray) -> tuple[float, np.ndarray]:
        sums = _sums(table, _slopes(w, c), size + 1)
        return sums[-1] + _dot(penalised * w, w) / 2, sums[:-1] + penalised * w

    def bent(w: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        sums = _sums(table, _curvatures(w, c, frequent), frequent * frequent + size - frequent)
        joint = sums[:frequent * frequent].reshape(frequent, frequent)
        joint = joint + np.triu(joint, 1).T + np.diag(penalised[:frequent])
        joint[0, 0] += 1e-12
        inverse, single = _inverse(joint), sums[frequent * frequent:] + 1
        return lambda g: np.concatenate([np.einsum("ij,j->i", inverse, g[:frequent]), g[frequent:] / single])

    w = np.zeros(size)
    value, slope = look(w)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for k in range(MAX_ROUNDS):
        if _dot(slope, slope) <= TOLERANCE ** 2:
            break
        if k % STEPS == 0:
            straighten, past = bent(w), []
        step = -_quasi_newton(slope, past, straighten)
        length, down = 1.0, _dot(step, slope)
        while True:
            new_value, new_slope = look(w + length * step)
            # Near the optimum the values are equal up to rounding; there the slope tells.
            if new_value <= value + 1e-4 * length * down + 1e-13 * abs(value) or length < 1e-10:
                break
            length /= 2
        past = [*past, (length * step, new_slope - slope)]
        w, value, slope = w + length * step, new_value, new_slope
    return w


def _quasi_newton(slope: np.ndarray, past: list[tuple[np.ndarray, np.ndarray]], straighten: Callable) -> np.ndarray:
    """The inverse curvature times the slope, corrected by past steps (L-BFGS)."""
    past = [(s, y) for s, y in past if _dot(s, y) > 0]
    q, parts = slope.copy(), []
    for s, y in reversed(past):
        a = _dot(s, q) / _dot(s, y)
        q -= a * y
        parts.append(a)
    q = straighten(q)
    for (s, y), a in zip(past, reversed(parts), strict=True):
        q += s * (a - _dot(y, q) / _dot(s, y))
    return q
