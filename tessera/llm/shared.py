"""What the text operators share: byte tables that cut text into words, tables
written to shared storage, and the driver-side sample of labelled rows."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a
#: space, so `data.translate(ALNUM_WORDS).split()` gives the words of UTF-8 text.
ALNUM_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))

#: Lower-cases A-Z only.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    return df.select(*columns) if columns else df


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the checkpoint folder that all executors share."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def write_shared(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to shared storage and read it back.

    This cuts the lineage: later jobs survive lost executors and don't repeat
    the work. The files last as long as the checkpoint folder does.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str | Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of the key's text modulo `folds` (a null key: fold of '')."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most `limit` rows, those with the smallest key hashes: a repeatable sample."""
    return rows.orderBy(F.xxhash64(key), key).limit(limit)


@dataclass
class Logistic:
    """A fitted logistic curve over a few standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        x = (np.atleast_2d(features) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, row_weights: np.ndarray | None = None) -> Logistic:
    """Fit by Newton's method with a small penalty; no rows or one label give a flat curve.

    A row of weight 2 counts as two equal rows.
    """
    features, labels = np.atleast_2d(np.asarray(features, float)), np.asarray(labels, float)
    width = features.shape[1]
    if not len(labels):
        return Logistic(np.zeros(width), np.ones(width), np.zeros(width + 1))
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    share = np.ones(len(labels)) if row_weights is None else row_weights
    weights = np.zeros(width + 1)
    penalty = np.diag([1e-6, *np.full(width, ridge)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (share * (p * (1 - p) + 1e-9))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, x.T @ (share * (labels - p)) - penalty @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return Logistic(mean, scale, weights)


def attach(rows: DataFrame, facts: DataFrame, key: str, size: str) -> DataFrame:
    """Left join `facts` to `rows`, whatever share of the rows one key holds.

    `facts` has one row for each key, with the number of rows that have it as
    `size`. A key with over a thousandth of all rows is joined by broadcast:
    there are under a thousand of those. All others are joined by shuffle, where
    the rows of the large keys are spread out.
    """
    facts = write_shared(facts, "facts")
    total = facts.agg(F.sum(size)).first()[0] or 0
    values = [c for c in facts.columns if c != key]
    large = facts.where(F.col(size) * 1000 > total).select(F.col(key), F.struct(*values).alias("_large"))
    small = facts.where(F.col(size) * 1000 <= total).select(F.col(key), F.struct(*values).alias("_small"), F.lit(0).alias("_spread"))
    spread = F.when(F.col("_large").isNull(), 0).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) + 1).cast("int")
    joined = rows.join(F.broadcast(large), key, "left").withColumn("_spread", spread).join(small, [key, "_spread"], "left")
    found = F.coalesce("_large", "_small")
    return joined.select(*rows.columns, *[found[v].alias(v) for v in values])
