"""Repeatable holdouts and folds computed from the key alone.

A row's place depends only on md5('<seed>:<key>'), never on file order or
partitioning, so any job (or engine) can reproduce the split. Exact-size
splits rank rows by that hash with the distributed contiguous-id helper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import md5_key_hash
from tessera.operators.relational import assign_ids, attach_scalars


def split_exact(df: DataFrame, key: str, test: float = 0.2, seed: int = 42,
                by: Sequence[str] = ()) -> DataFrame:
    """Add `split`: the first ceil(test * n) rows by (hash, key) are 'test'.

    With `by`, the count and ranking are per group (stratified holdout):
    ranks are contiguous ids over (group, hash, key) minus the group's first id.
    """
    by = list(by)
    hashed = df.withColumn("__h", md5_key_hash(key, seed))
    grp = [F.coalesce(F.col(b).cast("string"), F.lit("\u0000null")).alias(f"__g{i}")
           for i, b in enumerate(by)]
    hashed = hashed.select("*", *grp)
    gcols = [f"__g{i}" for i in range(len(by))]
    ranked = assign_ids(hashed, [*gcols, "__h", key], "__rank")
    if gcols:
        sizes = ranked.groupBy(*gcols).agg(F.count(F.lit(1)).alias("__n"),
                                           F.min("__rank").alias("__first"))
        # one row per group (label values): a small table
        ranked = ranked.join(sizes, gcols)
    else:
        sizes = ranked.agg(F.count(F.lit(1)).alias("__n"))
        ranked = attach_scalars(ranked, sizes).withColumn("__first", F.lit(0))
    cut = F.ceil(F.lit(test) * F.col("__n"))
    split = F.when(F.col("__rank") - F.col("__first") < cut, F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("__h", "__rank", "__n", "__first", *gcols)


def hash_bucket(parts: Sequence, seed: int = 42):
    """Integer of the first 8 hex digits of md5('<seed>:' || p1 || ':' || p2 ...)."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def stratified_folds(df: DataFrame, key: str, label: str, k: int, seed: int = 42) -> DataFrame:
    """Add `fold` in 0..k-1: rank by md5 hash within each label, modulo k, so
    every fold holds each class in (nearly) equal share."""
    hashed = df.withColumn("__h", md5_key_hash(key, seed)) \
        .withColumn("__g", F.coalesce(F.col(label).cast("string"), F.lit("\u0000null")))
    ranked = assign_ids(hashed, ["__g", "__h", key], "__rank")
    first = ranked.groupBy("__g").agg(F.min("__rank").alias("__first"))
    return ranked.join(first, "__g").withColumn(
        "fold", F.pmod(F.col("__rank") - F.col("__first"), F.lit(k)).cast("int")) \
        .drop("__h", "__g", "__rank", "__first")
