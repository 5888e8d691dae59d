"""Table profiles: missing values, numeric and categorical summaries,
cardinalities, distinct values and rare-level collapsing.

Each profile is one aggregate pass producing a wide row, reshaped into one
row per column with `inline`; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import pct
from tessera.operators.relational import attach_scalars
from tessera.operators.stats import quantiles


def _q(c: str) -> str:
    return f"`{c}`"


def present(df: DataFrame, c: str):
    """Non-missing test; NaN counts as missing for floating columns."""
    dtype = dict(df.dtypes)[c]
    col = F.col(_q(c))
    if dtype in ("double", "float"):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def profile_missing(df: DataFrame, nan_is_missing: bool = True) -> DataFrame:
    """Per column: position, type, present values, missing count and share."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(present(df, c) if nan_is_missing else F.col(_q(c)).isNotNull()).alias(f"p{i}")
                    for i, c in enumerate(cols)])
    types = dict(df.dtypes)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                              F.lit(types[c]).alias("type"), F.col(f"p{i}").alias("non_null"))
                     for i, c in enumerate(cols)])
    out = wide.select("__rows", F.inline(rows))
    missing = F.col("__rows") - F.col("non_null")
    return out.select("column", F.col("position").cast("int"), "type",
                      F.col("non_null").cast("long"), missing.cast("long").alias("missing"),
                      pct(missing, F.col("__rows")).alias("missing_pct"),
                      F.col("__rows").cast("long").alias("rows"))


def sparse_columns(df: DataFrame, max_missing: float = 0.5) -> DataFrame:
    """Share of nulls per column and whether it is strictly below the limit."""
    prof = profile_missing(df, nan_is_missing=False)
    share = F.try_divide(F.col("missing").cast("double"), F.col("rows").cast("double"))
    return prof.select("column", share.alias("missing_share"),
                       F.coalesce(share < max_missing, F.lit(False)).alias("kept"), "position")


def numeric_columns(df: DataFrame) -> list[str]:
    numeric = ("tinyint", "smallint", "int", "bigint", "float", "double")
    return [c for c, t in df.dtypes if t in numeric or t.startswith("decimal")]


def profile_numeric(df: DataFrame, cols: Sequence[str], approx: bool = False) -> DataFrame:
    """count, mean, sample sd, min, interpolated quartiles and max per column."""
    q = quantiles(df, cols, [0.25, 0.5, 0.75], approx=approx)
    return q.select("column", F.col("count").cast("long"), "mean", "sd",
                    F.col("min").cast("double"), F.col("q0").alias("q25"),
                    F.col("q1").alias("q50"), F.col("q2").alias("q75"),
                    F.col("max").cast("double"))


def melt(df: DataFrame, cols: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    """Long (column, value) rows, values as text."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(_q(c)).cast("string").alias(value)) for c in cols])))


def profile_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties: smallest by
    code point) and its frequency, per text column."""
    long = melt(df, cols).where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))
    prof = counts.groupBy("column").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct"),
                                        best.alias("best"))
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(prof, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                      F.col("best.v").alias("top"), (-F.col("best.neg")).cast("long").alias("freq"))


def cardinality(df: DataFrame, cols: Sequence[str] | None = None, approx: bool = False) -> DataFrame:
    """Distinct non-null values per column; rank by distinct then name."""
    cols = list(cols or df.columns)
    fn = F.approx_count_distinct if approx else F.count_distinct
    wide = df.agg(*[fn(F.col(_q(c))).alias(f"d{i}") for i, c in enumerate(cols)])
    out = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"d{i}").cast("long").alias("distinct"))
        for i, c in enumerate(cols)])))
    from pyspark.sql import Window
    # one row per column: a bounded table
    w = Window.orderBy("distinct", "column")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def unique_values(df: DataFrame, column: str, alias: str = "value") -> DataFrame:
    """Distinct values of one column, NULL included; unknown columns raise."""
    if column not in df.columns:
        raise ValueError(f"unknown column: {column}")
    return df.select(F.col(_q(column)).cast("string").alias(alias)).distinct()


def collapse_rare(df: DataFrame, column: str, min_pct: float, other: str = "other") -> DataFrame:
    """Levels with their share (rounded half-even to 2 places) and whether it
    is strictly above the limit; rare levels map to `other`."""
    counts = df.groupBy(F.col(column).alias("level")).agg(F.count(F.lit(1)).alias("listings"))
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    out = attach_scalars(counts, total)
    share = F.bround(pct(F.col("listings"), F.col("__n")), 2)
    kept = share > min_pct
    return out.select(F.lit(column).alias("column"), "level",
                      F.col("listings").cast("long"), share.alias("pct"), kept.alias("kept"),
                      F.when(kept, F.col("level")).otherwise(F.lit(other)).alias("mapped_to"))
