"""Threshold sweeps over a delay column in a single pass.

For a grid t_k = k * step (k = 0..count-1) the jobs need, per threshold,
sums over rows with value > t_k (lost revenue) or with gap < t_k (avoidable
and avoided delays).  Instead of one pass per threshold, every row is mapped
to the bucket where it starts (or stops) counting; one aggregate over
(scope, value bucket, gap bucket) collapses the input to a table bounded by
scopes x (count+1)^2 rows, and suffix/prefix sums over that small table give
every threshold at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import col_of

ALL_SCOPE = "all"


def threshold_summary(df: DataFrame, delay: str | Column, gap: str | Column,
                      scope: str | Column | None, step: int = 5, count: int = 200) -> DataFrame:
    """Collapse rows to (scope, late bucket, gap bucket) counts and sums.

    late bucket  lb = min(ceil(x/step) - 1, count-1) for x > 0: the row adds
                 x - t to the loss of every threshold index k <= lb.
    gap bucket   gb = clamp(floor(gap/step) + 1, 0, count): the row has
                 gap < t for every k >= gb (gb = count means never).
    """
    x = col_of(delay).cast("double")
    g = col_of(gap).cast("double")
    late = x > 0
    lb = F.when(late, F.least(F.ceil(x / step) - 1, F.lit(count - 1)).cast("int"))
    gb = F.when(g.isNotNull(),
                F.least(F.greatest(F.floor(g / step) + 1, F.lit(0)), F.lit(count)).cast("int"))
    sc = col_of(scope) if scope is not None else F.lit(ALL_SCOPE)
    return (df.select(sc.alias("scope"), lb.alias("lb"), gb.alias("gb"), x.alias("x"),
                      g.alias("g"))
            .groupBy("scope", "lb", "gb")
            .agg(F.count_if(F.col("x") > 0).alias("n_late"),
                 F.sum(F.when(F.col("x") > 0, F.col("x"))).alias("sum_late"),
                 F.count_if((F.col("x") > 0) & (F.col("x") > F.col("g"))).alias("n_avoid"),
                 F.count_if(F.col("g").isNotNull()).alias("n_gap")))


def _grid(scopes: DataFrame, count: int) -> DataFrame:
    return scopes.select("scope", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("k"))


def _with_all(per_scope: DataFrame, key: str, measures: list[str], include_scopes: bool) -> DataFrame:
    total = (per_scope.groupBy(key).agg(*[F.sum(m).alias(m) for m in measures])
             .withColumn("scope", F.lit(ALL_SCOPE)))
    if not include_scopes:
        return total
    return per_scope.unionByName(total)


def _scopes(summary: DataFrame, include_scopes: bool) -> DataFrame:
    spark = summary.sparkSession
    all_row = spark.range(1).select(F.lit(ALL_SCOPE).alias("scope"))
    if not include_scopes:
        return all_row
    return summary.select("scope").distinct().unionByName(all_row)


def loss_curve(summary: DataFrame, rate: float, step: int = 5, count: int = 200,
               include_scopes: bool = True) -> DataFrame:
    """loss(t) = rate * sum over rows with x > t of (x - t), per scope and 'all'."""
    per = (summary.where(F.col("lb").isNotNull()).groupBy("scope", "lb")
           .agg(F.sum("n_late").alias("n"), F.sum("sum_late").alias("s")))
    per = _with_all(per, "lb", ["n", "s"], include_scopes)
    grid = _grid(_scopes(summary, include_scopes), count)
    joined = grid.join(per, (grid["scope"] == per["scope"]) & (grid["k"] == per["lb"]), "left") \
        .select(grid["scope"], grid["k"], per["n"], per["s"])
    w = Window.partitionBy("scope").orderBy(F.col("k").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_ge = F.coalesce(F.sum("n").over(w), F.lit(0))
    s_ge = F.coalesce(F.sum("s").over(w), F.lit(0.0))
    t = F.col("k") * step
    return joined.select(
        "scope", t.cast("int").alias("threshold"),
        (F.lit(rate) * (s_ge - t * n_ge)).cast("double").alias("loss"))


def gap_prefix_curve(summary: DataFrame, measures: dict[str, str], step: int = 5,
                     count: int = 200, include_scopes: bool = True) -> DataFrame:
    """For each t, sums of summary measures over rows with gap < t (prefix over gb)."""
    per = (summary.where(F.col("gb").isNotNull() & (F.col("gb") < count))
           .groupBy("scope", "gb")
           .agg(*[F.sum(src).alias(out) for out, src in measures.items()]))
    per = _with_all(per, "gb", list(measures), include_scopes)
    grid = _grid(_scopes(summary, include_scopes), count)
    joined = grid.join(per, (grid["scope"] == per["scope"]) & (grid["k"] == per["gb"]), "left") \
        .select(grid["scope"], grid["k"], *[per[m] for m in measures])
    w = Window.partitionBy("scope").orderBy("k") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "scope", (F.col("k") * step).cast("int").alias("threshold"),
        *[F.coalesce(F.sum(m).over(w), F.lit(0)).alias(m) for m in measures])
