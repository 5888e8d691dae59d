"""Exact quantiles of groups of any size, by rank.

Equal values are counted first. The counts are cut into ranges of (group, value),
and running totals over the ranges tell each value's place in its group, so the
values at the wanted places are found where they lie: no task holds a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _same(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Rows agree in all columns; nulls equal each other."""
    match = F.lit(True)
    for c in cols:
        match = match & left[c].eqNullSafe(right[c])
    return match


def rank_quantiles(counts: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], n: str = "n") -> DataFrame:
    """Quantiles of each group from its distinct values and how often each occurs.

    A quantile p of m values is the one at 0-based place (m - 1) p of their order,
    interpolated between neighbours, as `percentile` has it. Returns `by` and
    quantiles, an array of doubles in the order of `probs`. Null values are left
    out, and so are groups that have no other; null group keys are a group.
    """
    by, spark = list(by), counts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    known = counts.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_value"), F.col(n).cast("long").alias("_n"))
    # The ranges are stored once, so that totals and values come from the same cut.
    ranged = known.repartitionByRange(parts, *by, "_value").withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_part", *by).agg(F.sum("_n").alias("_sum"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_part", *by, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"), F.sum("_sum").over(group).alias("_size"))
    inside = Window.partitionBy("_part", *by).orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("_upto", F.sum("_n").over(inside))
    keys = ["_part", *by]
    placed = summed.join(totals, _same(summed, totals, keys)).select(
        *[summed[c] for c in by], "_value", "_n", "_size", (F.col("_upto") + F.col("_earlier")).alias("_end"))

    def at(place: Column) -> Column:
        return F.max(F.when((place < F.col("_end")) & (place >= F.col("_end") - F.col("_n")), F.col("_value").cast("double")))

    places = [(F.col("_size") - 1) * F.lit(float(p)) for p in probs]
    near = F.lit(False)
    for place in places:
        near = near | ((F.floor(place) < F.col("_end")) & (F.ceil(place) >= F.col("_end") - F.col("_n")))
    ends = placed.where(near).groupBy(*by).agg(F.max("_size").alias("_size"), *[
        x for i, place in enumerate(places) for x in (at(F.floor(place)).alias(f"_low{i}"), at(F.ceil(place)).alias(f"_high{i}"))])
    found = [F.when(F.floor(p) == F.ceil(p), F.col(f"_low{i}"))
             .otherwise((F.ceil(p) - p) * F.col(f"_low{i}") + (p - F.floor(p)) * F.col(f"_high{i}")) for i, p in enumerate(places)]
    return ends.select(*by, F.array(*found).alias("quantiles"))


def group_statistics(df: DataFrame, groupings: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """Mean, median, extremes, sum and count of each whole-number target, for each
    value of each grouping column.

    One row for (column, level, target_column), with the level as text. A row with
    a null in a grouping column is left out of that column's groups only, and a
    null target out of that target's figures. Text is compared exactly.
    """
    levels = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in groupings])
    values = F.array(*[F.struct(F.lit(t).alias("target_column"), F.col(t).cast("long").alias("value")) for t in targets])
    long = df.select(F.inline(levels), values.alias("_values")).where("level is not null").select("column", "level", F.inline("_values"))
    by = ["column", "level", "target_column"]
    ensure_checkpoint_dir(df.sparkSession)
    counts = long.where("value is not null").groupBy(*by, "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    medians = rank_quantiles(counts, by, "value", [0.5])
    sums = counts.groupBy(*by).agg(F.max("value").alias("max"), F.min("value").alias("min"),
                                   F.sum(F.col("value") * F.col("n")).alias("sum"), F.sum("n").alias("count"))
    return sums.join(medians, by).select(*by, (F.col("sum") / F.col("count")).alias("mean"), F.col("quantiles")[0].alias("median"),
                                         "max", "min", "sum", "count")
