"""Relational building blocks: exact de-duplication, predecessor lookups,
group sizes, within-group shares, priority de-duplication and contiguous ids.

They avoid the two patterns that break on skewed data: windows over a hot
key (one task would hold the whole group) and joins on a hot or NULL key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import pct
from tessera.session import ensure_checkpoint_dir


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row.

    The one-row side is broadcast (its size is one row by construction) and
    joined on a constant key, so the big side is never shuffled.
    """
    left = df.withColumn("__one", F.lit(1))
    right = F.broadcast(one_row.withColumn("__one", F.lit(1)))
    return left.join(right, "__one").drop("__one")


def dedupe_exact(df: DataFrame, key: str | Sequence[str] | None = None) -> DataFrame:
    """Collapse exactly repeated rows.

    When the table promises that rows equal in `key` are copies, de-duplicating
    on the key alone is equivalent and shuffles only the key's hash.
    """
    if key is None:
        return df.dropDuplicates()
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def lookup_previous(df: DataFrame, id_col: str, prev_col: str,
                    value_cols: dict[str, str]) -> DataFrame:
    """Fetch columns from the row that `prev_col` names (one hop).

    `value_cols` maps output name to the source column. NULL or dangling links
    give NULL. Rows never multiply: the lookup side keeps one row per id
    (the largest value wins if an id is repeated with different values).
    Rows without a link get their own hash as a second join key: so they spread
    over all partitions, and do not pile into the one that a NULL key hashes to.
    """
    lookup = (df.where(F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("__lk_id"))
              .agg(*[F.max(src).alias(out) for out, src in value_cols.items()])
              .withColumn("__lk_salt", F.xxhash64(F.col("__lk_id").cast("string"))))
    probe = df.withColumn(
        "__lk_salt",
        F.when(F.col(prev_col).isNull(),
               F.xxhash64(*df.columns))
        .otherwise(F.xxhash64(F.col(prev_col).cast("string"))))
    joined = probe.join(
        lookup,
        (probe[prev_col] == lookup["__lk_id"]) & (probe["__lk_salt"] == lookup["__lk_salt"]),
        "left")
    return joined.drop("__lk_id", "__lk_salt")


def attach_group_count(df: DataFrame, key: str, out: str, distinct_of: str | None = None) -> DataFrame:
    """Attach the size of each row's group (optionally distinct values of a column).

    Aggregate-then-join: the partial aggregate collapses a hot key before the
    shuffle, and adaptive skew-join splitting handles the hot key on the join.
    """
    measure = F.count_distinct(distinct_of) if distinct_of else F.count(F.lit(1))
    sizes = df.groupBy(key).agg(measure.alias(out))
    return df.join(sizes, key, "left")


def share_within_group(df: DataFrame, group: Sequence[str], category: Sequence[str],
                       count_name: str = "rentals", pct_name: str = "pct") -> DataFrame:
    """Count per (group, category) and each category's percentage of its group."""
    group, category = list(group), list(category)
    counts = df.groupBy(*group, *category).agg(F.count(F.lit(1)).alias(count_name))
    totals = counts.groupBy(*group).agg(F.sum(count_name).alias("__total"))
    joined = counts.join(totals, group, "left") if group else attach_scalars(counts, totals)
    return joined.withColumn(pct_name, pct(F.col(count_name), F.col("__total"))).drop("__total")


def value_counts(df: DataFrame, cols: Sequence[str], count_name: str = "count",
                 pct_name: str = "pct", dropna: bool = False) -> DataFrame:
    """Count and percentage of all rows per value (combination); NULL is a value
    unless dropna. The total is a one-row aggregate joined on a constant."""
    base = df.dropna(subset=list(cols)) if dropna else df
    counts = base.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    total = base.agg(F.count(F.lit(1)).alias("__total"))
    return (attach_scalars(counts, total)
            .withColumn(pct_name, pct(F.col(count_name), F.col("__total")))
            .drop("__total"))


def dedupe_by_priority(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by `order` (a total order is the caller's job).

    Uses max_by/min_by style aggregation on a struct, so a hot key is reduced
    map-side instead of being sorted in one task.
    """
    cols = [c for c in df.columns]
    ordered = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                       F.struct(*cols).alias("__row"))
    best = df.groupBy(*key).agg(F.min(ordered).alias("__best"))
    return best.select("__best.__row.*")


def assign_ids(df: DataFrame, order: Sequence[str], id_col: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Contiguous ids 0..n-1 following `order` (which must be a total order).

    Range-partition on the order, number rows inside each partition, and add
    the running row count of the earlier partitions. Only the per-partition
    counts (one row per partition, a bounded size) are broadcast; no global
    single-partition window is used.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mono", F.monotonically_increasing_id()))
    local = F.col("__mono") - F.shiftleft(F.col("__pid").cast("long"), 33)
    # Rows and counts must come from the same cut into ranges, which a second
    # planning of the sort could place elsewhere: so the ranges are stored once.
    ensure_checkpoint_dir(spark)
    ranged = ranged.withColumn("__local", local).checkpoint()
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    out = (ranged.join(F.broadcast(offsets.select("__pid", "__offset")), "__pid")
           .withColumn(id_col, (F.col("__offset") + F.col("__local")).cast("long")))
    return out.drop("__pid", "__mono", "__local", "__offset")


def semi_filter(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows whose key appears in `keys` (exact match), no duplication."""
    return df.join(keys, on, "left_semi")


def hash_sample(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly n rows (fewer if the table is smaller), chosen by key hash."""
    from tessera.functions.columns import md5_key_hash
    h = md5_key_hash(key, seed)
    return df.orderBy(h, F.col(key)).limit(n)


def cumulative_sums(df: DataFrame, order: str, cols: Sequence[str], descending: bool = True,
                    partitions: int | None = None) -> DataFrame:
    """Running totals of `cols` along `order` (one row per distinct order value).

    Range-partition on the order, take running sums inside each partition and
    add the totals of all earlier partitions (one row per partition: a
    bounded broadcast). No single-partition window over the data.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(order).desc() if descending else F.col(order).asc()
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, key).withColumn("__pid", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("__pid").agg(*[F.sum(c).alias(f"__t_{c}") for c in cols])
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}")
                                       for c in cols])
    inside = Window.partitionBy("__pid").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), "__pid")
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(inside) + F.col(f"__o_{c}"))
    return out.drop("__pid", *[f"__o_{c}" for c in cols])


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """1-based rank inside each group by `order` (a total order), without a
    per-group window: contiguous ids over (group, order) minus the group's first id."""
    keyed = df.select("*", *[o.alias(f"__r{i}") for i, o in enumerate(order)])
    ranked = assign_ids(keyed, [*group, *[f"__r{i}" for i in range(len(order))]], "__id")
    first = ranked.groupBy(*group).agg(F.min("__id").alias("__first"))
    return ranked.join(first, list(group)).withColumn(out, (F.col("__id") - F.col("__first") + 1).cast("int")) \
        .drop("__id", "__first", *[f"__r{i}" for i in range(len(order))])
