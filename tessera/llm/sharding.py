"""Proportional stratified interleaving: spread every source evenly over the
order of a training run, then cut the order into shards of equal row counts.

A row's place is its fractional rank, (rank - 1/2) / rows of its source, in a
seeded shuffle of the source. Sorting all rows by that fraction interleaves the
sources in proportion, so each stretch of the order has the corpus's mixture.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shared import read, write_shared

#: Rows that one bucket of the shuffled order holds, about.
BUCKET_ROWS = 20_000


def interleave(rows: DataFrame, shards: int, key: str = "doc_id", stratum: str = "source",
               seed: int = 7) -> DataFrame:
    """Add `shard` (int, 0 to shards - 1) and `slot` (long, gapless from 0 within
    the shard) to every row.

    Row counts of shards differ by one at most, and each shard holds each
    stratum's share of the corpus, up to one row for each stratum and cut.
    Null strata form a stratum of their own, repeated rows and null keys each
    keep their place, and no rows give no rows. Columns already named `shard`
    or `slot` are replaced.

    Ranks come from buckets of the hash order, whose sizes are summed first, so
    no task holds a whole source. Pass only the columns needed: they are
    shuffled twice.
    """
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    n = rows.count()
    bits = max(8, ceil(log2(n / BUCKET_ROWS + 1)))
    buckets = 1 << bits

    name = F.concat(F.isnull(stratum).cast("int").cast("string"), F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    mixed = rows.select(
        F.struct(*columns).alias("_row"), name.alias("_stratum"), F.xxhash64(F.lit(seed), F.col(key)).alias("_hash"),
        F.xxhash64(*columns).alias("_tie"),
    ).withColumn("_bucket", F.shiftrightunsigned("_hash", 64 - bits))
    sizes = mixed.groupBy("_stratum", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_stratum")
    sizes = sizes.select(
        "_stratum", "_bucket", F.sum("_n").over(whole).alias("_total"),
        (F.sum("_n").over(whole.orderBy("_bucket")) - F.col("_n")).alias("_before"))
    inside = Window.partitionBy("_stratum", "_bucket").orderBy("_hash", "_tie")
    ranked = (
        mixed.withColumn("_rank", F.row_number().over(inside)).join(sizes, ["_stratum", "_bucket"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .select("_row", "_stratum", "_hash", "_tie", ((F.col("_rank") - 0.5) / F.col("_total")).alias("_place")))
    ranked = write_shared(ranked.withColumn("_bucket", F.floor(F.col("_place") * buckets)), "ranks")

    # One row for each bucket of the order: a bounded table.
    starts = ranked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_before"))
    inside = Window.partitionBy("_bucket").orderBy("_place", "_hash", "_stratum", "_tie")
    place = F.row_number().over(inside) - 1
    placed = ranked.withColumn("_place", place).join(starts, "_bucket").withColumn("_place", F.col("_place") + F.col("_before"))
    total = F.lit(max(n, 1)).cast("long")
    # The first row of shard s is at ceil(s * n / shards).
    shard = F.expr(f"(_place * {shards}L) div {max(n, 1)}L")
    first = F.ceil(shard * total / F.lit(shards))
    return placed.select("_row.*", shard.cast("int").alias("shard"), (F.col("_place") - first).cast("long").alias("slot"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 40 shards of equal row counts and equal mixture."""
    docs = read(spark, folder, "documents", "doc_id", "source", "text")
    content = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", "source", (F.octet_length(content) + 16).cast("long").alias("size"),
                       F.crc32(content).alias("text_crc32"))
    return interleave(rows, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
