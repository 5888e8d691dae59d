"""Ids, running totals and links between rows on tables of many partitions."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.relational import assign_ids, cumulative_sums, lookup_previous
from tessera.operators.splits import split_exact
from tessera.plans import pricing, rentals
from tests.oracle import assert_matches


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ids_of_wide_rows_are_gapless_and_in_order(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(200_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 40).alias("wide"), (F.col("id") % 7).alias("n"))
        found = assign_ids(rows, ["key"]).select("id", "key").toPandas().sort_values("id")
        assert (found["id"].to_numpy() == np.arange(200_000)).all() and found["key"].is_monotonic_increasing
        totals = cumulative_sums(rows, "key", ["n"], descending=False).select("key", "n", "cum_n").toPandas().sort_values("key")
        assert (totals["cum_n"].to_numpy() == totals["n"].cumsum().to_numpy()).all()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_whole_rows_split_like_keys(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    whole = split_exact(pricing.load_listings(spark, folder), "listing_id", 0.2, pricing.SEED).select("listing_id", "split")
    keys = pricing.car_train_test_split(spark, folder).select("listing_id", "split")
    assert whole.exceptAll(keys).isEmpty() and keys.exceptAll(whole).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_grace_and_cancellation(spark, sf001, folder):
    data = os.path.join(os.path.dirname(sf001), folder)
    assert_matches(rentals.delay_grace_curve(spark, data), data, rentals.DELAY_GRACE_CURVE_SQL, ["grace", "threshold"], rel=1e-6)
    assert_matches(rentals.cancellation_after_late_return(spark, data), data, rentals.CANCELLATION_AFTER_LATE_RETURN_SQL, ["scope"])


def test_rows_without_a_link_spread_over_all_partitions(spark):
    rows = spark.range(4000).select(F.col("id"), F.when(F.col("id") < 0, F.col("id")).alias("prev"), F.lit(1.0).alias("v"))
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled",
                                           "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for k, v in zip(kept, ("128", "false", "-1")):
            spark.conf.set(k, v)
        found = lookup_previous(rows, "id", "prev", {"prev_v": "v"})
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("p")).agg(
            F.count(F.lit(1)).alias("count"), F.max("prev_v")).collect()]
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 4000 and len(sizes) > 100 and max(sizes) < 100
