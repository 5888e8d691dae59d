"""Quantiles by rank against Spark's own exact aggregate."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.quantiles import rank_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.95, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    """A group with most of the rows, small ones, a null group, ties, nulls and NaN."""
    pick, rows = random.Random(8), [("one", 1, 4.5), ("two", 1, 1.0), ("two", 1, 2.0), ("none", 1, None), ("nan", 1, float("nan")), ("nan", 1, 1.0)]
    rows += [("big", 1, pick.gauss(0, 100)) for _ in range(20_000)]
    rows += [(pick.choice(["a", "b", None]), pick.choice([1, None]), pick.choice([None, float(pick.randrange(5))])) for _ in range(300)]
    return spark.createDataFrame(rows, "name string, part int, x double")


def test_equals_percentile(spark, values):
    by = ["name", "part"]
    counts = values.groupBy(*by, "x").agg(F.count(F.lit(1)).alias("n"))
    found = {tuple(r[:2]): r.quantiles for r in rank_quantiles(counts, by, "x", PROBS).collect()}
    exact = values.where("x is not null").groupBy(*by).agg(F.percentile("x", F.array(*map(F.lit, PROBS))).alias("q"))
    assert {k: [repr(x) for x in v] for k, v in found.items()} == {tuple(r[:2]): [repr(x) for x in r.q] for r in exact.collect()}


def test_a_large_group_is_spread_over_tasks(spark, values):
    """Running totals are taken within parts of a group, each of which is one range of values."""
    counts = values.where("name = 'big'").groupBy("name", "x").agg(F.count(F.lit(1)).alias("n"))
    plan = rank_quantiles(counts, ["name"], "x", [0.5])._jdf.queryExecution().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "_n" in line]
    assert windows and all("_part" in line for line in windows)
    assert rank_quantiles(counts.where("false"), ["name"], "x", [0.5]).count() == 0
