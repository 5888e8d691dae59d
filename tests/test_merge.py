"""Merging batches by key: any order, repeats and stops give the same table."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tessera.sources.merge import MergedTable

SCHEMA = "city string, day date, asked bigint, value double"
DAY = dt.date(2026, 3, 1)


def table(spark, root):
    return MergedTable(spark, str(root), SCHEMA, ["city", "day"], [-F.col("asked")], "day")


def batches():
    pick = random.Random(4)
    return [[(pick.choice(["a", "b", None, "A"]), DAY + dt.timedelta(days=b + pick.randrange(3)), 100 * b + i, pick.choice([None, float(i)]))
             for i in range(12)] for b in range(5)]


def expected(rows):
    newest = {}
    for row in sorted(rows, key=lambda r: r[2]):
        newest[row[:2]] = row
    return set(newest.values())


def content(merged):
    rows = [tuple(r) for r in merged.rows().collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_order_and_repeats_change_nothing(spark, tmp_path):
    made = batches()
    want = expected([row for batch in made for row in batch])
    for name, order in (("forward", [0, 1, 2, 3, 4]), ("shuffled", [3, 0, 4, 4, 1, 2, 0])):
        merged = table(spark, tmp_path / name)
        assert content(merged) == set()
        for b in order:
            merged.merge(spark.createDataFrame(made[b], SCHEMA))
        assert content(merged) == want


def test_a_stopped_merge_is_finished_by_the_next_one(spark, tmp_path, monkeypatch):
    first, second, third, *_ = batches()
    merged = table(spark, tmp_path)
    merged.merge(spark.createDataFrame(first, SCHEMA))

    def stop(self, name):
        """Stands for a merge that ends after it removed a folder and before it wrote the new one."""
        day = spark.read.parquet(f"{tmp_path}/merges/{name}").first().day
        self.files.delete(self._path(f"table/day={day}"), True)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(MergedTable, "_apply", stop)
        with pytest.raises(KeyboardInterrupt):
            merged.merge(spark.createDataFrame(second, SCHEMA))
    again = table(spark, tmp_path)
    again.merge(spark.createDataFrame(third, SCHEMA))
    assert content(again) == expected([*first, *second, *third])
