"""A stored table that batches of rows are merged into, by key.

The table is Parquet, in one folder for each value of a partition column, and a
merge rewrites only the folders that its rows fall into. It first stores their
new content beside the table and then puts that in place. A merge that stops
halfway is put in place again by the next one, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.relational import dedupe_by_priority

#: Marks a stored merge as put in place.
DONE = "_APPLIED"


class MergedTable:
    """The table below `root`: one row for each `key`, the first in the order of `newest`.

    `newest` must order all rows of a key that differ. Nulls in a key equal each
    other; `partition` is one of its columns and never null. The result is the
    same whatever the order of the merges and however often one is repeated. One
    merge may run at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str], newest: Sequence[Column], partition: str):
        self.spark, self.root, self.schema = spark, root, StructType.fromDDL(schema)
        self.key, self.newest, self.partition = list(key), list(newest), partition
        self.files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _stored_merges(self) -> list[str]:
        """Names of the merges stored so far, oldest first."""
        if not self.files.exists(self._path("merges")):
            return []
        return sorted(status.getPath().getName() for status in self.files.listStatus(self._path("merges")))

    def _apply(self, name: str) -> None:
        """Put a stored merge in place of the folders that it replaces."""
        rows = self.spark.read.schema(self.schema).parquet(f"{self.root}/merges/{name}")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.partition).parquet(f"{self.root}/table")
        self.files.create(self._path(f"merges/{name}/{DONE}")).close()

    def resume(self) -> None:
        """Put complete merges in place that stopped before they were."""
        for name in self._stored_merges():
            stored, done = (self.files.exists(self._path(f"merges/{name}/{mark}")) for mark in ("_SUCCESS", DONE))
            if stored and not done:
                self._apply(name)

    def rows(self) -> DataFrame:
        """The table as it is now; empty before the first merge."""
        self.resume()
        if not self.files.exists(self._path("table")):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/table").select(*self.schema.names)

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of rows; of equal keys, the newest row stays whole, nulls included."""
        earlier, names = self.rows(), self._stored_merges()
        batch = batch.select(*self.schema.names)
        # At most one row for each folder of the table.
        touched = F.broadcast(batch.select(self.partition).distinct())
        merged = dedupe_by_priority(earlier.join(touched, self.partition, "left_semi").select(*self.schema.names).unionByName(batch), self.key, self.newest)
        name = f"{int(names[-1]) + 1 if names else 0:09d}"
        merged.select(*self.schema.names).write.parquet(f"{self.root}/merges/{name}")
        self._apply(name)
        self._drop_content(name)

    def _drop_content(self, name: str) -> None:
        """Remove the files of a merge that was stored and put in place just now; its marks stay."""
        for status in self.files.listStatus(self._path(f"merges/{name}")):
            if status.getPath().getName().startswith("part-"):
                self.files.delete(status.getPath(), False)
