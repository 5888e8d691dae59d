"""Scans: one Parquet dataset per table, CSV and JSON files, and lake prefixes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.schemas import DDL, schema_of


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` from folder `base_dir` with its declared schema."""
    reader = spark.read
    if name in DDL:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(base_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at a path of any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def content_version(spark: SparkSession, base_dir: str, *names: str) -> str:
    """A name for what the tables hold now: equal rows give the same one, in any
    order and folder. What is derived from tables can be kept under it."""
    sums = []
    for name in names:
        df = read_table(spark, base_dir, name)
        total, rows = df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.count(F.lit(1))).first()
        sums.append(f"{int(total or 0) & (1 << 64) - 1:016x}{rows:x}")
    return "-".join(sums)


#: How CSV files keep every value: text is quoted where it needs to be, quotes are
#: doubled, a backslash is a plain character, nothing is trimmed, a null is blank
#: and an empty text is a pair of quotes.
CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: The parser puts this in place of blank fields, and only what equals it becomes
#: null. The default is empty text, which would make `""` null too.
BLANK_FIELD = {"nullValue": "\0blank\0"}

#: Times with up to six decimals.
TIME_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

#: What tells the formats of lake files apart.
FORMATS = ("csv", "json")


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             encoding: str = "UTF-8", infer: bool = False) -> DataFrame:
    """Headed CSV. Quoted fields may hold commas, quotes and line breaks; blank
    fields are null and `""` is empty text. A header that differs from the
    schema and a row that doesn't fit it are errors."""
    reader = spark.read.options(**CSV_OPTIONS, **BLANK_FIELD, **TIME_OPTIONS, multiLine=True).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema).options(enforceSchema=False, mode="FAILFAST")
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              multi_line: bool = False) -> DataFrame:
    """JSON records; JSON Lines by default, one array per file with multi_line.
    With a schema, a record that doesn't fit it is an error."""
    reader = spark.read.options(**TIME_OPTIONS, multiLine=multi_line)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return reader.json(path)


def read_prefix(spark: SparkSession, prefix: str, schema: StructType | str) -> DataFrame:
    """All rows of the .csv and .json files below a lake prefix, at any depth.

    Adds the columns format ('csv' or 'json') and source_file, after the file
    that a row came from. Files with other endings are ignored, and a prefix
    without any such file gives no rows.
    """
    found = None
    for fmt in FORMATS:
        options = {"recursiveFileLookup": True, "pathGlobFilter": f"*.{fmt}", "mode": "FAILFAST", **TIME_OPTIONS}
        if fmt == "csv":
            options |= {**CSV_OPTIONS, **BLANK_FIELD, "multiLine": True, "enforceSchema": False}
        rows = spark.read.format(fmt).options(**options).schema(schema).load(prefix)
        rows = rows.select("*", F.lit(fmt).alias("format"), F.col("_metadata.file_path").alias("source_file"))
        found = rows if found is None else found.unionByName(rows)
    return found
