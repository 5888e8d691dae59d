"""A lake of raw text files: rows land as dated CSV and JSON files, and all files
below a prefix load into one typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import output_path
from tessera.sources.readers import read_prefix, read_table
from tessera.sources.schemas import schema_of
from tessera.sources.writers import write_csv, write_json, write_table

#: Names the folders, one for each calendar date.
DATE_FOLDER = "landed_date"


def land_files(df: DataFrame, prefix: str, time: str, as_csv: Column) -> None:
    """Write rows below `prefix`, in a folder for each date of the column `time`:
    as CSV where `as_csv` holds, else as JSON. Earlier files there are replaced.

    Rows are dealt by date first, so a date gets few files; a crowded date is
    still split over several tasks.
    """
    dated = df.withColumn(DATE_FOLDER, F.to_date(time))
    chosen = F.coalesce(as_csv, F.lit(False))
    write_csv(dated.where(chosen).hint("rebalance", DATE_FOLDER), prefix, partition_by=[DATE_FOLDER])
    write_json(dated.where(~chosen).hint("rebalance", DATE_FOLDER), prefix, "append", [DATE_FOLDER])


def lake_file_ingest(spark: SparkSession, data_dir: str, prefix: str | None = None, output: str | None = None) -> DataFrame:
    """Land messages as dated text files, then load every file below the prefix
    into one table that names each row's file; write that table and return it."""
    prefix = prefix or output_path(spark, "lake/messages")
    output = output or output_path(spark, "lake_messages")
    land_files(read_table(spark, data_dir, "messages"), prefix, "received_at", F.col("msg_id") % 2 == 0)
    write_table(read_prefix(spark, prefix, schema_of("messages")), output)
    return spark.read.parquet(output)
