"""Sinks: table, CSV and JSON writers and lake publishing.

Writes replace earlier output by default, so a rerun after a stop yields the
same table rather than appending a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tessera.sources.readers import CSV_OPTIONS

#: Times with all six decimals.
TIME_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


def write_table(df: DataFrame, path: str, if_exists: str = "replace",
                partition_by: Sequence[str] | None = None, fmt: str = "parquet") -> str:
    """Write `df` to `path`; if_exists is 'fail', 'replace' (default) or 'append'."""
    writer = df.write.mode(MODES[if_exists]).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_csv(df: DataFrame, path: str, if_exists: str = "replace", partition_by: Sequence[str] = ()) -> str:
    """CSV with a header row and no index column; `read_csv` gives back every value."""
    df.write.mode(MODES[if_exists]).partitionBy(*partition_by).options(**CSV_OPTIONS, **TIME_OPTIONS).csv(path)
    return path


def write_json(df: DataFrame, path: str, if_exists: str = "replace", partition_by: Sequence[str] = ()) -> str:
    """JSON Lines records; `read_json` gives back every value."""
    df.write.mode(MODES[if_exists]).partitionBy(*partition_by).options(**TIME_OPTIONS).json(path)
    return path
