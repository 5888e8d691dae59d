"""Text files of a lake, compared value by value with the rows that landed."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import lake
from tessera.sources import readers, writers

SCHEMA = "id bigint, at timestamp_ntz, a string, b string, c double"

#: Made-up texts with everything that text formats treat specially.
TEXTS = [None, "", " ", "  outer spaces\t", "a,b;c", 'say "hi"', '"', '""', "\\", "ends in \\", '\\"', "two\nlines", "\n", "\r", "a\r\nb", "\r\n",
         "#comment", "null", "NULL", "\\N", "é 你好 😀", "  \u0085", "id,at,a,b,c", "{\"a\": 1}", "'", "\t", "tab\tinside", "\x01\x7f", "﻿mark", ","]


@pytest.fixture(scope="module")
def rows():
    start = dt.datetime(2026, 3, 2, 23, 59, 59, 999_999)
    made = [(i, start + dt.timedelta(hours=7 * i, microseconds=i), text, TEXTS[-i], None if i % 4 == 0 else i / 3) for i, text in enumerate(TEXTS)]
    return [*made, (None, None, None, None, None), (99, dt.datetime(2026, 3, 2), "", None, 1e-300)]


def keyed(found):
    return sorted((tuple(r) for r in found), key=lambda r: (r[0] is None, r[0] or 0))


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_files_give_back_every_value(spark, rows, tmp_path, fmt):
    write, read = {"csv": (writers.write_csv, readers.read_csv), "json": (writers.write_json, readers.read_json)}[fmt]
    for files in (1, 5):
        path = write(spark.createDataFrame(rows, SCHEMA).repartition(files), f"{tmp_path}/{files}")
        assert keyed(read(spark, path, SCHEMA).collect()) == keyed(rows)


def test_mixed_lake(spark, rows, tmp_path):
    prefix = f"{tmp_path}/lake"
    table = spark.createDataFrame(rows, SCHEMA)
    for _ in range(2):  # a second landing replaces the first
        lake.land_files(table, prefix, "at", F.col("id") % 2 == 0)
        found = readers.read_prefix(spark, prefix, SCHEMA).collect()
        assert keyed(r[:5] for r in found) == keyed(rows)
    for r in found:
        assert r.format == ("csv" if r.id is not None and r.id % 2 == 0 else "json") and r.source_file.endswith(r.format)
        assert r.at is None or f"{lake.DATE_FOLDER}={r.at.date()}" in r.source_file
    os.makedirs(f"{prefix}/deep/er")
    for name, text in (("notes.txt", "id\n1\n"), ("deep/er/late.json", '{"id": 500, "a": ""}\n'), ("deep/late.csv", 'id,at,a,b,c\n501,,"",,\n')):
        with open(f"{prefix}/{name}", "w") as file:
            file.write(text)
    more = {r.id: (r.a, r.b, r.format) for r in readers.read_prefix(spark, prefix, SCHEMA).where("id >= 500").collect()}
    assert more == {500: ("", None, "json"), 501: ("", None, "csv")}


def test_misfit_files_are_errors(spark, tmp_path):
    os.makedirs(f"{tmp_path}/none")
    assert readers.read_prefix(spark, f"{tmp_path}/none", SCHEMA).count() == 0
    for name, text in (("order/x.csv", "id,a,at,b,c\n1,x,,,\n"), ("type/x.csv", "id,at,a,b,c\none,,,,\n"), ("type2/x.json", '{"id": "one"}\n')):
        os.makedirs(os.path.dirname(f"{tmp_path}/{name}"))
        with open(f"{tmp_path}/{name}", "w") as file:
            file.write(text)
        with pytest.raises(Exception):
            readers.read_prefix(spark, os.path.dirname(f"{tmp_path}/{name}"), SCHEMA).collect()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_message_ingest(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    found = lake.lake_file_ingest(spark, data_dir, f"{tmp_path}/lake", f"{tmp_path}/table")
    want = pq.read_table(f"{data_dir}/messages.parquet").to_pylist()
    order = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted((tuple(r)[:7] for r in found.collect()), key=order) == sorted((tuple(r.values()) for r in want), key=order)
    assert found.where("format <> if(msg_id % 2 = 0, 'csv', 'json') or source_file is null").count() == 0
