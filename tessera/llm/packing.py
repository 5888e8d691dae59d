"""Concatenate and cut: lay the tokens of all documents end to end and cut the
stream into sequences of a fixed length.

The first pass tokenizes each partition, counts its tokens and writes both to
shared storage. Prefix sums over the partitions' totals then give each document
its place in the stream, and the second pass cuts the documents at the window
borders. No token is shuffled, and only the last sequence can fall short.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import tokens
from tessera.llm.shared import read, write_shared


def encoder(ranks_file: str):
    """The byte-level encoder of a rank file, beside which its vocabulary lies as JSON."""
    folder, name = os.path.split(os.path.splitext(ranks_file)[0])
    return tokens.byte_level(folder, name, special=True).encode


def tokenized(docs: DataFrame, ranks_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document: key, ids (binary, little-endian 32-bit), n_ids, and its
    place as `part` and `before` (ids of the partition before it)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        encode_text = encoder(ranks_file)
        for batch in batches:
            ids = [np.asarray([*encode_text(x or ""), end_id], "<u4") for x in batch.column(1).to_pylist()]
            n = np.fromiter(map(len, ids), np.int64, len(ids))
            start = before + np.cumsum(n) - n
            before += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(n),
                 pa.array(np.full(len(ids), part, np.int64)), pa.array(start)],
                ["key", "ids", "n_ids", "part", "before"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"key {kind}, ids binary, n_ids long, part long, before long")


def pack(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 1, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pack all documents into sequences of `length` tokens, each document followed
    by `end_id`.

    Returns one row for each piece that no border cuts: key, start (ids of the
    document before it), length, ids (binary, little-endian 32-bit), doc_tokens,
    sequence_id and offset (its place there). Names of special tokens in a text become those tokens. Every sequence but the last is
    full. Null and empty texts give the end id alone, repeated rows are packed
    as often as they occur, no rows give no rows, and other columns are ignored.
    """
    placed = write_shared(tokenized(docs, ranks_file, end_id, key, text), "tokens")
    # One row for each partition of the input: a table bounded by the number of tasks.
    totals = placed.groupBy("part").agg(F.sum("n_ids").alias("n"))
    totals = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    at = F.col("earlier") + F.col("before")
    windows = F.sequence(F.expr(f"_at div {length}"), F.expr(f"(_at + n_ids - 1) div {length}"))
    pieces = (placed.join(F.broadcast(totals), "part").withColumn("_at", at)
              .select("key", "ids", "n_ids", "_at", F.explode(windows).alias("sequence_id")))
    begin = F.greatest(F.col("_at"), F.col("sequence_id") * length)
    stop = F.least(F.col("_at") + F.col("n_ids"), (F.col("sequence_id") + 1) * length)
    pieces = pieces.withColumns({"_begin": begin, "_stop": stop})
    start, n = F.col("_begin") - F.col("_at"), F.col("_stop") - F.col("_begin")
    return pieces.select(
        F.col("key").alias(key), start.alias("start"), n.alias("length"),
        F.substring("ids", (start * 4 + 1).cast("int"), (n * 4).cast("int")).alias("ids"),
        F.col("n_ids").alias("doc_tokens"), "sequence_id",
        (F.col("_begin") - F.col("sequence_id") * length).alias("offset"))


def packed_documents(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece.

    `ranks_file` defaults to byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names.
    """
    return digest(pack(read(spark, folder, "documents", "doc_id", "text"), ranks_file or default_ranks()))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def digest(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def piece_ids(data: bytes) -> np.ndarray:
    """The token ids of one piece."""
    return np.frombuffer(data, "<u4")


def sequences(pieces: pd.DataFrame) -> dict[int, np.ndarray]:
    """Join collected pieces into their sequences, for inspection of a few of them."""
    ordered = pieces.sort_values(["sequence_id", "offset"])
    return {int(k): np.concatenate([piece_ids(x) for x in part["ids"]]) for k, part in ordered.groupby("sequence_id")}
