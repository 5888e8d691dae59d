"""Near-duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are embedded by the number of bits set in each two-bit segment. The
Manhattan distance of two such vectors is at most the number of differing bits,
so a range join on a grid of them misses no link; what it finds is then
verified on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.shared import ASCII_LOWER, read, write_shared

SEGMENTS = 32
LOW_BITS = 0x5555555555555555
#: Grid cells share so many groups of segments beyond those that the distance may spoil.
AGREEING = 3
#: Cells with more fingerprints than this are searched from one to the next, smaller ones pair by pair.
SMALL_CELL = 32


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """A bit is set if it is in over half of the hashes of all runs of `shingle` words.

    Fewer words are one run, and no words give 0.
    """
    words = (text or "").encode().translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    span = min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - span + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, (ends[span - 1:] - 1).tolist(), strict=True)], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """Key and fingerprint (as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle) for t in batch.column(1).to_pylist()), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, fingerprint long")


def embedded(bits: Column) -> Column:
    """Bits set in each two-bit segment, 0, 1 or 2 written as 00, 01 or 11: so the
    differing bits of two vectors are their Manhattan distance."""
    above = F.shiftrightunsigned(bits, 1)
    some, all_ = (bits.bitwiseOR(above).bitwiseAND(F.lit(LOW_BITS)), bits.bitwiseAND(above).bitwiseAND(F.lit(LOW_BITS)))
    return some.bitwiseOR(F.shiftleft(all_, 1))


def cell_masks(distance: int) -> list[int]:
    """Which segments the cells of each grid are made of.

    The segments fall into `distance` + AGREEING groups. Vectors within
    `distance` agree in AGREEING groups at least, so they share a cell of the
    grid of those groups.
    """
    groups = [sum(3 << (2 * s) for s in range(SEGMENTS) if s % (distance + AGREEING) == g) for g in range(distance + AGREEING)]
    masks = [sum(chosen) for chosen in combinations(groups, AGREEING)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def embed(bits: np.ndarray) -> np.ndarray:
    low, above = np.uint64(LOW_BITS), bits >> np.uint64(1)
    return ((bits | above) & low) | (((bits & above) & low) << np.uint64(1))


def links_in_cells(cells: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within `distance` that share a cell (`cells` is sorted)."""
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    vectors = embed(bits)
    found = [(bits[:0], bits[:0])]
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    left = np.repeat(sizes, sizes) - (np.arange(len(cells)) - np.repeat(starts, sizes))
    for step in range(1, SMALL_CELL):
        at = np.flatnonzero(small & (left > step))
        if not len(at):
            break
        at = at[differing(vectors[at], vectors[at + step]) <= distance]
        at = at[differing(bits[at], bits[at + step]) <= distance]
        found.append((bits[at], bits[at + step]))
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL], strict=True):
        found += spread(bits[start:start + size], vectors[start:start + size], distance)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def spread(bits: np.ndarray, vectors: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Link each fingerprint of a cell to the one that reached it, at most one link each.

    What has been reached isn't compared again, so a dense group takes few comparisons.
    """
    waiting = np.arange(len(bits))
    reached: list[int] = []
    while len(waiting):
        if reached:
            at = reached.pop()
        else:
            at, waiting = int(waiting[0]), waiting[1:]
        near = differing(vectors[waiting], vectors[at]) <= distance
        near &= differing(bits[waiting], bits[at]) <= distance
        if near.any():
            new = waiting[near]
            yield np.full(len(new), bits[at]), bits[new]
            reached += new.tolist()
            waiting = waiting[~near]


def links(bits: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints within `distance` bits."""
    vector = embedded(F.col("fingerprint"))
    grids = F.array(*[F.struct(F.lit(i).alias("grid"), vector.bitwiseAND(F.lit(m)).alias("cell"))
                      for i, m in enumerate(cell_masks(distance))])
    # Small tables are read by one task; each row makes many here.
    bits = bits.repartition(int(bits.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    placed = bits.select("fingerprint", F.explode(grids).alias("at")).select("at.grid", "at.cell", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            held = np.concatenate([held, rows])
            # The last cell may go on in the next batch.
            whole = np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1))
            end = whole[-1] + 1 if len(whole) else 0
            if end:
                yield linked(held[:end])
                held = held[end:]
        if len(held):
            yield linked(held)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        cells = np.cumsum(np.r_[0, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
        a, b = links_in_cells(cells, rows[:, 2].copy().view(np.uint64), distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    ordered = placed.repartition("grid", "cell").sortWithinPartitions("grid", "cell")
    return ordered.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, distance: int = 4, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in `distance` bits or fewer, directly or through others.

    Returns key, fingerprint (16 hexadecimal digits) and component_id, the
    smallest key of the group. Null and empty texts have fingerprint zero and
    are linked like others, repeated rows fall in one group, no rows give no
    rows, and other columns are ignored.
    """
    marked = write_shared(fingerprints(docs, key, text, shingle), "fingerprints")
    first = write_shared(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct")
    roots = components(links(first.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    grouped = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = write_shared(grouped.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id"), "groups")
    return marked.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents", "doc_id", "text"))
