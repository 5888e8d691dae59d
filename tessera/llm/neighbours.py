"""Nearest neighbours by inner product, from p-stable hash tables of which each
query visits several buckets.

Inner products become distances: vectors are scaled to at most unit length and
given one more coordinate that fills them up to it, queries get a zero there. A
hash is a random projection cut into slots of equal width, and a bucket is one
slot for each hash of a table. The difference of two projections is normal with
the distance as its deviation, which gives the chance that a neighbour lies in a
bucket. Each query visits buckets in order of that chance until their sum is
high enough, in each table; what it finds there is ranked by exact products.

Whole buckets are packed into blocks of bounded size, so a query is sent once to
each block that holds some of its buckets, and each block is searched by one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shared import read, write_shared

#: Rows that the distances are estimated from, at most; the index holds all rows.
SAMPLE_ROWS = 8192

#: Hash tables, hashes of each, the width of a slot and the slots on each side of zero.
TABLES, HASHES, WIDTH, SIDE = 2, 6, 2.2, 3

#: Chance, in each table, that the buckets a query visits hold a neighbour.
SUCCESS = 0.88

#: Rows of a block, at most, and blocks in all, at least, where there are rows enough.
BLOCK_ROWS, BLOCKS = 1 << 17, 16

#: Error allowed for single precision, in which scaled vectors are compared first.
SLACK = 1e-5

_GRID = np.linspace(-6, 6, 2401)
_NORMAL = np.array([0.5 * (1 + erf(x / 2 ** 0.5)) for x in _GRID])


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Tables:
    """The hash functions and what the sample tells about distances."""

    width: int
    longest: float
    sample: np.ndarray
    sample_ids: np.ndarray
    rows: int

    def __post_init__(self):
        pick = np.random.default_rng(20_011)
        self.lines = pick.standard_normal((TABLES, self.width + 1, HASHES))
        self.shift = pick.uniform(0, WIDTH, (TABLES, HASHES))
        self.sample = self.scaled(self.sample)

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors / self.longest).astype(np.float32)

    def slots(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The slot of each scaled vector for each hash of a table."""
        fill = np.sqrt(np.maximum(0, 1 - np.square(vectors, dtype=float).sum(axis=1)))
        at = np.column_stack([vectors, fill]) @ self.lines[table] + self.shift[table]
        return np.clip(np.floor(at / WIDTH), -SIDE, SIDE).astype(int) + SIDE

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The bucket number of each scaled vector; tables have numbers of their own."""
        base = 2 * SIDE + 1
        return self.slots(vectors, table) @ base ** np.arange(HASHES) + table * base ** HASHES

    def chances(self, queries: np.ndarray, distance: np.ndarray, table: int, buckets: np.ndarray) -> np.ndarray:
        """For each query of unit length and each bucket: the chance that it holds a row at that distance."""
        base = 2 * SIDE + 1
        at = queries @ self.lines[table][:-1] + self.shift[table]
        edges = np.array([-np.inf, *(np.arange(1 - SIDE, SIDE + 1) * WIDTH), np.inf])
        below = np.interp((edges - at[:, :, None]) / distance[:, None, None], _GRID, _NORMAL)
        inside = np.diff(below, axis=2)
        digits = (buckets[:, None] - table * base ** HASHES) // base ** np.arange(HASHES) % base
        found = np.ones((len(queries), len(buckets)))
        for i in range(HASHES):
            found *= inside[:, i, digits[:, i]]
        return found


@dataclass
class Blocks:
    """Where each bucket lies: its first block, and over how many blocks it's spread."""

    buckets: np.ndarray
    first: np.ndarray
    parts: np.ndarray
    count: int


def pack_buckets(buckets: np.ndarray, sizes: np.ndarray) -> Blocks:
    """Fill blocks with buckets in order of their numbers; a bucket larger than a block is spread over several."""
    order = np.argsort(buckets)
    buckets, sizes = buckets[order], sizes[order]
    limit = int(min(BLOCK_ROWS, max(1024, -(-sizes.sum() // BLOCKS))))
    first, parts, block, held = [], [], -1, limit
    for size in sizes.tolist():
        need = -(-size // limit)
        if need > 1 or held + size > limit:
            block, held = block + 1, 0
        first.append(block)
        parts.append(need)
        held = held + size if need == 1 else limit
        block += need - 1
    return Blocks(buckets, np.array(first), np.array(parts), block + 1)


def usable(rows: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """Rows (id, vector) that can be compared, and the length of their vectors."""
    named = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null and size(vector) > 0")
    sizes = named.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = sizes.width if sizes else 1
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return named.where(f"size(vector) = {width} and {finite} and exists(vector, x -> x <> 0)"), width


def without_surplus_copies(rows: DataFrame, k: int) -> DataFrame:
    """Drop copies of a vector that can't be among anyone's k nearest.

    Equal vectors are equally near and ties go to the smaller id, so only the
    k + 1 smallest ids of a vector count (one may be the query's own).
    """
    same = [F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")]
    keyed = rows.withColumns({"_a": same[0], "_b": same[1]})
    nth = F.row_number().over(Window.partitionBy("_a", "_b").orderBy("id"))
    last = keyed.select("_a", "_b", "id").withColumn("_nth", nth).where(F.col("_nth") <= k + 1).where(F.col("_nth") == k + 1)
    last = write_shared(last.select("_a", "_b", F.col("id").alias("_last")), "copies")
    return keyed.join(last, ["_a", "_b"], "left").where("_last is null or id <= _last").select("id", "vector")


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows with the largest inner product found for each query, but for the query's own id.

    Both tables have a key and a vector; other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score, the product in double precision;
    ties go to the smaller id. Rows take no part whose key or vector is null, or
    whose vector is zero, has a null or infinite component, or isn't of the
    commonest length. A repeated id counts once, with its nearest vector. Fewer
    than k other rows are all returned, and no rows give no rows.
    """
    spark = rows.sparkSession
    all_rows, width = usable(rows, key, vector)
    asked = usable(queries, key, vector)[0].where(F.size("vector") == width)
    kept = without_surplus_copies(all_rows, k)
    norm = F.sqrt(F.expr("aggregate(vector, 0d, (sum, x) -> sum + double(x) * double(x))"))
    facts = kept.agg(F.count(F.lit(1)).alias("rows"), F.max(norm).alias("longest")).first()
    sample = kept.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    ids, at = np.unique(sample["id"].to_numpy(), return_index=True)
    vectors = matrix(sample["vector"].combine_chunks(), width)[at] if len(ids) else np.zeros((0, width))
    # A step above the longest row keeps all scaled lengths within 1.
    tables = Tables(width, (facts.longest or 1.0) * (1 + 1e-6), vectors, ids, facts.rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = tables.scaled(matrix(batch.column(0), width))
            found = np.unique(np.concatenate([tables.buckets(scaled, t) for t in range(TABLES)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["bucket", "n"])

    # At most one row for each possible bucket, whatever the number of vectors.
    sizes = kept.select("vector").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    blocks = pack_buckets(sizes["bucket"].to_numpy(np.int64), sizes["n"].to_numpy(np.int64))
    if not blocks.count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    kind = rows.schema[vector].dataType.simpleString()
    schema = f"block int, query boolean, id long, buckets array<int>, least double, vector {kind}"
    placed = kept.mapInArrow(lambda b: _place(b, tables, blocks), schema)
    sent = asked.mapInArrow(lambda b: _send(b, tables, blocks, k), schema)
    dealt = placed.unionByName(sent).repartition(blocks.count, "block").sortWithinPartitions("block", "query")
    found = dealt.mapInArrow(lambda b: _search(b, tables, k), "query_id long, vec_id long, score double")

    best = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _place(batches: Iterator[pa.RecordBatch], tables: Tables, blocks: Blocks) -> Iterator[pa.RecordBatch]:
    """Each row once for each table, in a block of its bucket."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        scaled = tables.scaled(matrix(batch.column(1), tables.width))
        for t in range(TABLES):
            at = np.searchsorted(blocks.buckets, tables.buckets(scaled, t))
            mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            block = blocks.first[at] + (mixed % blocks.parts[at].astype(np.uint64)).astype(np.int64)
            yield _message(block, False, ids, pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32), at.astype(np.int32)),
                           np.zeros(len(ids)), batch.column(1))


def _message(block, query, ids, buckets, least, vectors) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(block.astype(np.int32)), pa.array(np.full(len(ids), query)), pa.array(ids), buckets, pa.array(least), vectors],
        ["block", "query", "id", "buckets", "least", "vector"])


def _send(batches: Iterator[pa.RecordBatch], tables: Tables, blocks: Blocks, k: int) -> Iterator[pa.RecordBatch]:
    """Each query once for each block that it visits, with its buckets there.

    The sample's k nearest rows set the least product that can still count, and
    their buckets are visited too, so that k rows are always found.
    """
    own = [(blocks.buckets // (2 * SIDE + 1) ** HASHES) == t for t in range(TABLES)]
    homes = np.searchsorted(blocks.buckets, tables.buckets(tables.sample, 0))
    step = max(1, (1 << 22) // max(len(blocks.buckets), len(homes)))
    wanted = min(k, len(homes))
    for whole in batches:
        for start in range(0, whole.num_rows, step):
            batch = whole.slice(start, step)
            ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1), tables.width).astype(float)
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            near = unit.astype(np.float32) @ tables.sample.T
            near[ids[:, None] == tables.sample_ids] = -np.inf
            best = np.argsort(-near, axis=1)[:, :wanted]
            products = np.take_along_axis(near, best, axis=1).astype(float)
            least = products[:, -1] - SLACK if wanted == k else np.full(len(ids), -np.inf)
            # The sample's row whose place among the sample is that of the k-th among all rows.
            typical = products[:, min(wanted - 1, round(k * len(homes) / tables.rows))]
            distance = np.sqrt(np.maximum(2 - 2 * np.where(np.isfinite(typical), typical, -1), 1e-4))
            visits = np.zeros((len(ids), len(blocks.buckets)), bool)
            for t, mine in enumerate(own):
                chance = tables.chances(unit, distance, t, blocks.buckets[mine])
                order = np.argsort(-chance, axis=1)
                ranked = np.take_along_axis(chance, order, axis=1)
                before = np.cumsum(ranked, axis=1) - ranked
                chosen = np.zeros(chance.shape, bool)
                np.put_along_axis(chosen, order, before <= SUCCESS * ranked.sum(axis=1, keepdims=True), axis=1)
                visits[:, mine] = chosen
            np.put_along_axis(visits, homes[best], True, axis=1)
            query, bucket = np.nonzero(visits)
            parts = blocks.parts[bucket]
            query, bucket = np.repeat(query, parts), np.repeat(bucket, parts)
            block = blocks.first[bucket] + np.arange(len(bucket)) - np.repeat(np.cumsum(parts) - parts, parts)
            # Buckets ascend with their blocks, so those of one query and block are neighbours.
            begins = np.flatnonzero(np.diff(query, prepend=-1) | np.diff(block, prepend=-1))
            lists = pa.ListArray.from_arrays(np.append(begins, len(query)).astype(np.int32), bucket.astype(np.int32))
            at = query[begins]
            yield _message(block[begins], True, ids[at], lists, least[at], batch.column(1).take(pa.array(at)))


def _search(batches: Iterator[pa.RecordBatch], tables: Tables, k: int) -> Iterator[pa.RecordBatch]:
    """Hold the rows of one block at a time and run the queries sent to it past them."""
    block, held, rows = None, [], None
    for whole in batches:
        numbers, asks = whole.column(0).to_numpy(), whole.column(1).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(numbers, prepend=-1) | np.diff(asks.astype(int), prepend=-1))
        for start, stop in zip(cuts, [*cuts[1:], len(numbers)]):
            batch = whole.slice(start, stop - start)
            if numbers[start] != block:
                block, held, rows = numbers[start], [], None
            if not asks[start]:
                held.append((batch.column(2).to_numpy(), batch.column(3).flatten().to_numpy(), matrix(batch.column(5), tables.width)))
            elif held:
                if rows is None:
                    rows = [np.concatenate(x) for x in zip(*held)]
                    scaled = tables.scaled(rows[2])
                step = max(1, (1 << 24) // len(scaled))
                for at in range(0, batch.num_rows, step):
                    yield _compare(batch.slice(at, step), *rows, scaled, k)


def _compare(queries: pa.RecordBatch, ids: np.ndarray, buckets: np.ndarray, vectors: np.ndarray, scaled: np.ndarray, k: int) -> pa.RecordBatch:
    """The k nearest rows of a block for each query, among those in the buckets it visits."""
    asked, lists = queries.column(2).to_numpy(), queries.column(3)
    own = matrix(queries.column(5), vectors.shape[1]).astype(float)
    unit = (own / np.linalg.norm(own, axis=1, keepdims=True)).astype(np.float32)
    query, row = np.nonzero(unit @ scaled.T >= (queries.column(4).to_numpy() - SLACK)[:, None])
    low, high = int(buckets.min()), int(buckets.max())
    visits = np.zeros((len(asked), high - low + 1), bool)
    visited = lists.flatten().to_numpy() - low
    known = (visited >= 0) & (visited <= high - low)
    visits[np.repeat(np.arange(len(asked)), lists.value_lengths().to_numpy())[known], visited[known]] = True
    fits = visits[query, buckets[row] - low] & (asked[query] != ids[row])
    query, row = query[fits], row[fits]
    score = np.empty(len(query))
    for at in range(0, len(query), 1 << 16):
        part = slice(at, at + (1 << 16))
        score[part] = np.einsum("ij,ij->i", own[query[part]], vectors[row[part]].astype(float))
    order = np.lexsort((ids[row], -score, query))
    query, found, score = query[order], ids[row[order]], score[order]
    # Copies of a row don't use up a place.
    fresh = np.append(True, (np.diff(query) != 0) | (np.diff(found) != 0))[:len(query)]
    query, found, score = query[fresh], found[fresh], score[fresh]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    best = place < k
    return pa.RecordBatch.from_arrays([pa.array(asked[query[best]]), pa.array(found[best]), pa.array(score[best])], ["query_id", "vec_id", "score"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all vectors for every vector whose id 20 divides."""
    rows = read(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest(rows, rows.where("vec_id % 20 = 0"))
