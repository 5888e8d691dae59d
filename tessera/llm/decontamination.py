"""Benchmark decontamination: find every verbatim passage that training text
shares with benchmark items, then drop the documents that hold too much of them.

Training text is handled in shards, a batch of whole documents each. A shard's
suffix array orders its word positions by the words that follow; each suffix of
an item is found in it by binary search, with all its locations.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import ALNUM_WORDS, read

#: Words of benchmark items that are searched for in one pass over the corpus.
BLOCK_WORDS = 1_000_000
#: Words that a shard's suffix array covers, about.
SHARD_WORDS = 1_000_000
MATCHES = "array<struct<item_id:string,start:int,stop:int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(ALNUM_WORDS).split()


class Suffixes:
    """The suffixes of a block of items, by length: their words as numbers, and whose they are.

    A suffix is cut to `span` words; an item of fewer words is one suffix.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], span: int):
        self.numbers: dict[bytes, int] = {}
        self.ids = [item for item, _ in items]
        self.texts = [spaced(words) for _, words in items]
        found: dict[int, dict[tuple[int, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
        for owner, (_, words) in enumerate(items):
            row = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            n = min(span, len(row))
            for i in range(len(row) - n + 1):
                found[n][tuple(row[i:i + n])].add(owner)
        self.by_length = {n: (keys(np.array(list(rows), np.int32)), [sorted(s) for s in rows.values()]) for n, rows in found.items()}


def spaced(words: list[bytes]) -> bytes:
    """Words with a blank on either side, so that only whole words are found in them."""
    return b" %b " % b" ".join(words)


def keys(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows.astype(">i4")).view(f"S{4 * rows.shape[1]}").ravel()


def search(texts: list[list[bytes]], suffixes: Suffixes) -> list[list[tuple[int, int, int]]]:
    """For each text, the (item, start, stop) of its longest verbatim matches, in words."""
    number = suffixes.numbers.get
    # Words that no item has are 0, as is the gap between texts: no match spans them.
    begins = np.cumsum([0, *(len(words) + 1 for words in texts)])
    shard = np.zeros(begins[-1], np.int32)
    for begin, words in zip(begins, texts, strict=False):
        shard[begin:begin + len(words)] = list(map(number, words, repeat(0)))
    gaps = np.flatnonzero(np.r_[shard, 0] == 0)
    known = gaps[np.searchsorted(gaps, np.arange(len(shard)))] - np.arange(len(shard))
    hits: dict[tuple[int, int, int], list[int]] = defaultdict(list)
    for n, (wanted, owners) in suffixes.by_length.items():
        at = np.flatnonzero(known >= n)
        if not len(at):
            continue
        prefixes = keys(sliding_window_view(shard, n)[at])
        order = np.argsort(prefixes, kind="stable")
        prefixes, at = prefixes[order], at[order]
        low, high = (np.searchsorted(prefixes, wanted, side) for side in ("left", "right"))
        for k in np.flatnonzero(high > low):
            places = at[low[k]:high[k]]
            for text, place in zip(np.searchsorted(begins, places, "right") - 1, places, strict=True):
                for owner in owners[k]:
                    hits[int(text), owner, n].append(int(place - begins[text]))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (text, owner, n), starts in hits.items():
        words, item = texts[text], suffixes.texts[owner]
        found[text] += [(owner, *span) for span in longest(sorted(starts), n, lambda a, b: spaced(words[a:b]) in item)]
    return found


def longest(starts: list[int], n: int, matches: Callable[[int, int], bool]) -> Iterator[tuple[int, int]]:
    """The spans that match as a whole and lie in no longer one that does, in order.

    `starts` are the sorted places where `n` words match. Neighbouring ones may match different places
    of an item, so a span is tested as a whole; what lies within a matching span matches too.
    """
    edges = [i for i in range(1, len(starts)) if starts[i] > starts[i - 1] + 1]
    for first, last in zip([0, *edges], [*edges, len(starts)], strict=True):
        start, limit = starts[first], starts[last - 1] + n
        while True:
            if matches(start, limit):
                yield start, limit
                break
            stop = start + n + bisect_left(range(start + n + 1, limit), True, key=lambda end: not matches(start, end))
            yield start, stop
            start += 1 + bisect_left(range(start + 1, stop + 1 - n), True, key=lambda begin: matches(begin, stop + 1))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans as disjoint ones, in order; those that touch stay apart."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def item_blocks(items: DataFrame, key: str, text: str, span: int) -> Iterator[Suffixes]:
    """The items in blocks of a bounded number of words; items without words are left out."""
    block: list[tuple[str, list[bytes]]] = []
    held = 0
    for row in items.select(F.col(key).cast("string"), text).toLocalIterator():
        if words := words_of(row[1]):
            if block and held + len(words) > BLOCK_WORDS:
                yield Suffixes(block, span)
                block, held = [], 0
            block.append((row[0] or "", words))
            held += len(words)
    if block:
        yield Suffixes(block, span)


def overlaps(docs: DataFrame, items: DataFrame, span: int = 13, key: str = "doc_id", text: str = "text",
             item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Find what every document shares with the benchmark items.

    Returns key, n_words, n_hit (words inside any match), item_ids (strings,
    sorted) and matches: item, first word and the word after the last. A match
    has `span` words or more, or is a whole item of fewer, occurs in its item word
    for word and can't be extended; matches may overlap.

    Null and empty texts have no words, repeated rows are searched each, null
    items' ids become '', and other columns are ignored. Many items are searched for in blocks,
    one pass over the documents each.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, text string, matches {MATCHES}, n_words long, n_hit long, item_ids array<string>"
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.array().cast(MATCHES).alias("matches"))
    blocks = item_blocks(items, item_key, item_text, span)
    block: Suffixes | None = next(blocks, Suffixes([], span))
    while block:
        following = next(blocks, None)
        found = found.mapInArrow(searcher(docs.sparkSession, block, last=following is None), schema)
        block = following
    return found.select(F.col("key").alias(key), "n_words", "n_hit", "item_ids", "matches")


def searcher(spark: SparkSession, block: Suffixes, last: bool):
    """A pass over the documents that adds the matches of one block; the last one lets go of the texts."""
    shipped = spark.sparkContext.broadcast(block)

    def shards(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
        shard, held = [], 0
        for text in texts:
            shard.append(words_of(text))
            held += len(shard[-1])
            if held >= SHARD_WORDS:
                yield shard
                shard, held = [], 0
        yield shard

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = shipped.value
        for batch in batches:
            earlier = iter(batch.column("matches").to_pylist())
            matches, n_words = [], []
            for texts in shards(batch.column("text").to_pylist()):
                n_words += map(len, texts)
                matches += [next(earlier) + [{"item_id": suffixes.ids[o], "start": a, "stop": b} for o, a, b in found]
                            for found in search(texts, suffixes)]
            hit = [sum(b - a for a, b in merged([(m["start"], m["stop"]) for m in row])) for row in matches]
            text = pa.nulls(len(matches), pa.string()) if last else batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), text, pa.array(matches, batch.schema.field("matches").type), pa.array(n_words, pa.int64()),
                 pa.array(hit, pa.int64()), pa.array([sorted({m["item_id"] for m in row}) for row in matches], pa.list_(pa.string()))],
                ["key", "text", "matches", "n_words", "n_hit", "item_ids"])

    return run


def contaminated(share: int = 20):
    """Whether matches hold at least one word in `share`."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that contaminates it."""
    found = overlaps(read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), contaminated().alias("contaminated"))
