"""Which tokens of one tokenizer stand for which of another, over a whole corpus.

Each text is encoded by both. Where tokens of both end at the same byte and the
next ones start with a space, the text is cut into windows, mostly single words.
A window's ids decide its alignment, and words recur, so each alignment is kept
under the ids and looked up from then on. Inside a window, every byte at which
tokens of both end closes a group, and all tokens of a group are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import tokens
from tessera.llm.shared import read, write_shared

#: Linked pairs that a task remembers for the windows it has seen, before it starts anew.
REMEMBERED = 4_000_000

#: Pairs looked up by broadcast, the commonest; the others are joined by shuffle.
COMMON_PAIRS = 200_000

#: Above all ids. A pair of ids as one number is the first one's times this, plus the second's.
PAIR = 1 << 24

#: Characters after which a batch of texts is aligned.
BATCH_LENGTH = 1 << 21


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each run, end to end."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def offsets(strings: pa.Array) -> np.ndarray:
    """Where each string begins in the array's data, and the end."""
    return np.frombuffer(strings.buffers()[1], np.int32, len(strings) + 1)


@dataclass
class Windows:
    """Alignments of windows: groups as text, each with a semicolon, their number,
    links, and the linked pairs of all windows end to end, with the links of each."""

    texts: pa.Array
    groups: np.ndarray
    links: np.ndarray
    sizes: np.ndarray
    pairs: np.ndarray
    times: np.ndarray

    @classmethod
    def none(cls) -> Windows:
        return cls(pa.array([], pa.string()), *[np.zeros(0, np.int64)] * 5)

    def __add__(self, more: Windows) -> Windows:
        rest = [np.concatenate([getattr(self, f), getattr(more, f)]) for f in ("groups", "links", "sizes", "pairs", "times")]
        return Windows(pa.concat_arrays([self.texts, more.texts]), *rest)


class Aligner:
    """Aligns texts, remembering the windows seen before.

    A window is known by the ids of its tokens in order of where they end; those
    of the second tokenizer have PAIR added.
    """

    def __init__(self, folder: str):
        self.a, self.b = tokens.byte_level(folder), tokens.pieces(folder)
        self.spelled = [pa.array(v.tokens, pa.binary()) for v in (self.a, self.b)]
        inner = [f"{i}{end}" for i in range(len(self.a.tokens)) for end in ",|"] + [f"{i}{end}" for i in range(len(self.b.tokens)) for end in ",;"]
        self.numerals = pa.array(inner, pa.string())
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.aligned = Windows.none()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids by both tokenizers; none if either can't give back the text byte for byte."""
        nothing = np.zeros(0, np.int32), np.zeros(0, np.int32)
        if not text:
            return nothing
        ids = np.array(self.a.encode(" " + text), np.int32), np.array(self.b.encode(text), np.int32)
        data = b" " + text.encode()
        return ids if all(t.take(pa.array(i)).buffers()[2] == data for t, i in zip(self.spelled, ids)) else nothing

    def cut(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of texts laid end to end, in order of where they end, and the end of each
        window: where the next tokens of both start at the same byte with a space."""
        ends = np.concatenate([np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])])
        order = np.argsort(ends, kind="stable")
        spaced = np.concatenate([self.a.spaced[a], self.b.spaced[b]])
        then = np.append(spaced[1:], True)
        then[len(a) - 1] = True
        ends, then = ends[order], then[order]
        stops = np.flatnonzero((ends[1:] == ends[:-1]) & then[1:] & then[:-1]) + 2
        return np.concatenate([a, b + PAIR])[order].astype(np.int32), stops

    def learn(self, merged: np.ndarray, lengths: np.ndarray) -> Windows:
        """Align windows, laid end to end, of the given numbers of tokens."""
        second = merged >= PAIR
        ids = np.where(second, merged - PAIR, merged).astype(np.int64)
        size = np.empty(len(ids), np.int64)
        size[~second], size[second] = self.a.lengths[ids[~second]], -self.b.lengths[ids[second]]
        closes = np.cumsum(size) == 0
        group = np.cumsum(closes) - closes
        starts = np.cumsum(lengths) - lengths

        side = group * 2 + second
        order = np.argsort(side, kind="stable")
        last = np.append(side[order][1:] != side[order][:-1], True)
        numerals = self.numerals.take(pa.array(2 * (ids[order] + np.where(second[order], len(self.a.tokens), 0)) + last))
        begins = offsets(numerals)[np.append(starts, len(ids))]
        texts = pa.StringArray.from_buffers(len(lengths), pa.py_buffer(begins), numerals.buffers()[2])

        # Equal ids of a group are merged before they are paired, so pairs stay as few as there are kinds.
        kinds, times = np.unique(side * PAIR + ids, return_counts=True)
        of, token = kinds // PAIR, kinds % PAIR
        a, b = of % 2 == 0, of % 2 == 1
        width = np.bincount(of[b] // 2, minlength=int(closes.sum()))
        at, repeat = of[a] // 2, width[of[a] // 2]
        partner = ragged((np.cumsum(width) - width)[at], repeat)
        pairs = np.repeat(token[a], repeat) * PAIR + token[b][partner]
        times = np.repeat(times[a], repeat) * times[b][partner]
        window = np.repeat(np.repeat(np.arange(len(lengths)), lengths)[closes][at], repeat)
        count = len(lengths)
        return Windows(texts, np.add.reduceat(closes, starts, dtype=np.int64), np.bincount(window, times, count).astype(np.int64),
                       np.bincount(window, minlength=count), pairs, times)

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """For each text: tokens of both kinds, groups, links, groups as text, distinct pairs and the links of each."""
        ids = [self.encode(text) for text in texts]
        n_a, n_b = (np.array([len(i[k]) for i in ids]) for k in (0, 1))
        if not n_a.sum():
            zero, empty = pa.array(np.zeros(len(texts), np.int64)), pa.array([[]] * len(texts), pa.list_(pa.int64()))
            return [zero, zero, zero, zero, pa.array([""] * len(texts)), empty, empty]
        merged, stops = self.cut(*map(np.concatenate, zip(*ids)))
        if len(self.aligned.pairs) > REMEMBERED:
            self.forget()
        known, raw, cuts = self.known, merged.tobytes(), (stops * 4).tolist()
        before = len(known)
        number = np.array([known.setdefault(raw[i:j], len(known)) for i, j in zip([0, *cuts], cuts)])
        starts = np.append(0, stops[:-1])
        distinct, first = np.unique(number, return_index=True)
        fresh = first[distinct >= before]
        if len(fresh):
            lengths = stops[fresh] - starts[fresh]
            self.aligned += self.learn(merged[ragged(starts[fresh], lengths)], lengths)

        seen, count = self.aligned, len(texts)
        text_of = np.searchsorted(np.cumsum(n_a + n_b), starts, side="right")
        joined = seen.texts.take(pa.array(number))
        borders = offsets(joined)[np.searchsorted(text_of, np.arange(count + 1))]
        data = joined.buffers()[2].to_pybytes()
        groups = [data[i:max(i, j - 1)].decode() for i, j in zip(borders[:-1].tolist(), borders[1:].tolist())]
        size = seen.sizes[number]
        entry = ragged((np.cumsum(seen.sizes) - seen.sizes)[number], size)
        owner = np.repeat(text_of, size)
        order = np.lexsort((seen.pairs[entry], owner))
        pairs, owner, times = seen.pairs[entry][order], owner[order], seen.times[entry][order]
        begins = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(owner, prepend=-1))
        lists = pa.array(np.searchsorted(owner[begins], np.arange(count + 1)).astype(np.int32))
        totals = [np.bincount(text_of, x[number], count).astype(np.int64) for x in (seen.groups, seen.links)]
        return [*map(pa.array, (n_a, n_b, *totals)), pa.array(groups, pa.string()),
                *[pa.ListArray.from_arrays(lists, pa.array(x)) for x in (pairs[begins], np.add.reduceat(times, begins))]]


def align(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of each text by the byte-level vocabulary and by the one of pieces.

    Returns a row for each row of `docs`: row (a number of its own), key, n_a and
    n_b (tokens), n_groups, n_links, groups (`a1,a2|b1;a3|b2,b3`, ids in order),
    pairs (distinct linked ids, as first * 2^24 + second) and times (links of
    each). Null and empty texts, and those that one vocabulary can't give back
    byte for byte, have no tokens: zeros and empty lists. Other columns are
    ignored, and repeated rows count each.
    """
    names = ["row", "key", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(folder), TaskContext.get().partitionId() << 33
        for batch in batches:
            held, size, start = [], 0, 0
            for i in range(batch.num_rows):
                held.append(batch.column(1)[i].as_py())
                size += len(held[-1] or "")
                if size > BATCH_LENGTH or i == batch.num_rows - 1:
                    numbers = pa.array(row + np.arange(len(held)))
                    yield pa.RecordBatch.from_arrays([numbers, batch.column(0).slice(start, len(held)), *aligner.align(held)], names)
                    row, start, held, size = row + len(held), i + 1, [], 0

    kind = docs.schema[key].dataType.simpleString()
    counts = ", ".join(f"{n} long" for n in names[2:6])
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"row long, key {kind}, {counts}, groups string, pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each linked pair of ids: n, the texts that link it, and best, whether no
    other pair with the same first id is in more texts."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    first = F.expr(f"pair div {PAIR}")
    counts = write_shared(counts.select("pair", first.alias("first"), "n"), "pairs")
    most = counts.groupBy("first").agg(F.max("n").alias("most"))
    return counts.join(most, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_pair_counts(aligned: DataFrame, kept: list[str]) -> DataFrame:
    """Add to each aligned text n_best, its links whose pair is its first id's best,
    and count_sum, the number of texts of each link's pair, summed over its links.

    `aligned` must be stored, for its rows' numbers to last. Of its columns, those in `kept` stay.
    """
    counts = write_shared(pair_counts(aligned), "pair-counts")
    # The commonest pairs are most of all links, and their number has a bound.
    common = write_shared(counts.orderBy(F.desc("n"), "pair").limit(COMMON_PAIRS), "common-pairs")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("_link")).select("row", "_link.pairs", "_link.times")
    looked = links.withColumnRenamed("pairs", "pair").join(F.broadcast(common), "pair", "left")
    rare = looked.where("n is null").select("row", "pair", "times").join(counts.join(common, "pair", "left_anti"), "pair")
    sums = looked.where("n is not null").select("row", "times", "n", "best").unionByName(rare.select("row", "times", "n", "best"))
    parts = sums.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    facts = aligned.select("row", F.struct(*kept).alias("_facts"))
    joined = parts.select("row", F.lit(None).cast(facts.schema["_facts"].dataType).alias("_facts"), "n_best", "count_sum").unionByName(
        facts.select("row", "_facts", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")))
    whole = joined.groupBy("row").agg(F.max("_facts").alias("_facts"), F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return whole.select("_facts.*", "n_best", "count_sum")


def aligned_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in each document, with a digest of its groups.

    `vocabularies` is the folder of their files and defaults to the one TOKENIZER_DIR names.
    """
    found = align(read(spark, folder, "documents", "doc_id", "text"), vocabularies or tokens.default_folder())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = write_shared(found.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    columns = ["n_a", "n_b", "n_groups", "n_links"]
    whole = with_pair_counts(stored, ["key", *columns, "groups_sha256"])
    return whole.select(F.col("key").alias("doc_id"), *columns, "n_best", "count_sum", "groups_sha256")
