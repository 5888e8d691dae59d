"""Remove passages that repeat earlier text, by longest-previous-factor arrays.

In the order of all suffixes, the text that a suffix shares with any earlier
place of the corpus is found at its neighbours: the previous and the next suffix
that begin earlier. Where one of them shares `length` bytes, those bytes are a
later copy and go; the first occurrence stays.

One suffix array over a whole corpus would not fit any machine, so suffixes are
dealt into buckets in which all equal strings of `length` bytes meet. Each such
string belongs to its anchor, the run of ANCHOR bytes in it with the smallest
hash. Neighbouring strings mostly have the same anchor and travel as one
segment, in which no string comes twice; segments whose anchor occurs once in the corpus can't repeat and stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import read

ANCHOR = 24
#: Bytes of text that one group of documents holds, about, and the fewest groups.
GROUP_BYTES = 4 << 20
LEAST_GROUPS = 512
#: Buckets are so many times fewer than groups.
GROUPS_PER_BUCKET = 2
#: Anchors with more segments than this are dealt by the strings themselves.
COMMON = 2048

PLACE = [("key", "<i8"), ("tag", "<i8"), ("start", "<i4")]
SEGMENT = np.dtype([*PLACE, ("strings", "<i4"), ("anchor", "<u8")])
STRING = np.dtype([*PLACE, ("high", "<u8"), ("low", "<u8")])
RUN = np.dtype([*PLACE, ("bytes", "<i4")])
DEALT = pa.schema([("bucket", pa.int64()), ("number", pa.int64()), ("segments", pa.binary()), ("data", pa.binary()),
                   ("strings", pa.binary()), ("runs", pa.binary())])


def segments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut all strings of `length` bytes that lie within one text (texts end at
    `ends`) into runs with the same anchor: first string, number and anchor of each."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, np.zeros(0, np.uint64)
    odd, half = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)
    powers, span = {1: (data.astype(np.uint64) + np.uint64(1)) * odd}, 1
    while 2 * span <= ANCHOR:
        joined = powers[span][:-span] * np.uint64(0xBF58476D1CE4E5B9) + powers[span][span:]
        span *= 2
        powers[span] = joined ^ (joined >> half)
    rest = ANCHOR - span
    hashes = powers[span]
    if rest:  # the last two pieces overlap
        hashes = hashes[:-rest] * odd + hashes[rest:]
    hashes = (hashes ^ (hashes >> half)) * odd
    # The lowest bits tell the place, so that of equal anchors the first counts.
    low = np.uint64((1 << len(data).bit_length()) - 1)
    least, span, width = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, length - ANCHOR + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:-(width - span)], least[width - span:])
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(least)]
    inside = np.arange(len(least)) + length <= ends[text]
    new = np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])]
    starts = np.flatnonzero(new & inside)
    stops = np.minimum(np.r_[np.flatnonzero(new)[1:], len(least)][np.cumsum(new)[starts] - 1], ends[text[starts]] - length + 1)
    return starts, stops - starts, hashes[(least[starts] & low).astype(np.int64)]


def previous_smaller(places: np.ndarray) -> np.ndarray:
    """For each element the nearest one before it that is smaller, -1 if there is none."""
    # What lies between an element and the candidate is never smaller, so the next
    # candidate is that candidate's own.
    found = np.arange(len(places)) - 1
    open_ = np.flatnonzero(found >= 0)
    while len(open_ := open_[places[found[open_]] >= places[open_]]):
        found[open_] = found[found[open_]]
        open_ = open_[found[open_] >= 0]
    return found


def longest_previous(strings: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many bytes each string shares with one that begins at an earlier place, up to its length.

    `strings` are rows of bytes, `places` their order in the corpus.
    """
    width = strings.shape[1]
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{width}").ravel(), kind="stable")
    rows, at = strings[order], places[order]
    before = previous_smaller(at)
    after = len(at) - 1 - previous_smaller(at[::-1])[::-1]
    shared = np.zeros(len(at), np.int64)
    for neighbour, exists in ((before, before >= 0), (after, after < len(at))):
        i = np.flatnonzero(exists)
        differ = rows[i] != rows[neighbour[i]]
        shared[i] = np.maximum(shared[i], np.where(differ.any(axis=1), differ.argmax(axis=1), width))
    out = np.empty_like(shared)
    out[order] = shared
    return out


class Texts:
    """The documents of one group, as one run of bytes in the order of their keys."""

    def __init__(self, table: pa.Table):
        order = np.lexsort([table.column("tag").to_numpy(), table.column("order").to_numpy()])
        table = table.take(pa.array(order))
        self.table = table
        self.keys, self.tags = table.column("order").to_numpy(), table.column("tag").to_numpy()
        self.texts = table.column("text").to_pylist()
        self.ends = np.cumsum([len(t) for t in self.texts])
        self.data = b"".join(self.texts)

    def segments(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return segments(np.frombuffer(self.data, np.uint8), self.ends, length)


def anchors_of_group(length: int, buckets: int):
    """How often each anchor occurs in a group of documents, dealt by anchor."""

    def run(group: pa.Table) -> pa.Table:
        values, counts = np.unique(Texts(group).segments(length)[2], return_counts=True)
        bucket = (values % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, first = np.unique(bucket[order], return_index=True)
        number = group.column("number")[0].as_py()
        cut = [x.tobytes() for x in np.split(values[order], first[1:])] if len(found) else []
        times = [x.tobytes() for x in np.split(counts[order].astype("<u4"), first[1:])] if len(found) else []
        return pa.table({"bucket": pa.array(found, pa.int64()), "number": pa.array([number] * len(found), pa.int64()),
                         "anchors": pa.array(cut, pa.binary()), "counts": pa.array(times, pa.binary())})

    return run


def repeated_anchors(bucket: pa.Table) -> pa.Table:
    """Tell each group which of its anchors occur more than once in the corpus, and which are common."""
    blobs = [np.frombuffer(x, "<u8") for x in bucket.column("anchors").to_pylist()]
    counts = np.concatenate([np.frombuffer(x, "<u4") for x in bucket.column("counts").to_pylist()])
    values, inverse = np.unique(np.concatenate(blobs), return_inverse=True)
    total = np.bincount(inverse, counts)[inverse]
    bounds = np.cumsum([len(b) for b in blobs])[:-1]
    several = [b[(t > 1) & (t <= COMMON)].tobytes() for b, t in zip(blobs, np.split(total, bounds), strict=True)]
    common = [b[t > COMMON].tobytes() for b, t in zip(blobs, np.split(total, bounds), strict=True)]
    return pa.table({"number": bucket.column("number"), "several": pa.array(several, pa.binary()), "common": pa.array(common, pa.binary())})


def joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def segments_of_group(length: int, buckets: int):
    """The segments of a group that may repeat, dealt by anchor, and the strings of common anchors, dealt by digest.

    Common segments that repeat within the group are settled here: the first
    occurrence travels, and later ones are runs to remove.
    """

    def run(group: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(group) or not len(anchors):
            return DEALT.empty_table()
        texts = Texts(group)
        starts, sizes, values = texts.segments(length)
        several, common = joined(anchors.column("several"), "<u8"), joined(anchors.column("common"), "<u8")
        owner = np.searchsorted(texts.ends, starts, "right")
        places = np.zeros(len(starts), SEGMENT)
        places["key"], places["tag"], places["strings"], places["anchor"] = texts.keys[owner], texts.tags[owner], sizes, values
        places["start"] = starts - np.r_[0, texts.ends][owner]

        number = group.column("number")[0].as_py()
        chosen = np.isin(values, several)
        rows = [(b, number, places[chosen][at].tobytes(), data, b"", b"")
                for b, at, data in dealt(values[chosen] % np.uint64(buckets), starts[chosen], sizes[chosen] + length - 1, texts.data)]
        chosen = np.isin(values, common)
        strings, runs = common_strings(texts.data, starts[chosen], places[chosen], length)
        rows += [(b, number, b"", b"", strings[at].tobytes(), b"")
                 for b, at in split_by(strings["high"] % np.uint64(buckets))]
        if len(runs):
            rows.append((number % buckets, number, b"", b"", b"", runs.tobytes()))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), DEALT, strict=True)], schema=DEALT) \
            if rows else DEALT.empty_table()

    return run


def split_by(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, and where it does."""
    if len(buckets):
        order = np.argsort(buckets, kind="stable")
        found, first = np.unique(buckets[order], return_index=True)
        yield from zip(found.tolist(), np.split(order, first[1:]), strict=True)


def dealt(buckets: np.ndarray, starts: np.ndarray, sizes: np.ndarray, data: bytes) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Each bucket, which pieces are in it, and their bytes end to end."""
    begins, stops = starts.tolist(), (starts + sizes).tolist()
    for bucket, at in split_by(buckets):
        yield bucket, at, b"".join([data[begins[i]:stops[i]] for i in at.tolist()])


def common_strings(data: bytes, starts: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The strings of common segments, each once, with the runs that repeat an earlier one here."""
    pieces: dict[bytes, tuple] = {}
    strings: dict[bytes, tuple] = {}
    runs: list[tuple] = []

    def is_first(seen: dict[bytes, tuple], piece: bytes, place: tuple) -> bool:
        earliest = seen.setdefault(xxhash.xxh3_128_digest(piece), place)
        if earliest[::2] < place[::2]:  # by key and start
            runs.append((*place, len(piece)))
        return earliest is place

    for begin, (key, tag, start, size, _) in zip(starts.tolist(), places.tolist(), strict=True):
        piece = data[begin:begin + size - 1 + length]
        if is_first(pieces, piece, (key, tag, start)):
            for i in range(size):
                is_first(strings, piece[i:i + length], (key, tag, start + i))
    found = np.zeros(len(strings), STRING)
    if strings:
        digests = np.frombuffer(b"".join(strings), "<u8").reshape(-1, 2)
        at = np.array(list(strings.values()), PLACE)
        for name in ("key", "tag", "start"):
            found[name] = at[name]
        found["high"], found["low"] = digests[:, 0], digests[:, 1]
    return found, np.array(runs, RUN)


def runs_of_bucket(length: int):
    """Find the later copies among all segments and strings of a bucket; one row of runs for each group."""

    def run(bucket: pa.Table) -> pa.Table:
        numbers = bucket.column("number").to_numpy()
        found = [(numbers[i], np.frombuffer(x, RUN)) for i, x in enumerate(bucket.column("runs").to_pylist()) if x]
        for name, kind, search in (("segments", SEGMENT, of_segments), ("strings", STRING, of_strings)):
            blobs = [np.frombuffer(x, kind) for x in bucket.column(name).to_pylist()]
            places = np.concatenate(blobs)
            groups = np.repeat(numbers, [len(b) for b in blobs])
            if len(places):
                which, runs = search(places, b"".join(bucket.column("data").to_pylist()), length)
                owners = groups[which]
                found += [(g, runs[owners == g]) for g in np.unique(owners)]
        return pa.table({"number": pa.array([int(g) for g, _ in found], pa.int64()),
                         "runs": pa.array([r.tobytes() for _, r in found], pa.binary())})

    return run


def of_strings(places: np.ndarray, _: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Later copies among strings known by their digests: which they are, and their runs."""
    order = np.lexsort([places["start"], places["key"], places["low"], places["high"]])
    ordered = places[order]
    new = np.r_[True, (ordered["high"][1:] != ordered["high"][:-1]) | (ordered["low"][1:] != ordered["low"][:-1])]
    first = ordered[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    later = order[(first["key"] != ordered["key"]) | (first["start"] != ordered["start"])]
    return later, runs_at(places[later], length)


def runs_at(places: np.ndarray, sizes) -> np.ndarray:
    runs = np.empty(len(places), RUN)
    for name in ("key", "tag", "start"):
        runs[name] = places[name]
    runs["bytes"] = sizes
    return runs


def of_segments(places: np.ndarray, data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Later copies among segments: which segments they are in, and their runs."""
    sizes = places["strings"] + length - 1
    offsets = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    # Whole copies of a segment need no search.
    digests = np.array([xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], "V16")
    order = np.lexsort([places["start"], places["key"]])
    kinds, first, kind = np.unique(digests[order].view([("a", "<u8"), ("b", "<u8")]), return_index=True, return_inverse=True)
    first = order[first]
    origin = np.empty(len(places), np.int64)
    origin[order] = first[kind]
    copies = np.flatnonzero((places["key"] != places["key"][origin]) | (places["start"] != places["start"][origin]))
    which, runs = [copies], [runs_at(places[copies], sizes[copies])]
    # Of the rest, those that share their anchor with another are sorted by suffix.
    _, same, several = np.unique(places["anchor"][first], return_inverse=True, return_counts=True)
    left = first[several[same] > 1]
    left = left[np.argsort(places["anchor"][left], kind="stable")]
    content = np.frombuffer(data, np.uint8)
    for part in batches_by_anchor(left, places):
        owner = np.repeat(part, places["strings"][part])
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(places["strings"][part]) - places["strings"][part], places["strings"][part])
        strings = sliding_window_view(content, length)[offsets[owner] + inner]
        at = runs_at(places[owner], length)
        at["start"] += inner.astype(np.int32)
        rank = np.empty(len(at), np.int64)
        placed = np.lexsort([at["start"], at["key"]])
        new = np.r_[False, (at["key"][placed][1:] != at["key"][placed][:-1]) | (at["start"][placed][1:] != at["start"][placed][:-1])]
        rank[placed] = np.cumsum(new)  # a repeated row begins at the same place
        later = np.flatnonzero(longest_previous(strings, rank) >= length)
        # Neighbouring strings of a segment make one run.
        first = np.flatnonzero(np.r_[True, (np.diff(later) != 1) | (np.diff(owner[later]) != 0)][:len(later)])
        found = at[later[first]]
        found["bytes"] += np.diff(np.r_[first, len(later)]).astype(np.int32) - 1
        which.append(owner[later[first]])
        runs.append(found)
    return np.concatenate(which), np.concatenate(runs)


def batches_by_anchor(chosen: np.ndarray, places: np.ndarray, most: int = 200_000) -> Iterator[np.ndarray]:
    """Cut segments (sorted by anchor) into batches of about `most` strings that keep an anchor together."""
    if not len(chosen):
        return
    total = np.cumsum(places["strings"][chosen])
    new = np.flatnonzero(np.r_[False, places["anchor"][chosen][1:] != places["anchor"][chosen][:-1]])
    cuts = new[np.flatnonzero(np.diff(np.r_[0, total[new - 1] // most]))] if len(new) else new
    yield from np.split(chosen, cuts)


def cut_group(group: pa.Table, found: pa.Table) -> pa.Table:
    """Take the runs out of a group's texts."""
    if not len(group):
        return pa.table({"key": group.column("key"), "n_bytes": pa.array([], pa.int64()), "kept": pa.array([], pa.binary()),
                         "spans": pa.array([], pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))})
    runs = joined(found.column("runs"), RUN) if len(found) else np.zeros(0, RUN)
    runs = runs[np.lexsort([runs["start"], runs["tag"], runs["key"]])]
    where = {(k, t): i for i, (k, t) in reversed(list(enumerate(zip(runs["key"].tolist(), runs["tag"].tolist(), strict=True))))}
    rows = list(zip(runs["key"].tolist(), runs["tag"].tolist(), runs["start"].tolist(), runs["bytes"].tolist(), strict=True))
    kept, spans, sizes = [], [], []
    for key, tag, text in zip(*(group.column(c).to_pylist() for c in ("order", "tag", "text")), strict=True):
        i, merged = where.get((key, tag), len(rows)), []
        while i < len(rows) and rows[i][:2] == (key, tag):
            start, stop = rows[i][2], rows[i][2] + rows[i][3]
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], stop)
            else:
                merged.append([start, stop])
            i += 1
        sizes.append(len(text))
        edges = [0, *(x for pair in merged for x in pair), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        spans.append([{"start": a, "length": b - a} for a, b in merged])
    return pa.table({"key": group.column("key"), "text_hash": group.column("tag"), "n_bytes": pa.array(sizes, pa.int64()),
                     "kept": pa.array(kept, pa.binary()),
                     "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))})


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from every text each byte of a string of `length` bytes that also begins
    earlier: in a document with a smaller key, or further up in the same one.

    Texts are UTF-8 bytes, so a cut can fall within a character. Returns key,
    text_hash (XXH64 of the whole text, which tells rows with the same key apart),
    n_bytes, kept (binary) and spans, the disjoint runs removed (start, length).

    Keys are integers. Null and empty texts stay empty, texts shorter than
    `length` stay whole, rows with the same key are places of one document, so
    repeated rows don't remove each other, and a null key counts as the
    smallest. No rows give no rows; other columns are ignored.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    groups = max(LEAST_GROUPS, size // GROUP_BYTES)
    buckets = groups // GROUPS_PER_BUCKET
    rows = docs.select(
        F.pmod(F.xxhash64(F.col(key)), F.lit(groups)).cast("long").alias("number"), F.col(key).alias("key"),
        F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("order"), F.xxhash64(content).alias("tag"), content.alias("text"))
    # The three uses of the grouped texts share one shuffle.
    grouped = rows.groupBy("number")
    anchors = grouped.applyInArrow(anchors_of_group(length, buckets), "bucket long, number long, anchors binary, counts binary")
    repeated = anchors.groupBy("bucket").applyInArrow(repeated_anchors, "number long, several binary, common binary")
    dealt = rows.groupBy("number").cogroup(repeated.groupBy("number")).applyInArrow(
        segments_of_group(length, buckets), "bucket long, number long, segments binary, data binary, strings binary, runs binary")
    runs = dealt.groupBy("bucket").applyInArrow(runs_of_bucket(length), "number long, runs binary")
    kind = docs.schema[key].dataType.simpleString()
    cut = rows.groupBy("number").cogroup(runs.groupBy("number")).applyInArrow(
        cut_group, f"key {kind}, text_hash long, n_bytes long, kept binary, spans array<struct<start:long,length:long>>")
    return cut.withColumnRenamed("key", key)


def removed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages of 100 bytes and more keep their first occurrence only."""
    found = remove_repeats(read(spark, folder, "documents", "doc_id", "text"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
