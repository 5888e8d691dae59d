"""Operators with one right answer, against brute-force versions of what they return."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tessera.llm import decontamination, line_rules, packing, passages, sharding, simhash, url_filter, warc
from tessera.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_interleaving_balances_rows_and_sources(docs, no_docs):
    found = sharding.interleave(docs, 5).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == docs.count() and sizes.max() - sizes.min() <= 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    by_source = found.fillna({"source": "-"}).groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (by_source.max(axis=1) - by_source.min(axis=1) <= 2).all()
    assert sharding.interleave(no_docs, 5).count() == 0


def test_line_counts(docs, texts):
    def expected(text):
        words = WORD.findall(text or "")
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(runs)
        inside = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))

    counts = docs.select("doc_id", *line_rules.text_counts(docs["text"]).values())
    assert {tuple(r) for r in counts.collect()} == {(i, *expected(t)) for i, t in texts.items()}


def test_failed_lines_go_and_spoil_their_document(spark):
    # Made-up lines: running text, a menu, symbols and a notice.
    good = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(1, f"{good}\nhome | news | about\n{good}"), (2, "a## b$$ c%%\n" + "x | y | z\n" * 9), (3, f"{good}\nAll rights reserved."), (4, None), (5, "")]
    found = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[1].cleaned == f"{good}\n{good}" and found[3].cleaned == good
    assert [found[i].accepted for i in range(1, 6)] == [True, False, True, True, True]


def test_packing_round_trip(docs, texts, no_docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), length=64).toPandas()
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert (lengths.iloc[:-1] == 64).all()
    assert all(len(s) == lengths[k] for k, s in packing.sequences(pieces).items())
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    once = pieces[pieces["doc_id"] != 3]  # that row is there twice
    for key, own in once.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([packing.piece_ids(x) for x in own["ids"]])
        assert ids.tolist() == [*reference.encode(texts[key] or "", add_special_tokens=False).ids, 1]
    assert packing.pack(no_docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


@pytest.mark.parametrize("text", ["a <|endoftext|> b<|endoftext|>", " " * 1_000_000 + "x", "x" + "\n" * 1_000_000], ids=["special", "blanks", "breaks"])
def test_packing_of_special_names_and_long_blanks(spark, text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack(spark.createDataFrame([(1, text)], "doc_id int, text string"), os.path.join(folder, "byte_bpe_50k.tiktoken"), length=1 << 21)
    ids = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert packing.piece_ids(pieces.first().ids).tolist() == [*ids, 1]


def fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def closest(prints, distance):
    root = {f: f for f in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("distance", [4, 6])
def test_near_duplicate_groups(docs, texts, no_docs, distance):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    root = closest(sorted(set(prints.values())), distance)
    smallest = defaultdict(lambda: 1 << 60)
    for i, f in prints.items():
        smallest[root[f]] = min(smallest[root[f]], i)
    found = simhash.near_duplicates(docs, distance=distance).collect()
    assert {tuple(r) for r in found} == {(i, f"{f:016x}", smallest[root[f]]) for i, f in prints.items()}
    assert len(found) == docs.count()
    assert simhash.near_duplicates(no_docs).count() == 0


def test_links_connect_dense_and_sparse_cells():
    pick = np.random.default_rng(3)
    near = np.uint64(12345) ^ (np.uint64(1) << pick.integers(0, 64, 90).astype(np.uint64))
    bits = np.unique(np.concatenate([near, pick.integers(0, 1 << 63, 60).astype(np.uint64)]))
    for cells in (np.zeros(len(bits), int), np.arange(len(bits)) // 20):
        a, b = simhash.links_in_cells(cells, bits, 4)
        assert (np.bitwise_count(a ^ b) <= 4).all()
        root = {int(x): int(x) for x in bits}
        for _ in range(len(bits)):
            for x, y in zip(a.tolist(), b.tolist(), strict=True):
                root[x] = root[y] = min(root[x], root[y])
        for cell in np.unique(cells):
            own = bits[cells == cell].tolist()
            expected = closest(own, 4)
            assert len({root[x] for x in own}) == len(set(expected.values()))


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(100) if i != 50] + [(7, 7), (200, 300)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 if i <= 50 else 51 for i in range(101)} | {200: 200, 300: 200}


@pytest.mark.parametrize("common", [1, 2048])
def test_removed_passages(docs, texts, no_docs, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    monkeypatch.setattr(passages, "LEAST_GROUPS", 8)
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            if string in seen:
                gone |= set(range(at, at + 100))
            seen.add(string)
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    found = passages.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected and len(found) == docs.count()
    assert all(r.n_bytes - sum(s.length for s in r.spans) == len(r.kept) for r in found)
    assert passages.remove_repeats(no_docs).count() == 0


def test_longest_previous_factor():
    text = np.frombuffer(b"abracadabra abracadabra", np.uint8)
    strings = np.lib.stride_tricks.sliding_window_view(text, 5)
    found = passages.longest_previous(strings, np.arange(len(strings)))
    for i, length in enumerate(found):
        shared = [next((k for k in range(5) if strings[j][k] != strings[i][k]), 5) for j in range(i)]
        assert length == max(shared, default=0)


@pytest.mark.parametrize("block_words", [5, 1_000_000])
def test_benchmark_overlap(spark, docs, texts, no_docs, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    cut = " ".join(texts[4].split()[10:30])
    items = [(1, cut), (2, cut.upper() + " more"), (3, "extra"), (4, None), (5, ""), (6, "not in any text at all"), (1, cut)]
    found = decontamination.overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").translate(LOWER))
        for i in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows[tuple(words[i:i + 13])].add(str(item))
    for row in found:
        words = word.findall((texts[row.doc_id] or "").translate(LOWER))
        hits = [(i, w) for w in windows for i in range(len(words) - len(w) + 1) if tuple(words[i:i + len(w)]) == w]
        assert row.n_words == len(words) and row.n_hit == len({i + k for i, w in hits for k in range(len(w))})
        assert row.item_ids == sorted(set().union(*(windows[w] for _, w in hits)))
    assert len(found) == docs.count() and any(r.n_hit for r in found)
    assert decontamination.overlaps(no_docs, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/\n", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", ""), (5, "u", "é" * 5_000), (6, "u", "same\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"file://{tmp_path}")
    found = {int(r.record_id): r for r in warc.read_archives(archives).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", "2"), 2: ("response", None), 3: ("revisit", "4"), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    for i, _, html in rows:
        assert found[i].payload_bytes == len((html or "").encode())
        assert found[i].payload is None or bytes(found[i].payload) == (html or "").encode()
    listed = [warc.ArchiveReader(r.path) for r in archives.collect()]
    assert [r["payload"] for a in listed if (r := a.get("5"))] == [("é" * 5_000).encode()]
    assert warc.write_archives(pages.where("false"), f"file://{tmp_path}").count() == 0


def test_url_rules(spark):
    urls = ["http://A.net/x", "https://www.example.net/en/1?q", "http://example.com/de/", "http://notexample.com/de/", "http://x.org/fr/#a", "none", None, "http://net"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    host, path = url_filter.host_of(df["url"]), url_filter.path_of(df["url"])
    found = df.select(host, path, url_filter.rule_of(host, path, url_filter.RULES)).collect()
    assert [tuple(r) for r in found] == [
        ("a.net", "/x", "net/"), ("www.example.net", "/en/1", "example.net/en/"), ("example.com", "/de/", "example.com/de/"),
        ("notexample.com", "/de/", None), ("x.org", "/fr/", "org/fr/"), ("", "", None), ("", "", None), ("net", "", None)]


def test_checksums_cover_the_ids(docs):
    row = packing.digest(packing.pack(docs, packing.default_ranks())).where("doc_id = 36").first()
    assert row.ids_crc32 == zlib.crc32((1).to_bytes(4, "little")) and row.doc_tokens == 1


def test_archived_pages(spark, tmp_path):
    """The largest id of equal payloads is the response, and a page without an id is one of its own."""
    pages = [(1, "a", "<p>é"), (2, "b", "<p>é"), (None, "c", "<p>é"), (3, None, None), (4, "d", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    digest = {h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for _, _, h in pages}
    same, empty = (5, digest["<p>é"]), (0, digest[""])
    assert found == {1: (*same, "revisit", 2), 2: (*same, "response", None), None: (*same, "response", None),
                     3: (*empty, "revisit", 4), 4: (*empty, "response", None)}


def test_benchmark_matches_are_verbatim(spark):
    items = {"x": "a b c d x b c d e", "y": "h h h h h h", "z": "q r q"}
    texts = ["a b c d e", "h h h h h h h h", "a b c d x b c d e a b c d", "q r q r q", "b c d e b c d x b"]
    tables = [spark.createDataFrame(list(rows), "id string, text string") for rows in (((str(i), t) for i, t in enumerate(texts)), items.items())]
    found = decontamination.overlaps(*tables, span=4, key="id", item_key="id").collect()
    for row in found:
        words, wanted = texts[int(row.id)].split(), set()
        for item, text in items.items():
            n = min(4, len(text.split()))
            same = {(a, b) for a in range(len(words)) for b in range(a + n, len(words) + 1) if f" {' '.join(words[a:b])} " in f" {text} "}
            wanted |= {(item, a, b) for a, b in same if not {(a - 1, b), (a, b + 1)} & same}
        assert sorted((m.item_id, m.start, m.stop) for m in row.matches) == sorted(wanted)
    assert len(found) == len(texts)
