"""The Merkle manifest against a plain-Python tree."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of the nodes, and for each the digests beside its path."""
    spans, beside = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        above, wider = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for i in range(len(run)):
                for k in spans[at + i]:
                    beside[k] += run[:i] + run[i + 1:]
            above.append(sha(*run))
            wider.append([k for span in spans[at:at + 16] for k in span])
        nodes, spans = above, wider
    return nodes[0], beside


def expected(rows):
    """doc_id and text to (leaf, subroot, root, proof) by a tree built in memory."""
    groups = {}
    for row in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), leaf(r))):
        groups.setdefault(row[1], []).append(row)
    inner = [levels([leaf(r) for r in group]) for group in groups.values()]
    root, tops = levels([subroot for subroot, _ in inner])
    return sorted((str(row[0]), leaf(row), subroot, root, sha(*beside, *top))
                  for group, (subroot, proofs), top in zip(groups.values(), inner, tops) for row, beside in zip(group, proofs))


COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.fixture(scope="module")
def rows():
    sizes = {"big": 4_500, None: 17, "": 16, "ä": 1, "z": 256, **{f"s{i}": 1 + i % 3 for i in range(20)}}
    made, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            made.append(((i * 7919) % 100_003, source, None if i % 5 == 0 else "en", i, None if i % 50 == 0 else "" if i % 51 == 0 else f"Text ü {i}"))
    return [*made, made[3], (None, "big", "en", 1, "A"), (None, None, None, None, None), (made[9][0], "big", "en", 2, "x" * 100_000)]


def test_manifest_equals_a_tree_in_memory(spark, rows, tmp_path):
    spark.createDataFrame(rows, COLUMNS).withColumn("path", F.lit("own")).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.sealed_documents(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == expected(rows)
    texts = {(str(r[0]), leaf(r)): r[4] for r in rows}
    for r in found:
        text = texts[str(r.doc_id), r.leaf]
        changed = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and text is not None and text != text.lower()
        assert r.verified is not changed and r.verified == (r.folded_root == r.root)


@pytest.mark.parametrize("n", [0, 1, 2, 16, 17])
def test_small_manifests(spark, rows, n, tmp_path):
    spark.createDataFrame(rows[:n], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.sealed_documents(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == (expected(rows[:n]) if n else [])
