"""Approximate neighbours against the exact ones."""

import numpy as np
import pytest

from tessera.llm import neighbours


def exact(rows, queries, k):
    """Exact neighbours by brute force: query to [(id, product)]."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    found = {}
    for query, vector in queries:
        score = np.einsum("ij,ij->i", np.tile(np.array(vector, float), (len(ids), 1)), vectors)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != query]
        found[query] = [(int(ids[j]), score[j]) for j in order[:k]]
    return found


def collected(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.fixture(scope="module")
def vectors():
    """Loose clusters of vectors of several lengths, a third of them one and the same."""
    pick = np.random.default_rng(3)
    centres = pick.standard_normal((12, 24))
    made = centres[pick.integers(0, 12, 6000)] * 0.5 + pick.standard_normal((6000, 24))
    made *= pick.uniform(0.5, 1.5, (6000, 1))
    made[pick.permutation(6000)[:2000]] = made[0]
    return [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(made)]


def test_recall_order_and_ties(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(7)
    queries = vectors[::40]
    found = collected(neighbours.nearest(table, table.where("vec_id % 40 = 0"), 20))
    truth = exact(vectors, queries, 20)
    assert found.keys() == truth.keys()
    hits = [len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) for q in truth]
    assert np.mean(hits) / 20 > 0.93 and all(len(rows) == 20 for rows in found.values())
    by_id = {i: np.array(v) for i, v in vectors}
    for query, rows in found.items():
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
        assert all(abs(score - by_id[query] @ by_id[i]) < 1e-9 for i, score in rows)


def test_odd_rows(spark):
    good = [(i, [float(i), 1.0, -float(i % 3)]) for i in range(9)]
    bad = [(20, None), (21, []), (22, [0.0, 0.0, 0.0]), (23, [1.0, None, 2.0]), (24, [1.0, float("nan"), 2.0]),
           (25, [float("inf"), 1.0, 2.0]), (26, [1.0]), (None, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame([(*r, 1) for r in [*good, *bad, good[4]]], "vec_id int, embedding array<double>, rank int")
    assert collected(neighbours.nearest(table, table, 20)) == exact(good, good, 20)
    assert neighbours.nearest(table.where("false"), table, 20).count() == 0
    assert neighbours.nearest(table, table.where("false"), 20).count() == 0
    assert neighbours.nearest(table.where("vec_id = 3"), table.where("vec_id = 3"), 20).count() == 0


def test_large_buckets_are_spread(vectors):
    blocks = neighbours.pack_buckets(np.array([5, 1, 9]), np.array([10, 400_000, 20]))
    assert blocks.buckets.tolist() == [1, 5, 9] and blocks.parts[0] > 1
    assert blocks.first[1] == blocks.parts[0] and blocks.first[2] == blocks.first[1] and blocks.count == blocks.first[1] + 1


def test_registered_search(spark, vectors, tmp_path):
    spark.createDataFrame(vectors[:900], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = neighbours.nearest_vectors(spark, str(tmp_path))
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    assert {q for q in collected(found)} == set(range(0, 900, 20))
