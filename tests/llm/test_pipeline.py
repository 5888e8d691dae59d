"""Every stage of the corpus pipeline on odd rows: null and repeated ids, null and empty texts, clashing columns."""

import pytest

import corpus_pipeline
from tests.llm.conftest import prose

PASSAGE = prose(70, 40)
COLUMNS = "doc_id long, text string, n_chars long, score string, kept string, row int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i % 3 > 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), "s", "k", n) for n, (i, t) in enumerate(texts)], COLUMNS)


def kept(stage, spark, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns and stage(spark, docs.where("false"), folder).count() == 0
    return {r["row"]: r for r in found.collect()}


def test_bad_documents_go(spark, folder):
    texts = [(i, prose(i, 60) if i % 3 else prose(i, 60).upper().replace(" ", "!! ")) for i in range(300)]
    found = kept(corpus_pipeline.keep_good, spark, table(spark, [*texts, (None, prose(500, 60)), (1, texts[1][1])]), folder)
    assert sum((n % 3 > 0) == (n in found) for n in range(300)) > 285
    assert {300, 301} <= set(found) and found[300]["score"] == "s"


def test_one_of_each_group_stays(spark, folder):
    texts = [(5, PASSAGE), (3, PASSAGE), (3, PASSAGE), (None, prose(1, 50)), (9, prose(1, 50)), (3, prose(2, 50)), (None, prose(3, 50)), (7, None), (8, "")]
    found = kept(corpus_pipeline.keep_one_of_each_group, spark, table(spark, texts), folder)
    assert set(found) - {1, 2} == {3, 5, 6, 7} and len(set(found) & {1, 2}) == 1


def test_first_passages_stay(spark, folder):
    texts = [(5, prose(1, 30) + PASSAGE), (3, PASSAGE), (None, prose(2, 30)), (3, prose(3, 30)), (6, PASSAGE), (7, None), (8, "é")]
    found = kept(corpus_pipeline.keep_first_passages, spark, table(spark, texts), folder)
    assert set(found) == {0, 1, 2, 3, 6}
    assert {n: r["text"] for n, r in found.items()} == {0: prose(1, 30), **{n: texts[n][1] for n in (1, 2, 3, 6)}}
    assert all(r["n_chars"] == len(r["text"]) and r["kept"] == "k" for r in found.values())


def test_benchmark_text_goes(spark, folder):
    texts = [(1, PASSAGE), (1, prose(1, 30)), (None, "x " + PASSAGE), (None, prose(2, 30)), (4, None), (5, "")]
    assert set(kept(corpus_pipeline.drop_contaminated, spark, table(spark, texts), folder)) == {1, 3, 4, 5}


def test_all_text_is_packed(spark, folder):
    texts = [(1, PASSAGE), (1, prose(1, 30)), (None, prose(2, 30)), (4, None), (5, "")]
    found = corpus_pipeline.pack(spark, table(spark, texts), folder)
    assert found.where("length <= 0").isEmpty() and found.select("doc_id").distinct().count() == 4
    assert corpus_pipeline.pack(spark, table(spark, texts).where("false"), folder).count() == 0
