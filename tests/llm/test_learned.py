"""Learned scorers, by their accuracy on documents that they haven't learned from."""

import random
from collections import Counter

import pytest

from tessera.llm import quality, toxicity, url_filter
from tests.llm.conftest import WORDS, prose

#: Stands for insults in the made-up texts.
RUDE = ["grobnak", "zwortel", "flimpig"]


@pytest.fixture(scope="module")
def labelled(spark):
    pick, rows = random.Random(5), []
    for i in range(600):
        words, rude, junk = prose(i, 60).split(), i % 5 == 0, i % 4 == 1
        if rude:
            for _ in range(4):
                words.insert(pick.randrange(60), pick.choice(RUDE) + pick.choice(("", "s", "er")))
        if junk:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(rude), int(not junk)))
    rows += [(600, None, 0, 1), (601, "", None, None), (602, "lone", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def agreement(scores, labelled, label, threshold):
    rows = scores.join(labelled.drop("score"), "doc_id").where(f"doc_id % 3 = 0 and doc_id < 600").toPandas()
    return ((rows["score"] >= threshold) == (rows[label] == 1)).mean()


def test_toxicity_on_held_out_texts(labelled):
    known = labelled.where("doc_id % 3 <> 0").withColumnRenamed("toxic", "label")
    scores = toxicity.score(labelled, known)
    assert scores.count() == labelled.count() and scores.where("score is null or score not between 0 and 1").count() == 0
    assert agreement(scores, labelled, "toxic", 0.3) > 0.95
    assert toxicity.score(labelled.where("false"), known).count() == 0
    assert {r.score for r in toxicity.score(labelled, known.where("false")).collect()} == {0.5}


def test_quality_on_held_out_texts(labelled):
    known = labelled.where("doc_id % 3 <> 0").select("doc_id", labelled["quality"].alias("label"))
    scores = quality.score(labelled, quality.fit(labelled, known)).select("doc_id", "score")
    assert scores.count() == labelled.count() and scores.where("score is null or score not between 0 and 1").count() == 0
    assert agreement(scores, labelled, "quality", 0.5) > 0.95
    untrained = quality.score(labelled, quality.fit(labelled, known.where("false")))
    assert {r.score for r in untrained.collect()} == {0.5}


def test_quality_expects_the_classes_as_often_as_labelled(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_ROWS", 60)
    # Made-up texts that say nothing about their label: five in six are good.
    rows = [(i, prose(i, 60), int(i % 6 > 0)) for i in range(600)]
    alike = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = quality.score(alike, quality.fit(alike, alike.select("doc_id", "label"))).toPandas()["score"]
    assert abs(scores.mean() - 5 / 6) < 0.1


def test_url_trees_on_held_out_urls(spark):
    pick, rows = random.Random(8), []
    for i in range(600):
        bad = i % 3 == 0
        name = pick.choice(WORDS) + (f"-{pick.randrange(10 ** 6)}" if bad else "")
        rows.append((i, f"http://{name}.example/{pick.choice(WORDS)}" + ("?a=1&b=2" if bad else ""), int(bad)))
    urls = spark.createDataFrame([*rows, (600, None, None)], "id long, url string, bad int")
    model = url_filter.fit(urls.where("id % 2 = 0"))
    found = url_filter.score(urls, model).toPandas()
    held = found[(found["id"] % 2 == 1)]
    assert ((held["bad_probability"] >= 0.5) == (held["bad"] == 1)).mean() > 0.95 and len(found) == 601
    assert url_filter.fit(urls.where("bad = 1")) is None
    assert url_filter.score(urls, None).where("bad_probability <> 0").count() == 0


def test_url_suffixes_count_all_labelled_urls(spark):
    # Made-up hosts, alike but for their suffix: every URL of half of them is bad.
    rows = [(f"http://a.h{i % 100:02}.example/{i:04}", int(i % 100 < 50)) for i in range(3000)]
    urls = spark.createDataFrame(rows, "url string, bad int")
    found = url_filter.score(urls, url_filter.fit(urls, limit=60)).toPandas()
    assert len(found) == 3000 and ((found["bad_probability"] >= 0.5) == (found["bad"] == 1)).mean() > 0.99
    shares = {r["suffix"]: r["share"] for r in url_filter.fit(urls, limit=60).shares.collect()}
    assert len(shares) == 101 and shares["example"] == 0.5 and shares["h00.example"] == pytest.approx((30 + 10) / 50)


def test_shares_dont_give_labels_away(spark):
    """Made-up URLs, each with a domain of its own: only the noisy number of digits tells bad ones."""
    pick, rows = random.Random(12), []
    for i in range(2400):
        bad = i % 4 == 0
        digits = (bad if pick.random() < 0.9 else not bad) * "73" * 6
        rows.append((i, f"http://{''.join(pick.choices('abcdefghijklmnop', k=9))}{i}.com/page{digits}", int(bad)))
    urls = spark.createDataFrame(rows, "id int, url string, bad int")
    found = url_filter.score(urls.where("id % 8 > 3"), url_filter.fit(urls.where("id % 8 < 4"))).toPandas()
    called = found["bad_probability"] >= 0.5
    assert (called == (found["bad"] == 1)).mean() > 0.85 and called[found["bad"] == 1].mean() > 0.8


def test_toxic_ends_of_long_words_and_sentences_count(spark):
    # Made-up insults, one of them in a script without blanks.
    rows = [(i, prose(i, 40) + (" grobn" if i % 3 == 0 else "") + (" 今天天气很好笨蛋" if i % 3 == 0 else " 今天天气很好朋友"), int(i % 3 == 0)) for i in range(300)]
    odd = {1000: "kabanlodormifel", 1001: "kabanlodormifelgrobn", 1002: "他们说今天天气很好朋友", 1003: "他们说今天天气很好笨蛋"}
    texts = spark.createDataFrame([*((i, t) for i, t, _ in rows), *odd.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, label int")
    found = {r.doc_id: r.score for r in toxicity.score(texts, labels).where("doc_id >= 1000").collect()}
    assert found[1001] > found[1000] and found[1003] > found[1002]


def test_expressions_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "HELD_WORDS", 20)
    rows = [(prose(i, 30) + " Äb 天气好" * (i % 3), i % 2, i // 2 % 2) for i in range(40)] + [(None, 0, 0), ("", 1, 1)]
    wanted = Counter((e, f"n_{label}{part}") for text, label, part in rows for w in toxicity.words_of(text) for e in toxicity.expressions_of(w))
    found = toxicity.count_expressions(spark.createDataFrame(rows, "text string, label int, part int")).collect()
    assert {(r.expression, k): r[k] for r in found for k in ("n_00", "n_01", "n_10", "n_11") if r[k]} == wanted
    assert len(found) == len({e for e, _ in wanted}) and wanted["天气", "n_11"] and wanted["äb", "n_00"]


def test_toxic_evidence_adds_up_over_blocks(spark, labelled, monkeypatch):
    known = labelled.where("doc_id % 3 <> 0").withColumnRenamed("toxic", "label")
    whole = {r.doc_id: r.score for r in toxicity.score(labelled, known).collect()}
    monkeypatch.setattr(toxicity, "BLOCK_EXPRESSIONS", 7)
    assert {r.doc_id: r.score for r in toxicity.score(labelled, known).collect()} == pytest.approx(whole)
