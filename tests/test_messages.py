"""Text jobs against a plain-Python rendering of the same rules."""

import math
import re
import string
import unicodedata
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tessera.plans import messages as M
from tests.oracle import assert_matches


def _frames(data_dir):
    msgs = pq.read_table(f"{data_dir}/messages.parquet").to_pandas()
    lex = pq.read_table(f"{data_dir}/lexicon.parquet").to_pandas().sort_values("entry_id")
    return msgs, lex


def _python_standardize(text, lex):
    t = text.lower()
    t = re.sub(r"<[^>]*>", "", t)
    for term, repl in lex[lex.kind == "emoticon"][["term", "replacement"]].itertuples(index=False):
        t = t.replace(term, repl or "")
    t = re.sub(r"[@#]\S*", "", t)
    return t.translate(str.maketrans("", "", string.punctuation))


def _joined(row):
    return " ".join(x for x in [row.v2, row.unnamed_2, row.unnamed_3, row.unnamed_4] if x is not None)


def _python_clean(msgs, lex):
    lemmas = {t: r for t, r in lex[lex.kind == "lemma"][["term", "replacement"]].itertuples(index=False)
              if r is not None}
    stop = set(lex[lex.kind == "stopword"].term)
    out = {}
    for row in msgs.itertuples(index=False):
        toks = [lemmas.get(t, t) for t in _python_standardize(_joined(row), lex).split()]
        out[row.msg_id] = " ".join(t for t in toks if t not in stop)[:115]
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cleaning_matches_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    msgs, lex = _frames(data_dir)
    want = _python_clean(msgs, lex)
    got = {r.msg_id: r.clean_text for r in M.message_cleaning(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_term_counts_and_coverage(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    msgs, lex = _frames(data_dir)
    occ, docs = Counter(), Counter()
    for row in msgs.itertuples(index=False):
        toks = _python_standardize(_joined(row), lex).split()
        occ.update(toks)
        docs.update(set(toks))
    got = {r.term: (r.occurrences, r.messages) for r in M.message_term_counts(spark, data_dir).collect()}
    assert got == {t: (occ[t], docs[t]) for t in occ}
    total = sum(occ.values())
    ordered = sorted(occ.items(), key=lambda kv: (-kv[1], kv[0]))
    acc, k = 0, 0
    for _, c in ordered:
        if acc >= 0.95 * total:
            break
        acc, k = acc + c, k + 1
    cov = M.vocabulary_coverage(spark, data_dir).first()
    assert (cov.terms_total, cov.tokens_total, cov.terms_needed) == (len(occ), total, k)
    assert math.isclose(cov.covered_share, acc / total)


def test_tfidf_matches_python(spark, sf001):
    msgs, lex = _frames(sf001)
    clean = _python_clean(msgs, lex)
    terms = {m: re.findall(r"\w{2,}", t.lower()) for m, t in clean.items()}
    n = len(terms)
    df = Counter(t for ts in terms.values() for t in set(ts))
    vocab = {t: i for i, t in enumerate(sorted(df))}
    want = {}
    for m, ts in terms.items():
        tf = Counter(ts)
        raw = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            want[(m, t)] = (vocab[t], v / norm)
    got = {(r.msg_id, r.term): (r["index"], r.weight) for r in M.message_tfidf(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], rel_tol=1e-9) for k in want)


def test_length_budget(spark, sf001):
    msgs, lex = _frames(sf001)
    lens = sorted(len(_python_standardize(_joined(r), lex)) for r in msgs.itertuples(index=False))
    pos = (len(lens) - 1) * 0.95
    lo = int(math.floor(pos))
    p95 = lens[lo] + (lens[min(lo + 1, len(lens) - 1)] - lens[lo]) * (pos - lo)
    got = M.message_length_budget(spark, sf001).first()
    assert (got.messages, got.max_length, got.p95_length) == (len(lens), max(lens), math.floor(p95))


def test_sequences(spark, sf001):
    seqs = M.message_sequence_encoding(spark, sf001).toPandas()
    assert (seqs.ids.map(len) == 115).all()
    assert seqs.ids.map(lambda a: max(a) < 10_000 and min(a) >= 0).all()


def test_accent_fold_and_contractions(spark):
    # made-up messages with accents, a ligature, a pound sign, emoji and a non-breaking space
    rows = [(1, "Café ﬁne £5  ok 😀"), (2, None), (3, "")]
    df = spark.createDataFrame(rows, "msg_id bigint, v2 string")
    out = {r.msg_id: r.f for r in df.select("msg_id", M.fold_to_ascii("v2").alias("f")).collect()}
    assert out[1] == unicodedata.normalize("NFKD", rows[0][1]).encode("ascii", "ignore").decode()
    assert out[1].isascii() and "fine" in out[1] and out[2] is None and out[3] == ""


@pytest.mark.parametrize("name,job,sql,key", [
    ("message_label_shares", M.message_label_shares, M.MESSAGE_LABEL_SHARES_SQL, ["label"]),
    ("message_stratified_split", M.message_stratified_split, M.MESSAGE_STRATIFIED_SPLIT_SQL, ["msg_id"]),
    ("message_scrub", M.message_scrub, M.MESSAGE_SCRUB_SQL, ["msg_id"]),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql, key)
