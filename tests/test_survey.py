import math

import numpy as np
import pandas as pd
import pytest

from tessera.operators.stats import chi2_survival, gram_correlations, pair_correlations
from tessera.plans import survey as S
from tests.oracle import assert_matches

CASES = [
    ("survey_missing_profile", S.survey_missing_profile, S.SURVEY_MISSING_PROFILE_SQL, ["column"]),
    ("survey_sparse_columns", S.survey_sparse_columns, S.SURVEY_SPARSE_COLUMNS_SQL, ["column"]),
    ("survey_numeric_profile", S.survey_numeric_profile, S.SURVEY_NUMERIC_PROFILE_SQL, ["column"]),
    ("survey_cardinality", S.survey_cardinality, S.SURVEY_CARDINALITY_SQL, ["column"]),
    ("survey_gender_profile", S.survey_gender_profile, S.SURVEY_GENDER_PROFILE_SQL, ["measure"]),
    ("survey_cohort_compare", S.survey_cohort_compare, S.SURVEY_COHORT_COMPARE_SQL, ["gender", "measure"]),
    ("survey_field_labels", S.survey_field_labels, S.SURVEY_FIELD_LABELS_SQL, ["label", "gender"]),
    ("hobby_row_means", S.hobby_row_means, S.HOBBY_ROW_MEANS_SQL, ["iid", "partner"]),
    ("survey_target_correlations", S.survey_target_correlations, S.SURVEY_TARGET_CORRELATIONS_SQL, ["column"]),
    ("date_order_match_crosstab", S.date_order_match_crosstab, S.DATE_ORDER_MATCH_CROSSTAB_SQL, ["order"]),
    ("match_odds_by_order", S.match_odds_by_order, S.MATCH_ODDS_BY_ORDER_SQL, ["order"]),
    ("participant_outcomes", S.participant_outcomes, S.PARTICIPANT_OUTCOMES_SQL, ["iid"]),
    ("shared_interest_trendline", S.shared_interest_trendline, S.SHARED_INTEREST_TRENDLINE_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql, key, rel=1e-7)


def test_gram_correlations_equal_native(spark, sf001):
    df = S.load_survey(spark, sf001)
    cols = ["age", "age_o", "attr", "attr_o", "like", "prob", "match", "gender", "income_missing"]
    df = df.withColumn("income_missing", df["income"].isNull().cast("int"))
    native = pair_correlations(df, cols).toPandas().set_index(["col_a", "col_b"])
    gram = gram_correlations(df.repartition(5), cols).toPandas().set_index(["col_a", "col_b"])
    assert (native.n == gram.n.loc[native.index]).all()
    for k in native.index:
        a, b = native.r[k], gram.r[k]
        assert (pd.isna(a) and pd.isna(b)) or abs(a - b) < 1e-9


def test_constant_and_empty_columns(spark):
    rows = [(1.0, 5.0, None), (2.0, 5.0, None), (3.0, 5.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    for fn in (pair_correlations, gram_correlations):
        r = {(x.col_a, x.col_b): x for x in fn(df, ["a", "b", "c"]).collect()}
        assert r[("a", "b")].r is None and r[("a", "b")].n == 3
        assert r[("a", "c")].r is None and r[("a", "c")].n == 1


def test_top_correlations_are_the_strongest(spark, sf001):
    top = S.survey_top_correlations(spark, sf001).toPandas()
    assert len(top) <= 10 and (top.r.abs() > 0.8).all()
    assert list(top["rank"]) == list(range(1, len(top) + 1))
    assert (top.r.abs().diff().dropna() <= 1e-12).all()


def test_chi_square_against_hand_computation(spark, sf001):
    ct = S.date_order_match_crosstab(spark, sf001).toPandas()
    obs = ct[["match_fail", "match_ok"]].to_numpy(float)
    obs = obs[:, obs.sum(0) > 0]
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    dof = (obs.shape[0] - 1) * (obs.shape[1] - 1)
    stat = (((np.abs(obs - exp) - (0.5 if dof == 1 else 0)).clip(0)) ** 2 / exp).sum()
    got = S.date_order_chi_square(spark, sf001).first()
    assert got.dof == dof and got.cells == obs.size
    assert math.isclose(got.statistic, stat, rel_tol=1e-9)
    assert math.isclose(got.p_value, chi2_survival(stat, dof), rel_tol=1e-12)


def test_chi2_survival_known_values():
    # chi-square upper tail: 3.841459 at 1 dof and 5.991465 at 2 dof give 0.05
    assert abs(chi2_survival(3.841458820694124, 1) - 0.05) < 1e-9
    assert abs(chi2_survival(5.991464547107979, 2) - 0.05) < 1e-9
    assert abs(chi2_survival(18.307038053275146, 10) - 0.05) < 1e-9
    assert chi2_survival(0.0, 3) == 1.0


def test_yates_applies_at_one_degree_of_freedom(spark):
    from tessera.operators.stats import chi_square
    t = spark.createDataFrame([(1, 10, 0), (2, 5, 5)], "k int, a bigint, b bigint")
    got = chi_square(t, ["a", "b"]).first()
    obs = np.array([[10.0, 0.0], [5.0, 5.0]])
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    stat = (((np.abs(obs - exp) - 0.5).clip(0)) ** 2 / exp).sum()
    assert got.dof == 1 and math.isclose(got.statistic, stat, rel_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stated_and_real_preferences(spark, request, folder):
    """Against shares by pandas and a logistic regression by Newton's method."""
    data_dir = request.getfixturevalue(folder)
    df, names = S.load_survey(spark, data_dir).toPandas(), S.RATING_COLUMNS
    found = S.stated_and_real_preferences(spark, data_dir).toPandas().set_index(["gender", "attribute"])
    assert len(found) == 6 * df.gender.nunique()
    for gender, own in df.groupby("gender"):
        wanted = own[[f"{c}1_1" for c in names]].dropna()
        wanted = wanted[wanted.sum(axis=1) > 0]
        stated = 100 * wanted.div(wanted.sum(axis=1), axis=0).mean().values
        rated = own.dropna(subset=names)
        x, y = rated[names].astype(float), rated.dec.astype(float).values
        x = np.column_stack([np.ones(len(y)), (x - x.mean()) / x.std(ddof=0)])
        penalty, w = np.diag([0.0] + [1.0] * 6), np.zeros(7)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
        for values, name, rank in ((stated, "stated_pct", "stated_rank"), (w[1:], "weight", "weight_rank")):
            assert np.allclose(found.loc[gender].loc[names, name], values, atol=1e-5)
            assert found.loc[gender].sort_values(rank).index.tolist() == [c for _, c in sorted(zip(-values, names))]
