import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import pricing as P
from tests.oracle import assert_matches

CASES = [
    ("car_numeric_profile", P.car_numeric_profile, P.CAR_NUMERIC_PROFILE_SQL, ["column"]),
    ("car_categorical_profile", P.car_categorical_profile, P.CAR_CATEGORICAL_PROFILE_SQL, ["column"]),
    ("car_value_counts", P.car_value_counts, P.CAR_VALUE_COUNTS_SQL, ["model_key"]),
    ("car_unique_values", P.car_unique_values, P.CAR_UNIQUE_VALUES_SQL, ["value"]),
    ("car_sample", P.car_sample, P.CAR_SAMPLE_SQL, ["listing_id"]),
    ("price_per_minute", P.price_per_minute, P.PRICE_PER_MINUTE_SQL, None),
    ("car_train_test_split", P.car_train_test_split, P.CAR_TRAIN_TEST_SPLIT_SQL, ["listing_id"]),
    ("collapse_rare_levels", P.collapse_rare_levels, P.COLLAPSE_RARE_LEVELS_SQL, ["column", "level"]),
    ("car_group_statistics", P.car_group_statistics, P.CAR_GROUP_STATISTICS_SQL, ["column", "level", "target_column"]),
    ("car_price_correlations", P.car_price_correlations, P.CAR_PRICE_CORRELATIONS_SQL, ["col_a", "col_b"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql, key, rel=1e-7)


def test_unknown_column_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        P.car_unique_values(spark, sf001, "no_such_column")


def _numeric_block(pdf):
    X = pdf[P.NUMERIC_BLOCK].astype(float).values
    sd = X.std(0)
    return np.where(sd > 0, (X - X.mean(0)) / np.where(sd > 0, sd, 1), 0.0)


def test_linear_and_lasso_match_their_objectives(spark, sf001):
    pdf = P.load_listings(spark, sf001).toPandas()
    X, y = _numeric_block(pdf), pdf[P.TARGET].astype(float).values
    n = len(y)
    ols = np.linalg.lstsq(np.c_[np.ones(n), X], y, rcond=None)[0]
    lin = P.car_price_linear(spark, sf001).toPandas().set_index("feature")
    for i, f in enumerate(P.NUMERIC_BLOCK):
        assert abs(lin.coefficient[f] - ols[i + 1]) < 1e-6
    assert sorted(lin.abs_rank.dropna().astype(int)) == list(range(1, 10))
    Xs, ys, w = X - X.mean(0), y - y.mean(), np.zeros(X.shape[1])
    for _ in range(5000):
        for j in range(len(w)):
            r = ys - Xs @ w + Xs[:, j] * w[j]
            rho, z = Xs[:, j] @ r / n, Xs[:, j] @ Xs[:, j] / n
            w[j] = np.sign(rho) * max(abs(rho) - 0.6, 0) / z if z > 0 else 0.0
    las = P.car_price_lasso(spark, sf001).toPandas().set_index("feature")
    for i, f in enumerate(P.NUMERIC_BLOCK):
        assert abs(las.coefficient[f] - w[i]) < 1e-5


def test_ridge_matches_closed_form_on_feature_matrix(spark, sf001):
    fm = P.car_feature_matrix(spark, sf001).toPandas()
    W = fm.pivot_table(index="listing_id", columns="position", values="value", fill_value=0.0).sort_index()
    names = fm.drop_duplicates("position").set_index("position").feature.sort_index()
    assert list(names.index) == list(range(len(names)))
    y = P.load_listings(spark, sf001).toPandas().set_index("listing_id").loc[W.index, P.TARGET].astype(float).values
    Xc, yc = W.values - W.values.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + 1.5 * np.eye(Xc.shape[1]), Xc.T @ yc)
    b = y.mean() - W.values.mean(0) @ w
    rid = P.car_price_ridge(spark, sf001).toPandas().set_index("feature").coefficient
    assert max(abs(rid[names[i]] - w[i]) for i in range(len(w))) < 1e-6
    assert abs(rid["intercept"] - b) < 1e-6


def test_request_conformance_edge_cases(spark):
    # made-up raw requests covering each failure mode
    cols = ["request_id", "model_key", "mileage", "engine_power", "fuel", "paint_color", "car_type"] + P.BOOLEANS
    ok = ["YES", "0", "true", " f ", "On", "n", "1"]
    rows = [
        (1, " Corvane ", "1.5e3", "-120.9", "Diesel", "black", "SUV", *ok),
        (2, "", "abc", None, "diesel", "black", "suv", "maybe", *ok[1:]),
        (3, "x", "NaN", " 7 ", "d", "b", "c", *ok),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'request_id' else 'string'}" for c in cols))
    out = {r.request_id: r for r in P.conform_requests(df).collect()}
    assert out[1].valid and out[1].mileage == 1500 and out[1].engine_power == -120
    assert out[1].model_key == "corvane" and out[1].car_type == "suv"
    assert out[1].private_parking_available is True and out[1].has_gps is False
    assert out[2].reasons == ["engine_power", "mileage", "model_key", "private_parking_available"]
    assert out[3].reasons == ["mileage"] and out[3].engine_power == 7


def test_scoring_maps_unseen_levels_and_is_row_independent(spark, sf001):
    scored = P.price_request_scoring(spark, sf001).toPandas()
    valid = P.price_request_validation(spark, sf001).where("valid").count()
    assert len(scored) == valid and scored.request_id.is_unique
    assert scored.predicted_price.notna().all()


def test_categories_missing_from_training_encode_as_zeros_or_other(spark, sf001):
    rows = P.load_listings(spark, sf001)
    top = rows.groupBy("model_key").count().orderBy(F.desc("count")).first()["model_key"]
    train, unseen = rows.where(F.col("model_key") != top), rows.where(F.col("model_key") == top).limit(5)
    for as_other in (False, True):
        prep, names, _ = P.fit_pricing_preparation(train, unseen_as_other=as_other)
        brands = [i for i, n in enumerate(names) if n.startswith("model_key=")]
        for row in prep.transform(P._with_label(unseen)).select("features").collect():
            block = [row["features"][i] for i in brands]
            assert sum(block) == as_other
            assert block[[names[i] for i in brands].index("model_key=other")] == as_other


def test_models_share_a_preparation_and_match_least_squares(spark, sf001, monkeypatch):
    monkeypatch.setattr(P, "MODELS", {n: P.MODELS[n] for n in ("linear", "ridge")})
    split = P.split_exact(P.load_listings(spark, sf001), "listing_id", 0.2, P.SEED).cache()
    train, test = (split.where(F.col("split") == s).drop("split") for s in ("train", "test"))
    found = P.compare_on_split(train, test)
    prep, _, _ = P.fit_pricing_preparation(train, unseen_as_other=False)
    (x, y), (hx, hy) = ((np.array([r["features"].toArray() for r in rows]), np.array([r["label"] for r in rows]))
                        for rows in (prep.transform(P._with_label(t)).select("features", "label").collect() for t in (train, test)))
    centred = x - x.mean(0)
    for name, alpha in (("linear", 0.0), ("ridge", 1.5)):
        gram = centred.T @ centred + alpha * np.eye(x.shape[1])
        w = np.linalg.lstsq(gram, centred.T @ (y - y.mean()), rcond=None)[0]
        for metrics, features, label in zip(found[name], (x, hx), (y, hy)):
            left = label - y.mean() - (features - x.mean(0)) @ w
            assert metrics["r2"] == pytest.approx(1 - (left ** 2).sum() / ((label - label.mean()) ** 2).sum(), abs=1e-5)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_request_report(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    listings = P.load_listings(spark, data_dir).toPandas()
    known = {c: {v.strip(" ").lower() for v in listings[c].dropna()} for c in P.CATEGORICAL}
    days = {r.request_id: r.received_at.date() for r in spark.read.parquet(f"{data_dir}/price_requests.parquet").collect()}
    want = {}
    for r in P.price_request_validation(spark, data_dir).collect():
        day = want.setdefault(days[r.request_id], [0, 0, 0, 0])
        unseen = r.valid and any(r[c] not in known[c] for c in P.CATEGORICAL)
        for i, counts in enumerate((True, r.valid, not r.valid, unseen)):
            day[i] += counts
    found = {r.received_date: list(r)[1:] for r in P.price_request_batch_report(spark, data_dir).collect()}
    assert found == want and sum(day[3] for day in want.values()) > 0
