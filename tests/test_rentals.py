import pytest
from pyspark.sql import functions as F

from tessera.plans import rentals as R
from tests.oracle import assert_matches

CASES = [
    ("loss_curve", R.loss_curve, R.LOSS_CURVE_SQL, ["scope", "threshold"]),
    ("avoidable_loss_curve", R.avoidable_loss_curve, R.AVOIDABLE_LOSS_CURVE_SQL, ["threshold"]),
    ("avoided_delay_curve", R.avoided_delay_curve, R.AVOIDED_DELAY_CURVE_SQL, ["scope", "threshold"]),
    ("delay_threshold_report", R.delay_threshold_report, R.DELAY_THRESHOLD_REPORT_SQL, ["threshold"]),
    ("rental_enrichment", R.rental_enrichment, R.RENTAL_ENRICHMENT_SQL, ["rental_id"]),
    ("late_checkout_cost", R.late_checkout_cost, R.LATE_CHECKOUT_COST_SQL, ["state"]),
    ("delay_band_shares", R.delay_band_shares, R.DELAY_BAND_SHARES_SQL, ["checkin_type", "band"]),
    ("delay_histogram", R.delay_histogram, R.DELAY_HISTOGRAM_SQL, ["checkin_type", "bin_start"]),
    ("delay_sigma_outliers", R.delay_sigma_outliers, R.DELAY_SIGMA_OUTLIERS_SQL, ["column"]),
    ("delay_sigma_filter", R.delay_sigma_filter, R.DELAY_SIGMA_FILTER_SQL, ["rental_id"]),
    ("delay_correlations", R.delay_correlations, R.DELAY_CORRELATIONS_SQL, ["col_a", "col_b"]),
    ("state_by_car_activity", R.state_by_car_activity, R.STATE_BY_CAR_ACTIVITY_SQL, ["state", "category"]),
    ("chained_late_share", R.chained_late_share, R.CHAINED_LATE_SHARE_SQL, ["status"]),
    ("blocked_outcomes", R.blocked_outcomes, R.BLOCKED_OUTCOMES_SQL, ["state"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql, key, rel=1e-7)


def test_curve_laws(spark, sf001):
    rep = R.delay_threshold_report(spark, sf001).orderBy("threshold").toPandas()
    assert len(rep) == 200
    assert (rep.loss.diff().dropna() <= 1e-6).all()
    assert (rep.affected.diff().dropna() >= 0).all()
    assert (rep.avoided.diff().dropna() >= 0).all()
    loss = R.loss_curve(spark, sf001).toPandas()
    per = loss[loss.scope != "all"].groupby("threshold").loss.sum()
    tot = loss[loss.scope == "all"].set_index("threshold").loss
    assert ((per - tot).abs() < 1e-6).all()


def test_quantiles_are_close_to_exact_ranks(spark, sf001):
    import math
    q = R.delay_approx_quantiles(spark, sf001).toPandas()
    df = R.load_rentals(spark, sf001).select(
        F.lower(F.trim("checkin_type")).alias("t"), F.col(R.DELAY).alias("d")).dropna().toPandas()
    for (t, p), v in q.set_index(["checkin_type", "p"]).value.items():
        vals = sorted(df[df.t == t].d)
        n = len(vals)
        target = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.001 * n)


def test_predecessor_lookup_edge_cases(spark):
    # made-up rentals: dangling link, NULL link, duplicate row, zero delay, NULL delay
    rows = [
        (1, 10, " Mobile", "ended", -1.0, None, None),
        (2, 10, "mobile", "ended", 0.0, 1, 30.0),
        (3, 10, "CONNECT", "canceled", None, 2, None),
        (4, 11, "connect", "ended", 60.0, 99, 0.0),
        (4, 11, "connect", "ended", 60.0, 99, 0.0),
        (5, 11, "connect", "ended", 15.0, 4, 60.0),
    ]
    df = spark.createDataFrame(rows, R.read_table.__globals__["schema_of"]("rentals"))
    out = {r.rental_id: r for r in R.enrich_rentals(R.dedupe_exact(df, "rental_id")).collect()}
    assert len(out) == 5
    assert out[2].prev_delay == -1.0 and out[2].slack == 31.0 and out[2].blocked is False
    assert out[3].prev_delay == 0.0 and out[3].blocked is False and out[3].is_late is False
    assert out[4].prev_delay is None and out[4].blocked is None
    assert out[5].slack == 0.0 and out[5].blocked is False and out[5].band == 2
    assert out[2].band == 1 and out[1].band == 0 and out[3].band is None
    assert out[1].checkin_type == "mobile" and out[4].rentals_per_car == 2
