"""Rental delay analytics.

How much revenue do late checkouts cost, and how would a minimum buffer
between consecutive rentals of a car change that?  Every job reads the
rentals table, collapses exactly repeated rows (rows equal in rental_id are
copies) and works on whole columns with native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import band, indicator, normalized, pct, ratio
from tessera.operators.relational import (attach_group_count, dedupe_exact, lookup_previous,
                                          share_within_group)
from tessera.operators.stats import pair_correlations, sigma_filter, sigma_outliers
from tessera.operators.thresholds import (gap_prefix_curve, loss_curve as _loss_curve,
                                          threshold_summary)
from tessera.session import output_path
from tessera.sources.readers import read_table
from tessera.sources.writers import write_table

# Per-minute lateness price: the median daily price (119) divided by 60, as
# the delay study fixed it; the divisor is kept as given.
RATE_PER_MINUTE = 1.98
# Delay bands (minutes): early, on time to under 15, 15 to under 60, 60 and more.
BAND_EDGES = [0, 15, 60]
# Threshold grid: 0, 5, ..., 995 minutes.
STEP, COUNT = 5, 200

DELAY = "delay_at_checkout_in_minutes"
GAP = "time_delta_with_previous_rental_in_minutes"
PREV = "previous_ended_rental_id"


def load_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals with declared types, exact copies collapsed."""
    return dedupe_exact(read_table(spark, data_dir, "rentals"), "rental_id")


def with_previous_delay(rentals: DataFrame) -> DataFrame:
    """Attach `prev_delay`: the delay of the rental `previous_ended_rental_id` names."""
    return lookup_previous(rentals, "rental_id", PREV, {"prev_delay": DELAY})


def enrich_rentals(rentals: DataFrame, rate: float = RATE_PER_MINUTE) -> DataFrame:
    """One enriched row per rental: predecessor delay, signed cost, band,
    rentals per car, slack before the rental and the blocked flag."""
    df = with_previous_delay(rentals)
    df = attach_group_count(df, "car_id", "rentals_per_car", distinct_of="rental_id")
    delay, gap, prev = F.col(DELAY), F.col(GAP), F.col("prev_delay")
    slack = gap - prev
    blocked = F.when(prev.isNull(), F.lit(None).cast("boolean")) \
        .when(gap.isNull(), F.lit(False)).otherwise(slack < 0)
    return df.select(
        "rental_id", "car_id", normalized("checkin_type").alias("checkin_type"), "state",
        delay.alias("delay"), gap.alias("gap"), F.col(PREV),
        prev.alias("prev_delay"),
        F.round(delay * F.lit(rate), 2).alias("late_cost"),
        band(delay, BAND_EDGES).alias("band"),
        F.col("rentals_per_car").cast("long").alias("rentals_per_car"),
        slack.alias("slack"),
        indicator(delay > 0).alias("is_late"),
        blocked.alias("blocked"))


def rental_enrichment(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the enriched rental table (replacing earlier output) and return it."""
    target = output or output_path(spark, "rentals_enriched")
    write_table(enrich_rentals(load_rentals(spark, data_dir)), target)
    return spark.read.parquet(target)


def late_checkout_cost(spark: SparkSession, data_dir: str, rate: float = RATE_PER_MINUTE,
                       grace: float = 0.0) -> DataFrame:
    """Total cost of late checkouts per state; rounded per rental, summed exactly."""
    df = load_rentals(spark, data_dir)
    delay = F.col(DELAY)
    cost = F.round(F.greatest(delay - grace, F.lit(0.0)) * F.lit(rate), 2)
    cost = F.coalesce(cost, F.lit(0.0)).cast("decimal(30,2)")
    return (df.groupBy("state")
            .agg(F.count_distinct("rental_id").alias("rentals"),
                 F.count_if(delay > 0).alias("late_rentals"),
                 F.sum(cost).cast("double").alias("total_cost")))


def delay_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rentals per lateness band within each check-in type."""
    df = load_rentals(spark, data_dir).where(F.col(DELAY).isNotNull())
    df = df.select(normalized("checkin_type").alias("checkin_type"),
                   band(DELAY, BAND_EDGES).alias("band"))
    return share_within_group(df, ["checkin_type"], ["band"], "rentals", "pct") \
        .select("checkin_type", F.col("band").cast("int"), "rentals", "pct")


def delay_histogram(spark: SparkSession, data_dir: str, start: int = -500, end: int = 500,
                    size: int = 5) -> DataFrame:
    """Counts and densities of delays in fixed bins per check-in type, zero bins kept."""
    nbins = (end - start) // size
    df = load_rentals(spark, data_dir)
    delay = F.col(DELAY)
    k = F.when((delay >= start) & (delay < end), F.floor((delay - start) / size).cast("int"))
    per = (df.select(normalized("checkin_type").alias("checkin_type"), k.alias("k"))
           .groupBy("checkin_type", "k").agg(F.count(F.lit(1)).alias("n")))
    types = per.groupBy("checkin_type").agg(F.sum(F.when(F.col("k").isNotNull(), F.col("n")))
                                            .alias("counted"))
    grid = types.select("checkin_type", "counted",
                        F.explode(F.sequence(F.lit(0), F.lit(nbins - 1))).alias("k"))
    out = grid.join(per.where(F.col("k").isNotNull()), ["checkin_type", "k"], "left")
    rentals = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        "checkin_type", (F.lit(start) + F.col("k") * size).cast("int").alias("bin_start"),
        rentals.alias("rentals"),
        ratio(rentals, F.lit(size) * F.col("counted")).alias("density"))


def delay_sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values strictly outside mean +/- 3 sample deviations, for delay and gap."""
    return sigma_outliers(load_rentals(spark, data_dir), [DELAY, GAP], 3.0)


def delay_sigma_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals whose delay lies within mean +/- 3 sample deviations (inclusive)."""
    df = load_rentals(spark, data_dir)
    return sigma_filter(df, [DELAY], 3.0).select(
        "rental_id", "checkin_type", F.col(DELAY).alias("delay"))


def delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r between delay, planned gap and predecessor delay."""
    df = with_previous_delay(load_rentals(spark, data_dir)) \
        .select(F.col(DELAY).alias("delay"), F.col(GAP).alias("gap"), "prev_delay")
    return pair_correlations(df, ["delay", "gap", "prev_delay"])


# Percentiles reported by the delay dashboard.
DASHBOARD_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def delay_approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate delay percentiles per check-in type (bounded-memory sketch;
    rank error at most n/accuracy)."""
    df = load_rentals(spark, data_dir).where(F.col(DELAY).isNotNull())
    q = (df.groupBy(normalized("checkin_type").alias("checkin_type"))
         .agg(F.percentile_approx(DELAY, DASHBOARD_PROBS, accuracy).alias("qs")))
    probs = F.array(*[F.lit(p) for p in DASHBOARD_PROBS])
    return q.select("checkin_type", F.inline(F.arrays_zip(probs.alias("p"), F.col("qs").alias("value")))) \
        .select("checkin_type", F.col("p").cast("double"), F.col("value").cast("double"))


def state_by_car_activity(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    """Rental states by how many rentals the car has, counts above `cap` grouped."""
    df = attach_group_count(load_rentals(spark, data_dir), "car_id", "per_car",
                            distinct_of="rental_id")
    category = F.when(F.col("per_car") <= cap, F.col("per_car").cast("string")) \
        .otherwise(F.lit(f"more than {cap}"))
    df = df.select("state", category.alias("category"))
    return share_within_group(df, ["state"], ["category"], "rentals", "pct")


def _summary(spark: SparkSession, data_dir: str, by_type: bool = True) -> DataFrame:
    df = load_rentals(spark, data_dir)
    scope = normalized("checkin_type") if by_type else None
    return threshold_summary(df, DELAY, GAP, scope, STEP, COUNT)


def loss_curve(spark: SparkSession, data_dir: str, rate: float = RATE_PER_MINUTE) -> DataFrame:
    """Revenue lost to lateness beyond each tolerated threshold, overall and per type."""
    return _loss_curve(_summary(spark, data_dir), rate, STEP, COUNT)


def avoidable_loss_curve(spark: SparkSession, data_dir: str,
                         rate: float = RATE_PER_MINUTE) -> DataFrame:
    """Late rentals whose planned gap is under each threshold, and their cost."""
    curve = gap_prefix_curve(_summary(spark, data_dir, by_type=False),
                             {"affected": "n_late", "late_sum": "sum_late"}, STEP, COUNT,
                             include_scopes=False)
    return curve.select("threshold", F.col("affected").cast("long").alias("affected"),
                        (F.lit(rate) * F.col("late_sum")).cast("double").alias("cost"))


def avoided_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late checkouts a minimum gap of t would have absorbed, overall and per type."""
    curve = gap_prefix_curve(_summary(spark, data_dir), {"avoided": "n_avoid"}, STEP, COUNT)
    return curve.select("scope", "threshold", F.col("avoided").cast("long").alias("avoided"))


def delay_grace_curve(spark: SparkSession, data_dir: str, rate: float = RATE_PER_MINUTE) -> DataFrame:
    """Avoidable loss for every grace period and buffer threshold.

    Lateness is priced beyond the grace period. late_loss counts late rentals
    whose planned gap is under the threshold; overrun_loss only those among
    them that came back after the gap had passed.

    Rentals are first summed by gap and lateness steps, a table of fixed size;
    running sums over it give all curves.
    """
    delay, gap = F.col(DELAY), F.col(GAP)
    steps = 1001 // STEP
    # A gap counts from the first threshold above it, a delay up to the last grace below it.
    cells = load_rentals(spark, data_dir).where((delay > 0) & gap.isNotNull()).select(
        F.greatest(F.floor(gap / STEP) + 1, F.lit(0)).alias("t"), F.least(F.floor(delay / STEP), F.lit(steps)).alias("g"),
        delay.alias("late"), (delay > gap).alias("over")).where(F.col("t") < COUNT).groupBy("t", "g").agg(
        F.sum("late").alias("late_sum"), F.count(F.lit(1)).alias("late_n"),
        F.sum(F.when(F.col("over"), F.col("late"))).alias("over_sum"), F.count_if("over").alias("over_n"))
    sums = ["late_sum", "late_n", "over_sum", "over_n"]
    grid = spark.range(COUNT).withColumnRenamed("id", "t").select("t", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(steps).cast("long"))).alias("g"))
    later = Window.partitionBy("t").orderBy(F.col("g").desc())
    under = Window.partitionBy("g").orderBy("t")
    table = grid.join(cells, ["t", "g"], "left")
    for window in (later, under):
        table = table.select("t", "g", *[F.coalesce(F.sum(c).over(window), F.lit(0)).alias(c) for c in sums])
    grace = F.col("g") * STEP
    loss = lambda name: (F.lit(rate) * (F.col(f"{name}_sum") - grace * F.col(f"{name}_n"))).cast("double").alias(
        "late_loss" if name == "late" else "overrun_loss")
    return table.select(grace.cast("int").alias("grace"), (F.col("t") * STEP).cast("int").alias("threshold"), loss("late"), loss("over"))


def cancellation_after_late_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether chained rentals are cancelled more often when the car came back too
    late for them: counts and percentages, over all and per check-in type."""
    chained = with_previous_delay(load_rentals(spark, data_dir)).where(F.col(GAP).isNotNull())
    cancelled = F.col("state") == "canceled"
    blocked = F.coalesce(F.col(GAP) - F.col("prev_delay") < 0, F.lit(False))
    counts = [F.count(F.lit(1)).alias("chained"), F.count_if(cancelled).alias("cancelled"),
              F.count_if(blocked).alias("blocked"), F.count_if(cancelled & blocked).alias("blocked_cancelled")]
    by_type = chained.groupBy(normalized("checkin_type").alias("scope")).agg(*counts)
    both = chained.agg(*counts).select(F.lit("all").alias("scope"), "*").unionByName(by_type)
    return both.select(
        "*", pct(F.col("blocked_cancelled"), F.col("cancelled")).alias("blocked_pct_of_cancelled"),
        pct(F.col("blocked_cancelled"), F.col("blocked")).alias("cancel_pct_blocked"),
        pct(F.col("cancelled") - F.col("blocked_cancelled"), F.col("chained") - F.col("blocked")).alias("cancel_pct_unblocked"))


def delay_threshold_report(spark: SparkSession, data_dir: str,
                           rate: float = RATE_PER_MINUTE) -> DataFrame:
    """Loss, avoidable cost and avoided delays per threshold from one pass over rentals."""
    summary = _summary(spark, data_dir, by_type=False)
    loss = _loss_curve(summary, rate, STEP, COUNT, include_scopes=False)
    gaps = gap_prefix_curve(summary, {"affected": "n_late", "late_sum": "sum_late",
                                      "avoided": "n_avoid"}, STEP, COUNT, include_scopes=False)
    chained = summary.agg(F.sum("n_gap").alias("chained"))
    from tessera.operators.relational import attach_scalars
    out = attach_scalars(loss.join(gaps, ["scope", "threshold"]), chained)
    return out.select(
        "threshold", "loss", F.col("affected").cast("long").alias("affected"),
        (F.lit(rate) * F.col("late_sum")).cast("double").alias("cost"),
        F.col("avoided").cast("long").alias("avoided"),
        pct(F.col("avoided"), F.col("chained")).alias("blocked_share"))


def chained_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late versus on-time shares among rentals with a planned gap before them."""
    df = load_rentals(spark, data_dir).where(F.col(GAP).isNotNull())
    counts = df.agg(F.count_if(F.col(DELAY) > 0).alias("late"),
                    F.count(F.lit(1)).alias("total"))
    rows = F.array(
        F.struct(F.lit("late").alias("status"), F.col("late").alias("rentals")),
        F.struct(F.lit("on_time").alias("status"), (F.col("total") - F.col("late")).alias("rentals")))
    return counts.select(F.col("total"), F.inline(rows)).select(
        "status", F.col("rentals").cast("long"), pct(F.col("rentals"), F.col("total")).alias("pct"))


def blocked_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """State shares among blocked rentals (predecessor late beyond the planned gap)."""
    df = with_previous_delay(load_rentals(spark, data_dir))
    blocked = df.where(F.col("prev_delay").isNotNull() & F.col(GAP).isNotNull()
                       & ((F.col(GAP) - F.col("prev_delay")) < 0))
    return share_within_group(blocked.select("state"), [], ["state"], "rentals", "pct")


# DuckDB SQL (tables as views under their names) stating
# what the jobs return, written naively: one pass per threshold.
_DISTINCT_RENTALS = "WITH r AS (SELECT DISTINCT * FROM rentals)"

LOSS_CURVE_SQL = _DISTINCT_RENTALS + """,
t AS (SELECT (range * 5)::INT AS threshold FROM range(200)),
s AS (SELECT DISTINCT lower(trim(checkin_type)) AS scope FROM r UNION ALL SELECT 'all'),
x AS (SELECT lower(trim(checkin_type)) AS scope, delay_at_checkout_in_minutes AS d
      FROM r WHERE delay_at_checkout_in_minutes IS NOT NULL)
SELECT s.scope, t.threshold,
       1.98 * COALESCE((SELECT SUM(GREATEST(d - t.threshold, 0)) FROM x
                        WHERE s.scope = 'all' OR x.scope = s.scope), 0) AS loss
FROM s, t
"""

AVOIDABLE_LOSS_CURVE_SQL = _DISTINCT_RENTALS + """,
t AS (SELECT (range * 5)::INT AS threshold FROM range(200))
SELECT t.threshold,
       (SELECT COUNT(*) FROM r WHERE time_delta_with_previous_rental_in_minutes < t.threshold
          AND delay_at_checkout_in_minutes > 0)::BIGINT AS affected,
       1.98 * COALESCE((SELECT SUM(delay_at_checkout_in_minutes) FROM r
          WHERE time_delta_with_previous_rental_in_minutes < t.threshold
          AND delay_at_checkout_in_minutes > 0), 0) AS cost
FROM t
"""

AVOIDED_DELAY_CURVE_SQL = _DISTINCT_RENTALS + """,
t AS (SELECT (range * 5)::INT AS threshold FROM range(200)),
s AS (SELECT DISTINCT lower(trim(checkin_type)) AS scope FROM r UNION ALL SELECT 'all'),
x AS (SELECT lower(trim(checkin_type)) AS scope, delay_at_checkout_in_minutes AS d,
             time_delta_with_previous_rental_in_minutes AS g FROM r)
SELECT s.scope, t.threshold,
       (SELECT COUNT(*) FROM x WHERE (s.scope = 'all' OR x.scope = s.scope)
          AND g < t.threshold AND d > 0 AND d > g)::BIGINT AS avoided
FROM s, t
"""

DELAY_THRESHOLD_REPORT_SQL = _DISTINCT_RENTALS + """,
t AS (SELECT (range * 5)::INT AS threshold FROM range(200))
SELECT t.threshold,
  1.98 * COALESCE((SELECT SUM(GREATEST(delay_at_checkout_in_minutes - t.threshold, 0)) FROM r), 0) AS loss,
  (SELECT COUNT(*) FROM r WHERE time_delta_with_previous_rental_in_minutes < t.threshold
     AND delay_at_checkout_in_minutes > 0)::BIGINT AS affected,
  1.98 * COALESCE((SELECT SUM(delay_at_checkout_in_minutes) FROM r
     WHERE time_delta_with_previous_rental_in_minutes < t.threshold
     AND delay_at_checkout_in_minutes > 0), 0) AS cost,
  (SELECT COUNT(*) FROM r WHERE time_delta_with_previous_rental_in_minutes < t.threshold
     AND delay_at_checkout_in_minutes > 0
     AND delay_at_checkout_in_minutes > time_delta_with_previous_rental_in_minutes)::BIGINT AS avoided,
  100.0 * (SELECT COUNT(*) FROM r WHERE time_delta_with_previous_rental_in_minutes < t.threshold
     AND delay_at_checkout_in_minutes > 0
     AND delay_at_checkout_in_minutes > time_delta_with_previous_rental_in_minutes)
   / NULLIF((SELECT COUNT(*) FROM r WHERE time_delta_with_previous_rental_in_minutes IS NOT NULL), 0)
   AS blocked_share
FROM t
"""

RENTAL_ENRICHMENT_SQL = _DISTINCT_RENTALS + """,
p AS (SELECT rental_id AS pid, MAX(delay_at_checkout_in_minutes) AS prev_delay FROM r GROUP BY 1),
c AS (SELECT car_id, COUNT(DISTINCT rental_id) AS rentals_per_car FROM r GROUP BY 1),
e AS (
  SELECT r.rental_id, r.car_id, lower(trim(r.checkin_type)) AS checkin_type, r.state,
         r.delay_at_checkout_in_minutes AS delay,
         r.time_delta_with_previous_rental_in_minutes AS gap,
         r.previous_ended_rental_id, p.prev_delay, c.rentals_per_car
  FROM r LEFT JOIN p ON r.previous_ended_rental_id = p.pid JOIN c USING (car_id))
SELECT rental_id, car_id, checkin_type, state, delay, gap, previous_ended_rental_id, prev_delay,
       round(delay * 1.98, 2) AS late_cost,
       CASE WHEN delay < 0 THEN 0 WHEN delay < 15 THEN 1 WHEN delay < 60 THEN 2
            WHEN delay >= 60 THEN 3 END AS band,
       rentals_per_car, gap - prev_delay AS slack, COALESCE(delay > 0, false) AS is_late,
       CASE WHEN prev_delay IS NULL THEN NULL WHEN gap IS NULL THEN false
            ELSE gap - prev_delay < 0 END AS blocked
FROM e
"""

LATE_CHECKOUT_COST_SQL = _DISTINCT_RENTALS + """
SELECT state, COUNT(DISTINCT rental_id) AS rentals,
       COUNT(*) FILTER (WHERE delay_at_checkout_in_minutes > 0) AS late_rentals,
       SUM(COALESCE(round(GREATEST(delay_at_checkout_in_minutes, 0) * 1.98, 2), 0)::DECIMAL(30,2))::DOUBLE
         AS total_cost
FROM r GROUP BY state
"""

DELAY_BAND_SHARES_SQL = _DISTINCT_RENTALS + """,
b AS (SELECT lower(trim(checkin_type)) AS checkin_type,
             CASE WHEN delay_at_checkout_in_minutes < 0 THEN 0
                  WHEN delay_at_checkout_in_minutes < 15 THEN 1
                  WHEN delay_at_checkout_in_minutes < 60 THEN 2 ELSE 3 END AS band
      FROM r WHERE delay_at_checkout_in_minutes IS NOT NULL)
SELECT checkin_type, band, COUNT(*) AS rentals,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY checkin_type) AS pct
FROM b GROUP BY 1, 2
"""

DELAY_HISTOGRAM_SQL = _DISTINCT_RENTALS + """,
x AS (SELECT lower(trim(checkin_type)) AS checkin_type, delay_at_checkout_in_minutes AS d FROM r),
types AS (SELECT checkin_type, COUNT(*) FILTER (WHERE d >= -500 AND d < 500) AS counted
          FROM x GROUP BY 1),
bins AS (SELECT (-500 + 5 * range)::INT AS bin_start FROM range(200))
SELECT t.checkin_type, b.bin_start,
       (SELECT COUNT(*) FROM x WHERE x.checkin_type = t.checkin_type
          AND d >= b.bin_start AND d < b.bin_start + 5)::BIGINT AS rentals,
       (SELECT COUNT(*) FROM x WHERE x.checkin_type = t.checkin_type
          AND d >= b.bin_start AND d < b.bin_start + 5) / NULLIF(5.0 * t.counted, 0) AS density
FROM types t, bins b
"""

DELAY_SIGMA_OUTLIERS_SQL = _DISTINCT_RENTALS + """,
v AS (SELECT 'delay_at_checkout_in_minutes' AS "column", delay_at_checkout_in_minutes AS x FROM r
      UNION ALL
      SELECT 'time_delta_with_previous_rental_in_minutes', time_delta_with_previous_rental_in_minutes FROM r),
s AS (SELECT "column", COUNT(x) AS n, AVG(x) AS mean,
             CASE WHEN COUNT(x) >= 2 THEN STDDEV_SAMP(x) END AS sd FROM v GROUP BY 1)
SELECT s."column", s.n, s.mean, s.sd, s.mean - 3 * s.sd AS lower, s.mean + 3 * s.sd AS upper,
       (SELECT COUNT(*) FROM v WHERE v."column" = s."column"
          AND (v.x < s.mean - 3 * s.sd OR v.x > s.mean + 3 * s.sd)) AS outliers
FROM s
"""

DELAY_SIGMA_FILTER_SQL = _DISTINCT_RENTALS + """,
s AS (SELECT AVG(delay_at_checkout_in_minutes) AS m, STDDEV_SAMP(delay_at_checkout_in_minutes) AS sd FROM r)
SELECT rental_id, checkin_type, delay_at_checkout_in_minutes AS delay FROM r, s
WHERE delay_at_checkout_in_minutes BETWEEN m - 3 * sd AND m + 3 * sd
"""

DELAY_CORRELATIONS_SQL = _DISTINCT_RENTALS + """,
p AS (SELECT rental_id AS pid, MAX(delay_at_checkout_in_minutes) AS prev_delay FROM r GROUP BY 1),
v AS (SELECT delay_at_checkout_in_minutes AS delay, time_delta_with_previous_rental_in_minutes AS gap,
             prev_delay FROM r LEFT JOIN p ON r.previous_ended_rental_id = p.pid)
SELECT 'delay' AS col_a, 'gap' AS col_b, REGR_COUNT(delay, gap)::BIGINT AS n, CORR(delay, gap) AS r FROM v
UNION ALL SELECT 'delay', 'prev_delay', REGR_COUNT(delay, prev_delay)::BIGINT, CORR(delay, prev_delay) FROM v
UNION ALL SELECT 'gap', 'prev_delay', REGR_COUNT(gap, prev_delay)::BIGINT, CORR(gap, prev_delay) FROM v
"""

STATE_BY_CAR_ACTIVITY_SQL = _DISTINCT_RENTALS + """,
c AS (SELECT car_id, COUNT(DISTINCT rental_id) AS k FROM r GROUP BY 1),
x AS (SELECT state, CASE WHEN k <= 10 THEN k::VARCHAR ELSE 'more than 10' END AS category
      FROM r JOIN c USING (car_id))
SELECT state, category, COUNT(*) AS rentals,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY state) AS pct
FROM x GROUP BY 1, 2
"""

CHAINED_LATE_SHARE_SQL = _DISTINCT_RENTALS + """,
c AS (SELECT COUNT(*) FILTER (WHERE delay_at_checkout_in_minutes > 0) AS late, COUNT(*) AS total
      FROM r WHERE time_delta_with_previous_rental_in_minutes IS NOT NULL)
SELECT 'late' AS status, late AS rentals, 100.0 * late / NULLIF(total, 0) AS pct FROM c
UNION ALL
SELECT 'on_time', total - late, 100.0 * (total - late) / NULLIF(total, 0) FROM c
"""

BLOCKED_OUTCOMES_SQL = _DISTINCT_RENTALS + """,
p AS (SELECT rental_id AS pid, MAX(delay_at_checkout_in_minutes) AS prev_delay FROM r GROUP BY 1),
b AS (SELECT state FROM r JOIN p ON r.previous_ended_rental_id = p.pid
      WHERE time_delta_with_previous_rental_in_minutes - prev_delay < 0)
SELECT state, COUNT(*) AS rentals, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct FROM b GROUP BY 1
"""

DELAY_GRACE_CURVE_SQL = """
WITH r AS (SELECT DISTINCT ON (rental_id) delay_at_checkout_in_minutes AS delay, time_delta_with_previous_rental_in_minutes AS gap FROM rentals),
g AS (SELECT unnest(range(0, 1001, 5)) AS grace), t AS (SELECT unnest(range(0, 1000, 5)) AS threshold)
SELECT grace::INT AS grace, threshold::INT AS threshold,
       coalesce(sum(1.98 * greatest(delay - grace, 0)) FILTER (WHERE delay > 0), 0)::DOUBLE AS late_loss,
       coalesce(sum(1.98 * greatest(delay - grace, 0)) FILTER (WHERE delay > gap), 0)::DOUBLE AS overrun_loss
FROM g CROSS JOIN t LEFT JOIN r ON gap < threshold AND delay > 0 GROUP BY ALL
"""

CANCELLATION_AFTER_LATE_RETURN_SQL = """
WITH r AS (SELECT DISTINCT ON (rental_id) * FROM rentals),
c AS (SELECT lower(trim(a.checkin_type)) AS kind, a.state = 'canceled' AS gone,
             coalesce(a.time_delta_with_previous_rental_in_minutes < b.delay_at_checkout_in_minutes, false) AS blocked
      FROM r a LEFT JOIN r b ON a.previous_ended_rental_id = b.rental_id WHERE a.time_delta_with_previous_rental_in_minutes IS NOT NULL),
s AS (SELECT 'all' AS scope, * FROM c UNION ALL SELECT kind, * FROM c)
SELECT scope, count(*) AS chained, count(*) FILTER (WHERE gone) AS cancelled, count(*) FILTER (WHERE blocked) AS blocked,
       count(*) FILTER (WHERE gone AND blocked) AS blocked_cancelled,
       100.0 * count(*) FILTER (WHERE gone AND blocked) / nullif(count(*) FILTER (WHERE gone), 0) AS blocked_pct_of_cancelled,
       100.0 * count(*) FILTER (WHERE gone AND blocked) / nullif(count(*) FILTER (WHERE blocked), 0) AS cancel_pct_blocked,
       100.0 * count(*) FILTER (WHERE gone AND NOT blocked) / nullif(count(*) FILTER (WHERE NOT blocked), 0) AS cancel_pct_unblocked
FROM s GROUP BY scope
"""
