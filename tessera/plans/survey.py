"""Speed-dating survey statistics: column profiles, group means, cohort
comparisons, correlations, and the date-order versus match analysis."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import decode_values, row_count_present, row_mean
from tessera.operators.profiling import (cardinality, numeric_columns, profile_missing,
                                         profile_numeric, sparse_columns)
from tessera.operators.relational import dedupe_exact
from tessera.operators.stats import chi_square, pair_correlations, target_correlations, trendline
from tessera.sources.readers import read_table
from tessera.sources.schemas import HOBBY_COLUMNS, RATING_COLUMNS, columns_of

GIVEN = RATING_COLUMNS + ["like", "prob"]
RECEIVED = ["attr_o", "sinc_o", "intel_o", "fun_o", "amb_o"]

# Study-field codes and their labels as recorded by the survey.
FIELD_LABELS = {
    1: "Law",
    2: "Math",
    3: "Social Science, Psychologist",
    4: "Medical Science, Pharmaceuticals, and Bio Tech",
    5: "Engineering",
    6: "English/Creative Writing/ Journalism",
    7: "History/Religion/Philosophy",
    8: "Business/Econ/Finance",
    9: "Education, Academia",
    10: "Biological Sciences/Chemistry/Physics",
    11: "Social Work",
    12: "Undergrad/undecided",
    13: "Political Science/International Affairs",
    14: "Film",
    15: "Fine Arts/Arts Administration",
    16: "Languages",
    17: "Architecture",
    18: "Other",
}


def load_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "speed_dates")


def survey_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, present values and missing share of every survey column."""
    return profile_missing(load_survey(spark, data_dir))


def survey_sparse_columns(spark: SparkSession, data_dir: str, max_missing: float = 0.5) -> DataFrame:
    """Columns complete enough to keep: missing share strictly below one half."""
    return sparse_columns(load_survey(spark, data_dir), max_missing).drop("position")


def survey_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sd, min, quartiles and max of every numeric column."""
    df = load_survey(spark, data_dir)
    return profile_numeric(df, numeric_columns(df))


def survey_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values per column, ranked ascending."""
    return cardinality(load_survey(spark, data_dir))


def survey_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ratings given by women (0) and men (1), one row per rating, and the gap."""
    df = load_survey(spark, data_dir)
    aggs = []
    for i, m in enumerate(GIVEN):
        aggs += [F.avg(F.when(F.col("gender") == 0, F.col(m))).alias(f"f{i}"),
                 F.avg(F.when(F.col("gender") == 1, F.col(m))).alias(f"m{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"f{i}").alias("female_mean"),
                 F.col(f"m{i}").alias("male_mean"), (F.col(f"m{i}") - F.col(f"f{i}")).alias("gap"))
        for i, m in enumerate(GIVEN)])))


def survey_cohort_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender: means over fully rated dates beside means over matched dates."""
    df = load_survey(spark, data_dir)
    complete = F.lit(True)
    for m in RATING_COLUMNS:
        complete = complete & F.col(m).isNotNull()
    aggs = []
    for i, m in enumerate(RATING_COLUMNS):
        aggs += [F.avg(F.when(complete, F.col(m))).alias(f"c{i}"),
                 F.avg(F.when(F.col("match") == 1, F.col(m))).alias(f"m{i}")]
    per = df.groupBy("gender").agg(*aggs)
    return per.select(F.col("gender").cast("int"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"c{i}").alias("complete_mean"),
                 F.col(f"m{i}").alias("matched_mean")) for i, m in enumerate(RATING_COLUMNS)])))


def survey_field_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants (distinct iid) per decoded study field and gender."""
    df = load_survey(spark, data_dir)
    label = decode_values("field_cd", FIELD_LABELS, "Unknown")
    return (df.select(label.alias("label"), F.col("gender").cast("int").alias("gender"), "iid")
            .groupBy("label", "gender").agg(F.count_distinct("iid").alias("participants")))


def hobby_row_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hobby score per participant-date row, skipping missing answers."""
    df = dedupe_exact(load_survey(spark, data_dir), ["iid", "partner"])
    return df.select("iid", "partner", row_count_present(HOBBY_COLUMNS).cast("int").alias("answered"),
                     row_mean(HOBBY_COLUMNS).alias("hobby_mean"))


def usable_numeric_columns(df: DataFrame, max_missing: float = 0.5) -> list[str]:
    """Numeric columns whose missing share is below the limit, in table order.

    Only the column list (bounded by the schema width) reaches the driver.
    """
    kept = {r["column"] for r in sparse_columns(df, max_missing).where("kept").select("column").collect()}
    return [c for c in numeric_columns(df) if c in kept]


def survey_top_correlations(spark: SparkSession, data_dir: str, threshold: float = 0.8,
                            n: int = 10) -> DataFrame:
    """The n strongest pairs of usable numeric columns with |r| above the threshold."""
    df = load_survey(spark, data_dir)
    cols = usable_numeric_columns(df)
    pos = {c: i for i, c in enumerate(df.columns)}
    pos_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(pos[c]))])
    pairs = pair_correlations(df, cols).where(F.abs("r") > threshold)
    strength = F.round(F.abs("r"), 12)
    ranked = pairs.orderBy(strength.desc(), pos_map[F.col("col_a")], pos_map[F.col("col_b")]).limit(n)
    w = Window.orderBy(strength.desc(), pos_map[F.col("col_a")], pos_map[F.col("col_b")])
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "col_a", "col_b", "r")


def survey_target_correlations(spark: SparkSession, data_dir: str, target: str = "match") -> DataFrame:
    """Signed r of every numeric column with the match outcome, ranked."""
    df = load_survey(spark, data_dir)
    cols = [c for c in numeric_columns(df) if c != target]
    out = target_correlations(df, cols, target)
    # one row per column: a bounded table. r is ranked at 12 decimals so
    # mathematically equal correlations (mirrored columns) tie and fall back
    # to the column name instead of to rounding noise.
    w = Window.orderBy(F.round("r", 12).desc_nulls_last(), "column")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def date_order_match_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates per evening order that failed (match 0) and succeeded (match 1)."""
    df = load_survey(spark, data_dir).where(F.col("order").isNotNull() & F.col("match").isNotNull())
    return df.groupBy(F.col("order").cast("int").alias("order")).agg(
        F.count_if(F.col("match") == 0).alias("match_fail"),
        F.count_if(F.col("match") == 1).alias("match_ok"))


def match_odds_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match odds (ok / fail) and rate (ok / all) per date order."""
    ct = date_order_match_crosstab(spark, data_dir)
    return ct.select("order", "match_fail", "match_ok",
                     F.try_divide(F.col("match_ok").cast("double"), F.col("match_fail").cast("double")).alias("odds"),
                     F.try_divide(F.col("match_ok").cast("double"),
                                  (F.col("match_ok") + F.col("match_fail")).cast("double")).alias("rate"))


def date_order_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence test of date order against match outcome."""
    return chi_square(date_order_match_crosstab(spark, data_dir), ["match_fail", "match_ok"])


def participant_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant: mean ratings received, their mean, and the yes rate."""
    df = load_survey(spark, data_dir)
    per = df.groupBy("iid").agg(*[F.avg(c).alias(c) for c in RECEIVED],
                                F.avg(F.col("dec_o").cast("double")).alias("dec_o_rate"))
    per = per.withColumn("attr_mean", row_mean(RECEIVED))
    cols = RECEIVED + ["attr_mean", "dec_o_rate"]
    return per.dropna(subset=cols).select("iid", *cols)


def shared_interest_trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of mean match rate against the shared-interest rating."""
    df = load_survey(spark, data_dir).where(F.col("shar").isNotNull())
    points = df.groupBy("shar").agg(F.avg(F.col("match").cast("double")).alias("rate"))
    return trendline(points, "shar", "rate")


def preference_weights(rated: DataFrame) -> DataFrame:
    """What each rating adds to a yes, per gender: weights of a logistic regression
    of `dec` on the ratings in standard units, with a penalty of half their squares.

    Genders whose answers are all alike, and those without complete rows, have no row.
    """
    spark, found = rated.sparkSession, []
    units = [x for c in RATING_COLUMNS for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]
    # One row for each gender.
    for facts in rated.groupBy("gender").agg(F.count(F.lit(1)).alias("n"), F.min("dec").alias("low"), F.max("dec").alias("high"), *units).collect():
        if facts.low == facts.high:
            continue
        scaled = [(F.col(c) - facts[f"m_{c}"]) / facts[f"s_{c}"] if facts[f"s_{c}"] else F.lit(0.0) for c in RATING_COLUMNS]
        rows = rated.where(F.col("gender") == facts.gender).select(F.col("dec").cast("double").alias("label"), array_to_vector(F.array(*scaled)).alias("features"))
        # Spark's loss is a mean over the rows, so the penalty is divided by their number too.
        model = LogisticRegression(regParam=1 / facts.n, standardization=False, maxIter=500, tol=1e-12).fit(rows)
        found += [(facts.gender, c, float(w)) for c, w in zip(RATING_COLUMNS, model.coefficients.toArray())]
    return spark.createDataFrame(found, "gender int, attribute string, weight double")


def stated_and_real_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What women and men say they want in a partner, beside the ratings that go with their yes."""
    df = load_survey(spark, data_dir).where("gender is not null")
    wanted = [F.col(f"{c}1_1").cast("double") for c in RATING_COLUMNS]
    total = sum(wanted[1:], wanted[0])
    shares = df.where(total > 0).select("gender", F.inline(F.array(*[
        F.struct(F.lit(c).alias("attribute"), (100 * w / total).alias("share")) for c, w in zip(RATING_COLUMNS, wanted)])))
    stated = shares.groupBy("gender", "attribute").agg(F.avg("share").alias("stated_pct"))
    every = df.select("gender").distinct().select("gender", F.explode(F.array(*map(F.lit, RATING_COLUMNS))).alias("attribute"))
    out = every.join(stated, ["gender", "attribute"], "left").join(preference_weights(df.dropna(subset=RATING_COLUMNS)), ["gender", "attribute"], "left")

    def rank(c: str):
        # Six rows for each gender.
        place = F.row_number().over(Window.partitionBy("gender").orderBy(F.desc_nulls_last(c), "attribute"))
        return F.when(F.col(c).isNotNull(), place).cast("int")

    return out.select("gender", "attribute", "stated_pct", rank("stated_pct").alias("stated_rank"), "weight", rank("weight").alias("weight_rank"))


# DuckDB SQL stating what the jobs return (tables as views under their names).

_COLS = columns_of("speed_dates")
_NUMERIC = [c for c, t in _COLS if t in ("int", "bigint", "double")]


def _q(c: str) -> str:
    return f'"{c}"'


SURVEY_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", {i + 1} AS position, '{t}' AS type, COUNT({_q(c)}) AS non_null,
       COUNT(*) - COUNT({_q(c)}) AS missing,
       100.0 * (COUNT(*) - COUNT({_q(c)})) / NULLIF(COUNT(*), 0) AS missing_pct, COUNT(*) AS rows
       FROM speed_dates""" for i, (c, t) in enumerate(_COLS))

SURVEY_SPARSE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", (COUNT(*) - COUNT({_q(c)}))::DOUBLE / COUNT(*) AS missing_share,
       (COUNT(*) - COUNT({_q(c)}))::DOUBLE / COUNT(*) < 0.5 AS kept FROM speed_dates""" for c, _ in _COLS)

SURVEY_NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", COUNT({_q(c)}) AS count, AVG({_q(c)}) AS mean,
       CASE WHEN COUNT({_q(c)}) >= 2 THEN STDDEV_SAMP({_q(c)}) END AS sd, MIN({_q(c)})::DOUBLE AS min,
       quantile_cont({_q(c)}, 0.25) AS q25, quantile_cont({_q(c)}, 0.5) AS q50,
       quantile_cont({_q(c)}, 0.75) AS q75, MAX({_q(c)})::DOUBLE AS max FROM speed_dates""" for c in _NUMERIC)

SURVEY_CARDINALITY_SQL = "WITH d AS (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", COUNT(DISTINCT {_q(c)}) AS "distinct" FROM speed_dates""" for c, _ in _COLS) + \
    """) SELECT "column", "distinct", (row_number() OVER (ORDER BY "distinct", "column"))::INT AS rank FROM d"""

_GIVEN = ["attr", "sinc", "intel", "fun", "amb", "shar", "like", "prob"]
SURVEY_GENDER_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, AVG({_q(m)}) FILTER (WHERE gender = 0) AS female_mean,
       AVG({_q(m)}) FILTER (WHERE gender = 1) AS male_mean,
       AVG({_q(m)}) FILTER (WHERE gender = 1) - AVG({_q(m)}) FILTER (WHERE gender = 0) AS gap
       FROM speed_dates""" for m in _GIVEN)

_RAT = ["attr", "sinc", "intel", "fun", "amb", "shar"]
SURVEY_COHORT_COMPARE_SQL = " UNION ALL ".join(
    f"""SELECT gender, '{m}' AS measure,
       AVG({m}) FILTER (WHERE {' AND '.join(f'{r} IS NOT NULL' for r in _RAT)}) AS complete_mean,
       AVG({m}) FILTER (WHERE match = 1) AS matched_mean FROM speed_dates GROUP BY gender""" for m in _RAT)

SURVEY_FIELD_LABELS_SQL = "SELECT CASE field_cd " + " ".join(
    f"WHEN {k} THEN '{v}'" for k, v in FIELD_LABELS.items()) + \
    " ELSE 'Unknown' END AS label, gender, COUNT(DISTINCT iid) AS participants FROM speed_dates GROUP BY 1, 2"

HOBBY_ROW_MEANS_SQL = "SELECT DISTINCT ON (iid, partner) iid, partner, (" + " + ".join(
    f"({h} IS NOT NULL)::INT" for h in HOBBY_COLUMNS) + ") AS answered, (" + " + ".join(
    f"COALESCE({h}, 0)" for h in HOBBY_COLUMNS) + ")::DOUBLE / NULLIF(" + " + ".join(
    f"({h} IS NOT NULL)::INT" for h in HOBBY_COLUMNS) + ", 0) AS hobby_mean FROM speed_dates"


def _pair_corr_sql(a: str, b: str) -> str:
    return (f"CASE WHEN COUNT(*) FILTER (WHERE {_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL) >= 2 "
            f"AND var_pop({_q(a)}) FILTER (WHERE {_q(b)} IS NOT NULL) > 0 "
            f"AND var_pop({_q(b)}) FILTER (WHERE {_q(a)} IS NOT NULL) > 0 "
            f"THEN CORR({_q(a)}, {_q(b)}) END")


SURVEY_TARGET_CORRELATIONS_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", REGR_COUNT({_q(c)}, match)::BIGINT AS n, {_pair_corr_sql(c, 'match')} AS r
       FROM speed_dates""" for c in _NUMERIC if c != "match") + \
    """) SELECT "column", n, r, (row_number() OVER (ORDER BY round(r, 12) DESC NULLS LAST, "column"))::INT AS rank FROM c"""

DATE_ORDER_MATCH_CROSSTAB_SQL = """
SELECT "order", COUNT(*) FILTER (WHERE match = 0) AS match_fail, COUNT(*) FILTER (WHERE match = 1) AS match_ok
FROM speed_dates WHERE "order" IS NOT NULL AND match IS NOT NULL GROUP BY 1
"""

MATCH_ODDS_BY_ORDER_SQL = "WITH c AS (" + DATE_ORDER_MATCH_CROSSTAB_SQL + """)
SELECT "order", match_fail, match_ok, match_ok::DOUBLE / NULLIF(match_fail, 0) AS odds,
       match_ok::DOUBLE / NULLIF(match_ok + match_fail, 0) AS rate FROM c
"""

PARTICIPANT_OUTCOMES_SQL = """
WITH p AS (SELECT iid, AVG(attr_o) AS attr_o, AVG(sinc_o) AS sinc_o, AVG(intel_o) AS intel_o,
                  AVG(fun_o) AS fun_o, AVG(amb_o) AS amb_o, AVG(dec_o::DOUBLE) AS dec_o_rate
           FROM speed_dates GROUP BY iid)
SELECT iid, attr_o, sinc_o, intel_o, fun_o, amb_o,
       (attr_o + sinc_o + intel_o + fun_o + amb_o) / 5 AS attr_mean, dec_o_rate
FROM p WHERE attr_o IS NOT NULL AND sinc_o IS NOT NULL AND intel_o IS NOT NULL AND fun_o IS NOT NULL
  AND amb_o IS NOT NULL AND dec_o_rate IS NOT NULL
"""

SHARED_INTEREST_TRENDLINE_SQL = """
WITH p AS (SELECT shar AS x, AVG(match::DOUBLE) AS y FROM speed_dates WHERE shar IS NOT NULL GROUP BY 1)
SELECT COUNT(*) AS points,
       CASE WHEN COUNT(*) >= 2 THEN REGR_SLOPE(y, x) END AS slope,
       CASE WHEN COUNT(*) >= 2 THEN REGR_INTERCEPT(y, x) END AS intercept,
       CASE WHEN COUNT(*) >= 2 AND VAR_POP(y) > 0 THEN REGR_R2(y, x) END AS r2
FROM p
"""
