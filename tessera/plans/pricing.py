"""Car rental pricing: listing profiles, rare-level collapsing, model-ready
features, price models compared on a holdout and by cross-validation, and
validation plus scoring of incoming price requests."""

from __future__ import annotations

import json
import os
import time

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import md5_key_hash, normalized, to_bool_text
from tessera.operators.features import NULL_LEVEL, fit_preparation
from tessera.operators.models import (label_stats, linear_estimator, regression_metrics,
                                      run_parallel, tree_estimator)
from tessera.operators.profiling import (collapse_rare, profile_categorical, profile_numeric,
                                         unique_values)
from tessera.operators.quantiles import group_statistics
from tessera.operators.relational import attach_scalars, dedupe_exact, hash_sample, value_counts
from tessera.operators.splits import split_exact
from tessera.operators.stats import pair_correlations
from tessera.session import output_path
from tessera.sources.readers import content_version, read_table
from tessera.sources.writers import write_table

NUMERIC = ["mileage", "engine_power"]
BOOLEANS = ["private_parking_available", "has_gps", "has_air_conditioning", "automatic_car",
            "has_keyless_connect", "has_speed_regulator", "winter_tires"]
NUMERIC_BLOCK = NUMERIC + BOOLEANS
CATEGORICAL = ["model_key", "fuel", "paint_color", "car_type"]
TARGET = "rental_price_per_day"
# Rare-level limits (percent of listings): brands at 1, car types at 5.
RARE_LIMITS = {"model_key": 1.0, "car_type": 5.0}
OTHER = "other"
SEED = 42


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_prices")


# ---------------------------------------------------------------- profiles

def car_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sd, min, quartiles and max of mileage, power and price."""
    return profile_numeric(load_listings(spark, data_dir), NUMERIC + [TARGET])


def car_categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct, most frequent value and its count per text column."""
    return profile_categorical(load_listings(spark, data_dir), CATEGORICAL)


def car_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and share per brand (exact text, NULL included)."""
    return value_counts(load_listings(spark, data_dir), ["model_key"], "listings", "pct")


def car_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r over numeric and boolean attributes."""
    cols = NUMERIC + [TARGET] + BOOLEANS
    return pair_correlations(load_listings(spark, data_dir), cols)


def car_group_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, mileage and power statistics for every value of every text and yes-or-no column."""
    return group_statistics(load_listings(spark, data_dir), CATEGORICAL + BOOLEANS, [TARGET, *NUMERIC])


def car_unique_values(spark: SparkSession, data_dir: str, column: str = "paint_color") -> DataFrame:
    """Distinct values of one listing column (for request forms)."""
    return unique_values(load_listings(spark, data_dir), column)


def car_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten listings chosen by key hash: repeatable, exactly n when available."""
    return hash_sample(load_listings(spark, data_dir), "listing_id", n, SEED)


def price_per_minute(spark: SparkSession, data_dir: str, divisor: float = 60.0) -> DataFrame:
    """Median daily price (2 places) and the per-minute rate median / divisor."""
    df = load_listings(spark, data_dir)
    med = F.round(F.median(F.col(TARGET).cast("double")), 2)
    return df.agg(med.alias("median_price")).select(
        "median_price", F.round(F.col("median_price") / divisor, 2).alias("rate_per_minute"))


# ---------------------------------------------------------------- features

def car_train_test_split(spark: SparkSession, data_dir: str, test: float = 0.2) -> DataFrame:
    """Listing split: first ceil(0.2 n) listings by md5('42:id') are 'test'."""
    return split_exact(load_listings(spark, data_dir).select("listing_id"), "listing_id", test, SEED)


def collapse_rare_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept or 'other' decision per brand (limit 1%) and car type (limit 5%)."""
    df = load_listings(spark, data_dir)
    parts = [collapse_rare(df, c, limit, OTHER) for c, limit in RARE_LIMITS.items()]
    return parts[0].unionByName(parts[1])


def car_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long feature matrix: scaled numeric block (positions 0-8) then one-hot
    blocks of lower-cased categories, levels in code-point order."""
    df = load_listings(spark, data_dir)
    aggs = []
    for i, c in enumerate(NUMERIC_BLOCK):
        x = F.col(c).cast("int").cast("double") if c in BOOLEANS else F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    stats = df.agg(*aggs)
    probe = attach_scalars(df, stats)
    num_rows = []
    for i, c in enumerate(NUMERIC_BLOCK):
        x = F.col(c).cast("int").cast("double") if c in BOOLEANS else F.col(c).cast("double")
        scaled = F.when(F.col(f"s{i}") > 0, (x - F.col(f"m{i}")) / F.col(f"s{i}")).otherwise(F.lit(0.0))
        num_rows.append(F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"),
                                 scaled.alias("value")))
    numeric = probe.select("listing_id", F.inline(F.array(*num_rows)))
    cats = df.select("listing_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.coalesce(F.lower(F.col(c)), F.lit(NULL_LEVEL)).alias("level"))
        for c in CATEGORICAL])))
    levels = cats.select("column", "level").distinct()
    order = F.create_map(*[x for i, c in enumerate(CATEGORICAL) for x in (F.lit(c), F.lit(i))])
    levels = levels.withColumn("block", order[F.col("column")])
    # the level table holds one row per distinct category value: small
    w = Window.orderBy("block", "level")
    levels = levels.withColumn("position", (F.lit(len(NUMERIC_BLOCK)) - 1
                                            + F.row_number().over(w)).cast("int"))
    onehot = cats.join(levels, ["column", "level"]).select(
        "listing_id", F.concat_ws("=", "column", "level").alias("feature"), "position",
        F.lit(1.0).alias("value"))
    return numeric.select("listing_id", "feature", F.col("position").cast("int"), "value") \
        .unionByName(onehot)


# ---------------------------------------------------------------- models

def _vocabulary_stage(train: DataFrame, unseen_as_other: bool = True) -> tuple[SQLTransformer, dict[str, list[str]]]:
    """Map each category to its kept, lower-cased level or 'other'.

    Brands and car types keep levels above their rare limit (at most 100/limit
    levels, a bounded list); fuel and paint keep every training level. A level
    that `train` lacks becomes 'other' too, or stays as it is, so that its
    one-hot block is all zeros.
    """
    vocab: dict[str, list[str]] = {}
    rare: dict[str, list[str]] = {}
    n = train.count()
    for c in CATEGORICAL:
        share = F.bround(F.lit(100.0) * F.col("count") / F.lit(n), 2)
        level = F.coalesce(F.lower(F.col("v")), F.lit(NULL_LEVEL))
        levels = train.groupBy(F.col(c).alias("v")).count().groupBy(level.alias("level")).agg(
            F.bool_or(share > RARE_LIMITS[c] if c in RARE_LIMITS else F.lit(True)).alias("kept"))
        if unseen_as_other:
            levels = levels.where("kept")
        found = levels.orderBy("level").collect()
        vocab[c] = [r["level"] for r in found if r["kept"]]
        rare[c] = [r["level"] for r in found if not r["kept"]]

    def case(c):
        v = f"COALESCE(lower(`{c}`), '{NULL_LEVEL}')"
        quoted = ", ".join("'" + x.replace("\\", "\\\\").replace("'", "\\'") + "'" for x in (vocab if unseen_as_other else rare)[c]) or "NULL"
        if unseen_as_other:
            return f"CASE WHEN {v} IN ({quoted}) THEN {v} ELSE '{OTHER}' END AS `{c}`"
        return f"CASE WHEN {v} IN ({quoted}) THEN '{OTHER}' ELSE {v} END AS `{c}`"
    others = [c for c in CATEGORICAL]
    stmt = "SELECT " + ", ".join([case(c) for c in CATEGORICAL]) + \
        ", * EXCEPT (" + ", ".join(f"`{c}`" for c in others) + ") FROM __THIS__"
    return SQLTransformer(statement=stmt), vocab


def fit_pricing_preparation(train: DataFrame, categorical: bool = True, unseen_as_other: bool = True):
    """Fitted vocabulary stage + scaling/one-hot stages, both from `train`."""
    if categorical:
        vocab_stage, vocab = _vocabulary_stage(train, unseen_as_other)
        mapped = vocab_stage.transform(train)
    else:
        vocab_stage, vocab, mapped = None, {}, train
    prep = fit_preparation(mapped.withColumn("label", F.col(TARGET).cast("double")),
                           NUMERIC_BLOCK, CATEGORICAL if categorical else [])
    stages = ([vocab_stage] if vocab_stage else []) + list(prep.model.stages)
    return PipelineModel(stages), prep.names, vocab


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(TARGET).cast("double"))


def _fit_linear(df: DataFrame, kind: str, alpha: float, categorical: bool):
    prep, names, vocab = fit_pricing_preparation(df, categorical)
    data = prep.transform(_with_label(df)).select("features", "label")
    n, sd = label_stats(data, "label")
    model = linear_estimator(kind, alpha, n, sd).fit(data)
    return prep, names, model


def _coefficients(spark: SparkSession, names: list[str], model) -> DataFrame:
    rows = [(n, float(w)) for n, w in zip(names, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def car_price_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares price model on the scaled numeric block, ranked by |w|."""
    _, names, model = _fit_linear(load_listings(spark, data_dir), "linear", 0.0, False)
    coef = _coefficients(spark, names, model)
    w = Window.partitionBy(F.col("feature") == "intercept").orderBy(
        F.abs("coefficient").desc(), "feature")
    return coef.withColumn("abs_rank", F.when(F.col("feature") != "intercept",
                                              F.row_number().over(w)).cast("int"))


def car_price_ridge(spark: SparkSession, data_dir: str, alpha: float = 1.5) -> DataFrame:
    """Ridge (SSE + 1.5 ||w||^2) on the full listing feature matrix."""
    df = load_listings(spark, data_dir)
    prep = fit_preparation(_with_label(df), NUMERIC_BLOCK, CATEGORICAL)
    data = prep.transform(_with_label(df)).select("features", "label")
    n, sd = label_stats(data, "label")
    model = linear_estimator("ridge", alpha, n, sd).fit(data)
    return _coefficients(spark, prep.names, model)


def car_price_lasso(spark: SparkSession, data_dir: str, alpha: float = 0.6) -> DataFrame:
    """Lasso (SSE/2n + 0.6 ||w||_1) on the scaled numeric block."""
    _, names, model = _fit_linear(load_listings(spark, data_dir), "lasso", alpha, False)
    coef = _coefficients(spark, names, model)
    return coef.withColumn("kept", F.when(F.col("feature") != "intercept",
                                          F.round("coefficient", 6) != 0))


def car_price_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named random-forest importances (names from the fitted feature layout)."""
    df = load_listings(spark, data_dir)
    prep, names, _ = fit_pricing_preparation(df)
    data = prep.transform(_with_label(df)).select("features", "label")
    model = tree_estimator("random_forest").fit(data)
    imp = model.featureImportances.toArray()
    rows = [(n, float(v)) for n, v in zip(names, imp)]
    out = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


MODELS = {"linear": ("linear", 0.0), "ridge": ("ridge", 1.5), "lasso": ("lasso", 0.6),
          "random_forest": ("tree", None), "gradient_boosting": ("tree", None),
          "boosting_second": ("tree", None)}


def fit_regressor(data: DataFrame, name: str):
    """Fit the named regressor on prepared rows (features, label)."""
    kind, alpha = MODELS[name]
    if kind == "tree":
        return tree_estimator(name).fit(data)
    n, sd = label_stats(data, "label")
    return linear_estimator(name, alpha, n, sd).fit(data)


def fit_price_model(train: DataFrame, name: str) -> PipelineModel:
    """Preparation fitted on `train` followed by the named regressor."""
    prep, _, _ = fit_pricing_preparation(train)
    return PipelineModel([*prep.stages, fit_regressor(prep.transform(_with_label(train)), name)])


def compare_on_split(train: DataFrame, test: DataFrame, parallelism: int = len(MODELS),
                     save_to: str | None = None) -> dict[str, tuple[dict, dict]]:
    """Metrics of every model on the rows it learned from and on `test`.

    The preparation is fitted once, on `train`, and all models share its
    features. Categories that `train` lacks encode as zeros. With `save_to`,
    each model is saved there with its preparation.
    """
    prep, _, _ = fit_pricing_preparation(train, unseen_as_other=False)
    known, held = (prep.transform(_with_label(rows)).select("features", "label").cache() for rows in (train, test))

    def run(name: str) -> tuple[dict, dict]:
        model = fit_regressor(known, name)
        if save_to:
            PipelineModel([*prep.stages, model]).write().overwrite().save(os.path.join(save_to, name))
        return regression_metrics(model.transform(known)), regression_metrics(model.transform(held))

    found = run_parallel([lambda n=n: run(n) for n in MODELS], parallelism)
    known.unpersist()
    held.unpersist()
    return dict(zip(MODELS, found, strict=True))


def car_price_model_comparison(spark: SparkSession, data_dir: str, folds: int = 10,
                               parallelism: int = 3, output: str | None = None) -> DataFrame:
    """Six regressors: holdout fit, 10-fold CV, saved models and a runs table."""
    root = output or output_path(spark, "car_price_models")
    df = load_listings(spark, data_dir)
    split = split_exact(df, "listing_id", 0.2, SEED).cache()
    train = split.where("split = 'train'").drop("split")
    test = split.where("split = 'test'").drop("split")
    fold = F.pmod(md5_key_hash("listing_id", SEED), F.lit(folds))
    all_rows = df.withColumn("__fold", fold).cache()

    def cross(k: int) -> dict[str, tuple[dict, dict]]:
        rows = [all_rows.where(c).drop("__fold") for c in (F.col("__fold") != k, F.col("__fold") == k)]
        return compare_on_split(*rows)

    # Splits are independent: some run at once, each with its features cached.
    holdout, *crossed = run_parallel(
        [lambda: compare_on_split(train, test, save_to=os.path.join(root, "models")),
         *[lambda k=k: cross(k) for k in range(folds)]], parallelism)
    rows = []
    for name in MODELS:
        tr, te = holdout[name]
        scores = [c[name][1]["r2"] for c in crossed]
        mean = sum(scores) / len(scores)
        std = (sum((x - mean) ** 2 for x in scores) / len(scores)) ** 0.5
        rows.append((name, tr["r2"], te["r2"], round(tr["r2"] - te["r2"], 3), te["rmse"], te["mae"], mean, std))
    board = spark.createDataFrame(rows, "model string, r2_train double, r2_test double, gap double, "
                                        "rmse_test double, mae_test double, cv_r2_mean double, "
                                        "cv_r2_std double")
    schema_json = json.dumps([f"{c}:{t}" for c, t in df.dtypes])
    runs = board.select(
        F.lit(time.strftime("%Y-%m-%dT%H:%M:%S")).alias("run_at"), "model",
        F.create_map(*[F.lit(x) for m, (kind, alpha) in MODELS.items()
                       for x in (m, f"kind={kind}, alpha={alpha}")])[F.col("model")].alias("params"),
        F.to_json(F.struct("r2_train", "r2_test", "rmse_test", "mae_test", "cv_r2_mean",
                           "cv_r2_std")).alias("metrics"),
        F.lit(schema_json).alias("input_schema"),
        F.concat(F.lit(os.path.join(root, "models") + "/"), F.col("model")).alias("model_path"))
    write_table(runs, os.path.join(root, "runs"), "append")
    write_table(board, os.path.join(root, "leaderboard"))
    split.unpersist()
    all_rows.unpersist()
    return spark.read.parquet(os.path.join(root, "leaderboard"))


# ---------------------------------------------------------------- requests

def conform_requests(requests: DataFrame, *kept: str) -> DataFrame:
    """Cast raw text requests to the typed contract; failed fields are NULL
    and named (sorted) in `reasons`. The columns in `kept` stay as they are."""
    number = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    typed, checks = {}, {}
    for c in CATEGORICAL:
        v = normalized(c)
        ok = v.isNotNull() & (v != "")
        typed[c], checks[c] = F.when(ok, v), ok
    for c in NUMERIC:
        v = F.trim(F.col(c))
        val = F.when(v.rlike(number), v.try_cast("double").try_cast("bigint"))
        typed[c], checks[c] = val, val.isNotNull()
    for c in BOOLEANS:
        val = to_bool_text(c)
        typed[c], checks[c] = val, val.isNotNull()
    order = ["model_key", "mileage", "engine_power", "fuel", "paint_color", "car_type"] + BOOLEANS
    failed = F.array_sort(F.array_compact(F.array(*[
        F.when(~checks[c], F.lit(c)) for c in sorted(order)])))
    return requests.select(
        "request_id", (F.size(failed) == 0).alias("valid"), failed.alias("reasons"),
        *[typed[c].alias(c) for c in order], *kept)


def request_report(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Per date of receipt: requests, valid and rejected ones, and valid ones that
    name a category which no listing has (in any case, outer spaces aside)."""
    checked = conform_requests(requests, "received_at").withColumn("received_date", F.to_date("received_at"))
    seen = F.lit(True)
    for c in CATEGORICAL:
        levels = listings.select(normalized(c).alias(c)).distinct().withColumn(f"_seen_{c}", F.lit(True))
        checked = checked.join(levels, c, "left")
        seen = seen & F.coalesce(f"_seen_{c}", F.lit(False))
    return checked.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if(F.col("valid") & ~seen).alias("unseen"))


def price_request_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of valid, rejected and unseen-category price requests, to watch the feed."""
    requests = dedupe_exact(read_table(spark, data_dir, "price_requests"), "request_id")
    return request_report(requests, load_listings(spark, data_dir))


def price_request_validation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Conform requests; write valid and rejected ones (partitioned by validity)."""
    target = output or output_path(spark, "price_requests_conformed")
    requests = dedupe_exact(read_table(spark, data_dir, "price_requests"), "request_id")
    write_table(conform_requests(requests), target, partition_by=["valid"])
    out = spark.read.parquet(target).withColumn("valid", F.col("valid").cast("boolean"))
    return out.select(*conform_requests(requests).columns)


def price_request_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score valid requests with the saved ridge pricing pipeline; categories
    the model never kept become 'other'."""
    version = content_version(spark, data_dir, "car_prices")
    path = model_path or output_path(spark, f"price_request_model/{version}")
    try:
        model = PipelineModel.load(path)
    except (AnalysisException, Py4JJavaError):  # none is saved for these listings yet
        listings = load_listings(spark, data_dir)
        train = split_exact(listings, "listing_id", 0.2, SEED).where("split = 'train'").drop("split")
        fit_price_model(train, "ridge").write().overwrite().save(path)
        model = PipelineModel.load(path)
    requests = dedupe_exact(read_table(spark, data_dir, "price_requests"), "request_id")
    valid = conform_requests(requests).where("valid").drop("valid", "reasons")
    scored = model.transform(valid.withColumn(TARGET, F.lit(None).cast("bigint")))
    target = output_path(spark, f"price_requests_scored/{version}")
    write_table(scored.select("request_id", F.col("model_key").alias("model_key_used"),
                              F.col("prediction").alias("predicted_price")), target)
    return spark.read.parquet(target)


# DuckDB SQL stating what the jobs return (tables as views under their names).
_HASH = "('0x' || substr(md5('42:' || CAST(listing_id AS VARCHAR)), 1, 8))::BIGINT"

CAR_NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", COUNT({c}) AS count, AVG({c}) AS mean,
       CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP({c}) END AS sd, MIN({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, MAX({c})::DOUBLE AS max FROM car_prices"""
    for c in ["mileage", "engine_power", "rental_price_per_day"])

CAR_CATEGORICAL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", (SELECT COUNT({c}) FROM car_prices) AS count,
       (SELECT COUNT(DISTINCT {c}) FROM car_prices) AS "distinct",
       (SELECT {c} FROM car_prices WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS top,
       (SELECT COUNT(*) FROM car_prices WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY COUNT(*) DESC LIMIT 1) AS freq"""
    for c in ["model_key", "fuel", "paint_color", "car_type"])

CAR_GROUP_STATISTICS_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"""SELECT '{g}' AS "column", {g}::VARCHAR AS level, '{t}' AS target_column, {t} AS x FROM car_prices"""
    for g in CATEGORICAL + BOOLEANS for t in [TARGET, *NUMERIC]) + """)
SELECT "column", level, target_column, AVG(x) AS mean, MEDIAN(x) AS median, MAX(x) AS max, MIN(x) AS min,
       SUM(x)::BIGINT AS sum, COUNT(x) AS count
FROM v WHERE level IS NOT NULL GROUP BY ALL HAVING COUNT(x) > 0
"""

CAR_VALUE_COUNTS_SQL = """
SELECT model_key, COUNT(*) AS listings, 100.0 * COUNT(*) / (SELECT COUNT(*) FROM car_prices) AS pct
FROM car_prices GROUP BY model_key
"""

CAR_UNIQUE_VALUES_SQL = "SELECT DISTINCT paint_color AS value FROM car_prices"

CAR_SAMPLE_SQL = f"SELECT * FROM car_prices ORDER BY {_HASH}, listing_id LIMIT 10"

PRICE_PER_MINUTE_SQL = """
SELECT round(median(rental_price_per_day::DOUBLE), 2) AS median_price,
       round(round(median(rental_price_per_day::DOUBLE), 2) / 60, 2) AS rate_per_minute
FROM car_prices
"""

CAR_TRAIN_TEST_SPLIT_SQL = f"""
SELECT listing_id, CASE WHEN row_number() OVER (ORDER BY {_HASH}, listing_id)
                            <= ceil(0.2 * COUNT(*) OVER ()) THEN 'test' ELSE 'train' END AS split
FROM car_prices
"""

COLLAPSE_RARE_LEVELS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", {c} AS level, COUNT(*) AS listings,
       round_even(100.0 * COUNT(*) / (SELECT COUNT(*) FROM car_prices), 2) AS pct,
       round_even(100.0 * COUNT(*) / (SELECT COUNT(*) FROM car_prices), 2) > {lim} AS kept,
       CASE WHEN round_even(100.0 * COUNT(*) / (SELECT COUNT(*) FROM car_prices), 2) > {lim}
            THEN {c} ELSE 'other' END AS mapped_to
       FROM car_prices GROUP BY {c}"""
    for c, lim in [("model_key", 1), ("car_type", 5)])

_CORR_COLS = ["mileage", "engine_power", "rental_price_per_day", "private_parking_available",
              "has_gps", "has_air_conditioning", "automatic_car", "has_keyless_connect",
              "has_speed_regulator", "winter_tires"]
CAR_PRICE_CORRELATIONS_SQL = "WITH v AS (SELECT " + ", ".join(
    f"{c}::DOUBLE AS {c}" for c in _CORR_COLS) + " FROM car_prices) " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, REGR_COUNT({a}, {b})::BIGINT AS n, "
    f"CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
    f"AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN CORR({a}, {b}) END AS r FROM v"
    for i, a in enumerate(_CORR_COLS) for b in _CORR_COLS[i + 1:])
