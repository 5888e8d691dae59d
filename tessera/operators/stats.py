"""Descriptive statistics and tests as single-pass Spark aggregates.

Moments and pairwise-complete Pearson correlations come from native
aggregates (`avg`, `stddev_samp`, `regr_sxx/syy/sxy`), which are numerically
stable, merge map-side, and never move rows to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.functions.columns import col_of
from tessera.operators.quantiles import rank_quantiles
from tessera.operators.relational import attach_scalars


def as_number(df: DataFrame, c: str) -> Column:
    """A column as double; booleans count as 0/1."""
    dtype = dict(df.dtypes)[c]
    col = F.col(f"`{c}`")
    if dtype == "boolean":
        col = col.cast("int")
    return col.cast("double")


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: n, mean, sd (sample) over non-null values."""
    aggs = []
    for i, c in enumerate(cols):
        x = as_number(df, c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n"),
                              F.col(f"m{i}").alias("mean"),
                              F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("sd"))
                     for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def sigma_outliers(df: DataFrame, cols: Sequence[str], k: float = 3.0) -> DataFrame:
    """Per column: n, mean, sd, mean -/+ k*sd, and values strictly outside.

    Two passes: a one-row statistics aggregate, then a counting aggregate with
    the bounds broadcast as scalars. NULLs are neither counted nor outliers.
    """
    stats = moments(df, cols)
    wide = stats.groupBy().pivot("column", list(cols)).agg(
        F.first("mean").alias("mean"), F.first("sd").alias("sd"))
    probe = attach_scalars(df.select(*[as_number(df, c).alias(f"x{i}") for i, c in enumerate(cols)]), wide)
    counts = []
    for i, c in enumerate(cols):
        lo = F.col(f"`{c}_mean`") - k * F.col(f"`{c}_sd`")
        hi = F.col(f"`{c}_mean`") + k * F.col(f"`{c}_sd`")
        x = F.col(f"x{i}")
        counts.append(F.count_if((x < lo) | (x > hi)).alias(f"o{i}"))
    outl = probe.agg(*counts)
    out_rows = outl.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"o{i}").alias("outliers"))
        for i, c in enumerate(cols)])))
    res = stats.join(out_rows, "column", "left")
    return res.select(
        "column", "n", "mean", "sd",
        (F.col("mean") - k * F.col("sd")).alias("lower"),
        (F.col("mean") + k * F.col("sd")).alias("upper"),
        F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))


def sigma_filter(df: DataFrame, cols: Sequence[str], k: float = 3.0) -> DataFrame:
    """Rows whose every listed column is non-null and within mean +/- k*sd
    (inclusive); the bounds come from the unfiltered input."""
    aggs = []
    for i, c in enumerate(cols):
        x = as_number(df, c)
        aggs += [F.avg(x).alias(f"__m{i}"), F.stddev_samp(x).alias(f"__s{i}")]
    bounds = df.agg(*aggs)
    probe = attach_scalars(df, bounds)
    cond = F.lit(True)
    for i, c in enumerate(cols):
        x = as_number(df, c)
        lo = F.col(f"__m{i}") - k * F.col(f"__s{i}")
        hi = F.col(f"__m{i}") + k * F.col(f"__s{i}")
        cond = cond & x.isNotNull() & (x >= lo) & (x <= hi)
    return probe.where(F.coalesce(cond, F.lit(False))).select(*[F.col(f"`{c}`") for c in df.columns])


def clamp_unit(r: Column) -> Column:
    """Clamp rounding noise so |r| <= 1; NULL stays NULL (greatest/least skip NULLs)."""
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pearson_expr(x: Column, y: Column) -> tuple[Column, Column]:
    """(n, r) over rows where both are non-null; r NULL when n < 2 or constant."""
    n = F.regr_count(y, x)
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    den = F.sqrt(sxx * syy)
    both = x.isNotNull() & y.isNotNull()
    # exact constancy test: rounding can leave sxx or syy slightly above 0
    varies = (F.max(F.when(both, x)) > F.min(F.when(both, x))) & \
        (F.max(F.when(both, y)) > F.min(F.when(both, y)))
    r = F.when((n >= 2) & varies & (den > 0), sxy / den)
    return n, clamp_unit(r)


# Above this many columns the pair count makes one wide aggregate too large;
# masked Gram sums per partition take over.
NATIVE_PAIR_LIMIT = 16


def pair_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per unordered pair (col_a before col_b in `cols`): n and r over
    rows where both are present; r is NULL when n < 2 or either is constant."""
    cols = list(cols)
    if len(cols) > NATIVE_PAIR_LIMIT:
        return gram_correlations(df, cols)
    nums = df.select(*[as_number(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    aggs, meta = [], []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            n, r = pearson_expr(F.col(f"v{i}"), F.col(f"v{j}"))
            aggs += [n.alias(f"n_{i}_{j}"), r.alias(f"r_{i}_{j}")]
            meta.append((i, j))
    if not meta:
        spark = df.sparkSession
        return spark.createDataFrame([], "col_a string, col_b string, n bigint, r double")
    wide = nums.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"),
                 F.col(f"n_{i}_{j}").cast("long").alias("n"), F.col(f"r_{i}_{j}").alias("r"))
        for i, j in meta])))


def target_correlations(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Signed r of each column with one target: (column, n, r)."""
    y = as_number(df, target)
    aggs = []
    for i, c in enumerate(cols):
        n, r = pearson_expr(as_number(df, c), y)
        aggs += [n.alias(f"n{i}"), r.alias(f"r{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("long").alias("n"),
                 F.col(f"r{i}").alias("r")) for i, c in enumerate(cols)])))


def correlation_band(r: Column, high: float = 0.7, moderate: float = 0.3) -> Column:
    a = F.abs(r)
    return (F.when(a >= high, F.lit("strong")).when(a >= moderate, F.lit("moderate"))
            .when(a.isNotNull(), F.lit("weak")))


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
              approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row per column: n, mean, sd, min, quantiles (linear interpolation
    at position (n-1)p, as `percentile`), max. Exact ones are found by rank;
    `approx` switches to the bounded-memory `percentile_approx` sketch."""
    aggs = []
    for i, c in enumerate(cols):
        x = as_number(df, c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        if approx:
            aggs.append(F.percentile_approx(x, list(probs), accuracy).cast("array<double>").alias(f"q{i}"))
    wide = df.agg(*aggs)
    facts = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("sd"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                 *([F.col(f"q{i}").alias("quantiles")] if approx else [])) for i, c in enumerate(cols)])))
    if not approx:
        values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), as_number(df, c).alias("value")) for c in cols])))
        counts = values.where("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        facts = facts.join(rank_quantiles(counts, ["column"], "value", probs), "column", "left")
    return facts.select("column", "count", "mean", "sd", "min", *[F.get("quantiles", F.lit(k)).alias(f"q{k}") for k in range(len(probs))], "max")


def trendline(points: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares through (already aggregated) points, unweighted.

    One row: points, slope, intercept, r2 (1 - SSE/SST; NULL when y is constant).
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    agg = points.agg(
        F.regr_count(ys, xs).alias("points"), F.regr_sxx(ys, xs).alias("sxx"),
        F.regr_sxy(ys, xs).alias("sxy"), F.regr_syy(ys, xs).alias("syy"),
        F.regr_avgx(ys, xs).alias("mx"), F.regr_avgy(ys, xs).alias("my"))
    ok = (F.col("points") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    intercept = F.col("my") - slope * F.col("mx")
    r2 = F.when(ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return agg.select(F.col("points").cast("long").alias("points"), slope.alias("slope"),
                      intercept.alias("intercept"), r2.alias("r2"))


def _gammq(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) (series / continued fraction)."""
    if x < 0 or a <= 0:
        return float("nan")
    if x == 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, total, delta = a, 1.0 / a, 1.0 / a
        for _ in range(10000):
            ap += 1.0
            delta *= x / ap
            total += delta
            if abs(delta) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_survival(statistic: float | None, dof: int | None) -> float | None:
    """Upper-tail probability of the chi-square distribution."""
    if statistic is None or dof is None or dof <= 0:
        return None
    return _gammq(dof / 2.0, statistic / 2.0)


def _chi2_survival_row(statistic, dof):
    return chi2_survival(statistic, dof)


chi2_survival_udf = F.udf(_chi2_survival_row, DoubleType())


def chi_square(table: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Independence test on a wide contingency table: one row per row value,
    one count column per outcome (zero cells are explicit zeros).

    Outcome columns whose total is 0 are left out. Yates' correction applies
    at one degree of freedom. The p-value is evaluated once, on the one-row
    result.
    """
    k = len(count_cols)
    counts = [F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("double") for c in count_cols]
    margins = table.agg(*[F.sum(c).alias(f"__t{j}") for j, c in enumerate(counts)],
                        F.count(F.lit(1)).alias("__R"))
    margins = margins.withColumn("__gt", sum((F.col(f"__t{j}") for j in range(k)), F.lit(0.0))) \
        .withColumn("__C", sum(((F.col(f"__t{j}") > 0).cast("int") for j in range(k)), F.lit(0)))
    rows = attach_scalars(table.select(*[c.alias(f"__o{j}") for j, c in enumerate(counts)]), margins)
    row_total = sum((F.col(f"__o{j}") for j in range(k)), F.lit(0.0))
    cells = rows.select(
        "__R", "__C", F.explode(F.array(*[
            F.struct(F.col(f"__o{j}").alias("obs"),
                     (row_total * F.col(f"__t{j}") / F.col("__gt")).alias("exp"),
                     (F.col(f"__t{j}") > 0).alias("live"))
            for j in range(k)])).alias("cell")).where("cell.live")
    dof = (F.col("__R") - 1) * (F.col("__C") - 1)
    corr = F.when(dof == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    dev = F.greatest(F.abs(F.col("cell.obs") - F.col("cell.exp")) - corr, F.lit(0.0))
    res = cells.agg(F.sum(F.try_divide(dev * dev, F.col("cell.exp"))).alias("stat"),
                    F.first(dof).alias("dof"), F.count(F.lit(1)).alias("cells"))
    stat = F.when(F.col("dof") > 0, F.col("stat"))
    return res.select(stat.alias("statistic"), F.coalesce(F.col("dof"), F.lit(0)).cast("int").alias("dof"),
                      chi2_survival_udf(stat, F.col("dof")).alias("p_value"),
                      F.coalesce(F.col("cells"), F.lit(0)).cast("int").alias("cells"))


def gram_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for many columns via masked Gram sums.

    Each partition accumulates, for every column pair, the count and the
    sums of x, y, x^2, y^2 and xy over rows where both are present (NumPy
    matrix products on Arrow batches), plus pairwise minima and maxima to
    recognise constant columns exactly. Values are shifted by the column
    means first, so the final formula does not lose precision. Spark then
    sums the d*d partial cells per pair; no rows leave the executors.
    """
    import numpy as np
    import pandas as pd

    cols = list(cols)
    d = len(cols)
    nums = df.select(*[as_number(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    means = nums.agg(*[F.avg(f"v{i}").alias(f"v{i}") for i in range(d)]).first()
    shift = np.array([means[f"v{i}"] if means[f"v{i}"] is not None else 0.0 for i in range(d)])
    iu, ju = np.triu_indices(d, k=1)

    def partial(batches):
        acc = None
        for pdf in batches:
            X = pdf.to_numpy(dtype="float64") - shift
            M = ~np.isnan(X)
            X0 = np.where(M, X, 0.0)
            Mf = M.astype("float64")
            X2 = X0 * X0
            lo = np.full((d, d), np.inf)
            hi = np.full((d, d), -np.inf)
            for j in range(d):
                rows = M[:, j]
                if rows.any():
                    sub = np.where(M[rows], X[rows], np.nan)
                    with np.errstate(all="ignore"):
                        lo[:, j] = np.fmin(lo[:, j], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                        hi[:, j] = np.fmax(hi[:, j], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))
            part = [Mf.T @ Mf, X0.T @ Mf, X2.T @ Mf, X0.T @ X0, lo, hi]
            acc = part if acc is None else [a + b for a, b in zip(acc[:4], part[:4])] + \
                [np.fmin(acc[4], lo), np.fmax(acc[5], hi)]
        if acc is None:
            return
        n, sx, sxx, sxy, lo, hi = acc
        yield pd.DataFrame({
            "i": iu, "j": ju, "n": n[iu, ju], "sx": sx[iu, ju], "sy": sx[ju, iu],
            "sxx": sxx[iu, ju], "syy": sxx[ju, iu], "sxy": sxy[iu, ju],
            "xlo": lo[iu, ju], "xhi": hi[iu, ju], "ylo": lo[ju, iu], "yhi": hi[ju, iu]})

    schema = ("i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double, "
              "xlo double, xhi double, ylo double, yhi double")
    cells = nums.mapInPandas(partial, schema)
    tot = cells.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
        F.min("xlo").alias("xlo"), F.max("xhi").alias("xhi"),
        F.min("ylo").alias("ylo"), F.max("yhi").alias("yhi"))
    n = F.col("n")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    varies = (F.col("xhi") > F.col("xlo")) & (F.col("yhi") > F.col("ylo"))
    r = F.when((n >= 2) & varies & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    r = clamp_unit(r)
    names = F.array(*[F.lit(c) for c in cols])
    pairs = df.sparkSession.createDataFrame(
        [(int(a), int(b)) for a, b in zip(iu, ju)], "i int, j int")
    out = pairs.join(tot, ["i", "j"], "left")
    return out.select(F.get(names, F.col("i")).alias("col_a"), F.get(names, F.col("j")).alias("col_b"),
                      F.coalesce(n, F.lit(0.0)).cast("long").alias("n"), r.alias("r"))
