"""URL filter: an allow and block list, and boosted trees for what it leaves open.

The trees see lexical features only: lengths, depth, digit ratio, entropy,
parameter counts, and how often labelled URLs with the same suffix were bad.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessera.llm.shared import attach, fold, labelled_sample, read, write_shared

#: Rules of the list: host and path start, and the verdict.
RULES = {
    ("net", "/"): "block",
    ("example.net", "/en/"): "allow",
    ("example.com", "/de/"): "block",
    ("org", "/fr/"): "allow",
}
#: Labelled URLs that the trees are fitted on, at most.
SAMPLE_ROWS = 10_000


def host_of(url: Column) -> Column:
    """Lower-cased (A-Z) host: what stands between the first :// and the next /, ? or #."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the first ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[tuple[str, str], str]) -> Column:
    """The longest rule that fits, as host and path; null if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.lit(h + p)) for h, p in longest_first]
    return F.coalesce(*fits)


def lexical_features(url: str | None) -> list[float]:
    """Lengths, depth, digit ratio, entropy in bits, parameters, host labels and hyphens of one URL."""
    url = url or ""
    rest = url.partition("://")[2]
    address, _, query = rest.partition("#")[0].partition("?")
    host, _, path = address.partition("/")
    n = max(len(url), 1)
    shares = np.unique(list(url), return_counts=True)[1] / n if url else np.ones(1)
    return [len(url), len(host), len(path), path.strip("/").count("/") + bool(path.strip("/")),
            sum(c.isdigit() for c in url) / n, float(-(shares * np.log2(shares)).sum()),
            len([p for p in query.split("&") if p]), host.count("."), host.count("-")]


def suffix(host: Column, labels: int) -> Column:
    """The last `labels` labels of a host."""
    return F.substring_index(host, ".", -labels)


@dataclass
class UrlModel:
    """Fitted trees, with a table of the share of bad URLs of each labelled suffix (columns suffix, share)."""

    trees: GBTClassificationModel
    shares: DataFrame
    overall: float


#: Parts of the labelled URLs; the trees see a URL with the shares that the other parts give.
FOLDS = 5


def suffix_counts(known: DataFrame) -> DataFrame:
    """Bad and all URLs (columns url, bad) under each last label and last two labels of a host, by fold of the URL."""
    host = host_of(F.col("url"))
    each = known.select("bad", fold("url", FOLDS).alias("fold"), F.explode(F.array_distinct(F.array(suffix(host, 1), suffix(host, 2)))).alias("suffix"))
    return each.groupBy("suffix", "fold").agg(F.sum("bad").alias("bad"), F.count("bad").alias("urls"))


def share(bad: Column, urls: Column, overall: float) -> Column:
    """Share of bad URLs, drawn to `overall` where URLs are few."""
    return ((bad + 20 * overall) / (urls + 20)).alias("share")


def with_held_out_shares(rows: DataFrame, counts: DataFrame, overall: float) -> DataFrame:
    """Add `_features` to labelled URLs, with shares from the other folds only: a
    share that held the URL's own label would give it away."""
    whole = counts.groupBy("suffix").agg(F.sum("bad").alias("_bad"), F.sum("urls").alias("_urls"))
    rest = counts.join(whole, "suffix").select("suffix", "fold", share(F.col("_bad") - F.col("bad"), F.col("_urls") - F.col("urls"), overall))
    host = host_of(F.col("url"))
    found = rows.withColumns({"_one": suffix(host, 1), "_two": suffix(host, 2), "_fold": fold("url", FOLDS)})
    for name in ("one", "two"):
        found = found.join(rest.toDF(f"_{name}", "_fold", f"_share_{name}"), [f"_{name}", "_fold"])
    return found.select(*rows.columns, feature_vector(F.col("url")).alias("_features"))


@F.pandas_udf(ArrayType(DoubleType()))
def lexical(values: pd.Series) -> pd.Series:
    """The lexical features of each URL."""
    return values.map(lexical_features, na_action=None)


def feature_vector(url: Column) -> Column:
    """What the trees see of a row with the shares of its two suffixes."""
    return array_to_vector(F.concat(lexical(url), F.array("_share_one", "_share_two")))


def with_features(urls: DataFrame, url: str, shares: DataFrame, overall: float) -> DataFrame:
    """Add `_features`, the vector that the trees see."""
    # The shares are looked up once for each suffix that occurs, then joined to the URLs.
    rows = urls.withColumn("_two", suffix(host_of(F.col(url)), 2))
    twos = write_shared(rows.groupBy("_two").agg(F.count(F.lit(1)).alias("_urls")).withColumn("_one", suffix(F.col("_two"), 1)), "suffixes")
    ones = twos.groupBy("_one").agg(F.count(F.lit(1)).alias("_twos"))
    ones = ones.join(shares.toDF("_one", "_share_one"), "_one", "left")
    facts = attach(twos, ones, "_one", "_twos").join(shares.toDF("_two", "_share_two"), "_two", "left")
    facts = facts.select("_two", "_urls", *[F.coalesce(c, F.lit(overall)).alias(c) for c in ("_share_one", "_share_two")])

    return attach(rows, facts, "_two", "_urls").select(*urls.columns, feature_vector(F.col(url)).alias("_features"))


def fit(labelled: DataFrame, url: str = "url", bad: str = "bad", limit: int = SAMPLE_ROWS, trees: int = 20) -> UrlModel | None:
    """Fit on `labelled` URLs (`bad`: 0 or 1): suffix shares on all of them, trees on at most `limit`, picked by hash.

    Rows without a URL or label are left out. None if not both labels occur.
    """
    known = write_shared(labelled.select(F.col(url).alias("url"), F.col(bad).cast("double").alias("bad")).dropna(), "labelled")
    sample = labelled_sample(known, "url", limit).toPandas()
    if sample["bad"].nunique() < 2:
        return None
    overall = float(known.agg(F.avg("bad")).first()[0])
    counts = write_shared(suffix_counts(known), "counts")
    shares = write_shared(counts.groupBy("suffix").agg(share(F.sum("bad"), F.sum("urls"), overall)), "shares")
    rows = labelled.sparkSession.createDataFrame(sample)
    ready = with_held_out_shares(rows, counts, overall).select("_features", "bad").coalesce(2).persist()
    model = GBTClassifier(featuresCol="_features", labelCol="bad", maxIter=trees, maxDepth=3, seed=7).fit(ready)
    ready.unpersist()
    return UrlModel(model, shares, overall)


def score(urls: DataFrame, model: UrlModel | None, url: str = "url") -> DataFrame:
    """Add `bad_probability`: how likely each URL is bad, from its text alone; 0 without a model.

    Null and empty URLs are scored like any other text.
    """
    if model is None:
        return urls.withColumn("bad_probability", F.lit(0.0))
    from pyspark.ml.functions import vector_to_array

    trees = model.trees.setRawPredictionCol("_raw").setPredictionCol("_prediction").setProbabilityCol("_probability")
    scored = trees.transform(with_features(urls, url, model.shares, model.overall))
    return scored.withColumn("bad_probability", vector_to_array("_probability")[1]).drop(
        "_features", "_raw", "_prediction", "_probability")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL: by the longest fitting rule, else by the trees.

    A page's URL ends in the number of the document that it shows; where that
    document has a quality label, so has the URL.
    """
    pages = read(spark, folder, "pages", "page_id", "url")
    shown = F.regexp_extract("url", r"/(\d{1,18})(?:[./?#]|$)", 1)
    labels = read(spark, folder, "labels", "doc_id", "quality").dropna()
    labelled = (pages.withColumn("doc_id", shown.try_cast("long")).join(labels, "doc_id")
                .select("url", (F.col("quality") == 0).cast("int").alias("bad")))
    scored = score(pages, fit(labelled))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    scored = scored.withColumns({"host": host, "path": path})
    scored = scored.withColumn("rule", rule_of(F.col("host"), F.col("path"), RULES))
    verdict = F.create_map(*[F.lit(x) for (h, p), v in RULES.items() for x in (h + p, v)])
    own = F.when(F.col("bad_probability") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(verdict[F.col("rule")], own).alias("verdict"))
