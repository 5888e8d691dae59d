"""Quality by compression: text that a dictionary of good text compresses better
than a dictionary of bad text does is likely good.

Texts are compressed whole, in pieces, since a dictionary helps only the start
of what is compressed with it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import Logistic, fit_logistic, fold, labelled_sample, read

PIECE = 2_048
DICTIONARY_BYTES = 64_000
#: Labelled texts of each class that the dictionaries and the curve are fitted on, at most.
SAMPLE_ROWS = 2_000
#: Pieces that each dictionary is built from, at most.
SAMPLE_PIECES = 4_000
LEVEL = 3
#: Compressed bytes below which a difference says little.
SHORT = 50


def pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i:i + PIECE] for i in range(0, len(data), PIECE)]


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL)
    ready = zstandard.ZstdCompressionDict(dictionary)
    ready.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=ready, write_dict_id=False, write_content_size=False)


def sizes(text: str | None, good: bytes, bad: bytes) -> list[float]:
    """Normalised difference of the compressed sizes, the mean size over the text's own, and its square."""
    parts = pieces(text)
    if not parts:
        return [0.0, 0.0, 0.0]
    with_good, with_bad = (sum(len(compressor(d).compress(p)) for p in parts) for d in (good, bad))
    ratio = (with_good + with_bad) / 2 / sum(map(len, parts))
    return [(with_bad - with_good) / (max(with_bad, with_good) + SHORT), ratio, ratio * ratio]


def telling(bad: list[bytes], good: list[bytes]) -> list[list[bytes]]:
    """Both classes' pieces without the lines that occur in both: those tell nothing about the class."""
    shared = {line for p in bad for line in p.split(b"\n")} & {line for p in good for line in p.split(b"\n")}
    return [[b"\n".join(line for line in p.split(b"\n") if line not in shared) for p in side] for side in (bad, good)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of what the samples share; empty if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[bytes, bytes, Logistic]:
    """Build both dictionaries and the curve from a sample of the documents in
    `labels` (key, label 0 or 1): up to SAMPLE_ROWS of each class, by hash.

    Half of them build the dictionaries, the other half the curve, where each
    class weighs as much as it has labelled documents.
    """
    known = labels.select(F.col(key).alias("key"), F.col("label").cast("int")).where("label in (0, 1)").dropDuplicates(["key"])
    labelled = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    chosen = labelled_sample(known.where("label = 0"), "key", SAMPLE_ROWS).union(
        labelled_sample(known.where("label = 1"), "key", SAMPLE_ROWS))
    chosen = chosen.withColumn("part", (fold("key", 1 << 20) % 2).cast("int"))
    # At most 2 * SAMPLE_ROWS short rows are broadcast.
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    split = F.udf(pieces, "array<binary>")
    cut = sample.where("part = 0").select("label", F.explode(split("text")).alias("piece"))
    texts = [[bytes(r["piece"]) for r in labelled_sample(cut.where(F.col("label") == label), "piece", SAMPLE_PIECES).collect()]
             for label in (0, 1)]
    bad, good = map(build_dictionary, telling(*texts))

    @F.pandas_udf("array<double>")
    def measure(values: pd.Series) -> pd.Series:
        return values.map(lambda t: sizes(t, good, bad), na_action=None)

    points = sample.where("part = 1").select("label", measure("text").alias("sizes")).toPandas()
    features = np.array(points["sizes"].tolist(), float).reshape(-1, 3)
    # A sampled text stands for all labelled ones of its class that it was drawn from,
    # so the curve expects both classes as often as they are labelled, whatever the sample's size.
    weights = np.array([max(labelled[label] / SAMPLE_ROWS, 1.0) for label in points["label"]])
    return good, bad, fit_logistic(features, points["label"].to_numpy(), row_weights=weights)


def score(docs: DataFrame, model: tuple[bytes, bytes, Logistic], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add `score` to every document: 0 to 1, higher if it's likelier good.

    Null and empty texts compress alike under both dictionaries and are scored
    so. Repeated rows score alike; a column already named `score` is replaced.
    """
    good, bad, curve = model

    @F.pandas_udf("double")
    def probability(values: pd.Series) -> pd.Series:
        found = np.array([sizes(t, good, bad) for t in values], float).reshape(-1, 3)
        return pd.Series(curve(found) if len(found) else [], dtype=float)

    return docs.withColumn("score", probability(text))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labelled ones of two folds in three."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    return with_quality(docs, folder).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def with_quality(docs: DataFrame, folder: str) -> DataFrame:
    """`docs` with the score of a model fitted on them and the labels in `folder`."""
    labels = read(docs.sparkSession, folder, "labels", "doc_id", F.col("quality").alias("label"))
    return score(docs, fit(docs, labels.where(fold("doc_id", 3) != 1)))
