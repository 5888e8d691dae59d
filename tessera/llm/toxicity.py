"""Toxicity by two Kneser-Ney models, one of toxic and one of ordinary text.

A model gives the probability of an expression: a word, or a run of letters in a
longer word, so that an inflected or compounded insult counts as well. Each count
is discounted, and what that frees backs off to how many of the two classes know
the expression, a count that both share. A rare expression thus says little about
either class. A text's evidence is the log-likelihood that its expressions have in
excess under the toxic model, normalised by length.

Spark counts the expressions by their exact text, in a table that grows with the
corpus. Those that tell toxic text are few, and are looked up in blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import ALNUM_WORDS, fit_logistic, fold, labelled_sample, read, write_shared

#: Letters of a run within a longer word.
RUN = 5
#: From this character on, scripts mostly write no blanks between words: every pair of characters is a word.
UNSPACED = "⺀"
DISCOUNT = 0.75
#: Log-likelihood ratios of an expression up to this are chance.
MARGIN = 2.0
#: Labelled texts that the curve from evidence to probability is fitted on, at most.
CURVE_ROWS = 4_000
#: Telling expressions that are looked up in one pass over a text.
BLOCK_EXPRESSIONS = 1_000_000
#: Distinct words that a task holds at a time.
HELD_WORDS = 500_000


def words_of(text: str | None) -> list[str]:
    words = (text or "").lower().encode().translate(ALNUM_WORDS).decode().split()
    if not text or max(text) < UNSPACED:
        return words
    return [part for w in words for part in ([w] if max(w) < UNSPACED else [w[i:i + 2] for i in range(max(len(w) - 1, 1))])]


def expressions_of(word: str) -> list[str]:
    """The word, and all runs of RUN letters in a longer one."""
    return [word] if len(word) <= RUN else [word, *(word[i:i + RUN] for i in range(len(word) - RUN + 1))]


def count_expressions(texts: DataFrame) -> DataFrame:
    """How often each expression occurs in texts (columns text, label and part, both 0 or 1).

    Returns expression and n_00, n_01, n_10 and n_11: its count by label and part.
    """

    def rows(counts: list[Counter]) -> pa.RecordBatch:
        found: list[Counter] = [Counter() for _ in counts]
        for words, total in zip(counts, found, strict=True):
            for word, n in words.items():
                for expression in expressions_of(word):
                    total[expression] += n
        return pa.RecordBatch.from_arrays(
            [pa.array([e for total in found for e in total], pa.string()),
             pa.array(np.repeat(np.arange(4, dtype=np.int32), [len(total) for total in found])),
             pa.array([n for total in found for n in total.values()], pa.int64())], ["expression", "kind", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: list[Counter] = [Counter() for _ in range(4)]
        for batch in batches:
            for text, label, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[2 * label + part].update(words_of(text))
                if sum(map(len, counts)) > HELD_WORDS:
                    yield rows(counts)
                    counts = [Counter() for _ in range(4)]
        yield rows(counts)

    counted = texts.select("text", "label", "part").mapInArrow(count, "expression string, kind int, n long")
    return counted.groupBy("expression").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n_{k >> 1}{k & 1}") for k in range(4)])


def excess(ordinary: Column, toxic: Column, totals: dict[str, int], name: str) -> Column:
    """What the log of toxic over ordinary probability has above MARGIN; 0 if a class has no text."""
    kinds = {c: totals[f"{name}_{c}_kinds"] or 0 for c in ("ordinary", "toxic")}
    if not all(kinds.values()):
        return F.lit(0.0)
    shared = ((ordinary > 0).cast("int") + (toxic > 0).cast("int")) / float(sum(kinds.values()))
    under = [(F.greatest(n - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds[c] * shared) / float(totals[f"{name}_{c}"])
             for c, n in (("ordinary", ordinary), ("toxic", toxic))]
    known = (ordinary > 0) | (toxic > 0)
    return F.when(known, F.greatest(F.log(under[1] / under[0]) - MARGIN, F.lit(0.0))).otherwise(0.0)


def telling_expressions(counts: DataFrame) -> DataFrame:
    """Expressions that tell toxic text, with their excess by the counts of part 1 (`for_0`), of part 0 (`for_1`) and of both (`for_all`)."""
    n = F.col
    models = {"for_0": (n("n_01"), n("n_11")), "for_1": (n("n_00"), n("n_10")),
              "for_all": (n("n_00") + n("n_01"), n("n_10") + n("n_11"))}
    sums = [part for name, classes in models.items() for c, column in zip(("ordinary", "toxic"), classes, strict=True)
            for part in (F.sum(column).alias(f"{name}_{c}"), F.count_if(column > 0).alias(f"{name}_{c}_kinds"))]
    totals = counts.agg(*sums).first().asDict()
    found = counts.select("expression", *[excess(*classes, totals, name).alias(name) for name, classes in models.items()])
    return found.where("for_0 > 0 or for_1 > 0 or for_all > 0")


class Evidence(dict):
    """Evidence of each word, found when it is first asked for: the excess of its expressions over the root of their number."""

    def __init__(self, telling: dict[str, float]):
        super().__init__()
        self.telling = telling

    def __missing__(self, word: str) -> float:
        if len(self) > HELD_WORDS:
            self.clear()
        parts = expressions_of(word)
        self[word] = found = sum(self.telling.get(e, 0.0) for e in parts) / len(parts) ** 0.5
        return found


def evidence(text: Column, telling: DataFrame, name: str) -> Column:
    """Excess log-likelihood of a text's words under the toxic model, over the root of their number.

    The telling expressions are shipped in blocks of a bounded size, whose evidence adds up.
    """
    spark = telling.sparkSession
    rows = telling.where(F.col(name) > 0).select("expression", name).toLocalIterator()
    total = F.lit(0.0)
    while block := dict(islice(rows, BLOCK_EXPRESSIONS)):
        total += in_block(spark, block)(text)
    return total


def in_block(spark: SparkSession, block: dict[str, float]):
    shipped = spark.sparkContext.broadcast(block)

    @F.pandas_udf("double")
    def found(texts: pd.Series) -> pd.Series:
        of_word, sums = Evidence(shipped.value), []
        for text in texts:
            words = words_of(text)
            sums.append(sum(map(of_word.__getitem__, words)) / max(len(words), 1) ** 0.5)
        return pd.Series(sums, dtype=float)

    return found


def score(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document from 0 to 1 (higher: likelier toxic).

    `labels` has the columns key and label (0 or 1) of documents to learn from;
    rows without a label are left out. Returns key and score. Null and empty texts score like
    texts without evidence, repeated rows score alike, and other columns are ignored. Without
    labelled rows every score is 0.5.
    """
    known = labels.select(F.col(key).alias("key"), F.col("label").cast("int")).where("label in (0, 1)").dropDuplicates(["key"])
    known = known.withColumn("part", (fold("key", 1 << 20) % 2).cast("int"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # Labels grow with the corpus, so they are never broadcast.
    counts = write_shared(count_expressions(texts.join(known.hint("merge"), "key")), "expressions")
    telling = write_shared(telling_expressions(counts), "telling")
    # At most CURVE_ROWS short rows are broadcast, so the texts aren't shuffled again.
    sample = texts.join(F.broadcast(labelled_sample(known, "key", CURVE_ROWS)), "key")
    # The curve is fitted on texts that the counts under it haven't seen.
    apart = F.when(F.col("part") == 0, evidence(F.col("text"), telling, "for_0")).otherwise(evidence(F.col("text"), telling, "for_1"))
    points = sample.select("label", apart.alias("evidence")).toPandas()
    curve = fit_logistic(points[["evidence"]].to_numpy(), points["label"].to_numpy())

    @F.pandas_udf("double")
    def probability(found: pd.Series) -> pd.Series:
        return pd.Series(curve(found.to_numpy().reshape(-1, 1)) if len(found) else [], dtype=float)

    return docs.select(key, probability(evidence(F.col(text), telling, "for_all")).alias("score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones of three folds in four."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    labels = read(spark, folder, "labels", "doc_id", F.col("toxic").alias("label")).where(fold("doc_id", 4) != 2)
    return score(docs, labels).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
