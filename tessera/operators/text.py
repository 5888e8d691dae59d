"""Corpus statistics over token arrays: term counts, vocabulary coverage,
TF-IDF weights and fixed-length id sequences.

Tokens are exploded once and aggregated with partial (map-side) aggregation,
so a very frequent term never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import assign_ids, attach_scalars


def term_counts(df: DataFrame, doc: str, toks: str) -> DataFrame:
    """(term, occurrences, documents) over a token-array column."""
    per_doc = (df.select(doc, F.explode(toks).alias("term"))
               .groupBy("term", doc).agg(F.count(F.lit(1)).alias("n")))
    return per_doc.groupBy("term").agg(F.sum("n").cast("long").alias("occurrences"),
                                       F.count(F.lit(1)).cast("long").alias("messages"))


def coverage(counts: DataFrame, share: float = 0.95) -> DataFrame:
    """Fewest most-frequent terms whose occurrences reach `share` of all.

    Terms are grouped by their occurrence count first: that
    frequency-of-frequencies table is small (distinct counts), so the running
    sum runs over it instead of over the whole vocabulary.
    """
    fof = counts.groupBy("occurrences").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.agg(F.count(F.lit(1)).alias("terms_total"),
                        F.coalesce(F.sum("occurrences"), F.lit(0)).alias("tokens_total"))
    # one row per distinct occurrence count: a small table
    w = Window.orderBy(F.col("occurrences").desc()).rowsBetween(Window.unboundedPreceding, -1)
    fof = fof.withColumn("tok_before", F.coalesce(F.sum(F.col("occurrences") * F.col("terms")).over(w), F.lit(0))) \
        .withColumn("terms_before", F.coalesce(F.sum("terms").over(w), F.lit(0)))
    fof = attach_scalars(fof, totals)
    target = F.lit(share) * F.col("tokens_total")
    crossing = fof.where((F.col("tok_before") < target)
                         & (F.col("tok_before") + F.col("occurrences") * F.col("terms") >= target))
    need = F.col("terms_before") + F.ceil((target - F.col("tok_before")) / F.col("occurrences"))
    picked = crossing.select(need.cast("long").alias("terms_needed"),
                             (F.col("tok_before") + F.col("occurrences") * (need - F.col("terms_before")))
                             .alias("covered"))
    out = attach_scalars(totals, picked.agg(F.first("terms_needed").alias("terms_needed"),
                                            F.first("covered").alias("covered")))
    return out.select(F.col("terms_total").cast("long"), F.col("tokens_total").cast("long"),
                      F.coalesce("terms_needed", F.lit(0)).cast("long").alias("terms_needed"),
                      F.try_divide(F.col("covered").cast("double"), F.col("tokens_total").cast("double"))
                      .alias("covered_share"))


def tfidf(df: DataFrame, doc: str, terms: str) -> DataFrame:
    """(doc, term, index, weight): count x (ln((1+N)/(1+df)) + 1), L2-normalised
    per document; index is the term's position in code-point order."""
    n_docs = df.agg(F.count(F.lit(1)).alias("__N"))
    tf = (df.select(doc, F.explode(terms).alias("term"))
          .groupBy(doc, "term").agg(F.count(F.lit(1)).alias("tf")))
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    vocab = assign_ids(dfreq, ["term"], "index")
    vocab = attach_scalars(vocab, n_docs).withColumn(
        "idf", F.log((1 + F.col("__N")) / (1 + F.col("df"))) + 1)
    raw = tf.join(vocab.select("term", "index", "idf"), "term") \
        .withColumn("raw", F.col("tf") * F.col("idf"))
    norms = raw.groupBy(doc).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, doc).select(doc, "term", F.col("index").cast("int"),
                                       (F.col("raw") / F.col("norm")).alias("weight"))
