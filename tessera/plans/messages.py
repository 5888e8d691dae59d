"""Message text preparation: rejoin spilled fields, standardise, lemmatise,
drop stop words, and derive corpus statistics, TF-IDF weights and id
sequences for the spam models."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tessera.functions.text import (drop_tokens, joined_text, map_tokens, standardize, tokens,
                                    word_terms)
from tessera.operators.relational import attach_scalars, value_counts
from tessera.operators.splits import split_exact
from tessera.operators.text import coverage, term_counts, tfidf
from tessera.session import output_path
from tessera.sources.readers import read_table
from tessera.sources.writers import write_table

TEXT_PARTS = ["v2", "unnamed_2", "unnamed_3", "unnamed_4"]
MAX_CHARS = 115
SEQUENCE_LENGTH = 115
MAX_IDS = 10_000
SEED = 42
# Lexicons are lookup tables inlined into expressions; refuse unbounded ones.
MAX_LEXICON_ENTRIES = 50_000


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


class Lexicon:
    """Emoticons (ordered), lemmas, contractions and stop words from the lexicon table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        lex = read_table(spark, data_dir, "lexicon")
        n = lex.count()
        if n > MAX_LEXICON_ENTRIES:
            raise ValueError(f"lexicon has {n} entries, more than {MAX_LEXICON_ENTRIES}")
        rows = lex.orderBy("entry_id").collect()
        self.emoticons = [(r.term, r.replacement) for r in rows if r.kind == "emoticon"]
        # a NULL replacement leaves the token as it is; a later entry wins
        self.lemmas = {r.term: r.replacement for r in rows
                       if r.kind == "lemma" and r.replacement is not None}
        self.contractions = {r.term: r.replacement for r in rows
                             if r.kind == "contraction" and r.replacement is not None}
        self.stopwords = [r.term for r in rows if r.kind == "stopword"]


def standardized(df: DataFrame, lex: Lexicon) -> DataFrame:
    """msg_id, label and the standardised joined text."""
    return df.select("msg_id", F.col("v1").alias("label"),
                     standardize(joined_text(TEXT_PARTS), lex.emoticons).alias("std_text"))


def clean_corpus(df: DataFrame, lex: Lexicon, max_chars: int = MAX_CHARS) -> DataFrame:
    """msg_id, label, clean_text: lemmatised, stop words dropped, cut to max_chars."""
    std = standardized(df, lex)
    toks = drop_tokens(map_tokens(tokens(F.col("std_text")), lex.lemmas), lex.stopwords)
    clean = F.substring(F.array_join(toks, " "), 1, max_chars)
    return std.select("msg_id", "label", clean.alias("clean_text"))


def message_cleaning(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the clean labelled corpus (replacing earlier output) and return it."""
    target = output or output_path(spark, "messages_clean")
    corpus = clean_corpus(load_messages(spark, data_dir), Lexicon(spark, data_dir))
    write_table(corpus, target)
    return spark.read.parquet(target)


def message_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and share per label (spam, ham; NULL included)."""
    df = load_messages(spark, data_dir).select(F.col("v1").alias("label"))
    return value_counts(df, ["label"], "messages", "pct")


def message_length_budget(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Longest, mean and floor of the 95th-percentile length of standardised texts."""
    std = standardized(load_messages(spark, data_dir), Lexicon(spark, data_dir))
    length = F.char_length("std_text")
    return std.agg(F.count(F.lit(1)).alias("messages"), F.max(length).cast("int").alias("max_length"),
                   F.avg(length).alias("mean_length"),
                   F.floor(F.percentile(length, F.lit(q))).cast("int").alias("p95_length"))


def _std_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    std = standardized(load_messages(spark, data_dir), Lexicon(spark, data_dir))
    return std.select("msg_id", tokens(F.col("std_text")).alias("toks"))


def message_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and messages per token of the standardised texts."""
    return term_counts(_std_tokens(spark, data_dir), "msg_id", "toks")


def vocabulary_coverage(spark: SparkSession, data_dir: str, share: float = 0.95) -> DataFrame:
    """Fewest most-frequent terms covering 95% of token occurrences."""
    return coverage(message_term_counts(spark, data_dir), share)


def message_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse, L2-normalised TF-IDF weights of every cleaned message."""
    corpus = clean_corpus(load_messages(spark, data_dir), Lexicon(spark, data_dir))
    return tfidf(corpus.select("msg_id", word_terms(F.col("clean_text")).alias("terms")), "msg_id", "terms")


def message_stratified_split(spark: SparkSession, data_dir: str, test: float = 0.2) -> DataFrame:
    """Holdout by md5('42:id') rank within each label: ceil(0.2 n) test per label."""
    df = load_messages(spark, data_dir).select("msg_id", "v1")
    return split_exact(df, "msg_id", test, SEED, by=["v1"]).select("msg_id", "split")


def encode_sequences(corpus: DataFrame, train_ids: DataFrame, max_ids: int = MAX_IDS,
                     length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Frequency-ranked ids fitted on training texts (0 pad, 1 unknown),
    applied to every text, cut or right-padded to `length`.

    The vocabulary has at most max_ids - 2 terms (a proven bound), so it is
    folded into a one-row map and broadcast; messages are never shuffled.
    """
    toks = corpus.select("msg_id", tokens(F.col("clean_text")).alias("toks"))
    train = toks.join(train_ids, "msg_id", "left_semi")
    counts = train.select(F.explode("toks").alias("term")).groupBy("term").count()
    top = counts.orderBy(F.col("count").desc(), F.col("term")).limit(max_ids - 2)
    # at most max_ids - 2 rows: numbering them in one window is bounded
    ranked = top.select("term", F.row_number().over(
        Window.orderBy(F.col("count").desc(), "term")).alias("r"))
    vocab = ranked.agg(F.map_from_entries(F.collect_list(
        F.struct("term", (F.col("r") + 1).cast("int")))).alias("__vocab"))
    probe = attach_scalars(toks, vocab)
    ids = F.transform(F.slice("toks", 1, length),
                      lambda t: F.coalesce(F.try_element_at(F.col("__vocab"), t), F.lit(1)))
    padded = F.concat(ids, F.array_repeat(F.lit(0), F.greatest(F.lit(0), F.lit(length) - F.size(ids))))
    return probe.select("msg_id", padded.cast("array<int>").alias("ids"))


def message_sequence_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length id sequences over a vocabulary fitted on training messages."""
    msgs = load_messages(spark, data_dir)
    corpus = clean_corpus(msgs, Lexicon(spark, data_dir))
    split = split_exact(msgs.select("msg_id", "v1"), "msg_id", 0.2, SEED, by=["v1"])
    return encode_sequences(corpus, split.where("split = 'train'").select("msg_id"))


def scrub(text: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """Remove links; then every symbol outside letters, digits, whitespace and
    . , ! ? / : ; " '; then digits too."""
    no_links = F.regexp_replace(text, r"(?U)https?:\S*", "")
    no_symbols = F.regexp_replace(no_links, r"""(?U)[^A-Za-z0-9\s.,!?/:;"']""", "")
    no_digits = F.regexp_replace(no_symbols, "[0-9]", "")
    return no_links, no_symbols, no_digits


def message_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three optional scrubbing passes over the joined message text."""
    df = load_messages(spark, data_dir)
    text = F.when(F.col("v2").isNotNull(), joined_text(TEXT_PARTS))
    a, b, c = scrub(text)
    return df.select("msg_id", a.alias("no_links"), b.alias("no_symbols"), c.alias("no_digits"))


@pandas_udf(StringType())
def fold_to_ascii(text: pd.Series) -> pd.Series:
    """NFKD decomposition, then drop every non-ASCII code point."""
    return text.map(lambda s: None if s is None else
                    unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii"))


def message_accent_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-ASCII fold of message text (Arrow-batched; Spark has no NFKD)."""
    return load_messages(spark, data_dir).select("msg_id", fold_to_ascii(F.col("v2")).alias("folded"))


def message_contraction_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand contractions word by word (case-insensitive match)."""
    lex = Lexicon(spark, data_dir)
    df = load_messages(spark, data_dir)
    expanded = F.array_join(map_tokens(tokens(F.col("v2")), lex.contractions, lower_key=True), " ")
    return df.select("msg_id", F.when(F.col("v2").isNotNull(), expanded).alias("expanded"))


def message_lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each standardised token by its lemma."""
    lex = Lexicon(spark, data_dir)
    std = standardized(load_messages(spark, data_dir), lex)
    return std.select("msg_id", F.array_join(map_tokens(tokens(F.col("std_text")), lex.lemmas), " ")
                      .alias("lemmatized"))


# DuckDB SQL stating what the jobs return (tables as views under their names).
MESSAGE_LABEL_SHARES_SQL = """
SELECT v1 AS label, COUNT(*) AS messages, 100.0 * COUNT(*) / (SELECT COUNT(*) FROM messages) AS pct
FROM messages GROUP BY v1
"""

MESSAGE_STRATIFIED_SPLIT_SQL = """
SELECT msg_id, CASE WHEN row_number() OVER (PARTITION BY v1 ORDER BY
         ('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT, msg_id)
       <= ceil(0.2 * COUNT(*) OVER (PARTITION BY v1)) THEN 'test' ELSE 'train' END AS split
FROM messages
"""

MESSAGE_SCRUB_SQL = """
WITH t AS (SELECT msg_id, CASE WHEN v2 IS NOT NULL THEN concat_ws(' ', v2, unnamed_2, unnamed_3, unnamed_4) END AS x
           FROM messages),
a AS (SELECT msg_id, regexp_replace(x, 'https?:[^\\t\\n\\x0B\\f\\r \\x{85}\\pZ]*', '', 'g') AS no_links FROM t),
b AS (SELECT msg_id, no_links,
             regexp_replace(no_links, '[^A-Za-z0-9\\t\\n\\x0B\\f\\r \\x{85}\\pZ.,!?/:;"'']', '', 'g') AS no_symbols FROM a)
SELECT msg_id, no_links, no_symbols, regexp_replace(no_symbols, '[0-9]', '', 'g') AS no_digits FROM b
"""
