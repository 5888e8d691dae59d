"""Line-first cleaning: judge each line by simple rules, drop the lines that
fail, and reject documents that lose too much of their text that way.

All of it is DataFrame expressions over whole texts, without a shuffle.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import read

#: What stands between words, and what doesn't.
BLANK_RUN = r"[ \t-\r]+"
WORD_CHARACTER = r"[^ \t-\r]"
#: Characters that mark-up, tables and junk are full of.
SYMBOLS = "#*$%&|<>"
#: Marks that are rare in running text.
LOUD = SYMBOLS + "!~^{}[]\\"
#: What separates the entries of a menu.
MENU = "|»›•·"
#: Any loud mark or menu separator.
MARKED = "[" + re.escape(LOUD + MENU) + "]"
#: Phrases of page furniture and notices.
BOILERPLATE = (
    r"(?i)\b(cookie policy|privacy policy|terms of (use|service)|all rights reserved|licensed under|"
    r"released under|click here|read more|sign up|log in|subscribe to|skip to content|enable javascript)\b")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of `text` are among `characters`."""
    rest = reduce(lambda left, c: F.replace(left, F.lit(c), F.lit("")), characters, text)
    return F.char_length(text) - F.char_length(rest)


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, BLANK_RUN), lambda w: w != "")


def bind(value: Column, use) -> Column:
    """`use(value)` with `value` computed once, however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, span: int = 3) -> Column:
    """Words inside any run of `span` words that occurs twice or more in `words`."""

    def covered(places: Column) -> Column:
        following = F.concat(F.slice(places, 2, F.size(places)), F.array(F.element_at(places, -1) + span))
        gaps = F.zip_with(places, following, lambda a, b: F.least(b - a, F.lit(span)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def places(ordered: Column) -> Column:
        n = F.size(ordered)
        same = F.zip_with(F.slice(ordered, 1, n - 1), F.slice(ordered, 2, n - 1),
                          lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])))
        return F.array_sort(F.array_distinct(F.flatten(F.filter(same, F.isnotnull))))

    def of_runs(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            bind(bind(ordered, places), covered))

    def of_words(w: Column) -> Column:
        runs = F.transform(w, lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, span)]))
        return F.when(F.size(w) > span, bind(F.slice(runs, 1, F.size(w) - span + 1), of_runs)).otherwise(0)

    return bind(words, of_words)


def line_passes(line: Column) -> Column:
    """Whether a line reads like running text.

    It fails if it holds more than one loud mark for every three words
    (punctuation), separates entries like a menu (navigation), or holds a phrase
    of page furniture or notices (boilerplate). Blank lines pass.
    """
    words = count_of(F.trim(line), " ") + 1
    punctuation = count_of(line, LOUD) * 3 > words
    navigation = count_of(line, MENU) * 4 > words
    return ~(punctuation | navigation | line.rlike(BOILERPLATE))


def text_counts(text: Column) -> dict[str, Column]:
    """Counts over one whole text: n_words, word_chars (code points in words),
    n_symbols, n_dup_lines (lines equal to an earlier one) and n_repeat_words.

    Null has no words. Runs of words are compared by 64-bit hashes within a text.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    of_words = bind(words_of(text), lambda words: F.struct(
        F.size(words).alias("n"), F.char_length(F.array_join(words, "")).alias("chars"), repeated_words(words).alias("repeated")))
    counts = {
        "n_words": of_words["n"],
        "word_chars": of_words["chars"],
        "n_symbols": count_of(text, SYMBOLS),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": of_words["repeated"],
    }
    return {name: count.cast("long").alias(name) for name, count in counts.items()}


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.5) -> DataFrame:
    """Add to every document `cleaned` (the lines that pass), `lost_chars` and
    `accepted`: false if the failed lines hold more than `max_lost` of the text.

    Null and empty texts give '', lose nothing and are accepted. Repeated rows
    are judged alike, and columns that already have these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # Most texts hold nothing that a line could fail for.
    suspect = body.rlike(MARKED) | body.rlike(BOILERPLATE)
    passing = F.array_join(F.filter(F.split(body, "\n"), line_passes), "\n")
    cleaned = docs.withColumn("cleaned", F.when(suspect, passing).otherwise(body))
    # Line breaks that go with a dropped line count as lost too.
    lost = F.char_length(body) - F.char_length("cleaned")
    return cleaned.withColumn("lost_chars", lost).withColumn("accepted", F.col("lost_chars") <= F.char_length(body) * max_lost)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document: short and repetitive ones fail, then those whose lines do."""
    judged = clean_lines(read(spark, folder, "documents", "doc_id", "text"))
    judged = judged.select("doc_id", *text_counts(F.col("text")).values(), "accepted")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("accepted")).drop("accepted"))
