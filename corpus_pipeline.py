"""From raw documents to packed training sequences: keep good text, one document
of each near-duplicate group and the first copy of each passage, drop what
repeats the benchmark, and pack the rest.

Each stage is a function of (spark, docs, folder of tables) and takes what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, packing, passages, quality, simhash
from tessera.llm.shared import read, write_shared


def identified(docs: DataFrame) -> DataFrame:
    """Each document as `doc`, with its text and what tells it apart: id and hash of the text.

    The document's columns can't clash with an operator's there. A null id is equal to another within `row`.
    """
    # Joins and grouping share a shuffle only if both sides have the same type, nullable fields included.
    kind = f"struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},text_hash:bigint>"
    row = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))).cast(kind)
    return docs.select(row.alias("row"), "text", F.struct(*docs.columns).alias("doc"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are judged like texts that say nothing; repeated rows all stay or all go.
    """
    known = docs.select("doc_id", "text", F.struct(*docs.columns).alias("doc"))
    return quality.with_quality(known, folder).where("score >= 0.5").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    A null id is the smallest. Rows that share an id but not their text are documents of their own;
    of rows that share both, one stays. Texts without words are one group.
    """
    rows = identified(docs)
    groups = simhash.near_duplicates(rows, key="row")
    kept = groups.where(F.col("row") == F.col("component_id")).select("row")
    return rows.select("row", "doc").join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def keep_first_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that repeat earlier text; documents left empty go.

    A character that a cut splits goes too. Null ids come first, and of rows that share id and text one stays.
    """
    cut = passages.remove_repeats(docs.select("doc_id", "text"))
    cut = cut.select(F.struct("doc_id", "text_hash").alias("row"), F.col("kept").cast("string").alias("kept")).dropDuplicates(["row"])
    others = identified(docs).select("row", F.col("doc").dropFields("text").alias("doc")).dropDuplicates(["row"])
    text = F.coalesce(F.expr("try_validate_utf8(kept)"), F.replace(F.make_valid_utf8("kept"), F.lit("\ufffd"), F.lit("")))
    whole = cut.join(others, "row").select("doc", text.alias("text")).where("text <> ''")
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return whole.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold too much of the benchmark's text.

    Null and empty texts stay, and rows that share an id are judged by their own text.
    """
    rows = identified(docs)
    found = decontamination.overlaps(rows, read(spark, folder, "benchmark", "item_id", "text"), key="row")
    return rows.select("row", "doc").join(found.where(decontamination.contaminated()).select("row"), "row", "left_anti").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return packing.pack(docs, packing.default_ranks())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", keep_first_passages),
    ("benchmark", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each writing its result to shared storage."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = write_shared(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
