"""A Merkle manifest: one digest for a whole dataset, and for each row a proof
that it belongs to it.

Rows are ranked within their group, and the digits of the ranks are grouped away
one after another: each step hashes a run of sibling nodes and nests them in
their parent. Nesting stops at blocks of three digits, so no row holds more than
`fanout` cubed leaves however large a group is. The roots of the blocks are the
leaves of the tree above, which is rolled up in the same way. Proofs inside a
block come from exploding its nested nodes again, without a join; only the part
of the path above a block, one row for each block, is joined to it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import fold, read, write_shared
from tessera.operators.relational import assign_ids

#: Sibling nodes hashed into one parent.
FANOUT = 16

#: Digits of a rank that are nested in one block.
DIGITS = 3

PATH_TYPE = "array<struct<at:int,run:array<string>>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each `-` if null, else its UTF-8 length, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined_digest(hashes: Column) -> Column:
    """SHA-256 of digests laid end to end as hexadecimal text."""
    return F.sha2(F.array_join(hashes, ""), 256)


def siblings(path: Column) -> Column:
    """The digests beside a leaf's path, level by level from the leaf to the root."""
    beside = F.transform(path, lambda step: F.filter(step["run"], lambda _, i: i != step["at"]))
    return F.flatten(beside)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    def parent(node: Column, step: Column) -> Column:
        run, at = step["run"], step["at"]
        return joined_digest(F.concat(F.slice(run, 1, at), F.array(node), F.slice(run, at + 2, F.lit(FANOUT))))

    return F.aggregate(path, leaf, parent)


def _alone(first: Column) -> Column:
    """Whether a run is its whole level: ranks have no gaps, so that's a first run of one node."""
    return first & (F.size("kids") == 1)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Roll nodes (tree, rank, hash, row) up to one row for each tree and block: its hash and nested kids."""
    size = FANOUT ** DIGITS
    digits = [f"_d{i}" for i in range(DIGITS)]
    rank = F.col("rank")
    placed = nodes.select(
        "tree", F.expr(f"rank div {size}").alias("block"), "hash", "row",
        *[(F.floor(rank / F.lit(FANOUT ** i)) % FANOUT).cast("int").alias(d) for i, d in enumerate(digits)])
    # One shuffle serves all groupings below: each groups by the block and more.
    level, nested = placed.repartition("tree", "block"), "row"
    for i, digit in enumerate(digits):
        above = ["tree", "block", *digits[i + 1:]]
        first = F.lit(True)
        for name in above[1:]:
            first = first & (F.col(name) == 0)
        level = level.groupBy(*above).agg(F.sort_array(F.collect_list(F.struct(F.col(digit).alias("at"), "hash", F.col(nested).alias("under")))).alias("kids"))
        level = level.withColumn("hash", F.when(_alone(first), F.col("kids")[0]["hash"]).otherwise(joined_digest(F.col("kids.hash"))))
        nested = "kids"
    return level


def _unnest(blocks: DataFrame, *kept: str) -> DataFrame:
    """Nodes of blocks (tree, block, kids, path above the block): rank, row, and the whole path."""
    level = blocks.select("tree", F.col("block").alias("rank"), "path", "kids", *kept)
    for i in range(DIGITS):
        run = F.when(_alone(F.col("rank") == 0), F.lit(None)).otherwise(F.col("kids.hash"))
        level = level.select("tree", "rank", "path", *kept, run.alias("_run"), F.explode("kids").alias("_kid"))
        step = F.when(F.col("_run").isNull(), F.array().cast(PATH_TYPE)).otherwise(
            F.array(F.struct(F.col("_kid.at").alias("at"), F.col("_run").alias("run"))))
        level = level.select(
            "tree", (F.col("rank") * FANOUT + F.col("_kid.at")).alias("rank"), F.concat(step, F.col("path")).alias("path"),
            *kept, F.col("_kid.under").alias("row" if i == DIGITS - 1 else "kids"))
    return level


def _trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roll each tree up to its root.

    Returns the blocks (tree, block, kids), and for each the path from its root
    to the tree's: (tree, block, path, root).
    """
    blocks = write_shared(_blocks(nodes), "blocks")
    roots = blocks.select("tree", "block", "hash")
    if not (roots.agg(F.max("block")).first()[0] or 0):
        return blocks, roots.select("tree", "block", F.array().cast(PATH_TYPE).alias("path"), F.col("hash").alias("root"))
    upper, above = _trees(roots.select("tree", F.col("block").alias("rank"), "hash", F.lit(None).cast("int").alias("row")))
    paths = _unnest(upper.join(above, ["tree", "block"]), "root")
    return blocks, paths.select("tree", F.col("rank").alias("block"), "path", "root")


def seal(rows: DataFrame, leaf: str = "leaf", key: str = "doc_id", group: str = "source") -> DataFrame:
    """Build the manifest's tree over rows that carry their digest in the column `leaf`.

    Within a group, leaves ascend by key (ties by digest), and every 16
    consecutive nodes become one until one is left: the group's subroot. The
    subroots, by group (null first, then bytewise), become the root in the same
    way. Returns the rows with three more columns, which replace any of the same
    names: subroot, root, and path, the runs of sibling digests from the leaf to
    the root with the place of the row's own node in each. Null groups form one
    group, null keys come first, equal rows are leaves of their own, and no rows
    give no rows.
    """
    named = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                        F.col(key).alias("key"), F.col(leaf).alias("hash"), F.struct(*rows.columns).alias("row"))
    placed = assign_ids(write_shared(named, "leaves"), ["tree", "key", "hash"], "place")
    starts = placed.groupBy("tree").agg(F.min("place").alias("start"))
    leaves = placed.join(starts, "tree").select("tree", (F.col("place") - F.col("start")).alias("rank"), "hash", "row")
    blocks, inside = _trees(leaves)
    inside = write_shared(inside, "paths")

    subroots = inside.where("block = 0").select("tree", F.col("root").alias("hash"))
    ordered = assign_ids(subroots, ["tree"], "rank")
    groups, above = _trees(ordered.select(F.lit("").alias("tree"), "rank", "hash", F.col("tree").alias("row")))
    tops = _unnest(groups.join(above, ["tree", "block"]), "root").select(
        F.col("row").alias("tree"), F.col("path").alias("top"), F.col("root").alias("whole"))

    whole = inside.join(tops, "tree").select(
        "tree", "block", F.concat("path", "top").alias("path"), F.col("root").alias("subroot"), F.col("whole").alias("root"))
    found = _unnest(blocks.join(whole, ["tree", "block"]), "subroot", "root")
    others = [c for c in rows.columns if c not in ("path", "subroot", "root")]
    return found.select(*[F.col("row")[c].alias(c) for c in others], "subroot", "root", "path")


def sealed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digest, proof and root of every document, with a trial of the proofs.

    The trial lower-cases the text of every fifth document or so, by a hash of
    its id, and folds its new digest with the old proof: only documents that
    this leaves unchanged still lead to the root.
    """
    docs = read(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    changed = leaf_digest(*map(F.col, fields), F.translate("text", upper, lower))
    leaf = leaf_digest(*map(F.col, fields), F.col("text"))
    tried = F.col("doc_id").isNotNull() & (fold("doc_id", 5) == 0)
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(tried, changed).alias("changed"))
    found = seal(rows).withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", joined_digest(siblings(F.col("path"))).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
