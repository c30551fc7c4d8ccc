"""A Merkle manifest of a table: one root digest that vouches for every row.

The rows of a group are the leaves of the group's tree, and the groups' roots
are the leaves of the last tree. Neighbouring leaves are gathered in aligned
blocks, which never straddle a node of the level above them. A block keeps each
of its levels as one string of digests of equal width, so parents are hashes of
fixed-width substrings, and what stands on both sides of a digest within its run
are its siblings. The blocks' own digests are the leaves of the next, much
smaller round, until each tree is one digest. No task holds more than one block,
however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.llm.common import stored

#: Neighbouring nodes that share a parent, and levels of a tree within one block.
FANOUT, DEPTH = 3, 5
BLOCK = FANOUT**DEPTH

#: Characters of a digest, and of the digests under one parent.
DIGEST = 64
RUN = FANOUT * DIGEST

PROOF = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values as text, each with its length in bytes
    before it (`-` for null), so that no two different rows hash the same text."""
    values = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to. It equals the manifest's
    root only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a leaf, from the lowest level to the highest."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _numbered(nodes: DataFrame) -> DataFrame:
    """Nodes (`tree`, `key`, `digest`, `row`) with their place in the tree by key,
    `at`, from 0, and the tree's size, `total`.

    Rows are sorted over sampled ranges, so a large tree spreads over many
    partitions; one count for each partition and tree tells where it goes on."""
    order = ["tree", "key", "digest"]
    in_order = nodes.repartitionByRange(*order).sortWithinPartitions(*order).drop("key")
    placed = stored(in_order.withColumn("place", F.monotonically_increasing_id()), "merkle-order")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    stretches = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = stretches.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    placed = placed.join(stored(starts, "merkle-starts"), ["tree", "part"])
    return placed.select("tree", (F.col("place") + F.col("shift")).alias("at"), "total", "digest", "row")


def _parents(level: Column) -> Column:
    """The level above: a digest for every run of digests."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * RUN + 1, F.lit(RUN)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Numbered nodes in aligned blocks, with all levels up to the block's own digest."""
    block = F.floor(F.col("at") / BLOCK).alias("at")
    inner = F.struct((F.col("at") % BLOCK).alias("at"), "digest", "row")
    gathered = nodes.groupBy("tree", block, "total").agg(F.sort_array(F.collect_list(inner)).alias("nodes"))
    height = sum(((F.col("total") > FANOUT**k).cast("int") for k in range(DEPTH)), F.lit(0))
    lowest = F.array(F.array_join("nodes.digest", "")).cast("array<string>")
    levels = F.aggregate(F.array_repeat(F.lit(0), height), lowest, lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))
    return gathered.select("tree", "at", F.ceil(F.col("total") / BLOCK).alias("total"), "nodes", levels.alias("levels"))


def _beside(at: Column, levels: Column) -> Column:
    """The siblings of a block's node on each level below the block's own digest."""

    def siblings(level: Column, k: Column) -> Column:
        node = F.floor(at / F.pow(F.lit(FANOUT), k)).cast("int")
        run = F.substring(level, F.floor(node / FANOUT).cast("int") * RUN + 1, F.lit(RUN))
        own = node % FANOUT * DIGEST
        return F.struct(F.substring(run, F.lit(1), own).alias("left"), F.substring(run, own + DIGEST + 1, F.lit(RUN)).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), siblings).cast(PROOF)


def _proofs(nodes: DataFrame, last: bool = False) -> DataFrame:
    """(`row`, `digest`, `proof`, `subroot`, `root`) of numbered nodes. Unless
    they are of the `last` tree, their trees' roots are the leaves of that one."""
    blocks = stored(_blocks(nodes), "merkle-blocks")
    heads = blocks.select("tree", "at", "total", F.element_at("levels", -1).alias("digest"), F.struct("tree", "at").alias("row"))
    if not heads.where("total > 1").isEmpty():
        above = _proofs(heads, last)
    elif last:
        above = heads.select("row", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    else:
        roots = heads.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", "row")
        above = _proofs(_numbered(roots), last=True).withColumn("subroot", F.col("digest"))
    above = above.select(F.col("row.tree"), F.col("row.at"), F.col("proof").alias("above"), "subroot", "root")
    members = blocks.join(above, ["tree", "at"]).select(F.explode("nodes").alias("node"), "levels", "above", "subroot", "root")
    proof = F.concat(_beside(F.col("node.at"), F.col("levels")), F.col("above"))
    return members.select("node.row", "node.digest", proof.alias("proof"), "subroot", "root")


def manifest(
    rows: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group_column: str = "source",
    order_column: str = "doc_id",
    carry: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """The leaf of every row, the roots above it and the siblings that prove it.

    Returns one row per input row: `row` (a struct of the `carry` columns),
    `leaf` (`row_digest` of `columns`), `subroot` (of its group), `root` (of all)
    and `proof`, the digests left and right of its path on each level. Every
    `FANOUT` neighbours have one parent, as has a shorter last run; a single
    leaf is its tree's root. Groups follow one another by their value as bytes,
    rows by the order column, nulls first in both; rows that repeat its value by
    their leaf. An empty table gives no rows."""
    leaves = rows.select(
        F.struct(F.col(group_column).alias("value")).alias("tree"),
        F.col(order_column).alias("key"),
        row_digest(*[F.col(c) for c in columns]).alias("digest"),
        F.struct(*carry).alias("row"),
    )
    found = _proofs(_numbered(stored(leaves, "merkle-leaves")))
    return found.select("row", F.col("digest").alias("leaf"), "subroot", "root", "proof")
