"""Merkle manifest of a table: digests that prove each row's place in the whole.

Rows are the leaves of one tree per group, and the trees' roots are the leaves
of a last tree.  A block of 256 neighbouring nodes keeps a level as one string
of hex digests, all of the same width.  Substrings of 16 digests are hashed to
the parents, and what stands before and after a digest in its substring are the
siblings that a proof needs.  The top digests of the blocks are the next
round's nodes, so a round has 256 times fewer than the one before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from massmine.session import cut_lineage

FAN_OUT = 16
DIGEST = 64


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*fields: Column) -> Column:
    """The digest of a row: every field as its UTF-8 byte count, ``:`` and its value, or ``-`` if it is null."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, at: digest(at["left"], node, at["right"]))


def siblings(path: Column) -> Column:
    """All sibling digests of a path as one string, level by level, left to right."""
    return F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), "")


def _place(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Numbers the leaves of each tree from 0 and adds the tree's size: (tree, pos, n, digest, row).

    Ranges of the whole order are sorted apart, so a large tree is spread over many tasks.
    """
    keys = ["tree", *order, "digest"]
    # equal rows are told apart by where they were read, so that many of them don't meet in one range
    ranged = leaves.withColumn("read_at", F.monotonically_increasing_id()).repartitionByRange(*keys, "read_at")
    rows = cut_lineage(ranged.sortWithinPartitions(*keys, "read_at").select(
        "tree", "digest", "row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
             .select("tree", "part", "first", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"),
                     F.sum("size").over(Window.partitionBy("tree")).alias("n")))
    return rows.join(parts, ["tree", "part"]).select("tree", (F.col("at") - F.col("first") + F.col("start")).alias("pos"), "n", "digest", "row")


def _runs(level: Column) -> Column:
    """The level's substrings of up to 16 digests."""
    width = FAN_OUT * DIGEST
    return F.transform(F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int")),
                       lambda i: F.substring(level, i * width + 1, F.lit(width)))


def _beside(run: Column, i: Column) -> Column:
    """What stands before and after digest ``i`` of a run."""
    return F.struct(F.substring(run, F.lit(1), i * DIGEST).alias("left"),
                    F.substring(run, (i + 1) * DIGEST + 1, F.lit(FAN_OUT * DIGEST)).alias("right"))


def _climb(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Paths and roots of placed nodes: (tree, pos, digest, row, subroot, root, path).

    ``finish`` gets (tree, digest) with the root of every tree and returns
    (tree, subroot, root, path), the path from there on.
    """
    size = FAN_OUT * FAN_OUT
    blocks = (nodes.groupBy("tree", F.floor(F.col("pos") / size).alias("block"), "n")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "digest", "row"))).alias("nodes"))
              .withColumn("low", F.array_join("nodes.digest", ""))
              .withColumn("low_runs", _runs(F.col("low")))
              .withColumn("high", F.array_join(F.transform("low_runs", lambda run: digest(run)), ""))
              .withColumn("top", F.when(F.col("n") == 1, F.col("low")).when(F.col("n") <= FAN_OUT, F.col("high"))
                          .otherwise(digest(F.col("high")))))
    blocks = cut_lineage(blocks.drop("low"))
    if blocks.where(F.col("n") > size).isEmpty():
        above = finish(blocks.select("tree", F.col("top").alias("digest"))).withColumn("block", F.lit(0).cast("long"))
    else:
        tops = blocks.select("tree", F.col("block").alias("pos"), F.ceil(F.col("n") / size).alias("n"), F.col("top").alias("digest"),
                             F.lit(None).cast("int").alias("row"))
        above = _climb(tops, finish).select("tree", F.col("pos").alias("block"), "subroot", "root", "path")

    def steps(node: Column) -> Column:
        i = (node["pos"] % size).cast("int")
        low = _beside(F.element_at("low_runs", F.floor(i / FAN_OUT).cast("int") + 1), i % FAN_OUT)
        high = _beside(F.col("high"), F.floor(i / FAN_OUT).cast("int"))
        return F.slice(F.array(low, high), F.lit(1), F.when(F.col("n") == 1, 0).when(F.col("n") <= FAN_OUT, 1).otherwise(2))

    found = F.explode(F.transform("nodes", lambda node: F.struct(node.alias("node"), steps(node).alias("steps"))))
    return (blocks.join(above, ["tree", "block"]).select("tree", "subroot", "root", "path", "n", "high", "low_runs", found.alias("at"))
            .select("tree", "at.node.*", "subroot", "root", F.concat("at.steps", "path").alias("path")))


def _ends(roots: DataFrame) -> DataFrame:
    return roots.select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                        F.array().cast("array<struct<left:string,right:string>>").alias("path"))


def _join_trees(roots: DataFrame) -> DataFrame:
    """One more tree over the trees' roots, in the order of their names."""
    placed = _place(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.col("tree").alias("row")), ["name"])
    return _climb(placed, _ends).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), "root", "path")


def merkle_paths(rows: DataFrame, leaf: Column, group: str, order: str, keep: list[Column]) -> DataFrame:
    """Builds the manifest: the ``keep`` columns of every row with leaf, subroot, root and path.

    The leaves of each ``group`` ascend by ``order``, nulls first, and rows that
    tie by their digest; the groups' roots ascend by the group's name as UTF-8
    bytes, the null group first.  Sixteen neighbours at a time, and what is left
    over at the end, become one parent until a single node remains.  ``path``
    lists the siblings of each level as ``left`` and ``right`` strings;
    ``fold(leaf, path)`` gives the root.  Repeated rows are leaves of their own,
    and an empty table gives an empty manifest.
    """
    # a null group sorts before every name, as no name gives an empty key
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("key"), leaf.alias("digest"), F.struct(*keep).alias("row"))
    return _climb(_place(leaves, ["key"]), _join_trees).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")
