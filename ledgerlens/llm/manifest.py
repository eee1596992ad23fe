"""A manifest of a table: one root digest that changes with any row, and a proof for each row.

The rows of a group, in order, are the leaves of a hash tree: every ``ARITY``
consecutive nodes make a parent until one node is left. Only every
``LEVELS_APART``-th level is stored. The levels between are hashed again from the
stored nodes below them, one aligned block at a time, whenever a proof needs
them, and are not kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

ARITY = 16
LEVELS_APART = 2
BLOCK = ARITY ** LEVELS_APART


def digest_of(*columns: str) -> Column:
    """Hash of a row: each value as its number of bytes, ``:`` and its text, or ``-`` for null."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


@dataclass(frozen=True)
class HashTrees:
    """One hash tree for each value of ``tree``.

    ``levels`` are the stored levels, leaves first, each with the rows ``tree, size,
    block, nodes``: ``size`` counts the tree's leaves, and ``nodes`` are up to
    ``BLOCK`` consecutive ones, each with its ``place`` and ``digest``.
    """

    levels: tuple[DataFrame, ...]
    roots: DataFrame


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's ``place`` in its tree, from 0, and the tree's ``size``.

    Rows are spread by range over all tasks, so a tree of any size is numbered in
    parallel from the number of its rows in each range.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    # Finding the ranges reads the leaves once more; stored, they aren't hashed again.
    leaves = stored(leaves, "manifest-digests")
    ordered = stored(
        leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()),
        "manifest-leaves").withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return ordered.alias("l").join(
        parts.alias("p"), F.col("l.tree").eqNullSafe(F.col("p.tree")) & (F.col("l.part") == F.col("p.part")),
    ).select("l.*", "size", (F.col("row") + F.col("shift")).alias("place"))


def _parents(digests: str, level: int) -> Column:
    """Nodes above an aligned run of nodes at ``level``; a tree's last node stays as it is."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / ARITY).cast("int"))
    parent = F.transform(runs, lambda r: F.sha2(F.array_join(F.slice(digests, r * ARITY + 1, F.lit(ARITY)), ""), 256))
    return F.when(F.col("size") > ARITY ** level, parent).otherwise(F.col(digests))


def _with_digests(blocks: DataFrame, level: int, up: int) -> DataFrame:
    """Add ``digests``: the nodes ``up`` levels above the ``nodes``, which are at ``level``."""
    blocks = blocks.withColumn("digests", F.transform("nodes", lambda n: n["digest"]))
    for step in range(up):
        blocks = blocks.withColumn("digests", _parents("digests", level + step))
    return blocks


def build_trees(leaves: DataFrame, order: Sequence[str]) -> HashTrees:
    """Trees over ``leaves(tree, digest, ...)``, each in ascending ``order``, nulls first.

    Further columns stay with their leaf. Rows that are equal in ``order`` should be
    equal in everything, or their places are open.
    """
    kept = [c for c in leaves.columns if c != "tree"]
    nodes = _placed(leaves, order).select("tree", "size", F.struct("place", *kept).alias("node"))
    levels: list[DataFrame] = []
    while True:
        block = F.floor(F.col("node.place") / BLOCK).alias("block")
        blocks = stored(nodes.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list("node")).alias("nodes")),
                        "manifest-level")
        levels.append(blocks)
        tops = _with_digests(blocks, LEVELS_APART * (len(levels) - 1), LEVELS_APART)
        if (blocks.agg(F.max("size")).first()[0] or 0) <= BLOCK ** len(levels):
            return HashTrees(tuple(levels), tops.select("tree", F.col("digests")[0].alias("root")))
        nodes = tops.select("tree", "size", F.struct(F.col("block").alias("place"), F.col("digests")[0].alias("digest")).alias("node"))


def _open_blocks(blocks: DataFrame, level: int) -> DataFrame:
    """One row for each of the ``nodes`` at ``level``, its siblings on the way up put before the block's ``path``."""
    for up in reversed(range(LEVELS_APART)):
        width = ARITY ** up
        children = F.transform(F.sequence(F.lit(0), F.size("digests") - 1), lambda i: F.slice("nodes", i * width + 1, F.lit(width)))
        opened = _with_digests(blocks, level, up).select(
            "tree", "size", "about", "path", "digests", F.posexplode(children).alias("turn", "nodes"))
        siblings = F.struct(
            F.array_join(F.slice("digests", F.lit(1), F.col("turn")), "").alias("before"),
            F.array_join(F.slice("digests", F.col("turn") + 2, F.lit(ARITY)), "").alias("after"))
        path = F.when(F.col("size") > ARITY ** (level + up), F.concat(F.array(siblings), "path")).otherwise(F.col("path"))
        blocks = opened.select("tree", "size", "about", path.alias("path"), "nodes")
    return blocks.select("tree", "about", "path", F.col("nodes")[0].alias("node"))


def prove(trees: HashTrees, tops: DataFrame) -> DataFrame:
    """``tree, about, path, node`` for every leaf of the trees named in ``tops(tree, about, path)``.

    ``path`` holds the siblings of each level from the leaf up, as joined digests
    ``before`` and ``after`` it; it ends with the path given for the tree's root.
    """
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for i in reversed(range(len(trees.levels))):
        found = trees.levels[i].alias("b").join(
            above.alias("a"), F.col("b.tree").eqNullSafe(F.col("a.tree")) & (F.col("b.block") == F.col("a.block")),
        ).select("b.tree", "size", "nodes", "about", "path")
        leaves = _open_blocks(found, i * LEVELS_APART)
        above = leaves.select("tree", "about", "path", F.col("node.place").alias("block"))
    return leaves


def prove_rows(rows: DataFrame) -> DataFrame:
    """Proofs of all ``rows(tree, id, digest, ...)`` under one root over all trees.

    Returns ``tree, leaf, subroot, root, path``; ``leaf`` is a struct of the row's
    columns and its place. Leaves ascend by id, those of one id by digest, and trees
    by their name, nulls first. No rows give no rows.
    """
    groups = build_trees(rows, ["id", "digest"])
    top = build_trees(groups.roots.select(F.lit(0).alias("tree"), F.col("tree").alias("id"), F.col("root").alias("digest")), ["id"])
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    subroots = prove(top, top.roots.select("tree", F.col("root").alias("about"), no_path.alias("path")))
    about = F.struct(F.col("node.digest").alias("subroot"), F.col("about").alias("root"))
    proofs = prove(groups, stored(subroots.select(F.col("node.id").alias("tree"), about.alias("about"), "path"), "manifest-tops"))
    return proofs.select("tree", F.col("node").alias("leaf"), "about.subroot", "about.root", "path")


def fold_up(leaf: Column, path: str) -> Column:
    """The root that ``leaf`` and the siblings in ``path`` lead to."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def siblings_text(path: str) -> Column:
    """All siblings of a proof, joined from the leaf up and left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")
