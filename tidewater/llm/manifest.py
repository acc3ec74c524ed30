"""A manifest of a data set as Merkle trees: one digest for all rows, and a short proof for each row.

Each group of rows is a tree: its leaves are the rows' digests in order, and every two neighbours
give a node of the next level, until one is left. The groups' roots are the leaves of a last tree.

Only every few levels are written. A block of a written level holds the nodes under one node of the
next written level. To prove its rows, the levels between are computed again from the block, give
each node its sibling, and are dropped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.vectors import sequential_index

from .common import sized, stored

#: Levels from one written level to the next: a block has up to two to this power nodes.
LEVELS = 7


class Manifest(NamedTuple):
    """Blocks of each written level, lowest first, and the trees with their ``subroot``; ``top`` has the tree of subroots."""

    levels: list[DataFrame]
    trees: DataFrame
    top: Manifest | None


def row_digest(*values: Column) -> Column:
    """SHA-256 of values in a row, each as its number of bytes, a colon and the value as text; null is a minus sign."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _parents(nodes: Column) -> Column:
    """The next level of a tree over the digests ``nodes``."""
    last = ((F.size(nodes) - 1) / 2).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(
        F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))


def _with_levels(nodes: Column, steps: Column, finish) -> Column:
    """``finish`` of the array of levels that begins with ``nodes`` and has ``steps`` more."""
    turns = F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), steps)
    return F.aggregate(turns, F.array(nodes), lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))), finish)


def _blocks(nodes: DataFrame, trees: DataFrame, level: int, carried: list[str]) -> DataFrame:
    """Nodes (``tree``, ``pos``, ``digest`` and ``carried``) in blocks, with the ``steps`` from them to the next written level."""
    grouped = nodes.groupBy("tree", F.expr(f"pos div {1 << LEVELS}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "digest", *carried))).alias("nodes"))
    left = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.col("height") - level)).cast("int")
    return grouped.join(sized(trees.select("tree", "height")), "tree").select("tree", "block", "nodes", left.alias("steps"))


def _grow(leaves: DataFrame, trees: DataFrame, carried: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """The written levels over ``leaves``, and ``trees`` with the digest that is left of each."""
    height = trees.agg(F.max("height")).first()[0] or 0
    levels, nodes = [], leaves
    for level in range(0, max(height, 1), LEVELS):
        levels.append(stored(_blocks(nodes, trees, level, [] if level else carried), f"manifest-level-{level}"))
        root = _with_levels(F.col("nodes.digest"), F.col("steps"), lambda found: F.get(F.element_at(found, -1), F.lit(0)))
        nodes = levels[-1].select("tree", F.col("block").alias("pos"), root.alias("digest"))
    return levels, stored(trees.join(nodes.select("tree", F.col("digest").alias("subroot")), "tree"), "manifest-roots")


def build(rows: DataFrame, group: str, order: list[str], carried: list[str] | None = None) -> Manifest:
    """Build the trees over ``rows``, which have their digest in ``leaf``, one tree for each value of ``group``.

    Leaves ascend by ``order``, nulls first, equal ones by their digests; trees ascend by
    ``group``, a null value being one of them. ``carried`` columns stay with their leaves.
    An empty table gives a manifest without trees.
    """
    kept = [*(carried or []), "leaf"]
    named = rows.select(F.col(group).alias("_group"), *(F.col(c).alias(f"_by{i}") for i, c in enumerate(order)), *kept)
    by = ["_group", *(f"_by{i}" for i in range(len(order))), "leaf"]
    digests = stored(named, "manifest-digests")  # numbering reads its rows twice, and these are much smaller than texts
    placed = stored(sequential_index(digests, by, "_at").select("_group", "_at", *kept), "manifest-rows")
    # the place of a tree's first leaf tells the tree, in the same order
    trees = placed.groupBy("_group").agg(F.min("_at").alias("tree"), F.count(F.lit(1)).alias("n"))
    height = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    trees = stored(trees.withColumn("height", height), "manifest-trees")
    leaves = placed.join(sized(trees.select(F.col("_group").alias("_tree"), "tree")), F.expr("_group <=> _tree")).select(
        "tree", (F.col("_at") - F.col("tree")).alias("pos"), F.col("leaf").alias("digest"), *(carried or []))
    levels, rooted = _grow(leaves, trees, carried or [])
    if group == "_all":
        return Manifest(levels, rooted, None)
    top = build(rooted.select(F.lit(0).alias("_all"), F.col("tree").alias("subtree"), F.col("subroot").alias("leaf")), "_all", ["subtree"], ["subtree"])
    return Manifest(levels, rooted, top)


def _block_proofs(carried: list[str]) -> Column:
    """For a block with the siblings ``above`` it: each node's place, digest, ``carried`` columns and siblings up to the root."""
    turns = F.slice(F.sequence(F.lit(0), F.lit(LEVELS - 1)), F.lit(1), F.col("steps"))

    def prove_all(levels):
        def prove_one(node, place):
            beside = F.transform(turns, lambda up: F.get(F.get(levels, up), F.call_function("shiftright", place, up).bitwiseXOR(F.lit(1))))
            return F.struct(node["pos"].alias("pos"), node["digest"].alias("leaf"), *(node[c].alias(c) for c in carried),
                            F.concat(beside, F.col("above")).alias("siblings"))

        return F.transform("nodes", prove_one)

    return _with_levels(F.col("nodes.digest"), F.col("steps"), prove_all)


def prove(manifest: Manifest, carried: list[str] | None = None) -> DataFrame:
    """For each leaf ``tree``, ``pos``, ``leaf``, its ``carried`` columns, and ``siblings`` from its level up to the tree's root.

    A node without a sibling, the last of an odd number, has null there.
    """
    above = None
    for number, blocks in reversed(list(enumerate(manifest.levels))):
        if above is None:
            blocks = blocks.withColumn("above", F.expr("CAST(array() AS array<string>)"))
        else:
            blocks = blocks.join(above.select("tree", F.col("pos").alias("block"), F.col("siblings").alias("above")), ["tree", "block"])
        above = blocks.select("tree", F.inline(_block_proofs([] if number else carried or [])))
    return above


def fold(leaf: Column, pos: Column, siblings: Column) -> Column:
    """The root that ``leaf`` at place ``pos`` gives with its ``siblings``."""
    def up(node, sibling):
        pair = F.when(node["pos"] % 2 == 1, F.concat(sibling, node["digest"])).otherwise(
            F.concat(node["digest"], F.coalesce(sibling, F.lit(""))))
        return F.struct(F.sha2(pair, 256).alias("digest"), F.shiftright(node["pos"], 1).alias("pos"))

    start = F.struct(leaf.alias("digest"), pos.cast("long").alias("pos"))
    return F.aggregate(siblings, start, up, lambda node: node["digest"])


def verify(manifest: Manifest, found: str, carried: list[str]) -> DataFrame:
    """Fold the digest ``found`` of what is now in each row, one of the ``carried`` columns, with the row's proof.

    Returns the ``carried`` columns, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of the
    proof's siblings joined), ``folded_root``, and ``verified``: whether that is the root.
    """
    root = manifest.top.trees.select("tree", F.col("subroot").alias("root"))
    tops = prove(manifest.top, ["subtree"]).join(root, "tree").select(
        F.col("subtree").alias("tree"), F.col("pos").alias("top_pos"), F.col("leaf").alias("subroot"),
        F.col("siblings").alias("top_siblings"), "root")
    rows = prove(manifest, carried).join(sized(stored(tops, "manifest-tops")), "tree")
    proof = F.sha2(F.array_join(F.concat("siblings", "top_siblings"), ""), 256)
    folded = fold(fold(F.col(found), F.col("pos"), F.col("siblings")), F.col("top_pos"), F.col("top_siblings"))
    return rows.select(*carried, "leaf", "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
