"""A Merkle manifest of a documents table: one root digest, and each document's proof against it.

Every document is a leaf.  The leaves of a language, by ascending id, are
hashed in pairs up to the language's root, and the languages' roots up to the
table's.  The trees are built in aligned blocks of up to 4,096 nodes, each in
one task; the blocks' tops are the nodes of the next layer.

A tree is persistent: exchanging a leaf makes a new version that copies the
leaf's ancestors and shares all other nodes.  Versions begin in the leaf's
block and continue in the layers above along the siblings of its top.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fabula.llm.tables import stored
from fabula.llm.words import read_documents

BLOCK_LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ABOVE = "tree string, place long, path array<string>, subroot string, root string"


class Node(NamedTuple):
    digest: str
    left: Node | None = None
    right: Node | None = None


def joined(*digests: str) -> str:
    """Digest of the digests' hexadecimal texts, one after the other."""
    return sha256("".join(digests).encode()).hexdigest()


def parent(left: Node, right: Node | None = None) -> Node:
    return Node(joined(left.digest, right.digest if right else ""), left, right)


def grow(leaves: list[str], height: int) -> Node:
    """The tree ``height`` levels above at most 2 ** height leaves; a last node without a partner is hashed alone."""
    nodes = [Node(leaf) for leaf in leaves]
    for _ in range(height):
        nodes = [parent(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def exchanged(tree: Node, height: int, place: int, leaf: str) -> Node:
    """A version of the tree with another leaf at ``place``: its ancestors are copied, all other nodes shared."""
    if not height:
        return Node(leaf)
    if place >> (height - 1) & 1:
        return parent(tree.left, exchanged(tree.right, height - 1, place, leaf))
    return parent(exchanged(tree.left, height - 1, place, leaf), tree.right)


def siblings(tree: Node, height: int, place: int) -> list[str]:
    """From the leaf up, each ancestor's other child, marked < when it stands on the left; empty for none."""
    path = []
    for level in reversed(range(height)):
        if place >> level & 1:
            path.append("<" + tree.left.digest)
            tree = tree.right
        else:
            path.append(">" + tree.right.digest if tree.right else "")
            tree = tree.left
    return path[::-1]


def folded(digest: str, path: list[str]) -> str:
    """The root that a node leads to along its siblings."""
    for step in path:
        digest = joined(step[1:], digest) if step[:1] == "<" else joined(digest, step[1:])
    return digest


def block_height(size: int, levels: int) -> int:
    """Levels of a block in a layer of ``size`` nodes; a single node is a root already."""
    return min(levels, (int(size) - 1).bit_length())


def in_blocks(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.shiftright("place", levels).alias("block"))


def tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The next layer: one node for each block of this one."""
    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = block["size"].iloc[0]
        tree = grow(block.sort_values("place")["digest"].tolist(), block_height(size, levels))
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "digest": [tree.digest], "size": [-(-size // 2 ** levels)]})

    return in_blocks(nodes.select("tree", "place", "digest", "size"), levels).applyInPandas(
        top, "tree string, place long, digest string, size long")


def layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the layers above them, up to the one in which each tree has a single node."""
    found = [nodes, stored(tops(nodes, levels))]
    while (found[-1].agg(F.max("size")).first()[0] or 1) > 1:
        found.append(stored(tops(found[-1], levels)))
    return found


def paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Each node's siblings up to the root of all, given those of the layer above."""
    def extend(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        height = block_height(block["size"].iloc[0], levels)
        block = block.sort_values("place")
        tree = grow(block["digest"].tolist(), height)
        rest = list(top["path"].iloc[0])
        return pd.DataFrame({"tree": block["tree"], "place": block["place"],
                             "path": [siblings(tree, height, i) + rest for i in range(len(block))],
                             "subroot": top["subroot"].iloc[0], "root": top["root"].iloc[0]})

    return in_blocks(nodes, levels).cogroup(above.groupBy("tree", "place")).applyInPandas(extend, ABOVE)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds to each row its ``place`` in its tree by ``order``, from 0, and the tree's ``size``.

    The rows are sorted in ranges; row numbers that rise from range to range
    become places once each range knows how many rows of its first tree stand
    in earlier ranges.
    """
    rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
             .select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("n").over(tree).alias("size")))
    return (rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift"))
            .drop("part", "row", "shift"))


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document: each field as its length in bytes, a colon and its value, or - for null."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]).cast("binary"), 256)


def verify(docs: DataFrame, offered: Column, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Each document's leaf and proof, and whether the leaf ``offered`` for it leads to the table's root.

    ``offered`` is a digest computed from the columns of ``docs``, as by
    ``leaf_digest``.  A null language is one of its own and comes first.  Rows
    with null ids come first in their language; those with equal ids stand in
    the order of their digests.  An empty table gives no rows.
    """
    rows = stored(docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id",
                              leaf_digest().alias("digest"), offered.alias("offered")))
    leaves = stored(numbered(rows, "doc_id", "digest"))
    by_language = layers(leaves, levels)
    subroots = by_language[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest")
    subroots = stored(numbered(subroots, "language"))
    of_all = layers(subroots, levels)
    above = of_all[-1].select("tree", "place", F.array().cast("array<string>").alias("path"),
                              F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for layer in reversed(of_all[:-1]):
        above = paths(layer, above, levels)
    above = (above.drop("tree", "subroot").join(subroots, "place")
             .select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("place"), "path",
                     F.col("digest").alias("subroot"), "root"))
    for layer in reversed(by_language[1:-1]):
        above = paths(layer, above, levels)

    def prove(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        height = block_height(block["size"].iloc[0], levels)
        block = block.sort_values("place")
        tree = grow(block["digest"].tolist(), height)
        rest, root = list(top["path"].iloc[0]), top["root"].iloc[0]
        proofs, roots = [], []
        for i, leaf in enumerate(block["offered"]):
            proofs.append(joined(*[step[1:] for step in siblings(tree, height, i) + rest]))
            roots.append(folded(exchanged(tree, height, i, leaf).digest, rest))
        return pd.DataFrame({"doc_id": block["doc_id"].astype("Int64"), "leaf": block["digest"],
                             "subroot": top["subroot"].iloc[0], "root": root, "proof_sha256": proofs,
                             "folded_root": roots, "verified": [r == root for r in roots]})

    return in_blocks(leaves, levels).cogroup(stored(above).groupBy("tree", "place")).applyInPandas(
        prove, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
               "verified boolean")


def tampered_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of the documents table after a made-up change: about every seventh document claims one character more."""
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = F.when(chosen, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    return verify(read_documents(spark, data_dir), leaf_digest(n_chars=claimed))
