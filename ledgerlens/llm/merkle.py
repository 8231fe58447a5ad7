"""Merkle manifests of a dataset: one digest for all rows, proofs for each, and a new version for every changed row.

Each row is a leaf.  The leaves of a group stand in order, and every 16 nodes
in a row have one parent, whose digest is that of theirs joined, up to one node a
group; the groups' nodes have a tree of their own above them.  The tree is
persistent: a changed leaf makes a version that has new nodes only on the way
from the leaf to the root and shares all others with the version before.

Nodes are built in aligned blocks of 256 leaves, so that one task holds one
block at a time however large a group is.  The blocks' own nodes are the
leaves of the next round, which Spark deals out again, until one node is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerlens.llm.common import read_table, stored

FAN_OUT = 16
BLOCK = FAN_OUT ** 2
TAMPERED = 5  # the check changes about one leaf in so many


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: every value after its length in bytes, so that no two rows read the same; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, from 0 in each ``tree`` by ``order``, and ``size``, the tree's number of rows.

    The rows are sorted in ranges, so a large tree lies in many tasks.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    lined = stored(ranged.select("*", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("part")), "merkle-order")
    parts = lined.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    past = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(past), F.lit(0)) - F.col("first")).alias("start"),
                          F.sum("n").over(tree).alias("size"))
    return lined.join(starts, ["tree", "part"]).withColumn("position", F.col("start") + F.col("row")).drop(
        "row", "part", "start")


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN_OUT).cast("int"))
    return F.transform(runs, lambda r: digest(F.array_join(F.slice(nodes, r * FAN_OUT + 1, FAN_OUT), "")))


def _siblings(nodes: Column, index: Column) -> Column:
    """The digests before and after a node in its run, each side joined."""
    place = index % FAN_OUT
    return F.struct(F.array_join(F.slice(nodes, index - place + 1, place), "").alias("left"),
                    F.array_join(F.slice(nodes, index + 2, FAN_OUT - 1 - place), "").alias("right"))


def climb(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``path``, the siblings of a node and of its ancestors from below, and ``tops``, the roots over it.

    ``nodes`` has ``tree, position, size, digest`` and ``item``, which is
    passed on.  ``above`` is given ``tree, digest`` of each tree's root and adds
    what lies over it.
    """
    node = F.struct("position", "digest", "item")
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(node)).alias("nodes"))
    low = F.when(F.col("size") > 1, _parents(F.col("nodes.digest"))).otherwise(F.col("nodes.digest"))
    high = F.when(F.col("size") > FAN_OUT, _parents(F.col("parents"))).otherwise(F.col("parents"))
    blocks = stored(blocks.withColumn("parents", low).withColumn("top", F.element_at(high, 1)), "merkle-blocks")
    tops = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
                         F.col("top").alias("digest"), F.lit(None).cast("int").alias("item"))
    if (blocks.agg(F.max("size")).first()[0] or 0) > BLOCK:
        over = climb(tops, above).select("tree", F.col("position").alias("block"), F.col("path").alias("over"), "tops")
    else:
        over = above(tops.select("tree", "digest")).select(
            "tree", F.lit(0).cast("long").alias("block"), F.col("path").alias("over"), "tops")
    held = blocks.join(over, ["tree", "block"]).select("*", F.posexplode("nodes").alias("index", "node"))
    own = F.array(F.when(F.col("size") > 1, _siblings(F.col("nodes.digest"), F.col("index"))),
                  F.when(F.col("size") > FAN_OUT, _siblings(F.col("parents"), F.floor(F.col("index") / FAN_OUT).cast("int"))))
    return held.select("tree", "node.*", F.concat(F.filter(own, lambda s: s.isNotNull()), "over").alias("path"), "tops")


def manifest(leaves: DataFrame) -> DataFrame:
    """``item, digest, path, subroot, root`` for each of ``leaves`` (``group, id, digest, item``).

    Groups are ordered by name, the null group first, and leaves by ``id``,
    null ids first; equal ids follow their digests.  Repeated rows are leaves
    of their own.  ``path`` holds the siblings of the leaf and of its ancestors.
    """

    def root(tops: DataFrame) -> DataFrame:
        return tops.select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"),
                           F.array("digest").alias("tops"))

    def groups(subroots: DataFrame) -> DataFrame:
        rows = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest"), ["item"])
        return climb(rows, root).select(F.col("item").alias("tree"), "path", F.concat(F.array("digest"), "tops").alias("tops"))

    named = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))  # a join key that null has too
    rows = numbered(leaves.select(named.alias("tree"), "id", "digest", "item"), ["id", "digest"])
    return climb(rows, groups).select("item", "digest", "path", F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"))


def copied_nodes(leaf: Column, path: Column) -> Column:
    """The version that a leaf's new digest makes: its new ancestors from below, the new root last.

    All other nodes are those of the version before.
    """
    def parent(nodes: Column, beside: Column) -> Column:
        return F.concat(nodes, F.array(digest(F.concat(beside["left"], F.element_at(nodes, -1), beside["right"]))))

    return F.aggregate(path, F.array(leaf), parent)


def proof(path: Column) -> Column:
    """One digest of all siblings on the way to the root."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of the stored documents by source, checked by changing the letters' case in some of them.

    Every document's root is worked out again from its leaf, after the change where
    there is one, and must then differ from the manifest's if the text does.
    """
    docs = read_table(spark, tables_dir, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def leaf(text: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED == 0
    leaves = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("id"), leaf(F.col("text")).alias("digest"), F.struct(
        "doc_id", F.when(changed, leaf(F.translate("text", upper, upper.lower()))).alias("changed")).alias("item"))
    found = manifest(stored(leaves, "merkle-leaves"))
    version = copied_nodes(F.coalesce("item.changed", "digest"), F.col("path"))
    return found.select(
        "item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof(F.col("path")).alias("proof_sha256"),
        F.element_at(version, -1).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
