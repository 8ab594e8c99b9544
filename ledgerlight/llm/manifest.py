"""A Merkle tree over a table of documents, with a proof for every document.

Each source has a tree of its own; their roots form the tree of the whole table.  The
digests of 16 consecutive nodes, joined as text and hashed, make the node above them.

The position of a leaf, written in base 16, is its path.  Rows are grouped by all
digits but the last, then by one digit less, and so on, so that each grouping nests
the structs of the one before.  Three digits make a block of at most 4096 leaves in one
row; the roots of the blocks go through the same steps again until each tree has one
block.  On the way back every row unfolds into its leaves with the digests beside their
paths.  Only the part of a path above a block comes by a join, once for the whole block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.session import StageTables

FANOUT = 16
#: Digits of a position within one block.
DEPTH = 3
BLOCK = FANOUT**DEPTH


def record_digest(*values: Column) -> Column:
    """The digest of a record: of each value ``-`` if null, else its length in bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _ranked(leaves: DataFrame, tables: StageTables) -> DataFrame:
    """Leaves with ``rank`` (from 0) in their tree and the tree's ``total``, without a task per tree.

    Rows are dealt out by range and numbered per partition.  What a partition must add
    depends on the rows that earlier ones have of the same tree.
    """
    hashed = tables.keep(leaves, "leaves")
    order = ["tree", F.col("id").asc_nulls_first(), "digest"]
    placed = tables.keep(
        hashed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()),
        "sorted",
    ).withColumn("_part", F.shiftright("_at", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        placed.groupBy("_part", "tree")
        .agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
        .select(
            "_part", "tree", "_first",
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
            F.sum("_rows").over(tree).alias("total"),
        )
    )
    rank = F.col("_at") - F.col("_first") + F.col("_before")
    return placed.join(runs, ["_part", "tree"]).select("tree", "total", rank.alias("rank"), "digest", "item")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes (tree, total, rank, digest, item): one row each with its digest, and its nodes nested in ``below``."""
    digits = [f"_digit{level}" for level in range(DEPTH)]
    places = {d: F.floor(F.col("rank") / F.lit(FANOUT**level)).cast("long") % FANOUT for level, d in enumerate(digits)}
    rows = nodes.withColumns({"block": F.floor(F.col("rank") / F.lit(BLOCK)).cast("long"), **places})
    rows = rows.withColumnRenamed("item", "below").repartition("tree", "block")
    for level, digit in enumerate(digits):
        child = F.struct(digit, "digest", "below")
        rows = rows.groupBy("tree", "total", "block", *digits[level + 1 :]).agg(F.sort_array(F.collect_list(child)).alias("below"))
        joined = F.sha2(F.array_join("below.digest", ""), 256)
        # a tree ends where a single node remains
        rows = rows.withColumn("digest", F.when(F.col("total") > FANOUT**level, joined).otherwise(F.col("below")[0]["digest"]))
    return rows


def _trees(nodes: DataFrame, tables: StageTables, label: str) -> list[DataFrame]:
    """Blocks of the nodes, blocks of their roots and so on, until each tree has a single block."""
    layers = [tables.keep(_blocks(nodes), f"{label}0")]
    while not layers[-1].filter(F.col("total") > BLOCK).isEmpty():
        above = layers[-1].select(
            "tree", F.ceil(F.col("total") / F.lit(BLOCK)).cast("long").alias("total"),
            F.col("block").alias("rank"), "digest", F.struct("block").alias("item"),
        )
        layers.append(tables.keep(_blocks(above), f"{label}{len(layers)}"))
    return layers


def _unfold(blocks: DataFrame) -> DataFrame:
    """The nodes in the blocks, with the digests beside their path from the node up."""
    digests = F.col("below.digest")

    def with_sides(child: Column, i: Column) -> Column:
        before, after = F.slice(digests, F.lit(1), i), F.slice(digests, i + 2, F.lit(FANOUT))
        sides = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
        return F.struct(child["digest"].alias("digest"), child["below"].alias("below"), sides.alias("sides"))

    rows = blocks
    for level in reversed(range(DEPTH)):
        children = rows.select("tree", "total", "path", "subroot", F.explode(F.transform("below", with_sides)).alias("_c"))
        step = F.when(F.col("total") > FANOUT**level, F.array("_c.sides")).otherwise(F.array())
        rows = children.select("tree", "total", "subroot", "_c.digest", "_c.below", F.concat(step, "path").alias("path"))
    return rows.withColumnRenamed("below", "item")


def _descend(layers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """All nodes of the lowest layer; ``paths`` has subroot and path above each tree."""
    paths = paths.withColumn("block", F.lit(0).cast("long"))
    for depth, blocks in enumerate(reversed(layers), 1):
        rows = _unfold(blocks.drop("digest").join(paths, ["tree", "block"]))
        if depth < len(layers):
            paths = rows.select("tree", "subroot", "path", F.col("item.block").alias("block"))
    return rows


def with_proofs(leaves: DataFrame, tables: StageTables) -> DataFrame:
    """Every leaf with its proof: the columns of ``item``, then leaf, subroot, root and path.

    ``leaves`` has ``source`` (one tree each, null first), ``id`` (the order within it),
    ``digest`` and the struct ``item``, which is carried along.  ``path`` lists, from the
    leaf up, the digests ``before`` and ``after`` it in its group of 16, joined.  Rows that
    repeat a source and id are leaves of their own, in the order of their digests; a null
    id comes first.  An empty table gives no rows.
    """
    # texts that sort as wanted and are never null
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("0"))
    layers = _trees(_ranked(leaves.select(tree.alias("tree"), "id", "digest", "item"), tables), tables, "block")
    subroots = layers[-1].select(
        F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.struct("tree", F.col("digest").alias("subroot")).alias("item")
    )
    top = _trees(_ranked(subroots, StageTables(tables.spark, "sources")), tables, "top")
    start = top[-1].select("tree", F.lit("").alias("subroot"), F.expr("cast(array() as array<struct<before string, after string>>)").alias("path"))
    sources = _descend(top, start).select("item.tree", "item.subroot", "path")
    root = top[-1].select("digest").first()
    found = _descend(layers, sources)
    return found.select("item.*", F.col("digest").alias("leaf"), "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "path")


def path_digest(path: Column) -> Column:
    """One digest of all the digests in a path."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to; it equals the table's root only if the record is unchanged."""
    return F.aggregate(path, leaf, lambda digest, p: F.sha2(F.concat(p["before"], digest, p["after"]), 256))
