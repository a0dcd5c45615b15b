"""A Merkle tree over a table: a digest per row, and the proof that the row belongs to the table's root.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a
last one. Every `FAN` consecutive nodes have a parent. Nodes are dealt to aligned
blocks that hold whole subtrees. A block keeps each of its levels as one string of hex
digests, so parents are hashes of fixed-width substrings, and what flanks a node in its
run are its siblings. The blocks' own roots are the nodes of the next pass, with fewer
rows by the size of a block each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspecta.llm.order import numbered

FAN = 3
DIGEST = 64
# Nodes below a parent 1, 2, ... levels up; the last is the size of a block.
SPANS = (3, 9, 27, 81)


def record_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and itself; `-` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings, level by level, lead to."""
    return F.aggregate(path, digest, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from leaf to root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _parents(level: Column) -> Column:
    """The next level's string: one hash for every run of `FAN` digests, the last run may be shorter."""
    width = FAN * DIGEST
    starts = F.sequence(F.lit(1), F.length(level), F.lit(width))
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substring(level, i, F.lit(width)), 256)), "").cast("binary")


def _siblings(level: Column, place: Column) -> Column:
    """What stands left and right of the digest at `place` in its run."""
    run = place - place % FAN
    return F.struct(
        F.substring(level, run * DIGEST + 1, (place - run) * DIGEST).cast("string").alias("left"),
        F.substring(level, (place + 1) * DIGEST + 1, (run + FAN - 1 - place) * DIGEST).cast("string").alias("right"),
    )


def _climb(nodes: DataFrame, most: int) -> DataFrame:
    """Adds `path` and `root` to nodes (`tree`, `at`, `total`, `digest`, `row`); `most` is the greatest `total`."""
    size = SPANS[-1]
    node = F.struct("at", "digest", "row")
    blocks = nodes.groupBy("tree", "total", F.floor(F.col("at") / size).alias("block")).agg(F.sort_array(F.collect_list(node)).alias("nodes"))
    # As bytes, a string is cut at any place without reading what stands before it.
    leaves = F.array_join(F.col("nodes.digest"), "").cast("binary")
    # A tree ends at the level that has one node.
    grown = F.aggregate(
        F.array(*map(F.lit, (1, *SPANS[:-1]))), F.array(leaves),
        lambda levels, below: F.when(F.col("total") > below, F.array_append(levels, _parents(F.element_at(levels, -1)))).otherwise(levels),
    )
    blocks = blocks.withColumn("levels", grown)
    levels, spans = F.slice("levels", F.lit(1), F.size("levels") - 1), F.array(*map(F.lit, (1, *SPANS[:-1])))

    def proved(node: Column) -> Column:
        path = F.transform(levels, lambda level, i: _siblings(level, F.floor(node["at"] % size / F.get(spans, i)).cast("int")))
        return F.struct(node["at"].alias("at"), node["digest"].alias("digest"), node["row"].alias("row"), path.alias("path"))

    # inline_outer, since Spark would filter by size before inline and so compute all paths twice.
    blocks = blocks.select("tree", "total", "block", F.element_at("levels", -1).cast("string").alias("top"), F.transform("nodes", proved).alias("nodes"))
    if most <= size:
        return blocks.select("tree", F.col("top").alias("root"), F.inline_outer("nodes"))
    tops = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("total") / size).alias("total"), F.col("top").alias("digest"), F.lit(None).cast("string").alias("row")).checkpoint()
    above = _climb(tops, -(-most // size)).select(F.col("tree").alias("of"), F.col("at").alias("place"), F.col("path").alias("rest"), "root")
    joined = blocks.join(above, blocks["tree"].eqNullSafe(above["of"]) & (blocks["block"] == above["place"]))
    return joined.select("tree", "root", "rest", F.inline_outer("nodes")).withColumn("path", F.concat("path", "rest")).drop("rest")


def _trees(leaves: DataFrame, order: str) -> DataFrame:
    """One tree per `tree` over its leaves in the order of a column; adds `path` and `root`."""
    placed = numbered(leaves, "tree", [order, "digest"]).drop(order)
    return _climb(placed, placed.agg(F.max("total")).first()[0] or 1)


def prove(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Adds `path` (siblings from leaf to root), `subroot` (the group's root) and `root` to every row.

    Leaves stand in the order of `order` within their group, rows equal in it by digest;
    groups ascend bytewise; nulls come first in both. Columns with the names of the added
    ones are replaced. An empty table stays empty.
    """
    row = F.struct(*[F.col(c) for c in rows.columns if c not in ("path", "subroot", "root")])
    leaves = _trees(rows.select(F.col(group).alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), row.alias("row")), "order")
    subroots = leaves.groupBy("tree").agg(F.first("root").alias("digest"))
    top = _trees(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("order"), "digest", F.struct(F.col("tree").alias("group")).alias("row")), "order")
    top = top.select("row.group", F.col("path").alias("rest"), F.col("root").alias("all"))
    joined = leaves.join(top, leaves["tree"].eqNullSafe(top["group"]))
    return joined.select("row.*", F.concat("path", "rest").alias("path"), F.col("root").alias("subroot"), F.col("all").alias("root"))

