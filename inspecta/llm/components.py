"""Connected components of a link table that may be far larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspecta.session import work_dir


def _smallest(edges: DataFrame) -> DataFrame:
    """Each node of column `a` with the smallest node among itself and its neighbours `b`."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Labels every node of `links` (`a`, `b`, both long) with the smallest node it can reach.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): links
    are only ever re-pointed to smaller nodes, so their number never grows and a hub
    with very many neighbours costs one row per neighbour. The links of each round
    are checkpointed, so lineage stays short and a lost executor costs one round.
    Nulls and self-links are ignored. Returns `node`, `component`.
    """
    work_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        small = large.join(_smallest(large), "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        following = small.select("e.*").where("a > b").distinct().checkpoint()
        state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        if edges.select(state).first() == following.select(state).first():
            break
        edges = following
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
