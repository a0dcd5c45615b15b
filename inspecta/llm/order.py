"""Positions of rows within their groups, for groups that may hold most of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspecta.session import work_dir


def numbered(rows: DataFrame, group: str, order: Sequence[str | Column]) -> DataFrame:
    """Adds `at` (position from 0 in `order` within the group, nulls first) and `total` (rows of the group).

    Rows are sorted over range partitions, so that a large group is spread over many of
    them; only the row counts of groups in partitions are added up per group. Equal rows
    are numbered in any order. The sorted rows are checkpointed, since their places must
    not change. Null groups are a group.
    """
    work_dir(rows.sparkSession)
    # The random number spreads rows that are equal in all other keys.
    keys = [group, *order, F.rand(11)]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    pieces = placed.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    every = Window.partitionBy(group)
    before = every.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        F.col(group).alias("_group"), F.col("_part").alias("_piece"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(every).alias("total"),
    )
    found = placed.join(pieces, placed[group].eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_piece")))
    return found.select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("at"), "total")
