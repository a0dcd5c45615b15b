"""Samples of exact size that keep the proportions of groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Groups of partitions that are cut down to the sample's size on their own.
PARTS = 256


def stratified_sample(df: DataFrame, strata: Sequence[str], size: int, key: str = "row_id", seed: int = 42) -> DataFrame:
    """Exactly `size` rows (all, if there are fewer), drawn evenly within each stratum.

    A stratum gives its share of `size`, rounded down; the rows still missing come
    from the strata with the largest remainders, one each. Rows are drawn in the order
    of a seeded hash of their key. First each of `PARTS` parts of a stratum keeps at most `size`
    rows, then the stratum, so that no task gets the first rows of every partition.
    """
    counts = df.groupBy(*[F.col(c).alias(f"_{c}") for c in strata]).agg(F.count("*").alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    wanted = F.least(F.lit(size), "_total")
    shares = counts.crossJoin(F.broadcast(total)).select("*", wanted.alias("_wanted"), F.floor(F.col("_rows") * wanted / F.col("_total")).alias("_share"))
    # One row per stratum: small windows.
    largest = Window.orderBy(F.desc(F.col("_rows") * F.col("_wanted") % F.col("_total")), *[f"_{c}" for c in strata])
    missing = F.col("_wanted") - F.sum("_share").over(Window.partitionBy())
    quotas = shares.select(*[f"_{c}" for c in strata], (F.col("_share") + (F.row_number().over(largest) <= missing).cast("int")).alias("_quota"))

    first = df.withColumn("_part", F.spark_partition_id() % PARTS)
    for group in ([*strata, "_part"], strata):
        drawn = Window.partitionBy(*group).orderBy(F.xxhash64(F.lit(seed), F.col(key)), key)
        first = first.withColumn("_place", F.row_number().over(drawn)).where(F.col("_place") <= size)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in strata]
    return first.join(quotas, same).where("_place <= _quota").select(*df.columns)
