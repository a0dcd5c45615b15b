"""Target-mean encodings with minimum support and fallbacks.

All encoded keys (zip code, neighbourhood, community board, cuisine) and the
overall label mean come from one aggregate: each row contributes one
`(kind, key)` pair per encoded column, and the partial aggregation collapses
them map-side, so the shuffle moves one row per distinct key per task.

The encoding table holds one row per distinct key, which is bounded by
geography and the cuisine list but not by a schema promise, so it is only
broadcast after its size has been checked; a larger table joins by shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspecta.functions import columns as C
from inspecta.functions import constants as K

# Keys at most this many are broadcast to every task; beyond it the join shuffles.
MAX_BROADCAST_KEYS = 2_000_000

ALL = "__all__"


def key_rates(df: DataFrame, keys: Sequence[str], label: str = "inspection_failed") -> DataFrame:
    """(kind, key, rows, rate) for every non-null value of each key column, plus the overall row."""
    pairs = [F.struct(F.lit(k).alias("kind"), F.col(k).cast("string").alias("key")) for k in keys if k in df.columns]
    pairs.append(F.struct(F.lit(ALL).alias("kind"), F.lit("").alias("key")))
    exploded = df.select(F.col(label).alias("_y"), F.inline(F.array(*pairs)))
    return (
        exploded.filter(F.col("key").isNotNull())
        .groupBy("kind", "key")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("_y").alias("rate"))
    )


def join_rates(df: DataFrame, rates: DataFrame, column: str, alias: str, min_rows: int, broadcast: bool) -> DataFrame:
    """Left-joins the rate of `column`'s key as `alias`, when the key has at least `min_rows` rows."""
    r = rates.filter((F.col("kind") == column) & (F.col("rows") >= min_rows)).select(
        F.col("key").alias(f"_k_{alias}"), F.col("rate").alias(alias)
    )
    if broadcast:
        r = F.broadcast(r)
    return df.join(r, df[column].cast("string") == r[f"_k_{alias}"], "left").drop(f"_k_{alias}")


def overall_rate(rates: DataFrame) -> DataFrame:
    return rates.filter(F.col("kind") == ALL).select(F.col("rate").alias("_overall_rate"))


def location_columns(
    borough_risk: Mapping[str, float] = K.BOROUGH_RISK, default: float = K.DEFAULT_RISK
) -> list[Column]:
    """Area risk features, given joined `zipcode_rate`, `nta_rate` and `community_board_rate`."""
    boro = C.lookup(F.col("boro"), borough_risk, default)
    zipcode = F.coalesce(F.col("zipcode_rate"), boro)
    return [
        boro.alias("borough_risk_score"),
        C.flag(F.col("boro") == "MANHATTAN").alias("is_manhattan"),
        zipcode.alias("zipcode_risk_score"),
        F.coalesce(F.col("nta_rate"), zipcode).alias("nta_risk_score"),
        F.coalesce(F.col("community_board_rate"), F.lit(default)).alias("community_board_risk_score"),
    ]


def cuisine_columns(
    cuisine_risk: Mapping[str, float] = K.CUISINE_RISK,
    high: Sequence[str] = K.HIGH_RISK_CUISINES,
    low: Sequence[str] = K.LOW_RISK_CUISINES,
) -> list[Column]:
    """Cuisine features, given joined `cuisine_rate` and `_overall_rate`."""
    c = F.col("cuisine_description")
    return [
        F.coalesce(C.lookup(c, cuisine_risk), F.col("cuisine_rate"), F.col("_overall_rate")).alias("cuisine_risk_score"),
        C.flag(F.upper(c).isin(*high)).alias("is_high_risk_cuisine"),
        C.flag(F.upper(c).isin(*low)).alias("is_low_risk_cuisine"),
        C.cuisine_category(c).alias("cuisine_category"),
    ]


def apply_rates(
    df: DataFrame,
    rates: DataFrame,
    broadcast: bool,
    area_min_rows: int = K.AREA_MIN_ROWS,
    cuisine_min_rows: int = K.CUISINE_MIN_ROWS,
) -> DataFrame:
    """Joins every learned rate and the overall label mean onto the rows."""
    out = df
    for column, alias, min_rows in (
        ("zipcode", "zipcode_rate", area_min_rows),
        ("nta", "nta_rate", area_min_rows),
        ("community_board", "community_board_rate", area_min_rows),
        ("cuisine_description", "cuisine_rate", cuisine_min_rows),
    ):
        if column in out.columns:
            out = join_rates(out, rates, column, alias, min_rows, broadcast)
        else:
            out = out.withColumn(alias, F.lit(None).cast("double"))
    # One row, so always safe to broadcast.
    return out.crossJoin(F.broadcast(overall_rate(rates)))
