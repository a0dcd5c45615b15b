"""Data-quality checks and table profiles.

Each report is one aggregate over the table (a single scan with partial
aggregation), reshaped into rows with `inline`; no per-column jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspecta.functions import columns as C

REQUIRED_COLUMNS = ("camis", "inspection_date", "boro", "cuisine_description")


def validate(
    df: DataFrame,
    min_rows: int = 1000,
    min_span_days: int = 365,
    max_missing_score: float = 0.5,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """The four data-quality rules: (rule, observed, passed). Failures are rows, not errors."""
    missing = sum(1 for c in required if c not in df.columns)
    aggs = [F.count(F.lit(1)).alias("n")]
    if "inspection_date" in df.columns:
        aggs.append(F.timestamp_diff("DAY", F.min("inspection_date"), F.max("inspection_date")).alias("span"))
    else:
        aggs.append(F.lit(None).cast("long").alias("span"))
    if "score" in df.columns:
        aggs.append(F.count_if(F.col("score").isNull()).alias("null_scores"))
    else:
        aggs.append(F.count(F.lit(1)).alias("null_scores"))
    t = df.agg(*aggs)
    share = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("null_scores") / F.col("n"))
    rules = F.array(
        F.struct(F.lit("required_columns").alias("rule"), F.lit(float(missing)).alias("observed"),
                 F.lit(missing == 0).alias("passed")),
        F.struct(F.lit("min_rows").alias("rule"), F.col("n").cast("double").alias("observed"),
                 (F.col("n") >= min_rows).alias("passed")),
        F.struct(F.lit("date_span_days").alias("rule"), F.col("span").cast("double").alias("observed"),
                 F.coalesce(F.col("span") >= min_span_days, F.lit(False)).alias("passed")),
        F.struct(F.lit("missing_score_share").alias("rule"), share.alias("observed"),
                 (share <= max_missing_score).alias("passed")),
    )
    return t.select(F.inline(rules))


def _missing_counts(df: DataFrame) -> DataFrame:
    """One row: the row count `_rows` and a null count per column."""
    return df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count and percent (1 decimal, half to even) per column that has nulls."""
    t = _missing_counts(df)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("nulls")) for c in df.columns])
    long = t.select("_rows", F.inline(cells))
    return (
        long.filter(F.col("nulls") > 0)
        .select("column", "nulls", F.bround(F.col("nulls") * 100.0 / F.col("_rows"), 1).alias("pct"))
        .orderBy(F.desc("nulls"), "column")
    )


def table_info(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark type, non-null count, table rows and null cells."""
    fields = df.schema.fields
    t = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    total_nulls = sum((F.col("_rows") - F.col(f"_nn{i}") for i in range(len(fields))), F.lit(0))
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"_nn{i}").cast("long").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return t.select(F.inline(entries), F.col("_rows").alias("rows"), total_nulls.cast("long").alias("null_cells"))


def summary(df: DataFrame, top_k: int = 10) -> DataFrame:
    """(section, item, value) rows: size, date range, rows per borough, top cuisines, nulls."""
    sizes = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("camis").alias("restaurants"),
        F.date_format(F.min("inspection_date"), "yyyy-MM-dd HH:mm:ss").alias("dmin"),
        F.date_format(F.max("inspection_date"), "yyyy-MM-dd HH:mm:ss").alias("dmax"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in df.columns],
    )
    entries = [
        ("size", F.lit("rows"), F.col("rows")),
        ("size", F.lit("columns"), F.lit(len(df.columns))),
        ("size", F.lit("restaurants"), F.col("restaurants")),
        ("date_range", F.lit("min"), F.col("dmin")),
        ("date_range", F.lit("max"), F.col("dmax")),
    ] + [("missing", F.lit(c), F.col(f"_null_{c}")) for c in df.columns]
    head = sizes.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("section"), item.alias("item"), v.cast("string").alias("value"))
                    for s, item, v in entries
                ]
            )
        )
    )
    boroughs = (
        df.filter(F.col("boro").isNotNull())
        .groupBy("boro")
        .count()
        .select(F.lit("borough").alias("section"), F.col("boro").alias("item"), F.col("count").cast("string").alias("value"))
    )
    cuisines = top_values(df, "cuisine_description", top_k).select(
        F.lit("top_cuisine").alias("section"),
        F.col("cuisine_description").alias("item"),
        F.col("rows").cast("string").alias("value"),
    )
    return head.unionByName(boroughs).unionByName(cuisines)


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent non-null values: rank, value, rows; ties by value ascending."""
    from pyspark.sql import Window

    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), F.asc(column)).limit(k)
    # The ranking window runs over at most k rows that are already in one partition.
    w = Window.orderBy(F.desc("rows"), F.asc(column))
    return top.select(F.row_number().over(w).alias("rank"), column, "rows")


def camis_validity(values: DataFrame, column: str = "value") -> DataFrame:
    """Distinct values with `valid`: an eight-digit restaurant id after trimming."""
    return values.select(F.col(column).alias("value")).distinct().select("value", C.is_valid_camis("value").alias("valid"))
