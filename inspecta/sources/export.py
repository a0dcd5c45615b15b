"""Readers of the raw inspection export, the API feed, its pages and the dashboard request log."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the raw export in file order, after header normalisation.
EXPORT_COLUMNS = (
    "camis", "dba", "boro", "building", "street", "zipcode", "phone", "cuisine_description",
    "inspection_date", "action", "violation_code", "violation_description", "critical_flag",
    "score", "grade", "grade_date", "record_date", "inspection_type", "latitude", "longitude",
    "community_board", "council_district", "census_tract", "bin", "bbl", "nta", "location",
)

# Fields of a CSV export that mean "missing", as they stand.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def normalize_header(name: str) -> str:
    """Lower case, spaces replaced by underscores."""
    return re.sub(" ", "_", name.strip().lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalize_header(c) for c in df.columns])


def read_export(spark: SparkSession, path: str, fmt: str | None = None, multiline: bool = True) -> DataFrame:
    """The raw export with every data column as text and a unique `row_id`.

    Parquet and CSV are accepted. A CSV without a `row_id` column gets one from
    `monotonically_increasing_id`, which is unique and stable for a given file
    layout. In a CSV, `MISSING_TOKENS` are null and all other text is kept as it is.
    Quoted fields may hold line breaks, so each file is read by one task, and its rows
    are then spread over many; `multiline=False` splits large files that have none.
    """
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", multiline)
            .option("lineSep", "\n")
            .csv(path)
        )
        df = df.select(*[F.when(~F.col(f"`{c}`").isin(*MISSING_TOKENS), F.col(f"`{c}`")).alias(c) for c in df.columns])
    else:
        df = spark.read.parquet(path)
    df = normalize_columns(df)
    if "row_id" not in df.columns:
        df = df.withColumn("row_id", F.monotonically_increasing_id())
    if fmt == "csv" and multiline:
        # By id, not in turn, so that a repeated task deals out the same rows.
        df = df.repartition("row_id")
    data = [c for c in df.columns if c != "row_id"]
    return df.select(
        F.col("row_id").cast("long").alias("row_id"),
        *[F.col(c).cast("string").alias(c) for c in data],
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The dashboard request log."""
    return normalize_columns(spark.read.parquet(path))


# Declared schema of the API feed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("fetch_seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS if c != "location"]
    + [
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                ]
            ),
        )
    ]
)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The API feed with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The API feed from its landed JSON pages: each file holds an array of records.

    Absent fields are null. A page that can't be parsed fails the job, so that no record is lost.
    """
    return spark.read.schema(FEED_SCHEMA).options(multiLine=True, mode="FAILFAST", recursiveFileLookup=True).json(path)
