"""Cleaning of raw inspection rows: repeat removal, typing, text rules and filters.

The rules, in order:

1. drop a row whose values in every column except `row_id` equal those of a row
   with a smaller `row_id` (raw text, so case variants survive);
2. parse the three date columns, the score, the coordinates and the restaurant id;
3. strip and upper-case the name, borough, cuisine, grade and critical flag;
   `NAN`, `NONE` and empty become null;
4. drop rows with no inspection date, then rows dated after `as_of`, then rows
   whose borough is not one of the five;
5. cut the zip code to five characters.

Repeats are found with one `groupBy` over all data columns. Its partial
aggregation collapses copies inside each map task before the shuffle, so a huge
group of copies costs no more than a single row downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspecta.functions import columns as C
from inspecta.functions import constants as K

DATE_COLUMNS = ("inspection_date", "grade_date", "record_date")
DECIMAL_COLUMNS = ("score", "latitude", "longitude")
TEXT_COLUMNS = ("dba", "boro", "cuisine_description", "grade", "critical_flag")

# Cleaned table columns in order.
CLEAN_COLUMNS = (
    "row_id", "camis", "dba", "boro", "building", "street", "zipcode", "phone",
    "cuisine_description", "inspection_date", "action", "violation_code",
    "violation_description", "critical_flag", "score", "grade", "grade_date", "record_date",
    "inspection_type", "latitude", "longitude", "community_board", "council_district",
    "census_tract", "bin", "bbl", "nta", "location",
)

# Reasons a raw row is dropped, in rule order.
REASONS = ("duplicate", "no_date", "future_date", "bad_borough")


def data_columns(raw: DataFrame, key: str = "row_id") -> list[str]:
    return [c for c in raw.columns if c != key]


def repeat_groups(raw: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per distinct raw row: its values, the smallest key and the copy count."""
    cols = data_columns(raw, key)
    return raw.groupBy(*cols).agg(F.min(key).alias(key), F.count(F.lit(1)).alias("copies"))


def typed_fields(df: DataFrame, boroughs: Sequence[str] = K.BOROUGHS) -> list[Column]:
    """Cleaned field expressions over raw text columns, in table order.

    Columns absent from the input are skipped, so a partial table cleans too.
    """
    present = set(df.columns)
    out = []
    for c in CLEAN_COLUMNS:
        if c not in present:
            continue
        if c == "camis":
            e = C.parse_whole_number(c)
        elif c in DATE_COLUMNS:
            e = C.parse_timestamp(c)
        elif c in DECIMAL_COLUMNS:
            e = C.parse_decimal(c)
        elif c in TEXT_COLUMNS:
            e = C.normalize_text(c)
        elif c == "zipcode":
            e = C.clean_zipcode(c)
        else:
            e = F.col(c)
        out.append(e.alias(c))
    return out


def drop_reason(
    inspection_date: Column, boro: Column, as_of: str = K.DEFAULT_AS_OF, boroughs: Sequence[str] = K.BOROUGHS
) -> Column:
    """First filter rule a typed row fails, or null when it is kept."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    return (
        F.when(inspection_date.isNull(), "no_date")
        .when(inspection_date > cutoff, "future_date")
        .when(~F.coalesce(boro.isin(*boroughs), F.lit(False)), "bad_borough")
    )


def classify(raw: DataFrame, as_of: str = K.DEFAULT_AS_OF, boroughs: Sequence[str] = K.BOROUGHS) -> DataFrame:
    """Distinct raw rows, typed, with `copies` and the filter `reason` (null = kept)."""
    groups = repeat_groups(raw)
    raw_keys = [F.col(c).alias(f"raw_{c}") for c in ("camis", "boro", "inspection_date") if c in groups.columns]
    typed = groups.select(*typed_fields(groups, boroughs), "copies", *raw_keys)
    return typed.withColumn("reason", drop_reason(F.col("inspection_date"), F.col("boro"), as_of, boroughs))


def clean(raw: DataFrame, as_of: str = K.DEFAULT_AS_OF, boroughs: Sequence[str] = K.BOROUGHS) -> DataFrame:
    """The cleaned inspection table: one row per kept raw row."""
    classified = classify(raw, as_of, boroughs)
    keep = [c for c in CLEAN_COLUMNS if c in classified.columns]
    return classified.filter(F.col("reason").isNull()).select(*keep)


def loss_report(classified: DataFrame) -> DataFrame:
    """Rows removed by each rule, with input and output counts and shares.

    Takes the output of `classify`. All counts come from one aggregate over the
    distinct rows: a group of `copies` identical rows holds `copies - 1` repeats.
    """
    r = F.col("reason")
    totals = classified.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("input"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicate"),
        F.count_if(r == "no_date").alias("no_date"),
        F.count_if(r == "future_date").alias("future_date"),
        F.count_if(r == "bad_borough").alias("bad_borough"),
        F.count_if(r.isNull()).alias("output"),
    )
    stages = ["input", *REASONS, "output"]
    long = totals.select(
        F.col("input").alias("_n"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows")) for s in stages])),
    )
    return long.select(
        "stage", "rows", F.when(F.col("_n") == 0, F.lit(0.0)).otherwise(F.col("rows") / F.col("_n")).alias("share")
    )


def rejects(raw: DataFrame, classified: DataFrame) -> DataFrame:
    """Every dropped raw row with the first rule that dropped it and its raw key fields.

    Filtered rows come straight from `classified`; repeats are the raw rows whose
    id is not the kept id of their group, found by an anti join on `row_id`.
    """
    out = ["row_id", "reason", "raw_camis", "raw_boro", "raw_inspection_date"]
    filtered = classified.filter(F.col("reason").isNotNull()).select(*out)
    repeats = raw.join(classified.select("row_id"), "row_id", "left_anti").select(
        "row_id",
        F.lit("duplicate").alias("reason"),
        F.col("camis").alias("raw_camis"),
        F.col("boro").alias("raw_boro"),
        F.col("inspection_date").alias("raw_inspection_date"),
    )
    return filtered.unionByName(repeats)


def repeated_rows(classified: DataFrame) -> DataFrame:
    """Groups of two or more identical raw rows: first row id, size and raw id."""
    return classified.filter(F.col("copies") >= 2).select(F.col("row_id").alias("kept_row_id"), "copies", F.col("raw_camis").alias("first_camis"))
