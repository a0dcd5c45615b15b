"""The featured inspection table: label plus history, calendar, location, cuisine,
inspection-pattern and violation features, one row per cleaned row.

Feature groups are column lists over the output of `history.history_scan`, so
the whole table is built by one prefix scan, broadcast (size-checked) joins of
the learned rates and one cross join of the one-row fill values. The table also
carries one-hot borough and cuisine-group indicators, and `FEATURE_GROUPS` is
the documented 36-feature catalogue that `feature_catalog` / `feature_group`
check a table against.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspecta.functions import columns as C
from inspecta.functions import constants as K
from inspecta.operators import encoding, history

LABEL_COLUMNS = ("is_critical", "inspection_failed")

HISTORY_COLUMNS = (
    "prev_inspection_count", "historical_fail_rate", "historical_avg_score", "historical_max_score",
    "score_trend", "prev_score", "prev_failed", "historical_critical_count", "consecutive_fails",
    "consecutive_passes",
)
GAP_COLUMNS = ("days_since_last_inspection", "inspection_overdue", "restaurant_age_days")
CALENDAR_COLUMNS = (
    "inspection_year", "inspection_month", "inspection_day_of_week", "inspection_day_of_year",
    "weekday_name", "month_sin", "month_cos", "is_summer", "is_peak_summer", "is_winter", "is_january",
    "is_spring", "is_weekend", "is_monday", "is_friday", "monthly_risk_score", "year_normalized",
)
LOCATION_COLUMNS = (
    "borough_risk_score", "is_manhattan", "zipcode_risk_score", "nta_risk_score", "community_board_risk_score",
)
CUISINE_COLUMNS = ("cuisine_risk_score", "is_high_risk_cuisine", "is_low_risk_cuisine", "cuisine_category")
PATTERN_COLUMNS = (
    "is_initial_inspection", "is_reinspection", "is_complaint_inspection", "inspection_number_this_year",
)
VIOLATION_COLUMNS = (
    "has_pest_violation", "has_temp_violation", "has_high_risk_violation", "violation_count_this_inspection",
    "any_pest_violation", "any_temp_violation", "any_high_risk_violation", "critical_count_this_inspection",
)

# One-hot indicator columns over fixed vocabularies: every valid borough and
# every cuisine group, so the featured table has the same schema for any input
# (a value that does not occur gives an all-false column).
CUISINE_GROUP_VALUES = tuple(name for name, _ in K.CUISINE_GROUPS) + ("OTHER",)
ONE_HOT_COLUMNS = tuple(f"boro_{b}" for b in K.BOROUGHS) + tuple(f"cuisine_{g}" for g in CUISINE_GROUP_VALUES)

# The documented feature catalogue: 36 features in six groups, in catalogue order.
FEATURE_GROUPS = {
    "historical": (
        "prev_inspection_count", "historical_fail_rate", "historical_avg_score", "historical_max_score",
        "prev_score", "prev_failed", "historical_critical_count", "consecutive_fails", "consecutive_passes",
        "score_trend",
    ),
    "temporal": (
        "inspection_month", "inspection_day_of_week", "month_sin", "month_cos", "is_summer", "is_winter",
        "days_since_last_inspection", "inspection_overdue", "is_monday", "is_friday", "restaurant_age_days",
    ),
    "geographic": (
        "borough_risk_score", "zipcode_risk_score", "boro_MANHATTAN", "boro_BROOKLYN", "boro_QUEENS",
        "boro_BRONX", "boro_STATEN ISLAND",
    ),
    "cuisine": ("cuisine_risk_score", "cuisine_category"),
    "inspection_pattern": (
        "is_initial_inspection", "is_reinspection", "is_complaint_inspection", "inspection_number_this_year",
    ),
    "violation": ("violation_count_this_inspection", "any_high_risk_violation"),
}

# The 45 model features, in model order.
MODEL_FEATURES = (
    "prev_inspection_count", "historical_fail_rate", "historical_avg_score", "historical_max_score",
    "score_trend", "prev_score", "prev_failed", "historical_critical_count", "consecutive_fails",
    "consecutive_passes", "inspection_month", "inspection_day_of_week", "inspection_day_of_year", "month_sin",
    "month_cos", "is_summer", "is_peak_summer", "is_winter", "is_january", "is_spring", "is_weekend",
    "is_monday", "is_friday", "monthly_risk_score", "year_normalized", "days_since_last_inspection",
    "inspection_overdue", "restaurant_age_days", "borough_risk_score", "is_manhattan", "zipcode_risk_score",
    "nta_risk_score", "community_board_risk_score", "cuisine_risk_score", "is_high_risk_cuisine",
    "is_low_risk_cuisine", "is_initial_inspection", "is_reinspection", "is_complaint_inspection",
    "inspection_number_this_year", "violation_count_this_inspection", "critical_count_this_inspection",
    "any_pest_violation", "any_temp_violation", "any_high_risk_violation",
)


def with_labels(df: DataFrame) -> DataFrame:
    """Adds `is_critical` and `inspection_failed`."""
    return df.select(
        "*",
        C.critical_flag("critical_flag").alias("is_critical"),
        C.failure_label().alias("inspection_failed"),
    )


def calendar_columns(date: str = "inspection_date") -> list[Column]:
    d = F.col(date)
    month = F.month(d)
    dow = F.weekday(d)
    angle = F.lit(2 * math.pi) * month / 12.0
    year = F.year(d)
    return [
        year.alias("inspection_year"),
        month.alias("inspection_month"),
        dow.alias("inspection_day_of_week"),
        F.dayofyear(d).alias("inspection_day_of_year"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.sin(angle).alias("month_sin"),
        F.cos(angle).alias("month_cos"),
        C.flag(month.isin(6, 7, 8)).alias("is_summer"),
        C.flag(month.isin(6, 7)).alias("is_peak_summer"),
        C.flag(month.isin(12, 1, 2)).alias("is_winter"),
        C.flag(month == 1).alias("is_january"),
        C.flag(month.isin(4, 5)).alias("is_spring"),
        C.flag(dow.isin(5, 6)).alias("is_weekend"),
        C.flag(dow == 0).alias("is_monday"),
        C.flag(dow == 4).alias("is_friday"),
        C.monthly_risk(month).alias("monthly_risk_score"),
        C.year_normalized(year).alias("year_normalized"),
    ]


def pattern_columns(inspection_type: str = "inspection_type") -> list[Column]:
    t = F.col(inspection_type)
    return [
        C.contains_any(t, ["INITIAL", "CYCLE"]).alias("is_initial_inspection"),
        C.contains_any(t, ["RE-INSPECTION", "REINSPECTION"]).alias("is_reinspection"),
        C.contains_any(t, ["COMPLAINT"]).alias("is_complaint_inspection"),
        (F.col("year_pos") + 1).cast("int").alias("inspection_number_this_year"),
    ]


def violation_columns(violation_code: str = "violation_code") -> list[Column]:
    code = F.col(violation_code)
    return [
        C.flag(code.isin(*K.PEST_CODES)).alias("has_pest_violation"),
        C.flag(code.isin(*K.TEMPERATURE_CODES)).alias("has_temp_violation"),
        C.flag(code.isin(*K.HIGH_RISK_CODES)).alias("has_high_risk_violation"),
        F.col("v_n").alias("violation_count_this_inspection"),
        C.flag(F.col("v_sp") > 0).alias("any_pest_violation"),
        C.flag(F.col("v_st") > 0).alias("any_temp_violation"),
        C.flag(F.col("v_sh") > 0).alias("any_high_risk_violation"),
        F.col("v_sc").alias("critical_count_this_inspection"),
    ]


def raw_gap(date: str = "inspection_date") -> Column:
    """Whole days since the previous row (0 inside a visit); null on a restaurant's first row."""
    d = F.col(date)
    return F.when(F.col("day_pos") > 0, F.lit(0)).otherwise(F.timestamp_diff("DAY", F.col("prev_date"), d))


def history_stage(cleaned: DataFrame, slice_width: int = history.DEFAULT_SLICE_WIDTH, order_key: str = "row_id",
                  slices: Column | None = None) -> DataFrame:
    """Labels plus every feature that needs no table-wide value, from one prefix scan.

    History rates, score statistics and the day gap are still unfilled here:
    their fill values are aggregates over this whole table, so it is written
    once and `finish` reads it twice instead of running the scan twice.
    """
    labelled = with_labels(cleaned)
    scanned = history.history_scan(labelled, slice_width=slice_width, order_key=order_key, slices=slices)
    d = F.col("inspection_date")
    return scanned.select(
        *labelled.columns,
        *history.history_columns(scanned),
        raw_gap().alias("_gap"),
        F.timestamp_diff("DAY", F.col("first_date"), d).alias("restaurant_age_days"),
        *calendar_columns(),
        *pattern_columns(),
        *violation_columns(),
    )


def finish(staged: DataFrame, rates: DataFrame, broadcast_rates: bool) -> DataFrame:
    """Fills the history gaps and joins the learned rates: the featured table."""
    base_cols = [c for c in staged.columns if c not in _STAGED_ONLY]
    # Fill values: the means of the two history rates and the exact median gap.
    # Day gaps take few distinct values, and `percentile` keeps a count per
    # distinct value, so the exact median needs little memory at any size.
    fills = staged.agg(
        F.avg("historical_fail_rate").alias("_fill_rate"),
        F.avg("historical_avg_score").alias("_fill_score"),
        F.percentile(F.col("_gap").cast("double"), 0.5).alias("_fill_gap"),
    )
    filled = staged.crossJoin(F.broadcast(fills))
    gap = F.coalesce(F.col("_gap").cast("double"), F.col("_fill_gap"))
    enc = encoding.apply_rates(filled, rates, broadcast_rates)
    table = enc.select(
        *[c for c in base_cols if c in _CLEANED_AND_LABELS],
        F.col("prev_inspection_count"),
        F.coalesce("historical_fail_rate", "_fill_rate").alias("historical_fail_rate"),
        F.coalesce("historical_avg_score", "_fill_score").alias("historical_avg_score"),
        F.coalesce("historical_max_score", F.lit(0.0)).alias("historical_max_score"),
        F.coalesce("score_trend", F.lit(0.0)).alias("score_trend"),
        F.coalesce("prev_score", F.lit(0.0)).alias("prev_score"),
        F.coalesce("prev_failed", F.lit(0)).alias("prev_failed"),
        F.col("historical_critical_count"),
        F.col("consecutive_fails"),
        F.col("consecutive_passes"),
        gap.alias("days_since_last_inspection"),
        C.flag(gap > K.OVERDUE_DAYS).alias("inspection_overdue"),
        F.col("restaurant_age_days"),
        *CALENDAR_COLUMNS,
        *encoding.location_columns(),
        *encoding.cuisine_columns(),
        *PATTERN_COLUMNS,
        *VIOLATION_COLUMNS,
    )
    # Indicators read the finished category column, so the group is matched once per row.
    return table.select(
        "*", *C.one_hot("boro", K.BOROUGHS, "boro"), *C.one_hot("cuisine_category", CUISINE_GROUP_VALUES, "cuisine")
    )


def model_matrix(table: DataFrame, test_year: int = K.TEST_YEAR, keys: Sequence[str] = ("row_id",)) -> DataFrame:
    """Keys, `split`, label and the 45 model features of a featured table, without gaps or infinite values."""
    split = F.when(F.year("inspection_date") < test_year, "train").otherwise("test")
    numbers = [C.sanitize(c).alias(c) for c in MODEL_FEATURES]
    return table.select(*keys, split.alias("split"), F.col("inspection_failed").cast("int").alias("inspection_failed"), *numbers)


def feature_catalog(table: DataFrame) -> list[tuple[str, str, bool]]:
    """(group, feature, present in the table) for every catalogue feature."""
    have = set(table.columns)
    return [(g, f, f in have) for g, names in FEATURE_GROUPS.items() for f in names]


def feature_group(table: DataFrame, group: str, key: str = "row_id") -> DataFrame:
    """The key and the catalogue features of one group that the table holds."""
    if group not in FEATURE_GROUPS:
        raise ValueError(f"unknown feature group {group}")
    have = set(table.columns)
    return table.select(key, *[F.col(f"`{f}`") for f in FEATURE_GROUPS[group] if f in have])


def build(cleaned: DataFrame, rates: DataFrame, broadcast_rates: bool,
          slice_width: int = history.DEFAULT_SLICE_WIDTH) -> DataFrame:
    """The featured table in one plan (the jobs store `history_stage` in between)."""
    return finish(history_stage(cleaned, slice_width), rates, broadcast_rates)


_STAGED_ONLY = {"_gap"}
_CLEANED_AND_LABELS = set(
    ("source", "record_id", "row_id", "camis", "dba", "boro", "building", "street", "zipcode", "phone", "cuisine_description",
     "inspection_date", "action", "violation_code", "violation_description", "critical_flag", "score", "grade",
     "grade_date", "record_date", "inspection_type", "latitude", "longitude", "community_board", "council_district",
     "census_tract", "bin", "bbl", "nta", "location") + LABEL_COLUMNS
)
