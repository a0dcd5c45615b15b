"""What is known about a restaurant before an inspection visit.

Every value comes from rows of earlier days: the restaurant's own history, and the rates
at which its neighbours and restaurants of its cuisine have failed until then. Of the visit
itself only its date and type count, and the restaurant's name, place and cuisine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspecta.functions import columns as C
from inspecta.functions import constants as K

DATE = "inspection_date"
# Columns that failure rates are kept for, and the rows that a rate needs to count.
RATE_KEYS = {"zipcode": K.AREA_MIN_ROWS, "nta": K.AREA_MIN_ROWS, "community_board": K.AREA_MIN_ROWS, "cuisine_description": K.CUISINE_MIN_ROWS}
# Of a visit's first row, history that reaches only to the day before.
FROM_HISTORY = (
    "historical_avg_score", "historical_max_score", "score_trend", "prev_score", "historical_critical_count", "consecutive_fails",
    "consecutive_passes", "inspection_number_this_year", "restaurant_age_days",
)
FROM_VISIT = (
    "month_sin", "month_cos", "is_weekend", "is_monday", "is_friday", "year_normalized", "is_initial_inspection", "is_reinspection",
    "is_complaint_inspection",
)
VISIT_HISTORY = ("visits_before", "visit_fail_rate", "last_visit_failed", "days_since_last_visit", "is_first_visit")
FEATURES = (*FROM_HISTORY, *FROM_VISIT, *VISIT_HISTORY, "is_manhattan", *(f"{key}_rate" for key in RATE_KEYS))


def rates_before(rows: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Failure rate of each key over all rows before each of its days; null under `min_rows` rows.

    A key has at most one row per day, so its days fit one task however many rows it has.
    """
    days = rows.filter(F.col(key).isNotNull()).groupBy(key, DATE).agg(F.count(F.lit(1)).alias("n"), F.sum("inspection_failed").alias("y"))
    before = Window.partitionBy(key).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    n, y = F.sum("n").over(before), F.sum("y").over(before)
    return days.select(key, DATE, F.when(n >= min_rows, y / n).alias(f"{key}_rate"))


def totals_before(rows: DataFrame) -> DataFrame:
    """Failure rate and mean score over all rows before each day: one row per day."""
    days = rows.groupBy(DATE).agg(*[f(c).alias(f"{c}_{name}") for c in ("inspection_failed", "score") for name, f in (("n", F.count), ("sum", F.sum))])
    before = Window.partitionBy(F.lit(0)).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    mean = {c: F.sum(f"{c}_sum").over(before) / F.nullif(F.sum(f"{c}_n").over(before), F.lit(0)) for c in ("inspection_failed", "score")}
    return days.select(DATE, mean["inspection_failed"].alias("overall_rate"), mean["score"].alias("overall_score"))


def visit_table(staged: DataFrame) -> DataFrame:
    """One row per visit (`camis`, `inspection_date`): `failed` and `FEATURES`, from rows with history features.

    Rows without a restaurant id belong to no visit, but count for the rates.
    """
    first = F.min_by(F.struct("boro", *RATE_KEYS, *FROM_HISTORY, *FROM_VISIT), "row_id")
    visits = staged.filter(F.col("camis").isNotNull()).groupBy("camis", DATE).agg(F.max("inspection_failed").cast("int").alias("failed"), first.alias("r"))
    restaurant = Window.partitionBy("camis").orderBy(DATE)  # one row per day
    before = restaurant.rowsBetween(Window.unboundedPreceding, -1)
    table = visits.select(
        "camis", DATE, "failed", "r.*", F.count("failed").over(before).alias("visits_before"), F.sum("failed").over(before).alias("failed_before"),
        F.lag("failed").over(restaurant).alias("last_visit_failed"), F.timestamp_diff("DAY", F.lag(DATE).over(restaurant), F.col(DATE)).alias("days_since_last_visit"),
    )
    for key, min_rows in RATE_KEYS.items():
        table = table.join(rates_before(staged, key, min_rows), [key, DATE], "left")
    table = table.join(totals_before(staged), DATE)
    # Before the first day of all nothing is known.
    rate, score = F.coalesce("overall_rate", F.lit(K.DEFAULT_RISK)), F.coalesce("overall_score", F.lit(0.0))
    known: dict[str, Column] = {f"{key}_rate": F.coalesce(f"{key}_rate", rate) for key in RATE_KEYS}
    known |= {c: F.coalesce(c, score) for c in ("historical_avg_score", "historical_max_score", "prev_score")}
    # A few visits say little: the overall rate counts like two more.
    known["visit_fail_rate"] = (F.coalesce("failed_before", F.lit(0)) + 2 * rate) / (F.col("visits_before") + 2)
    known |= {"last_visit_failed": F.coalesce("last_visit_failed", rate), "is_first_visit": C.flag(F.col("visits_before") == 0), "is_manhattan": C.flag(F.col("boro") == "MANHATTAN")}
    numbers = [F.coalesce(known.get(c, F.col(c) if c in table.columns else None).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES]
    return table.select("camis", DATE, "failed", *numbers)
