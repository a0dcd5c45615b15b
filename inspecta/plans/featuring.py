"""Feature jobs: labels, history, calendar, location, cuisine, pattern and violation
features, and the featured table that holds them all.

The featured table is written once per input to the shared work folder; each
feature job is a projection of it. The SQL constants state every feature with
plain window functions over the cleaned rows, as an independent check of the
hierarchical scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.functions import columns as C
from inspecta.functions import constants as K
from inspecta.operators import encoding, features, sampling
from inspecta.plans import stages, store
from inspecta.plans.ingest import CLASSIFIED_CTE, read_csv, write_csv


def rates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, bool]:
    """The learned rate table and whether it is small enough to broadcast."""
    key = store.fingerprint(spark, [stages.export_path(data_dir)])

    def build() -> DataFrame:
        labelled = features.with_labels(stages.cleaned(spark, data_dir))
        keys = ["zipcode", "nta", "community_board", "cuisine_description"]
        return encoding.key_rates(labelled, keys)

    table = store.materialize(spark, "rates", key, build)
    return table, table.count() <= encoding.MAX_BROADCAST_KEYS


def staged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with label and history features, whose gaps aren't filled yet."""
    key = store.fingerprint(spark, [stages.export_path(data_dir)])
    return store.materialize(spark, "history", key, lambda: features.history_stage(stages.cleaned(spark, data_dir)))


def featured(spark: SparkSession, data_dir: str) -> DataFrame:
    """The featured inspection table (cleaned columns plus every feature)."""
    key = store.fingerprint(spark, [stages.export_path(data_dir)])

    def build() -> DataFrame:
        table, small = rates(spark, data_dir)
        return features.finish(staged_history(spark, data_dir), table, small)

    return store.materialize(spark, "featured", key, build)


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turns the cleaned table into the featured table, one row per cleaned row."""
    return featured(spark, data_dir)


def failure_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-inspection label and critical flag per cleaned row."""
    return features.with_labels(stages.cleaned(spark, data_dir)).select("row_id", *features.LABEL_COLUMNS)


def development_sample(spark: SparkSession, data_dir: str, size: int = 5000, seed: int = 42) -> DataFrame:
    """A sample of labelled cleaned rows for quick tests, with the table's mix of boroughs and outcomes, written as CSV."""
    labelled = stages.cleaned(spark, data_dir).withColumn("inspection_failed", C.failure_label())
    path = store.table_path(spark, "development_sample", store.fingerprint(spark, [stages.export_path(data_dir)], size, seed))
    if not store.exists(spark, f"{path}/_SUCCESS"):
        write_csv(sampling.stratified_sample(labelled, ["boro", "inspection_failed"], size, seed=seed), path)
    return read_csv(spark, path, labelled.schema)


def score_only_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory label: failed when the score is 14 or more."""
    return stages.cleaned(spark, data_dir).select("row_id", C.score_only_label().alias("failed"))


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return featured(spark, data_dir).select("row_id", *features.HISTORY_COLUMNS)


def visit_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return featured(spark, data_dir).select("row_id", *features.GAP_COLUMNS)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return featured(spark, data_dir).select("row_id", *features.CALENDAR_COLUMNS)


def location_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return featured(spark, data_dir).select("row_id", *features.LOCATION_COLUMNS)


def cuisine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return featured(spark, data_dir).select("row_id", *features.CUISINE_COLUMNS)


def inspection_pattern_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return featured(spark, data_dir).select("row_id", *features.PATTERN_COLUMNS)


def violation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return featured(spark, data_dir).select("row_id", *features.VIOLATION_COLUMNS)


def _map_sql(column: str, mapping: dict) -> str:
    cases = " ".join(f"WHEN '{k}' THEN {v}" for k, v in mapping.items())
    return f"CASE {column} {cases} END"


_months = " ".join(f"WHEN {i + 1} THEN {r}" for i, r in enumerate(K.MONTHLY_RISK))
_groups = " ".join(
    "WHEN " + " OR ".join(f"contains(upper(cuisine_description), '{kw}')" for kw in kws) + f" THEN '{name}'"
    for name, kws in K.CUISINE_GROUPS
)


def _codes(codes) -> str:
    return ", ".join(f"'{c}'" for c in codes)


_LABELLED = """lab AS (
  SELECT *, CASE WHEN upper(critical_flag) = 'CRITICAL' THEN 1 ELSE 0 END AS is_critical,
         CASE WHEN coalesce(score >= 14, false) OR coalesce(upper(critical_flag) = 'CRITICAL', false)
                   OR coalesce(grade IN ('C', 'Z', 'P'), false) THEN 1 ELSE 0 END AS inspection_failed
  FROM cleaned
)"""

# Labelled cleaned rows.
LABELLED_CTE = f"{CLASSIFIED_CTE},\n{_LABELLED}"

_FEATURES = f"""w0 AS (
  SELECT *, row_number() OVER (PARTITION BY camis ORDER BY inspection_date, row_id) AS rn
  FROM lab
),
w1 AS (
  SELECT *,
    avg(inspection_failed) OVER p AS h_rate, avg(score) OVER p AS h_avg, max(score) OVER p AS h_max,
    lag(score, 1) OVER w - lag(score, 2) OVER w AS h_trend, lag(score, 1) OVER w AS h_prev,
    lag(inspection_failed, 1) OVER w AS h_prevf, coalesce(sum(is_critical) OVER p, 0) AS h_crit,
    rn - 1 - coalesce(max(CASE WHEN inspection_failed <> 1 THEN rn END) OVER p, 0) AS h_fails,
    rn - 1 - coalesce(max(CASE WHEN inspection_failed <> 0 THEN rn END) OVER p, 0) AS h_passes,
    date_diff('day', lag(inspection_date, 1) OVER w, inspection_date) AS h_gap,
    date_diff('day', min(inspection_date) OVER (PARTITION BY camis), inspection_date) AS age,
    row_number() OVER (PARTITION BY camis, year(inspection_date) ORDER BY inspection_date, row_id) AS num_year,
    count(*) OVER v AS v_n,
    max(CASE WHEN violation_code IN ({_codes(K.PEST_CODES)}) THEN 1 ELSE 0 END) OVER v AS v_pest,
    max(CASE WHEN violation_code IN ({_codes(K.TEMPERATURE_CODES)}) THEN 1 ELSE 0 END) OVER v AS v_temp,
    max(CASE WHEN violation_code IN ({_codes(K.HIGH_RISK_CODES)}) THEN 1 ELSE 0 END) OVER v AS v_high,
    sum(is_critical) OVER v AS v_crit
  FROM w0
  WINDOW w AS (PARTITION BY camis ORDER BY inspection_date, row_id),
         p AS (PARTITION BY camis ORDER BY inspection_date, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         v AS (PARTITION BY camis, inspection_date)
),
fills AS (SELECT avg(h_rate) AS f_rate, avg(h_avg) AS f_avg, median(h_gap) AS f_gap FROM w1),
zr AS (SELECT zipcode AS k, avg(inspection_failed) AS r FROM lab WHERE zipcode IS NOT NULL GROUP BY 1 HAVING count(*) >= 20),
nr AS (SELECT nta AS k, avg(inspection_failed) AS r FROM lab WHERE nta IS NOT NULL GROUP BY 1 HAVING count(*) >= 20),
br AS (SELECT community_board AS k, avg(inspection_failed) AS r FROM lab WHERE community_board IS NOT NULL GROUP BY 1 HAVING count(*) >= 20),
cr AS (SELECT cuisine_description AS k, avg(inspection_failed) AS r FROM lab WHERE cuisine_description IS NOT NULL GROUP BY 1 HAVING count(*) >= 50),
allr AS (SELECT avg(inspection_failed) AS r FROM lab),
feat AS (
  SELECT w1.row_id, w1.is_critical, w1.inspection_failed,
    CAST(rn - 1 AS INTEGER) AS prev_inspection_count,
    coalesce(h_rate, f_rate) AS historical_fail_rate, coalesce(h_avg, f_avg) AS historical_avg_score,
    coalesce(h_max, 0) AS historical_max_score, coalesce(h_trend, 0) AS score_trend,
    coalesce(h_prev, 0) AS prev_score, coalesce(h_prevf, 0) AS prev_failed,
    CAST(h_crit AS BIGINT) AS historical_critical_count,
    CAST(h_fails AS INTEGER) AS consecutive_fails, CAST(h_passes AS INTEGER) AS consecutive_passes,
    CAST(coalesce(h_gap, f_gap) AS DOUBLE) AS days_since_last_inspection,
    CASE WHEN coalesce(h_gap, f_gap) > 365 THEN 1 ELSE 0 END AS inspection_overdue,
    CAST(age AS BIGINT) AS restaurant_age_days,
    year(inspection_date) AS inspection_year, month(inspection_date) AS inspection_month,
    isodow(inspection_date) - 1 AS inspection_day_of_week, dayofyear(inspection_date) AS inspection_day_of_year,
    dayname(inspection_date) AS weekday_name,
    sin(2 * pi() * month(inspection_date) / 12) AS month_sin, cos(2 * pi() * month(inspection_date) / 12) AS month_cos,
    CASE WHEN month(inspection_date) IN (6, 7, 8) THEN 1 ELSE 0 END AS is_summer,
    CASE WHEN month(inspection_date) IN (6, 7) THEN 1 ELSE 0 END AS is_peak_summer,
    CASE WHEN month(inspection_date) IN (12, 1, 2) THEN 1 ELSE 0 END AS is_winter,
    CASE WHEN month(inspection_date) = 1 THEN 1 ELSE 0 END AS is_january,
    CASE WHEN month(inspection_date) IN (4, 5) THEN 1 ELSE 0 END AS is_spring,
    CASE WHEN isodow(inspection_date) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN isodow(inspection_date) = 1 THEN 1 ELSE 0 END AS is_monday,
    CASE WHEN isodow(inspection_date) = 5 THEN 1 ELSE 0 END AS is_friday,
    CASE month(inspection_date) {_months} END AS monthly_risk_score,
    least(greatest((year(inspection_date) - 2022) / 3.0, 0.0), 1.0) AS year_normalized,
    coalesce({_map_sql('boro', K.BOROUGH_RISK)}, 0.575) AS borough_risk_score,
    CASE WHEN boro = 'MANHATTAN' THEN 1 ELSE 0 END AS is_manhattan,
    coalesce(zr.r, coalesce({_map_sql('boro', K.BOROUGH_RISK)}, 0.575)) AS zipcode_risk_score,
    coalesce(nr.r, zr.r, coalesce({_map_sql('boro', K.BOROUGH_RISK)}, 0.575)) AS nta_risk_score,
    coalesce(br.r, 0.575) AS community_board_risk_score,
    coalesce({_map_sql('cuisine_description', K.CUISINE_RISK)}, cr.r, allr.r) AS cuisine_risk_score,
    CASE WHEN cuisine_description IN ({_codes(K.HIGH_RISK_CUISINES)}) THEN 1 ELSE 0 END AS is_high_risk_cuisine,
    CASE WHEN cuisine_description IN ({_codes(K.LOW_RISK_CUISINES)}) THEN 1 ELSE 0 END AS is_low_risk_cuisine,
    CASE {_groups} ELSE 'OTHER' END AS cuisine_category,
    CASE WHEN contains(upper(inspection_type), 'INITIAL') OR contains(upper(inspection_type), 'CYCLE') THEN 1 ELSE 0 END AS is_initial_inspection,
    CASE WHEN contains(upper(inspection_type), 'RE-INSPECTION') OR contains(upper(inspection_type), 'REINSPECTION') THEN 1 ELSE 0 END AS is_reinspection,
    CASE WHEN contains(upper(inspection_type), 'COMPLAINT') THEN 1 ELSE 0 END AS is_complaint_inspection,
    CAST(num_year AS INTEGER) AS inspection_number_this_year,
    CASE WHEN violation_code IN ({_codes(K.PEST_CODES)}) THEN 1 ELSE 0 END AS has_pest_violation,
    CASE WHEN violation_code IN ({_codes(K.TEMPERATURE_CODES)}) THEN 1 ELSE 0 END AS has_temp_violation,
    CASE WHEN violation_code IN ({_codes(K.HIGH_RISK_CODES)}) THEN 1 ELSE 0 END AS has_high_risk_violation,
    CAST(v_n AS BIGINT) AS violation_count_this_inspection, v_pest AS any_pest_violation,
    v_temp AS any_temp_violation, v_high AS any_high_risk_violation,
    CAST(v_crit AS BIGINT) AS critical_count_this_inspection
  FROM w1 CROSS JOIN fills CROSS JOIN allr
  LEFT JOIN zr ON w1.zipcode = zr.k LEFT JOIN nr ON w1.nta = nr.k
  LEFT JOIN br ON w1.community_board = br.k LEFT JOIN cr ON w1.cuisine_description = cr.k
)"""


def features_cte(table: str) -> str:
    """Every feature of the rows of `table` as `feat`, with plain windows per restaurant."""
    return f"{_LABELLED.replace('FROM cleaned', f'FROM {table}')},\n{_FEATURES}"


FEATURES_CTE = f"{CLASSIFIED_CTE},\n{features_cte('cleaned')}"


def _select(cols) -> str:
    return f"WITH {FEATURES_CTE}\nSELECT row_id, {', '.join(cols)} FROM feat"


FAILURE_LABEL_SQL = f"WITH {LABELLED_CTE}\nSELECT row_id, is_critical, inspection_failed FROM lab"
SCORE_ONLY_LABEL_SQL = f"WITH {CLASSIFIED_CTE}\nSELECT row_id, CASE WHEN score >= 14 THEN 1 ELSE 0 END AS failed FROM cleaned"
HISTORY_FEATURES_SQL = _select(features.HISTORY_COLUMNS)
VISIT_GAP_FEATURES_SQL = _select(features.GAP_COLUMNS)
CALENDAR_FEATURES_SQL = _select(features.CALENDAR_COLUMNS)
LOCATION_RISK_FEATURES_SQL = _select(features.LOCATION_COLUMNS)
CUISINE_FEATURES_SQL = _select(features.CUISINE_COLUMNS)
INSPECTION_PATTERN_FEATURES_SQL = _select(features.PATTERN_COLUMNS)
VIOLATION_FEATURES_SQL = _select(features.VIOLATION_COLUMNS)
