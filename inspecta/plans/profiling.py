"""Quality and profiling jobs over the raw export and the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.operators import quality
from inspecta.plans import stages
from inspecta.plans.ingest import CLASSIFIED_CTE, _strip

_EXPORT_COLUMNS = (
    "row_id", "camis", "dba", "boro", "building", "street", "zipcode", "phone", "cuisine_description",
    "inspection_date", "action", "violation_code", "violation_description", "critical_flag", "score",
    "grade", "grade_date", "record_date", "inspection_type", "latitude", "longitude", "community_board",
    "council_district", "census_tract", "bin", "bbl", "nta", "location",
)

VALIDATION_RULES_SQL = f"""WITH {CLASSIFIED_CTE},
t AS (SELECT count(*) AS n, date_diff('day', min(inspection_date), max(inspection_date)) AS span,
             count(*) FILTER (WHERE score IS NULL) AS null_scores FROM cleaned)
SELECT 'required_columns' AS rule, 0.0 AS observed, true AS passed FROM t
UNION ALL SELECT 'min_rows', n, n >= 1000 FROM t
UNION ALL SELECT 'date_span_days', span, coalesce(span >= 365, false) FROM t
UNION ALL SELECT 'missing_score_share', CASE WHEN n = 0 THEN 0.0 ELSE null_scores / n END,
                 CASE WHEN n = 0 THEN 0.0 ELSE null_scores / n END <= 0.5 FROM t"""

_missing_counts = ",\n       ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _EXPORT_COLUMNS)
_missing_unpivot = ", ".join(_EXPORT_COLUMNS)

CLEANED_SUMMARY_SQL = f"""WITH {CLASSIFIED_CTE},
s AS (SELECT count(*) AS n, count(DISTINCT camis) AS restaurants,
             strftime(min(inspection_date), '%Y-%m-%d %H:%M:%S') AS dmin,
             strftime(max(inspection_date), '%Y-%m-%d %H:%M:%S') AS dmax FROM cleaned),
m AS (SELECT {_missing_counts} FROM cleaned),
c AS (SELECT cuisine_description, count(*) AS rows FROM cleaned WHERE cuisine_description IS NOT NULL
      GROUP BY 1 ORDER BY rows DESC, cuisine_description LIMIT 10)
SELECT 'size' AS section, 'rows' AS item, CAST(n AS VARCHAR) AS value FROM s
UNION ALL SELECT 'size', 'columns', '28' FROM s
UNION ALL SELECT 'size', 'restaurants', CAST(restaurants AS VARCHAR) FROM s
UNION ALL SELECT 'date_range', 'min', dmin FROM s
UNION ALL SELECT 'date_range', 'max', dmax FROM s
UNION ALL SELECT 'borough', boro, CAST(count(*) AS VARCHAR) FROM cleaned WHERE boro IS NOT NULL GROUP BY boro
UNION ALL SELECT 'top_cuisine', cuisine_description, CAST(rows AS VARCHAR) FROM c
UNION ALL SELECT 'missing', name, CAST(nulls AS VARCHAR) FROM (UNPIVOT m ON {_missing_unpivot} INTO NAME name VALUE nulls)"""

_raw_missing = ",\n       ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _EXPORT_COLUMNS)

MISSING_PROFILE_SQL = f"""WITH m AS (SELECT count(*) AS _rows, {_raw_missing} FROM inspection_export),
u AS (UNPIVOT m ON {_missing_unpivot} INTO NAME column_name VALUE nulls)
SELECT column_name AS "column", CAST(nulls AS BIGINT) AS nulls, round_even(nulls * 100.0 / _rows, 1) AS pct
FROM u WHERE nulls > 0"""

_raw_nonnull = ",\n       ".join(f"count({c}) AS {c}" for c in _EXPORT_COLUMNS)
_positions = " ".join(f"WHEN '{c}' THEN {i + 1}" for i, c in enumerate(_EXPORT_COLUMNS))

TABLE_INFO_SQL = f"""WITH m AS (SELECT count(*) AS _rows, {_raw_nonnull} FROM inspection_export),
u AS (UNPIVOT m ON {_missing_unpivot} INTO NAME column_name VALUE non_null)
SELECT CAST(CASE column_name {_positions} END AS INTEGER) AS position, column_name AS "column",
       CASE WHEN column_name = 'row_id' THEN 'bigint' ELSE 'string' END AS type,
       CAST(non_null AS BIGINT) AS non_null, CAST(_rows AS BIGINT) AS rows,
       CAST(sum(_rows - non_null) OVER () AS BIGINT) AS null_cells
FROM u"""

_v = _strip("v")
_valid = (
    f"coalesce(CASE WHEN regexp_full_match({_v}, '[+-]?[0-9]+') AND length({_v}) <= 18 "
    f"THEN TRY_CAST({_v} AS BIGINT) BETWEEN 10000000 AND 99999999 END, false)"
)

CAMIS_VALIDITY_SQL = f"""WITH v AS (
  SELECT camis AS v FROM inspection_export
  UNION SELECT search_text FROM lookup_requests WHERE search_by = 'CAMIS ID')
SELECT v AS value, {_valid} AS valid FROM v"""


def validate_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four data-quality rules over the cleaned table, each with its observed value."""
    return quality.validate(stages.cleaned(spark, data_dir))


def data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, restaurants, date range, rows per borough, top cuisines and nulls of the cleaned table."""
    return quality.summary(stages.cleaned(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percent per raw export column, worst first."""
    return quality.missing_profile(stages.raw_export(spark, data_dir))


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, column types, non-null counts and null cells of the raw export."""
    return quality.table_info(stages.raw_export(spark, data_dir))


def validate_camis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity of every distinct raw restaurant id and every requested id."""
    ids = stages.raw_export(spark, data_dir).select(F.col("camis").alias("value"))
    asked = (
        stages.requests(spark, data_dir)
        .filter(F.col("search_by") == "CAMIS ID")
        .select(F.col("search_text").alias("value"))
    )
    return quality.camis_validity(ids.unionByName(asked))
