"""Ingest jobs: clean the raw export, report what cleaning removed, quarantine rejects.

Each job takes a Spark session and the data folder. The SQL constants state the
same results in plain SQL over the raw tables; the tests run them in DuckDB and
compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.functions import constants as K
from inspecta.operators import cleaning, quality
from inspecta.plans import stages, store
from inspecta.sources.export import read_export

log = logging.getLogger(__name__)

_WS = K.EDGE_SPACE_CLASS


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _text(x: str) -> str:
    return f"CASE WHEN upper({_strip(x)}) NOT IN ('NAN', 'NONE', '') THEN upper({_strip(x)}) END"


def _date(x: str) -> str:
    return (
        f"CAST(coalesce(try_strptime({x}, '%m/%d/%Y'), "
        f"try_strptime({x}, '%Y-%m-%dT%H:%M:%S.%g')) AS TIMESTAMP)"
    )


def _decimal(x: str) -> str:
    d = f"TRY_CAST({_strip(x)} AS DOUBLE)"
    return f"CASE WHEN NOT isnan({d}) AND NOT isinf({d}) THEN {d} END"


# Distinct raw export rows, typed, with copy count and drop reason (as_of 2025-12-31).
CLASSIFIED_CTE = f"""
groups AS (
  SELECT min(row_id) AS row_id, count(*) AS copies,
         camis, dba, boro, building, street, zipcode, phone, cuisine_description,
         inspection_date, action, violation_code, violation_description, critical_flag,
         score, grade, grade_date, record_date, inspection_type, latitude, longitude,
         community_board, council_district, census_tract, bin, bbl, nta, location
  FROM inspection_export
  GROUP BY ALL
),
typed AS (
  SELECT row_id,
         CASE WHEN {_decimal('camis')} = floor({_decimal('camis')})
              THEN CAST({_decimal('camis')} AS BIGINT) END AS camis,
         {_text('dba')} AS dba, {_text('boro')} AS boro, building, street,
         CASE WHEN substr(zipcode, 1, 5) NOT IN ('NAN', 'NONE', 'nan') THEN substr(zipcode, 1, 5) END AS zipcode,
         phone, {_text('cuisine_description')} AS cuisine_description,
         {_date('inspection_date')} AS inspection_date, action, violation_code, violation_description,
         {_text('critical_flag')} AS critical_flag, {_decimal('score')} AS score, {_text('grade')} AS grade,
         {_date('grade_date')} AS grade_date, {_date('record_date')} AS record_date, inspection_type,
         {_decimal('latitude')} AS latitude, {_decimal('longitude')} AS longitude,
         community_board, council_district, census_tract, bin, bbl, nta, location,
         copies, camis AS raw_camis, boro AS raw_boro, inspection_date AS raw_inspection_date
  FROM groups
),
classified AS (
  SELECT *,
         CASE WHEN inspection_date IS NULL THEN 'no_date'
              WHEN inspection_date > TIMESTAMP '2025-12-31 00:00:00' THEN 'future_date'
              WHEN boro IS NULL OR boro NOT IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND')
                THEN 'bad_borough' END AS reason
  FROM typed
),
cleaned AS (
  SELECT row_id, camis, dba, boro, building, street, zipcode, phone, cuisine_description,
         inspection_date, action, violation_code, violation_description, critical_flag, score,
         grade, grade_date, record_date, inspection_type, latitude, longitude, community_board,
         council_district, census_tract, bin, bbl, nta, location
  FROM classified WHERE reason IS NULL
)"""

CLEANED_INSPECTIONS_SQL = f"WITH {CLASSIFIED_CTE}\nSELECT * FROM cleaned"

CLEAN_LOSS_REPORT_SQL = f"""WITH {CLASSIFIED_CTE},
t AS (
  SELECT coalesce(sum(copies), 0) AS input, coalesce(sum(copies - 1), 0) AS duplicate,
         count(*) FILTER (WHERE reason = 'no_date') AS no_date,
         count(*) FILTER (WHERE reason = 'future_date') AS future_date,
         count(*) FILTER (WHERE reason = 'bad_borough') AS bad_borough,
         count(*) FILTER (WHERE reason IS NULL) AS output
  FROM classified
)
SELECT stage, CAST(rows AS BIGINT) AS rows,
       CASE WHEN input = 0 THEN 0.0 ELSE rows / input END AS share
FROM t, LATERAL (VALUES ('input', input), ('duplicate', duplicate), ('no_date', no_date),
                        ('future_date', future_date), ('bad_borough', bad_borough),
                        ('output', output)) v(stage, rows)"""

CLEAN_REJECTS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT row_id, reason, raw_camis, raw_boro, raw_inspection_date FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT e.row_id, 'duplicate', e.camis, e.boro, e.inspection_date
FROM inspection_export e ANTI JOIN classified c ON e.row_id = c.row_id"""

REPEATED_ROWS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT row_id AS kept_row_id, copies, raw_camis AS first_camis FROM classified WHERE copies >= 2"""


def export_clean_load(spark: SparkSession, data_dir: str, as_of: str = K.DEFAULT_AS_OF) -> DataFrame:
    """Reads the raw export as text, cleans and types it, checks it and writes the cleaned table.

    The loss report, the validation report and the summary are logged; a failed
    validation rule is a warning and never stops the job.
    """
    table = stages.cleaned(spark, data_dir, as_of)
    for row in cleaning_loss(spark, data_dir, as_of).collect():
        log.info("clean %s: %d rows (%.4f)", row.stage, row.rows, row.share)
    for row in quality.validate(table).collect():
        if not row.passed:
            log.warning("validation rule %s failed: observed %s", row.rule, row.observed)
    log.info("summary: %s", [tuple(r) for r in quality.summary(table).collect()])
    return table


def csv_export_load(spark: SparkSession, path: str, as_of: str = K.DEFAULT_AS_OF) -> DataFrame:
    """Loads the export from a CSV file or folder at `path`, cleans and types it, and writes the cleaned table."""
    key = store.fingerprint(spark, [path], as_of)
    return store.materialize(spark, "cleaned_from_csv", key, lambda: cleaning.clean(read_export(spark, path, "csv"), as_of))


def cleaning_loss(spark: SparkSession, data_dir: str, as_of: str = K.DEFAULT_AS_OF) -> DataFrame:
    """Rows each cleaning rule removed, with the input and output counts."""
    return cleaning.loss_report(stages.classified(spark, data_dir, as_of))


def clean_rejects(spark: SparkSession, data_dir: str, as_of: str = K.DEFAULT_AS_OF) -> DataFrame:
    """Raw rows that cleaning drops, with the first rule that dropped each.

    The quarantine table is written beside the cleaned table.
    """
    key = store.fingerprint(spark, [stages.export_path(data_dir)], as_of)
    return store.materialize(
        spark,
        "rejects",
        key,
        lambda: cleaning.rejects(stages.raw_export(spark, data_dir), stages.classified(spark, data_dir, as_of)),
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of exactly repeated raw rows: first row id, copies and raw restaurant id."""
    return cleaning.repeated_rows(stages.classified(spark, data_dir))


# Null marker of the CSV export, so empty strings and nulls stay apart.
CSV_NULL = "\\N"
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Fields may hold line breaks, so a CSV file is read by one task; longer tables are written as several files.
CSV_FILE_ROWS = 200_000


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, no index column, values with separators, quotes or line breaks quoted.

    A text that looks like the null marker gets one more backslash, which `read_csv` removes.
    """
    texts = {c: F.regexp_replace(F.col(c), r"^(\\+N)$", r"\\$1") for c, kind in df.dtypes if kind == "string"}
    (
        df.withColumns(texts).write.mode("overwrite")
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads an export written by `write_csv` with a declared schema."""
    table = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", CSV_NULL)
        .option("emptyValue", "")
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return table.withColumns({c: F.regexp_replace(F.col(c), r"^\\(\\+N)$", "$1") for c, kind in table.dtypes if kind == "string"})


def stage_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the cleaned table as CSV and reads it back with the cleaned schema."""
    table = stages.cleaned(spark, data_dir)
    path = store.table_path(spark, "cleaned_csv", store.fingerprint(spark, [stages.export_path(data_dir)]))
    if not store.exists(spark, f"{path}/_SUCCESS"):
        write_csv(table, path)
    return read_csv(spark, path, table.schema)
