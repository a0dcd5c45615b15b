"""Feed jobs: load the current API records and upsert them into the inspection table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.functions import constants as K
from inspecta.operators import encoding, feed, features, history
from inspecta.plans import stages, store, versions
from inspecta.plans.evaluation import FEATURE_VALUES
from inspecta.plans.featuring import features_cte
from inspecta.plans.ingest import CLASSIFIED_CTE, _date, _decimal, _strip, _text
from inspecta.session import work_dir
from inspecta.sources.export import read_pages


def api_feed_load(spark: SparkSession, data_dir: str, as_of: str = K.DEFAULT_AS_OF) -> DataFrame:
    """Current version of every feed record, cleaned, written as a table keyed by record_id."""
    key = store.fingerprint(spark, [stages.feed_path(data_dir)], as_of)
    return store.materialize(spark, "feed_current", key, lambda: feed.current_records(stages.feed(spark, data_dir), as_of))


def api_page_load(spark: SparkSession, path: str) -> DataFrame:
    """Reads all landed pages under `path` and writes the raw feed table, one row per delivered record."""
    place = F.col("location.coordinates")
    flat = [F.col("location.type").alias("location_type"), F.get(place, F.lit(0)).alias("location_longitude"), F.get(place, F.lit(1)).alias("location_latitude")]
    return store.materialize(spark, "feed_raw", store.fingerprint(spark, [path]), lambda: read_pages(spark, path).select("*", *flat).drop("location"))


def merge_feed(spark: SparkSession, path: str, delta: DataFrame) -> int:
    """Puts the visits of `delta` in the place of theirs in the stored table; returns the table's version.

    Only months with changed visits are written. A feed that changes nothing leaves the
    version as it is. The restaurants that a version changed are kept beside the table.
    """
    month = F.date_format("inspection_date", "yyyy-MM")
    months = [r[0] for r in delta.select(month).distinct().collect()]
    base = versions.read(spark, path, parts=months)
    work_dir(spark)
    visits = feed.changed_visits(base, delta).checkpoint()
    touched = [r[0] for r in visits.select(month).distinct().collect()]
    if not touched:
        return versions.newest(spark, path)
    merged = feed.upsert_visits(base.filter(month.isin(touched)), delta.filter(month.isin(touched)), visits)
    # Listed before the table's new version appears, so that no change goes unnoticed; a list may be repeated.
    visits.select("restaurant").distinct().withColumn("after", F.lit(versions.newest(spark, path))).write.mode("append").parquet(f"{path}/changes")
    return versions.replace(spark, path, merged.withColumn("month", month), "month", touched)


def merged_table(spark: SparkSession, data_dir: str) -> str:
    """Path of the stored inspection table, which starts with the cleaned export."""
    path = store.table_path(spark, "inspections", store.fingerprint(spark, [stages.export_path(data_dir)]))
    if not versions.newest(spark, path):
        export = feed.as_merged(stages.cleaned(spark, data_dir), "export")
        versions.replace(spark, path, export.withColumn("month", F.date_format("inspection_date", "yyyy-MM")), "month")
    return path


def inspection_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the feed's visits into the stored inspection table, in place, and returns the table."""
    path = merged_table(spark, data_dir)
    merge_feed(spark, path, feed.as_merged(api_feed_load(spark, data_dir), "feed"))
    return versions.read(spark, path)


# Stored histories are split by restaurant into this many partitions.
BUCKETS = 64


def refresh_history(spark: SparkSession, path: str) -> DataFrame:
    """Labels and history features of all rows of the stored table at `path`, before gaps are filled.

    They are stored too. After a merge only the restaurants that it changed are calculated
    again, and only the partitions that hold them are written.
    """
    version, stored = versions.newest(spark, path), f"{path}/history"
    reached = versions.source_of(spark, stored)
    if reached == version:
        return versions.read(spark, stored)
    rows = versions.read(spark, path, version).withColumn("restaurant", feed.visit_key())
    bucket, buckets, kept = F.pmod(F.xxhash64("restaurant"), F.lit(BUCKETS)).cast("string"), None, None
    if reached:
        changed = spark.read.parquet(f"{path}/changes").filter(F.col("after") >= reached).select("restaurant").distinct()
        buckets = [r[0] for r in changed.select(bucket).distinct().collect()]
        kept = versions.read(spark, stored, parts=buckets).join(changed, "restaurant", "left_anti")
        rows = rows.join(changed, "restaurant", "left_semi")
    # Rows of one visit stand in this order; slices of it keep long visits apart.
    order = F.struct("source", "row_id", "record_id")
    slices = F.struct("source", F.coalesce(F.floor(F.col("row_id") / history.DEFAULT_SLICE_WIDTH), F.lit(-1)).alias("rows"), F.coalesce(F.substring("record_id", 1, 6), F.lit("")).alias("records"))
    staged = features.history_stage(rows.withColumn("_order", order), order_key="_order", slices=slices).drop("_order")
    merged = staged if kept is None else staged.unionByName(kept)
    versions.replace(spark, stored, merged.withColumn("bucket", bucket), "bucket", buckets, source=version)
    return versions.read(spark, stored)


def refreshed_features(spark: SparkSession, path: str) -> DataFrame:
    """The model matrix of the stored table at `path`; written once per version of the table."""

    def build() -> DataFrame:
        staged = refresh_history(spark, path).drop("restaurant")
        rates = encoding.key_rates(staged, ["zipcode", "nta", "community_board", "cuisine_description"])
        small = rates.count() <= encoding.MAX_BROADCAST_KEYS
        return features.model_matrix(features.finish(staged, rates, small), keys=("source", "row_id", "record_id"))

    key = store.fingerprint(spark, [], path, versions.newest(spark, path))
    return store.materialize(spark, "features_refreshed", key, build)


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and model features of all inspection rows after the feed was merged into them."""
    inspection_refresh_merge(spark, data_dir)
    return refreshed_features(spark, merged_table(spark, data_dir))


_FEED_TEXT = ("dba", "boro", "cuisine_description", "grade", "critical_flag")
_FEED_DATES = ("inspection_date", "grade_date", "record_date")

CURRENT_FEED_CTE = f"""
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC, fetch_seq DESC) AS k
                 FROM api_records) WHERE k = 1
),
ftyped AS (
  SELECT record_id, updated_at, fetch_seq,
         CASE WHEN {_decimal('camis')} = floor({_decimal('camis')}) THEN CAST({_decimal('camis')} AS BIGINT) END AS camis,
         {_text('dba')} AS dba, {_text('boro')} AS boro, building, street,
         CASE WHEN substr(zipcode, 1, 5) NOT IN ('NAN', 'NONE', 'nan') THEN substr(zipcode, 1, 5) END AS zipcode,
         phone, {_text('cuisine_description')} AS cuisine_description,
         {_date('inspection_date')} AS inspection_date, action, violation_code, violation_description,
         {_text('critical_flag')} AS critical_flag, {_decimal('score')} AS score, {_text('grade')} AS grade,
         {_date('grade_date')} AS grade_date, {_date('record_date')} AS record_date, inspection_type,
         {_decimal('latitude')} AS latitude, {_decimal('longitude')} AS longitude,
         community_board, council_district, census_tract, bin, bbl, nta,
         CASE WHEN location.coordinates[1] IS NOT NULL AND location.coordinates[2] IS NOT NULL
              THEN 'POINT (' || CAST(location.coordinates[1] AS VARCHAR) || ' ' || CAST(location.coordinates[2] AS VARCHAR) || ')' END AS location
  FROM latest
),
fcur AS (
  SELECT * FROM ftyped
  WHERE inspection_date IS NOT NULL AND inspection_date <= TIMESTAMP '2025-12-31 00:00:00'
    AND boro IN ('MANHATTAN', 'BROOKLYN', 'QUEENS', 'BRONX', 'STATEN ISLAND')
)"""

API_FEED_LOAD_SQL = f"WITH {CURRENT_FEED_CTE}\nSELECT * FROM fcur"

_rest = (
    "camis, dba, boro, building, street, zipcode, phone, cuisine_description, inspection_date, action, "
    "violation_code, violation_description, critical_flag, score, grade, grade_date, record_date, inspection_type, "
    "latitude, longitude, community_board, council_district, census_tract, bin, bbl, nta, location"
)

INSPECTION_REFRESH_MERGE_SQL = f"""WITH {CLASSIFIED_CTE}, {CURRENT_FEED_CTE}
SELECT 'export' AS source, row_id, CAST(NULL AS VARCHAR) AS record_id, {_rest} FROM cleaned c
WHERE NOT EXISTS (SELECT 1 FROM fcur f WHERE f.camis = c.camis AND f.inspection_date = c.inspection_date)
UNION ALL
SELECT 'feed', CAST(NULL AS BIGINT), record_id, {_rest} FROM fcur"""

# Merged rows numbered in the order of their features, under a name of its own for each key.
FEATURE_REFRESH_SQL = f"""WITH {CLASSIFIED_CTE}, {CURRENT_FEED_CTE},
merged AS (
{INSPECTION_REFRESH_MERGE_SQL.partition(CURRENT_FEED_CTE)[2]}
),
numbered AS (
  SELECT row_number() OVER (ORDER BY source, row_id, record_id) AS row_id, row_id AS export_row, source, record_id, {_rest} FROM merged
),
{features_cte("numbered")}
SELECT n.source, n.export_row AS row_id, n.record_id, CASE WHEN year(n.inspection_date) < 2024 THEN 'train' ELSE 'test' END AS split,
       CAST(f.inspection_failed AS INTEGER) AS inspection_failed, {FEATURE_VALUES}
FROM numbered n JOIN feat f USING (row_id)"""
