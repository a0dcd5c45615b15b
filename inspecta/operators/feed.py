"""The API feed: current record versions, cleaning, and the visit-level upsert.

A feed record may arrive several times (redeliveries) and in several versions
(corrections); the current version of a record is the one with the greatest
`updated_at`, ties broken by the greatest `fetch_seq`. Picking it is an ordinary
`max_by` aggregate keyed by `record_id`, so it is reduced map-side and gives
the same rows whatever the order or grouping of pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspecta.functions import constants as K
from inspecta.operators import cleaning

FEED_KEYS = ("record_id", "updated_at", "fetch_seq")


def location_text(location: Column) -> Column:
    """`POINT (lon lat)` from the feed's point struct; null when not located."""
    lon = location["coordinates"][0]
    lat = location["coordinates"][1]
    return F.when(
        location.isNotNull() & lon.isNotNull() & lat.isNotNull(),
        F.concat(F.lit("POINT ("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")")),
    )


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per record_id: its version with the greatest (updated_at, fetch_seq)."""
    cols = [c for c in records.columns if c != "record_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("updated_at", "fetch_seq"))
    return records.groupBy("record_id").agg(latest.alias("_v")).select("record_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def clean_versions(versions: DataFrame, as_of: str = K.DEFAULT_AS_OF) -> DataFrame:
    """Field rules of the export applied to feed rows, with `reason` (null = kept)."""
    src = versions.withColumn("location", location_text(F.col("location")))
    typed = src.select(*FEED_KEYS, *cleaning.typed_fields(src))
    return typed.withColumn("reason", cleaning.drop_reason(F.col("inspection_date"), F.col("boro"), as_of))


FEED_COLUMNS = FEED_KEYS + tuple(c for c in cleaning.CLEAN_COLUMNS if c != "row_id")


def current_records(records: DataFrame, as_of: str = K.DEFAULT_AS_OF) -> DataFrame:
    """The current, cleaned version of every record that passes the date and borough rules."""
    cleaned = clean_versions(latest_versions(records), as_of)
    return cleaned.filter(F.col("reason").isNull()).select(*FEED_COLUMNS)


def visit_key() -> Column:
    """The restaurant of a merged row as text; a row without a restaurant id stands for itself."""
    alone = F.concat_ws(" ", F.col("source"), F.col("row_id").cast("string"), F.col("record_id"))
    return F.coalesce(F.col("camis").cast("string"), alone)


def changed_visits(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Visits (`restaurant`, `inspection_date`) of `delta` whose rows in `base` aren't the same already."""
    def contents(rows: DataFrame, name: str) -> DataFrame:
        # Sums don't depend on the order of rows; decimals don't overflow.
        state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*MERGED_COLUMNS).cast("decimal(38,0)")))
        return rows.groupBy(visit_key().alias("restaurant"), "inspection_date").agg(state.alias(name))

    old, new = contents(base, "old"), contents(delta, "new")
    return new.join(old, ["restaurant", "inspection_date"], "left").filter(~F.col("new").eqNullSafe(F.col("old"))).select("restaurant", "inspection_date")


def upsert_visits(base: DataFrame, delta: DataFrame, visits: DataFrame) -> DataFrame:
    """Replaces the given visits of `base` by their rows in `delta`.

    Both inputs have the merged layout (`source`, `row_id`, `record_id` and the cleaned
    columns); `visits` has `restaurant` and `inspection_date`.
    """
    keys = ["restaurant", "inspection_date"]
    kept = base.withColumn("restaurant", visit_key()).join(visits, keys, "left_anti")
    added = delta.withColumn("restaurant", visit_key()).join(visits, keys, "left_semi")
    return kept.select(*MERGED_COLUMNS).unionByName(added.select(*MERGED_COLUMNS))


MERGED_COLUMNS = ("source", "row_id", "record_id") + tuple(c for c in cleaning.CLEAN_COLUMNS if c != "row_id")


def as_merged(df: DataFrame, source: str) -> DataFrame:
    """A cleaned export table or current feed table in the merged layout."""
    row_id = F.col("row_id") if "row_id" in df.columns else F.lit(None).cast("long")
    record_id = F.col("record_id") if "record_id" in df.columns else F.lit(None).cast("string")
    rest = [F.col(c) for c in cleaning.CLEAN_COLUMNS if c != "row_id"]
    return df.select(F.lit(source).alias("source"), row_id.alias("row_id"), record_id.alias("record_id"), *rest)
