"""Structured Streaming over the API feed: a table of current records and a monthly trend.

Pages of the feed land as Parquet files in a landing folder. The stream keeps one small
state entry per `record_id`: which version is current, and the month and outcome it
counts for. A version that arrives after a newer one changes nothing, nor does a
redelivery. A newer version passes on, together with what the record counted for before.

Each micro-batch upserts a stored table of current records, of which it writes only the months
that gain or lose a record, and adds its gains and losses to the trend. Neither reads
earlier deliveries again. Both tables note the micro-batch that they include, so one that is
repeated after a stop, even in the middle of a write, counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.functions import constants as K
from inspecta.operators import feed, features
from inspecta.plans import versions
from inspecta.sources.export import FEED_SCHEMA

STATE = "updated long, fetch_seq long, month string, failed int"
# Records pass the state as text; this keeps microseconds.
JSON = dict.fromkeys(("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
CHANGE = "record_id string, month string, failed int, month_before string, failed_before int, record string"


def _records_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/records"


def _trend_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/monthly_trend"


def _newer(key: tuple, versions_seen: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Passes on a record's newest version if it is newer than the one in the state."""
    held = state.get if state.exists else None
    newest, record = held, None
    for batch in versions_seen:
        for row in batch.itertuples(index=False):
            if newest is None or (row.updated, row.fetch_seq) > (newest[0], newest[1]):
                # A version that cleaning drops counts for no month.
                month = row.month if isinstance(row.month, str) else None
                newest, record = (int(row.updated), int(row.fetch_seq), month, int(row.failed)), row.record
    if record is not None:
        state.update(newest)
        before = held or (None, None, None, 0)
        yield pd.DataFrame([(key[0], newest[2], newest[3], before[2], before[3], record)], columns=[c.split()[0] for c in CHANGE.split(", ")])


def changes(pages: DataFrame, as_of: str = K.DEFAULT_AS_OF) -> DataFrame:
    """The stream of records whose current version changes, with the month and outcome before and after."""
    labelled = features.with_labels(feed.clean_versions(pages, as_of))
    kept = F.when(F.col("reason").isNull(), F.date_format("inspection_date", "yyyy-MM"))
    plain = labelled.select(
        "record_id", F.unix_micros(F.col("updated_at").cast("timestamp")).alias("updated"), "fetch_seq", kept.alias("month"),
        F.col("inspection_failed").cast("int").alias("failed"), F.to_json(F.struct(*feed.FEED_COLUMNS), JSON).alias("record"),
    )
    return plain.groupBy("record_id").applyInPandasWithState(_newer, CHANGE, STATE, "update", "NoTimeout")


def _upsert(spark: SparkSession, output_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Replaces the changed records in the stored table."""
    path = _records_path(output_dir)
    months = [r[0] for r in batch.select(F.explode(F.array("month", "month_before"))).distinct().collect() if r[0]]
    schema = feed.current_records(spark.createDataFrame([], FEED_SCHEMA)).schema
    rows = batch.filter(F.col("month").isNotNull()).select("month", F.from_json("record", schema, JSON).alias("r")).select("r.*", "month")
    if versions.newest(spark, path):
        before = versions.read(spark, path, parts=months).withColumn("month", F.date_format("inspection_date", "yyyy-MM"))
        rows = before.join(batch.select("record_id"), "record_id", "left_anti").unionByName(rows)
    versions.replace(spark, path, rows, "month", months, source=batch_id)


def _count(spark: SparkSession, output_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Adds what the changed records count for now to the trend, less what they did before: a row per month."""
    path = _trend_path(output_dir)
    sides = F.array(*[
        F.struct(F.col(month).alias("month"), F.lit(sign).cast("long").alias("inspections"), (F.col(failed) * sign).cast("long").alias("fails"))
        for month, failed, sign in (("month", "failed", 1), ("month_before", "failed_before", -1))
    ])
    counts = batch.select(F.inline(sides)).filter(F.col("month").isNotNull())
    if versions.newest(spark, path):
        counts = counts.unionByName(versions.read(spark, path))
    months = counts.groupBy("month").agg(F.sum("inspections").alias("inspections"), F.sum("fails").alias("fails")).filter(F.col("inspections") > 0)
    versions.replace(spark, path, months.withColumn("all", F.lit("all")), "all", source=batch_id)


def run(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    as_of: str = K.DEFAULT_AS_OF,
    files_per_batch: int = 1,
) -> None:
    """Consumes every page file now in the landing folder, then stops.

    Restarting with the same checkpoint folder resumes after the last committed
    micro-batch; new page files are picked up, old ones are not read again.
    """
    pages = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()  # else each use would run the stateful step again
        for path, write in ((_records_path(output_dir), _upsert), (_trend_path(output_dir), _count)):
            included = versions.source_of(session, path)
            if included is None or included < batch_id:
                write(session, output_dir, batch, batch_id)
        batch.unpersist()

    query = changes(pages, as_of).writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    query.trigger(availableNow=True).start().awaitTermination()


def current_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """The table of current, cleaned records as of the last micro-batch."""
    return versions.read(spark, _records_path(output_dir))


def latest_trend(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows and failure rate per month as of the last micro-batch."""
    trend = versions.read(spark, _trend_path(output_dir))
    return trend.select("month", "inspections", (F.col("fails") / F.col("inspections")).alias("failure_rate"))
