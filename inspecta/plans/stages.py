"""Shared stage tables of the inspection jobs.

Every job starts from a data folder holding `inspection_export.parquet`,
`api_records.parquet` and `lookup_requests.parquet`. The classified export (one
row per distinct raw row, typed, with its drop reason) and the cleaned table
are written once per input to the shared work folder; all later jobs read
them, so the raw export is de-duplicated only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.functions import constants as K
from inspecta.operators import cleaning
from inspecta.plans import store
from inspecta.sources.export import read_export, read_feed, read_requests


def export_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/inspection_export.parquet"


def feed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/api_records.parquet"


def requests_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/lookup_requests.parquet"


def raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, export_path(data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, requests_path(data_dir))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, feed_path(data_dir))


def classified(spark: SparkSession, data_dir: str, as_of: str = K.DEFAULT_AS_OF) -> DataFrame:
    """Distinct raw rows, typed, with copy count, raw key text and drop reason."""
    key = store.fingerprint(spark, [export_path(data_dir)], as_of)
    return store.materialize(
        spark, "classified", key, lambda: cleaning.classify(raw_export(spark, data_dir), as_of)
    )


def cleaned(spark: SparkSession, data_dir: str, as_of: str = K.DEFAULT_AS_OF) -> DataFrame:
    """The cleaned inspection table."""
    key = store.fingerprint(spark, [export_path(data_dir)], as_of)

    def build() -> DataFrame:
        c = classified(spark, data_dir, as_of)
        return c.filter(F.col("reason").isNull()).select(*cleaning.CLEAN_COLUMNS)

    return store.materialize(spark, "cleaned", key, build)
