"""The feed stream: late and repeated versions, stops in the middle of a write, and the trend."""

import os

import oracle
import pytest
from pyspark.sql import functions as F

from inspecta.operators import features
from inspecta.plans import refresh, stages, versions
from inspecta.streaming import feed_stream


def test_a_stop_during_a_write_loses_and_repeats_nothing(spark, data_root, tmp_path, monkeypatch):
    d = os.path.join(data_root, "sf0.001")
    landing, output, checkpoint = (str(tmp_path / x) for x in ("landing", "output", "checkpoint"))
    records = stages.feed(spark, d)
    middle = records.approxQuantile("fetch_seq", [0.5], 0)[0]
    # The second delivery repeats a part of the first and has late versions.
    late = F.col("fetch_seq") % 10 == 0
    records.filter((F.col("fetch_seq") <= middle) & ~late).coalesce(1).write.parquet(landing)
    feed_stream.run(spark, landing, output, checkpoint)
    records.filter((F.col("fetch_seq") > middle) | late | (F.col("fetch_seq") % 10 == 1)).coalesce(1).write.mode("append").parquet(landing)

    def stopped(*args, **kwargs):
        raise KeyError("stopped")

    with monkeypatch.context() as broken:  # the records are written, the trend isn't
        broken.setattr(feed_stream, "_count", stopped)
        with pytest.raises(Exception, match="stopped"):
            feed_stream.run(spark, landing, output, checkpoint)
    assert versions.source_of(spark, f"{output}/records") == 1 and versions.source_of(spark, f"{output}/monthly_trend") == 0
    feed_stream.run(spark, landing, output, checkpoint)
    oracle.assert_same(feed_stream.current_records(spark, output), oracle.duck(refresh.API_FEED_LOAD_SQL, d))
    months = features.with_labels(refresh.api_feed_load(spark, d)).groupBy(F.date_format("inspection_date", "yyyy-MM").alias("month"))
    wanted = months.agg(F.count("*").alias("inspections"), F.avg("inspection_failed").alias("failure_rate")).toPandas()
    oracle.assert_same(feed_stream.latest_trend(spark, output), wanted)
