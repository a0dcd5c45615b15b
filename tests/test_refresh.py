"""Tables changed in place, and features brought up to date after a merge."""

import os

import oracle
import pytest
from pyspark.sql import functions as F

from inspecta.operators import feed
from inspecta.plans import refresh, versions


def test_a_version_is_seen_whole_or_not_at_all(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "letter string, n long")
    assert versions.newest(spark, path) == 0
    first = versions.replace(spark, path, rows, "letter")
    # A version whose writing was cut off has no marker.
    rows.write.parquet(f"{path}/versions/2")
    os.remove(f"{path}/versions/2/_SUCCESS")
    assert sorted(r.n for r in versions.read(spark, path).collect()) == [1, 2, 3]
    second = versions.replace(spark, path, spark.createDataFrame([("b", 20)], "letter string, n long"), "letter", ["b", "c"], source=7)
    assert (first, second, versions.source_of(spark, path)) == (1, 3, 7)
    assert sorted(r.n for r in versions.read(spark, path).collect()) == [1, 20]
    assert sorted(r.n for r in versions.read(spark, path, first).collect()) == [1, 2, 3]
    versions.replace(spark, path, rows.limit(0), "letter")
    assert versions.read(spark, path).columns == ["n"] and versions.read(spark, path).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_after_two_merges_equal_sql_and_a_third_changes_nothing(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    path = refresh.merged_table(spark, d)
    current = feed.as_merged(refresh.api_feed_load(spark, d), "feed")
    # The first delivery has the visits of one half of the restaurants only.
    refresh.merge_feed(spark, path, current.filter(F.coalesce(F.col("camis"), F.lit(0)) % 2 == 0))
    refresh.refresh_history(spark, path)
    whole = refresh.feature_refresh(spark, d)
    oracle.assert_same(whole, oracle.duck(refresh.FEATURE_REFRESH_SQL, d))
    before = versions.newest(spark, path), versions.newest(spark, f"{path}/history")
    refresh.feature_refresh(spark, d)
    assert before == (versions.newest(spark, path), versions.newest(spark, f"{path}/history"))
    oracle.assert_same(versions.read(spark, path), oracle.duck(refresh.INSPECTION_REFRESH_MERGE_SQL, d))
