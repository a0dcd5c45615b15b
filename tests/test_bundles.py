"""Jobs that bundle several reports: every table is written and the parts agree with their own jobs."""

import os

from pyspark.sql import functions as F

from inspecta.plans import reporting


def test_dashboard_refresh_writes_every_table(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    index = {r.table: r for r in reporting.dashboard_refresh(spark, d).collect()}
    assert {"headline_kpis", "monthly_trend", "cuisine_fail_ranking", "map_points", "faceted_filter"} <= set(index)
    for name, row in index.items():
        assert spark.read.parquet(row.path).count() == row.rows
    assert index["headline_kpis"].rows == 1
    kpi = spark.read.parquet(index["headline_kpis"].path).first()
    assert kpi.inspections == reporting.headline_kpis(spark, d).first().inspections


def test_exploratory_report_sections(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rep = reporting.exploratory_report(spark, d)
    sections = {r.section for r in rep.select("section").distinct().collect()}
    assert {"missing", "overview", "score_bins", "grade_share", "borough_fail_rate", "seasonal_fail_rate",
            "top_violations", "monthly_fail_rate"} <= sections
    bins = rep.filter(F.col("section") == "score_bins").agg(F.sum(F.col("value").cast("long"))).first()[0]
    scored = spark.read.parquet(os.path.join(d, "inspection_export.parquet"))
    assert bins > 0 and bins <= scored.count()
