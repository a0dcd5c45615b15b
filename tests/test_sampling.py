"""Samples of exact size from many partitions."""

from pyspark.sql import functions as F

from inspecta.operators import sampling


def test_a_stratum_is_cut_down_in_parts_before_one_task_gets_it(spark):
    rows = spark.range(0, 4000, 1, 40).select(F.col("id").alias("row_id"), (F.col("id") % 4 == 0).cast("int").alias("kind"))
    drawn = sampling.stratified_sample(rows, ["kind"], 100)
    assert {r.kind: r["count"] for r in drawn.groupBy("kind").count().collect()} == {0: 75, 1: 25}
    plan = drawn._jdf.queryExecution().optimizedPlan().toString()
    assert any("WindowGroupLimit" in line and "_part" in line for line in plan.splitlines())
