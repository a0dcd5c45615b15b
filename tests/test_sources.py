"""CSV exports, JSON pages and samples on small made-up rows."""

import json

from pyspark.sql import functions as F

from inspecta.operators import sampling
from inspecta.plans import refresh
from inspecta.sources.export import read_export


def test_csv_fields_arrive_unchanged_or_missing(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('ROW ID,CAMIS,CUISINE DESCRIPTION\n1,007,"  a ""b"", c\r\nd\\ "\n2,N/A, N/A\n3,"",none\n4,1.#IND,<NA>\n', newline="")
    got = {r.row_id: (r.camis, r.cuisine_description) for r in read_export(spark, str(path)).collect()}
    assert got == {1: ("007", '  a "b", c\r\nd\\ '), 2: (None, " N/A"), 3: (None, "none"), 4: (None, None)}


def test_rows_of_one_csv_file_are_spread_over_tasks(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("CAMIS\n" + "".join(f"{i}\n" for i in range(200)))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join such small partitions again
    try:
        rows = read_export(spark, str(path)).select("camis", "row_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len({r.task for r in rows}) > 1 and sorted(int(r.camis) for r in rows) == list(range(200)) and len({r.row_id for r in rows}) == 200


def test_pages_keep_every_record_and_field(spark, tmp_path):
    one = {"fetch_seq": 1, "fetched_at": "2024-05-01T10:00:00.123456", "camis": "0031", "dba": " Café ", "grade": "", "location": {"type": "Point", "coordinates": [-73.9, 40.7]}}
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "a.json").write_text(json.dumps([one, one], indent=1))
    (tmp_path / "b.json").write_text(json.dumps([{"fetch_seq": 2}]))
    (tmp_path / "c.json").write_text("[]")
    rows = sorted(refresh.api_page_load(spark, str(tmp_path)).collect(), key=lambda r: r.fetch_seq)
    assert [r.fetch_seq for r in rows] == [1, 1, 2]
    first = rows[0]
    assert (first.camis, first.dba, first.grade, first.location_type, first.location_longitude, first.location_latitude) == ("0031", " Café ", "", "Point", -73.9, 40.7)
    assert first.fetched_at.microsecond == 123456
    assert set(rows[2].asDict().values()) == {2, None}


def test_sample_keeps_shares_and_size(spark):
    rows = spark.range(1000).select(F.col("id").alias("row_id"), F.when(F.col("id") % 10 > 2, "a").when(F.col("id") % 10 > 0, "b").alias("s"))
    draw = lambda size, seed=42: {r.row_id: r.s for r in sampling.stratified_sample(rows, ["s"], size, seed=seed).collect()}
    got = draw(33)
    counts = {s: list(got.values()).count(s) for s in ("a", "b", None)}
    assert len(got) == 33 and counts["a"] in (23, 24) and counts["b"] in (6, 7) and counts[None] in (3, 4)
    assert draw(33) == got != draw(33, 1)
    assert len(draw(1000)) == len(draw(5000)) == 1000
