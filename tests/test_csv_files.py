"""CSV files are read whole by one task, so their size is bounded."""

from pyspark.sql import functions as F

from inspecta.plans import ingest


def test_long_tables_become_several_csv_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "CSV_FILE_ROWS", 10)
    table = spark.range(35).select("id", F.concat(F.lit("two\nlines "), F.col("id")).alias("text")).coalesce(1)
    path = str(tmp_path / "table.csv")
    ingest.write_csv(table, path)
    assert len(list((tmp_path / "table.csv").glob("*.csv"))) == 4
    assert sorted(ingest.read_csv(spark, path, table.schema).collect()) == sorted(table.collect())
