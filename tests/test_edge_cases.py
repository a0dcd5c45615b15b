"""Values at the edges of the rules, with results worked out by hand."""

import contextlib
import io

from pyspark.sql import functions as F

from inspecta.functions import columns as C
from inspecta.functions import constants as K
from inspecta.operators import cleaning, lookup, reports
from inspecta.plans import ingest


def test_only_decimal_text_is_a_number(spark):
    texts = ["12", " 12.0 ", "-3.5", "+.5", "1e2", "12d", "5D", "2f", "0x1p3", "NaN", "Infinity", "1e999", "", "-", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(C.parse_decimal("t").alias("n")).collect()
    assert [r.n for r in got] == [12, 12, -3.5, 0.5, 100, *[None] * 10]


def test_whole_numbers_in_all_forms(spark):
    texts = ["12", "12.0", " 12\n", "12\n", "-12", "12.5", "0012", "9" * 15, "1e3", "", "1 2", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(C.parse_whole_number("t").alias("n")).collect()
    assert [r.n for r in got] == [12, 12, 12, 12, -12, None, 12, 10**15 - 1, 1000, None, None, None]


def test_edges_are_stripped_without_regular_expressions(spark):
    """Replacing by a regular expression at every position of every text took much of the time of cleaning."""
    # Invented texts: every kind of white space around a word with a space inside.
    texts = [f"{space}a{space}b{space}{space}" for space in K.EDGE_SPACE] + ["", "\t\n", "é ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "dba string").withColumns({"row_id": F.lit(1), "score": F.col("dba")})
    stripped = rows.select(C.strip_edges("dba").alias("t"), F.regexp_replace("dba", f"^{K.EDGE_SPACE_CLASS}+|{K.EDGE_SPACE_CLASS}+$", "").alias("same")).collect()
    assert [r.t for r in stripped] == [f"a{space}b" for space in K.EDGE_SPACE] + ["", "", "é", None] == [r.same for r in stripped]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        rows.select(*cleaning.typed_fields(rows)).explain()
    assert "regexp_replace" not in plan.getvalue()


def test_leading_zeros_of_any_length_are_read(spark):
    rows = [("00000000000031234567", True, 31234567), ("+031234567", True, 31234567), ("0", False, 0), ("-0031234567", False, -31234567), ("9" * 40, False, None), ("1 2", False, None), (None, False, None)]
    got = spark.createDataFrame(rows, "t string, valid boolean, n long").select("valid", "n", C.is_valid_camis("t").alias("v"), C.whole_text("t").alias("w"), reports.year_number(F.lit("000000000000002024")).alias("y")).collect()
    assert all((r.valid, r.n, r.y) == (r.v, r.w, 2024) for r in got)


def test_id_lookup_with_leading_zeros(spark):
    cleaned = spark.sql("SELECT 1L row_id, 31234567L camis, 'A' dba, timestamp_ntz'2024-01-02' inspection_date, 5.0D score, 'A' grade")
    requests = spark.createDataFrame([(1, "CAMIS ID", "0000000000000000031234567")], "request_id long, search_by string, search_text string")
    assert [(r.status, r.camis) for r in lookup.id_lookups(cleaned, requests).collect()] == [("found", 31234567)]


def test_scores_on_bin_edges(spark):
    scores = spark.createDataFrame([(float(s),) for s in range(111)], "score double")
    bins = reports.score_histogram(scores).collect()
    for b in bins:
        last = b.bin == 50
        assert b.rows == sum(b.lower <= s and (s < b.upper or last) for s in range(111)), b
    assert sum(b.rows for b in bins) == 111


def test_csv_keeps_spaces_and_marker_like_text(spark, tmp_path):
    texts = ["  edge ", "\\N", "\\\\N", "", None, 'a "b", c\nd', "\\", "N", "\t"]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    ingest.write_csv(table, str(tmp_path / "t"))
    assert {r.id: r.t for r in ingest.read_csv(spark, str(tmp_path / "t"), table.schema).collect()} == dict(enumerate(texts))
