"""Hand-made cases: history windows, label and band boundaries, metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inspecta.functions import columns as C
from inspecta.operators import features, history


def d(s):
    return dt.datetime.fromisoformat(s)


def test_history_scan_matches_hand_values(spark):
    # Two restaurants; rows 2 and 3 share a visit. Values worked out by hand.
    rows = [
        (1, 1, d("2023-01-10"), 10.0, 0), (2, 1, d("2023-06-15"), 20.0, 1), (3, 1, d("2023-06-15"), 20.0, 1),
        (4, 1, d("2024-07-01"), None, 0), (5, 1, d("2024-08-01"), 12.0, 0),
        (6, 2, d("2023-03-01"), 30.0, 1), (7, 2, d("2024-03-01"), 8.0, 0),
    ]
    df = spark.createDataFrame(rows, "row_id long, camis long, inspection_date timestamp_ntz, score double, inspection_failed int")
    df = df.withColumn("critical_flag", F.lit(None).cast("string"))
    for width in (1, 2, 1 << 16):
        s = history.history_scan(df, slice_width=width)
        got = {r.row_id: r for r in s.select("row_id", *history.history_columns(s), "day_pos", "year_pos").collect()}
        assert [got[i].prev_inspection_count for i in range(1, 8)] == [0, 1, 2, 3, 4, 0, 1]
        assert got[3].historical_fail_rate == pytest.approx(0.5)
        assert got[4].historical_avg_score == pytest.approx(50 / 3)
        assert got[5].historical_avg_score == pytest.approx(50 / 3)
        assert got[3].score_trend == 10.0 and got[4].score_trend == 0.0 and got[5].score_trend is None
        assert got[5].prev_score is None and got[4].prev_score == 20.0
        assert [got[i].consecutive_fails for i in range(1, 8)] == [0, 0, 1, 2, 0, 0, 1]
        assert [got[i].consecutive_passes for i in range(1, 8)] == [0, 1, 0, 0, 1, 0, 0]
        assert got[6].historical_fail_rate is None
        assert [got[i].year_pos + 1 for i in range(1, 8)] == [1, 2, 3, 1, 2, 1, 1]


def test_failure_label_boundaries(spark):
    rows = [(13.0, None, None), (14.0, None, None), (None, None, None), (5.0, None, "Z"), (5.0, "CRITICAL", None)]
    df = spark.createDataFrame(rows, "score double, critical_flag string, grade string")
    assert [r[0] for r in df.select(C.failure_label()).collect()] == [0, 1, 0, 1, 1]


def test_grade_and_risk_bands(spark):
    df = spark.createDataFrame([(13.0,), (13.5,), (27.0,), (28.0,), (None,)], "score double")
    assert [r[0] for r in df.select(C.grade_from_score()).collect()] == ["A", "B", "B", "C", None]
    p = spark.createDataFrame([(0.39,), (0.4,), (0.7,), (None,)], "p double")
    assert [r[0] for r in p.select(C.risk_level("p")).collect()] == ["LOW", "MEDIUM", "HIGH", "LOW"]


def test_cuisine_group_first_match(spark):
    df = spark.createDataFrame([("LATIN AMERICAN",), ("PIZZA/ITALIAN",), ("MEXICAN",), (None,)], "c string")
    assert [r[0] for r in df.select(C.cuisine_category("c")).collect()] == ["AMERICAN", "EUROPEAN", "LATIN", "OTHER"]


def test_camis_validity(spark):
    vals = [(" 31234567 ",), ("31234567.0",), ("4001-2345",), ("abc",), ("12.5",), ("999999999",), ("",), (None,),
            ("9999999",), ("10000000",)]
    df = spark.createDataFrame(vals, "v string")
    assert [r[0] for r in df.select(C.is_valid_camis("v")).collect()] == [True, False, False, False, False, False, False, False, False, True]


@pytest.fixture()
def scored(spark):
    rows = [(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.6), (0, 0.3), (0, 0.1)]
    return spark.createDataFrame(rows, "label int, probability double").withColumn(
        "prediction", C.flag(F.col("probability") > 0.5)
    )


def test_feature_list_has_45():
    assert len(features.MODEL_FEATURES) == 45 and len(set(features.MODEL_FEATURES)) == 45


def test_approximate_reports_within_bounds(spark, data_root):
    import os

    import numpy as np

    from inspecta.plans import reporting, stages

    d = os.path.join(data_root, "sf0.01")
    cleaned = stages.cleaned(spark, d)
    exact = cleaned.filter(F.col("camis").isNotNull()).groupBy("boro", F.year("inspection_date").alias("year")).agg(
        F.count_distinct("camis").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    est = reporting.approx_distinct_restaurants(spark, d).join(exact, ["boro", "year"]).toPandas()
    assert (est.rows == est.n).all()
    assert ((est.restaurants - est.exact).abs() <= 0.05 * est.exact).all()
    q = reporting.approx_score_quantiles(spark, d).toPandas()
    scores = cleaned.filter(F.col("score").isNotNull() & F.col("cuisine_description").isNotNull()).toPandas()
    for row in q.itertuples():
        s = np.sort(scores[scores.cuisine_description == row.cuisine_description].score.to_numpy())
        n = len(s)
        assert n == row.rows
        for value, target in ((row.p50, 0.5 * n), (row.p90, 0.9 * n)):
            lo, hi = np.searchsorted(s, value, "left"), np.searchsorted(s, value, "right")
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_one_hot_marks_exactly_one_value(spark):
    # Hand-made rows; the null borough and unknown cuisine are deliberate odd rows.
    rows = [("QUEENS", "Thai"), ("STATEN ISLAND", None), (None, "Pizza/Italian"), ("BRONX", "Ethiopian")]
    df = spark.createDataFrame(rows, "boro string, cuisine_description string")
    out = df.select(
        *C.one_hot("boro", ("MANHATTAN", "QUEENS", "BRONX", "STATEN ISLAND"), "boro"),
        *C.one_hot(C.cuisine_category("cuisine_description"), features.CUISINE_GROUP_VALUES, "cuisine"),
    ).collect()
    assert [r["boro_QUEENS"] for r in out] == [True, False, False, False]
    assert [r["boro_STATEN ISLAND"] for r in out] == [False, True, False, False]
    assert not any(r[c] for r in out[2:3] for c in ("boro_MANHATTAN", "boro_QUEENS", "boro_BRONX", "boro_STATEN ISLAND"))
    groups = [[g for g in features.CUISINE_GROUP_VALUES if r[f"cuisine_{g}"]] for r in out]
    assert groups == [["ASIAN"], ["OTHER"], ["EUROPEAN"], ["OTHER"]]


def test_feature_catalog_groups():
    assert sum(len(v) for v in features.FEATURE_GROUPS.values()) == 36
    assert list(features.FEATURE_GROUPS) == [
        "historical", "temporal", "geographic", "cuisine", "inspection_pattern", "violation",
    ]


def test_featured_table_one_hot_agrees_with_codes(spark, data_root):
    import os

    from inspecta.plans import featuring

    table = featuring.featured(spark, os.path.join(data_root, "odd"))
    assert all(c in table.columns for c in features.ONE_HOT_COLUMNS)
    boro_hot = F.coalesce(*[F.when(F.col(f"`boro_{b}`"), F.lit(b)) for b in ("MANHATTAN", "BROOKLYN", "QUEENS", "BRONX", "STATEN ISLAND")])
    group_hot = F.coalesce(*[F.when(F.col(f"cuisine_{g}"), F.lit(g)) for g in features.CUISINE_GROUP_VALUES])
    hot_counts = sum(F.col(f"`{c}`").cast("int") for c in features.ONE_HOT_COLUMNS)
    bad = table.filter(
        ~boro_hot.eqNullSafe(F.col("boro")) | (group_hot != F.col("cuisine_category")) | (hot_counts != 2)
    )
    assert bad.count() == 0
    present = {f: p for _, f, p in features.feature_catalog(table)}
    assert all(present.values())
    assert features.feature_group(table, "geographic").columns[0] == "row_id"
    assert len(features.feature_group(table, "geographic").columns) == 8
