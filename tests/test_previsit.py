"""Predictions before a visit know nothing of the visit or of later rows."""

import os

from pyspark.sql import functions as F

from inspecta.operators import features, previsit
from inspecta.plans import prediction, stages


def test_later_rows_change_no_earlier_probability(spark, data_root):
    cleaned = stages.cleaned(spark, os.path.join(data_root, "sf0.001"))
    later = F.col("inspection_date") >= "2025-03-01"
    changed = cleaned.withColumns({
        "score": F.when(later, 99.0).otherwise(F.col("score")), "grade": F.when(later, "C").otherwise(F.col("grade")),
        "violation_code": F.when(later, "04L").otherwise(F.col("violation_code")), "critical_flag": F.when(later, "CRITICAL").otherwise(F.col("critical_flag")),
    })
    first, second = (
        {(r.camis, r.inspection_date): r for r in prediction.predict(previsit.visit_table(features.history_stage(rows)).checkpoint(), 2024).collect()}
        for rows in (cleaned, changed)
    )
    known = [k for k in first if str(k[1]) <= "2025-03-01 00"]
    assert first.keys() == second.keys() and len(known) > 20
    assert all(first[k].probability == second[k].probability for k in known)
    assert all(r.prediction == (r.probability > 0.5) for r in first.values())
    failed, chance = (sum(getattr(r, c) for r in first.values()) / len(first) for c in ("failed", "probability"))
    assert abs(failed - chance) <= 0.1


def test_rates_count_earlier_days_only(spark):
    rows = spark.createDataFrame([("a", d, y) for d, y in [(1, 1), (1, 0), (2, 1), (2, 1), (5, 0)]] + [(None, 1, 1)], "zipcode string, inspection_date int, inspection_failed int")
    got = previsit.rates_before(rows, "zipcode", 2).orderBy("inspection_date").collect()
    assert [r.zipcode_rate for r in got] == [None, 0.5, 0.75]


def test_nothing_to_learn_from_gives_no_prediction(spark, data_root):
    visits = previsit.visit_table(features.history_stage(stages.cleaned(spark, os.path.join(data_root, "sf0.001"))))
    assert prediction.predict(visits, 1800).collect() == []
