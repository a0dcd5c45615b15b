"""Model matrix, split reports and evaluation jobs.

The evaluation jobs score the test split with a deterministic stand-in model,
the historical failure rate of each row, so their results are exact and
checkable; the same operators evaluate the trained models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.functions import columns as C
from inspecta.functions import constants as K
from inspecta.operators import features, metrics
from inspecta.plans import stages, store
from inspecta.plans.featuring import FEATURES_CTE, featured


def model_features(spark: SparkSession, data_dir: str, test_year: int = K.TEST_YEAR) -> DataFrame:
    """The model matrix: 45 sanitised numeric features, label and temporal split per row.

    The matrix is written to the shared work folder, partitioned by split, so
    training and test jobs read only their part.
    """
    key = store.fingerprint(spark, [stages.export_path(data_dir)], test_year)
    return store.materialize(spark, "model_matrix", key, lambda: features.model_matrix(featured(spark, data_dir), test_year), partition_by=["split"]).select(
        "row_id", "split", "inspection_failed", *features.MODEL_FEATURES
    )


def split_rows(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return model_features(spark, data_dir).filter(F.col("split") == split)


def temporal_split(spark, data_dir):
    """Size and failure rate of the training and test splits."""
    return (
        model_features(spark, data_dir)
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("inspection_failed").alias("positive_rate"))
    )


def class_weight_table(train: DataFrame, label: str = "inspection_failed") -> DataFrame:
    """Balanced weight n / (k · n_c) per class and the negative-to-positive ratio."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    tot = counts.agg(
        F.sum("rows").alias("_n"),
        F.count(F.lit(1)).alias("_k"),
        F.sum(F.when(F.col(label) == 0, F.col("rows"))).alias("_n0"),
        F.sum(F.when(F.col(label) == 1, F.col("rows"))).alias("_n1"),
    )
    return counts.crossJoin(F.broadcast(tot)).select(
        F.col(label).cast("int").alias(label),
        "rows",
        (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight"),
        (F.coalesce(F.col("_n0"), F.lit(0)) / F.col("_n1")).alias("neg_pos_ratio"),
    )


def class_weights(spark, data_dir):
    return class_weight_table(split_rows(spark, data_dir, "train"))


def scaling_table(train: DataFrame, columns=features.MODEL_FEATURES) -> DataFrame:
    """Mean and population standard deviation (1 when 0) of each feature, in one pass."""
    t = train.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return t.select(F.inline(entries))


def standard_scale(spark, data_dir):
    return scaling_table(split_rows(spark, data_dir, "train"))


def stand_in_scored(spark: SparkSession, data_dir: str, score: str = "historical_fail_rate") -> DataFrame:
    """Test rows scored by one feature used as a probability."""
    return split_rows(spark, data_dir, "test").select(
        "row_id",
        F.col("inspection_failed").alias("label"),
        F.col(score).alias("probability"),
        C.flag(F.col(score) > 0.5).alias("prediction"),
    )


def binary_metrics(spark, data_dir):
    return metrics.binary_metrics(stand_in_scored(spark, data_dir))


def roc_auc(spark, data_dir):
    return metrics.roc_auc(stand_in_scored(spark, data_dir))


def approx_roc_auc(spark, data_dir):
    return metrics.approx_roc_auc(stand_in_scored(spark, data_dir))


def confusion_matrix(spark, data_dir):
    return metrics.confusion_matrix(stand_in_scored(spark, data_dir))


def classification_report(spark, data_dir):
    return metrics.classification_report(stand_in_scored(spark, data_dir))


def roc_curve(spark, data_dir):
    return metrics.roc_curve(stand_in_scored(spark, data_dir))


STAND_IN_MODELS = ("historical_fail_rate", "cuisine_risk_score", "zipcode_risk_score")


def comparison_table(scored: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC per model of a long scored table."""
    rates = metrics.binary_metrics(scored, group="model").drop("rows")
    auc = metrics.roc_auc(scored, group="model")
    return rates.join(auc, "model")


def model_comparison(spark, data_dir):
    """Side-by-side metrics of three stand-in score columns on the test rows."""
    test = split_rows(spark, data_dir, "test")
    longs = [
        test.select(
            F.lit(m).alias("model"),
            F.col("inspection_failed").alias("label"),
            F.col(m).alias("probability"),
            C.flag(F.col(m) > 0.5).alias("prediction"),
        )
        for m in STAND_IN_MODELS
    ]
    scored = longs[0].unionByName(longs[1]).unionByName(longs[2])
    return comparison_table(scored)


# ---- Check SQL: each result stated in plain SQL over the raw tables --------

FEATURE_VALUES = ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS {c}"
    for c in features.MODEL_FEATURES
)

MODEL_MATRIX_CTE = f"""{FEATURES_CTE},
mm AS (
  SELECT c.row_id, CASE WHEN year(c.inspection_date) < 2024 THEN 'train' ELSE 'test' END AS split,
         CAST(f.inspection_failed AS INTEGER) AS inspection_failed, {FEATURE_VALUES}
  FROM cleaned c JOIN feat f USING (row_id)
),
sc AS (
  SELECT row_id, inspection_failed AS label, historical_fail_rate AS probability,
         CASE WHEN historical_fail_rate > 0.5 THEN 1 ELSE 0 END AS prediction FROM mm WHERE split = 'test'
),
cm AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM sc
)"""

MODEL_FEATURES_SQL = f"WITH {MODEL_MATRIX_CTE}\nSELECT * FROM mm"

TEMPORAL_SPLIT_SQL = f"""WITH {MODEL_MATRIX_CTE}
SELECT split, count(*) AS rows, avg(inspection_failed) AS positive_rate FROM mm GROUP BY 1"""

CLASS_WEIGHTS_SQL = f"""WITH {MODEL_MATRIX_CTE},
c AS (SELECT inspection_failed, count(*) AS rows FROM mm WHERE split = 'train' GROUP BY 1)
SELECT inspection_failed, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight,
       coalesce((SELECT sum(rows) FROM c WHERE inspection_failed = 0), 0) / (SELECT sum(rows) FROM c WHERE inspection_failed = 1) AS neg_pos_ratio
FROM c"""

_scale_rows = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM t"
    for c in features.MODEL_FEATURES
)
STANDARD_SCALE_SQL = f"WITH {MODEL_MATRIX_CTE},\nt AS (SELECT * FROM mm WHERE split = 'train')\n{_scale_rows}"

_div = "CASE WHEN {d} = 0 THEN 0.0 ELSE {n} / {d} END"
_prec = _div.format(n="tp", d="(tp + fp)")
_rec = _div.format(n="tp", d="(tp + fn)")

BINARY_METRICS_SQL = f"""WITH {MODEL_MATRIX_CTE},
r AS (SELECT rows, {_div.format(n="(tp + tn)", d="rows")} AS accuracy, {_prec} AS precision, {_rec} AS recall FROM cm)
SELECT rows, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r"""

ROC_AUC_SQL = f"""WITH {MODEL_MATRIX_CTE},
s AS (SELECT probability, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM sc GROUP BY 1),
c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc FROM c"""

CONFUSION_MATRIX_SQL = f"""WITH {MODEL_MATRIX_CTE}
SELECT 'Pass' AS actual, 'Pass' AS predicted, tn AS rows FROM cm
UNION ALL SELECT 'Pass', 'Fail', fp FROM cm UNION ALL SELECT 'Fail', 'Pass', fn FROM cm UNION ALL SELECT 'Fail', 'Fail', tp FROM cm"""

CLASSIFICATION_REPORT_SQL = f"""WITH {MODEL_MATRIX_CTE},
k AS (SELECT rows, tn + fp AS s0, tp + fn AS s1,
             {_div.format(n="tn", d="(tn + fn)")} AS p0, {_div.format(n="tn", d="(tn + fp)")} AS r0,
             {_prec} AS p1, {_rec} AS r1, {_div.format(n="(tp + tn)", d="rows")} AS acc FROM cm),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM k)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, rows FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, rows FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN rows = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / rows END,
                 CASE WHEN rows = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / rows END,
                 CASE WHEN rows = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / rows END, rows FROM f"""

ROC_CURVE_SQL = f"""WITH {MODEL_MATRIX_CTE},
s AS (SELECT probability, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM sc GROUP BY 1),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM s),
c AS (SELECT probability, sum(pos) OVER (ORDER BY probability DESC) AS cp, sum(neg) OVER (ORDER BY probability DESC) AS cn FROM s)
SELECT CAST('infinity' AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL SELECT probability, CASE WHEN N = 0 THEN 0.0 ELSE cn / N END, CASE WHEN P = 0 THEN 0.0 ELSE cp / P END FROM c, t"""

_stand_in_rows = " UNION ALL ".join(
    f"SELECT '{m}' AS model, inspection_failed AS label, {m} AS probability, "
    f"CASE WHEN {m} > 0.5 THEN 1 ELSE 0 END AS prediction FROM mm WHERE split = 'test'"
    for m in STAND_IN_MODELS
)

MODEL_COMPARISON_SQL = f"""WITH {MODEL_MATRIX_CTE},
s AS ({_stand_in_rows}),
c AS (SELECT model, count(*) AS rows,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
      FROM s GROUP BY model),
r AS (SELECT model, {_div.format(n="(tp + tn)", d="rows")} AS accuracy, {_prec} AS precision, {_rec} AS recall FROM c),
g AS (SELECT model, probability, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY model, probability),
b AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY probability
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
a AS (SELECT model, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
      FROM b GROUP BY model)
SELECT r.model, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1, roc_auc
FROM r JOIN a USING (model)"""
