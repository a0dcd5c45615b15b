"""Predictions of inspection outcomes before the visits take place."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspecta.functions import constants as K
from inspecta.operators import models, previsit
from inspecta.plans import featuring, stages, store

PREVISIT_CODE = store.code_digest("operators/previsit.py", "plans/prediction.py")
ROUNDS, DEPTH = 40, 4


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visits with their outcome and what was known before; written once per input."""
    key = store.fingerprint(spark, [stages.export_path(data_dir)], PREVISIT_CODE)
    return store.materialize(spark, "visits", key, lambda: previsit.visit_table(featuring.staged_history(spark, data_dir)))


def predict(table: DataFrame, first_year: int, seed: int = models.SEED) -> DataFrame:
    """Probability that each visit from `first_year` on fails, learned from all visits before that year.

    Without earlier visits of both outcomes there is nothing to learn: the result is empty.
    """
    past, coming = (table.filter(c) for c in (F.year(previsit.DATE) < first_year, F.year(previsit.DATE) >= first_year))
    if past.select("failed").distinct().count() < 2:
        coming, past = coming.limit(0), coming.limit(0)
        return coming.select("camis", previsit.DATE, "failed", F.lit(0.0).alias("probability"), F.lit(0).alias("prediction"))
    # Trees depend on the order of rows, so it is fixed.
    past = past.repartition(F.col("camis")).sortWithinPartitions("camis", previsit.DATE)
    trees = GBTClassifier(labelCol="failed", maxIter=ROUNDS, maxDepth=DEPTH, stepSize=0.1, minInstancesPerNode=20, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(previsit.FEATURES), outputCol="features"), trees]).fit(past)
    probability = vector_to_array("probability")[1]
    scored = model.transform(coming).select("camis", previsit.DATE, "failed", probability.alias("probability"))
    return scored.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int"))


def previsit_prediction(spark: SparkSession, data_dir: str, first_year: int = K.TEST_YEAR) -> DataFrame:
    """Risk of failure of each visit from `first_year` on, as it could have been known the day before."""
    key = store.fingerprint(spark, [stages.export_path(data_dir)], PREVISIT_CODE, first_year)
    return store.materialize(spark, "previsit", key, lambda: predict(visits(spark, data_dir), first_year))
