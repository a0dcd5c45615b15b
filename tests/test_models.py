"""Model jobs on small grids: SMOTE parity and neighbours, tuning table, metrics, saving, SHAP laws."""

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from inspecta.operators import features
from inspecta.plans import evaluation, training

GRIDS = {
    "logistic_regression": {"C": [1, 10], "penalty": ["l2"]},
    "random_forest": {"n_estimators": [10], "max_depth": [4], "min_samples_split": [2], "min_samples_leaf": [1]},
    "boosted_trees": {"n_estimators": [8], "max_depth": [3], "learning_rate": [0.1], "subsample": [1.0], "colsample": [1.0]},
}
FOLDS = {"logistic_regression": 2, "random_forest": 2, "boosted_trees": 2}


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.001")


def test_smote_reaches_parity_with_near_neighbours(spark, d):
    out = training.smote_balance(spark, d)
    counts = {r[0]: r[1] for r in out.groupBy("inspection_failed").count().collect()}
    assert counts[0] == counts[1]
    syn = out.filter("is_synthetic").toPandas()
    train = evaluation.split_rows(spark, d, "train").toPandas()
    minority = train.inspection_failed.value_counts().idxmin()
    m = train[train.inspection_failed == minority]
    x = m[list(features.MODEL_FEATURES)].to_numpy()
    pos = {r: i for i, r in enumerate(m.row_id)}
    dist = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    np.fill_diagonal(dist, np.inf)
    kth = np.sort(dist, axis=1)[:, 4]
    near = [dist[pos[s], pos[z]] <= kth[pos[s]] for s, z in zip(syn.source_row_id, syn.neighbour_row_id)]
    assert np.mean(near) >= 0.9
    assert ((syn.gap >= 0) & (syn.gap <= 1)).all()
    # Interpolation: each synthetic row lies between its source and neighbour.
    row = syn.iloc[0]
    xs, zs = x[pos[row.source_row_id]], x[pos[row.neighbour_row_id]]
    assert np.allclose(row[list(features.MODEL_FEATURES)].to_numpy(dtype=float), xs + row.gap * (zs - xs))


def test_grid_table_marks_one_best_per_model(spark, d):
    res = training.grid_search_cv(spark, d, GRIDS, FOLDS).toPandas()
    assert res.groupby("model").is_best.sum().eq(1).all()
    assert res.mean_roc_auc.between(0, 1).all()


def test_saved_boosted_model_scores_like_training(spark, d):
    training.model_save_load(spark, d, GRIDS, FOLDS)
    scored = training.model_batch_scoring(spark, d, GRIDS["boosted_trees"], FOLDS["boosted_trees"])
    again = training.boosted_trees(spark, d, GRIDS["boosted_trees"], FOLDS["boosted_trees"])
    diff = scored.join(again.withColumnRenamed("probability", "p2"), "row_id").agg(F.max(F.abs(F.col("probability") - F.col("p2"))))
    assert diff.first()[0] < 1e-12
    assert scored.filter((F.col("prediction") == 1) != (F.col("probability") > 0.5)).count() == 0


def test_linear_shap_sums_to_log_odds_difference(spark, d):
    shap = training.linear_shap(spark, d, GRIDS["logistic_regression"], FOLDS["logistic_regression"])
    _, model = training.tuned(spark, d, "logistic_regression", GRIDS["logistic_regression"], FOLDS["logistic_regression"])
    w = model.stages[-1].coefficients.toArray()
    vals = shap.toPandas().pivot(index="row_id", columns="feature", values="value")[list(features.MODEL_FEATURES)]
    attr = shap.toPandas().groupby("row_id").attribution.sum()
    expected = vals.to_numpy() @ w - vals.mean().to_numpy() @ w
    assert np.allclose(attr.loc[vals.index].to_numpy(), expected, rtol=1e-9, atol=1e-9)


def test_tree_shap_adds_up_to_model_output(spark, d):
    shap = training.tree_shap(spark, d, GRIDS, FOLDS)
    tot = shap.groupBy("model", "row_id").agg((F.first("base") + F.sum("attribution")).alias("explained"))
    for m, col in (("random_forest", "probability"), ("boosted_trees", "rawPrediction")):
        _, best = training.tuned(spark, d, m, GRIDS[m], FOLDS[m])
        out = best.transform(training.test_rows(spark, d)).select("row_id", vector_to_array(col)[1].alias("y"))
        gap = out.join(tot.filter(F.col("model") == m), "row_id").agg(F.max(F.abs(F.col("y") - F.col("explained"))))
        assert gap.first()[0] < 1e-6


def test_importance_ranks_and_unknown_model(spark, d):
    imp = training.feature_importance(spark, d, "boosted_trees", 20, GRIDS["boosted_trees"], FOLDS["boosted_trees"]).toPandas()
    assert list(imp["rank"]) == list(range(1, len(imp) + 1))
    assert (imp.importance.diff().dropna() <= 0).all()
    with pytest.raises(ValueError):
        training.feature_importance(spark, d, "svm")


def test_stopped_tuning_goes_on_without_repeating_fits(spark, d, monkeypatch):
    grid = {"C": [0.1, 1], "penalty": ["l1", "l2"]}
    fits = []
    whole = training.models.cross_validate

    def stopped(*args):
        for i, rows in enumerate(whole(*args)):
            yield rows
            if i == 2:
                raise KeyboardInterrupt

    monkeypatch.setattr(training.models, "cross_validate", stopped)
    with pytest.raises(KeyboardInterrupt):
        training.tuning_fits(spark, d, "logistic_regression", grid, 2)

    def counted(*args):
        for rows in whole(*args):
            fits.extend(rows)
            yield rows

    monkeypatch.setattr(training.models, "cross_validate", counted)
    got = training.tuning_fits(spark, d, "logistic_regression", grid, 2, budget_seconds=0.5)
    assert len(fits) == 5
    assert got.select("setting", "fold").distinct().count() == got.count() == 8


def test_full_grids_have_8_24_and_48_settings():
    assert [len(training.models.settings(m)) for m in training.models.MODELS] == [8, 24, 48]


def test_half_saved_models_are_not_listed(spark, d):
    folder = training.model_dir(spark, d)
    spark.range(1).write.parquet(f"{folder}/boosted_trees_v1_99990101_000000/metadata")
    assert all(r.saved_at < "9999" for r in training.saved_models(spark, d).collect())


def test_short_ensembles_score_as_if_fitted_alone(spark, d):
    # Boosted trees of 3 rounds are the first 3 of 7; a forest of 7 trees begins with the one of 3.
    for m, extra in (("random_forest", {"min_samples_leaf": [1], "min_samples_split": [2]}), ("boosted_trees", {"learning_rate": [0.1], "subsample": [0.8], "colsample": [0.8]})):
        sample = training.models.tuning_sample(training._weighted_training_rows(spark, d, m), 2, rows=300).persist()
        scores = []
        for lengths in ([3, 7], [3]):
            grid = {"n_estimators": lengths, "max_depth": [3], **extra}
            fits = [row for rows in training.models.cross_validate(m, sample, training.FEATURES, None, grid) for row in rows]
            assert len(fits) == 2 * len(lengths)
            scores.append(sorted(row[:4] for row in fits if "n_estimators=3" in row[1]))
        assert scores[0] == scores[1]


def test_looked_up_restaurants_are_explained(spark, d):
    got = training.lookup_explanation(spark, d, GRIDS["boosted_trees"], FOLDS["boosted_trees"]).toPandas()
    assert got.groupby("row_id").size().eq(45).all() and len(got)
    margin = got.groupby("row_id").attribution.sum() + got.groupby("row_id").base.first()
    chance = got.groupby("row_id").probability.first()
    assert np.allclose(1 / (1 + np.exp(-2 * margin)), chance)
    first = got[got["rank"] == 1].set_index("row_id").attribution
    assert (got.groupby("row_id").attribution.max() == first).all()


def test_few_rows_are_fitted_in_one_task(spark, d):
    grid = GRIDS["boosted_trees"]
    rows = training._weighted_training_rows(spark, d, "boosted_trees")
    seen = []
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    training.models.refit("boosted_trees", training.models.settings("boosted_trees", grid)[0], rows, training.FEATURES)
    for job in set(tracker.getJobIdsForGroup(None)) - before:
        seen += [i.numTasks for i in map(tracker.getStageInfo, tracker.getJobInfo(job).stageIds) if i and "RandomForest" in i.name]
    assert seen and max(seen) == 1
