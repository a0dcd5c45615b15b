"""Training jobs: balance, tune, refit, score, save and explain the failure classifiers.

Tuning is expensive (the full grids are 8, 24 and 48 settings with 5, 3 and 3
folds), so every fit's score is stored in the shared work folder when it is known,
and a stopped job goes on where it was. The refitted model is stored once per
input; the scoring, importance and explanation jobs reuse it. Every fitted model is
also saved under `{model}_{version}_{time}` in the input's model folder, from which
the newest boosted model is loaded for batch scoring.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspecta.operators import balance, explain, features, metrics, models
from inspecta.plans import evaluation, reporting, stages, store

FEATURES = features.MODEL_FEATURES
# Models and fits depend on this code besides that of the tables.
MODEL_CODE = store.code_digest("operators/balance.py", "operators/models.py", "operators/trial_logistic.py", "operators/trial_trees.py")


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the models that were fitted on this input."""
    return store.table_path(spark, "models", _key(spark, data_dir))


def _key(spark: SparkSession, data_dir: str, *params) -> str:
    return store.fingerprint(spark, [stages.export_path(data_dir)], MODEL_CODE, *params)


def smote_balance(spark: SparkSession, data_dir: str, seed: int = models.SEED) -> DataFrame:
    """Training rows plus synthetic minority rows up to parity."""
    key = _key(spark, data_dir, "smote", seed)
    return store.materialize(
        spark, "balanced", key, lambda: balance.smote(evaluation.split_rows(spark, data_dir, "train"), FEATURES, seed=seed)
    )


def _balanced_for_training(spark, data_dir) -> DataFrame:
    b = smote_balance(spark, data_dir)
    key = F.coalesce(F.col("row_id"), F.xxhash64(F.col("source_row_id"), F.col("neighbour_row_id"), F.col("gap")))
    return b.withColumn("row_key", key)


def scales(spark: SparkSession, data_dir: str) -> list[tuple[str, float, float]]:
    """(feature, mean, scale) fitted on the unbalanced training rows: 45 small rows."""
    return [(r.feature, float(r.mean), float(r.scale)) for r in evaluation.standard_scale(spark, data_dir).collect()]


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("setting", T.StringType()),
        T.StructField("folds", T.IntegerType()),
        T.StructField("mean_roc_auc", T.DoubleType()),
        T.StructField("is_best", T.BooleanType()),
    ]
)


def _tuning_path(spark: SparkSession, data_dir: str, model: str, grid: dict | None, folds: int | None) -> str:
    return store.table_path(spark, f"tuning-{model}", _key(spark, data_dir, model, repr(grid), folds))


FIT_SCHEMA = "model string, setting string, fold int, roc_auc double, seconds double"


def _weighted_training_rows(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    # Boosted trees weight positive rows by the ratio before balancing.
    ratio = evaluation.class_weights(spark, data_dir).first()["neg_pos_ratio"] if model == "boosted_trees" else None
    return models.weights(_balanced_for_training(spark, data_dir), model, positive=ratio)


def tuning_fits(spark: SparkSession, data_dir: str, model: str, grid: dict | None = None, folds: int | None = None,
                budget_seconds: float | None = None) -> DataFrame:
    """Score and duration of every fit of one classifier's grid, in runs of at most about `budget_seconds`.

    Each fit is stored when it is ready; a run does only those that are missing.
    """
    path = f"{_tuning_path(spark, data_dir, model, grid, folds)}/fits"
    k = folds or models.FOLDS[model]
    wanted = len(models.settings(model, grid)) * k

    def finished() -> set[tuple[str, int]]:
        return {(r.setting, r.fold) for r in spark.read.schema(FIT_SCHEMA).parquet(path).collect()} if store.exists(spark, path) else set()

    done = finished()
    if len(done) < wanted:
        sample = models.tuning_sample(_weighted_training_rows(spark, data_dir, model), k).persist()
        sc = scales(spark, data_dir) if model == "logistic_regression" else None
        while len(done) < wanted:
            for rows in models.cross_validate(model, sample, FEATURES, sc, grid, done, budget_seconds):
                spark.createDataFrame(rows, FIT_SCHEMA).coalesce(1).write.mode("append").parquet(path)
            done = finished()
        sample.unpersist()
    return spark.read.schema(FIT_SCHEMA).parquet(path)


def tuning_time_budget(spark: SparkSession, data_dir: str, budget_seconds: float | None = None,
                       grids: dict | None = None, folds: dict | None = None) -> DataFrame:
    """Every fit of the three grids with its score and duration; see `tuning_fits`."""
    grids, folds = grids or {}, folds or {}
    first, *rest = [tuning_fits(spark, data_dir, m, grids.get(m), folds.get(m), budget_seconds) for m in models.MODELS]
    return reduce(DataFrame.unionByName, rest, first)


def tuned(spark: SparkSession, data_dir: str, model: str, grid: dict | None = None, folds: int | None = None,
          version: str = "v1") -> tuple[DataFrame, PipelineModel]:
    """Tuning results and refitted best model of one classifier, computed once per input."""
    base = _tuning_path(spark, data_dir, model, grid, folds)
    # The results are written last, so their marker stands for a complete model.
    if not store.exists(spark, f"{base}/results/_SUCCESS"):
        rows = models.rank_settings(model, tuning_fits(spark, data_dir, model, grid, folds).collect(), grid)
        setting = next(s for s, row in zip(models.settings(model, grid), rows, strict=True) if row[-1])
        sc = scales(spark, data_dir) if model == "logistic_regression" else None
        best = models.refit(model, setting, _weighted_training_rows(spark, data_dir, model), FEATURES, sc)
        best.write().overwrite().save(f"{base}/model")
        saved = f"{model_dir(spark, data_dir)}/{models.saved_name(model, version)}"
        best.write().overwrite().save(saved)
        # Written after the model, the importances mark it as complete.
        for folder in (base, saved):
            spark.createDataFrame(models.importances(best, FEATURES), "feature string, importance double").write.mode(
                "overwrite").parquet(f"{folder}/importance")
        spark.createDataFrame(rows, RESULT_SCHEMA).write.mode("overwrite").parquet(f"{base}/results")
    return spark.read.parquet(f"{base}/results"), PipelineModel.load(f"{base}/model")


def grid_search_cv(spark: SparkSession, data_dir: str, grids: dict | None = None, folds: dict | None = None) -> DataFrame:
    """Mean cross-validated ROC AUC of every setting of every model, with the best marked."""
    grids, folds = grids or {}, folds or {}
    out = None
    for m in models.MODELS:
        res, _ = tuned(spark, data_dir, m, grids.get(m), folds.get(m))
        out = res if out is None else out.unionByName(res)
    return out


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.split_rows(spark, data_dir, "test")


def scored_test(spark: SparkSession, data_dir: str, model: str, grid: dict | None = None, folds: int | None = None) -> DataFrame:
    _, best = tuned(spark, data_dir, model, grid, folds)
    return models.score(best, test_rows(spark, data_dir))


def logistic_regression(spark, data_dir, grid=None, folds=None):
    """Test rows scored by the tuned logistic regression."""
    return scored_test(spark, data_dir, "logistic_regression", grid, folds)


def random_forest(spark, data_dir, grid=None, folds=None):
    """Test rows scored by the tuned random forest."""
    return scored_test(spark, data_dir, "random_forest", grid, folds)


def boosted_trees(spark, data_dir, grid=None, folds=None):
    """Test rows scored by the tuned gradient-boosted trees."""
    return scored_test(spark, data_dir, "boosted_trees", grid, folds)


def model_training_run(spark: SparkSession, data_dir: str, grids: dict | None = None, folds: dict | None = None) -> DataFrame:
    """Tunes, refits and evaluates the three classifiers; one row of test metrics per model."""
    grids, folds = grids or {}, folds or {}
    longs = []
    for m in models.MODELS:
        s = scored_test(spark, data_dir, m, grids.get(m), folds.get(m))
        longs.append(s.select(F.lit(m).alias("model"), F.col("inspection_failed").alias("label"), "probability", "prediction"))
    scored = longs[0].unionByName(longs[1]).unionByName(longs[2])
    conf = metrics.confusion(scored, group="model")
    auc = metrics.roc_auc(scored, group="model")
    return conf.select(
        "model", F.col("rows").alias("test_rows"), "tp", "fp", "tn", "fn", *metrics.rate_columns()
    ).join(auc, "model")


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completely saved models of this input: model, name, version and save time."""
    jvm = spark.sparkContext._jvm
    folder = model_dir(spark, data_dir)
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []
    rows = []
    for n in names:
        for m in models.MODELS:
            if n.startswith(m + "_") and store.exists(spark, f"{folder}/{n}/importance/_SUCCESS"):
                version, day, clock = n[len(m) + 1:].rsplit("_", 2)
                rows.append((m, n, version, f"{day}_{clock}", f"{folder}/{n}"))
    return spark.createDataFrame(rows, "model string, name string, version string, saved_at string, path string")


def load_model(spark: SparkSession, data_dir: str, name: str | None = None, model: str = "boosted_trees") -> PipelineModel | None:
    """Loads a saved model by name, or the newest saved model of a kind; None when there is none."""
    saved = saved_models(spark, data_dir)
    if name:
        hits = saved.filter(F.col("name") == name).collect()
    else:
        hits = saved.filter(F.col("model") == model).orderBy(F.desc("saved_at"), F.desc("name")).limit(1).collect()
    return PipelineModel.load(hits[0]["path"]) if hits else None


def model_save_load(spark: SparkSession, data_dir: str, grids: dict | None = None, folds: dict | None = None) -> DataFrame:
    """Saves the three fitted models and lists every saved model, marking the newest boosted one."""
    grids, folds = grids or {}, folds or {}
    for m in models.MODELS:
        tuned(spark, data_dir, m, grids.get(m), folds.get(m))
    saved = saved_models(spark, data_dir)
    newest = saved.filter(F.col("model") == "boosted_trees").agg(F.max("saved_at").alias("_n"))
    newest_boosted = (F.col("saved_at") == F.col("_n")) & (F.col("model") == "boosted_trees")
    return saved.crossJoin(F.broadcast(newest)).select(
        "model", "name", "version", "saved_at", newest_boosted.alias("newest_boosted")
    )


def model_batch_scoring(spark: SparkSession, data_dir: str, grid: dict | None = None, folds: int | None = None) -> DataFrame:
    """Scores the test rows with the newest saved boosted-tree model and writes the scores."""
    tuned(spark, data_dir, "boosted_trees", grid, folds)
    model = load_model(spark, data_dir, model="boosted_trees")
    key = _key(spark, data_dir, "batch_scores", repr(grid), folds, time.time_ns())
    path = store.table_path(spark, "scores", key)
    models.score(model, test_rows(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_importance(spark: SparkSession, data_dir: str, model: str = "boosted_trees", k: int = 20,
                       grid: dict | None = None, folds: int | None = None) -> DataFrame:
    """The k most important features of a trained model, rank 1 first."""
    if model not in models.MODELS:
        raise ValueError(f"model {model} was not trained")
    tuned(spark, data_dir, model, grid, folds)
    stored = spark.read.parquet(f"{_tuning_path(spark, data_dir, model, grid, folds)}/importance").collect()
    pairs = sorted(stored, key=lambda p: (-p[1], p[0]))[:k]
    rows = [(model, i + 1, f, float(v)) for i, (f, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


def linear_shap(spark: SparkSession, data_dir: str, grid: dict | None = None, folds: int | None = None) -> DataFrame:
    """Per-row, per-feature attribution w_j · (x_j − m_j) of the logistic regression's log-odds.

    x is the scaled test row and m the mean scaled row of the explained rows.
    The 45 weights are broadcast as literals; the mean is a one-row aggregate.
    """
    _, best = tuned(spark, data_dir, "logistic_regression", grid, folds)
    scaler = best.stages[0]
    w = best.stages[-1].coefficients.toArray().tolist()
    scaled = scaler.transform(test_rows(spark, data_dir)).select("row_id", *FEATURES)
    means = scaled.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(FEATURES)])
    joined = scaled.crossJoin(F.broadcast(means))
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"), F.col(c).alias("value"),
                (F.lit(w[i]) * (F.col(c) - F.col(f"_m{i}"))).alias("attribution"),
            )
            for i, c in enumerate(FEATURES)
        ]
    )
    return joined.select("row_id", F.inline(cells))


def tree_shap(spark: SparkSession, data_dir: str, grids: dict | None = None, folds: dict | None = None) -> DataFrame:
    """Exact tree SHAP values of every test row for the forest and the boosted trees."""
    grids, folds = grids or {}, folds or {}
    out = None
    for m in ("random_forest", "boosted_trees"):
        tuned(spark, data_dir, m, grids.get(m), folds.get(m))
        path = f"{_tuning_path(spark, data_dir, m, grids.get(m), folds.get(m))}/model"
        e = explain.explain(spark, path, test_rows(spark, data_dir), FEATURES)
        out = e if out is None else out.unionByName(e)
    return out


def lookup_explanation(spark: SparkSession, data_dir: str, grid: dict | None = None, folds: int | None = None) -> DataFrame:
    """Why each restaurant that was looked up by id is predicted to fail or pass, by the boosted trees.

    One row per feature of the restaurant's latest inspection row, whatever its year: the
    feature's value and attribution, ranked from what raises the risk most, the mean margin
    `base` and the predicted probability.
    """
    found = reporting.id_lookup(spark, data_dir).filter(F.col("status") == "found").select("row_id").distinct()
    rows = evaluation.model_features(spark, data_dir).join(found, "row_id", "left_semi")
    restaurants = stages.cleaned(spark, data_dir).select("row_id", "camis")
    _, best = tuned(spark, data_dir, "boosted_trees", grid, folds)
    scored = models.score(best, rows).select("row_id", "probability")
    values = rows.select("row_id", F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURES])))
    path = f"{_tuning_path(spark, data_dir, 'boosted_trees', grid, folds)}/model"
    parts = explain.explain(spark, path, rows, FEATURES)
    rank = F.row_number().over(Window.partitionBy("row_id").orderBy(F.desc("attribution"), "feature"))
    joined = parts.join(values, ["row_id", "feature"]).join(scored, "row_id").join(restaurants, "row_id")
    return joined.select("row_id", "camis", "feature", "value", "attribution", "base", "probability", rank.alias("rank"))
