"""Model jobs: training set, split, cross-validated fits, holdout metrics and scoring.

The feature table is written once and read back, so every fit starts from stored files, and
the small training set is cached for the iterative fits and released afterwards.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightwatch.operators import metrics, models, timing
from blightwatch.plans.buildings import building_features, feature_table
from blightwatch.plans.feeds import cleaned_feeds
from blightwatch.plans.output import stored
from blightwatch.session import fresh_path
from blightwatch.settings import FEATURE_COLUMNS, SEED

DEFAULT_SCORE = "blights_sum_FineAmt"
DEFAULT_THRESHOLD = 500.0


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """id, a 12-value feature vector and the label per building."""
    return models.assemble_features(feature_table(spark, base_dir))


def train_test_split(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Each building id in 'train' (80%) or 'test' (20%), repeatably."""
    return models.split_training_set(assemble_features(spark, base_dir), seed).select("id", "label", "split")


def index_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label values with their counts and frequency indices."""
    return models.label_indices(feature_table(spark, base_dir))


def area_under_roc(spark: SparkSession, base_dir: str, score: str = DEFAULT_SCORE) -> DataFrame:
    """AUC of one feature column (default: total fines) against the label, over all buildings.

    The (score, label) pairs are written once; the label counts and the evaluator's sort both
    read the stored pairs instead of recomputing the feature table.
    """
    pairs = stored(spark, feature_table(spark, base_dir).select(score, "label"), "score_label_pairs")
    return metrics.area_under_roc(pairs, score)


def confusion_matrix(
    spark: SparkSession, base_dir: str, score: str = DEFAULT_SCORE, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Buildings by label and by a thresholded score (default: total fines above 500)."""
    features = feature_table(spark, base_dir)
    return metrics.confusion_counts(features, metrics.threshold_prediction(score, threshold))


@dataclass
class ModelRun:
    """The fitted models on one split, with where they are stored."""

    training: DataFrame
    fitted: dict[str, models.FittedModel]
    paths: dict[str, str]


def fit_models(
    spark: SparkSession, base_dir: str, model_dir: str | None = None, seed: int = SEED, names: tuple[str, ...] = models.MODELS
) -> ModelRun:
    """Fit the named models under cross-validation on the train split and store them.

    The cross-validations are independent, so each is submitted from its own thread and
    their Spark jobs share the cluster instead of waiting for each other.
    """
    features = building_features(spark, base_dir)
    training = models.split_training_set(models.assemble_features(features), seed)
    training = stored(spark, training, "training_set").cache()
    train = training.filter(F.col("split") == "train")
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {name: pool.submit(models.cross_validated_fit, name, train, seed=seed) for name in names}
        fitted = {name: future.result() for name, future in futures.items()}
    base = model_dir or fresh_path(spark, "models")
    paths = {}
    for name, fit in fitted.items():
        paths[name] = f"{base}/{name}"
        fit.model.write().save(paths[name])
    return ModelRun(training=training, fitted=fitted, paths=paths)


def holdout_scores(run: ModelRun, model: str) -> DataFrame:
    """Probability of label 1 and prediction of one fitted model for each test building."""
    test = run.training.filter(F.col("split") == "test")
    return models.score(run.fitted[model].model, test)


def compare_models(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Holdout AUC and confusion counts of both models, trained on one shared split."""
    run = fit_models(spark, base_dir, model_dir)
    rows = []
    for name in models.MODELS:
        scored = holdout_scores(run, name)
        cells = metrics.confusion_counts(scored, "prediction").collect()
        counts = {(r["label"], r["prediction"]): r["count"] for r in cells}
        tn, fp, fn, tp = counts[(0.0, 0.0)], counts[(0.0, 1.0)], counts[(1.0, 0.0)], counts[(1.0, 1.0)]
        auc = metrics.exact_auc(scored, "probability") if (fn + tp) and (tn + fp) else None
        rows.append((name, tn + fp + fn + tp, auc, tn, fp, fn, tp))
    run.training.unpersist()
    return spark.createDataFrame(
        rows, "model string, test_rows bigint, auc double, tn bigint, fp bigint, fn bigint, tp bigint"
    )


def _holdout(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    run = fit_models(spark, base_dir, names=(model,))
    scored = stored(spark, holdout_scores(run, model), f"{model}_holdout")
    run.training.unpersist()
    return scored.select("id", "label", "probability", "prediction")


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression fitted on the train split, scoring each test building."""
    return _holdout(spark, base_dir, "logistic_regression")


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest fitted on the train split, scoring each test building for label 1."""
    return _holdout(spark, base_dir, "random_forest")


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean five-fold AUC of each model on the train split."""
    run = fit_models(spark, base_dir)
    rows = [(name, fit.folds, fit.cv_auc) for name, fit in run.fitted.items()]
    run.training.unpersist()
    return spark.createDataFrame(rows, "model string, folds int, cv_auc double")


def forecast_demolitions(
    spark: SparkSession, base_dir: str, known: datetime = timing.CUT_OFF, today: datetime = timing.LATER_CUT_OFF, path: str | None = None
) -> DataFrame:
    """Backtest: how well models trained on what was known at ``known`` forecast demolitions after ``today``.

    Train rows are labelled only by permits from before ``today``.  Buildings already demolished at a table's
    date are left out of it.  Below ``path`` (default: a fresh folder) are kept each fitted model and the
    probability of every test building.  ``auc`` is NULL if the test rows lack a label, else 0.5 if the
    train rows do.
    """
    feeds = cleaned_feeds(spark, base_dir)
    past = {feed: df.where(F.col(timing.DATES[feed]) < F.lit(today)) for feed, df in feeds.items()}
    base = path or fresh_path(spark, "forecast")
    open_cases = lambda rows, date: models.assemble_features(timing.features_as_of(rows, date).where("demolition_count = 0"))
    train = stored(spark, open_cases(past, known), "train", f"{base}/train")
    test = stored(spark, open_cases(feeds, today), "test", f"{base}/test")
    (train_rows, train_ones), (test_rows, test_ones) = (
        df.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0)).cast("long")).first() for df in (train, test)
    )
    rows = []
    for name in models.MODELS:
        scored = test.select("id", "label", F.lit(0.5).alias("probability"))
        if train_rows:
            fitted = models.estimator(name).fit(models.with_both_classes(train) if name == "random_forest" else train)
            fitted.write().save(f"{base}/models/{name}")
            scored = models.score(fitted, test)
        scored = stored(spark, scored.select("id", "label", "probability"), name, f"{base}/forecasts/{name}")
        auc = None
        if 0 < test_ones < test_rows:
            auc = metrics.exact_auc(scored, "probability") if 0 < train_ones < train_rows else 0.5
        rows.append((name, train_rows, train_ones, test_rows, test_ones, auc))
    return spark.createDataFrame(rows, "model string, train_rows bigint, train_positives bigint, test_rows bigint, test_positives bigint, auc double")


def forecast_drivers(
    spark: SparkSession,
    base_dir: str,
    known: datetime = timing.CUT_OFF,
    today: datetime = timing.LATER_CUT_OFF,
    runs: int = 5,
    seed: int = SEED,
    path: str | None = None,
) -> DataFrame:
    """How far each model's forecast AUC falls when one feature's values are shuffled among the test buildings.

    One row per model and feature: the AUC of ``forecast_demolitions``, the mean AUC of ``runs`` shuffles, and
    the difference.  All shuffled copies are scored together.
    """
    base = path or fresh_path(spark, "forecast")
    backtest = forecast_demolitions(spark, base_dir, known, today, base).collect()
    feature = F.element_at(F.array(*map(F.lit, FEATURE_COLUMNS)), F.col("place") + 1).alias("feature")
    shuffled = None
    rows = []
    for model in backtest:
        if model.auc is None or not 0 < model.train_positives < model.train_rows:
            # without both labels among the test rows there is no AUC; without both in training, nothing to lose
            rows += [(model.model, name, model.auc, model.auc, None if model.auc is None else 0.0) for name in FEATURE_COLUMNS]
            continue
        shuffled = shuffled or stored(spark, models.with_shuffled_features(spark.read.parquet(f"{base}/test"), runs, seed), "shuffled", f"{base}/shuffled")
        fitted = PipelineModel.load(f"{base}/models/{model.model}")
        scored = stored(spark, models.score(fitted, shuffled, keep=("run", "place", "label")), "shuffled", f"{base}/shuffled-forecasts/{model.model}")
        means = metrics.auc_by_group(scored, "run", "place").groupBy(feature).agg(F.avg("auc").alias("auc")).collect()
        rows += [(model.model, mean.feature, model.auc, mean.auc, model.auc - mean.auc) for mean in means]
    return spark.createDataFrame(rows, "model string, feature string, auc double, shuffled_auc double, auc_drop double")


def score_with_stored_model(spark: SparkSession, model_path: str, training: DataFrame, path: str | None = None) -> DataFrame:
    """Load a stored model, score every building, and write the scores as a table."""
    model = PipelineModel.load(model_path)
    scored = models.score(model, training, keep=("id",))
    return stored(spark, scored, "scored_buildings", path)


def score_buildings(spark: SparkSession, base_dir: str, model_path: str | None = None, path: str | None = None) -> DataFrame:
    """Blight probability and prediction of every building from the stored logistic regression.

    Without a stored model, it is first fitted and stored.
    """
    run = None
    if model_path is None:
        run = fit_models(spark, base_dir, names=("logistic_regression",))
        model_path, training = run.paths["logistic_regression"], run.training
    else:
        training = models.assemble_features(building_features(spark, base_dir))
    scored = score_with_stored_model(spark, model_path, training, path)
    if run is not None:
        run.training.unpersist()
    return scored.select("id", "probability", "prediction")
