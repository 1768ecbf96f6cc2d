"""Training set, split, folds and classifiers; thresholds are held-out checks, never hashes."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from blightwatch.operators import metrics, models
from blightwatch.operators.sampling import hash_fold
from blightwatch.plans import buildings, modeling
from blightwatch.settings import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def training(spark, sf01):
    return models.assemble_features(buildings.feature_table(spark, sf01)).cache()


def test_training_set_shape(training, spark, sf01):
    assert training.columns == ["id", "features", "label"]
    first = training.first()
    assert len(first.features) == 12
    assert training.count() == buildings.feature_table(spark, sf01).count()


def test_split_is_disjoint_complete_and_repeatable(training):
    a = models.split_training_set(training).select("id", "split")
    b = models.split_training_set(training.repartition(3)).select("id", "split")
    assert a.exceptAll(b).count() == 0
    n = training.count()
    test_rows = a.filter(F.col("split") == "test").count()
    assert abs(test_rows - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 1
    assert a.select("id").distinct().count() == n


def test_folds_cover_every_row_once(training):
    folds = training.withColumn("fold", hash_fold("id", 5, 0)).groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r["count"] for r in folds) == training.count()


def test_index_labels_majority_first(spark, sf01):
    rows = {r.label: (r.label_index, r["count"]) for r in modeling.index_labels(spark, sf01).collect()}
    assert rows[0.0][0] == 0.0 and rows[1.0][0] == 1.0 and rows[0.0][1] > rows[1.0][1]


def test_forest_reports_label_one_when_it_is_the_majority(spark):
    """A separable set with 70% positives must score near 1, not near 0."""
    rows = [(f"p{i}", Vectors.dense([1.0 + i % 3, 0.5]), 1.0) for i in range(70)]
    rows += [(f"n{i}", Vectors.dense([-1.0 - i % 3, 0.5]), 0.0) for i in range(30)]
    df = spark.createDataFrame(rows, ["id", "features", "label"])
    fitted = models.random_forest().fit(df)
    scored = models.score(fitted, df)
    assert metrics.exact_auc(scored, "probability") > 0.95
    assert scored.filter(F.col("label") == 1.0).agg(F.avg("probability")).first()[0] > 0.5


def test_compare_models_laws(spark, sf01):
    result = {r.model: r for r in modeling.compare_models(spark, sf01).collect()}
    assert set(result) == {"logistic_regression", "random_forest"}
    lr, rf = result["logistic_regression"], result["random_forest"]
    assert lr.test_rows == rf.test_rows == lr.tn + lr.fp + lr.fn + lr.tp == rf.tn + rf.fp + rf.fn + rf.tp
    assert lr.fn + lr.tp == rf.fn + rf.tp
    assert lr.auc > 0.7 and rf.auc > 0.7


def test_scores_from_stored_model(spark, sf01):
    run = modeling.fit_models(spark, sf01)
    scored = modeling.score_with_stored_model(spark, run.paths["logistic_regression"], run.training)
    assert scored.count() == run.training.count()
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert scored.filter((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    test = scored.join(run.training.filter(F.col("split") == "test").select("id", "label"), "id")
    holdout = modeling.holdout_scores(run, "logistic_regression")
    assert metrics.exact_auc(test, "probability") == pytest.approx(metrics.exact_auc(holdout, "probability"))
    run.training.unpersist()


def test_cross_validation_with_a_grid_tunes_the_classifier(training):
    train = models.split_training_set(training).filter(F.col("split") == "train")
    forced = models.cross_validated_fit("logistic_regression", train, grid={"regParam": [10.0]})
    assert forced.model.stages[-1].getOrDefault("regParam") == 10.0
    tuned = models.cross_validated_fit("logistic_regression", train, grid={"regParam": [0.0, 10.0]})
    plain = models.cross_validated_fit("logistic_regression", train)
    assert tuned.cv_auc == max(plain.cv_auc, forced.cv_auc)


def _scored_rows(spark, labels):
    from pyspark.ml.linalg import Vectors

    return spark.createDataFrame([(f"b{i}", Vectors.dense([float(y) + i % 3 / 10, 1.0]), float(y)) for i, y in enumerate(labels)], ["id", "features", "label"])


def test_folds_without_both_labels_do_not_count(spark):
    from pyspark.sql import functions as F

    from blightwatch.operators.models import cross_validated_fit
    from blightwatch.operators.sampling import hash_fold
    from blightwatch.settings import SEED

    rows = _scored_rows(spark, [0] * 60).withColumn("fold", hash_fold("id", 5, SEED))
    # the positives all sit in two folds, and the features part the labels perfectly
    split = rows.withColumn("label", F.when((F.col("fold") < 2) & (F.xxhash64("id") % 2 == 0), 1.0).otherwise(0.0)).drop("fold", "features")
    from pyspark.ml.feature import VectorAssembler

    parted = VectorAssembler(inputCols=["label"], outputCol="features").transform(split)
    assert cross_validated_fit("random_forest", parted).cv_auc == 1.0


def test_one_label_still_gives_scores(spark):
    from blightwatch.operators import models

    for label in (0, 1):
        rows = _scored_rows(spark, [label] * 30)
        for name in models.MODELS:
            fitted = models.cross_validated_fit(name, rows, folds=2)
            assert fitted.cv_auc is None
            assert {r.prediction for r in models.score(fitted.model, rows).collect()} == {float(label)}


def test_auc_by_group_equals_the_auc_of_each_group(spark):
    draw = np.random.default_rng(2)
    rows = [(g, float(label), round(float(np.clip(draw.normal(0.4 + 0.1 * g * label, 0.2), 0, 1)), 2)) for g in range(3) for label in draw.integers(0, 2, 300)]
    scored = spark.createDataFrame([*rows, (9, 1.0, 0.5), (9, 0.0, 0.5)], "own int, label double, probability double")
    found = {r.own: r.auc for r in metrics.auc_by_group(scored, "own").collect()}
    assert found == {g: pytest.approx(metrics.exact_auc(scored.where(F.col("own") == g), "probability")) for g in (0, 1, 2, 9)}


def test_shuffled_features_keep_their_values(spark):
    rows = [(f"b{i}", Vectors.dense([i, i % 7, 1.0]), float(i % 2)) for i in range(200)]
    table = spark.createDataFrame(rows, ["id", "features", "label"])
    found = models.with_shuffled_features(table, 2).collect()
    assert len(found) == 2 * 3 * 200
    for run in (1, 2):
        for place in range(3):
            own = [r for r in found if (r.run, r.place) == (run, place)]
            assert sorted(r.features[place] for r in own) == sorted(r[1][place] for r in rows)
            # the other features and the label stay together
            if place:
                assert all(r.label == r.features[0] % 2 for r in own)
            else:
                assert sum(r.label == r.features[0] % 2 for r in own) < 150


def test_forecast_drivers_report_every_feature(spark, sf01):
    found = modeling.forecast_drivers(spark, sf01).collect()
    assert {(r.model, r.feature) for r in found} == {(m, f) for m in models.MODELS for f in FEATURE_COLUMNS} and len(found) == 24
    assert len({(r.model, r.auc) for r in found}) == 2
    assert all(r.auc_drop == pytest.approx(r.auc - r.shuffled_auc) for r in found)
    forest = {r.feature: r.auc_drop for r in found if r.model == "random_forest"}
    assert max(forest.values()) > 0.01
