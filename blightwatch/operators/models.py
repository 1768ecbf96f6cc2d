"""Training sets and classifiers: feature vectors, a repeatable split, cross-validated fits.

Both models come from ``pyspark.ml``; their fits run as Spark jobs (gradient and split
statistics are aggregated across the cluster).  Cross-validation folds and the train / test
split are drawn from a hash of the building id, so every rerun and every retried task puts each
building in the same fold and split, whatever the partitioning.

The population holds only buildings with a permit or a violation, and the measures include
events after a demolition, so holdout AUC describes how well the measures separate the two
groups, not forecasting skill.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blightwatch.operators.numbering import randomly_numbered
from blightwatch.operators.sampling import hash_fold, hash_split
from blightwatch.settings import (
    CV_FOLDS,
    FEATURE_COLUMNS,
    FOREST_DEPTH,
    FOREST_TREES,
    LOGISTIC_MAX_ITER,
    SEED,
    TRAIN_FRACTION,
)

MODELS = ("logistic_regression", "random_forest")


def assemble_features(features: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """The training set: ``id`` (the building), a vector of the feature columns, ``label``."""
    labelled = features.filter(F.col("label").isNotNull()).select(
        F.col("building").alias("id"),
        *[F.col(c).cast("double").alias(c) for c in columns],
        F.col("label").cast("double").alias("label"),
    )
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features", handleInvalid="error")
    return assembler.transform(labelled).select("id", "features", "label")


def split_training_set(training: DataFrame, seed: int = SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split`` ('train' or 'test') per id, train with probability ``train_fraction``."""
    return hash_split(training, "id", train_fraction, seed)


def logistic_regression(max_iter: int = LOGISTIC_MAX_ITER) -> Pipeline:
    """Binary logistic regression: at most ``max_iter`` iterations, no regularisation, intercept."""
    lr = LogisticRegression(maxIter=max_iter, regParam=0.0, elasticNetParam=0.0, fitIntercept=True)
    return Pipeline(stages=[lr])


def random_forest(trees: int = FOREST_TREES, depth: int = FOREST_DEPTH, seed: int = SEED) -> Pipeline:
    """A Gini random forest on the 0/1 label itself, so class 1 is always label 1."""
    rf = RandomForestClassifier(numTrees=trees, maxDepth=depth, impurity="gini", seed=seed)
    return Pipeline(stages=[rf])


def estimator(model: str) -> Pipeline:
    """The untrained pipeline of a model by name ('logistic_regression' or 'random_forest')."""
    if model == "logistic_regression":
        return logistic_regression()
    if model == "random_forest":
        return random_forest()
    raise ValueError(f"unknown model {model!r}")


class FoldEvaluator(BinaryClassificationEvaluator):
    """AUC of one fold's held-out rows; 0 where they hold one label only, for which no AUC exists."""

    def evaluate(self, dataset: DataFrame, params=None) -> float:
        seen = dataset.agg(F.min("label"), F.max("label")).first()
        return 0.0 if seen[0] == seen[1] else super().evaluate(dataset, params)


def with_both_classes(df: DataFrame) -> DataFrame:
    """Declare the two label values, so that a forest knows both even where one doesn't occur.

    Logistic regression must not be told: it takes a label that alone occurs for the last one declared.
    """
    return df.withMetadata("label", {"ml_attr": {"type": "nominal", "name": "label", "vals": ["0.0", "1.0"]}})


@dataclass
class FittedModel:
    """A cross-validated, refitted model with its mean fold AUC."""

    name: str
    model: PipelineModel
    cv_auc: float | None
    folds: int


def cross_validated_fit(
    model: str, train: DataFrame, folds: int = CV_FOLDS, seed: int = SEED, grid: dict[str, list] | None = None
) -> FittedModel:
    """Fit ``model`` under ``folds``-fold cross-validation, then refit on all of ``train``.

    Every train row is held out exactly once; its fold comes from a hash of its id.  ``cv_auc``
    covers the folds that hold both labels, and is None if none does.  Without
    ``grid`` nothing is tuned and ``cv_auc`` is the mean fold AUC of the one configuration.
    With ``grid`` (parameter name of the classifier -> candidate values, e.g.
    ``{"regParam": [0.0, 0.1]}``), the configuration with the best mean fold AUC is refitted
    and its mean reported; the candidates of each fold are fitted in parallel.
    """
    pipeline = estimator(model)
    classifier = pipeline.getStages()[-1]
    builder = ParamGridBuilder()
    for name, values in (grid or {}).items():
        builder.addGrid(classifier.getParam(name), list(values))
    param_maps = builder.build()
    with_folds = train.withColumn("fold", hash_fold("id", folds, seed))
    if model == "random_forest":
        with_folds = with_both_classes(with_folds)
    able = with_folds.groupBy("fold").agg(F.countDistinct("label").alias("labels")).where("labels = 2").count()
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=param_maps,
        evaluator=FoldEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC", numBins=0),
        numFolds=folds,
        foldCol="fold",
        seed=seed,
        parallelism=min(len(param_maps), 4),
    )
    fitted: CrossValidatorModel = cv.fit(with_folds)
    return FittedModel(name=model, model=fitted.bestModel, cv_auc=float(max(fitted.avgMetrics)) * folds / able if able else None, folds=folds)


def score(model: PipelineModel, df: DataFrame, keep=("id", "label")) -> DataFrame:
    """Probability of label 1 and the 0.5-threshold prediction per row."""
    scored = model.transform(df)
    probability = F.coalesce(F.get(vector_to_array(F.col("probability")), F.lit(1)), F.lit(0.0))
    return scored.select(
        *[c for c in keep if c in df.columns],
        probability.alias("probability"),
        F.when(probability > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def label_indices(features: DataFrame, label: str = "label") -> DataFrame:
    """Label values with their row counts and frequency indices (0.0 for the most frequent).

    Equal counts are ordered by the label's text, so '0.0' comes before '1.0'.
    """
    counts = features.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    by_count = Window.orderBy(F.desc("count"), F.col(label).cast("string"))
    return counts.select(label, (F.row_number().over(by_count) - 1).cast("double").alias("label_index"), "count")


def with_shuffled_features(rows: DataFrame, runs: int, seed: int = SEED) -> DataFrame:
    """Copies of labelled feature vectors in which one feature's values are dealt out again at random.

    One copy of all rows per run and feature: run, place (of the feature in the vector), label, features.  A run
    pairs every row with another at random, each used once, so a shuffled feature keeps its values as a
    multiset.  The same ``seed`` and ids repeat the pairs.  ``rows`` (id, features, label) is a stored table.
    """
    values = rows.select("id", "label", vector_to_array("features").alias("own"), F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run"))
    asking = randomly_numbered(values, ["run"], ["id"], 2 * seed)
    giving = randomly_numbered(values.select("run", "id", F.col("own").alias("dealt")), ["run"], ["id"], 2 * seed + 1).drop("id")
    paired = asking.join(giving, ["run", "number"]).withColumn("place", F.explode(F.sequence(F.lit(0), F.size("own") - 1)))
    mixed = F.transform("own", lambda x, at: F.when(at == F.col("place"), F.get("dealt", F.col("place"))).otherwise(x))
    return paired.select("run", "place", "label", array_to_vector(mixed).alias("features"))
