"""Classifier metrics over DataFrames: exact ROC AUC and confusion counts."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_AUC_SCHEMA = "score_column string, auc double, positives bigint, negatives bigint"


def label_counts(df: DataFrame, label: str = "label") -> tuple[int, int]:
    """(positives, negatives): rows with label 1.0 and with label 0.0."""
    row = df.agg(
        F.count(F.when(F.col(label) == 1.0, 1)).alias("p"), F.count(F.when(F.col(label) == 0.0, 1)).alias("n")
    ).first()
    return int(row["p"]), int(row["n"])


def exact_auc(df: DataFrame, score: str, label: str = "label") -> float:
    """Exact AUC of ``score`` against a 0/1 ``label``; the input must hold both labels.

    Spark's evaluator sorts the distinct scores across the cluster and sums the curve per
    partition; with ``numBins=0`` it keeps every distinct score, so tied scores count one half
    and the area is exact.  Only the area comes back to the driver.
    """
    scored = df.select(F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.dropna()))


def auc_by_group(scored: DataFrame, *group: str) -> DataFrame:
    """The exact AUC of ``probability`` against the 0/1 ``label`` within each group, for many groups at once.

    It is the share of pairs of a positive and a negative in which the positive has the higher probability,
    ties counting half.  Negatives below are summed over stretches of probability first, so no task sorts a
    whole group.  ``scored`` is read twice, so it should be a stored table; every group holds both labels.
    """
    stretch = F.floor(F.col("probability") * 256).alias("stretch")
    negatives = F.sum(1 - F.col("label"))
    before = lambda *keys: Window.partitionBy(*group, *keys).rowsBetween(Window.unboundedPreceding, -1)
    sums = scored.groupBy(*group, stretch).agg(negatives.alias("n"))
    sums = sums.select(*group, "stretch", F.coalesce(F.sum("n").over(before().orderBy("stretch")), F.lit(0.0)).alias("start"))
    scores = scored.groupBy(*group, stretch, "probability").agg(F.sum("label").alias("p"), negatives.alias("n"))
    scores = scores.withColumn("below", F.coalesce(F.sum("n").over(before("stretch").orderBy("probability")), F.lit(0.0)))
    won = F.sum(F.col("p") * (F.col("start") + F.col("below") + F.col("n") / 2))
    return scores.join(sums, [*group, "stretch"]).groupBy(*group).agg((won / (F.sum("p") * F.sum("n"))).alias("auc"))


def area_under_roc(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """One row: the score column, its AUC against the label, and the label counts."""
    positives, negatives = label_counts(df, label)
    auc = exact_auc(df, score, label) if positives and negatives else None
    return df.sparkSession.createDataFrame([(score, auc, positives, negatives)], _AUC_SCHEMA)


def confusion_counts(df: DataFrame, prediction, label: str = "label") -> DataFrame:
    """Rows per (label, prediction) pair in {0, 1} x {0, 1}, 0 for pairs that do not occur.

    One aggregation computes all four counts, which are then unpacked into four rows.
    """
    pred = prediction if not isinstance(prediction, str) else F.col(prediction)
    y = F.col(label)
    cells = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)]
    aggs = [F.count(F.when((y == a) & (pred == p), 1)).alias(f"c{i}") for i, (a, p) in enumerate(cells)]
    counted = df.agg(*aggs)
    structs = [
        F.struct(F.lit(a).alias("label"), F.lit(p).alias("prediction"), F.col(f"c{i}").alias("count"))
        for i, (a, p) in enumerate(cells)
    ]
    return counted.select(F.inline(F.array(*structs)))


def threshold_prediction(score: str, threshold: float):
    """1.0 when the score exceeds ``threshold``, else 0.0."""
    return F.when(F.col(score) > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))
