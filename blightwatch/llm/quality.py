"""Text quality classifier: naive Bayes log-count ratios as feature scales, then a linear support vector machine.

The features of a text are its distinct words and word pairs, where runs of letters, digits and
signs are words of their own.  Each feature is scaled by the smoothed log ratio of its counts in the
two classes.  A hinge-loss linear model is fitted on them by dual coordinate descent, and a logistic
curve, fitted on rows that the model did not see, turns its margins into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blightwatch.llm.words import byte_table, hash_words, pair_hashes, runs

FEATURES = 1 << 18
# The model is fitted on at most this many labelled rows, drawn by a hash of their ids.
TRAINING_ROWS = 12_000

_VISIBLE = byte_table(b" \t\n\v\f\r")
_CLASSES = np.full(256, 3, np.uint8)
_CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_CLASSES[48:58] = 2


def feature_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct feature numbers of each text."""
    found = []
    for _, data, bounds in runs(texts):
        words = hash_words(data, bounds, _VISIBLE, _CLASSES)
        for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            own = words.hashes[start:end]
            both = np.concatenate([own, pair_hashes(own)]) if len(own) else own
            found.append(np.unique((both % np.uint64(FEATURES)).astype(np.int32)))
    return found


def _coordinate_descent(rows: list[np.ndarray], scales: np.ndarray, labels: np.ndarray, costs: np.ndarray, epochs: int) -> np.ndarray:
    """Weights of the hinge-loss model for rows of unit length; the last weight is the bias.

    A row's values are computed when it is its turn: kept for all rows, they would take twice the features' memory.
    """
    weights = np.zeros(FEATURES + 1)
    lengths = np.array([max(1e-9, np.sqrt((scales[r] ** 2).sum())) for r in rows])
    squares = np.array([((scales[r] / n) ** 2).sum() + 1 for r, n in zip(rows, lengths, strict=True)])
    alphas = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            own, values = rows[i], scales[rows[i]] / lengths[i]
            slope = labels[i] * (weights[own] @ values + weights[-1]) - 1
            new = min(max(alphas[i] - slope / squares[i], 0), costs[i])
            if new != alphas[i]:
                step = (new - alphas[i]) * labels[i]
                weights[own] += step * values
                weights[-1] += step
                alphas[i] = new
    return weights


def _logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(label 1 | margin), by Newton steps with a small ridge."""
    x, p = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ p, -30, 30)))
        slope = x.T @ (chance - labels) + 1e-2 * p
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(2)
        p -= np.linalg.solve(curve, slope)
    return float(p[0]), float(p[1])


@dataclass
class QualityModel:
    """Feature scales and weights, and the curve from margins to probabilities."""

    scales: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        """Margin of each text, its scaled features taken at unit length."""
        product = self.scales * self.weights[:-1]
        return np.array([product[r].sum() / max(1e-9, np.sqrt((self.scales[r] ** 2).sum())) + self.weights[-1] for r in rows])

    def score(self, text: Column) -> Column:
        """Probability of label 1 for a text column; an empty or NULL text gets that of a text without features."""
        model = self

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            curve = np.clip(model.slope * model.margins(feature_sets(texts)) + model.offset, -30, 30)
            return pa.array(1 / (1 + np.exp(-curve)), pa.float64())

        return quality(text)


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 8) -> QualityModel:
    """Fit on feature sets and 0/1 labels.  With one label or none, every text scores the share of label 1."""
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES + 1), 0.0, float(np.log(share / (1 - share))))
    fitted = np.arange(len(rows)) % 5 != 0
    if len(set(labels[fitted].tolist())) < 2 or len(set(labels[~fitted].tolist())) < 2:
        fitted = np.ones(len(rows), bool)
    counts = [np.ones(FEATURES), np.ones(FEATURES)]
    for i in np.flatnonzero(fitted):
        counts[int(labels[i])][rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    share = labels[fitted].mean()
    model = QualityModel(ratio, np.zeros(FEATURES + 1), 1.0, 0.0)
    train = [rows[i] for i in np.flatnonzero(fitted)]
    model.weights = _coordinate_descent(train, ratio, np.where(labels[fitted] > 0, 1.0, -1.0), np.where(labels[fitted] > 0, 0.5 / share, 0.5 / (1 - share)), epochs)
    rest = ~fitted if (~fitted).any() else fitted
    model.slope, model.offset = _logistic_curve(model.margins([rows[i] for i in np.flatnonzero(rest)]), labels[rest])
    return model


def training_rows(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature sets and labels of at most ``limit`` labelled documents.

    ``labels`` has doc_id and label.  A repeated id takes the majority of its labels (1 on a tie);
    rows without an id or a 0/1 label are left out.
    """
    one = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg((F.avg("label") >= 0.5).cast("double").alias("label"))
    drawn = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(feature_sets(texts), pa.list_(pa.int32()))

    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    found = texts.select("doc_id", "label", features("text").alias("features")).toArrow()
    rows = []
    for batch in found.to_batches():  # the rows stay views of the batches, so the features are held once
        lists = batch.column("features")
        flat, offsets = lists.flatten().to_numpy(), np.array(lists.offsets)
        rows += [flat[a:b] for a, b in zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0], strict=True)]
    order = np.argsort(found["doc_id"].to_numpy(), kind="stable")
    return [rows[i] for i in order], found["label"].to_numpy()[order]


def train_quality_model(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> QualityModel:
    """Train on the texts of ``documents`` whose ids ``labels`` (doc_id, label) marks 1 (good) or 0."""
    return fit(*training_rows(documents, labels, limit))
