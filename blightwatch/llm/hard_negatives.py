"""Mine hard negatives: rows of another label that score nearly as high as an anchor's best rows of its own.

Scores are exact integers, although the matrices are multiplied in float32.  Components are taken modulo a
few small primes, so that every sum stays below 2**24, where float32 is exact.  Each prime gives the
scores' residues, and Chinese remaindering puts the signed scores together.

Anchors are taken in blocks, each written on its own.  For a block one pass over all rows finds the
positives, and a second one picks the negatives from the window of scores that each positive opens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightwatch.plans.output import write_table
from blightwatch.session import fresh_path

SCALE = 256
# Every task holds one block of anchors with their positives: some tens of MB.
ANCHOR_BLOCK = 20_000
# Vectors of this length (norm) or more would take scores near the end of 64 bits.
LONGEST = 1_000_000.0
# Components, anchors and rows that are multiplied at once.  256 products of residues below 256 stay within 2**24.
_COMPONENTS, _ANCHORS, _ROWS = 256, 512, 2_048
_PRIMES = [p for p in range(511, 2, -2) if all(p % d for d in range(3, int(p**0.5) + 1, 2))]
# Below every score.
_NONE = -(1 << 62)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the integer rows of ``a`` and ``b``, from their residues."""
    norm = lambda m: float(np.sqrt((m.astype(float) ** 2).sum(axis=1).max(initial=0)))
    largest = int(norm(a) * norm(b) * 1.001) + 1
    near_zero = lambda x, prime: (x + prime // 2) % prime - prime // 2
    scores, product = np.zeros((len(a), len(b)), np.int64), 1
    for prime in _PRIMES:
        if product > 2 * largest:
            break
        own_a, own_b = (near_zero(m, prime).astype(np.float32) for m in (a, b))
        residues = np.zeros_like(scores)
        for at in range(0, a.shape[1], _COMPONENTS):
            residues += (own_a[:, at : at + _COMPONENTS] @ own_b[:, at : at + _COMPONENTS].T).astype(np.int64)
        # the multiple of the earlier primes that makes this residue fit too
        scores += product * near_zero((residues - scores) % prime * pow(product, -1, prime), prime)
        product *= prime
    return scores


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of floor(SCALE * x), cut or filled with zeros to ``width`` components."""
    lengths = np.diff(np.array(vectors.offsets))
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False)).astype(np.int64)
    places = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    full = np.zeros((len(lengths), width), np.int64)
    full[rows[places < width], places[places < width]] = flat[places < width]
    return full


Picker = Callable[[int, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]


def _search(anchors: pa.Table, same_label: bool, pick: Picker):
    """A task over all rows: anchor_id, place, vec_id, score of those that ``pick`` takes.

    ``pick`` gets an anchor's number and its scores with a stretch of rows, highest first, ties by smaller
    vec_id; it gives places and which of the scores belong there.
    """
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    vectors = anchors["vector"].combine_chunks()
    width = int(np.diff(np.array(vectors.offsets)).max(initial=0))
    matrix = _matrix(vectors, width)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS).sort_by("vec_id")
                own, rows = part.column("vec_id").to_numpy(), _matrix(part.column("vector"), width)
                found = [np.zeros((4, 0), np.int64)]
                for first in range(0, len(ids), _ANCHORS):
                    block = slice(first, first + _ANCHORS)
                    able = ((labels[block, None] == part.column("label").to_numpy()) == same_label) & (ids[block, None] != own)
                    scores = np.where(able, exact_scores(matrix[block], rows), _NONE)
                    order = np.argsort(-scores, axis=1, kind="stable")
                    ordered = np.take_along_axis(scores, order, axis=1)
                    for k, count in enumerate(able.sum(axis=1)):
                        for place, taken in pick(first + k, ordered[k, :count]):
                            n = len(ordered[k, taken])
                            found.append(np.stack([np.full(n, ids[first + k]), np.full(n, place), own[order[k, taken]], ordered[k, taken]]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["anchor_id", "place", "vec_id", "score"])

    return task


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each anchor and place, with their rank."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _negatives(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The result for one block of anchors."""
    schema = "anchor_id long, place long, vec_id long, score long"
    top = lambda _, scores: [(0, slice(0, positives))]
    own = _best(rows.mapInArrow(_search(anchors, True, top), schema), positives).select("anchor_id", "rank", "vec_id", "score").toPandas()
    number = np.searchsorted(anchors["vec_id"].to_numpy(), own["anchor_id"])
    opened: dict[int, list[tuple[int, int]]] = {}
    for anchor, place, score in zip(number.tolist(), own["rank"].tolist(), own["score"].tolist(), strict=True):
        opened.setdefault(anchor, []).append((place, score))

    def in_window(anchor: int, scores: np.ndarray) -> Iterator[tuple[int, slice]]:
        for place, score in opened.get(anchor, ()):
            # whole scores between low and high percent of the positive's
            first = int(np.searchsorted(-scores, -(high * score // 100)))
            last = int(np.searchsorted(-scores, low * -score // 100, "right"))
            if first < last:
                yield place, slice(first, min(last, first + negatives))

    found = _best(rows.mapInArrow(_search(anchors, False, in_window), schema), negatives)
    positive = rows.sparkSession.createDataFrame(own.astype("int64"), "anchor_id long, place long, positive_id long, positive_score long")
    paired = found.join(positive, ["anchor_id", "place"])
    return paired.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"), F.col("place").cast("int").alias("positive_rank"))


def hard_negatives(
    spark: SparkSession, vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    Both tables have vec_id, embedding and label (a whole number).  A score is the inner product of two
    vectors with each component x replaced by floor(256 * x); higher scores come first, ties by smaller
    vec_id.  An anchor's positives are its ``positives`` best other rows of the same label.  A negative has
    another label and a score of ``low`` to ``high`` percent of the positive's, limits included; the
    ``negatives`` best of them are returned, fewer if there are fewer: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score, positive_rank.

    Rows with a NULL id or label, or a vector that is NULL, has a NULL or non-finite component or a length
    (norm) of a million or more, take no part.  A repeated anchor id asks once; every repeated row counts as
    a candidate, so a positive may stand there twice, under two values of positive_rank.  Shorter vectors
    are filled with zeros.  Other columns are ignored.
    """

    def sound(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("long"))
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        return rows.where((square < LONGEST**2) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())

    rows = sound(vectors)
    asked = sound(anchors).groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("own")).select("vec_id", "own.*")
    blocks = max(1, -(-asked.count() // ANCHOR_BLOCK))
    folder = fresh_path(spark, "hard-negatives")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        write_table(_negatives(rows, own, positives, negatives, low, high), f"{folder}/block={block}")
    return spark.read.parquet(folder).drop("block")
