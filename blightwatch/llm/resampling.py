"""Draw documents whose words resemble a target collection, by importance resampling.

Every run of one or two words is a feature, hashed into one of 10,000 buckets.  A bucket's gain is the
logarithm of how much more frequent it is in the target than in the documents.  A document's weight is
the mean gain of its features, and random noise of a fixed seed turns weights into a weighted draw
without replacement.

Weights are summed exactly on bit planes.  Plane i of a document has bit b set if bit i of its count of
bucket b is set; the gains are cut in the same way, in two's complement.  A count plane AND a gain plane
leaves as many bits as there are products of that power of two.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightwatch.plans.output import stored

BUCKETS = 10_000
# Gains and scores are whole thousandths of a natural logarithm.
SCALE = 1000
_PLANE_BITS = -(-BUCKETS // 64) * 64
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def feature_buckets(text: str | None) -> np.ndarray:
    """The bucket of each word and of each two neighbouring words, repeats included.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z are lower-cased.
    """
    words = _WORD.findall((text or "").encode().lower())
    single = [crc32(word) for word in words]
    # the checksum of "a b" goes on from that of "a"
    double = [crc32(b" " + word, start) for start, word in zip(single, words[1:], strict=False)]
    return np.array(single + double, np.int64) % BUCKETS


def bit_planes(values: np.ndarray, depth: int) -> np.ndarray:
    """One row per power of two below 2**depth: that bit of every value, 64 to a word."""
    padded = np.zeros(_PLANE_BITS, np.int64)
    padded[: len(values)] = values
    bits = (padded >> np.arange(depth)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=1).view(np.uint64)


def exact_total(counts: np.ndarray, gain_planes: np.ndarray) -> int:
    """The sum of count times gain over all buckets; the last gain plane holds the signs."""
    depth = int(counts.max(initial=0)).bit_length()
    common = np.bitwise_count(bit_planes(counts, depth)[:, None] & gain_planes).sum(axis=2, dtype=np.int64)
    powers = 1 << np.arange(len(gain_planes))
    powers[-1] *= -1
    return int((1 << np.arange(depth)) @ common @ powers)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            total += np.bincount(feature_buckets(text.as_py()), minlength=BUCKETS)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket: one number per bucket, whatever the input."""
    parts = texts.select(F.col("text").cast("string")).mapInArrow(_count_buckets, "bucket long, n long")
    table = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[table["bucket"]] = table["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket the logarithm of target share over source share, each count raised by one, in thousandths."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratio = lambda s, t: (t + 1) * all_source / ((s + 1) * all_target)
    return np.array([math.floor(SCALE * math.log(ratio(s, t))) for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_features and weight, the mean gain rounded down, of every row; 0 and 0 without words."""
    planes = bit_planes(gains, int(np.abs(gains).max()).bit_length() + 1)

    @F.arrow_udf("struct<n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        sizes, weights = [], []
        for text in texts:
            buckets = feature_buckets(text.as_py())
            sizes.append(len(buckets))
            weights.append(exact_total(np.bincount(buckets, minlength=BUCKETS), planes) // len(buckets) if len(buckets) else 0)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], ["n_features", "weight"])

    return docs.select("doc_id", weigh(F.col("text").cast("string")).alias("own")).select("doc_id", "own.*")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those like ``target`` likelier.

    Returns doc_id, n_features, weight, score and rank for every row of ``docs``.  rank runs from 1 for the
    highest score (ties to the smaller doc_id) and is NULL for rows that are not drawn.  The draw depends on
    doc_id and ``seed`` alone, so a rerun repeats it.  ``docs`` needs doc_id and text, ``target`` text; other
    columns are ignored.  NULL and empty texts have no features and weight 0.  A row without doc_id has no
    score and is never drawn.  Rows that repeat an id are drawn on their own.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-F.lit(float(SCALE)) * F.log(-F.log(chance)))
    scored = stored(spark, document_weights(docs, gains).withColumn("score", F.col("weight") + noise), "resampling-scores")

    # n words have 2n - 1 features
    able = F.col("doc_id").isNotNull() & (F.col("n_features") >= 2 * least_words - 1)
    # Scores are whole numbers in a range that does not grow with the input (some ten thousand values), and the
    # noise spreads even equal texts over them.  So a running count per score places every row without a global sort.
    levels = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features", "weight"))
    placed = scored.where(able).join(levels, "score").withColumn("place", F.col("before") + within)
    drawn = F.when(F.col("place") <= F.floor(F.col("all") * percent / 100), F.col("place"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return placed.select(*columns, drawn.alias("rank")).unionByName(scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))
