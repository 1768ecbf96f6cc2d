"""Exact top-k search by inner product, in three phases with a uniform threshold.

A vector's score is the sum of its partial scores over a few groups of components.
1. Every task lists, for each query and group, its best entries, and their scores give a safe cutoff: the k-th best.
2. The cutoff is broadcast.  An entry whose every partial score is below cutoff / groups can't reach it and is dropped.
3. The scores of the remaining entries are resolved exactly, and the k best of each task are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightwatch.plans.output import write_table
from blightwatch.session import fresh_path

GROUPS = 4
# Every task holds one block of queries: some tens of MB.  Each block's result is written on its own.
QUERY_BLOCK = 20_000
# Queries and rows that are multiplied at once.
_QUERIES, _ROWS = 512, 2_048


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of floor(1024 * x); shorter vectors are filled with 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat, offsets = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * 1024), np.array(vectors.offsets)
    lengths = np.diff(offsets)
    full = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    full[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(flat)) - np.repeat(offsets[:-1] - offsets[0], lengths)] = flat
    return full


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        cut = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= cut)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def sufficient(partial: np.ndarray, cutoff: float) -> np.ndarray:
    """The entries (columns) that may reach ``cutoff``: those with a partial score (rows: groups) of an equal part of it."""
    return np.flatnonzero((partial >= cutoff / len(partial)).any(axis=0))


def _phase(query_ids: np.ndarray, queries: np.ndarray, k: int, cutoffs: np.ndarray | None):
    """The task of phase 1 (no cutoffs yet) or of phases 2 and 3: rows of query_id, vec_id, score."""
    cuts = np.linspace(0, queries.shape[1], GROUPS + 1).astype(int)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                ids = part.column("vec_id").to_numpy()
                vectors = _matrix(part.column("vector"), queries.shape[1])
                found = [np.zeros((3, 0), np.int64)]
                for first in range(0, len(query_ids), _QUERIES):
                    block = queries[first : first + _QUERIES]
                    partial = np.stack([block[:, a:b] @ vectors[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:], strict=True)], axis=1)
                    for q, own in enumerate(partial, first):
                        if cutoffs is None:
                            kept = np.unique(np.concatenate([_best(scores, ids, k + 1) for scores in own]))
                        else:
                            kept = sufficient(own, cutoffs[q])
                        kept = kept[ids[kept] != query_ids[q]]
                        total = own[:, kept].sum(axis=0)
                        best = _best(total, ids[kept], k)
                        found.append(np.stack([np.full(len(best), query_ids[q]), ids[kept[best]], total[best].astype(np.int64)]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["query_id", "vec_id", "score"])

    return task


def top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the k rows of ``vectors`` with the highest scores: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding.  The score is the inner product of the vectors with each
    component x replaced by floor(1024 * x).  Ties go to the smaller vec_id; a row with the query's own
    id is no candidate.  Rows without id, and vectors that are NULL or hold NULL or non-finite
    components, take no part.  A repeated query id asks once, with its smallest vector; each repeated
    candidate row counts.  Shorter vectors are filled with 0.  Components must stay below a million.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    sound = lambda df: df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows, asked = sound(vectors), sound(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    schema = "query_id long, vec_id long, score long"
    folder = fresh_path(spark, "top-k")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        ids, matrix = own["vec_id"].to_numpy(), _matrix(own["vector"], 1)
        first = rows.mapInArrow(_phase(ids, matrix, k, None), schema)
        floor = first.withColumn("place", place).where(F.col("place") == k).select("query_id", "score").toPandas()
        cutoffs = np.full(len(ids), -np.inf)
        cutoffs[np.searchsorted(ids, floor["query_id"])] = floor["score"]
        best = rows.mapInArrow(_phase(ids, matrix, k, cutoffs), schema)
        write_table(best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"), f"{folder}/block={block}")
    return spark.read.parquet(folder).drop("block")
