"""Keep the current version of each record when a source re-sends updated copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values.

    A NULL order value loses to any non-NULL one.  Rows that tie on ``order`` are ordered by the
    remaining columns, so the choice does not depend on input order or partitioning, and merging
    the same rows again changes nothing.  Runs as one aggregation with a map-side partial max,
    so a key with many versions sends one partial row per task.
    """
    rest = [c for c in columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    newest = df.groupBy(key).agg(F.max(packed).alias("_latest"))
    return newest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in columns if c != key])
