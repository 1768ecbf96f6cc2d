"""Repeatable randomness: Bernoulli samples and hash-based draws keyed by row content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = 2**53


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no shuffle)."""
    if fraction >= 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def keyed_sample(df: DataFrame, fraction: float, seed: int, *keys: str, salt: str = "sample") -> DataFrame:
    """Keep each row with probability ``fraction``, drawn from a hash of its key columns.

    The same keys, fraction and seed keep the same rows however the input is partitioned, so
    a rerun or a retried task selects exactly the same rows.  Rows with equal keys are kept or
    dropped together; pass enough columns to tell rows apart.
    """
    if fraction >= 1.0:
        return df
    return df.filter(hash_uniform(salt, seed, *keys) < F.lit(fraction))


def hash_uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """A number in [0, 1) drawn from the keys: the same keys, salt and seed give the same draw.

    Unlike ``rand()``, the draw does not depend on how rows are partitioned, so reruns and
    retried tasks assign every key the same way.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(salt), F.lit(seed), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA - 1)).cast("double") / F.lit(float(_MANTISSA))


def hash_split(df: DataFrame, key: str, train_fraction: float, seed: int, salt: str = "split") -> DataFrame:
    """Add ``split`` = 'train' with probability ``train_fraction`` per key, else 'test'."""
    u = hash_uniform(salt, seed, key)
    return df.withColumn("split", F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def hash_fold(key: str, folds: int, seed: int, salt: str = "fold") -> Column:
    """A fold number in [0, folds) per key, for cross-validation."""
    return F.floor(hash_uniform(salt, seed, key) * F.lit(folds)).cast("int")
