"""An upsert store of current rows per key, kept as parquet files in batches.

Each merge appends its rows under ``<path>/batch_id=<n>``.  Readers resolve the current row per
key across batches with one aggregation (newest batch, or newest by a record's own order
columns), which also collapses exact copies: a retried or repeated merge of batch ``n`` writes
the same rows again, so it changes nothing, and nothing stored is ever deleted.

``compact`` writes the current rows as a base below ``<path>/_bases``.  Readers take the newest
complete base and only the batches after it, so a read costs the current rows and a short tail, not
the history of merges.  This is the merge-on-read layout of table formats with MERGE; with such a
format on the cluster, its MERGE statement can take the place of this module.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightwatch.operators.latest import latest_per_key

BATCH_COLUMN = "batch_id"
_BASES = "_bases"  # the underscore hides the folder from reads of the whole store


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The existing paths that match a glob pattern, in whatever file system it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def newest_base(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The last batch that the newest complete base holds, and the base's folder."""
    folders = [done.rsplit("/", 1)[0] for done in matching(spark, f"{path.rstrip('/')}/{_BASES}/*/_SUCCESS")]
    return max(((int(folder.rsplit("/", 1)[1].split("-")[0]), folder) for folder in folders), default=None)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one batch of rows; storing the same batch again adds only copies readers collapse.

    A batch older than the newest base is refused, since readers would not see it.
    """
    base = newest_base(df.sparkSession, path)
    if base and batch_id < base[0]:
        raise ValueError(f"batch {batch_id} is older than the compacted rows of {path}, which reach batch {base[0]}")
    df.write.mode("append").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The newest base and the batches after it, or all batches, with their ``batch_id``."""
    batches, base = spark.read.parquet(path), newest_base(spark, path)
    if base is None:
        return batches
    return spark.read.parquet(base[1]).unionByName(batches.where(F.col(BATCH_COLUMN) > base[0]))


def current_rows(spark: SparkSession, path: str, key: str, order: Sequence[str] | None = None) -> DataFrame:
    """The current row per key: the newest by ``order``, or else from the newest batch."""
    stored = read_batches(spark, path)
    columns = [c for c in stored.columns if c != BATCH_COLUMN]
    if order:
        return latest_per_key(stored.drop(BATCH_COLUMN), key, list(order), columns)
    return latest_per_key(stored, key, [BATCH_COLUMN], columns)


def compact(spark: SparkSession, path: str, key: str, through: int, order: Sequence[str] | None = None) -> None:
    """Write the current rows as a new base, where ``through`` is the newest batch stored so far."""
    rows = current_rows(spark, path, key, order).withColumn(BATCH_COLUMN, F.lit(int(through)))
    rows.write.parquet(f"{path.rstrip('/')}/{_BASES}/{int(through):012d}-{uuid4().hex}")


def snapshot(spark: SparkSession, path: str, key: str, target: str, order: Sequence[str] | None = None) -> DataFrame:
    """Write the current rows of the store at ``path`` as a plain table at ``target``, which must be a new path."""
    current_rows(spark, path, key, order).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
