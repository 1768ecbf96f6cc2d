"""Write a job's result as a table in the shared folder and hand back the stored rows.

Reading the stored table back cuts the lineage: later steps, retries and lost executors start
from the written files instead of recomputing the job from the raw feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blightwatch.session import fresh_path


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as parquet at ``path`` and return the path.

    The write fails if ``path`` already holds data: a job never deletes a folder it was given.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(spark: SparkSession, df: DataFrame, name: str, path: str | None = None, partition_by=()) -> DataFrame:
    """Write ``df`` to ``path`` (default: a fresh folder in the shared folder) and read it back."""
    target = path or fresh_path(spark, name)
    write_table(df, target, partition_by)
    return spark.read.parquet(target)
