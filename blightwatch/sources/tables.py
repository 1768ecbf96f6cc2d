"""Read the raw feeds stored as parquet tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blightwatch.sources.schemas import FEEDS


def table_path(base_dir: str, table: str) -> str:
    """Location of one table below a base folder (``<base>/<table>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """One raw feed ('violations', 'permits', 'calls', 'crimes') read with its declared schema.

    Only the columns a job uses are read: the scan is columnar and Catalyst prunes the rest.
    """
    table, schema = FEEDS[feed]
    return spark.read.schema(schema).parquet(table_path(base_dir, table))


def read_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw violations table."""
    return read_feed(spark, base_dir, "violations")


def read_permits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw demolition permits table."""
    return read_feed(spark, base_dir, "permits")


def read_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw 311 calls table."""
    return read_feed(spark, base_dir, "calls")


def read_crimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw crime reports table."""
    return read_feed(spark, base_dir, "crimes")
