"""Chart and report tables: value counts, supported averages, top-k, row counts, feed profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of ``column`` exactly as stored; NULL is a group of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def fill_unknown(df: DataFrame, column: str, text: str = "unknown") -> DataFrame:
    """Replace a NULL category by ``text`` (as text, whatever the column's type)."""
    return df.withColumn(column, F.coalesce(F.col(column).cast("string"), F.lit(text)))


def avg_with_min_support(df: DataFrame, key: str, value: str, min_count: int, name: str) -> DataFrame:
    """Mean of ``value`` per ``key`` for groups with at least ``min_count`` non-NULL values."""
    grouped = df.groupBy(key).agg(F.avg(value).alias(name), F.count(value).alias("_support"))
    return grouped.filter(F.col("_support") >= min_count).drop("_support")


def top_k(df: DataFrame, order: str, k: int, tie_break: str) -> DataFrame:
    """The ``k`` rows with the highest ``order``; ``tie_break`` makes the choice repeatable.

    Planned as a per-partition top-k and a merge of ``k`` rows per partition, with no full sort.
    """
    return df.orderBy(F.col(order).desc(), F.col(tie_break).asc_nulls_first()).limit(k)


def row_counts(named: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("feed"), "rows") for n, df in named.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def feed_profile(named: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each named table: name, 1-based position, type and row count.

    Column facts come from the schema; the row count is one aggregation per table.
    """
    parts = []
    for feed, df in named.items():
        columns = F.array(
            *[
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.lit(i).alias("position"),
                    F.lit(field.dataType.simpleString()).alias("data_type"),
                )
                for i, field in enumerate(df.schema.fields, start=1)
            ]
        )
        counted = df.agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counted.select(F.lit(feed).alias("feed"), F.inline(columns), "rows").select(
                "feed", "column_name", "position", "data_type", "rows"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def approx_distinct_per_feed(named: Mapping[str, DataFrame], column: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per named table (HyperLogLog++).

    Each task keeps one fixed-size sketch per table, so the estimate costs the same memory at
    any scale; ``rsd`` is the relative standard deviation of the estimate.
    """
    tagged = None
    for feed, df in named.items():
        part = df.select(F.lit(feed).alias("feed"), F.col(column).alias("_value"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("feed").agg(F.approx_count_distinct("_value", rsd).alias("buildings"))
