"""Number the rows of groups of any size, and deal values out again at random."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def numbered(df: DataFrame, group: Sequence[str], part: Column, order: Sequence[str | Column], name: str = "number") -> DataFrame:
    """Number each group's rows from 1 in the given order.

    ``part`` cuts the order into stretches: it never falls as the order goes on.  Each stretch is sorted on its
    own and starts from the count of those before, so no task gets the whole of a large group.  ``df`` is read
    twice, so it should be a stored table; groups and parts are never NULL.
    """
    rows = df.withColumn("_part", part)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*group, "_part").agg(F.count("*").alias("_rows"))
    starts = sizes.select(*group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order))
    return rows.join(starts, [*group, "_part"]).withColumn(name, F.col("_start") + within).drop("_part", "_start")


def randomly_numbered(df: DataFrame, group: Sequence[str], key: Sequence[str], seed: int, name: str = "number") -> DataFrame:
    """Number each group's rows in a random order that ``seed``, the group and the row's ``key`` fix."""
    drawn = F.xxhash64(F.lit(seed), *group, *key)
    return numbered(df, group, F.shiftrightunsigned(drawn, 56), [F.shiftrightunsigned(drawn, 1), drawn, *key], name)
