"""Distinct buildings with records in any span of months, from one small sketch per feed and month.

Sketches of months merge into the sketch of a span without reading the feeds again, and new rows change only
the sketches of their own months.  An estimate's standard error is below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blightwatch.operators.histories import month_number
from blightwatch.operators.rollups import KEY
from blightwatch.operators.timing import DATES

# Base-2 logarithm of a sketch's registers: 16 KB at most per feed and month.
SKETCH_BITS = 14


def month_summaries(feeds: dict[str, DataFrame]) -> DataFrame:
    """One sketch of distinct buildings per feed and month (its first day) in which the feed has rows."""
    named = None
    for feed, rows in feeds.items():
        own = rows.select(F.lit(feed).alias("feed"), month_number(DATES[feed]).alias("number"), F.xxhash64(*KEY).alias("building"))
        named = named.unionByName(own) if named else own
    first_day = F.make_date(F.floor((F.col("number") - 1) / 12).cast("int"), F.pmod(F.col("number") - 1, F.lit(12)) + 1, F.lit(1))
    sketched = named.where("number IS NOT NULL").groupBy("feed", "number").agg(F.hll_sketch_agg("building", F.lit(SKETCH_BITS)).alias("sketch"))
    return sketched.select("feed", first_day.alias("month"), "sketch")


def merged_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Summaries of all rows from those of older and of new rows; months without new rows keep their sketch."""
    return stored.unionByName(new).groupBy("feed", "month").agg(F.hll_union_agg("sketch").alias("sketch"))


def active_buildings(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Estimated distinct buildings per feed and month, and in the ``months`` months that end with it.

    Feed 'all' takes the feeds together.  Months without rows of a feed are part of later spans but have no row.
    """
    every = summaries.unionByName(summaries.withColumn("feed", F.lit("all")))
    served = every.select("feed", "month", "sketch", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later"))
    own = F.when(F.col("later") == 0, F.col("sketch"))
    spans = served.groupBy("feed", F.add_months("month", F.col("later")).alias("month")).agg(F.hll_union_agg(own).alias("own"), F.hll_union_agg("sketch").alias("span"), F.min("later").alias("nearest"))
    return spans.where("nearest = 0").select("feed", "month", F.hll_sketch_estimate("own").alias("month_buildings"), F.hll_sketch_estimate("span").alias("year_buildings"))
