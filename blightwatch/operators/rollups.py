"""Per-building rollups of the cleaned feeds, and the labelled feature table built from them.

Every rollup groups by the building's centre decimals (two 9-digit decimals, held as longs in
Spark's row format) and derives the key text after the shuffle, so the shuffle carries small
fixed-width keys.  Spark aggregates each map task's rows before the shuffle, so a building that
holds a large share of one feed (a default geocode point, say) sends one partial row per task,
not its rows.

The feature table needs all four feeds per building.  Instead of four rollups and three joins
(four shuffles and a join tree), the feeds are projected to one shared shape, unioned, and
rolled up once: one shuffle for the whole table.  The result equals the join formulation:
permits full-outer-join violations, then calls and crimes left-joined, zero-filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blightwatch.functions.grid import building_key

KEY = ("building_lat", "building_lng")

VIOLATIONS, PERMITS, CALLS, CRIMES = 1, 2, 3, 4

FEATURE_TABLE_COLUMNS = (
    "building",
    "building_lat",
    "building_lng",
    "label",
    "blights_count",
    "blights_sum_FineAmt",
    "blights_avg_FineAmt",
    "blights_min_FineAmt",
    "blights_max_FineAmt",
    "calls_count",
    "calls_avg_rating",
    "calls_min_rating",
    "calls_max_rating",
    "crimes_count",
)


def _keyed(rolled: DataFrame, measures) -> DataFrame:
    """Put the key text in front of the centre decimals and the measures."""
    return rolled.select(
        building_key(F.col("building_lat"), F.col("building_lng")).alias("building"), *KEY, *measures
    )


def rollup_by_building(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Group rows with a building key by building and apply ``aggregates``.

    Rows without a key (no usable point) form no building; they are dropped after the
    aggregation, so the key expression is not evaluated a second time in a pushed-down filter.
    """
    rolled = df.groupBy(*KEY).agg(*aggregates).filter(F.col("building_lat").isNotNull())
    return _keyed(rolled, [c for c in rolled.columns if c not in KEY])


def rollup_violations(violations: DataFrame) -> DataFrame:
    """Violations per building, and the sum, mean, minimum and maximum of non-NULL fines."""
    fine = F.col("FineAmt")
    return rollup_by_building(
        violations,
        F.count(F.lit(1)).alias("blights_count"),
        F.sum(fine).alias("blights_sum_FineAmt"),
        F.avg(fine).alias("blights_avg_FineAmt"),
        F.min(fine).alias("blights_min_FineAmt"),
        F.max(fine).alias("blights_max_FineAmt"),
    )


def rollup_demolitions(permits: DataFrame) -> DataFrame:
    """Demolition permit rows per building."""
    return rollup_by_building(permits, F.count(F.lit(1)).alias("demolition_count"))


def rollup_calls(calls: DataFrame) -> DataFrame:
    """311 calls per building, and the mean, minimum and maximum of non-NULL ratings."""
    rating = F.col("rating")
    return rollup_by_building(
        calls,
        F.count(F.lit(1)).alias("calls_count"),
        F.avg(rating).alias("calls_avg_rating"),
        F.min(rating).alias("calls_min_rating"),
        F.max(rating).alias("calls_max_rating"),
    )


def rollup_crimes(crimes: DataFrame) -> DataFrame:
    """Crime report rows per building."""
    return rollup_by_building(crimes, F.count(F.lit(1)).alias("crimes_count"))


def tag_feed(df: DataFrame, feed: int, fine: str | None = None, rating: str | None = None) -> DataFrame:
    """Project one cleaned feed onto the shared shape: centre, feed code, fine, rating."""
    return df.select(
        *KEY,
        F.lit(feed).cast("tinyint").alias("feed"),
        (F.col(fine) if fine else F.lit(None)).cast("double").alias("fine"),
        (F.col(rating) if rating else F.lit(None)).cast("int").alias("rating"),
    )


def tagged_feeds(violations: DataFrame, permits: DataFrame, calls: DataFrame, crimes: DataFrame) -> DataFrame:
    """The four cleaned, keyed feeds as one tagged row set (a union; no shuffle)."""
    return (
        tag_feed(violations, VIOLATIONS, fine="FineAmt")
        .unionByName(tag_feed(permits, PERMITS))
        .unionByName(tag_feed(calls, CALLS, rating="rating"))
        .unionByName(tag_feed(crimes, CRIMES))
    )


def _rows_of(feed: int) -> Column:
    return F.count(F.when(F.col("feed") == feed, F.lit(1)))


def measure_aggregates() -> list[Column]:
    """Every per-building measure of the tagged feeds, computed in one aggregation."""
    fine, rating = F.col("fine"), F.col("rating")
    return [
        _rows_of(PERMITS).alias("demolition_count"),
        _rows_of(VIOLATIONS).alias("blights_count"),
        F.sum(fine).alias("blights_sum_FineAmt"),
        F.avg(fine).alias("blights_avg_FineAmt"),
        F.min(fine).alias("blights_min_FineAmt"),
        F.max(fine).alias("blights_max_FineAmt"),
        _rows_of(CALLS).alias("calls_count"),
        F.avg(rating).alias("calls_avg_rating"),
        F.min(rating).alias("calls_min_rating"),
        F.max(rating).alias("calls_max_rating"),
        _rows_of(CRIMES).alias("crimes_count"),
    ]


def building_measures(tagged: DataFrame) -> DataFrame:
    """All measures for every building seen in any feed (one shuffle on the centre)."""
    return rollup_by_building(tagged, *measure_aggregates())


def label_from_permits(count: Column) -> Column:
    """1.0 for a building with at least one demolition permit row, else 0.0."""
    return F.when(count >= 1, F.lit(1.0)).otherwise(F.lit(0.0))


def feature_rows(measures: DataFrame, label: Column | None = None, columns=FEATURE_TABLE_COLUMNS) -> DataFrame:
    """The labelled, zero-filled feature table from building measures.

    The population is every building with a permit or a violation; buildings seen only in the
    call or crime feeds are left out.  A measure with no input rows is 0.  The label says whether
    the building has a permit, unless another ``label`` is given.
    """
    population = measures.filter((F.col("demolition_count") > 0) | (F.col("blights_count") > 0))
    zero_filled = population.withColumns(
        {
            "label": label_from_permits(F.col("demolition_count")) if label is None else label,
            "blights_sum_FineAmt": F.coalesce("blights_sum_FineAmt", F.lit(0.0)),
            "blights_avg_FineAmt": F.coalesce("blights_avg_FineAmt", F.lit(0.0)),
            "blights_min_FineAmt": F.coalesce("blights_min_FineAmt", F.lit(0.0)),
            "blights_max_FineAmt": F.coalesce("blights_max_FineAmt", F.lit(0.0)),
            "calls_avg_rating": F.coalesce("calls_avg_rating", F.lit(0.0)),
            "calls_min_rating": F.coalesce("calls_min_rating", F.lit(0)),
            "calls_max_rating": F.coalesce("calls_max_rating", F.lit(0)),
        }
    )
    return zero_filled.select(*columns)


def building_features(violations: DataFrame, permits: DataFrame, calls: DataFrame, crimes: DataFrame) -> DataFrame:
    """One labelled feature row per building with a permit or a violation."""
    return feature_rows(building_measures(tagged_feeds(violations, permits, calls, crimes)))


def building_coverage(violations: DataFrame, permits: DataFrame, calls: DataFrame, crimes: DataFrame) -> DataFrame:
    """Rows of each feed per building seen in any feed."""
    return rollup_by_building(
        tagged_feeds(violations, permits, calls, crimes),
        _rows_of(VIOLATIONS).alias("violations"),
        _rows_of(PERMITS).alias("permits"),
        _rows_of(CALLS).alias("calls"),
        _rows_of(CRIMES).alias("crimes"),
    )


def population_breakdown(coverage: DataFrame) -> DataFrame:
    """Buildings per combination of feeds present, from ``building_coverage``."""
    flags = coverage.select(
        (F.col("permits") > 0).alias("has_permit"),
        (F.col("violations") > 0).alias("has_violation"),
        (F.col("calls") > 0).alias("has_calls"),
        (F.col("crimes") > 0).alias("has_crimes"),
    )
    return flags.groupBy("has_permit", "has_violation", "has_calls", "has_crimes").agg(
        F.count(F.lit(1)).alias("buildings")
    )


def join_full_outer(left: DataFrame, right: DataFrame) -> DataFrame:
    """Buildings of either rollup, joined on the centre decimals; Spark coalesces them."""
    return left.drop("building").join(right.drop("building"), [*KEY], "full_outer")


def join_left_enrich(base: DataFrame, extra: DataFrame) -> DataFrame:
    """Attach a rollup's measures to the buildings of ``base``; buildings only in ``extra`` drop."""
    return base.drop("building").join(extra.drop("building"), [*KEY], "left")


def building_features_by_joins(violations: DataFrame, permits: DataFrame, calls: DataFrame, crimes: DataFrame) -> DataFrame:
    """The feature table by joining the four rollups, as the rollup-then-join formulation states it.

    Permits full-outer-join violations (the population), then calls and crimes are left-joined
    and the gaps zero-filled.  It returns the rows of ``building_features``, at the cost of four
    aggregations and three joins instead of one aggregation.  The joins take over the rollups'
    partitioning, so no row is shuffled twice.
    """
    joined = join_full_outer(rollup_demolitions(permits), rollup_violations(violations))
    joined = join_left_enrich(join_left_enrich(joined, rollup_calls(calls)), rollup_crimes(crimes))
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("demolition_count", "blights_count", "calls_count", "crimes_count")}
    return feature_rows(joined.withColumns({"building": building_key(*map(F.col, KEY)), **counts}))
