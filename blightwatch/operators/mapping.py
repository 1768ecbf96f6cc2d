"""Map layers: sampled, capped point tables of (lat, lng, value, group) for a map widget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blightwatch.operators.sampling import bernoulli_sample
from blightwatch.settings import CALL_MAP, CRIME_MAP, DEMOLITION_MAP, SEED, VIOLATION_MAP

MAP_COLUMNS = ("lat", "lng", "value", "group")

# Marker area is proportional to the fine: radius sqrt(fine / 3.1416), scaled down by 3.
MARKER_PI = 3.1416
MARKER_SHRINK = 3.0
# Marker size per rating point for calls, and fixed sizes for permits and crimes.
RATING_SCALE = 2.5
DEMOLITION_SIZE = 7.0
CRIME_SIZE = 10.0


def map_points(df: DataFrame, lat: str, lng: str, value: Column, group: str, fraction: float, seed: int = SEED) -> DataFrame:
    """A Bernoulli sample of located rows as map points."""
    return bernoulli_sample(df, fraction, seed).select(
        F.col(lat).cast("double").alias("lat"),
        F.col(lng).cast("double").alias("lng"),
        value.cast("double").alias("value"),
        F.lit(group).alias("group"),
    )


def at_most(points: DataFrame, cap: int, seed: int = SEED) -> DataFrame:
    """At most ``cap`` of the points, drawn from all of them.

    ``points`` is read twice, so it should be a stored table.  The first pass counts it; the second thins it to
    little more than ``cap`` rows inside the tasks, so the final task receives a bounded number.
    """
    # ten standard deviations over the cap: thinning leaves too few rows practically never
    enough = (cap + 10 * cap**0.5 + 100) / max(1, points.count())
    drawn = points.withColumn("_draw", F.rand(seed + 1)).where(F.col("_draw") < enough)
    return drawn.orderBy("_draw").limit(cap).drop("_draw")


def fine_marker(fine: Column) -> Column:
    """Marker size of a fine: sqrt(fine / 3.1416) / 3; a NULL fine gives 0."""
    return F.sqrt(F.coalesce(fine, F.lit(0.0)) / F.lit(MARKER_PI)) / F.lit(MARKER_SHRINK)


def rating_marker(rating: Column) -> Column:
    """Marker size of a 311 rating: rating * 2.5; a NULL rating gives 0."""
    return F.coalesce(rating.cast("double") * F.lit(RATING_SCALE), F.lit(0.0))


def violation_points(violations_in_box: DataFrame, seed: int = SEED) -> DataFrame:
    """Blue points sized by fine; a NULL fine gives size 0."""
    value = fine_marker(F.col("FineAmt"))
    cfg = VIOLATION_MAP
    return map_points(violations_in_box, "Violation_lat", "Violation_lng", value, cfg["group"], cfg["fraction"], seed)


def demolition_points(permits: DataFrame, seed: int = SEED) -> DataFrame:
    """Black fixed-size points, one for every permit row."""
    cfg = DEMOLITION_MAP
    return map_points(permits, "site_lat", "site_lng", F.lit(DEMOLITION_SIZE), cfg["group"], cfg["fraction"], seed)


def call_points(calls: DataFrame, seed: int = SEED) -> DataFrame:
    """White points sized by rating; a NULL rating gives size 0."""
    value = rating_marker(F.col("rating"))
    cfg = CALL_MAP
    return map_points(calls, "lat", "lng", value, cfg["group"], cfg["fraction"], seed)


def crime_points(crimes: DataFrame, seed: int = SEED) -> DataFrame:
    """Red fixed-size points from reports with a plausible position."""
    located = crimes.dropna(how="all", subset=["LAT", "LON"]).filter(
        F.col("LAT").between(-360.0, 360.0) & F.col("LON").between(-360.0, 360.0)
    )
    cfg = CRIME_MAP
    return map_points(located, "LAT", "LON", F.lit(CRIME_SIZE), cfg["group"], cfg["fraction"], seed)
