"""Jobs on what lies near what: blighted areas, the nearest demolitions and repeated crimes."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightwatch.operators import clusters, neighborhoods, repeats, rollups
from blightwatch.plans.components import connected_components
from blightwatch.plans.feeds import boxed_violations, cleaned_crimes, cleaned_permits
from blightwatch.plans.output import stored
from blightwatch.settings import SEED


def blight_clusters(spark: SparkSession, base_dir: str, radius: Decimal = neighborhoods.RADIUS, minimum: int = 50) -> DataFrame:
    """Groups of buildings joined by dense violations, and the buildings at their edges."""
    reach = int(radius * neighborhoods.UNITS)
    rolled = stored(spark, rollups.rollup_violations(boxed_violations(spark, base_dir)), "violation_rollup")
    buildings = stored(spark, clusters.dense_buildings(rolled, reach, minimum), "dense_buildings")
    components = connected_components(spark, clusters.cell_links(buildings, reach))
    return clusters.clustered(buildings, components, reach)


def nearest_demolitions(spark: SparkSession, base_dir: str, k: int = 5, first: Decimal = neighborhoods.RADIUS) -> DataFrame:
    """The k nearest other buildings with a demolition permit, for each building with a permit or a violation."""
    tickets = boxed_violations(spark, base_dir).select(*rollups.KEY, F.lit(0).alias("permit"))
    permits = cleaned_permits(spark, base_dir).select(*rollups.KEY, F.lit(1).alias("permit"))
    buildings = rollups.rollup_by_building(tickets.unionByName(permits), F.max("permit").alias("permit"))
    buildings = stored(spark, neighborhoods.turned(buildings), "population")
    found = nearest(spark, buildings, buildings.where("permit = 1"), k, int(first * neighborhoods.UNITS))
    distance = (F.col("steps") * F.lit(Decimal(1) / neighborhoods.UNITS)).cast("decimal(9,5)")
    return found.select("building", "rank", F.col("near_building").alias("demolished"), distance.alias("distance"))


def nearest(spark: SparkSession, asking: DataFrame, places: DataFrame, k: int, reach: int) -> DataFrame:
    """The k nearest other places of each row, at any distance, by widening rings.

    Within a ring all places are known, so a row with k of them there is done.  The others go on to a ring four
    times as wide, until one spans everything.  Each ring is written; only counts reach the driver.
    """
    edges = asking.unionByName(places).agg(*[F.max(c) - F.min(c) for c in "uv"]).first()
    span = max((edge or 0 for edge in edges), default=0)
    rings = []
    while True:
        found = stored(spark, neighborhoods.nearest_places(asking, places, k, reach), "ring")
        if reach >= span:
            return reduce(DataFrame.unionByName, [*rings, found])
        done = found.where(F.col("rank") == k).select("building")
        rings.append(found.join(done, "building", "left_semi"))
        asking = stored(spark, asking.join(done, "building", "left_anti"), "not-yet-placed")
        if asking.isEmpty():
            return reduce(DataFrame.unionByName, rings)
        reach *= 4


def crime_near_repeats(
    spark: SparkSession, base_dir: str, radius: Decimal = neighborhoods.RADIUS, days: int = 14, shuffles: int = 99, seed: int = SEED
) -> DataFrame:
    """Whether crimes of a kind repeat at one building, or at near ones, within some days more often than by chance."""
    found = stored(spark, repeats.incidents(cleaned_crimes(spark, base_dir)), "incidents")
    rows = stored(spark, repeats.numbered_incidents(found, seed), "numbered_incidents")
    close = stored(spark, repeats.shuffled_pairs(rows, int(radius * neighborhoods.UNITS), days, shuffles, seed), "close_pairs")
    return repeats.near_repeats(found, close.select("CATEGORY", "pairs"), close, days)
