"""Areas of dense violations, of any shape: density clustering of building centres.

A building is core if it and the buildings near it have enough violations together.  Near core buildings
belong to one cluster.  All core buildings of one square cell of the radius' size are near each other, so the
graph that is searched for clusters has cells as its nodes, not buildings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blightwatch.operators.neighborhoods import near_pairs, turned
from blightwatch.operators.rollups import KEY


def dense_buildings(rolled: DataFrame, reach: int, minimum: int) -> DataFrame:
    """Buildings with their violations, turned coordinates, cell, and is_core."""
    own = turned(rolled.select("building", *KEY, "blights_count"))
    around = near_pairs(own, own.select("u", "v", "blights_count"), reach)
    counted = around.groupBy("building", *KEY, "u", "v", "blights_count").agg(F.sum("near_blights_count").alias("around"))
    cell = F.struct(*[F.floor(F.col(c) / max(reach, 1)).alias(c) for c in "uv"])
    return counted.withColumn("is_core", F.col("around") >= minimum).withColumn("cell", cell).drop("around")


def cell_links(buildings: DataFrame, reach: int) -> DataFrame:
    """Pairs of cells (a, b) with core buildings near each other; each cell is linked with itself too."""
    core = buildings.where("is_core").select("u", "v", "cell")
    return near_pairs(core, core, reach).select(F.col("cell").alias("a"), F.col("near_cell").alias("b")).where("a <= b").distinct()


def clustered(buildings: DataFrame, components: DataFrame, reach: int) -> DataFrame:
    """Every building with its cluster, named after its first core building, and the cluster's violations.

    ``components`` gives the component of each linked cell (node).  Buildings that are not core join the cluster
    of the closest core building near them, ties to the lower latitude, then longitude.
    """
    core = buildings.where("is_core")
    closest = F.min(F.struct("steps", *[F.col(f"near_{c}").alias(c) for c in KEY], F.col("near_cell").alias("cell"))).alias("closest")
    edge = near_pairs(buildings.where("NOT is_core").select("building", "u", "v"), core.select(*KEY, "u", "v", "cell"), reach)
    joined = edge.groupBy("building").agg(closest).select("building", F.col("closest.cell").alias("node"))
    joined = joined.unionByName(core.select("building", F.col("cell").alias("node")))
    named = joined.join(components, "node", "left").select("building", F.coalesce("component", "node").alias("component"))
    members = buildings.join(named, "building", "left")
    first = F.min(F.when(F.col("is_core"), F.struct(*KEY, "building"))).alias("first")
    sizes = members.where("component IS NOT NULL").groupBy("component").agg(first, F.sum("blights_count").alias("cluster_violations"))
    return members.join(sizes, "component", "left").select(
        "building", *KEY, "blights_count", "is_core", F.col("first.building").alias("cluster"), "cluster_violations"
    )
