"""What lies around each building: the records of all buildings within a radius."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blightwatch.operators.rollups import KEY

RADIUS = Decimal("0.0020")
FEEDS = ("permits", "violations", "calls", "crimes")
UNITS = 100_000  # building centres have five decimals


def turned(df: DataFrame) -> DataFrame:
    """Add u and v, the centre's latitude plus and minus its longitude in whole steps of 0.00001 degrees.

    |latitude difference| + |longitude difference| is the larger of the differences in u and v, so the
    diamond around a building is a square here.
    """
    lat, lng = ((F.col(c) * UNITS).cast("long") for c in KEY)
    return df.withColumns({"u": lat + lng, "v": lat - lng})


def near_pairs(asking: DataFrame, others: DataFrame, reach: int, same: tuple[str, ...] = ()) -> DataFrame:
    """Each row of ``asking`` with every row of ``others`` at most ``reach`` steps away, and the steps between them.

    Both have u and v; the columns of ``others`` get the prefix near_.  ``same`` names columns of both in which
    the rows must agree.  Rows are put into square cells of the
    reach's size, and each is compared with those of its own and the eight cells around.  Centres lie on a
    grid, so with one row per building a cell holds a bounded number.
    """
    cell = lambda c: F.floor(F.col(c) / max(reach, 1))
    around = lambda c: F.explode(F.sequence(cell(c) - 1, cell(c) + 1))
    widened = asking.withColumn("cell_u", around("u")).withColumn("cell_v", around("v"))
    placed = others.select(*same, *[F.col(c).alias(f"near_{c}") for c in others.columns if c not in same], cell("u").alias("cell_u"), cell("v").alias("cell_v"))
    steps = F.greatest(F.abs(F.col("u") - F.col("near_u")), F.abs(F.col("v") - F.col("near_v")))
    return widened.join(placed, ["cell_u", "cell_v", *same]).drop("cell_u", "cell_v").withColumn("steps", steps).where(F.col("steps") <= reach)


def neighborhood_features(coverage: DataFrame, radius: Decimal = RADIUS) -> DataFrame:
    """Per building with a permit or violation: its neighbours, and their rows in each feed.

    ``coverage`` has the rows of each feed per building.  Neighbours are all other buildings whose centre lies
    within ``radius`` degrees: |latitude difference| + |longitude difference|, the limit included.
    """
    rows = turned(coverage)
    near = near_pairs(rows.where("permits > 0 OR violations > 0").select("building", *KEY, "u", "v"), rows.select("u", "v", *FEEDS), int(radius * UNITS))

    # every building meets itself, so those without neighbours stay, with zeros
    total = lambda value: F.sum(F.when(F.col("steps") > 0, value).otherwise(F.lit(0))).cast("long")
    sums: list[Column] = [total(F.lit(1)).alias("nearby_buildings"), *[total(F.col(f"near_{feed}")).alias(f"nearby_{feed}") for feed in FEEDS]]
    return near.groupBy("building", *KEY).agg(*sums)


def nearest_places(asking: DataFrame, places: DataFrame, k: int, reach: int) -> DataFrame:
    """The k nearest other places within ``reach`` steps of each row of ``asking``: building, rank, near_building, steps.

    Ties go to the lower latitude, then the lower longitude.
    """
    near = near_pairs(asking.select("building", "u", "v"), places.select("building", *KEY, "u", "v"), reach).where("steps > 0")
    order = Window.partitionBy("building").orderBy("steps", *[f"near_{c}" for c in KEY])
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("building", "rank", "near_building", "steps")
