"""Staggered grids of building cells, computed in exact decimal arithmetic.

A coordinate ``c`` is taken as the exact decimal of its double's shortest printed form
(42.33162 is exactly 42.33162, not the nearest binary fraction).  With step ``s`` and half step
``h = s / 2``, and ``t`` cutting toward zero (or toward minus infinity with ``rounding="floor"``):

- grid 0 centre: ``t(c / s) * s + h``
- grid 1 centre, shifted half a step on both axes: ``t((c + h) / s) * s``

A point belongs to the nearer of its two centres by Manhattan distance, grid 0 on ties.  With
cutting toward zero, negative coordinates land on the centre of the next cell toward zero, so
the two rules group points differently, not only name them differently.

All arithmetic is on whole numbers of 1e-15 degree held in longs: one exact decimal cast per
coordinate, then integer division, so the projection stays in generated code with no per-row
big-decimal maths.  Grid 0 centres end in digit 5 at the fifth decimal and grid 1 centres in 0,
so the two grids never share a centre.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blightwatch.settings import GRID_STEP

# Coordinates are compared as whole counts of 1e-15 degree.
UNIT_DIGITS = 15
# Exact decimal type of a coordinate: 15 decimals, |c| below 1000 (every latitude and longitude).
EXACT_COORDINATE = "decimal(18,15)"


@dataclass(frozen=True)
class Grid:
    """A pair of staggered square grids with cells of ``step`` degrees."""

    step: Decimal = GRID_STEP
    rounding: str = "trunc"

    def __post_init__(self) -> None:
        if self.rounding not in ("trunc", "floor"):
            raise ValueError("rounding must be 'trunc' or 'floor'")
        units = Decimal(self.step).scaleb(UNIT_DIGITS)
        if units <= 0 or units != units.to_integral_value() or int(units) % 2:
            raise ValueError(f"grid step {self.step} must be a positive multiple of 2e-{UNIT_DIGITS}")

    @property
    def step_units(self) -> int:
        return int(Decimal(self.step).scaleb(UNIT_DIGITS))

    @property
    def half_units(self) -> int:
        return self.step_units // 2

    @property
    def scale(self) -> int:
        """Decimals of a cell centre: those of the half step (5 for a 0.0001 step)."""
        return max(0, -(Decimal(self.step) / 2).normalize().as_tuple().exponent)

    @property
    def key_type(self) -> str:
        """Decimal type of a centre coordinate; decimal(9,5) for the default step."""
        return f"decimal({self.scale + 4},{self.scale})"


def coordinate_units(c: Column) -> Column:
    """A coordinate as a long count of 1e-15 degree, exact for its shortest decimal text.

    NULL, NaN, infinite and out-of-range (|c| >= 1000) values give NULL.
    """
    exact = c.try_cast(EXACT_COORDINATE)
    return (exact * F.lit(Decimal(10) ** UNIT_DIGITS)).cast("long")


def _cut(x: Column, divisor: int, rounding: str) -> Column:
    """Whole quotient of ``x / divisor``, cut toward zero or toward minus infinity."""
    d = F.lit(divisor)
    if rounding == "trunc":
        return F.call_function("div", x, d)
    return F.call_function("div", x - F.pmod(x, d), d)


def centre_units(u: Column, grid: Grid, which: int) -> Column:
    """Centre of the grid-``which`` cell holding ``u`` (both in 1e-15 degree units)."""
    s, h = grid.step_units, grid.half_units
    if which == 0:
        return _cut(u, s, grid.rounding) * F.lit(s) + F.lit(h)
    return _cut(u + F.lit(h), s, grid.rounding) * F.lit(s)


def units_to_key(u: Column, grid: Grid) -> Column:
    """A centre in 1e-15 degree units as an exact decimal of the grid's key type."""
    whole = F.call_function("div", u, F.lit(10 ** (UNIT_DIGITS - grid.scale)))
    return (whole.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-grid.scale))).try_cast(grid.key_type)


def building_key(lat: Column, lng: Column) -> Column:
    """Building key text '[(lat,lng)]' from the centre decimals, e.g. '[(42.33170,-83.04570)]'."""
    return F.concat(F.lit("[("), lat.cast("string"), F.lit(","), lng.cast("string"), F.lit(")]"))


def with_grid_cells(df: DataFrame, lat: str, lng: str, grid: Grid = Grid(), prefix: str = "") -> DataFrame:
    """Add ``g0_lat``, ``g0_lng``, ``g1_lat``, ``g1_lng``: both cell centres as exact decimals."""
    lat_u, lng_u = coordinate_units(F.col(lat)), coordinate_units(F.col(lng))
    return df.withColumns(
        {
            f"{prefix}g0_lat": units_to_key(centre_units(lat_u, grid, 0), grid),
            f"{prefix}g0_lng": units_to_key(centre_units(lng_u, grid, 0), grid),
            f"{prefix}g1_lat": units_to_key(centre_units(lat_u, grid, 1), grid),
            f"{prefix}g1_lng": units_to_key(centre_units(lng_u, grid, 1), grid),
        }
    )


def assign_buildings(df: DataFrame, lat: str, lng: str, grid: Grid = Grid()) -> DataFrame:
    """Add ``building``, ``building_lat`` and ``building_lng`` for the point (``lat``, ``lng``).

    The building is the nearer of the point's grid 0 and grid 1 centres by exact Manhattan
    distance, grid 0 on ties.  A NULL or unusable coordinate gives NULL for all three columns.
    """
    tmp = "_bw_"
    units = df.withColumns({f"{tmp}lat": coordinate_units(F.col(lat)), f"{tmp}lng": coordinate_units(F.col(lng))})
    u_lat, u_lng = F.col(f"{tmp}lat"), F.col(f"{tmp}lng")
    centres = units.withColumns(
        {
            f"{tmp}g0_lat": centre_units(u_lat, grid, 0),
            f"{tmp}g0_lng": centre_units(u_lng, grid, 0),
            f"{tmp}g1_lat": centre_units(u_lat, grid, 1),
            f"{tmp}g1_lng": centre_units(u_lng, grid, 1),
        }
    )
    g0_lat, g0_lng = F.col(f"{tmp}g0_lat"), F.col(f"{tmp}g0_lng")
    g1_lat, g1_lng = F.col(f"{tmp}g1_lat"), F.col(f"{tmp}g1_lng")
    d0 = F.abs(g0_lat - u_lat) + F.abs(g0_lng - u_lng)
    d1 = F.abs(g1_lat - u_lat) + F.abs(g1_lng - u_lng)
    known = u_lat.isNotNull() & u_lng.isNotNull()
    on_grid0 = d0 <= d1
    chosen = centres.withColumns(
        {
            "building_lat": F.when(known, units_to_key(F.when(on_grid0, g0_lat).otherwise(g1_lat), grid)),
            "building_lng": F.when(known, units_to_key(F.when(on_grid0, g0_lng).otherwise(g1_lng), grid)),
        }
    )
    keyed = chosen.withColumn("building", building_key(F.col("building_lat"), F.col("building_lng")))
    return keyed.drop(*[c for c in keyed.columns if c.startswith(tmp)])
