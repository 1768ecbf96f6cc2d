"""Clean the four raw feeds into typed, located rows with a building key.

Each feed keeps every input row that passes its checks, repeats included: a repeated row is a
repeated report, and the rollups count it each time, as the source systems do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blightwatch.functions.amounts import parse_amount
from blightwatch.functions.casts import lenient_double, lenient_int
from blightwatch.functions.coordinates import has_coordinate_pair, with_coordinates
from blightwatch.functions.evaluation import evaluate_once
from blightwatch.functions.grid import Grid, assign_buildings
from blightwatch.settings import CITY_BOX, Box

AMOUNT_COLUMNS = ("FineAmt", "AdminFee", "LateFee", "StateFee", "CleanUpCost", "JudgmentAmt")

CLEAN_VIOLATION_COLUMNS = (
    "TicketID",
    "ViolName",
    "ViolationStreetNumber",
    "ViolationCode",
    "MailingState",
    "MailingCity",
    "MailingZipCode",
    *AMOUNT_COLUMNS,
    "Violation_lat",
    "Violation_lng",
    "Mailing_lat",
    "Mailing_lng",
)

BUILDING_COLUMNS = ("building", "building_lat", "building_lng")


def in_box(lat: Column | str, lng: Column | str, box: Box = CITY_BOX) -> Column:
    """True when the point lies in the inclusive box; NaN gives False and NULL gives NULL.

    As a filter, NULL drops the row like False; kept as plain comparisons, the test on stored
    double columns reaches the parquet scan, which skips row groups outside the box.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lng = F.col(lng) if isinstance(lng, str) else lng
    return lat.between(box.lat_min, box.lat_max) & lng.between(box.lng_min, box.lng_max)


def known_in_box(lat: Column | str, lng: Column | str, box: Box = CITY_BOX) -> Column:
    """``in_box`` with NULL coordinates counted as outside (False)."""
    return F.coalesce(in_box(lat, lng, box), F.lit(False))


def parse_amounts(df: DataFrame, columns=AMOUNT_COLUMNS) -> DataFrame:
    """Replace money text columns by their parsed double values."""
    return df.withColumns({c: parse_amount(c) for c in columns})


def parse_violation_points(df: DataFrame) -> DataFrame:
    """Add the violation point and the owner's mailing point parsed from the address texts."""
    located = with_coordinates(df, "ViolationAddress", "Violation_lat", "Violation_lng")
    return with_coordinates(located, "MailingAddress", "Mailing_lat", "Mailing_lng")


def clean_violations(raw: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Violations whose address text holds a coordinate pair, with parsed amounts and points.

    No box filter here: the exploration charts describe every located ticket.  ``more`` names raw columns to keep too.
    """
    kept = raw.filter(has_coordinate_pair("ViolationAddress"))
    return parse_violation_points(parse_amounts(kept)).select(*CLEAN_VIOLATION_COLUMNS, *more)


def violations_in_box(clean: DataFrame, grid: Grid = Grid(), box: Box = CITY_BOX) -> DataFrame:
    """Cleaned violations whose violation point lies in the city box, with their building key."""
    located = evaluate_once(clean, "Violation_lat", "Violation_lng")
    boxed = located.filter(in_box("Violation_lat", "Violation_lng", box))
    return assign_buildings(boxed, "Violation_lat", "Violation_lng", grid)


def extract_site_points(raw: DataFrame) -> DataFrame:
    """Permits with ``site_lat`` and ``site_lng`` parsed from the site location text."""
    return with_coordinates(raw, "site_location", "site_lat", "site_lng")


def clean_permits(raw: DataFrame, grid: Grid = Grid(), box: Box = CITY_BOX) -> DataFrame:
    """Permits whose site text holds a coordinate pair inside the city box, with building key."""
    kept = extract_site_points(raw.filter(has_coordinate_pair("site_location")))
    boxed = evaluate_once(kept, "site_lat", "site_lng").filter(in_box("site_lat", "site_lng", box))
    return assign_buildings(boxed, "site_lat", "site_lng", grid)


def parse_call_fields(raw: DataFrame) -> DataFrame:
    """311 calls with ``lat``, ``lng`` as doubles and ``rating`` as int; bad text becomes NULL."""
    return raw.withColumns(
        {"lat": lenient_double("lat"), "lng": lenient_double("lng"), "rating": lenient_int("rating")}
    )


def clean_calls(raw: DataFrame, grid: Grid = Grid(), box: Box = CITY_BOX) -> DataFrame:
    """Calls with parsed fields, not entirely empty, inside the city box, with building key.

    A call with a position but no usable rating stays: it counts as a call, and the rating
    measures skip it.
    """
    parsed = evaluate_once(parse_call_fields(raw), "lat", "lng", "rating")
    parsed = parsed.dropna(how="all", subset=["lat", "lng", "rating"])
    boxed = parsed.filter(in_box("lat", "lng", box))
    return assign_buildings(boxed, "lat", "lng", grid)


def clean_crimes(raw: DataFrame, grid: Grid = Grid(), box: Box = CITY_BOX) -> DataFrame:
    """Crime reports whose LAT and LON lie in the city box, with building key.

    NULL positions and sentinel values such as 999999 fall outside the box.
    """
    boxed = raw.filter(in_box("LAT", "LON", box))
    return assign_buildings(boxed, "LAT", "LON", grid)
