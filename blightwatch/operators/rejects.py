"""Quarantine: the raw rows that cleaning drops, with the feed and the reason.

The reasons are decided by the same predicates the cleaning uses, so per feed the rejected rows
and the kept rows add up to the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blightwatch.functions.casts import lenient_double
from blightwatch.functions.coordinates import has_coordinate_pair, with_coordinates
from blightwatch.functions.evaluation import evaluate_once
from blightwatch.operators.cleaning import known_in_box
from blightwatch.settings import CITY_BOX, Box

REJECT_COLUMNS = ("feed", "record_id", "reason")


def reject_reason(has_pair: Column, lat: Column, lng: Column, box: Box = CITY_BOX) -> Column:
    """'no_coordinates', 'outside_box', or NULL for a row that is kept."""
    return (
        F.when(~has_pair | lat.isNull() | lng.isNull(), F.lit("no_coordinates"))
        .when(~known_in_box(lat, lng, box), F.lit("outside_box"))
    )


def _rejected(df: DataFrame, feed: str, record_id: Column, reason: Column, *more: Column) -> DataFrame:
    tagged = df.select(F.lit(feed).alias("feed"), record_id.alias("record_id"), reason.alias("reason"), *more)
    return evaluate_once(tagged, "reason").filter(F.col("reason").isNotNull())


def violation_rejects(raw: DataFrame, *more: Column, box: Box = CITY_BOX) -> DataFrame:
    """Violations without a usable pair in the address text, or with the point outside the box; ``more`` columns follow."""
    located = with_coordinates(raw, "ViolationAddress", "_lat", "_lng")
    reason = reject_reason(has_coordinate_pair("ViolationAddress"), F.col("_lat"), F.col("_lng"), box)
    return _rejected(located, "violations", F.col("TicketID").cast("string"), reason, *more)


def permit_rejects(raw: DataFrame, *more: Column, box: Box = CITY_BOX) -> DataFrame:
    """Permits without a usable pair in the site text, or with the site outside the box; ``more`` columns follow."""
    located = with_coordinates(raw, "site_location", "_lat", "_lng")
    reason = reject_reason(has_coordinate_pair("site_location"), F.col("_lat"), F.col("_lng"), box)
    return _rejected(located, "permits", F.col("PERMIT_NO"), reason, *more)


def call_rejects(raw: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """311 calls whose position text is not a number, or lies outside the box."""
    reason = reject_reason(F.lit(True), lenient_double("lat"), lenient_double("lng"), box)
    return _rejected(raw, "calls", F.col("ticket_id").cast("string"), reason)


def crime_rejects(raw: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Crime reports without a position, or with one outside the box (sentinels included)."""
    reason = reject_reason(F.lit(True), F.col("LAT"), F.col("LON"), box)
    return _rejected(raw, "crimes", F.col("CASEID").cast("string"), reason)


def feed_rejects(violations: DataFrame, permits: DataFrame, calls: DataFrame, crimes: DataFrame) -> DataFrame:
    """Every raw row the cleaning drops, from all four feeds."""
    return (
        violation_rejects(violations)
        .unionByName(permit_rejects(permits))
        .unionByName(call_rejects(calls))
        .unionByName(crime_rejects(crimes))
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected rows per feed and reason."""
    return rejects.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rows"))
