"""Place records by their street address when their own position is missing or wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blightwatch.functions.coordinates import has_coordinate_pair
from blightwatch.functions.grid import building_key
from blightwatch.operators import cleaning, rejects
from blightwatch.operators.rollups import KEY


def folded(text: Column) -> Column:
    """Upper case, one space for each run of white space, ends trimmed; NULL if nothing is left."""
    plain = F.trim(F.regexp_replace(F.upper(text), r"(?U)\s+", " "))
    return F.when(plain != "", plain)


def violation_address() -> Column:
    """Street number and name of a violation; NULL if either is missing or blank."""
    number, name = folded(F.col("ViolationStreetNumber").cast("string")), folded(F.col("ViolationStreetName"))
    return F.concat(number, F.lit(" "), name).alias("address")


def permit_address() -> Column:
    """Site address of a permit; NULL if missing or blank."""
    return folded(F.col("SITE_ADDRESS")).alias("address")


def building_per_address(violations: DataFrame, permits: DataFrame) -> DataFrame:
    """The building that most usable rows of the two raw feeds have at each address; ties go to the lower centre."""
    located = cleaning.parse_violation_points(violations.where(has_coordinate_pair("ViolationAddress")))
    tickets = cleaning.violations_in_box(located.select("Violation_lat", "Violation_lng", violation_address()))
    known = tickets.select("address", *KEY).unionByName(cleaning.clean_permits(permits).select(permit_address(), *KEY))
    counted = known.where("address IS NOT NULL").groupBy("address", *KEY).agg(F.count("*").alias("n"))
    best = counted.groupBy("address").agg(F.min(F.struct(-F.col("n"), *KEY)).alias("best"))
    return best.select("address", *[F.col(f"best.{c}") for c in KEY])


def place_rejects(violations: DataFrame, permits: DataFrame) -> DataFrame:
    """The violations and permits that cleaning drops, with the building other records have at their address.

    One row per dropped row, repeats included.  The building is NULL where the address is missing or
    no usable row has it.
    """
    dropped = rejects.violation_rejects(violations, violation_address()).unionByName(rejects.permit_rejects(permits, permit_address()))
    # rows without an address are spread by their own id: none of them can match
    keyed = dropped.withColumn("key", F.coalesce("address", F.concat(F.lit("\n"), "record_id")))
    placed = keyed.join(building_per_address(violations, permits).withColumnRenamed("address", "key"), "key", "left")
    return placed.select("feed", "record_id", "reason", "address", building_key(*map(F.col, KEY)).alias("building"), *KEY)
