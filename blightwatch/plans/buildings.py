"""Building jobs: per-building rollups, coverage and the labelled feature table.

``python -m blightwatch.plans.buildings <feeds folder> <output folder>`` runs the feature job
on its own: it reads the four raw feeds with their declared schemas, cleans them, and writes
the feature table.
"""

from __future__ import annotations

import argparse
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightwatch.functions.coordinates import has_coordinate_pair
from blightwatch.functions.grid import Grid
from blightwatch.operators import addresses, neighborhoods, owners, rollups, timing
from blightwatch.operators.summaries import value_counts
from blightwatch.plans.components import connected_components
from blightwatch.plans.feeds import boxed_violations, cleaned_calls, cleaned_crimes, cleaned_feeds, cleaned_permits, cleaned_violations
from blightwatch.plans.output import stored, write_table
from blightwatch.sources.tables import read_permits, read_violations


def rollup_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-box violations per building, with the sum, mean, minimum and maximum fine."""
    return rollups.rollup_violations(boxed_violations(spark, base_dir))


def rollup_demolitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demolition permit rows per building."""
    return rollups.rollup_demolitions(cleaned_permits(spark, base_dir))


def rollup_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """311 calls per building, with the mean, minimum and maximum rating."""
    return rollups.rollup_calls(cleaned_calls(spark, base_dir))


def rollup_crimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crime report rows per building."""
    return rollups.rollup_crimes(cleaned_crimes(spark, base_dir))


def feature_table(spark: SparkSession, base_dir: str, grid: Grid = Grid()) -> DataFrame:
    """The labelled feature table, lazily (one scan per feed, one shuffle)."""
    feeds = cleaned_feeds(spark, base_dir, grid)
    return rollups.building_features(feeds["violations"], feeds["permits"], feeds["calls"], feeds["crimes"])


def building_features_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table by rollups and joins on the building key, a cross-check of the main plan."""
    feeds = cleaned_feeds(spark, base_dir)
    return rollups.building_features_by_joins(feeds["violations"], feeds["permits"], feeds["calls"], feeds["crimes"])


def building_features(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the labelled feature table and return the stored rows."""
    return stored(spark, feature_table(spark, base_dir), "building_features", path)


def building_features_floor(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The feature table with grid cells cut toward minus infinity, written and returned."""
    return stored(spark, feature_table(spark, base_dir, Grid(rounding="floor")), "building_features_floor", path)


def building_features_as_of(spark: SparkSession, base_dir: str, cut_off: datetime = timing.CUT_OFF, path: str | None = None) -> DataFrame:
    """Write the features known before a cut-off date, labelled by later permits, and return the stored rows."""
    return stored(spark, timing.features_as_of(cleaned_feeds(spark, base_dir), cut_off), "building_features_as_of", path)


def permit_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each building's first violation ticket to its first demolition permit application."""
    return timing.permit_lead_time(boxed_violations(spark, base_dir, more=("TicketIssuedDT",)), cleaned_permits(spark, base_dir))


def violations_by_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations and fines per owner, with the spellings of a name brought together."""
    return owners.violations_by_owner(cleaned_violations(spark, base_dir))


def building_feature_drift(spark: SparkSession, base_dir: str, old: datetime = timing.CUT_OFF, new: datetime = timing.LATER_CUT_OFF) -> DataFrame:
    """Change of each measure's mean and share of missing values between the tables of two cut-off dates."""
    return timing.feature_drift(cleaned_feeds(spark, base_dir), old, new)


def neighborhood_features(spark: SparkSession, base_dir: str, radius: Decimal = neighborhoods.RADIUS) -> DataFrame:
    """Buildings and records within a radius of each building of the feature table."""
    coverage = stored(spark, building_coverage(spark, base_dir), "building_coverage")
    return neighborhoods.neighborhood_features(coverage, radius)


def place_rejects_by_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations and permits dropped for their position, with the building known at their street address."""
    return addresses.place_rejects(read_violations(spark, base_dir), read_permits(spark, base_dir))


def owner_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners linked by shared mailing addresses, directly or through others, with the size of each group."""
    located = read_violations(spark, base_dir).where(has_coordinate_pair("ViolationAddress"))
    mailed = stored(spark, owners.mailing_addresses(located), "owner_addresses")
    return owners.owner_groups(mailed, connected_components(spark, owners.shared_address_links(mailed)))


def owner_name_typos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner names one typing error apart, with their violations and whether they share a mailing address."""
    located = read_violations(spark, base_dir).where(has_coordinate_pair("ViolationAddress"))
    mailed = stored(spark, owners.mailing_addresses(located), "owner_addresses")
    named = mailed.groupBy("owner").agg(F.sum("violations").alias("violations"))
    return owners.with_shared_address(stored(spark, owners.name_typos(named), "name_typos"), mailed)


def building_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each feed per building seen in any feed."""
    feeds = cleaned_feeds(spark, base_dir)
    return rollups.building_coverage(feeds["violations"], feeds["permits"], feeds["calls"], feeds["crimes"])


def population_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buildings per combination of feeds present."""
    return rollups.population_breakdown(building_coverage(spark, base_dir))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buildings per label in the feature table."""
    return value_counts(feature_table(spark, base_dir), "label")


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point: write the feature table of a feeds folder to an output path."""
    parser = argparse.ArgumentParser(description="Write the labelled building feature table.")
    parser.add_argument("feeds", help="folder holding the four raw feed tables")
    parser.add_argument("output", help="where to write the feature table (parquet)")
    parser.add_argument("--rounding", choices=("trunc", "floor"), default="trunc")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("building_features").getOrCreate()
    write_table(feature_table(spark, args.feeds, Grid(rounding=args.rounding)), args.output)
    written = spark.read.parquet(args.output)
    print(written.agg(F.count(F.lit(1)).alias("buildings"), F.sum("label").alias("with_permit")).first().asDict())


if __name__ == "__main__":
    main()
