"""Chart and map jobs: the tables behind the exploration charts and the map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightwatch.operators import mapping, summaries
from blightwatch.plans.feeds import boxed_violations, cleaned_calls, cleaned_crimes, cleaned_permits, cleaned_violations
from blightwatch.plans.output import stored
from blightwatch.settings import CALL_MAP, CRIME_MAP, DEMOLITION_MAP, JUDGMENT_MIN_COUNT, JUDGMENT_TOP_K, VIOLATION_MAP


def mailing_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located violations per mailing state, values exactly as stored."""
    return summaries.value_counts(cleaned_violations(spark, base_dir), "MailingState")


def mailing_city_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located violations per mailing city, values exactly as stored."""
    return summaries.value_counts(cleaned_violations(spark, base_dir), "MailingCity")


def mailing_zip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located violations per mailing ZIP code, values exactly as stored."""
    return summaries.value_counts(cleaned_violations(spark, base_dir), "MailingZipCode")


def violation_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located violations per violation code; a missing code counts as 'unknown'."""
    codes = summaries.fill_unknown(cleaned_violations(spark, base_dir).select("ViolationCode"), "ViolationCode")
    return summaries.value_counts(codes, "ViolationCode")


def avg_judgment_by_street_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean judgment per violation street number, for numbers with more than five judgments."""
    return summaries.avg_with_min_support(
        cleaned_violations(spark, base_dir), "ViolationStreetNumber", "JudgmentAmt", JUDGMENT_MIN_COUNT, "avg_JudgmentAmt"
    )


def top_streets_by_judgment(spark: SparkSession, base_dir: str, k: int = JUDGMENT_TOP_K) -> DataFrame:
    """The street numbers with the highest mean judgment."""
    return summaries.top_k(avg_judgment_by_street_number(spark, base_dir), "avg_JudgmentAmt", k, "ViolationStreetNumber")


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned 311 calls per rating, leaving out calls without a rating."""
    rated = cleaned_calls(spark, base_dir).select("rating").filter(F.col("rating").isNotNull())
    return summaries.value_counts(rated, "rating")


def violations_per_building(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-box violations per building key."""
    from blightwatch.operators.rollups import rollup_by_building

    counted = rollup_by_building(boxed_violations(spark, base_dir), F.count(F.lit(1)).alias("count"))
    return counted.select("building", "count")


def map_points_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map layer of in-box violations: a 0.8% sample sized by fine, at most 2000 points."""
    points = stored(spark, mapping.violation_points(boxed_violations(spark, base_dir)), "violation_points")
    return mapping.at_most(points, VIOLATION_MAP["cap"])


def map_points_demolitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map layer of cleaned permits: every row as a fixed-size point, at most 1000."""
    points = stored(spark, mapping.demolition_points(cleaned_permits(spark, base_dir)), "demolition_points")
    return mapping.at_most(points, DEMOLITION_MAP["cap"])


def map_points_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map layer of cleaned 311 calls: a 5% sample sized by rating, at most 1000 points."""
    points = stored(spark, mapping.call_points(cleaned_calls(spark, base_dir)), "call_points")
    return mapping.at_most(points, CALL_MAP["cap"])


def map_points_crimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map layer of cleaned crime reports: a 2% sample of fixed-size points, at most 1000."""
    points = stored(spark, mapping.crime_points(cleaned_crimes(spark, base_dir)), "crime_points")
    return mapping.at_most(points, CRIME_MAP["cap"])


def map_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four map layers in one table; ``group`` tells them apart."""
    return (
        map_points_violations(spark, base_dir)
        .unionByName(map_points_demolitions(spark, base_dir))
        .unionByName(map_points_calls(spark, base_dir))
        .unionByName(map_points_crimes(spark, base_dir))
    )
