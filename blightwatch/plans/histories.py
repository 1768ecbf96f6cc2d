"""Jobs on the order of events: case files, complaints after tickets, survival and monthly activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blightwatch.operators import activity, cleaning, histories, timing
from blightwatch.operators.latest import latest_per_key
from blightwatch.plans.feeds import boxed_violations, cleaned_feeds, cleaned_permits
from blightwatch.plans.output import stored
from blightwatch.sources.tables import read_calls


def calls_after_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each 311 ticket's current version, the latest violation ticket at its building before the call."""
    columns = ("ticket_id", "ticket_created_date_time", "ticket_last_updated_date_time", "lat", "lng", "rating")
    current = latest_per_key(read_calls(spark, base_dir), "ticket_id", ["ticket_last_updated_date_time"], columns)
    violations = boxed_violations(spark, base_dir, more=("TicketIssuedDT",))
    moments = histories.events(cleaning.clean_calls(current), violations)
    return histories.calls_after_violations(stored(spark, moments, "calls_and_tickets"))


def demolition_survival(spark: SparkSession, base_dir: str, end: datetime = timing.END) -> DataFrame:
    """The share of ticketed buildings still without a demolition permit after each number of days."""
    return timing.demolition_survival(boxed_violations(spark, base_dir, more=("TicketIssuedDT",)), cleaned_permits(spark, base_dir), end)


def building_history(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write every building's violation tickets, permits, calls and crimes in order of time; return the stored rows."""
    happened = stored(spark, histories.dated_events(cleaned_feeds(spark, base_dir)), "dated_events")
    return stored(spark, histories.building_history(happened), "building_history", path)


def active_buildings_by_month(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Estimated distinct buildings with records per month and trailing year, from stored monthly summaries."""
    summaries = stored(spark, activity.month_summaries(cleaned_feeds(spark, base_dir)), "month_summaries", path)
    return activity.active_buildings(summaries)
