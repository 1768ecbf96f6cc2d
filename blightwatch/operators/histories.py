"""What happened at each building in order of time.

A building may hold a large share of all rows (a default position, say), so its records are cut into
months.  Each month is sorted on its own, and takes over what it needs from the months before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blightwatch.functions.grid import building_key
from blightwatch.operators.numbering import numbered
from blightwatch.operators.rollups import KEY
from blightwatch.operators.timing import utc_day

# Per feed: the column that names a record, the one that dates it, and the one that says what it is about.
EVENTS = {
    "violations": ("TicketID", "TicketIssuedDT", "ViolationCode"),
    "permits": ("PERMIT_NO", "PERMIT_APPLIED", "BLD_PERMIT_TYPE"),
    "calls": ("ticket_id", "ticket_created_date_time", "issue_type"),
    "crimes": ("CASEID", "INCIDENTDATE", "OFFENSEDESCRIPTION"),
}


def month_number(moment: str) -> Column:
    """Months since year 0, in UTC: days and months agree in all session time zones."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), utc_day(moment).cast("int"))
    return F.year(day) * 12 + F.month(day)


def events(calls: DataFrame, violations: DataFrame) -> DataFrame:
    """Calls and tickets as one table: centre, month, moment, ticket (NULL for a call), call (NULL for a ticket)."""
    ticket = F.struct("TicketIssuedDT", "TicketID")
    tickets = violations.select(*KEY, F.col("TicketIssuedDT").alias("moment"), ticket.alias("ticket"))
    called = calls.select(*KEY, F.col("ticket_created_date_time").alias("moment"), F.col("ticket_id").alias("call"))
    return tickets.unionByName(called, allowMissingColumns=True).withColumn("month", month_number("moment"))


def calls_after_violations(moments: DataFrame) -> DataFrame:
    """Each call with the latest violation ticket written at its building strictly before it.

    ``moments`` is a stored table as made by ``events``.  Of tickets of the same moment the one with the greatest
    TicketID counts.  Calls without an earlier ticket stay, with NULLs.
    """
    # at one moment calls come first, so they don't see its tickets
    so_far = Window.partitionBy(*KEY, "month").orderBy("moment", F.col("call").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = moments.groupBy(*KEY, "month").agg(F.max("ticket").alias("last"))
    months = months.select(*KEY, "month", F.max("last").over(earlier).alias("before"))
    calls = moments.withColumn("own", F.max("ticket").over(so_far)).where("call IS NOT NULL")
    found = calls.join(months, [*KEY, "month"]).withColumn("ticket", F.coalesce("own", "before"))
    return found.select(
        F.col("call").alias("ticket_id"),
        building_key(*map(F.col, KEY)).alias("building"),
        F.col("moment").alias("ticket_created_date_time"),
        "ticket.TicketID",
        "ticket.TicketIssuedDT",
        (utc_day("moment") - utc_day("ticket.TicketIssuedDT")).cast("int").alias("days_since"),
    )


def dated_events(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per event of the four cleaned feeds, with the distinct things its rows are about.

    Rows that agree in feed, record, building and time are one event.
    """
    named = None
    for feed, (record, moment, detail) in EVENTS.items():
        own = feeds[feed].select(*KEY, F.lit(feed).alias("feed"), F.col(record).cast("string").alias("record_id"), F.col(moment).alias("event_time"), F.col(detail).alias("detail"))
        named = named.unionByName(own) if named else own
    return named.groupBy(*KEY, "event_time", "feed", "record_id").agg(F.array_sort(F.collect_set("detail")).alias("details"))


def building_history(happened: DataFrame) -> DataFrame:
    """Number each building's events by time, feed and record, with the days since the one before.

    ``happened`` is a stored table as made by ``dated_events``.
    """
    order = ["event_time", "feed", "record_id"]
    rows = numbered(happened.withColumn("month", month_number("event_time")), KEY, F.col("month"), order, "event_no")
    months = rows.groupBy(*KEY, "month").agg(F.max("event_time").alias("last"))
    earlier = Window.partitionBy(*KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(*KEY, "month", F.max("last").over(earlier).alias("before"))
    previous = F.lag("event_time").over(Window.partitionBy(*KEY, "month").orderBy(*order))
    rows = rows.withColumn("own", previous).join(months, [*KEY, "month"]).withColumn("previous", F.coalesce("own", "before"))
    days = (utc_day("event_time") - utc_day("previous")).cast("int").alias("days_since_previous")
    return rows.select(building_key(*map(F.col, KEY)).alias("building"), *KEY, "event_no", "event_time", "feed", "record_id", "details", days)
