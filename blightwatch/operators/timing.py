"""Features as known at a date, and how long buildings stand between their first ticket and first permit."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blightwatch.operators import rollups

CUT_OFF = datetime(2016, 1, 1, tzinfo=timezone.utc)
LATER_CUT_OFF = datetime(2016, 7, 1, tzinfo=timezone.utc)
# The end of the years that the feeds cover.
END = datetime(2017, 1, 1, tzinfo=timezone.utc)

# The column that dates each feed's rows; a call row is one version of its ticket, dated by its update.
DATES = {
    "violations": "TicketIssuedDT",
    "permits": "PERMIT_APPLIED",
    "calls": "ticket_last_updated_date_time",
    "crimes": "INCIDENTDATE",
}
_LATER_PERMITS = 5
_COLUMNS = [c for c in rollups.FEATURE_TABLE_COLUMNS if c != "blights_count"]
_COLUMNS[4:4] = ["demolition_count", "blights_count"]
MEASURES = _COLUMNS[5:]


def measures_as_of(feeds: dict[str, DataFrame], cut_off: datetime) -> DataFrame:
    """Every building's measures from rows dated before ``cut_off``, and ``later``: 1.0 if a permit follows, else 0.0."""
    earlier = {feed: df.where(F.col(DATES[feed]) < F.lit(cut_off)) for feed, df in feeds.items()}
    later = feeds["permits"].where(F.col(DATES["permits"]) >= F.lit(cut_off))
    tagged = rollups.tagged_feeds(**earlier).unionByName(rollups.tag_feed(later, _LATER_PERMITS))
    demolished = F.max((F.col("feed") == _LATER_PERMITS).cast("double")).alias("later")
    return rollups.rollup_by_building(tagged, *rollups.measure_aggregates(), demolished)


def features_as_of(feeds: dict[str, DataFrame], cut_off: datetime = CUT_OFF) -> DataFrame:
    """The feature table from rows dated before ``cut_off``, labelled by permits applied for from then on.

    One row per building with a permit or a violation before the cut-off.  Later rows change only the
    label, so it can't leak into the features.  Every row counts, repeats included; a row without a date
    counts on neither side.  As for the plain table, all feeds go through one shuffle.
    """
    return rollups.feature_rows(measures_as_of(feeds, cut_off), label=F.col("later"), columns=_COLUMNS)


def measure_summary(measures: DataFrame) -> DataFrame:
    """Per measure: mean, the mean over buildings with a permit or violation, zeros for missing values included,
    and null_share, the share of these buildings without a value (for a count: without a row)."""
    population = measures.where("demolition_count > 0 OR blights_count > 0")
    missing = lambda c: F.col(c) == 0 if c.endswith("_count") else F.col(c).isNull()
    whole = population.agg(
        *[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"mean_{c}") for c in MEASURES],
        *[F.avg(missing(c).cast("double")).alias(f"null_{c}") for c in MEASURES],
    )
    rows = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"mean_{c}").alias("mean"), F.col(f"null_{c}").alias("null_share")) for c in MEASURES])
    return whole.select(F.inline(rows))


def feature_drift(feeds: dict[str, DataFrame], old: datetime = CUT_OFF, new: datetime = LATER_CUT_OFF) -> DataFrame:
    """How far each measure's mean and share of missing values moved between the tables of two cut-off dates.

    Changes are new minus old, rounded to 6 decimals.  A date before which no building has a permit or
    violation gives NULLs.
    """
    before, after = (
        measure_summary(measures_as_of(feeds, cut_off)).toDF("measure", f"{run}_mean", f"{run}_null_share") for run, cut_off in (("old", old), ("new", new))
    )
    change = lambda what: F.round(F.col(f"new_{what}") - F.col(f"old_{what}"), 6).alias(f"{what}_change")
    return before.join(after, "measure").select("measure", "old_mean", "new_mean", change("mean"), "old_null_share", "new_null_share", change("null_share"))


def utc_day(moment: str | Column) -> Column:
    """The number of a moment's UTC calendar date."""
    return F.floor(F.unix_micros(moment) / 86_400_000_000)


def first_dates(violations: DataFrame, permits: DataFrame) -> DataFrame:
    """Per building of either feed: first_ticket, first_permit, and permits, 1 if it has a permit row."""
    none = F.lit(None).cast("timestamp")
    tickets = violations.select(*rollups.KEY, F.col("TicketIssuedDT").alias("ticket"), none.alias("permit"), F.lit(0).alias("permits"))
    applied = permits.select(*rollups.KEY, none.alias("ticket"), F.col("PERMIT_APPLIED").alias("permit"), F.lit(1).alias("permits"))
    return rollups.rollup_by_building(
        tickets.unionByName(applied), F.min("ticket").alias("first_ticket"), F.min("permit").alias("first_permit"), F.max("permits").alias("permits")
    )


def permit_lead_time(violations: DataFrame, permits: DataFrame) -> DataFrame:
    """Per building with a permit row: first ticket, first permit application, and the days between.

    Days are counted between UTC calendar dates: 0 on the same date, negative if the ticket came later,
    NULL without a ticket.  Repeated rows change nothing.
    """
    days = (utc_day("first_permit") - utc_day("first_ticket")).cast("int")
    firsts = first_dates(violations, permits).where("permits = 1")
    return firsts.select("building", *rollups.KEY, "first_ticket", "first_permit", days.alias("lead_days"))


def demolition_survival(violations: DataFrame, permits: DataFrame, end: datetime = END) -> DataFrame:
    """The share of ticketed buildings still without a permit after each number of days since their first ticket.

    One row per number of days after which a building got its first permit: days, demolitions, at_risk (all
    buildings followed for at least that long) and standing_share, the Kaplan-Meier estimate.  Buildings
    without a permit are followed until ``end``, from which on rows don't count.  A building whose first
    permit is dated before its first ticket is left out.
    """
    earlier = (df.where(F.col(DATES[feed]) < F.lit(end)) for feed, df in (("violations", violations), ("permits", permits)))
    span = utc_day(F.coalesce("first_permit", F.lit(end))) - utc_day("first_ticket")
    spans = first_dates(*earlier).select(span.cast("int").alias("days"), F.col("first_permit").isNotNull().cast("long").alias("permit"))
    # one row per number of days: these windows stay small, however many buildings there are
    counted = spans.where("days >= 0").groupBy("days").agg(F.sum("permit").alias("demolitions"), F.count("*").alias("n"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    curve = counted.withColumn("at_risk", F.sum("n").over(longer))
    curve = curve.withColumn("standing_share", F.product(1 - F.col("demolitions") / F.col("at_risk")).over(so_far))
    return curve.where("demolitions > 0").select("days", "demolitions", "at_risk", "standing_share")
