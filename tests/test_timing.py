"""Features at a cut-off date, permit lead times and folded owner names."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from blightwatch.operators import owners, timing
from blightwatch.plans import buildings
from blightwatch.plans.feeds import cleaned_feeds


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_late_cut_off_gives_the_plain_measures(spark, odd):
    late = timing.features_as_of(cleaned_feeds(spark, odd), datetime(2100, 1, 1, tzinfo=timezone.utc))
    assert late.where("label <> 0").count() == 0
    rounded = lambda df: df.select("building", "blights_count", F.round("blights_sum_FineAmt", 2), "calls_count", "crimes_count")
    assert _same(rounded(late), rounded(buildings.feature_table(spark, odd)))


def test_rows_after_the_cut_off_change_only_the_label(spark, odd):
    feeds = cleaned_feeds(spark, odd)
    first = feeds["permits"].agg(F.min("PERMIT_APPLIED").alias("t")).select(F.unix_micros("t")).first()[0]
    cut_off = datetime.fromtimestamp(first / 1e6, timezone.utc)
    known = timing.features_as_of(feeds, cut_off)
    without = timing.features_as_of(feeds | {"permits": feeds["permits"].limit(0)}, cut_off)
    assert known.agg(F.sum("demolition_count")).first()[0] == 0
    assert _same(known.select("building", "blights_count", "calls_count"), without.select("building", "blights_count", "calls_count"))


def test_lead_days_count_calendar_dates(spark):
    at = lambda text: datetime.fromisoformat(text + "+00:00")
    place = F.lit(42.5).cast("decimal(9,5)").alias("building_lat"), F.col("n").cast("decimal(9,5)").alias("building_lng")
    tickets = spark.createDataFrame([(1, at("2014-03-01 23:50")), (1, at("2014-05-01 00:00")), (2, at("2015-01-02 01:00"))], "n int, TicketIssuedDT timestamp").select(*place, "TicketIssuedDT")
    permits = spark.createDataFrame([(1, at("2014-03-02 00:10")), (2, at("2015-01-01 23:00")), (3, at("2015-01-01 00:00"))], "n int, PERMIT_APPLIED timestamp").select(*place, "PERMIT_APPLIED")
    found = {int(r.building_lng): r.lead_days for r in timing.permit_lead_time(tickets, permits.union(permits)).collect()}
    assert found == {1: 1, 2: -1, 3: None}


def test_spellings_of_an_owner_meet(spark):
    names = ["City Land Reuse Trust, Inc", "CITY LAND REUSE TRUST", "CITY  LAND REUSE TRUST ", "Inc. LLC", " , ", None, "Société X co."]
    rows = spark.createDataFrame([(n, 1.0 if n else None) for n in names], "ViolName string, FineAmt double")
    found = {r.owner: (r.violations, r.fines, r.spellings) for r in owners.violations_by_owner(rows).collect()}
    assert found["CITY LAND REUSE TRUST"] == (3, 3.0, sorted(names[:3]))
    assert found[None] == (2, 1.0, [" , "]) and set(found) == {"CITY LAND REUSE TRUST", None, "INC", "SOCIÉTÉ X"}
