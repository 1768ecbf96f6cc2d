"""Neighborhood sums, addresses that place dropped rows, owner groups, drift and the demolition forecast."""

from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from blightwatch.operators import neighborhoods, timing
from blightwatch.plans import buildings, feeds, modeling


def test_neighborhoods_match_a_comparison_of_all_pairs(spark, odd):
    coverage = buildings.building_coverage(spark, odd)
    rows = [(r.building, int(r.building_lat * 100000), int(r.building_lng * 100000), r.permits, r.violations, r.calls, r.crimes) for r in coverage.collect()]
    for radius in (Decimal("0.0020"), Decimal("0.03")):
        reach = int(radius * 100000)
        expected = {}
        for name, lat, lng, permits, violations, *_ in rows:
            if permits or violations:
                near = [r[3:] for r in rows if r[0] != name and abs(r[1] - lat) + abs(r[2] - lng) <= reach]
                expected[name] = (len(near), *(sum(n[k] for n in near) for k in range(4)))
        found = neighborhoods.neighborhood_features(coverage, radius).collect()
        assert {r.building: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)
        assert any(e[0] for e in expected.values())


def test_the_limit_of_the_radius_is_included(spark):
    centres = [("a", "42.33165", "-83.04555"), ("b", "42.33265", "-83.04655"), ("c", "42.33060", "-83.04450")]
    coverage = spark.createDataFrame([(n, Decimal(a), Decimal(b), 0, 1, 0, 0) for n, a, b in centres], "building string, building_lat decimal(9,5), building_lng decimal(9,5), permits long, violations long, calls long, crimes long")
    found = {r.building: r.nearby_buildings for r in neighborhoods.neighborhood_features(coverage).collect()}
    assert found == {"a": 1, "b": 1, "c": 0}
    assert neighborhoods.neighborhood_features(coverage.limit(0)).count() == 0


def test_rejected_rows_keep_their_number_and_take_the_commonest_building(spark, odd):
    placed = buildings.place_rejects_by_address(spark, odd).collect()
    dropped = feeds.feed_rejects(spark, odd).where("feed IN ('violations', 'permits')").collect()
    assert Counter((r.feed, r.record_id, r.reason) for r in placed) == Counter(map(tuple, dropped))
    fold = lambda text: " ".join(text.upper().split()) or None if text else None
    raw = {str(r.TicketID): fold(r.ViolationStreetName) and r.ViolationStreetNumber is not None and f"{r.ViolationStreetNumber} {fold(r.ViolationStreetName)}" or None for r in feeds.read_violations(spark, odd).collect()}
    sites = {r.PERMIT_NO: fold(r.SITE_ADDRESS) for r in feeds.read_permits(spark, odd).collect()}
    known = {}
    for rows, address, key in ((feeds.boxed_violations(spark, odd).collect(), raw, "TicketID"), (feeds.cleaned_permits(spark, odd).collect(), sites, "PERMIT_NO")):
        for r in rows:
            known.setdefault(address[str(r[key])], Counter())[r.building_lat, r.building_lng, r.building] += 1
    for r in placed:
        address = (raw if r.feed == "violations" else sites)[r.record_id]
        best = min(known[address].items(), key=lambda at: (-at[1], at[0]))[0][2] if address and address in known else None
        assert (r.address, r.building) == (address, best)


def test_owners_are_grouped_through_shared_addresses(spark, tmp_path):
    mails = [("A", "1 x st"), ("B", "1  X ST (42.1, -83.1)"), ("b.", "2 Y"), ("C", "2 y "), ("D", None), ("E", " (1, 2)"), ("F", "(3, 4)"), (None, "1 x st"), ("C", "9")]
    raw = spark.createDataFrame([(n, m, "5 Z\n(42.3, -83.1)") for n, m in mails], "ViolName string, MailingAddress string, ViolationAddress string")
    raw.write.parquet(f"{tmp_path}/blight_violations.parquet")
    found = {r.owner: tuple(r)[1:] for r in buildings.owner_groups(spark, str(tmp_path)).collect()}
    assert found == {**dict.fromkeys("ABC", ("A", 3, 5)), "D": ("D", 1, 1), "E": ("E", 1, 1), "F": ("F", 1, 1)}


def test_drift_between_equal_dates_is_zero_and_shares_agree(spark, odd):
    same = buildings.building_feature_drift(spark, odd, timing.CUT_OFF, timing.CUT_OFF).collect()
    assert len(same) == 10 and all(r.mean_change == 0 and r.null_share_change == 0 for r in same)
    shares = {r.measure: r.old_null_share for r in same}
    assert len({v for m, v in shares.items() if "FineAmt" in m}) == len({v for m, v in shares.items() if "rating" in m}) == 1
    known = buildings.building_features_as_of(spark, odd)
    assert abs(known.agg(F.avg("blights_sum_FineAmt")).first()[0] - next(r.old_mean for r in same if r.measure == "blights_sum_FineAmt")) < 1e-6
    early = datetime(1990, 1, 1, tzinfo=timezone.utc)
    assert all(r.old_mean is None and r.mean_change is None for r in buildings.building_feature_drift(spark, odd, early).collect())


def test_forecast_keeps_models_and_scores_and_survives_missing_history(spark, sf01, tmp_path):
    found = modeling.forecast_demolitions(spark, sf01, path=str(tmp_path / "kept")).collect()
    assert [r.model for r in found] == ["logistic_regression", "random_forest"] and found[0][1:5] == found[1][1:5]
    for r in found:
        assert spark.read.parquet(f"{tmp_path}/kept/forecasts/{r.model}").count() == r.test_rows
        assert (tmp_path / "kept/models" / r.model).exists() and 0 <= r.auc <= 1
    nothing = modeling.forecast_demolitions(spark, sf01, known=datetime(1990, 1, 1, tzinfo=timezone.utc)).collect()
    assert all(r.train_rows == 0 and r.auc == 0.5 for r in nothing)


def test_lead_times_read_the_stored_feeds(spark, odd):
    permits = feeds.cleaned_permits(spark, odd).select("building").distinct().count()
    assert buildings.permit_lead_time(spark, odd).count() == permits
