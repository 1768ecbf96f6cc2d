"""Cleaning, rollups and the feature table on small built feeds, against a brute-force answer."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blightwatch.operators import cleaning, rollups
from blightwatch.sources import schemas


def _address(lat, lng, n=1):
    return f"{n} MAIN ST\nLAKEPORT, MI\n({lat}, {lng})"


def _violations(spark, rows):
    """rows: (ticket, address, fine)."""
    full = [
        {f.name: None for f in schemas.VIOLATIONS.fields} | {"TicketID": t, "ViolationAddress": a, "FineAmt": fine}
        for t, a, fine in rows
    ]
    return spark.createDataFrame(full, schemas.VIOLATIONS)


def _permits(spark, rows):
    full = [{f.name: None for f in schemas.PERMITS.fields} | {"PERMIT_NO": p, "site_location": a} for p, a in rows]
    return spark.createDataFrame(full, schemas.PERMITS)


def _calls(spark, rows):
    full = [
        {f.name: None for f in schemas.CALLS.fields} | {"ticket_id": t, "lat": la, "lng": lo, "rating": r}
        for t, la, lo, r in rows
    ]
    return spark.createDataFrame(full, schemas.CALLS)


def _crimes(spark, rows):
    full = [{f.name: None for f in schemas.CRIMES.fields} | {"CASEID": c, "LAT": la, "LON": lo} for c, la, lo in rows]
    return spark.createDataFrame(full, schemas.CRIMES)


# Building A at grid-0 centre (42.33165, -83.04565): its points lie exactly on the centre.
A = (42.33165, -83.04565)
B = (42.35005, -83.10005)
C = (42.40005, -83.20005)
D = (42.41005, -83.21005)


@pytest.fixture(scope="module")
def feeds(spark):
    violations = _violations(
        spark,
        [
            (1, _address(*A), "$100.00"),
            (2, _address(*A), "$300.00"),
            (3, _address(*A), None),
            (3, _address(*A), None),  # a repeated row counts twice
            (4, _address(*B), "n/a"),
            (5, "7 ELM ST\nLAKEPORT, MI", "$50.00"),  # no coordinates
            (6, _address(50.0, -83.0), "$50.00"),  # outside the box
            (7, None, "$50.00"),
        ],
    )
    permits = _permits(
        spark,
        [("P1", _address(*A)), ("P1", _address(*A)), ("P2", _address(*C)), ("P3", "no point"), ("P4", None)],
    )
    calls = _calls(
        spark,
        [
            (10, str(B[0]), str(B[1]), "2"),
            (11, f" {B[0]} ", str(B[1]), " 5 "),
            (12, str(B[0]), str(B[1]), None),
            (13, str(B[0]), str(B[1]), "4.0"),
            (14, str(D[0]), str(D[1]), "3"),
            (15, "n/a", "n/a", "n/a"),
        ],
    )
    crimes = _crimes(spark, [(20, *A), (21, *D), (22, None, None), (23, 999999.0, 999999.0), (24, float("nan"), -83.0)])
    return violations, permits, calls, crimes


def _clean(feeds):
    violations, permits, calls, crimes = feeds
    return (
        cleaning.violations_in_box(cleaning.clean_violations(violations)),
        cleaning.clean_permits(permits),
        cleaning.clean_calls(calls),
        cleaning.clean_crimes(crimes),
    )


def test_cleaning_counts(feeds):
    v, p, c, k = _clean(feeds)
    assert cleaning.clean_violations(feeds[0]).count() == 6
    assert v.count() == 5
    assert p.count() == 3
    assert c.count() == 5
    assert k.count() == 2


def test_feature_rows(feeds):
    table = {r.building: r for r in rollups.building_features(*_clean(feeds)).collect()}
    # cells cut toward zero move these west-of-zero points half a step east
    a, b, c = "[(42.33165,-83.04555)]", "[(42.35005,-83.09995)]", "[(42.40005,-83.19995)]"
    assert set(table) == {a, b, c}
    ra = table[a]
    assert (ra.label, ra.blights_count, ra.blights_sum_FineAmt, ra.blights_avg_FineAmt) == (1.0, 4, 400.0, 200.0)
    assert (ra.blights_min_FineAmt, ra.blights_max_FineAmt, ra.crimes_count, ra.calls_count) == (100.0, 300.0, 1, 0)
    rb = table[b]
    assert (rb.label, rb.blights_count, rb.blights_sum_FineAmt, rb.blights_min_FineAmt) == (0.0, 1, 0.0, 0.0)
    assert (rb.calls_count, rb.calls_avg_rating, rb.calls_min_rating, rb.calls_max_rating) == (4, 3.5, 2, 5)
    rc = table[c]
    assert (rc.label, rc.blights_count, rc.blights_sum_FineAmt, rc.calls_count, rc.crimes_count) == (1.0, 0, 0.0, 0, 0)
    assert ra.building_lat == Decimal("42.33165")


def _brute_force(v, p, c, k):
    """The population and measures by the join formulation, computed in Python."""
    measures = defaultdict(lambda: {"v": [], "p": 0, "c": [], "k": 0})
    for r in v.collect():
        measures[r.building]["v"].append(r.FineAmt)
    for r in p.collect():
        measures[r.building]["p"] += 1
    for r in c.collect():
        measures[r.building]["c"].append(r.rating)
    for r in k.collect():
        measures[r.building]["k"] += 1
    out = {}
    for b, m in measures.items():
        if not m["v"] and not m["p"]:
            continue
        fines = [x for x in m["v"] if x is not None]
        ratings = [x for x in m["c"] if x is not None]
        out[b] = (
            1.0 if m["p"] else 0.0,
            len(m["v"]),
            float(sum(fines)) if fines else 0.0,
            max(fines) if fines else 0.0,
            len(m["c"]),
            min(ratings) if ratings else 0,
            m["k"],
        )
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_table_equals_join_formulation(spark, request, folder):
    from blightwatch.plans import feeds as plan

    base = request.getfixturevalue(folder)
    cleaned = plan.cleaned_feeds(spark, base)
    got = {
        r.building: (r.label, r.blights_count, r.blights_sum_FineAmt, r.blights_max_FineAmt, r.calls_count, r.calls_min_rating, r.crimes_count)
        for r in rollups.building_features(*cleaned.values()).collect()
    }
    want = _brute_force(*cleaned.values())
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][:2] == want[key][:2] and got[key][4:] == want[key][4:]
        assert got[key][2] == pytest.approx(want[key][2]) and got[key][3] == want[key][3]


def test_feature_table_laws(spark, odd):
    from blightwatch.plans import buildings, feeds as plan

    table = buildings.feature_table(spark, odd)
    assert table.count() == table.select("building").distinct().count()
    nulls = table.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in table.columns]).first()
    assert all(v == 0 for v in nulls)
    assert table.filter((F.col("blights_count") == 0) & (F.col("label") != 1.0)).count() == 0
    total = table.agg(F.sum("blights_count")).first()[0]
    assert total == plan.boxed_violations(spark, odd).count()


def test_coverage_and_breakdown_laws(spark, odd):
    from blightwatch.plans import buildings, feeds as plan

    coverage = buildings.building_coverage(spark, odd)
    sums = coverage.agg(*[F.sum(c).alias(c) for c in ("violations", "permits", "calls", "crimes")]).first()
    cleaned = plan.cleaned_feeds(spark, odd)
    assert [sums[f] for f in ("violations", "permits", "calls", "crimes")] == [cleaned[f].count() for f in cleaned]
    populated = coverage.filter((F.col("permits") > 0) | (F.col("violations") > 0)).select("building")
    features = buildings.feature_table(spark, odd).select("building")
    assert populated.exceptAll(features).count() == 0 and features.exceptAll(populated).count() == 0
    breakdown = buildings.population_breakdown(spark, odd)
    assert breakdown.agg(F.sum("buildings")).first()[0] == coverage.count()


def test_rollup_sums_match_feeds(spark, odd):
    from blightwatch.plans import buildings, feeds as plan

    cleaned = plan.cleaned_feeds(spark, odd)
    assert buildings.rollup_crimes(spark, odd).agg(F.sum("crimes_count")).first()[0] == cleaned["crimes"].count()
    assert buildings.rollup_calls(spark, odd).agg(F.sum("calls_count")).first()[0] == cleaned["calls"].count()
    assert buildings.rollup_demolitions(spark, odd).agg(F.sum("demolition_count")).first()[0] == cleaned["permits"].count()
    assert buildings.rollup_violations(spark, odd).agg(F.sum("blights_count")).first()[0] == cleaned["violations"].count()


def test_hot_building_with_a_third_of_rows(spark):
    """One default geocode point holding a third of all crimes is rolled up exactly, and every
    rollup aggregates inside each task before its single shuffle."""
    hot = [(i, 42.33125, -83.04625) for i in range(300)]
    spread_out = [(1000 + i, 42.3 + (i % 97) * 0.001, -83.2 + (i // 97) * 0.001) for i in range(600)]
    crimes = cleaning.clean_crimes(_crimes(spark, hot + spread_out).repartition(6))
    rolled = rollups.rollup_crimes(crimes)
    plan = rolled._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and plan.count("Exchange hashpartitioning") == 1
    counts = {r.building: r.crimes_count for r in rolled.collect()}
    assert max(counts.values()) == 300
    assert sum(counts.values()) == 900


def test_command_line_job_writes_the_feature_table(spark, sf001):
    from blightwatch.plans import buildings
    from blightwatch.session import fresh_path

    out = fresh_path(spark, "cli_features")
    buildings.main([sf001, out])
    written = spark.read.parquet(out)
    expected = buildings.feature_table(spark, sf001)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
