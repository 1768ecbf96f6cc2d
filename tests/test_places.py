"""Blighted areas, nearest demolitions and repeated crimes against plain single-machine versions."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import combinations
from math import factorial
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from blightwatch.operators import neighborhoods, repeats
from blightwatch.plans import buildings, feeds, places
from blightwatch.plans.output import stored

CENTRE = "building string, building_lat decimal(9,5), building_lng decimal(9,5)"


def _apart(a, b):
    return abs(a[0] - b[0]) + abs(a[1] - b[1])


def _clusters(rows, radius, minimum):
    """Cluster {name: (centre, violations)} by comparing all pairs."""
    near = {n: [m for m in rows if _apart(rows[n][0], rows[m][0]) <= radius] for n in rows}
    core = {n for n in rows if sum(rows[m][1] for m in near[n]) >= minimum}
    cluster = {}
    for n in sorted(core, key=lambda n: rows[n][0]):
        waiting = [] if n in cluster else [n]
        while waiting:
            m = waiting.pop()
            if m not in cluster:
                cluster[m] = n
                waiting += [o for o in near[m] if o in core]
    for n in rows.keys() - core:
        around = [(_apart(rows[n][0], rows[m][0]), rows[m][0], m) for m in near[n] if m in core]
        if around:
            cluster[n] = cluster[min(around)[2]]
    sizes = Counter()
    for n, name in cluster.items():
        sizes[name] += rows[n][1]
    return {n: (n in core, cluster.get(n), sizes[cluster[n]] if n in cluster else None) for n in rows}


@pytest.mark.parametrize(("radius", "minimum"), [("0.0020", 50), ("0.0100", 40), ("0.0300", 150)])
def test_clusters_match_a_comparison_of_all_pairs(spark, odd, radius, minimum):
    rolled = buildings.rollup_violations(spark, odd).collect()
    expected = _clusters({r.building: ((r.building_lat, r.building_lng), r.blights_count) for r in rolled}, Decimal(radius), minimum)
    found = places.blight_clusters(spark, odd, Decimal(radius), minimum).collect()
    assert {r.building: (r.is_core, r.cluster, r.cluster_violations) for r in found} == expected and len(found) == len(expected)
    if minimum != 50:
        assert len({c for _, c, _ in expected.values() if c}) > 1
        assert any(c and not core for core, c, _ in expected.values())


@pytest.mark.parametrize(("k", "first"), [(5, "0.0020"), (3, "0.0500")])
def test_nearest_demolitions_match_all_distances_sorted(spark, odd, k, first):
    at = lambda r: (r.building_lat, r.building_lng)
    demolished = {at(r): r.building for r in buildings.rollup_demolitions(spark, odd).collect()}
    population = {r.building: at(r) for r in buildings.feature_table(spark, odd).collect()}
    expected = set()
    for name, own in population.items():
        ranked = sorted((_apart(own, other), other) for other in demolished if other != own)[:k]
        expected |= {(name, rank, demolished[other], distance) for rank, (distance, other) in enumerate(ranked, 1)}
    found = places.nearest_demolitions(spark, odd, k, Decimal(first)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_nearest_places_with_few_or_no_candidates(spark):
    rows = [("a", Decimal("42.33165"), Decimal("-83.04555")), ("b", Decimal("42.33265"), Decimal("-83.04655")), ("c", Decimal("42.40000"), Decimal("-83.20000"))]
    table = neighborhoods.turned(spark.createDataFrame(rows, CENTRE))
    found = places.nearest(spark, table, table.where("building <> 'c'"), 5, 100).collect()
    assert {(r.building, r["rank"], r.near_building) for r in found} == {("a", 1, "b"), ("b", 1, "a"), ("c", 1, "b"), ("c", 2, "a")}
    assert next(r.steps for r in found if r.building == "a") == 200
    assert places.nearest(spark, table, table.limit(0), 5, 100).count() == 0
    assert places.nearest(spark, table.limit(0), table.limit(0), 5, 100).count() == 0


def test_near_repeats_match_a_comparison_of_all_pairs(spark, odd):
    radius, days = Decimal("0.0100"), 30
    first = datetime(1970, 1, 1)
    by_kind = defaultdict(set)
    rows = feeds.cleaned_crimes(spark, odd).select("*", F.date_format("INCIDENTDATE", "yyyy-MM-dd").alias("date")).collect()
    for r in rows:
        by_kind[r.CATEGORY].add((r.CASEID, (r.building_lat, r.building_lng), (datetime.fromisoformat(r.date) - first).days))
    expected = {}
    for kind, found in by_kind.items():
        pairs = Counter()
        for (_, here, day), (_, there, other) in combinations(found, 2):
            band = "same" if here == there else "near" if _apart(here, there) <= radius else "far"
            pairs[band, "all"] += 1
            pairs[band, "close"] += abs(day - other) <= days
        total = sum(n for (_, what), n in pairs.items() if what == "all")
        close = sum(n for (_, what), n in pairs.items() if what == "close")
        for band in ("same", "near"):
            expected[kind, band] = (len(found), pairs[band, "close"], pytest.approx(pairs[band, "all"] * close / total) if total else None)
    result = places.crime_near_repeats(spark, odd, radius, days, shuffles=9).collect()
    assert {(r.CATEGORY, r.band): (r.incidents, r.repeats, r.expected) for r in result} == expected
    assert all(r.p_value is None if r.incidents == 1 else 0.1 <= r.p_value <= 1 for r in result)


def test_a_planted_pattern_stands_out_and_shuffled_dates_do_not(spark):
    start = datetime(2010, 1, 1, 12, tzinfo=timezone.utc)
    rows = []
    for case in range(120):
        # made-up cases: planted ones come in threes within days, scattered ones at the same places at any time
        place = (Decimal("42.30005") + Decimal(case // 3) / 100, Decimal("-83.10005"))
        rows.append(("planted", case, *place, start + timedelta(days=40 * (case // 3) + case % 3)))
        rows.append(("scattered", case, *place, start + timedelta(days=case * 7919 % 1600)))
    rows.append(("single", 1, Decimal("42.30005"), Decimal("-83.10005"), start))
    table = spark.createDataFrame(rows + rows[:50], "CATEGORY string, CASEID long, building_lat decimal(9,5), building_lng decimal(9,5), INCIDENTDATE timestamp")
    found = stored(spark, repeats.incidents(table), "incidents")
    near = repeats.neighbours(found, 200)
    counts = stored(spark, repeats.dealt_days(found, 99, 0), "dealt")
    days = counts.where("CATEGORY = 'planted'").groupBy("run").agg(F.sort_array(F.flatten(F.collect_list(F.array_repeat("day", F.col("own").cast("int"))))).alias("days"))
    assert days.select("days").distinct().count() == 1 and days.count() == 100  # each run deals out the same days
    result = {(r.CATEGORY, r.band): r for r in repeats.near_repeats(found, near, repeats.close_pairs(counts, near, 14), 14).collect()}
    assert len(result) == 6
    assert result["planted", "same"].p_value == pytest.approx(0.01) and result["planted", "same"].repeats == 120
    assert result["scattered", "same"].p_value > 0.05
    assert result["single", "near"][2:] == (1, 0, None, None)


def _incidents(spark, rows):
    """Made-up incidents (category, steps north, steps east, day) of a grid of buildings, stored."""
    table = [(kind, case, Decimal("42.30005") + Decimal(north) / 100_000, Decimal("-83.10005") + Decimal(east) / 100_000, day) for case, (kind, north, east, day) in enumerate(rows)]
    return stored(spark, spark.createDataFrame(table, "CATEGORY string, CASEID long, building_lat decimal(9,5), building_lng decimal(9,5), day int"), "incidents")


@pytest.mark.parametrize("most", [8_000, 150])
def test_pairs_of_all_runs_match_a_comparison_of_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "_SLICE", most)
    draw = np.random.default_rng(5)
    rows = [("spread", *draw.integers(-60, 60, 2).tolist(), int(draw.integers(300))) for _ in range(400)]
    rows += [("spread", 3, 4, int(draw.integers(300))) for _ in range(200)] + [("few", 0, 0, None), ("few", 0, 0, None), ("few", 0, 1, 5), ("one", 0, 0, 5)]
    found = stored(spark, repeats.numbered_incidents(_incidents(spark, rows), 1), "numbered")
    result = {(r.CATEGORY, r.run): (r.same, r.near, r.pairs) for r in repeats.shuffled_pairs(found, 4, 9, 5, 1).collect()}
    expected = {}
    for kind in ("spread", "few", "one"):
        held = sorted(found.where(F.col("CATEGORY") == kind).collect(), key=lambda r: r.number)
        u, v, day = (np.array([r[c] for r in held]) for c in ("u", "v", "day"))
        assert [r.number for r in held] == list(range(len(held)))
        dealt = repeats._shuffled(np.arange(len(held)), len(held), 5, (1, crc32(kind.encode())))
        steps = np.maximum(abs(u[:, None] - u), abs(v[:, None] - v))
        beside = (steps > 0) & (steps <= 4)
        for run, days in enumerate([day, *np.sort(day)[dealt].T]):
            close = np.triu(abs(days[:, None] - days) <= 9, 1)
            expected[kind, run] = ((close & (steps == 0)).sum(), (close & beside).sum(), 0 if run else np.triu(beside).sum())
    assert result == expected


@pytest.mark.parametrize("size", [1, 2, 5, 20_000])
def test_each_shuffle_deals_out_every_number_once_in_any_order(size):
    runs = 12_000 if size <= 5 else 20
    dealt = repeats._shuffled(np.arange(size), size, runs, (3, 4))
    assert (np.sort(dealt, axis=0) == np.arange(size)[:, None]).all()
    if size <= 5:
        orders = Counter(map(tuple, dealt.T.tolist()))
        assert len(orders) == factorial(size) and all(abs(n * len(orders) / runs - 1) < 0.5 for n in orders.values())
    else:
        alike = np.corrcoef(np.column_stack([np.arange(size), dealt, np.roll(dealt, 1, axis=0)]).T) - np.eye(2 * runs + 1)
        assert abs(alike).max() < 0.05


def test_no_stored_table_has_a_row_per_incident_and_shuffle(spark, odd, monkeypatch):
    sizes = {}

    def counted(spark, df, name):
        table = stored(spark, df, name)
        sizes[name] = table.count()
        return table

    monkeypatch.setattr(places, "stored", counted)
    kinds = places.crime_near_repeats(spark, odd, shuffles=40).select("CATEGORY").distinct().count()
    assert max(sizes.values()) <= max(sizes["incidents"], 41 * kinds) < 40 * sizes["incidents"]
