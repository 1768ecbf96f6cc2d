"""Chart tables, map layers, rejects, profiles and metrics."""

import math

import pytest
from pyspark.sql import functions as F

from blightwatch.operators import mapping, metrics, summaries
from blightwatch.plans import charts, feeds


def test_value_counts_keep_null_and_exact_text(spark):
    df = spark.createDataFrame([("MI",), ("mi",), (" MI",), (None,), (None,)], "s string")
    got = {r.s: r["count"] for r in summaries.value_counts(df, "s").collect()}
    assert got == {"MI": 1, "mi": 1, " MI": 1, None: 2}


def test_unknown_code_joins_stored_unknown(spark):
    df = spark.createDataFrame([("unknown",), (None,), ("9-1",)], "ViolationCode string")
    got = {r.ViolationCode: r["count"] for r in summaries.value_counts(summaries.fill_unknown(df, "ViolationCode"), "ViolationCode").collect()}
    assert got == {"unknown": 2, "9-1": 1}


def test_min_support_needs_six_amounts(spark):
    rows = [(1, 10.0)] * 5 + [(2, 10.0)] * 5 + [(2, None)] + [(3, 10.0)] * 6 + [(None, 4.0)] * 6
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r.k: r.m for r in summaries.avg_with_min_support(df, "k", "v", 6, "m").collect()}
    assert got == {3: 10.0, None: 4.0}


def test_top_k_keeps_highest(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(50)], "k int, v double")
    got = summaries.top_k(df, "v", 10, "k").collect()
    assert sorted(r.v for r in got) == sorted(sorted((float(i % 7) for i in range(50)), reverse=True)[:10])


def test_street_judgments(spark, sf01):
    top = charts.top_streets_by_judgment(spark, sf01)
    full = charts.avg_judgment_by_street_number(spark, sf01)
    want = sorted((r[0] for r in full.select("avg_JudgmentAmt").collect()), reverse=True)[:200]
    assert sorted((r[0] for r in top.select("avg_JudgmentAmt").collect()), reverse=True) == pytest.approx(want)
    means = {r.ViolationStreetNumber: r.avg_JudgmentAmt for r in full.collect()}
    assert all(means[r.ViolationStreetNumber] == pytest.approx(r.avg_JudgmentAmt) for r in top.collect())


def _within(count, n, p):
    k_low = p * n - (4 * math.sqrt(p * n) + 1)
    k_high = p * n + (4 * math.sqrt(p * n) + 1)
    return k_low <= count <= k_high


def test_map_layers_bounds_and_values(spark, sf01):
    boxed = feeds.boxed_violations(spark, sf01)
    layer = charts.map_points_violations(spark, sf01)
    n = layer.count()
    assert n <= 2000 and _within(n, boxed.count(), 0.008)
    assert layer.select("group").distinct().collect()[0][0] == "blue"
    points = layer.select("lat", "lng").exceptAll(boxed.select(F.col("Violation_lat").alias("lat"), F.col("Violation_lng").alias("lng")))
    assert points.count() == 0
    permits = charts.map_points_demolitions(spark, sf01)
    assert permits.count() == min(1000, feeds.cleaned_permits(spark, sf01).count())
    calls = charts.map_points_calls(spark, sf01)
    assert calls.count() <= 1000 and _within(calls.count(), feeds.cleaned_calls(spark, sf01).count(), 0.05)
    crimes = charts.map_points_crimes(spark, sf01)
    assert crimes.count() <= 1000 and _within(crimes.count(), feeds.cleaned_crimes(spark, sf01).count(), 0.02)
    layers = charts.map_layers(spark, sf01)
    assert {r.group for r in layers.select("group").distinct().collect()} == {"blue", "black", "white", "red"}


def test_null_marker_values_are_zero(spark):
    df = spark.createDataFrame([(None, None), (3.1416 * 9, 2)], "fine double, rating int")
    rows = df.select(mapping.fine_marker(F.col("fine")).alias("f"), mapping.rating_marker(F.col("rating")).alias("r")).collect()
    assert [(r.f, r.r) for r in rows] == [(0.0, 0.0), (pytest.approx(1.0), 5.0)]


def test_auc_example(spark):
    rows = [(0.9, 1.0), (0.6, 1.0), (0.3, 1.0), (0.8, 0.0), (0.6, 0.0), (0.1, 0.0), (0.1, 0.0)]
    df = spark.createDataFrame(rows, "s double, label double")
    row = metrics.area_under_roc(df, "s").first()
    assert row.auc == pytest.approx(8.5 / 12) and (row.positives, row.negatives) == (3, 4)
    cells = {(r.label, r.prediction): r["count"] for r in metrics.confusion_counts(df, metrics.threshold_prediction("s", 0.5)).collect()}
    assert cells == {(0.0, 0.0): 2, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 2}


def test_auc_without_both_labels_is_null(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.2, 1.0)], "s double, label double")
    row = metrics.area_under_roc(df, "s").first()
    assert row.auc is None and (row.positives, row.negatives) == (2, 0)
    cells = metrics.confusion_counts(df, metrics.threshold_prediction("s", 0.5)).collect()
    assert len(cells) == 4 and sum(r["count"] for r in cells) == 2


def test_rejects_and_kept_rows_add_up(spark, odd):
    from blightwatch.sources.tables import read_feed

    dropped = feeds.feed_rejects(spark, odd)
    counts = {r.feed: r["count"] for r in dropped.groupBy("feed").count().collect()}
    kept = {f: df.count() for f, df in feeds.cleaned_feeds(spark, odd).items()}
    for feed in ("violations", "permits", "calls", "crimes"):
        assert counts.get(feed, 0) + kept[feed] == read_feed(spark, odd, feed).count()
    assert {r.reason for r in dropped.select("reason").distinct().collect()} <= {"no_coordinates", "outside_box"}


def test_feed_profile(spark, sf001):
    profile = feeds.feed_profile(spark, sf001)
    rows = profile.filter(F.col("feed") == "crimes").orderBy("position").collect()
    assert rows[0].column_name == "CASEID" and rows[0].data_type == "bigint" and rows[0].position == 1
    assert len({r.rows for r in rows}) == 1


def test_row_counts_cover_each_feed(spark, sf001):
    got = {r.feed: r.rows for r in feeds.row_counts(spark, sf001).collect()}
    assert set(got) == {"violations", "violations_in_box", "permits", "calls", "crimes"}
    assert got["violations_in_box"] <= got["violations"]


def test_approximate_buildings_within_tolerance(spark, sf01):
    approx = {r.feed: r.buildings for r in feeds.approx_buildings_per_feed(spark, sf01).collect()}
    for feed, df in feeds.cleaned_feeds(spark, sf01).items():
        exact = df.select("building").distinct().count()
        assert abs(approx[feed] - exact) <= 0.1 * exact


def test_preview_is_a_sub_multiset(spark, sf001):
    preview = feeds.preview_violations(spark, sf001)
    assert preview.count() == 5
    cols = preview.columns
    assert preview.exceptAll(feeds.cleaned_violations(spark, sf001).select(*cols)).count() == 0


def test_keyed_sample_ignores_partitioning(spark):
    from blightwatch.operators.sampling import keyed_sample

    df = spark.range(20000).withColumnRenamed("id", "k")
    a = keyed_sample(df, 0.05, 0, "k")
    b = keyed_sample(df.repartition(7), 0.05, 0, "k")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert _within(a.count(), 20000, 0.05)
    assert keyed_sample(df, 0.05, 1, "k").exceptAll(a).count() > 0


def test_capped_layer_draws_from_all_rows(spark):
    from pyspark.sql import functions as F

    from blightwatch.operators.mapping import at_most, map_points

    rows = spark.range(0, 80_000, 1, 8).select(F.col("id").cast("double").alias("lat"), F.lit(0.0).alias("lng"))
    points = [r.lat for r in at_most(map_points(rows, "lat", "lng", F.lit(1.0), "blue", 1.0), 1000).collect()]
    assert len(points) == 1000
    assert {int(p // 10_000) for p in points} == set(range(8))
