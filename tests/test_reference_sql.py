"""Each deterministic job equals its reference SQL, run in DuckDB over the same feed tables."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from blightwatch.plans import buildings, charts, feeds, modeling
from blightwatch.plans import reference_sql as sql

TABLES = ("blight_violations", "demolition_permits", "service_calls", "crime_reports")

CASES = {
    "extract_amounts": (feeds.extract_amounts, sql.EXTRACT_AMOUNTS),
    "extract_coordinates": (feeds.extract_coordinates, sql.EXTRACT_COORDINATES),
    "extract_site_coordinates": (feeds.extract_site_coordinates, sql.EXTRACT_SITE_COORDINATES),
    "parse_call_fields": (feeds.parse_call_fields, sql.PARSE_CALL_FIELDS),
    "clean_violations": (feeds.clean_violations, sql.CLEAN_VIOLATIONS),
    "violations_in_box": (feeds.violations_in_box, sql.VIOLATIONS_IN_BOX),
    "clean_permits": (feeds.clean_permits, sql.CLEAN_PERMITS),
    "clean_calls": (feeds.clean_calls, sql.CLEAN_CALLS),
    "clean_crimes": (feeds.clean_crimes, sql.CLEAN_CRIMES),
    "grid_cells": (feeds.grid_cells, sql.GRID_CELLS),
    "assign_buildings": (feeds.assign_buildings, sql.ASSIGN_BUILDINGS),
    "assign_buildings_floor": (feeds.assign_buildings_floor, sql.ASSIGN_BUILDINGS_FLOOR),
    "rollup_violations": (buildings.rollup_violations, sql.ROLLUP_VIOLATIONS),
    "rollup_demolitions": (buildings.rollup_demolitions, sql.ROLLUP_DEMOLITIONS),
    "rollup_calls": (buildings.rollup_calls, sql.ROLLUP_CALLS),
    "rollup_crimes": (buildings.rollup_crimes, sql.ROLLUP_CRIMES),
    "building_features": (buildings.building_features, sql.BUILDING_FEATURES),
    "building_features_floor": (buildings.building_features_floor, sql.BUILDING_FEATURES_FLOOR),
    "building_coverage": (buildings.building_coverage, sql.BUILDING_COVERAGE),
    "population_breakdown": (buildings.population_breakdown, sql.POPULATION_BREAKDOWN),
    "class_balance": (buildings.class_balance, sql.CLASS_BALANCE),
    "index_labels": (modeling.index_labels, sql.INDEX_LABELS),
    "area_under_roc": (modeling.area_under_roc, sql.AREA_UNDER_ROC),
    "confusion_matrix": (modeling.confusion_matrix, sql.CONFUSION_MATRIX),
    "row_counts": (feeds.row_counts, sql.ROW_COUNTS),
    "feed_profile": (feeds.feed_profile, sql.FEED_PROFILE),
    "feed_rejects": (feeds.feed_rejects, sql.FEED_REJECTS),
    "upsert_calls_latest": (feeds.upsert_calls_latest, sql.UPSERT_CALLS_LATEST),
    "mailing_state_counts": (charts.mailing_state_counts, sql.MAILING_STATE_COUNTS),
    "mailing_city_counts": (charts.mailing_city_counts, sql.MAILING_CITY_COUNTS),
    "mailing_zip_counts": (charts.mailing_zip_counts, sql.MAILING_ZIP_COUNTS),
    "violation_code_counts": (charts.violation_code_counts, sql.VIOLATION_CODE_COUNTS),
    "avg_judgment_by_street_number": (charts.avg_judgment_by_street_number, sql.AVG_JUDGMENT_BY_STREET_NUMBER),
    "rating_histogram": (charts.rating_histogram, sql.RATING_HISTOGRAM),
    "violations_per_building": (charts.violations_per_building, sql.VIOLATIONS_PER_BUILDING),
    "building_features_joined": (buildings.building_features_joined, sql.BUILDING_FEATURES),
    "feed_reject_counts": (feeds.feed_reject_counts, sql.FEED_REJECT_COUNTS),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    return v


def _connect(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf001", "odd"])
def scale(request):
    base = request.getfixturevalue(request.param)
    return base, _connect(base)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, scale, name):
    base, con = scale
    job, query = CASES[name]
    df = job(spark, base)
    got = Counter(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())
    rel = con.sql(query)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    want = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    assert got == want, f"missing {list((want - got).items())[:3]}, extra {list((got - want).items())[:3]}"
