"""The staggered building grid: worked examples, NULLs, and the half-step law of floor cells."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blightwatch.functions.grid import Grid, assign_buildings, with_grid_cells

TRUNC = [
    ((42.33165, 83.04565), ("42.33165", "83.04565")),
    ((42.3317, 83.0457), ("42.33170", "83.04570")),
    ((42.331625, 83.045625), ("42.33165", "83.04565")),
    ((42.33165, -83.04562), ("42.33165", "-83.04555")),
    ((42.33162, -83.04567), ("42.33160", "-83.04560")),
    ((42.33165, -83.04567), ("42.33165", "-83.04555")),
    ((42.3317, -83.0457), ("42.33175", "-83.04565")),
    ((-0.00003, -0.00003), ("0.00000", "0.00000")),
]

FLOOR = [
    ((42.33165, -83.04562), ("42.33165", "-83.04565")),
    ((42.33162, -83.04567), ("42.33165", "-83.04565")),
    ((42.3317, -83.0457), ("42.33170", "-83.04570")),
    ((-0.00003, -0.00003), ("-0.00005", "-0.00005")),
]


def _assign(spark, points, grid):
    df = spark.createDataFrame(points, "lat double, lng double")
    return assign_buildings(df, "lat", "lng", grid).collect()


@pytest.mark.parametrize("rounding,cases", [("trunc", TRUNC), ("floor", FLOOR)])
def test_worked_examples(spark, rounding, cases):
    rows = _assign(spark, [p for p, _ in cases], Grid(rounding=rounding))
    for row, (_, (lat, lng)) in zip(rows, cases):
        assert (str(row.building_lat), str(row.building_lng)) == (lat, lng)
        assert row.building == f"[({lat},{lng})]"


def test_grid_cells_example(spark):
    df = spark.createDataFrame([(42.33165, -83.04562)], "lat double, lng double")
    row = with_grid_cells(df, "lat", "lng").first()
    assert [str(v) for v in (row.g0_lat, row.g0_lng, row.g1_lat, row.g1_lng)] == [
        "42.33165",
        "-83.04555",
        "42.33170",
        "-83.04550",
    ]


def test_null_and_unusable_points_have_no_key(spark):
    rows = _assign(spark, [(None, -83.0), (42.3, None), (float("nan"), -83.0), (999999.0, 999999.0)], Grid())
    assert all(r.building is None and r.building_lat is None and r.building_lng is None for r in rows)


def test_key_types(spark):
    df = assign_buildings(spark.createDataFrame([(42.3, -83.1)], "lat double, lng double"), "lat", "lng")
    types = dict(df.dtypes)
    assert types["building_lat"] == types["building_lng"] == "decimal(9,5)"
    assert types["building"] == "string"


def test_bad_step_is_refused():
    with pytest.raises(ValueError):
        Grid(step=Decimal("0.00000000000000001"))
    with pytest.raises(ValueError):
        Grid(rounding="round")


coordinate = st.decimals(min_value=Decimal("-90"), max_value=Decimal("90"), places=6, allow_nan=False)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=30))
def test_floor_centre_within_half_step(spark, points):
    """With cells cut toward minus infinity a building is within half a step of its point."""
    rows = _assign(spark, [(float(a), float(b)) for a, b in points], Grid(rounding="floor"))
    for row, (a, b) in zip(rows, points):
        lat, lng = Decimal(repr(float(a))), Decimal(repr(float(b)))
        distance = abs(row.building_lat - lat) + abs(row.building_lng - lng)
        assert distance <= Decimal("0.00005")
        last_digit = int(str(row.building_lat)[-1]), int(str(row.building_lng)[-1])
        assert last_digit in ((5, 5), (0, 0))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=30))
def test_trunc_centre_is_one_of_two_cells(spark, points):
    rows = _assign(spark, [(float(a), float(b)) for a, b in points], Grid())
    for row, (a, b) in zip(rows, points):
        lat, lng = Decimal(repr(float(a))), Decimal(repr(float(b)))
        # cutting toward zero moves the centre at most 1.5 steps per axis from the point
        assert abs(row.building_lat - lat) <= Decimal("0.00015")
        assert abs(row.building_lng - lng) <= Decimal("0.00015")


def _brute_force(lat: float, lng: float, rounding: str):
    """The grid rule in plain decimal arithmetic on each double's shortest printed form."""
    from decimal import ROUND_DOWN, ROUND_FLOOR

    s, h = Decimal("0.0001"), Decimal("0.00005")
    mode = ROUND_DOWN if rounding == "trunc" else ROUND_FLOOR

    def cut(x):
        return x.quantize(Decimal(1), rounding=mode)

    a, b = Decimal(repr(lat)), Decimal(repr(lng))
    g0 = (cut(a / s) * s + h, cut(b / s) * s + h)
    g1 = (cut((a + h) / s) * s, cut((b + h) / s) * s)
    d0 = abs(g0[0] - a) + abs(g0[1] - b)
    d1 = abs(g1[0] - a) + abs(g1[1] - b)
    lat_c, lng_c = g0 if d0 <= d1 else g1
    return f"{lat_c:.5f}", f"{lng_c:.5f}"


def _hard_points(seed: int, n: int):
    """Random city points with 4 to 14 decimals, points on grid lines, and exact ties."""
    import random

    rng = random.Random(seed)
    points = []
    for _ in range(n):
        digits = rng.choice([4, 5, 6, 7, 10, 14])
        lat = round(rng.uniform(42.257, 42.453), digits)
        lng = round(rng.uniform(-83.308, -82.896), digits)
        points.append((lat, lng))
    for _ in range(n // 4):
        base_lat = round(rng.uniform(42.26, 42.45), 4)
        base_lng = round(rng.uniform(-83.30, -82.90), 4)
        points.append((base_lat, base_lng))
        points.append((round(base_lat + 0.000025, 6), round(base_lng - 0.000025, 6)))
        points.append((round(base_lat + 0.00005, 5), round(base_lng - 0.00005, 5)))
    return points


@pytest.mark.parametrize("rounding", ["trunc", "floor"])
def test_grid_equals_decimal_brute_force(spark, rounding):
    points = _hard_points(11 if rounding == "trunc" else 12, 400)
    rows = _assign(spark, points, Grid(rounding=rounding))
    for row, (lat, lng) in zip(rows, points):
        assert (str(row.building_lat), str(row.building_lng)) == _brute_force(lat, lng, rounding), (lat, lng)
