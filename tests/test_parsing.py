"""Money, coordinate and lenient-cast parsing, on hand-made values including odd ones."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blightwatch.functions.amounts import parse_amount
from blightwatch.functions.casts import lenient_double, lenient_int
from blightwatch.functions.coordinates import has_coordinate_pair, with_coordinates

AMOUNTS = [
    ("$250.00", 250.0),
    (" $250.00 ", 250.0),
    ("250", 250.0),
    ("$1,500.00", 1500.0),
    ("$1,500,000", 1500000.0),
    ("fee 20 then 30", 20.0),
    ("-$5.00", 5.0),
    ("$.50", 50.0),
    ("1.2.3", 1.2),
    ("1e3", 1.0),
    ("12,5", None),
    ("1,5000", None),
    ("1.500,00", None),
    ("1,234.5,6", None),
    ("1.5,000", 1.5),
    ("1,234.56 7,8", 1234.56),
    ("n/a", None),
    ("", None),
    (None, None),
]


def test_amounts(spark):
    df = spark.createDataFrame(AMOUNTS, "text string, expected double")
    got = df.select("expected", parse_amount("text").alias("value")).collect()
    assert [(r.value) for r in got] == [e for _, e in AMOUNTS]


COORDINATES = [
    ("1 A ST\nX, MI\n(42.33165, -83.04562)", True, 42.33165, -83.04562),
    ("( 42.3 ,-83.1 )", True, 42.3, -83.1),
    ("((42.3, -83.1))", True, 42.3, -83.1),
    ("(1,2,3)", True, 1.0, 2.0),
    ("PO BOX 7", False, None, None),
    (None, False, None, None),
    ("(42.3,\n-83.1)", True, None, None),
    ("A ST (REAR)\nX, MI\n(42.3, -83.1)", True, None, None),
    ("(42.3)", False, 42.3, None),
    ("(42.3,)", True, 42.3, None),
    ("(0.0, 0.0)", True, 0.0, 0.0),
]


@pytest.mark.parametrize("text,pair,lat,lng", COORDINATES)
def test_coordinates(spark, text, pair, lat, lng):
    df = spark.createDataFrame([(text,)], "t string")
    row = with_coordinates(df, "t", "lat", "lng").select(has_coordinate_pair("t").alias("pair"), "lat", "lng").first()
    assert (row.pair, row.lat, row.lng) == (pair, lat, lng)


def test_lenient_casts(spark):
    rows = [("abc", "abc"), (" 42.5 ", " 3 "), ("n/a", "4.0"), (None, None), ("", ""), ("-83.1", "+5"), ("1", "99999999999")]
    df = spark.createDataFrame(rows, "d string, i string")
    got = df.select(lenient_double("d").alias("d"), lenient_int("i").alias("i")).collect()
    assert [(r.d, r.i) for r in got] == [
        (None, None),
        (42.5, 3),
        (None, None),
        (None, None),
        (None, None),
        (-83.1, 5),
        (1.0, None),
    ]


def test_parsing_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("$1.00", "(1, 2)")], "a string, t string")
    plan = with_coordinates(df.select(parse_amount("a").alias("a"), "t"), "t", "x", "y")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_city_box_is_inclusive_and_drops_null_and_nan(spark):
    from blightwatch.operators.cleaning import in_box, known_in_box

    rows = [(42.257, -83.0), (42.453, -82.896), (42.2569999, -83.0), (None, -83.0), (float("nan"), -83.0), (42.3, -83.308)]
    df = spark.createDataFrame(rows, "lat double, lng double")
    kept = df.filter(in_box("lat", "lng")).collect()
    assert sorted((r.lat, r.lng) for r in kept) == [(42.257, -83.0), (42.3, -83.308), (42.453, -82.896)]
    flags = [r.k for r in df.select(known_in_box("lat", "lng").alias("k")).collect()]
    assert flags == [True, True, False, False, False, True]


def _amount_by_rule(text):
    """The money rule stated directly: the first digit run, thousands commas dropped, else NULL."""
    import re

    if text is None:
        return None
    match = re.search(r"[0-9](?:,?[0-9])*(?:\.[0-9](?:,?[0-9])*)?", text)
    if not match:
        return None
    plain = re.sub(r",(?=[0-9]{3}(?![0-9]))", "", match.group(0))
    return None if "," in plain else float(plain)


def _coordinates_by_rule(text):
    """The coordinate rule stated directly: first same-line bracket group, brackets removed,
    split at commas, pieces 1 and 2 trimmed and read as numbers."""
    import re

    def number(piece):
        try:
            return float(piece.strip()) if piece.strip() else None
        except ValueError:
            return None

    if text is None:
        return None, None
    match = re.search(r"\([^\n]*?\)", text)
    if not match:
        return None, None
    pieces = match.group(0).replace("(", "").replace(")", "").split(",")
    return number(pieces[0]), number(pieces[1]) if len(pieces) > 1 else None


money_text = st.text(alphabet="0123456789,.$- a", max_size=14)
address_text = st.text(alphabet="0123456789,.-() \nx", max_size=18)


@settings(max_examples=40, deadline=None)
@given(st.lists(money_text, min_size=1, max_size=60))
def test_amounts_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_amount("t").alias("v")).collect()]
    assert got == [_amount_by_rule(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(address_text, min_size=1, max_size=60))
def test_coordinates_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.a, r.b) for r in with_coordinates(df, "t", "a", "b").select("a", "b").collect()]
    assert got == [_coordinates_by_rule(t) for t in texts]


def _int_by_rule(text):
    import re

    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    value = int(s)
    return value if -(2**31) <= value < 2**31 else None


def _double_by_rule(text):
    import re

    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v")
    return float(s) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s) else None


rating_text = st.one_of(st.none(), st.text(alphabet="0123456789+-. \tn/a", max_size=12))


@settings(max_examples=40, deadline=None)
@given(st.lists(rating_text, min_size=1, max_size=60))
def test_lenient_casts_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.i, r.d) for r in df.select(lenient_int("t").alias("i"), lenient_double("t").alias("d")).collect()]
    assert got == [(_int_by_rule(t), _double_by_rule(t)) for t in texts]


def test_only_decimal_numbers_are_numbers(spark):
    from pyspark.sql import functions as F

    from blightwatch.functions.casts import lenient_double

    given = ["42.3d", "42.3F", "0x1p3", "NaN", "Infinity", "1e3", "-.5", " 4.0 ", "1.", "", None]
    rows = spark.createDataFrame([(g,) for g in given], "text string").select(lenient_double(F.col("text")))
    assert [r[0] for r in rows.collect()] == [None] * 5 + [1000.0, -0.5, 4.0, 1.0, None, None]
