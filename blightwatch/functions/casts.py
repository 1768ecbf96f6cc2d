"""Lenient casts: text that is not a number becomes NULL instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around numbers: space, tab, line feed, carriage return, form feed, vertical tab.
_WHITE_SPACE = " \t\n\r\f\u000b"
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(text: Column | str) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(text), F.lit(_WHITE_SPACE))


def decimal_number(text: Column) -> Column:
    """Text read as a double if it is a decimal number, with or without an exponent, else NULL.

    A cast alone would also take type suffixes and hexadecimal, as in '42.3d' or '0x1p3'.
    """
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def lenient_double(text: Column | str) -> Column:
    """Stripped text read as a double; 'n/a', empty and NULL give NULL."""
    return decimal_number(strip(text))


def lenient_int(text: Column | str) -> Column:
    """Stripped text read as an int when it is an optionally signed whole number in int range.

    ' 3 ' gives 3; '4.0', 'n/a', empty and out-of-range numbers give NULL.
    """
    s = strip(text)
    return F.when(s.rlike(_WHOLE_NUMBER), s.try_cast("int"))
