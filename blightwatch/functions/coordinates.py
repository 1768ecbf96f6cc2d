"""Coordinates printed inside address text, such as '12 MAIN ST\\nLAKEPORT, MI\\n(42.33, -83.04)'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blightwatch.functions.casts import decimal_number

# The first '(' that closes on the same line, up to the nearest ')': the text between holds no
# ')' and no line terminator (the characters a regular-expression '.' does not cross).
FIRST_GROUP = "\\(([^)\n\r\u0085\u2028\u2029]*)\\)"
# Address text that holds '(' then ',' then ')', line breaks allowed in between.
PAIR_PATTERN = "%(%,%)%"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_coordinate_pair(text: Column | str) -> Column:
    """True when the text holds '(' then ',' then ')'; NULL text counts as False."""
    return F.coalesce(_col(text).like(PAIR_PATTERN), F.lit(False))


def coordinate_pieces(text: Column | str) -> Column:
    """The first same-line bracket group, brackets removed, split at commas (array of text).

    The group's inside holds no ')', so removing the brackets only drops its '(' characters.
    """
    inside = F.regexp_extract(_col(text), FIRST_GROUP, 1)
    return F.split(F.translate(inside, "(", ""), ",")


def piece_as_double(pieces: Column, index: int) -> Column:
    """Piece ``index`` (0 = latitude, 1 = longitude), trimmed and read as a double, else NULL."""
    return decimal_number(F.trim(F.get(pieces, index)))


def with_coordinates(df, text: str, lat: str, lng: str, pieces_col: str = "_pieces"):
    """Add ``lat`` and ``lng`` parsed from the first bracket group of column ``text``.

    The group is parsed once per row and both coordinates are read from it.  NULL text, or no
    group, gives NULL for both; a missing or non-numeric piece gives NULL for that coordinate.
    Columns a query never reads are pruned, and their text is not parsed.
    """
    pieces = df.withColumn(pieces_col, coordinate_pieces(text))
    return pieces.withColumns(
        {lat: piece_as_double(F.col(pieces_col), 0), lng: piece_as_double(F.col(pieces_col), 1)}
    ).drop(pieces_col)
