"""Money text to numbers: '$1,500.00' -> 1500.0, ' $250.00 ' -> 250.0, 'n/a' -> NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run is digits, with commas before further digits and at most one point before further digits.  The first
# run is taken only if every comma in it stands before exactly three digits: from the first digit, digits and
# ',ddd' groups, the same again after a point, and an end that does not continue the run.  A run with any
# other comma ('12,5', '1,5000', '1.500,00') does not match at all, so it gives NULL, not a part of it.
_GROUPS = r"[0-9]+(?:,[0-9]{3})*"
GROUPED_FIRST_RUN = rf"^[^0-9]*({_GROUPS}(?:\.{_GROUPS}(?![0-9]|,[0-9])|(?![0-9]|[.,][0-9])))"


def parse_amount(text: Column | str) -> Column:
    """The first unsigned number in money text, as a double.

    Signs and currency marks are ignored ('-$5.00' is 5.0, '$.50' is 50.0).  Thousands commas
    are dropped; a comma that is not followed by exactly three digits makes the value NULL
    ('12,5', '1.500,00').  NULL, empty and digit-free text give NULL.  One regular-expression pass per value.
    """
    run = F.regexp_extract(F.col(text) if isinstance(text, str) else text, GROUPED_FIRST_RUN, 1)
    return F.translate(run, ",", "").try_cast("double")
