"""Evaluate costly derived columns once per row, ahead of the filters that read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Compute ``columns`` once per row before later filters read them.

    Catalyst pushes a filter beneath the projection that defines its columns by copying their
    defining expressions into the filter; for text parsing that means parsing again for every
    comparison, and much larger generated code.  Passing the columns through a one-element
    generator keeps later filters above it, so each value is computed once.  Rows and values
    are unchanged; only ``columns`` move to the end of the row.
    """
    pinned = F.struct(*[F.col(c).alias(c) for c in columns])
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, F.inline(F.array(pinned)))
