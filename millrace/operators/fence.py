"""Evaluate expensive per-row columns once, before any later filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Return ``df`` with its columns fixed by a one-row-per-row generator.

    Catalyst pushes a filter below the projections that compute the columns
    it reads and substitutes their expressions, so a filter on a parsed
    field would parse every row a second time.  Filters on a generator's
    output stay above it, so the parsing projections under this point run
    exactly once per row; the generator itself is code-generated and adds
    no shuffle.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
