"""Keep expensive per-row results from being recomputed by pushed-down filters.

Catalyst pushes a filter through projections by inlining the projected
expressions into the filter condition, and through repartitioning by moving
it below the exchange.  For a cheap column that is ideal; for a JSON parse it
means the parse runs twice per row, and before the exchange that was meant
to spread the parse across the cluster.  Passing the rows through a
generator stops that: a predicate on generated columns is never pushed below
a ``Generate``, so filters on the parsed columns are evaluated on the
computed values.  Each row passes through unchanged, one row in, one out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with its columns computed before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
