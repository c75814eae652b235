"""Null rules shared by the pipelines.

The efficiency formulas distinguish sums that skip missing values from sums
that a single missing value turns missing, and divide with a null result
for a zero or missing divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that sums and comparisons skip it."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def if_else(test: Column, yes, no) -> Column:
    """Two-way choice; an unknown test gives NULL."""
    return F.when(test, yes).when(~test, no)


def flag(test: Column) -> Column:
    """1 when the test holds, 0 when it fails, NULL when it is unknown."""
    return if_else(test, F.lit(1), F.lit(0))


def div(a: Column | str, b: Column | str) -> Column:
    """Division with NULL for a zero or missing divisor."""
    return F.try_divide(col_(a), col_(b))
