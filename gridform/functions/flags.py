"""Per-play flags: garbage time, success and havoc events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridform.functions.nulls import col_

# Lead above which a play is garbage time, by period 1..4.
GARBAGE_LEADS = (43, 37, 27, 22)

# Share of the distance a gain must exceed on first and second down.
SUCCESS_SHARE_FIRST = 0.5
SUCCESS_SHARE_SECOND = 0.7


def garbage(period: Column | str = "period",
            score_diff: Column | str = "score_diff",
            leads=GARBAGE_LEADS) -> Column:
    """1 when the lead is above the period's threshold, else 0."""
    p, lead = col_(period), F.abs(col_(score_diff))
    test = None
    for i, limit in enumerate(leads, start=1):
        t = (p == i) & (lead > limit)
        test = t if test is None else (test | t)
    return F.when(test, 1).otherwise(0)


def success(down: Column | str = "down", distance: Column | str = "distance",
            gain: Column | str = "yards_gained") -> Column:
    """1 for a successful play, 0 otherwise (unknown inputs fail)."""
    d, dist, g = col_(down), col_(distance), col_(gain)
    return (
        F.when((d == 1) & (g > F.lit(SUCCESS_SHARE_FIRST) * dist), 1)
        .when((d == 2) & (g > F.lit(SUCCESS_SHARE_SECOND) * dist), 1)
        .when(((d == 3) | (d == 4)) & (g >= dist), 1)
        .otherwise(0)
    )
