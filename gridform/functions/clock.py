"""Kickoff time rules.

Kickoffs arrive as UTC instants in text.  The published local time is the
instant minus a fixed offset (7 hours, with no daylight saving).  Calendar
date, weekday and clock time are computed from the shifted instant's UTC
wall clock, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridform.functions.nulls import col_

DEFAULT_OFFSET_HOURS = 7
_MICROS_PER_DAY = 86_400_000_000


def kickoff_instant(start_date: Column | str,
                    offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Parse the UTC text and subtract the offset; NULL if unparseable."""
    ts = col_(start_date).try_cast("timestamp")
    return ts - F.expr(f"INTERVAL {int(offset_hours)} HOURS")


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def local_date(kickoff: Column | str) -> Column:
    """Calendar date of the shifted instant's UTC wall clock."""
    m = _micros(col_(kickoff))
    return F.date_from_unix_date(F.floor(m / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_weekday(kickoff: Column | str) -> Column:
    """Three-letter English weekday (Mon..Sun) of ``local_date``."""
    return F.date_format(local_date(kickoff), "EEE")


def local_clock(kickoff: Column | str) -> Column:
    """HH:mm:ss of the shifted instant's UTC wall clock."""
    k = col_(kickoff)
    secs = F.pmod(F.floor(_micros(k) / F.lit(1_000_000)), F.lit(86_400))
    return F.when(k.isNotNull(), F.format_string(
        "%02d:%02d:%02d",
        (secs / 3600).cast("int"),
        ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    ))
