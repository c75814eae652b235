"""Text-to-number rules for quotes and rating-page cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridform.functions.nulls import col_

# A decimal number with optional sign and nothing else: 7, -3.5, 56.0, .5
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# The first number inside a text: optional minus, digits with optional
# comma group marks and decimals, or a bare decimal part.
FIRST_NUMBER = r"-?([0-9]+(,[0-9]+)*(\.[0-9]*)?|\.[0-9]+)"

WHITESPACE_EDGES = r"^[\s\x{00A0}]+|[\s\x{00A0}]+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col_(c), WHITESPACE_EDGES, "")


def decimal_text(c: Column | str) -> Column:
    """Trimmed text read as a decimal number; anything else is NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def parse_number(c: Column | str) -> Column:
    """First number in a text, ignoring what surrounds it; NULL if none.

    ``.873`` -> 0.873, ``-.42`` -> -0.42, ``61.2%`` -> 61.2,
    ``35-7`` -> 35, ``1,204`` -> 1204, ``B`` -> NULL.
    """
    found = F.regexp_extract(col_(c), FIRST_NUMBER, 0)
    return F.when(found != "", F.regexp_replace(found, ",", "").cast("double"))


def category_rank(c: Column | str, levels, missing_rank: int | None = None
                  ) -> Column:
    """1-based position of a value in a list of levels.

    An unlisted or NULL value gets ``missing_rank`` (NULL by default).
    """
    arr = F.array(*[F.lit(v) for v in levels])
    pos = F.array_position(arr, col_(c))
    rank = F.when(pos > 0, pos.cast("int"))
    if missing_rank is None:
        return rank
    return F.coalesce(rank, F.lit(missing_rank))
