"""Money cleaning: dirty amount text to an unsigned, truncated two-decimal value.

Rules, applied as one JVM-side expression (no Python per row):

1. Thai digits become ASCII digits; every character that is not a digit or a dot is removed,
   so signs, parentheses, separators, currency marks and letters vanish.
2. Nothing left (null included) gives 0.00.
3. The text is split at the first dot; the integer part (empty means 0) is kept and the rest is
   padded with zeros or cut to two characters, never rounded.
4. If those two characters contain a dot, the amount is 0.00.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit.functions.text import col_of

AMOUNT_TYPE = "decimal(18,2)"

# Thai digits zero to nine, and their ASCII equivalents.
THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
ASCII_DIGITS = "0123456789"


def digits_and_dots(c: Column | str) -> Column:
    """Step 1: ASCII digits and dots only."""
    return F.regexp_replace(F.translate(col_of(c), THAI_DIGITS, ASCII_DIGITS), r"[^0-9.]", "")


def clean_amount(c: Column | str) -> Column:
    """Steps 1-4 as a ``decimal(18,2)``; never null, never negative.

    Keeping at most two characters after the first dot before the cast truncates instead of
    rounding; a second dot inside those two characters makes the cast fail, which gives 0.00.
    The expression built for a column name is reused, as for the date reader.
    """
    if isinstance(c, str):
        return _clean_named(c)
    return _clean(c)


@functools.lru_cache(maxsize=512)
def _clean_named(name: str) -> Column:
    return _clean(col_of(name))


def _clean(c: Column) -> Column:
    kept = F.regexp_extract(digits_and_dots(c), r"^[0-9]*(\..{0,2})?", 0)
    # Most amounts are written plainly and need no cleaning.
    kept = F.when(c.rlike(r"\A[0-9]+\.[0-9]{2}\z"), c).otherwise(kept)
    return F.coalesce(kept.try_cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE))


def format_amount(c: Column | str) -> Column:
    """Two-decimal text of an amount, as written to output files."""
    return col_of(c).cast("decimal(38,2)").cast("string")


def zero_amount() -> Column:
    """0.00 as an amount."""
    return F.lit(0).cast(AMOUNT_TYPE)
