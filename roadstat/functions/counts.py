"""Parsing of published counts and the bounded accident rate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number, optionally followed by a point and zeros (``12.0``), after
# blanks are trimmed and ``,`` thousands separators removed.  Anything else,
# including the missing-value tokens the publisher uses (empty, ``NA``,
# ``#N/A``, ``NaN``, ``NULL``, ``#``, ``N/A``, ``n/a``, ``null``, ``-``), is null.
COUNT_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(text) -> Column:
    """Parse count text such as ``'1,108'``, ``' 1108 '`` or ``'1108.0'``."""
    cleaned = F.translate(F.trim(_col(text)), ",", "")
    whole = F.substring_index(cleaned, ".", 1)
    return F.when(cleaned.rlike(COUNT_PATTERN), whole.try_cast("bigint"))


def sanitize_clip(value, low: float = 0.0, high: float = 1.0) -> Column:
    """Infinities, NaN and nulls become 0; other values are clamped."""
    v = _col(value).cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.least(F.greatest(F.when(finite, v).otherwise(F.lit(0.0)), F.lit(low)), F.lit(high))


def bounded_rate(numerator, denominator, low: float = 0.0, high: float = 1.0) -> Column:
    """numerator / denominator clamped to [low, high]; 0 for a zero or null operand."""
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return sanitize_clip(ratio, low, high)
