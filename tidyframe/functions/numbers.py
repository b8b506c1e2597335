"""Reading numbers out of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest leading decimal number, optional sign and exponent, after leading white space.
LEADING_NUMBER_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"


def leading_number(c) -> Column:
    """Read text as a number the way a permissive SQL engine coerces it.

    The value is the longest leading prefix that reads as a decimal number
    (with an optional exponent) after leading white space; text with no such
    prefix reads as 0.  So ``'1abc'`` is 1, ``'5e-2'`` is 0.05, ``'.75'`` is 0.75
    and ``''`` is 0.  NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    prefix = F.regexp_extract(c, LEADING_NUMBER_PATTERN, 1)
    number = F.coalesce(prefix.try_cast("double"), F.lit(0.0))
    return F.when(c.isNotNull(), number)
