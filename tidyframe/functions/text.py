"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """The empty string becomes NULL; every other value, white space included, stays."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_blank(c) -> Column:
    """True when the value is NULL or exactly ''; a lone space is not blank."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def strip_trailing(c, chars: str = ".") -> Column:
    """Remove every trailing character found in ``chars``; inner ones stay.

    A value made only of such characters becomes ''.
    """
    return F.rtrim(_col(c), F.lit(chars))
