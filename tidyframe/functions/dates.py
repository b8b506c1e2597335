"""Date parsing and calendar bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year text: one- or two-digit month and day, four-digit year, nothing around it.
MONTH_DAY_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month_day_year(c) -> Column:
    """Parse month/day/year text such as ``3/6/2022`` or ``03/06/2022`` into a date.

    Anything else gives NULL: other layouts, two-digit years, surrounding
    spaces, extra leading zeros, and days that do not exist in the calendar
    (``2/30/2023``).  One shape check, then a strict calendar parse.
    """
    c = _col(c)
    return F.when(c.rlike(MONTH_DAY_YEAR_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def year_of(c) -> Column:
    """Calendar year of a date as an integer."""
    return F.year(_col(c)).cast("int")


def month_key(c) -> Column:
    """The month of a date as ``yyyy-MM`` text, zero-padded, so text order is time order."""
    return F.date_format(_col(c), "yyyy-MM")


def quarter_key(c) -> Column:
    """The calendar quarter of a date as ``yyyy-Qn`` text, so text order is time order."""
    c = _col(c)
    return F.concat(F.lpad(F.year(c).cast("string"), 4, "0"), F.lit("-Q"), F.quarter(c).cast("string"))


def year_start(c) -> Column:
    """January 1 of the date's year, as a date."""
    return F.trunc(_col(c), "year")
