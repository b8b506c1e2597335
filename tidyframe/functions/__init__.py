"""Column expressions used by the operators.

All of them are built from Spark SQL built-ins, so they run inside whole-stage
code generation and push no work through Python.
"""

from tidyframe.functions.dates import month_key, parse_month_day_year, quarter_key, year_of, year_start
from tidyframe.functions.numbers import leading_number
from tidyframe.functions.text import blank_to_null, is_blank, strip_trailing

__all__ = [
    "blank_to_null",
    "is_blank",
    "leading_number",
    "month_key",
    "parse_month_day_year",
    "quarter_key",
    "strip_trailing",
    "year_of",
    "year_start",
]
