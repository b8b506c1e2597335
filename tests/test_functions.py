"""Column expressions: dates, numbers read from text, blanks and trailing dots."""

import datetime as dt

from pyspark.sql import functions as F

from tidyframe.functions import (
    blank_to_null,
    is_blank,
    leading_number,
    month_key,
    parse_month_day_year,
    strip_trailing,
    year_of,
    year_start,
)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("r")).collect()]


def test_parse_month_day_year_accepts_padded_and_unpadded(spark):
    got = _one(spark, ["3/6/2022", "03/06/2022", "12/31/2024", "1/1/2020"], parse_month_day_year)
    assert got == [dt.date(2022, 3, 6), dt.date(2022, 3, 6), dt.date(2024, 12, 31), dt.date(2020, 1, 1)]


def test_parse_month_day_year_rejects_everything_else(spark):
    bad = ["2/30/2023", "2023-01-05", "1/5/23", "", "NULL", " 3/6/2022", "3/6/2022 ", "003/6/2022",
           "3/6/20222", "June 1, 2022", "13/1/2022", "0/1/2022", "3/6/2022\n", "３/6/2022", None]
    assert _one(spark, bad, parse_month_day_year) == [None] * len(bad)


def test_leap_day(spark):
    assert _one(spark, ["2/29/2024", "2/29/2023"], parse_month_day_year) == [dt.date(2024, 2, 29), None]


def test_leading_number_reads_like_a_permissive_engine(spark):
    values = ["1", "1.0", "1.00", "1abc", ".75", "0.5", "5e-2", " 0.3", "", "abc", "-1", "+1", "1e", "1.5e1x",
              ".", None]
    expected = [1.0, 1.0, 1.0, 1.0, 0.75, 0.5, 0.05, 0.3, 0.0, 0.0, -1.0, 1.0, 1.0, 15.0, 0.0, None]
    assert _one(spark, values, leading_number) == expected


def test_strip_trailing_dots(spark):
    values = ["United States.", "Norway..", "St. Kitts", "...", "", None, "a.b."]
    assert _one(spark, values, strip_trailing) == ["United States", "Norway", "St. Kitts", "", "", None, "a.b"]


def test_blank_handling(spark):
    assert _one(spark, ["", " ", "x", None], blank_to_null) == [None, " ", "x", None]
    assert _one(spark, ["", " ", "x", None], is_blank) == [True, False, False, True]


def test_calendar_buckets(spark):
    days = [dt.date(2022, 3, 6), dt.date(2020, 12, 31)]
    assert _one(spark, days, month_key, "date") == ["2022-03", "2020-12"]
    assert _one(spark, days, year_of, "date") == [2022, 2020]
    assert _one(spark, days, year_start, "date") == [dt.date(2022, 1, 1), dt.date(2020, 1, 1)]
