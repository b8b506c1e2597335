"""Single cleaning and bucketing steps, each fed the state just before it.

Running one step on the raw reports, or on the clean table, would prove
little: each job here takes the reports exactly as the cleaning job hands
them to that step and returns what the step makes of them, so a step can be
inspected, tested and reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions import month_key, year_of, year_start
from tidyframe.operators import cleaning, dedup
from tidyframe.plans.clean import (
    with_clean_steps,
    blank_industry_nulled,
    clean_reports,
    country_trimmed,
    date_typed,
    incomplete_dropped,
    industry_mapped,
    run_steps,
)
from tidyframe.schemas import REPORT_COLUMNS, ROW_NUMBER_COLUMN
from tidyframe.sources import tables


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of the raw reports, read with the declared schema."""
    return tables.read_reports(spark, folder)


def blank_industry_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated reports with industry '' turned into NULL (and nothing else)."""
    return blank_industry_nulled(run_steps(tables.read_reports(spark, folder), 1))


def map_crypto_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Filled reports with the crypto spellings folded into one label."""
    return industry_mapped(run_steps(tables.read_reports(spark, folder), 3))


def trim_country_dots(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped reports with every trailing dot removed from the country."""
    return country_trimmed(run_steps(tables.read_reports(spark, folder), 4))


def type_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with month/day/year text typed as dates (NULL when it does not parse)."""
    return date_typed(run_steps(tables.read_reports(spark, folder), 5))


def retype_date_column(spark: SparkSession, folder: str) -> DataFrame:
    """Turn ISO date text (as a text-typed date column holds it) into a DATE column.

    The input is the standardised reports with their dates written back as
    ``yyyy-MM-dd`` text, the state a text column is in before its type changes.
    """
    standardized = run_steps(tables.read_reports(spark, folder), 6)
    as_text = standardized.withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    return cleaning.retype(as_text, "date", "date")


def drop_helper_column(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered raw reports with the ``row_num`` helper column removed again."""
    numbered = dedup.number_copies(tables.read_reports(spark, folder), REPORT_COLUMNS)
    return cleaning.drop_columns(numbered, [ROW_NUMBER_COLUMN])


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised reports minus rows with a NULL anywhere or '' in a text column."""
    return incomplete_dropped(run_steps(tables.read_reports(spark, folder), 6))


def clean_with_years(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reports with ``years``, the calendar year of the event."""
    return clean_reports(spark, folder).withColumn("years", year_of("date"))


def clean_with_months(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reports with ``dates``, the event month as ``yyyy-MM`` text."""
    return clean_reports(spark, folder).withColumn("dates", month_key("date"))


def clean_with_year_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean reports with ``year_start``, January 1 of the event year."""
    return clean_reports(spark, folder).withColumn("year_start", year_start("date"))


_REPORT_LIST = (
    "company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions"
)
SCAN_TABLE_SQL = f"SELECT {_REPORT_LIST} FROM layoff_reports"
BLANK_INDUSTRY_TO_NULL_SQL = with_clean_steps("SELECT * FROM nulled")
MAP_CRYPTO_SPELLINGS_SQL = with_clean_steps("SELECT * FROM mapped")
TRIM_COUNTRY_DOTS_SQL = with_clean_steps(
    "SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, "
    "rtrim(country, '.') AS country, funds_raised_millions FROM mapped"
)
TYPE_DATES_SQL = with_clean_steps("SELECT * FROM standardized")
RETYPE_DATE_COLUMN_SQL = TYPE_DATES_SQL
DROP_HELPER_COLUMN_SQL = SCAN_TABLE_SQL
DROP_INCOMPLETE_ROWS_SQL = with_clean_steps("SELECT * FROM clean")
CLEAN_WITH_YEARS_SQL = with_clean_steps("SELECT *, CAST(year(date) AS INTEGER) AS years FROM clean")
CLEAN_WITH_MONTHS_SQL = with_clean_steps("SELECT *, strftime(date, '%Y-%m') AS dates FROM clean")
CLEAN_WITH_YEAR_STARTS_SQL = with_clean_steps(
    "SELECT *, CAST(date_trunc('year', date) AS DATE) AS year_start FROM clean"
)
