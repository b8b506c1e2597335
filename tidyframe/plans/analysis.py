"""Exploratory analysis of the clean layoff table.

Extremes, grouped totals, top-k lists, per-year rankings and running totals.
Each job reads the clean table (written once by the cleaning job) and is one
Spark plan: a column-pruned scan, a partial and a final aggregate, and where
needed a window whose partial rank limit runs before the shuffle.

Every job has reference SQL in the DuckDB dialect next to it, over the raw
view ``layoff_reports``, written independently of the Spark code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyframe.functions import leading_number, month_key, quarter_key, year_of
from tidyframe.operators import aggregates as agg
from tidyframe.plans.clean import clean_reports, with_clean_steps
from tidyframe.sources.tables import read_reports

# How many groups the top-k lists keep.
TOP_COMPANIES = 10
TOP_LOCATIONS = 10
TOP_MONTHS = 10
TOP_SINGLE_EVENTS = 5
# How many dense ranks the per-group rankings keep.
TOP_RANKS = 3



def _years(df: DataFrame) -> DataFrame:
    return df.withColumn("years", year_of("date"))


def _months(df: DataFrame) -> DataFrame:
    return df.withColumn("dates", month_key("date"))


def full_shutdown_rows(clean: DataFrame) -> DataFrame:
    """Clean rows whose percentage reads as exactly 1: the whole workforce went."""
    return agg.where_number_equals(clean, leading_number("percentage_laid_off"), 1.0)


def max_single_layoff(spark: SparkSession, folder: str) -> DataFrame:
    """Largest number of people laid off in one clean event (NULL when there is none)."""
    return agg.column_max(clean_reports(spark, folder), "total_laid_off", "max_total_laid_off")


def percentage_range(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and lowest percentage in the clean table, compared as text (code-point order)."""
    return agg.column_range(clean_reports(spark, folder), "percentage_laid_off", "max_percentage", "min_percentage")


def full_shutdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events where the whole workforce was laid off; repeated rows all appear."""
    return full_shutdown_rows(clean_reports(spark, folder))


def shutdowns_by_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Full shutdowns by money raised, largest first, to spot well-funded failures."""
    return agg.largest_first(full_shutdown_rows(clean_reports(spark, folder)), "funds_raised_millions")


def top_single_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Five largest single events read from the uncleaned reports, copies included.

    The source script reads its staging copy here rather than the clean
    table, so duplicated and incomplete rows can rank; NULL totals rank last.
    """
    return agg.top_rows(read_reports(spark, folder), ["company", "total_laid_off"], "total_laid_off", TOP_SINGLE_EVENTS)


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Ten companies with the most people laid off in total, largest first."""
    return agg.top_groups(clean_reports(spark, folder), "company", "total_laid_off", TOP_COMPANIES)


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten locations (text alone, country ignored) with the most people laid off."""
    return agg.top_groups(clean_reports(spark, folder), "location", "total_laid_off", TOP_LOCATIONS)


def top_months(spark: SparkSession, folder: str) -> DataFrame:
    """Ten calendar months (``yyyy-MM``) with the most people laid off."""
    return agg.top_groups(_months(clean_reports(spark, folder)), "dates", "total_laid_off", TOP_MONTHS)


def _total_by_desc(spark: SparkSession, folder: str, dim: str) -> DataFrame:
    totals = agg.total_by(clean_reports(spark, folder), [dim], "total_laid_off")
    return totals.orderBy(F.col("total_laid_off").desc_nulls_last(), F.col(dim).asc_nulls_first())


def total_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """People laid off per country, largest first."""
    return _total_by_desc(spark, folder, "country")


def total_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """People laid off per industry, largest first."""
    return _total_by_desc(spark, folder, "industry")


def total_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """People laid off per funding stage, largest first."""
    return _total_by_desc(spark, folder, "stage")


def total_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """People laid off per calendar year, earliest first."""
    return agg.total_by(_years(clean_reports(spark, folder)), ["years"], "total_laid_off").orderBy("years")


def total_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """People laid off per calendar month (``yyyy-MM``), earliest first."""
    return agg.total_by(_months(clean_reports(spark, folder)), ["dates"], "total_laid_off").orderBy("dates")


def total_by_company_year(spark: SparkSession, folder: str) -> DataFrame:
    """People laid off per company and calendar year."""
    return agg.total_by(_years(clean_reports(spark, folder)), ["company", "years"], "total_laid_off")


def layoff_rounds_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's layoff rounds in order, with the days since the one before.

    All a company reported for one date is one round.  Reports are summed per company and date
    first, so the ordering sees at most one row per company and day.
    """
    rounds = agg.total_by(clean_reports(spark, folder), ["company", "date"], "total_laid_off")
    in_order = Window.partitionBy("company").orderBy("date")
    return rounds.select(
        "company",
        "date",
        F.row_number().over(in_order).alias("round"),
        "total_laid_off",
        F.datediff("date", F.lag("date").over(in_order)).alias("days_since_previous"),
    )


def top_companies_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Dense-ranked top three companies of each year by people laid off, ties kept."""
    per_year = total_by_company_year(spark, folder).where(F.col("years").isNotNull())
    ranked = agg.top_ranks(per_year, ["years"], "total_laid_off", TOP_RANKS)
    return ranked.select("company", "years", "total_laid_off", "ranking").orderBy(
        F.col("years").asc(), F.col("total_laid_off").desc(), F.col("company").asc_nulls_first()
    )


def running_monthly_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative people laid off month by month; empty months get no row."""
    monthly = agg.total_by(_months(clean_reports(spark, folder)), ["dates"], "total_laid_off")
    return agg.running_total(monthly, "dates", "total_laid_off", "rolling_total_layoffs").orderBy("dates")


def monthly_totals_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """People laid off per country and month."""
    return agg.total_by(_months(clean_reports(spark, folder)), ["country", "dates"], "total_laid_off")


def quarterly_totals_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """People laid off per country and calendar quarter (``yyyy-Qn``), between the monthly and yearly views."""
    clean = clean_reports(spark, folder)
    return agg.total_by(clean.withColumn("quarter", quarter_key("date")), ["country", "quarter"], "total_laid_off")


def yearly_totals_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """People laid off per industry and year."""
    return agg.total_by(_years(clean_reports(spark, folder)), ["industry", "years"], "total_laid_off")


def yearly_totals_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """People laid off per funding stage and year, every stage included."""
    return agg.total_by(_years(clean_reports(spark, folder)), ["stage", "years"], "total_laid_off")


def running_monthly_total_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative people laid off month by month, restarting for each country."""
    monthly = monthly_totals_by_country(spark, folder)
    return agg.running_total(monthly, "dates", "total_laid_off", "rolling_total_layoffs", partition=["country"])


def running_total_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative people laid off month by month, restarting for each company."""
    monthly = agg.total_by(_months(clean_reports(spark, folder)), ["company", "dates"], "total_laid_off")
    return agg.running_total(monthly, "dates", "total_laid_off", "rolling_total_layoffs", partition=["company"])


def top_industries_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Dense-ranked top three industries of each year, ties kept."""
    per_year = yearly_totals_by_industry(spark, folder)
    return agg.top_ranks(per_year, ["years"], "total_laid_off", TOP_RANKS).select(
        "industry", "years", "total_laid_off", "ranking"
    )


def top_companies_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Dense-ranked top three companies within each country, ties kept."""
    totals = agg.total_by(clean_reports(spark, folder), ["country", "company"], "total_laid_off")
    return agg.top_ranks(totals, ["country"], "total_laid_off", TOP_RANKS)


def top_locations_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Dense-ranked top three locations within each country, ties kept."""
    totals = agg.total_by(clean_reports(spark, folder), ["country", "location"], "total_laid_off")
    return agg.top_ranks(totals, ["country"], "total_laid_off", TOP_RANKS)


def shutdowns_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Full shutdowns per year: how many events and how many people."""
    rows = _years(full_shutdown_rows(clean_reports(spark, folder)))
    return rows.groupBy("years").agg(
        F.count(F.lit(1)).alias("shutdown_rows"), F.sum("total_laid_off").cast("bigint").alias("total_laid_off")
    )


def shutdown_funds_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Money raised by fully shut-down companies per country, counted once per event."""
    return agg.total_by(full_shutdown_rows(clean_reports(spark, folder)), ["country"], "funds_raised_millions")


def largest_event_per_company(spark: SparkSession, folder: str) -> DataFrame:
    """Largest single event of each company and its number of clean events."""
    return (
        clean_reports(spark, folder)
        .groupBy("company")
        .agg(F.max("total_laid_off").alias("max_total_laid_off"), F.count(F.lit(1)).alias("events"))
    )


# Numeric reading of a text percentage in the reference SQL: longest leading number, else 0.
_SQL_PCT_NUMBER = (
    "COALESCE(TRY_CAST(NULLIF(regexp_extract(percentage_laid_off, "
    "'^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0)"
)

MAX_SINGLE_LAYOFF_SQL = with_clean_steps("SELECT MAX(total_laid_off) AS max_total_laid_off FROM clean")
PERCENTAGE_RANGE_SQL = with_clean_steps(
    "SELECT MAX(percentage_laid_off) AS max_percentage, MIN(percentage_laid_off) AS min_percentage "
    "FROM clean WHERE percentage_laid_off IS NOT NULL"
)
FULL_SHUTDOWNS_SQL = with_clean_steps(f"SELECT * FROM clean WHERE {_SQL_PCT_NUMBER} = 1")
SHUTDOWNS_BY_FUNDING_SQL = with_clean_steps(
    f"SELECT * FROM clean WHERE {_SQL_PCT_NUMBER} = 1 ORDER BY funds_raised_millions DESC"
)
TOP_SINGLE_LAYOFFS_SQL = (
    "SELECT company, total_laid_off FROM layoff_reports "
    "ORDER BY total_laid_off DESC NULLS LAST, company ASC NULLS FIRST LIMIT 5"
)
TOP_COMPANIES_SQL = with_clean_steps(
    "SELECT company, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM clean GROUP BY company "
    "ORDER BY total_laid_off DESC, company ASC LIMIT 10"
)
TOP_LOCATIONS_SQL = with_clean_steps(
    "SELECT location, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM clean GROUP BY location "
    "ORDER BY total_laid_off DESC, location ASC LIMIT 10"
)
TOP_MONTHS_SQL = with_clean_steps(
    "SELECT strftime(date, '%Y-%m') AS dates, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off "
    "FROM clean GROUP BY 1 ORDER BY total_laid_off DESC, dates ASC LIMIT 10"
)
TOTAL_BY_COUNTRY_SQL = with_clean_steps(
    "SELECT country, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM clean GROUP BY country "
    "ORDER BY 2 DESC"
)
TOTAL_BY_INDUSTRY_SQL = with_clean_steps(
    "SELECT industry, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM clean GROUP BY industry "
    "ORDER BY 2 DESC"
)
TOTAL_BY_STAGE_SQL = with_clean_steps(
    "SELECT stage, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM clean GROUP BY stage "
    "ORDER BY 2 DESC"
)
TOTAL_BY_YEAR_SQL = with_clean_steps(
    "SELECT CAST(year(date) AS INTEGER) AS years, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off "
    "FROM clean GROUP BY 1 ORDER BY 1"
)
TOTAL_BY_MONTH_SQL = with_clean_steps(
    "SELECT strftime(date, '%Y-%m') AS dates, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off "
    "FROM clean GROUP BY 1 ORDER BY 1"
)
TOTAL_BY_COMPANY_YEAR_SQL = with_clean_steps(
    "SELECT company, CAST(year(date) AS INTEGER) AS years, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off "
    "FROM clean GROUP BY 1, 2"
)
TOP_COMPANIES_PER_YEAR_SQL = with_clean_steps(
    """, company_year AS (
  SELECT company, CAST(year(date) AS INTEGER) AS years, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off
  FROM clean GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY years ORDER BY total_laid_off DESC) AS INTEGER) AS ranking
  FROM company_year
)
SELECT company, years, total_laid_off, ranking FROM ranked
WHERE ranking <= 3 AND years IS NOT NULL ORDER BY years ASC, total_laid_off DESC"""
)
RUNNING_MONTHLY_TOTAL_SQL = with_clean_steps(
    """, monthly AS (
  SELECT strftime(date, '%Y-%m') AS dates, SUM(total_laid_off) AS total FROM clean GROUP BY 1
)
SELECT dates, CAST(SUM(total) OVER (ORDER BY dates) AS BIGINT) AS rolling_total_layoffs
FROM monthly ORDER BY dates"""
)
MONTHLY_TOTALS_BY_COUNTRY_SQL = with_clean_steps(
    "SELECT country, strftime(date, '%Y-%m') AS dates, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off "
    "FROM clean GROUP BY 1, 2"
)
QUARTERLY_TOTALS_BY_COUNTRY_SQL = with_clean_steps(
    "SELECT country, lpad(CAST(year(date) AS VARCHAR), 4, '0') || '-Q' || CAST(quarter(date) AS VARCHAR) AS quarter, "
    "CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM clean GROUP BY 1, 2"
)
YEARLY_TOTALS_BY_INDUSTRY_SQL = with_clean_steps(
    "SELECT industry, CAST(year(date) AS INTEGER) AS years, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off "
    "FROM clean GROUP BY 1, 2"
)
YEARLY_TOTALS_BY_STAGE_SQL = with_clean_steps(
    "SELECT stage, CAST(year(date) AS INTEGER) AS years, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off "
    "FROM clean GROUP BY 1, 2"
)
RUNNING_MONTHLY_TOTAL_BY_COUNTRY_SQL = with_clean_steps(
    """, monthly AS (
  SELECT country, strftime(date, '%Y-%m') AS dates, SUM(total_laid_off) AS total FROM clean GROUP BY 1, 2
)
SELECT country, dates,
       CAST(SUM(total) OVER (PARTITION BY country ORDER BY dates) AS BIGINT) AS rolling_total_layoffs
FROM monthly"""
)
RUNNING_TOTAL_BY_COMPANY_SQL = with_clean_steps(
    """, monthly AS (
  SELECT company, strftime(date, '%Y-%m') AS dates, SUM(total_laid_off) AS total FROM clean GROUP BY 1, 2
)
SELECT company, dates,
       CAST(SUM(total) OVER (PARTITION BY company ORDER BY dates) AS BIGINT) AS rolling_total_layoffs
FROM monthly"""
)
TOP_INDUSTRIES_PER_YEAR_SQL = with_clean_steps(
    """, per_year AS (
  SELECT industry, CAST(year(date) AS INTEGER) AS years, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off
  FROM clean GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY years ORDER BY total_laid_off DESC) AS INTEGER) AS ranking
  FROM per_year
)
SELECT industry, years, total_laid_off, ranking FROM ranked WHERE ranking <= 3"""
)
TOP_COMPANIES_PER_COUNTRY_SQL = with_clean_steps(
    """, totals AS (
  SELECT country, company, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM clean GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY country ORDER BY total_laid_off DESC) AS INTEGER) AS ranking
  FROM totals
)
SELECT country, company, total_laid_off, ranking FROM ranked WHERE ranking <= 3"""
)
TOP_LOCATIONS_PER_COUNTRY_SQL = with_clean_steps(
    """, totals AS (
  SELECT country, location, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM clean GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY country ORDER BY total_laid_off DESC) AS INTEGER) AS ranking
  FROM totals
)
SELECT country, location, total_laid_off, ranking FROM ranked WHERE ranking <= 3"""
)
SHUTDOWNS_BY_YEAR_SQL = with_clean_steps(
    f"SELECT CAST(year(date) AS INTEGER) AS years, COUNT(*) AS shutdown_rows, "
    f"CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM clean WHERE {_SQL_PCT_NUMBER} = 1 GROUP BY 1"
)
SHUTDOWN_FUNDS_BY_COUNTRY_SQL = with_clean_steps(
    f"SELECT country, CAST(SUM(funds_raised_millions) AS BIGINT) AS funds_raised_millions "
    f"FROM clean WHERE {_SQL_PCT_NUMBER} = 1 GROUP BY 1"
)
LARGEST_EVENT_PER_COMPANY_SQL = with_clean_steps(
    "SELECT company, MAX(total_laid_off) AS max_total_laid_off, COUNT(*) AS events FROM clean GROUP BY 1"
)
LAYOFF_ROUNDS_BY_COMPANY_SQL = with_clean_steps(
    """, rounds AS (
  SELECT company, date, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM clean GROUP BY 1, 2
)
SELECT r.company, r.date, CAST((SELECT COUNT(*) FROM rounds o WHERE o.company = r.company AND o.date <= r.date) AS INTEGER)
       AS round, r.total_laid_off,
       CAST(r.date - (SELECT MAX(o.date) FROM rounds o WHERE o.company = r.company AND o.date < r.date) AS INTEGER)
       AS days_since_previous
FROM rounds r"""
)
