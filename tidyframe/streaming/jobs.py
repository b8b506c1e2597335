"""Streaming jobs over the report feed of a folder.

Each job runs the feed pipeline into a fresh working folder until every
available record is processed, then returns the table it maintains.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tidyframe.plans.clean import with_clean_steps
from tidyframe.plans.dashboard import REFRESH_DASHBOARD_SQL
from tidyframe.schemas import REPORT_COLUMNS
from tidyframe.streaming.feed import FeedCleaner, FeedIngest, FeedRejections, source_path
from tidyframe.workspace import fresh_path


def run_cleaner(spark: SparkSession, folder: str, name: str, summaries: Iterable[str] = ()) -> FeedCleaner:
    """Run the cleaning pipeline over the feed of ``folder`` into a fresh working folder."""
    pipeline = FeedCleaner(spark, fresh_path(spark, name), summaries)
    pipeline.run(source_path(folder))
    return pipeline


def run_ingest(spark: SparkSession, folder: str, name: str, quarantine: bool = False) -> FeedIngest:
    """Run the ingest pipeline over the feed of ``folder`` into a fresh working folder."""
    pipeline = FeedIngest(spark, fresh_path(spark, name), quarantine=quarantine)
    pipeline.run(source_path(folder))
    return pipeline


def ingest_report_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every feed record once, repeated deliveries dropped, values unchanged."""
    return run_ingest(spark, folder, "feed_ingest").staged().select("feed_id", "received_at", *REPORT_COLUMNS)


def stream_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records that can never become clean rows, diverted while the stream runs."""
    pipeline = run_ingest(spark, folder, "feed_quarantine", quarantine=True)
    return pipeline.table("quarantine").select("feed_id", "received_at", "date", "reason")


def stream_clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table maintained from the feed; late records fill earlier rows."""
    return run_cleaner(spark, folder, "feed_clean").clean_table()


def stream_country_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Layoffs per country over the cleaned feed, kept current."""
    return run_cleaner(spark, folder, "feed_country_totals", ["country_totals"]).table("country_totals")


def stream_company_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Layoffs per company over the cleaned feed, kept current: the streaming form of the company ranking."""
    return run_cleaner(spark, folder, "feed_company_totals", ["company_totals"]).table("company_totals")


def stream_industry_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Layoffs per industry over the cleaned feed, kept current."""
    return run_cleaner(spark, folder, "feed_industry_totals", ["industry_totals"]).table("industry_totals")


def stream_monthly_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Running monthly layoff total over the cleaned feed, kept current."""
    pipeline = run_cleaner(spark, folder, "feed_monthly_running_total", ["monthly_running_total"])
    return pipeline.table("monthly_running_total")


def stream_top_companies_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly top-three company ranking over the cleaned feed, kept current."""
    pipeline = run_cleaner(spark, folder, "feed_top_companies_per_year", ["top_companies_per_year"])
    return pipeline.table("top_companies_per_year").select("company", "years", "total_laid_off", "ranking")


def stream_refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The six dashboard panels over the cleaned, typed feed, kept current."""
    return run_cleaner(spark, folder, "feed_dashboard", ["dashboard"]).table("dashboard")


def stream_rejected_rows_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records that cleaning drops, per reason and event month, kept current."""
    pipeline = FeedRejections(spark, fresh_path(spark, "feed_rejections"))
    pipeline.run(source_path(folder))
    return pipeline.counts()


_FEED_RECORDS_SQL = (
    "SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, "
    "funds_raised_millions FROM (SELECT DISTINCT ON (feed_id) * FROM report_feed)"
)

INGEST_REPORT_FEED_SQL = (
    "SELECT DISTINCT ON (feed_id) feed_id, received_at, company, location, industry, total_laid_off, "
    "percentage_laid_off, date, stage, country, funds_raised_millions FROM report_feed"
)
STREAM_CLEAN_FEED_SQL = with_clean_steps("SELECT * FROM clean", source=_FEED_RECORDS_SQL)
STREAM_COUNTRY_TOTALS_SQL = with_clean_steps(
    "SELECT country, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM clean GROUP BY 1",
    source=_FEED_RECORDS_SQL,
)
STREAM_COMPANY_TOTALS_SQL = with_clean_steps(
    "SELECT company, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM clean GROUP BY 1",
    source=_FEED_RECORDS_SQL,
)
STREAM_INDUSTRY_TOTALS_SQL = with_clean_steps(
    "SELECT industry, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM clean GROUP BY 1",
    source=_FEED_RECORDS_SQL,
)
STREAM_MONTHLY_RUNNING_TOTAL_SQL = with_clean_steps(
    """, monthly AS (
  SELECT strftime(date, '%Y-%m') AS dates, SUM(total_laid_off) AS total FROM clean GROUP BY 1
)
SELECT dates, CAST(SUM(total) OVER (ORDER BY dates) AS BIGINT) AS rolling_total_layoffs FROM monthly""",
    source=_FEED_RECORDS_SQL,
)
STREAM_TOP_COMPANIES_PER_YEAR_SQL = with_clean_steps(
    """, company_year AS (
  SELECT company, CAST(year(date) AS INTEGER) AS years, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off
  FROM clean GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY years ORDER BY total_laid_off DESC) AS INTEGER) AS ranking
  FROM company_year
)
SELECT company, years, total_laid_off, ranking FROM ranked WHERE ranking <= 3 AND years IS NOT NULL""",
    source=_FEED_RECORDS_SQL,
)
STREAM_FEED_QUARANTINE_SQL = """
WITH records AS (SELECT DISTINCT ON (feed_id) * FROM report_feed),
checked AS (
  SELECT feed_id, received_at, date,
         date IS NOT NULL AND NOT (regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                                   AND try_strptime(date, '%m/%d/%Y') IS NOT NULL) AS bad_date,
         total_laid_off IS NULL AND percentage_laid_off IS NULL AS no_measures
  FROM records
)
SELECT feed_id, received_at, date, CASE WHEN bad_date THEN 'bad_date' ELSE 'no_measures' END AS reason
FROM checked WHERE bad_date OR no_measures
"""
STREAM_REFRESH_DASHBOARD_SQL = with_clean_steps(
    """, layoff_extract AS (
  SELECT company, location, industry, CAST(total_laid_off AS BIGINT) AS total_laid_off,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(percentage_laid_off,
           '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0)
           AS percentage_laid_off,
         date, stage, country, CAST(funds_raised_millions AS BIGINT) AS funds_raised_millions
  FROM clean
)
"""
    + REFRESH_DASHBOARD_SQL,
    source=_FEED_RECORDS_SQL,
)

STREAM_REJECTED_ROWS_BY_REASON_SQL = """
WITH records AS (
  SELECT DISTINCT ON (feed_id) * REPLACE (NULLIF(industry, '') AS industry, rtrim(country, '.') AS country) FROM report_feed
),
donors AS (SELECT DISTINCT company AS donor FROM records WHERE company IS NOT NULL AND industry IS NOT NULL),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS event_date
  FROM records LEFT JOIN donors ON company = donor
)
SELECT CASE WHEN total_laid_off IS NULL AND percentage_laid_off IS NULL THEN 'no_measures'
            WHEN date IS NOT NULL AND event_date IS NULL THEN 'bad_date' ELSE 'missing_value' END AS reason,
       strftime(event_date, '%Y-%m') AS event_month, COUNT(*) AS records
FROM typed
WHERE COALESCE(company, '') = '' OR COALESCE(location, '') = '' OR (industry IS NULL AND donor IS NULL)
   OR total_laid_off IS NULL OR COALESCE(percentage_laid_off, '') = '' OR event_date IS NULL
   OR COALESCE(stage, '') = '' OR COALESCE(country, '') = '' OR funds_raised_millions IS NULL
GROUP BY 1, 2
"""
