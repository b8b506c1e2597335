"""Batch jobs over the report feed: delivery lag and merging new reports.

The feed delivers each record at least once; repeated deliveries repeat the
whole row with the same ``feed_id``, so one row per ``feed_id`` is the set of
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions import month_key, parse_month_day_year
from tidyframe.operators import dedup
from tidyframe.plans import clean
from tidyframe.plans.clean import deduplicated
from tidyframe.schemas import RAW_SCHEMA, REPORT_COLUMNS
from tidyframe.sources.tables import read_feed, read_reports, write_snapshot
from tidyframe.workspace import fresh_path, path_exists

# A record arriving more than this many days after its event counts as late.
LATE_AFTER_DAYS = 30

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def feed_records(feed: DataFrame) -> DataFrame:
    """One row per delivered record (repeated deliveries removed)."""
    return dedup.deduplicate(feed, ["feed_id"])


def feed_lag_by_event_month(spark: SparkSession, folder: str) -> DataFrame:
    """How late records arrive per event month: count, worst lag in days and late records."""
    records = feed_records(read_feed(spark, folder).select("feed_id", "received_at", "date"))
    dated = records.select(
        parse_month_day_year("date").alias("event_date"), utc_date("received_at").alias("received_date")
    ).where(F.col("event_date").isNotNull())
    lag = F.datediff("received_date", "event_date")
    return dated.groupBy(month_key("event_date").alias("event_month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count(F.when(lag > LATE_AFTER_DAYS, F.lit(1))).alias("late_records"),
    )


def merge_if_absent(target_path: str, incoming: DataFrame) -> DataFrame:
    """Append to the Parquet table at ``target_path`` every distinct row of ``incoming`` it lacks.

    Rows compare on all report columns with NULL equal to NULL and '' apart
    from NULL.  Running it again with the same input appends nothing.  A table that does not
    exist yet is created, and takes one shuffle of ``incoming`` alone.
    Returns the table read back.
    """
    spark = incoming.sparkSession
    fresh = dedup.deduplicate(incoming.select(*REPORT_COLUMNS))
    if path_exists(spark, target_path):
        target = spark.read.schema(RAW_SCHEMA).parquet(target_path)
        fresh = dedup.delete_matching(fresh, target, REPORT_COLUMNS)
    fresh.write.mode("append").parquet(target_path)
    return spark.read.schema(RAW_SCHEMA).parquet(target_path)


def merge_feed_into_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed's records into a copy of the raw reports, each distinct report once.

    The target starts as the distinct raw reports, written to a fresh table;
    the feed is then merged in with an insert-if-absent.
    """
    target = fresh_path(spark, "layoffs_merged")
    write_snapshot(deduplicated(read_reports(spark, folder)), target)
    return merge_if_absent(target, read_feed(spark, folder))


def monthly_totals_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Layoffs per event month as they were known at the end of each month in which records arrived.

    A report counts from its first arrival on, or, if it came without an industry, from when its
    company had one.  So each report is cleaned once and gets the month from which it counts; the
    totals of a known month are sums over all months before.
    """
    received = month_key(utc_date("received_at")).alias("received_month")
    arrivals = read_feed(spark, folder).select(*REPORT_COLUMNS, received)
    # One value per calendar month reaches the driver.
    known_months = sorted(r[0] for r in arrivals.select("received_month").distinct().collect() if r[0])
    first = arrivals.groupBy(*REPORT_COLUMNS).agg(F.min("received_month").alias("since"))
    first = clean.blank_industry_nulled(first)
    donors = first.where(F.col("company").isNotNull() & F.col("industry").isNotNull()).groupBy("company")
    donors = donors.agg(F.min("industry").alias("donor"), F.min("since").alias("donor_since"))
    own = F.col("industry").isNotNull()
    filled = first.join(donors, "company", "left").withColumns(
        {
            "since": F.when(own, F.col("since")).otherwise(F.greatest("since", "donor_since")),
            "industry": F.coalesce("industry", "donor"),
        }
    )
    rows = clean.incomplete_dropped(clean.date_typed(clean.country_trimmed(clean.industry_mapped(filled))))
    total = F.sum("total_laid_off").alias("total_laid_off")
    changes = rows.groupBy("since", month_key("date").alias("dates")).agg(total)
    months = F.array(*map(F.lit, known_months)).cast("array<string>")
    later = F.explode(F.filter(months, lambda month: month >= F.col("since"))).alias("known_month")
    return changes.select(later, "dates", "total_laid_off").groupBy("known_month", "dates").agg(total)


FEED_LAG_BY_EVENT_MONTH_SQL = """
WITH records AS (SELECT DISTINCT ON (feed_id) feed_id, received_at, date FROM report_feed),
dated AS (
  SELECT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS event_date,
         CAST(timezone('UTC', received_at) AS DATE) AS received_date
  FROM records
  WHERE regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
)
SELECT strftime(event_date, '%Y-%m') AS event_month, COUNT(*) AS records,
       CAST(MAX(received_date - event_date) AS INTEGER) AS max_lag_days,
       COUNT(*) FILTER (WHERE received_date - event_date > 30) AS late_records
FROM dated GROUP BY 1
"""
MERGE_FEED_INTO_REPORTS_SQL = """
SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions
FROM layoff_reports
UNION
SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions
FROM report_feed
"""
# Cleans the whole feed once for each month, with the month as a part of every key.
MONTHLY_TOTALS_AS_KNOWN_SQL = """
WITH months AS (SELECT DISTINCT strftime(timezone('UTC', received_at), '%Y-%m') AS known_month FROM report_feed),
dedup AS (
  SELECT DISTINCT known_month, company, location, industry, total_laid_off, percentage_laid_off, date, stage, country,
         funds_raised_millions
  FROM months JOIN report_feed ON strftime(timezone('UTC', received_at), '%Y-%m') <= known_month
),
donors AS (
  SELECT known_month, company, MIN(industry) AS donor FROM dedup WHERE industry <> '' GROUP BY 1, 2
),
filled AS (
  SELECT d.*, COALESCE(NULLIF(d.industry, ''), donor) AS filled_industry,
         CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS event_date
  FROM dedup d LEFT JOIN donors USING (known_month, company)
)
SELECT known_month, strftime(event_date, '%Y-%m') AS dates, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off
FROM filled
WHERE company <> '' AND location <> '' AND filled_industry IS NOT NULL AND total_laid_off IS NOT NULL
  AND percentage_laid_off <> '' AND event_date IS NOT NULL AND stage <> '' AND rtrim(country, '.') <> ''
  AND funds_raised_millions IS NOT NULL
GROUP BY 1, 2
"""
