"""Follow clean rows back to the deliveries they came from, and take faulty deliveries out again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions import month_key
from tidyframe.operators import dedup
from tidyframe.plans import clean
from tidyframe.plans.clean import with_clean_steps
from tidyframe.plans.feed import feed_records, utc_date
from tidyframe.plans.ledger import CleanLedger
from tidyframe.schemas import REPORT_COLUMNS
from tidyframe.sources.store import TableStore
from tidyframe.sources.tables import read_feed
from tidyframe.workspace import fresh_path

# The month (UTC) whose deliveries turned out to be faulty.
FAULTY_MONTH = "2022-11"


def trace_clean_rows_to_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed records behind every clean row, and the record a filled industry came from.

    ``report_id`` is the smallest ``feed_id`` of all records with the same nine values, so it names
    the clean row; ``industry_feed_id`` is NULL if the report came with an industry.
    """
    records = feed_records(read_feed(spark, folder))
    reports = records.groupBy(*REPORT_COLUMNS).agg(F.min("feed_id").alias("report_id"))
    reports = clean.blank_industry_nulled(reports.select("*", F.struct(*REPORT_COLUMNS).alias("raw")))
    offers = reports.where(F.col("company").isNotNull() & F.col("industry").isNotNull()).groupBy("company")
    donors = offers.agg(F.min(F.struct("industry", "report_id")).alias("donor"))
    own = F.col("industry").isNotNull()
    filled = reports.join(donors, "company", "left").withColumns(
        {
            "industry_feed_id": F.when(~own, F.col("donor.report_id")),
            "industry": F.coalesce("industry", "donor.industry"),
        }
    )
    rows = clean.incomplete_dropped(clean.date_typed(clean.country_trimmed(clean.industry_mapped(filled))))
    shown = ["report_id", "company", "country", "date", "industry", "total_laid_off", "industry_feed_id"]
    rows = rows.select(*shown, *(F.col(f"raw.{c}").alias(f"_tf_{c}") for c in REPORT_COLUMNS))
    arrivals = records.select("feed_id", "source_file", "received_at", *(F.col(c).alias(f"_tf_r_{c}") for c in REPORT_COLUMNS))
    same = [F.col(f"_tf_{c}").eqNullSafe(F.col(f"_tf_r_{c}")) for c in REPORT_COLUMNS]
    return arrivals.join(rows, same).select("feed_id", "source_file", "received_at", *shown)


def withdraw_faulty_delivery(spark: SparkSession, folder: str, month: str = FAULTY_MONTH) -> DataFrame:
    """Clean the whole feed, then take the records received in ``month`` back out of the clean table.

    Reports that a record of another month repeats stay.  Rows filled with an industry that only
    withdrawn records gave get another one or go.  The feed itself is left as it is.
    """
    feed = read_feed(spark, folder)
    ledger = CleanLedger(TableStore(spark, fresh_path(spark, "feed_ledger")))
    ledger.take_in(feed)
    faulty = month_key(utc_date("received_at")) == month
    ledger.take_out(dedup.delete_matching(feed.where(faulty), feed.where(~faulty), REPORT_COLUMNS))
    return ledger.clean_rows()


TRACE_CLEAN_ROWS_TO_FEED_SQL = """
WITH records AS (SELECT DISTINCT ON (feed_id) * FROM report_feed),
reports AS (
  SELECT *, MIN(feed_id) OVER (PARTITION BY company, location, industry, total_laid_off, percentage_laid_off, date,
                               stage, country, funds_raised_millions) AS report_id
  FROM records
),
donors AS (
  SELECT company, MIN({'industry': industry, 'id': report_id}) AS donor FROM reports WHERE industry <> '' GROUP BY 1
),
filled AS (
  SELECT r.* REPLACE (rtrim(country, '.') AS country, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS date,
                      COALESCE(NULLIF(industry, ''), donor.industry) AS industry),
         CASE WHEN COALESCE(industry, '') = '' THEN donor.id END AS industry_feed_id
  FROM reports r LEFT JOIN donors d ON r.company = d.company
)
SELECT feed_id, source_file, received_at, report_id, company, country, date,
       CASE WHEN industry IN ('Crypto Currency', 'CryptoCurrency') THEN 'Crypto' ELSE industry END AS industry,
       total_laid_off, industry_feed_id
FROM filled
WHERE company <> '' AND location <> '' AND industry IS NOT NULL AND total_laid_off IS NOT NULL
  AND percentage_laid_off <> '' AND date IS NOT NULL AND stage <> '' AND country <> '' AND funds_raised_millions IS NOT NULL
"""
WITHDRAW_FAULTY_DELIVERY_SQL = with_clean_steps(
    "SELECT * FROM clean",
    source="SELECT * FROM report_feed WHERE strftime(timezone('UTC', received_at), '%Y-%m') <> '2022-11'",
)
