"""Check the dashboard's extract against the reports it was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions import year_of
from tidyframe.plans.clean import clean_reports, with_clean_steps
from tidyframe.schemas import EXTRACT_SCHEMA
from tidyframe.sources.extract import EXTRACT_FROM_CLEAN_SQL, to_extract
from tidyframe.sources.tables import read_extract_table


def compare_extracts(published: DataFrame, current: DataFrame) -> DataFrame:
    """Rows, totals and shared rows of two extracts per country and year.

    Rows match if all columns but the industry are equal (filling it leaves a choice), and each
    at most once: a value found m times on one side and n times on the other gives min(m, n)
    matches.  Both sides are only counted per value, so no two rows are ever paired.
    """
    values = [c for c in EXTRACT_SCHEMA.fieldNames() if c != "industry"]
    sides = published.select(*values, F.lit(1).alias("published"), F.lit(0).alias("current")).unionByName(
        current.select(*values, F.lit(0).alias("published"), F.lit(1).alias("current"))
    )
    counted = sides.groupBy(*values).agg(F.sum("published").alias("published"), F.sum("current").alias("current"))

    def total(side: str):
        return F.coalesce(F.sum(F.col(side) * F.col("total_laid_off")), F.lit(0)).cast("bigint")

    return counted.groupBy("country", year_of("date").alias("years")).agg(
        F.sum("published").alias("extract_rows"),
        F.sum("current").alias("clean_rows"),
        total("published").alias("extract_total"),
        total("current").alias("clean_total"),
        F.sum(F.least("published", "current")).alias("matching_rows"),
    )


def reconcile_extract_with_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Where the dashboard's extract and the clean reports disagree: rows, totals and matches per country and year."""
    return compare_extracts(read_extract_table(spark, folder), to_extract(clean_reports(spark, folder)))


RECONCILE_EXTRACT_WITH_REPORTS_SQL = with_clean_steps(
    f""", current_extract AS ({EXTRACT_FROM_CLEAN_SQL}),
published AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY company, location, total_laid_off, percentage_laid_off, date, stage,
                               country, funds_raised_millions) AS copy FROM layoff_extract
),
made AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY company, location, total_laid_off, percentage_laid_off, date, stage,
                               country, funds_raised_millions) AS copy FROM current_extract
),
shared AS (
  SELECT p.country, year(p.date) AS years, COUNT(*) AS n
  FROM published p JOIN made m USING (company, location, total_laid_off, percentage_laid_off, date, stage, country,
                                      funds_raised_millions, copy)
  GROUP BY 1, 2
),
e AS (SELECT country, year(date) AS years, COUNT(*) AS n, SUM(total_laid_off) AS t FROM layoff_extract GROUP BY 1, 2),
c AS (SELECT country, year(date) AS years, COUNT(*) AS n, SUM(total_laid_off) AS t FROM current_extract GROUP BY 1, 2)
SELECT country, CAST(years AS INTEGER) AS years, COALESCE(e.n, 0) AS extract_rows, COALESCE(c.n, 0) AS clean_rows,
       CAST(COALESCE(e.t, 0) AS BIGINT) AS extract_total, CAST(COALESCE(c.t, 0) AS BIGINT) AS clean_total,
       COALESCE(shared.n, 0) AS matching_rows
FROM e FULL JOIN c USING (country, years) LEFT JOIN shared USING (country, years)"""
)
