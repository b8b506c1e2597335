"""Audits of the cleaning job: what each step sees, changes and drops.

These jobs show the state of the reports just before or after a cleaning
step, so a run can be checked and its decisions explained: which rows are
copies, which industries get filled and from how many candidates, which
dates do not parse and which rows the last step rejects, and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions import parse_month_day_year, strip_trailing, year_of
from tidyframe.operators import cleaning, dedup
from tidyframe.plans.clean import (
    STEPS,
    blank_industry_nulled,
    clean_reports,
    date_typed,
    deduplicated,
    industry_filled,
    industry_mapped,
    run_steps,
    with_clean_steps,
)
from tidyframe.schemas import CANDIDATE_KEY_COLUMNS, REPORT_COLUMNS, REQUIRED_TEXT_COLUMNS
from tidyframe.sources.tables import read_aliases, read_reports, write_snapshot
from tidyframe.workspace import fresh_path


def number_candidate_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Number raw rows within groups of equal company, industry, total and date."""
    return dedup.number_copies(read_reports(spark, folder), CANDIDATE_KEY_COLUMNS)


def find_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The surplus raw copies: a value occurring n times gives rows numbered 2 to n."""
    return dedup.find_duplicates(read_reports(spark, folder), REPORT_COLUMNS)


def deduplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct raw report value."""
    return deduplicated(read_reports(spark, folder))


def rows_missing_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated reports whose industry is NULL or '', before any fill."""
    return cleaning.missing_rows(deduplicated(read_reports(spark, folder)), "industry")


def rows_null_total(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised reports without a layoff count, before incomplete rows are dropped."""
    return cleaning.null_rows(run_steps(read_reports(spark, folder), 6), "total_laid_off")


def fill_industry_from_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated reports with each missing industry filled from the same company."""
    return run_steps(read_reports(spark, folder), 3)


def drop_unmeasured_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised reports minus those with neither a count nor a percentage."""
    standardized = run_steps(read_reports(spark, folder), 6)
    return cleaning.drop_if_all_null(standardized, ["total_laid_off", "percentage_laid_off"])


def canonicalize_industry_by_alias_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports with variant industry spellings mapped through the alias table."""
    return cleaning.canonicalize_by_table(read_reports(spark, folder), "industry", read_aliases(spark, folder))


def distinct_industries_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct industry labels before and after blank handling, fill and mapping."""
    deduped = deduplicated(read_reports(spark, folder))
    before = deduped.select(F.lit("before").alias("phase"), "industry").distinct()
    after = run_steps(deduped, 4).select(F.lit("after").alias("phase"), "industry").distinct()
    return before.unionByName(after)


def distinct_countries_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct country labels before and after trailing dots are removed."""
    deduped = deduplicated(read_reports(spark, folder))
    before = deduped.select(F.lit("before").alias("phase"), "country").distinct()
    after = deduped.select(F.lit("after").alias("phase"), strip_trailing("country", ".").alias("country")).distinct()
    return before.unionByName(after)


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated reports whose date text is present but not a valid month/day/year date."""
    deduped = deduplicated(read_reports(spark, folder))
    return deduped.where(F.col("date").isNotNull() & parse_month_day_year("date").isNull())


def companies_with_conflicting_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose deduplicated reports carry two or more industries (ambiguous donors)."""
    nulled = blank_industry_nulled(deduplicated(read_reports(spark, folder)))
    return (
        nulled.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.countDistinct("industry").alias("industries"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("industries") >= 2)
    )


def industry_fill_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reports whose missing industry gets filled, with the number of candidate donors."""
    nulled = blank_industry_nulled(deduplicated(read_reports(spark, folder)))
    donors = (
        nulled.where(F.col("company").isNotNull() & F.col("industry").isNotNull())
        .groupBy(F.col("company").alias("_tf_donor_company"))
        .agg(F.countDistinct("industry").alias("donor_count"))
    )
    needing = nulled.where(F.col("industry").isNull() & F.col("company").isNotNull())
    return needing.join(donors, F.col("company") == F.col("_tf_donor_company"), "inner").select(
        "company", "location", "total_laid_off", "date", "donor_count"
    )


def cleaning_impact_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Raw against clean layoff totals per year, and what cleaning removed.

    Raw rows count only when their date parses; repeats count.  Both sides
    are reduced to one row per year and combined by a union and an
    aggregate, so no join is needed.
    """
    raw = read_reports(spark, folder)
    raw_years = raw.select(
        year_of(parse_month_day_year("date")).alias("years"),
        F.col("total_laid_off").cast("bigint").alias("raw"),
        F.lit(None).cast("bigint").alias("clean"),
    ).where(F.col("years").isNotNull())
    clean_years = clean_reports(spark, folder).select(
        year_of("date").alias("years"),
        F.lit(None).cast("bigint").alias("raw"),
        F.col("total_laid_off").cast("bigint").alias("clean"),
    )
    totals = raw_years.unionByName(clean_years).groupBy("years").agg(
        F.coalesce(F.sum("raw"), F.lit(0)).cast("bigint").alias("raw_total"),
        F.coalesce(F.sum("clean"), F.lit(0)).cast("bigint").alias("clean_total"),
    )
    return totals.withColumn("removed", (F.col("raw_total") - F.col("clean_total")).cast("bigint"))


def cleaning_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and NULL-industry count after each cleaning step, in one pass.

    The industry is traced through steps 1 to 4 in side columns; steps 5
    and 6 keep every row and do not touch the industry, and step 7's filter
    becomes a flag.  A single aggregate over raw and the traced rows gives
    every count.
    """
    raw = read_reports(spark, folder)
    traced = blank_industry_nulled(deduplicated(raw).withColumn("_tf_ind1", F.col("industry")))
    traced = industry_mapped(industry_filled(traced.withColumn("_tf_ind2", F.col("industry"))).withColumn(
        "_tf_ind3", F.col("industry")
    ))
    standardized = date_typed(cleaning.strip_trailing_chars(traced, "country", "."))
    complete = ~F.coalesce(cleaning.incomplete_condition(REPORT_COLUMNS, REQUIRED_TEXT_COLUMNS), F.lit(False))
    rows = raw.select(
        F.lit(0).alias("_tf_src"),
        F.col("industry").isNull().alias("n0"),
        F.lit(False).alias("n1"),
        F.lit(False).alias("n2"),
        F.lit(False).alias("n3"),
        F.lit(False).alias("n4"),
        F.lit(False).alias("kept"),
        F.lit(False).alias("n7"),
    ).unionByName(
        standardized.select(
            F.lit(1).alias("_tf_src"),
            F.lit(False).alias("n0"),
            F.col("_tf_ind1").isNull().alias("n1"),
            F.col("_tf_ind2").isNull().alias("n2"),
            F.col("_tf_ind3").isNull().alias("n3"),
            F.col("industry").isNull().alias("n4"),
            complete.alias("kept"),
            (complete & F.col("industry").isNull()).alias("n7"),
        )
    )

    def count_if(c):
        return F.sum(F.col(c).cast("bigint"))

    totals = rows.agg(
        F.sum((F.col("_tf_src") == 0).cast("bigint")).alias("raw_rows"),
        F.sum((F.col("_tf_src") == 1).cast("bigint")).alias("dedup_rows"),
        *[count_if(c).alias(c) for c in ["n0", "n1", "n2", "n3", "n4", "kept", "n7"]],
    )
    names = {number: name for number, name, _ in STEPS}
    per_step = [
        (0, "raw", "raw_rows", "n0"),
        (1, names[1], "dedup_rows", "n1"),
        (2, names[2], "dedup_rows", "n2"),
        (3, names[3], "dedup_rows", "n3"),
        (4, names[4], "dedup_rows", "n4"),
        (5, names[5], "dedup_rows", "n4"),
        (6, names[6], "dedup_rows", "n4"),
        (7, names[7], "kept", "n7"),
    ]
    stack = ", ".join(f"{step}, '{name}', {rows_col}, {null_col}" for step, name, rows_col, null_col in per_step)
    return totals.selectExpr(f"stack({len(per_step)}, {stack}) AS (step, step_name, rows, null_industry)").select(
        F.col("step").cast("int"),
        "step_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("null_industry"), F.lit(0)).cast("bigint").alias("null_industry"),
    )


def rejected_reports(raw: DataFrame) -> DataFrame:
    """The deduplicated reports the last cleaning step drops, each with its first failed rule (lazy).

    ``no_measures``: neither a count nor a percentage; else ``bad_date``: a
    date text that does not parse; else ``missing_value``.
    """
    before_dates = run_steps(raw, 5).withColumn("_tf_date_text", F.col("date"))
    standardized = date_typed(before_dates)
    dropped = standardized.where(cleaning.incomplete_condition(REPORT_COLUMNS, REQUIRED_TEXT_COLUMNS))
    reason = (
        F.when(F.col("total_laid_off").isNull() & F.col("percentage_laid_off").isNull(), F.lit("no_measures"))
        .when(F.col("_tf_date_text").isNotNull() & F.col("date").isNull(), F.lit("bad_date"))
        .otherwise(F.lit("missing_value"))
    )
    return dropped.select(*REPORT_COLUMNS, reason.alias("reason"))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected reports with their reasons, written to a quarantine table and read back."""
    return write_snapshot(rejected_reports(read_reports(spark, folder)), fresh_path(spark, "layoffs_rejected"))


def rejected_rows_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected reports counted per reason and event year, to track the data quality of each delivery.

    ``years`` is NULL where the date is missing or does not parse.  ``rows``
    counts the rejected reports and ``total_laid_off`` sums the layoff counts
    they carry (NULL when none of them has one), the people the clean table
    does not see.  Grouping has a partial aggregate in every task, so the few
    reason and year groups never gather their rows in one place.
    """
    rejected = rejected_reports(read_reports(spark, folder))
    return rejected.groupBy("reason", year_of("date").alias("years")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_laid_off").cast("bigint").alias("total_laid_off")
    )


_DEDUP_SQL = (
    "SELECT DISTINCT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, "
    "funds_raised_millions FROM layoff_reports"
)

NUMBER_CANDIDATE_DUPLICATES_SQL = (
    "SELECT company, industry, total_laid_off, date, CAST(ROW_NUMBER() OVER (PARTITION BY company, industry, "
    "total_laid_off, date) AS INTEGER) AS row_num FROM layoff_reports"
)
FIND_DUPLICATES_SQL = """
SELECT * FROM (
  SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country,
         funds_raised_millions,
         CAST(ROW_NUMBER() OVER (PARTITION BY company, location, industry, total_laid_off, percentage_laid_off,
                                 date, stage, country, funds_raised_millions) AS INTEGER) AS row_num
  FROM layoff_reports
) numbered WHERE row_num > 1
"""
DEDUPLICATE_REPORTS_SQL = _DEDUP_SQL
ROWS_MISSING_INDUSTRY_SQL = with_clean_steps(
    "SELECT * FROM dedup WHERE industry IS NULL OR industry = '' ORDER BY industry NULLS FIRST"
)
ROWS_NULL_TOTAL_SQL = with_clean_steps("SELECT * FROM standardized WHERE total_laid_off IS NULL")
FILL_INDUSTRY_FROM_PEERS_SQL = with_clean_steps("SELECT * FROM filled")
DROP_UNMEASURED_ROWS_SQL = with_clean_steps(
    "SELECT * FROM standardized WHERE NOT (total_laid_off IS NULL AND percentage_laid_off IS NULL)"
)
CANONICALIZE_INDUSTRY_BY_ALIAS_TABLE_SQL = """
SELECT r.company, r.location, COALESCE(a.canonical, r.industry) AS industry, r.total_laid_off,
       r.percentage_laid_off, r.date, r.stage, r.country, r.funds_raised_millions
FROM layoff_reports r LEFT JOIN industry_aliases a ON r.industry = a.alias
"""
DISTINCT_INDUSTRIES_AUDIT_SQL = with_clean_steps(
    "SELECT DISTINCT 'before' AS phase, industry FROM dedup "
    "UNION ALL SELECT DISTINCT 'after' AS phase, industry FROM mapped"
)
DISTINCT_COUNTRIES_AUDIT_SQL = with_clean_steps(
    "SELECT DISTINCT 'before' AS phase, country FROM dedup "
    "UNION ALL SELECT DISTINCT 'after' AS phase, rtrim(country, '.') AS country FROM dedup"
)
UNPARSEABLE_DATES_SQL = with_clean_steps(
    "SELECT * FROM dedup WHERE date IS NOT NULL AND NOT (regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "AND try_strptime(date, '%m/%d/%Y') IS NOT NULL)"
)
COMPANIES_WITH_CONFLICTING_INDUSTRIES_SQL = with_clean_steps(
    "SELECT company, COUNT(DISTINCT industry) AS industries, COUNT(*) AS rows FROM nulled "
    "WHERE company IS NOT NULL GROUP BY company HAVING COUNT(DISTINCT industry) >= 2"
)
INDUSTRY_FILL_AUDIT_SQL = with_clean_steps(
    """, donor_counts AS (
  SELECT company, COUNT(DISTINCT industry) AS donor_count FROM nulled
  WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY company
)
SELECT n.company, n.location, n.total_laid_off, n.date, d.donor_count
FROM nulled n JOIN donor_counts d ON n.company = d.company
WHERE n.industry IS NULL"""
)
CLEANING_IMPACT_BY_YEAR_SQL = with_clean_steps(
    """, raw_years AS (
  SELECT CAST(year(CAST(try_strptime(date, '%m/%d/%Y') AS DATE)) AS INTEGER) AS years,
         SUM(total_laid_off) AS total
  FROM layoff_reports WHERE regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
  GROUP BY 1
), clean_years AS (
  SELECT CAST(year(date) AS INTEGER) AS years, SUM(total_laid_off) AS total FROM clean GROUP BY 1
)
SELECT COALESCE(r.years, c.years) AS years,
       CAST(COALESCE(r.total, 0) AS BIGINT) AS raw_total,
       CAST(COALESCE(c.total, 0) AS BIGINT) AS clean_total,
       CAST(COALESCE(r.total, 0) - COALESCE(c.total, 0) AS BIGINT) AS removed
FROM raw_years r FULL OUTER JOIN clean_years c ON r.years = c.years"""
)
CLEANING_STEP_COUNTS_SQL = with_clean_steps(
    """
SELECT 0 AS step, 'raw' AS step_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE industry IS NULL) AS null_industry
FROM layoff_reports
UNION ALL SELECT 1, 'deduplicated', COUNT(*), COUNT(*) FILTER (WHERE industry IS NULL) FROM dedup
UNION ALL SELECT 2, 'blank_industry_nulled', COUNT(*), COUNT(*) FILTER (WHERE industry IS NULL) FROM nulled
UNION ALL SELECT 3, 'industry_filled', COUNT(*), COUNT(*) FILTER (WHERE industry IS NULL) FROM filled
UNION ALL SELECT 4, 'industry_mapped', COUNT(*), COUNT(*) FILTER (WHERE industry IS NULL) FROM mapped
UNION ALL SELECT 5, 'country_trimmed', COUNT(*), COUNT(*) FILTER (WHERE industry IS NULL) FROM mapped
UNION ALL SELECT 6, 'date_typed', COUNT(*), COUNT(*) FILTER (WHERE industry IS NULL) FROM standardized
UNION ALL SELECT 7, 'incomplete_dropped', COUNT(*), COUNT(*) FILTER (WHERE industry IS NULL) FROM clean"""
)
REJECTED_ROWS_SQL = with_clean_steps(
    """, typed AS (
  SELECT company, location, industry, total_laid_off, percentage_laid_off, date AS date_text,
         CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS date,
         stage, rtrim(country, '.') AS country, funds_raised_millions
  FROM mapped
)
SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country,
       funds_raised_millions,
       CASE WHEN total_laid_off IS NULL AND percentage_laid_off IS NULL THEN 'no_measures'
            WHEN date_text IS NOT NULL AND date IS NULL THEN 'bad_date'
            ELSE 'missing_value' END AS reason
FROM typed
WHERE company IS NULL OR company = '' OR location IS NULL OR location = ''
   OR industry IS NULL OR industry = '' OR total_laid_off IS NULL
   OR percentage_laid_off IS NULL OR percentage_laid_off = '' OR date IS NULL
   OR stage IS NULL OR stage = '' OR country IS NULL OR country = ''
   OR funds_raised_millions IS NULL"""
)
REJECTED_ROWS_BY_REASON_SQL = (
    "SELECT reason, CAST(year(date) AS INTEGER) AS years, COUNT(*) AS rows, "
    "CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM ("
    + REJECTED_ROWS_SQL
    + ") rejected GROUP BY 1, 2"
)
