"""The stacked exploratory report equals the standalone analysis jobs, section by section."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.reference import as_bag
from tidyframe.plans import analysis, report


def _section(df, section, dim1=None, dim2=None, value=None, text=None, ranking=None):
    def as_col(c, dtype):
        if c is None:
            return F.lit(None).cast(dtype)
        return (F.col(c) if isinstance(c, str) else c).cast(dtype)

    return df.select(
        F.lit(section).alias("section"),
        as_col(dim1, "string").alias("dim1"),
        as_col(dim2, "string").alias("dim2"),
        as_col(value, "bigint").alias("value"),
        as_col(text, "string").alias("text"),
        as_col(ranking, "int").alias("ranking"),
    )


def _numbered(df, measure, label):
    order = Window.orderBy(F.col(measure).desc_nulls_last(), F.col(label).asc_nulls_first())
    return df.withColumn("pos", F.row_number().over(order))


def _standalone(spark, folder):
    """Each section computed by its own job, as a user would run them one by one."""
    extremes = analysis.percentage_range(spark, folder)
    parts = [
        _section(analysis.max_single_layoff(spark, folder), "max_single_layoff", value="max_total_laid_off"),
        _section(extremes, "percentage_range", dim1=F.lit("max"), text="max_percentage"),
        _section(extremes, "percentage_range", dim1=F.lit("min"), text="min_percentage"),
        _section(
            analysis.full_shutdowns(spark, folder),
            "full_shutdowns",
            dim1="company",
            dim2=F.date_format("date", "yyyy-MM-dd"),
            value="funds_raised_millions",
        ),
    ]
    for job, section, label in [
        (analysis.top_single_layoffs, "top_single_layoffs", "company"),
        (analysis.top_companies, "top_companies", "company"),
        (analysis.top_locations, "top_locations", "location"),
    ]:
        parts.append(
            _section(
                _numbered(job(spark, folder), "total_laid_off", label),
                section,
                dim1=label,
                value="total_laid_off",
                ranking="pos",
            )
        )
    for job, section, label in [
        (analysis.total_by_country, "total_by_country", "country"),
        (analysis.total_by_year, "total_by_year", "years"),
        (analysis.total_by_industry, "total_by_industry", "industry"),
        (analysis.total_by_stage, "total_by_stage", "stage"),
        (analysis.total_by_month, "total_by_month", "dates"),
    ]:
        parts.append(_section(job(spark, folder), section, dim1=label, value="total_laid_off"))
    parts.append(
        _section(
            analysis.top_companies_per_year(spark, folder),
            "top_companies_per_year",
            dim1="company",
            dim2="years",
            value="total_laid_off",
            ranking="ranking",
        )
    )
    parts.append(
        _section(
            analysis.running_monthly_total(spark, folder),
            "running_monthly_total",
            dim1="dates",
            value="rolling_total_layoffs",
        )
    )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    found = [os.path.join(base, "sf0.001")]
    for candidate in (os.path.join(base, "odd"), os.path.join(os.path.dirname(base.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            found.append(candidate)
            break
    return found


@pytest.mark.parametrize("folder", _folders(), ids=lambda f: os.path.basename(f))
def test_report_equals_standalone_jobs(spark, folder):
    got = as_bag(report.exploratory_report(spark, folder).collect())
    want = as_bag(_standalone(spark, folder).collect())
    assert got == want


def test_report_reads_the_clean_table_few_times(spark, small_folder):
    df = report.exploratory_report(spark, small_folder)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The extremes, the full shutdowns and the raw top events; grouped totals come from a checkpoint.
    assert plan.count("FileScan parquet") == 3
