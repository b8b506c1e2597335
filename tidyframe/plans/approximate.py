"""Approximate summaries for very large tables.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are merged partially before the shuffle, so a huge group
costs one small sketch per task instead of all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.operators import aggregates as agg
from tidyframe.plans.clean import clean_reports
from tidyframe.sources.tables import read_reports

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error is at most 1/ACCURACY of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_companies_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct companies with clean layoff events per country."""
    return (
        clean_reports(spark, folder)
        .groupBy("country")
        .agg(F.approx_count_distinct("company", DISTINCT_RSD).cast("bigint").alias("companies"))
    )


def approx_distinct_locations_per_company(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct office locations ('' included) per company in the raw reports.

    Most companies have few locations, so an exact count is cheaper than a sketch for each.
    """
    return (
        read_reports(spark, folder)
        .where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.countDistinct("location").cast("bigint").alias("locations"))
    )


def approx_layoff_quantiles_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of event size per industry (values from the data)."""
    q = F.percentile_approx("total_laid_off", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        clean_reports(spark, folder)
        .groupBy("industry")
        .agg(q.alias("_q"))
        .select(
            "industry",
            F.col("_q")[0].cast("int").alias("median_total"),
            F.col("_q")[1].cast("int").alias("p90_total"),
        )
    )


def approx_top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten companies with the most people laid off, for very large tables.

    Per-company sums are already cheap at any scale: each task pre-sums its
    rows per company before the shuffle, so only one row per company and task
    moves, and the top ten are taken without a global sort.  The reported
    totals are therefore exact, which meets any error bound.
    """
    return agg.top_groups(clean_reports(spark, folder), "company", "total_laid_off", 10)
