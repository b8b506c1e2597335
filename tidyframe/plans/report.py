"""The whole exploratory script as one long report table.

Every analysis of the exploratory script (extremes, full shutdowns, top
events, totals by dimension, the yearly company ranking, monthly totals and
the running total) becomes a set of rows ``(section, dim1, dim2, value, text,
ranking)`` in one table, so a run can be stored, diffed and charted as a
whole.  ``value`` holds counts and sums, ``text`` holds values that are text
in the clean table (the percentage extremes), and ``ranking`` the position or
dense rank where a section ranks.

The clean table is scanned three times, not once per section: every grouped
total (by country, year, industry, stage, month, company, location and
company-year) comes from one scan whose rows are tagged with each grouping
they feed and summed in one aggregate, partial in every task before a
single shuffle; that table of grouped rows, whose size follows the number of
groups and not of reports, is checkpointed, and the rankings and the running
total are computed over it.  The extremes are one global aggregate, and the full
shutdowns one filtered scan.  Only the five largest single events read the
raw reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyframe.functions import month_key, year_of
from tidyframe.operators import aggregates as agg
from tidyframe.plans import analysis
from tidyframe.plans.clean import clean_reports
from tidyframe.workspace import shared_root

_COLUMNS = ["section", "dim1", "dim2", "value", "text", "ranking"]

# Groupings summed in the one aggregate: name -> (first key, second key or None).
GROUPINGS = {
    "total_by_country": ("country", None),
    "total_by_year": ("years", None),
    "total_by_industry": ("industry", None),
    "total_by_stage": ("stage", None),
    "total_by_month": ("dates", None),
    "by_company": ("company", None),
    "by_location": ("location", None),
    "by_company_year": ("company", "years"),
}


def _rows(df: DataFrame, section: str, dim1=None, dim2=None, value=None, text=None, ranking=None) -> DataFrame:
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


def _positions(df: DataFrame, measure: str, label: str) -> DataFrame:
    """Number the rows of a short top-k list 1..k in list order."""
    w = Window.orderBy(F.col(measure).desc_nulls_last(), F.col(label).asc_nulls_first())
    return df.withColumn("_tf_pos", F.row_number().over(w))


def grouped_totals(clean: DataFrame) -> DataFrame:
    """People laid off per group of every grouping in ``GROUPINGS``: (grouping, dim1, dim2, value).

    Each clean row is tagged once per grouping and the tagged rows are summed
    by one aggregate, so the table is read once for all of them.
    """
    keyed = clean.select(
        "company",
        "location",
        "industry",
        "stage",
        "country",
        year_of("date").cast("string").alias("years"),
        month_key("date").alias("dates"),
        "total_laid_off",
    )
    tags = F.array(
        *[
            F.struct(
                F.lit(name).alias("grouping"),
                F.col(first).alias("dim1"),
                (F.col(second) if second else F.lit(None).cast("string")).alias("dim2"),
            )
            for name, (first, second) in GROUPINGS.items()
        ]
    )
    tagged = keyed.select(F.explode(tags).alias("tag"), "total_laid_off")
    return tagged.groupBy("tag.grouping", "tag.dim1", "tag.dim2").agg(
        F.sum("total_laid_off").cast("bigint").alias("value")
    )


def _grouping(totals: DataFrame, name: str) -> DataFrame:
    return totals.where(F.col("grouping") == F.lit(name)).drop("grouping")


def _top(totals: DataFrame, name: str, k: int) -> DataFrame:
    """The ``k`` largest groups of one grouping, numbered 1..k (ties broken by label)."""
    rows = _grouping(totals, name)
    top = rows.orderBy(F.col("value").desc_nulls_last(), F.col("dim1").asc_nulls_first()).limit(k)
    return _positions(top, "value", "dim1")


def _extremes(clean: DataFrame) -> DataFrame:
    """The largest event and the text extremes of the percentage, three rows from one aggregate."""
    found = clean.agg(
        F.max("total_laid_off").alias("max_total_laid_off"),
        F.max("percentage_laid_off").alias("max_percentage"),
        F.min("percentage_laid_off").alias("min_percentage"),
    )
    none = F.lit(None).cast("string")

    def row(section: str, dim1, value, text):
        return F.struct(
            F.lit(section).alias("section"),
            dim1.alias("dim1"),
            none.alias("dim2"),
            value.cast("bigint").alias("value"),
            text.alias("text"),
            F.lit(None).cast("int").alias("ranking"),
        )

    rows = F.array(
        row("max_single_layoff", none, F.col("max_total_laid_off"), none),
        row("percentage_range", F.lit("max"), F.lit(None), F.col("max_percentage")),
        row("percentage_range", F.lit("min"), F.lit(None), F.col("min_percentage")),
    )
    return found.select(F.explode(rows).alias("r")).select("r.*")


def exploratory_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run every exploratory analysis over the clean table and stack the results."""
    clean = clean_reports(spark, folder)
    # Every section below filters this small table; written once to the shared
    # checkpoint folder, it is not recomputed per section (a filter on the
    # grouping would otherwise be pushed into a scan of its own).
    shared_root(spark)
    totals = grouped_totals(clean).checkpoint()
    monthly = _grouping(totals, "total_by_month").select(F.col("dim1").alias("dates"), "value")
    company_years = _grouping(totals, "by_company_year").where(F.col("dim2").isNotNull())
    parts = [
        _extremes(clean),
        _rows(
            analysis.full_shutdowns(spark, folder),
            "full_shutdowns",
            dim1="company",
            dim2=F.date_format("date", "yyyy-MM-dd"),
            value="funds_raised_millions",
        ),
        _rows(
            _positions(analysis.top_single_layoffs(spark, folder), "total_laid_off", "company"),
            "top_single_layoffs",
            dim1="company",
            value="total_laid_off",
            ranking="_tf_pos",
        ),
        _rows(
            _top(totals, "by_company", analysis.TOP_COMPANIES),
            "top_companies",
            dim1="dim1",
            value="value",
            ranking="_tf_pos",
        ),
        _rows(
            _top(totals, "by_location", analysis.TOP_LOCATIONS),
            "top_locations",
            dim1="dim1",
            value="value",
            ranking="_tf_pos",
        ),
        *[
            _rows(_grouping(totals, name), name, dim1="dim1", value="value")
            for name in ("total_by_country", "total_by_year", "total_by_industry", "total_by_stage", "total_by_month")
        ],
        _rows(
            agg.top_ranks(company_years, ["dim2"], "value", analysis.TOP_RANKS),
            "top_companies_per_year",
            dim1="dim1",
            dim2="dim2",
            value="value",
            ranking="ranking",
        ),
        _rows(
            agg.running_total(monthly, "dates", "value", "rolling_total_layoffs"),
            "running_monthly_total",
            dim1="dates",
            value="rolling_total_layoffs",
        ),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select(*_COLUMNS)
