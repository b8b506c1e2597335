"""Dashboard panels computed from the typed extract.

The dashboard shows six panels: layoffs in one country by industry and
company, layoffs in seven selected countries, money raised per funding stage,
layoffs per year, the sum of layoff percentages per country on a map, and
layoffs per industry.  Each panel is the table behind the chart: a filter by
exact text membership followed by a grouped sum.  ``refresh_dashboard``
computes all six in one scan and one shuffle.

Two panel measures are odd on purpose and kept: the stage panel adds a
company's funding once per layoff event, and the map panel adds fractions,
so its value is not a rate and can exceed 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions import year_of, year_start
from tidyframe.operators import aggregates as agg
from tidyframe.sources.tables import read_extract_table

# Country of the drill-down panel.
DRILLDOWN_COUNTRY = "Indonesia"
# Countries of the country panel.
SELECTED_COUNTRIES = ["China", "Hong Kong", "India", "Indonesia", "Malaysia", "Singapore", "Thailand"]
# Funding stages of the stage panel.
FUNDING_STAGES = [
    "Acquired",
    "Post-IPO",
    "Private Equity",
    "Seed",
    "Series A",
    "Series B",
    "Series C",
    "Series D",
    "Series E",
    "Series F",
    "Series G",
    "Series H",
    "Series I",
    "Series J",
    "Subsidiary",
]
# Decimal type that sums fractions exactly, so the order of rows cannot change a total.
EXACT_FRACTION = "decimal(38,18)"
# From these sizes on, a (mistyped) fraction is summed by its whole and broken part, or as a plain double.
_LARGE, _HUGE = 1e12, 1e27
# The sums that make up a total of fractions, by name.
FRACTION_SUMS = {"share": EXACT_FRACTION, "whole_share": "decimal(38,0)", "huge_share": "double"}
# Decimal places kept for summed fractions.
FRACTION_PLACES = 6


def summarize(
    df: DataFrame,
    dims: Sequence,
    measure: str,
    include: dict[str, Sequence[str]] | None = None,
    alias: str | None = None,
) -> DataFrame:
    """Keep rows whose columns are in the ``include`` lists, then sum ``measure`` per ``dims``."""
    for col, values in (include or {}).items():
        df = df.where(F.col(col).isin(list(values)))
    return agg.total_by(df, dims, measure, alias)


def fraction_parts(c: Column) -> dict[str, Column]:
    """A fraction as one part for each of ``FRACTION_SUMS``; decimals add up the same in any order.

    Only values beyond 1e27 are added as doubles, whose own steps are larger than all else.
    """
    size = F.abs(c)
    large = (size >= _LARGE) & (size < _HUGE)
    parts = {
        "share": F.when(size < _LARGE, c).when(large, c - c.cast("decimal(38,0)").cast("double")),
        "whole_share": F.when(large, c),
        "huge_share": F.when(size >= _HUGE, c),
    }
    return {name: part.cast(FRACTION_SUMS[name]) for name, part in parts.items()}


def fraction_total(share: Column, whole_share: Column, huge_share: Column) -> Column:
    """The total that follows from the three sums, rounded; NULL if nothing was summed."""
    rounded = F.round(share, FRACTION_PLACES).cast("double")
    large = F.coalesce(whole_share.cast("double"), F.lit(0.0)) + F.coalesce(huge_share, F.lit(0.0))
    return F.when(large != 0, large + F.coalesce(rounded, F.lit(0.0))).otherwise(rounded)


def exact_fraction_sum(c) -> Column:
    """Sum of fractions that does not depend on row order: exact decimal sums, rounded."""
    parts = fraction_parts(F.col(c) if isinstance(c, str) else c)
    return fraction_total(*(F.sum(part) for part in parts.values()))


def country_drilldown(df: DataFrame, country: str = DRILLDOWN_COUNTRY) -> DataFrame:
    """Layoffs in one country by industry and company; companies by sum, largest first, per industry."""
    totals = summarize(df.where(F.col("country") == country), ["industry", "company"], "total_laid_off")
    return totals.orderBy(F.col("industry").asc(), F.col("total_laid_off").desc(), F.col("company").asc())


def dash_country_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Drill-down panel: layoffs in Indonesia by industry and company."""
    return country_drilldown(read_extract_table(spark, folder))


def dash_selected_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Country panel: layoffs in seven selected Asian countries."""
    return summarize(
        read_extract_table(spark, folder), ["country"], "total_laid_off", include={"country": SELECTED_COUNTRIES}
    )


def dash_funds_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Stage panel: money raised per listed funding stage, counted once per layoff event."""
    return summarize(
        read_extract_table(spark, folder), ["stage"], "funds_raised_millions", include={"stage": FUNDING_STAGES}
    )


def dash_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trend panel: layoffs per year, keyed by January 1 of the year."""
    return summarize(read_extract_table(spark, folder), [year_start("date").alias("year_start")], "total_laid_off")


def dash_percentage_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Map panel: sum of layoff fractions per country (not a rate; can exceed 1)."""
    return (
        read_extract_table(spark, folder)
        .groupBy("country")
        .agg(exact_fraction_sum("percentage_laid_off").alias("percentage_laid_off"))
    )


def dash_industry_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Industry panel: layoffs per industry."""
    return summarize(read_extract_table(spark, folder), ["industry"], "total_laid_off")


def country_industry_company_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The drill-down for every country at once: layoffs per country, industry and company."""
    return summarize(read_extract_table(spark, folder), ["country", "industry", "company"], "total_laid_off")


def top_companies_per_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Dense-ranked top three companies within each industry of the extract, ties kept."""
    totals = summarize(read_extract_table(spark, folder), ["industry", "company"], "total_laid_off")
    return agg.top_ranks(totals, ["industry"], "total_laid_off", 3)


def funds_by_stage_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The stage panel split by event year."""
    return summarize(
        read_extract_table(spark, folder),
        ["stage", year_of("date").alias("years")],
        "funds_raised_millions",
        include={"stage": FUNDING_STAGES},
    )


def yearly_trend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The trend panel split by country."""
    return summarize(
        read_extract_table(spark, folder), ["country", year_start("date").alias("year_start")], "total_laid_off"
    )


def percentage_extremes_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and lowest numeric layoff percentage per industry, and its full shutdowns."""
    pct = F.col("percentage_laid_off")
    return (
        read_extract_table(spark, folder)
        .groupBy("industry")
        .agg(
            F.max(pct).alias("max_percentage"),
            F.min(pct).alias("min_percentage"),
            F.count(F.when(pct == 1.0, F.lit(1))).alias("full_shutdowns"),
        )
    )


def dashboard_summary_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's measures for every choice of country, industry, stage and year; NULL means all values.

    Reports are summed per company first, so that the sixteen groupings work on that smaller table.
    """
    dims = ["country", "industry", "stage", "years"]
    parts = fraction_parts(F.col("percentage_laid_off"))
    sums = ["total_laid_off", "funds_raised_millions", *parts]
    rows = read_extract_table(spark, folder).withColumns({"years": year_of("date"), **parts})
    companies = rows.groupBy(*dims, "company").agg(F.count("*").alias("reports"), *(F.sum(c).alias(c) for c in sums))
    return companies.cube(*dims).agg(
        F.sum("reports").alias("reports"),
        F.count_distinct("company").alias("companies"),
        *(F.sum(c).alias(c) for c in sums[:2]),
        fraction_total(*(F.sum(c) for c in parts)).alias("percentage_laid_off"),
    )


def panel_rows(extract: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every extract row as up to six panel contributions: (panel, dim1, dim2, amount) and the parts of its fraction.

    Columns named in ``keep`` are carried along unchanged.
    """

    fraction = fraction_parts(F.col("percentage_laid_off"))

    def part(panel: str, cond, dim1, dim2, amount=None) -> Column:
        value = F.struct(
            F.lit(panel).alias("panel"),
            dim1.cast("string").alias("dim1"),
            (dim2 if dim2 is not None else F.lit(None)).cast("string").alias("dim2"),
            (amount if amount is not None else F.lit(None)).cast("bigint").alias("amount"),
            *((share if amount is None else F.lit(None).cast(share_type)).alias(name)
              for (name, share), share_type in zip(fraction.items(), FRACTION_SUMS.values())),
        )
        return F.when(cond, value) if cond is not None else value

    total, funds = F.col("total_laid_off"), F.col("funds_raised_millions")
    parts = F.array(
        part("country_drilldown", F.col("country") == DRILLDOWN_COUNTRY, F.col("industry"), F.col("company"), total),
        part("selected_countries", F.col("country").isin(SELECTED_COUNTRIES), F.col("country"), None, total),
        part("funds_by_stage", F.col("stage").isin(FUNDING_STAGES), F.col("stage"), None, funds),
        part("yearly_trend", None, F.date_format(year_start("date"), "yyyy-MM-dd"), None, total),
        part("percentage_by_country", None, F.col("country"), None),
        part("industry_totals", None, F.col("industry"), None, total),
    )
    exploded = extract.select(*keep, F.explode(F.filter(parts, lambda p: p.isNotNull())).alias("p"))
    return exploded.select(*keep, "p.*")


def dashboard(extract: DataFrame) -> DataFrame:
    """All six panels as one long table ``(panel, dim1, dim2, value)`` from one scan and one shuffle."""
    sums = panel_rows(extract).groupBy("panel", "dim1", "dim2")
    return panel_values(sums.agg(*(F.sum(name).alias(name) for name in ["amount", *FRACTION_SUMS])))


def panel_values(sums: DataFrame) -> DataFrame:
    """The published panels ``(panel, dim1, dim2, value)`` from the summed contributions of each group."""
    total = fraction_total(*map(F.col, FRACTION_SUMS))
    value = F.when(F.col("panel") == "percentage_by_country", total).otherwise(F.col("amount").cast("double"))
    return sums.select("panel", "dim1", "dim2", value.alias("value"))


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the six dashboard panels from the extract, read once."""
    return dashboard(read_extract_table(spark, folder))


_STAGE_LIST = ", ".join(f"'{s}'" for s in FUNDING_STAGES)
_COUNTRY_LIST = ", ".join(f"'{c}'" for c in SELECTED_COUNTRIES)

DASH_COUNTRY_DRILLDOWN_SQL = (
    "SELECT industry, company, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM layoff_extract "
    "WHERE country = 'Indonesia' GROUP BY 1, 2 ORDER BY industry, total_laid_off DESC"
)
DASH_SELECTED_COUNTRIES_SQL = (
    "SELECT country, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM layoff_extract "
    f"WHERE country IN ({_COUNTRY_LIST}) GROUP BY 1"
)
DASH_FUNDS_BY_STAGE_SQL = (
    "SELECT stage, CAST(SUM(funds_raised_millions) AS BIGINT) AS funds_raised_millions FROM layoff_extract "
    f"WHERE stage IN ({_STAGE_LIST}) GROUP BY 1"
)
DASH_YEARLY_TREND_SQL = (
    "SELECT CAST(date_trunc('year', date) AS DATE) AS year_start, CAST(SUM(total_laid_off) AS BIGINT) "
    "AS total_laid_off FROM layoff_extract GROUP BY 1"
)
DASH_PERCENTAGE_BY_COUNTRY_SQL = (
    "SELECT country, CAST(ROUND(SUM(CAST(percentage_laid_off AS DECIMAL(38,18))), 6) AS DOUBLE) "
    "AS percentage_laid_off FROM layoff_extract GROUP BY 1"
)
DASH_INDUSTRY_TOTALS_SQL = (
    "SELECT industry, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM layoff_extract GROUP BY 1"
)
COUNTRY_INDUSTRY_COMPANY_TOTALS_SQL = (
    "SELECT country, industry, company, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off "
    "FROM layoff_extract GROUP BY 1, 2, 3"
)
TOP_COMPANIES_PER_INDUSTRY_SQL = """
WITH totals AS (
  SELECT industry, company, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off FROM layoff_extract GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY industry ORDER BY total_laid_off DESC) AS INTEGER) AS ranking
  FROM totals
)
SELECT industry, company, total_laid_off, ranking FROM ranked WHERE ranking <= 3
"""
FUNDS_BY_STAGE_PER_YEAR_SQL = (
    "SELECT stage, CAST(year(date) AS INTEGER) AS years, CAST(SUM(funds_raised_millions) AS BIGINT) "
    f"AS funds_raised_millions FROM layoff_extract WHERE stage IN ({_STAGE_LIST}) GROUP BY 1, 2"
)
YEARLY_TREND_BY_COUNTRY_SQL = (
    "SELECT country, CAST(date_trunc('year', date) AS DATE) AS year_start, CAST(SUM(total_laid_off) AS BIGINT) "
    "AS total_laid_off FROM layoff_extract GROUP BY 1, 2"
)
PERCENTAGE_EXTREMES_BY_INDUSTRY_SQL = (
    "SELECT industry, MAX(percentage_laid_off) AS max_percentage, MIN(percentage_laid_off) AS min_percentage, "
    "COUNT(*) FILTER (WHERE percentage_laid_off = 1) AS full_shutdowns FROM layoff_extract GROUP BY 1"
)
DASHBOARD_SUMMARY_CUBE_SQL = """
SELECT country, industry, stage, CAST(year(date) AS INTEGER) AS years, COUNT(*) AS reports,
       COUNT(DISTINCT company) AS companies, CAST(SUM(total_laid_off) AS BIGINT) AS total_laid_off,
       CAST(SUM(funds_raised_millions) AS BIGINT) AS funds_raised_millions,
       CAST(ROUND(SUM(CAST(percentage_laid_off AS DECIMAL(38,18))), 6) AS DOUBLE) AS percentage_laid_off
FROM layoff_extract GROUP BY CUBE (country, industry, stage, year(date))
"""
REFRESH_DASHBOARD_SQL = f"""
SELECT 'country_drilldown' AS panel, industry AS dim1, company AS dim2, CAST(SUM(total_laid_off) AS DOUBLE) AS value
FROM layoff_extract WHERE country = 'Indonesia' GROUP BY 2, 3
UNION ALL
SELECT 'selected_countries', country, NULL, CAST(SUM(total_laid_off) AS DOUBLE)
FROM layoff_extract WHERE country IN ({_COUNTRY_LIST}) GROUP BY 2
UNION ALL
SELECT 'funds_by_stage', stage, NULL, CAST(SUM(funds_raised_millions) AS DOUBLE)
FROM layoff_extract WHERE stage IN ({_STAGE_LIST}) GROUP BY 2
UNION ALL
SELECT 'yearly_trend', strftime(date_trunc('year', date), '%Y-%m-%d'), NULL, CAST(SUM(total_laid_off) AS DOUBLE)
FROM layoff_extract GROUP BY 2
UNION ALL
SELECT 'percentage_by_country', country, NULL,
       CAST(ROUND(SUM(CAST(percentage_laid_off AS DECIMAL(38,18))), 6) AS DOUBLE)
FROM layoff_extract GROUP BY 2
UNION ALL
SELECT 'industry_totals', industry, NULL, CAST(SUM(total_laid_off) AS DOUBLE)
FROM layoff_extract GROUP BY 2
"""
