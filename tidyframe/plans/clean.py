"""The cleaning job: raw layoff reports to the clean analysis table.

Steps, in this order (the order changes the result):

1. ``deduplicated``: keep one row per distinct nine-column value.
2. ``blank_industry_nulled``: industry '' becomes NULL.
3. ``industry_filled``: a NULL industry takes the smallest non-NULL industry
   of the same non-NULL company, even from a row a later step drops.
4. ``industry_mapped``: ``Crypto Currency`` and ``CryptoCurrency`` become ``Crypto``.
5. ``country_trimmed``: every trailing ``.`` is removed from the country.
6. ``date_typed``: month/day/year text becomes a date; anything else NULL.
7. ``incomplete_dropped``: rows with a NULL anywhere, or '' in a text column, go.

Nothing trims, folds case or deduplicates a second time, so rows that become
equal after standardising all stay.  The clean table is written once for each
state of the raw reports and read back by every analysis job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.operators import cleaning, dedup
from tidyframe.schemas import CLEAN_SCHEMA, REPORT_COLUMNS, REQUIRED_TEXT_COLUMNS
from tidyframe.sources.store import TableStore
from tidyframe.sources.tables import balanced_rows_per_file, read_reports, table_path, write_snapshot
from tidyframe.workspace import discard, fresh_path, stable_path

# Industry spellings the cleaning job folds into one label (variant -> label).
CRYPTO_SPELLINGS = {"Crypto Currency": "Crypto", "CryptoCurrency": "Crypto"}


def deduplicated(raw: DataFrame) -> DataFrame:
    return dedup.deduplicate(raw.select(*REPORT_COLUMNS))


def blank_industry_nulled(df: DataFrame) -> DataFrame:
    return cleaning.blank_to_null(df, ["industry"])


def industry_filled(df: DataFrame) -> DataFrame:
    return cleaning.fill_from_peers(df, "company", "industry")


def industry_mapped(df: DataFrame) -> DataFrame:
    return cleaning.canonicalize(df, "industry", CRYPTO_SPELLINGS)


def country_trimmed(df: DataFrame) -> DataFrame:
    return cleaning.strip_trailing_chars(df, "country", ".")


def date_typed(df: DataFrame) -> DataFrame:
    return cleaning.parse_dates(df, "date")


def incomplete_dropped(df: DataFrame) -> DataFrame:
    return cleaning.require_complete(df, REPORT_COLUMNS, REQUIRED_TEXT_COLUMNS)


# The seven steps with their audit names, in order.
STEPS: list[tuple[int, str, Callable[[DataFrame], DataFrame]]] = [
    (1, "deduplicated", deduplicated),
    (2, "blank_industry_nulled", blank_industry_nulled),
    (3, "industry_filled", industry_filled),
    (4, "industry_mapped", industry_mapped),
    (5, "country_trimmed", country_trimmed),
    (6, "date_typed", date_typed),
    (7, "incomplete_dropped", incomplete_dropped),
]


def run_steps(raw: DataFrame, last: int) -> DataFrame:
    """Apply steps 1 to ``last`` to raw reports."""
    df = raw
    for number, _, step in STEPS:
        if number > last:
            break
        df = step(df)
    return df


def standardize(raw: DataFrame) -> DataFrame:
    """Steps 1 to 6: deduplicated and standardised, no row dropped yet."""
    return run_steps(raw, 6)


def clean(raw: DataFrame) -> DataFrame:
    """All seven steps, as one lazy plan."""
    return run_steps(raw, 7).select(*CLEAN_SCHEMA.fieldNames())


def source_state(spark: SparkSession, folder: str, name: str = "layoff_reports") -> str:
    """A digest of the names, sizes and times of an input table's files; it changes when the table does."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(folder, name))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    found = files.agg(F.count("*"), F.sum(mark)).first()
    return f"{found[0]} {found[1]}"


_STORES: dict[str, TableStore] = {}


def clean_tables(spark: SparkSession, folder: str) -> TableStore:
    """The store that holds the clean table of ``folder``; its ``sweep`` deletes superseded clean tables."""
    path = stable_path(spark, "layoffs_clean", table_path(folder, "layoff_reports"))
    return _STORES.setdefault(path, TableStore(spark, path))


def clean_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw reports of ``folder`` into a new version of the clean table and read it back.

    Raw is first copied into a staging table (raw itself is never touched), the seven
    steps run over the copy, and the copy goes.  Results over earlier versions stay
    readable until ``clean_tables(...).sweep()`` is called.
    """
    store = clean_tables(spark, folder)
    base, state = store.latest(), source_state(spark, folder)
    raw = read_reports(spark, folder)
    staging = fresh_path(spark, "layoffs_staging")
    copy = write_snapshot(raw, staging, rows_per_file=balanced_rows_per_file(raw))
    written = store.write(clean(copy), "clean")
    discard(spark, staging)
    version = store.commit(base, replace={"clean": [written]}, facts={"reports": state})
    return store.read("clean", CLEAN_SCHEMA, version)


def clean_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table for ``folder``, written anew if there is none or the files of the raw reports have changed."""
    store = clean_tables(spark, folder)
    version = store.latest()
    if version.facts.get("reports") != source_state(spark, folder):
        return clean_layoffs(spark, folder)
    return store.read("clean", CLEAN_SCHEMA, version)


def standardized_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Steps 1 to 6 over the raw reports of ``folder`` (lazy)."""
    return standardize(read_reports(spark, folder))


def deduplicated_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Step 1 over the raw reports of ``folder`` (lazy)."""
    return deduplicated(read_reports(spark, folder))


# Reference SQL (DuckDB dialect) for the cleaning steps, over a view named
# layoff_reports.  Every query that reads the clean table starts from these.
CLEAN_STEPS_SQL = """
dedup AS (
  SELECT DISTINCT company, location, industry, total_laid_off, percentage_laid_off, date, stage,
         country, funds_raised_millions
  FROM layoff_reports
),
nulled AS (
  SELECT company, location, NULLIF(industry, '') AS industry, total_laid_off, percentage_laid_off,
         date, stage, country, funds_raised_millions
  FROM dedup
),
donors AS (
  SELECT company, MIN(industry) AS donor
  FROM nulled WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY company
),
filled AS (
  SELECT n.company, n.location, COALESCE(n.industry, d.donor) AS industry, n.total_laid_off,
         n.percentage_laid_off, n.date, n.stage, n.country, n.funds_raised_millions
  FROM nulled n LEFT JOIN donors d ON n.company = d.company
),
mapped AS (
  SELECT company, location,
         CASE WHEN industry IN ('Crypto Currency', 'CryptoCurrency') THEN 'Crypto' ELSE industry END AS industry,
         total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions
  FROM filled
),
standardized AS (
  SELECT company, location, industry, total_laid_off, percentage_laid_off,
         CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS date,
         stage, rtrim(country, '.') AS country, funds_raised_millions
  FROM mapped
),
clean AS (
  SELECT * FROM standardized
  WHERE company IS NOT NULL AND company <> '' AND location IS NOT NULL AND location <> ''
    AND industry IS NOT NULL AND industry <> '' AND total_laid_off IS NOT NULL
    AND percentage_laid_off IS NOT NULL AND percentage_laid_off <> '' AND date IS NOT NULL
    AND stage IS NOT NULL AND stage <> '' AND country IS NOT NULL AND country <> ''
    AND funds_raised_millions IS NOT NULL
)
"""


def with_clean_steps(select: str, source: str | None = None) -> str:
    """Reference SQL: ``select`` preceded by the cleaning steps as CTEs.

    ``source`` optionally replaces the raw table by a query with the nine
    report columns.
    """
    steps = CLEAN_STEPS_SQL.strip()
    if source is not None:
        steps = f"source_reports AS ({source}),\n" + steps.replace("FROM layoff_reports", "FROM source_reports")
    return "WITH " + steps + "\n" + select.strip()


CLEAN_LAYOFFS_SQL = with_clean_steps("SELECT * FROM clean")
