"""Jobs that create, fill and read back staging tables.

Each run writes into fresh folders below the session's shared folder and
registers fresh catalog names, so reruns never collide and the input tables
are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.operators import cleaning, dedup
from tidyframe.plans.clean import clean_reports, standardize, with_clean_steps
from tidyframe.schemas import NUMBERED_SCHEMA, RAW_SCHEMA, REPORT_COLUMNS, ROW_NUMBER_COLUMN
from tidyframe.sources import extract, tables
from tidyframe.sources.store import TableStore, Version
from tidyframe.workspace import fresh_path, fresh_table_name, stable_path


def stage_raw_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Copy raw reports into a new staging table shaped like raw and read it back.

    The staging table is created empty with raw's exact columns, then every
    raw row is appended, repeats included.
    """
    raw = tables.read_reports(spark, folder)
    table = tables.create_like(spark, raw, "layoffs_staging")
    tables.append_all(raw, table)
    return spark.table(table)


def clone_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty table like raw and describe it: one row per column, with the row count."""
    raw = tables.read_reports(spark, folder)
    table = tables.create_like(spark, raw, "layoffs_clone")
    return tables.describe_columns(spark, table)


def numbered_staging_table(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows plus ``row_num``, their copy number among identical rows, in a typed table.

    The ten-column table is declared first and filled through an explicit
    column list.
    """
    numbered = dedup.number_copies(tables.read_reports(spark, folder), REPORT_COLUMNS)
    name = fresh_table_name("layoffs_staging2")
    tables.create_table(spark, name, NUMBERED_SCHEMA, fresh_path(spark, "layoffs_staging2"))
    tables.append_columns(numbered, name, NUMBERED_SCHEMA.fieldNames())
    return spark.table(name)


def staging_helper_column(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with an extra, all-NULL integer ``row_num`` column."""
    return cleaning.add_column(tables.read_reports(spark, folder), ROW_NUMBER_COLUMN, "int")


def delete_surplus_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every surplus copy by matching against the numbered copies.

    Copies are numbered in a staging table; the rows numbered above 1 are
    then deleted from it by a null-safe match on all ten columns, and what
    remains (one row per distinct report value) is written as the new version
    of the table and read back without the helper column.
    """
    staged = numbered_staging_table(spark, folder)
    victims = staged.where(F.col(ROW_NUMBER_COLUMN) > 1)
    remaining = dedup.delete_matching(staged, victims, NUMBERED_SCHEMA.fieldNames(), null_safe=True)
    kept = tables.write_snapshot(remaining, fresh_path(spark, "layoffs_staging2_deleted"))
    return cleaning.drop_columns(kept, [ROW_NUMBER_COLUMN])


def standardize_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the standardised staging table (cleaning steps 1 to 6) and read it back."""
    standardized = standardize(tables.read_reports(spark, folder))
    return tables.write_snapshot(standardized, fresh_path(spark, "layoffs_standardized"))


_STORES: dict[str, TableStore] = {}


def staging_tables(spark: SparkSession, folder: str) -> TableStore:
    """The store that holds the two staging tables of ``folder`` and nothing else."""
    path = stable_path(spark, "layoffs_staging_tables", folder.rstrip("/"))
    return _STORES.setdefault(path, TableStore(spark, path))


def build_staging_tables(store: TableStore, raw: DataFrame, rows_per_file: int | None = None) -> Version:
    """Replace both staging tables in one step, then delete the files they had before.

    ``layoffs_staging`` holds every row of ``raw``, ``layoffs_staging2`` one row per distinct report.
    ``rows_per_file`` caps the files of the copy, so that one large input file is read in parallel later.
    """
    base = store.latest()
    copy = store.write(raw.select(*REPORT_COLUMNS), "layoffs_staging", rows_per_file)
    distinct = store.write(dedup.deduplicate(store.open([copy], RAW_SCHEMA)), "layoffs_staging2")
    version = store.commit(base, replace={"layoffs_staging": [copy], "layoffs_staging2": [distinct]})
    store.sweep()
    return version


def rebuild_staging_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build both staging tables from the raw reports, rebuild them with the feed's reports added, and list them.

    One row per staging table that exists afterwards: table_name and rows.  Raw and the tables of
    other jobs stay as they are; a result still reading an earlier build must be finished before.
    """
    store = staging_tables(spark, folder)
    raw = tables.read_reports(spark, folder)
    rows_per_file = tables.balanced_rows_per_file(raw)
    build_staging_tables(store, raw, rows_per_file)
    # A repeated delivery repeats the id and the report, which tell records apart without a sort.
    records = dedup.deduplicate(tables.read_feed(spark, folder).select("feed_id", *REPORT_COLUMNS))
    version = build_staging_tables(store, raw.unionByName(records.select(*REPORT_COLUMNS)), rows_per_file)
    found = [(name, store.read(name, RAW_SCHEMA, version).count()) for name in sorted(version.tables)]
    return spark.createDataFrame(found, "table_name string, rows bigint")


def export_and_reload_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean reports as a typed, headed CSV folder and load it back with declared types."""
    path = fresh_path(spark, "layoffs_extract_csv")
    extract.write_extract(extract.to_extract(clean_reports(spark, folder)), path)
    return extract.read_extract(spark, path)


STAGE_RAW_SNAPSHOT_SQL = "SELECT * FROM layoff_reports"
CLONE_RAW_SCHEMA_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       CAST(0 AS BIGINT) AS row_count
FROM (SELECT ROW_NUMBER() OVER () AS column_index, column_name, column_type AS data_type
      FROM (DESCRIBE SELECT * FROM layoff_reports))
"""
NUMBERED_STAGING_TABLE_SQL = """
SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country,
       funds_raised_millions,
       CAST(ROW_NUMBER() OVER (PARTITION BY company, location, industry, total_laid_off, percentage_laid_off,
                               date, stage, country, funds_raised_millions) AS INTEGER) AS row_num
FROM layoff_reports
"""
STAGING_HELPER_COLUMN_SQL = "SELECT *, CAST(NULL AS INTEGER) AS row_num FROM layoff_reports"
DELETE_SURPLUS_COPIES_SQL = (
    "SELECT DISTINCT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, "
    "funds_raised_millions FROM layoff_reports"
)
REBUILD_STAGING_TABLES_SQL = """
WITH grown AS (
  SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions
  FROM layoff_reports
  UNION ALL
  SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions
  FROM (SELECT DISTINCT ON (feed_id) * FROM report_feed)
)
SELECT 'layoffs_staging' AS table_name, COUNT(*) AS rows FROM grown
UNION ALL SELECT 'layoffs_staging2', COUNT(*) FROM (SELECT DISTINCT * FROM grown)
"""
STANDARDIZE_REPORTS_SQL = with_clean_steps("SELECT * FROM standardized")
EXPORT_AND_RELOAD_EXTRACT_SQL = with_clean_steps(
    """
SELECT company, location, industry, CAST(total_laid_off AS BIGINT) AS total_laid_off,
       COALESCE(TRY_CAST(NULLIF(regexp_extract(percentage_laid_off,
         '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0)
         AS percentage_laid_off,
       date, stage, country, CAST(funds_raised_millions AS BIGINT) AS funds_raised_millions
FROM clean"""
)
