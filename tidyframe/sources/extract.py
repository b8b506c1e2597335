"""The dashboard extract: clean reports typed for charting, exchanged as CSV.

The CSV options keep every text value intact through a write and a read:
RFC 4180 quoting (a quote inside a value is doubled), values spanning lines,
no trimming of leading or trailing white space, and ``\\N`` as the NULL
marker so that '' and NULL stay different.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyframe.functions import leading_number
from tidyframe.schemas import EXTRACT_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}
# Values may span lines, so one task reads a whole file; about 100 MB of text.
RECORDS_PER_FILE = 1_000_000


def to_extract(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type clean reports as the extract: wide integers and a numeric percentage.

    The percentage text is read as a permissive engine reads it
    (``tidyframe.functions.leading_number``): ``'1abc'`` is 1, ``'.75'`` is 0.75.
    Columns named in ``keep`` are carried along first.
    """
    return clean.select(
        *keep,
        "company",
        "location",
        "industry",
        F.col("total_laid_off").cast("bigint").alias("total_laid_off"),
        leading_number("percentage_laid_off").alias("percentage_laid_off"),
        F.col("date").cast("date").alias("date"),
        "stage",
        "country",
        F.col("funds_raised_millions").cast("bigint").alias("funds_raised_millions"),
    )


def write_extract(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as a folder of headed CSV files; fails if ``path`` exists.

    ``compression`` may name a codec such as ``gzip``; ``read_extract`` reads such files as well.
    """
    # A text that looks like the NULL marker gets one more backslash.
    escaped = _texts(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
    writer = escaped.write.mode("errorifexists").option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.options(**CSV_OPTIONS).csv(path, compression=compression)


def read_extract(spark: SparkSession, path: str, schema: StructType = EXTRACT_SCHEMA) -> DataFrame:
    """Load a headed CSV folder with a declared schema.

    A malformed file stops the load (``FAILFAST``) instead of yielding partial
    rows.
    """
    loaded = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return restore_marker(loaded)


def restore_marker(df: DataFrame) -> DataFrame:
    """Take the added backslash away from texts that look like the NULL marker."""
    return _texts(df, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to every text column."""
    return df.select(*(change(F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes))


# Reference SQL (DuckDB dialect): the extract of a view or table named clean.
EXTRACT_FROM_CLEAN_SQL = """
  SELECT company, location, industry, CAST(total_laid_off AS BIGINT) AS total_laid_off,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(percentage_laid_off,
           '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0)
           AS percentage_laid_off,
         date, stage, country, CAST(funds_raised_millions AS BIGINT) AS funds_raised_millions
  FROM clean
"""
