"""Schemas of the layoff tables at each stage of their life.

* ``RAW_SCHEMA``: reports as typed in by hand; every column is text except the
  two integer measures, and every column may be NULL.
* ``CLEAN_SCHEMA``: the analysis table; ``date`` is a real date, the percentage
  stays text.
* ``EXTRACT_SCHEMA``: the typed export the dashboard reads; wide integers and a
  numeric percentage.
* ``FEED_SCHEMA``: reports as delivered by the intake feed.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine report columns, in table order.
REPORT_COLUMNS = [
    "company",
    "location",
    "industry",
    "total_laid_off",
    "percentage_laid_off",
    "date",
    "stage",
    "country",
    "funds_raised_millions",
]

# Text columns where the empty string counts as missing when a clean row is required.
REQUIRED_TEXT_COLUMNS = ["company", "location", "industry", "percentage_laid_off", "stage", "country"]

# Columns that group candidate duplicates: rows equal on these are probably one event.
CANDIDATE_KEY_COLUMNS = ["company", "industry", "total_laid_off", "date"]

# Helper column that numbers copies of one report value.
ROW_NUMBER_COLUMN = "row_num"


def _struct(types):
    return StructType([StructField(name, dtype, True) for name, dtype in types])


RAW_SCHEMA = _struct(
    [
        ("company", StringType()),
        ("location", StringType()),
        ("industry", StringType()),
        ("total_laid_off", IntegerType()),
        ("percentage_laid_off", StringType()),
        ("date", StringType()),
        ("stage", StringType()),
        ("country", StringType()),
        ("funds_raised_millions", IntegerType()),
    ]
)

NUMBERED_SCHEMA = StructType(list(RAW_SCHEMA.fields) + [StructField(ROW_NUMBER_COLUMN, IntegerType(), True)])

CLEAN_SCHEMA = _struct(
    [
        ("company", StringType()),
        ("location", StringType()),
        ("industry", StringType()),
        ("total_laid_off", IntegerType()),
        ("percentage_laid_off", StringType()),
        ("date", DateType()),
        ("stage", StringType()),
        ("country", StringType()),
        ("funds_raised_millions", IntegerType()),
    ]
)

EXTRACT_SCHEMA = _struct(
    [
        ("company", StringType()),
        ("location", StringType()),
        ("industry", StringType()),
        ("total_laid_off", LongType()),
        ("percentage_laid_off", DoubleType()),
        ("date", DateType()),
        ("stage", StringType()),
        ("country", StringType()),
        ("funds_raised_millions", LongType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("source_file", StringType(), True),
    ]
    + list(RAW_SCHEMA.fields)
)

ALIAS_SCHEMA = _struct([("alias", StringType()), ("canonical", StringType())])
