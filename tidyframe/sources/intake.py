"""Load report files from outside; damaged records are kept aside, not lost or misread.

The files are comma-separated with a header row, in the format of ``sources.extract``:
quoted texts may hold commas, quotes and line breaks, ``\\N`` is NULL, and a text that looks
like that marker has one more backslash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidyframe.schemas import RAW_SCHEMA
from tidyframe.sources.extract import CSV_OPTIONS, restore_marker
from tidyframe.sources.store import TableStore, Version

DAMAGED = "damaged_record"
QUARANTINE_COLUMNS = f"{DAMAGED} string"


def import_reports(store: TableStore, path: str) -> Version:
    """Add the records of the files at ``path`` to the store's tables ``reports`` and ``quarantine``.

    A record with too few or too many fields, or with a value that its column cannot hold, is
    damaged: its text goes to ``quarantine`` and it gives no report.  Both tables change in one step.
    """
    schema = StructType([*RAW_SCHEMA.fields, StructField(DAMAGED, StringType())])
    reader = store.spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
    records = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", DAMAGED).csv(path)
    # Written whole first: the parser finds damage only when it reads every column.
    parsed = store.write(records, "parsed")
    records = store.open([parsed], schema)
    damaged = F.col(DAMAGED).isNotNull()
    version = store.commit(
        store.latest(),
        add={
            "reports": [store.write(restore_marker(records.where(~damaged).drop(DAMAGED)), "reports")],
            "quarantine": [store.write(records.where(damaged).select(DAMAGED), "quarantine")],
        },
    )
    store.drop(parsed)
    return version


def imported_reports(store: TableStore) -> DataFrame:
    """All reports imported so far, with raw's nine columns."""
    return store.read("reports", RAW_SCHEMA)
