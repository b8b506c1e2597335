"""Table sources and sinks.

Input tables are Parquet files read with declared schemas, so no job infers
types and column pruning and filter pushdown reach the scan.  Output tables
are Parquet folders below the session's shared folder; catalog entries point
at them where a job needs a named table (``CREATE TABLE``, ``INSERT INTO``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidyframe import schemas
from tidyframe.workspace import fresh_path, fresh_table_name, spread_shuffles

# Declared schema of each input table, by table name.
INPUT_SCHEMAS = {
    "layoff_reports": schemas.RAW_SCHEMA,
    "report_feed": schemas.FEED_SCHEMA,
    "layoff_extract": schemas.EXTRACT_SCHEMA,
    "industry_aliases": schemas.ALIAS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of input table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    table = reader.parquet(table_path(folder, name))
    spread_shuffles(spark, table_path(folder, name))
    return table


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The raw layoff reports."""
    return read_table(spark, folder, "layoff_reports")


def read_extract_table(spark: SparkSession, folder: str) -> DataFrame:
    """The typed cleaned export the dashboard reads."""
    return read_table(spark, folder, "layoff_extract")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The report feed as a batch table."""
    return read_table(spark, folder, "report_feed")


def read_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """The industry alias list."""
    return read_table(spark, folder, "industry_aliases")


def create_table(spark: SparkSession, name: str, schema: StructType, path: str) -> str:
    """Create an empty Parquet table ``name`` stored at ``path`` with ``schema``."""
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return name


def create_like(spark: SparkSession, df: DataFrame, label: str) -> str:
    """Create an empty table with exactly ``df``'s columns, names, order and types.

    Returns the new table's catalog name.
    """
    name = fresh_table_name(label)
    return create_table(spark, name, df.schema, fresh_path(spark, label))


def append_all(df: DataFrame, table: str) -> None:
    """Append every row of ``df`` to ``table`` by column position, duplicates included."""
    df.write.insertInto(table)


def append_columns(df: DataFrame, table: str, cols: Sequence[str]) -> None:
    """Append ``df`` to ``table`` through an explicit column list (by name)."""
    spark = df.sparkSession
    view = f"tidyframe_src_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    try:
        names = ", ".join(f"`{c}`" for c in cols)
        spark.sql(f"INSERT INTO {table} ({names}) SELECT {names} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


# Bounds on rows per file of a snapshot of an input table.
MIN_ROWS_PER_FILE = 10_000
MAX_ROWS_PER_FILE = 5_000_000


def write_snapshot(
    df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int | None = None
) -> DataFrame:
    """Write ``df`` as a Parquet folder and return the table read back from it.

    Reading back cuts the lineage: later jobs start from the written files and
    a lost executor does not force the upstream plan to run again.
    ``rows_per_file`` caps the rows of one output file.
    """
    writer = df.write.mode(mode)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", str(rows_per_file))
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def balanced_rows_per_file(table: DataFrame) -> int:
    """Rows per file that give every core of the cluster a share of a snapshot.

    Meant for a table read straight from Parquet, whose row count comes from
    file footers without a scan.  An input stored as one large file then
    becomes several files, so every later stage reads it in parallel.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    rows = table.count()
    share = -(-rows // max(2 * cores, 1))
    return min(max(share, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE)


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """One row per column of ``table``: position, column_name, data_type and row_count.

    ``data_type`` is Spark's short type name (``string``, ``int``, ...).
    """
    from pyspark.sql import functions as F

    columns = spark.table(table).schema.fields
    rows = spark.table(table).count()
    described = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(columns)],
        "position int, column_name string, data_type string",
    )
    return described.withColumn("row_count", F.lit(rows).cast("bigint"))
