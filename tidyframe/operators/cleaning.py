"""Standardising labels and pruning incomplete rows.

Every function here maps a DataFrame to a DataFrame and keeps the bag
semantics of the input: rows are never deduplicated behind the caller's back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.functions import blank_to_null as _blank_to_null
from tidyframe.functions import parse_month_day_year, strip_trailing

# Largest alias table that is shipped whole to every task instead of shuffled.
MAX_BROADCAST_ALIASES = 100_000


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Append an all-NULL column of the given type (an ``ADD COLUMN``)."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove helper columns."""
    return df.drop(*cols)


def retype(df: DataFrame, col: str, dtype: str) -> DataFrame:
    """Change a column's type by casting it in place."""
    return df.withColumn(col, F.col(col).cast(dtype))


def blank_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn '' into NULL in the given columns."""
    return df.withColumns({c: _blank_to_null(c) for c in cols})


def missing_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL or exactly '', ordered by that column (NULL first)."""
    return df.where(F.col(col).isNull() | (F.col(col) == "")).orderBy(F.col(col).asc_nulls_first())


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def fill_from_peers(df: DataFrame, key: str, col: str) -> DataFrame:
    """Fill a NULL ``col`` from another row with the same non-NULL ``key``.

    The donor is the smallest non-NULL value of ``col`` among the rows of that
    key, so the result is deterministic when a key carries several values.
    Rows with a NULL key, or whose key has no non-NULL value, keep NULL.  The
    row count never changes.

    Donors are aggregated to one row per key before the join (a literal
    self-join would multiply rows), with a partial aggregate in every task so
    a huge key collapses before the shuffle.  Only rows that lack a value are
    dealt out by key; all others stay where they are, however many share a key.
    """
    donor = f"_tf_donor_{col}"
    donor_key = f"_tf_donor_{key}"
    given, missing = df.where(F.col(col).isNotNull()), df.where(F.col(col).isNull())
    donors = given.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(donor_key)).agg(F.min(col).alias(donor))
    filled = missing.join(donors, F.col(key) == F.col(donor_key), "left")
    return given.unionByName(filled.select(*[F.col(donor).alias(c) if c == col else F.col(c) for c in df.columns]))


def canonicalize(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace values that equal a key of ``mapping`` exactly; everything else stays."""
    expr = None
    for variant, canonical in mapping.items():
        cond = F.col(col) == F.lit(variant)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    if expr is None:
        return df
    return df.withColumn(col, expr.otherwise(F.col(col)))


def canonicalize_by_table(
    df: DataFrame,
    col: str,
    aliases: DataFrame,
    alias_col: str = "alias",
    canonical_col: str = "canonical",
) -> DataFrame:
    """Map values of ``col`` through an alias table, matching exact text.

    The alias table is broadcast only after its row count is checked against
    ``MAX_BROADCAST_ALIASES``; a larger table is joined by shuffle.  Alias
    values are assumed unique, so the row count never changes.
    """
    table = aliases.select(F.col(alias_col).alias("_tf_alias"), F.col(canonical_col).alias("_tf_canonical"))
    if table.count() <= MAX_BROADCAST_ALIASES:
        table = F.broadcast(table)
    joined = df.join(table, F.col(col) == F.col("_tf_alias"), "left")
    return joined.select(
        *[F.coalesce(F.col("_tf_canonical"), F.col(c)).alias(c) if c == col else F.col(c) for c in df.columns]
    )


def strip_trailing_chars(df: DataFrame, col: str, chars: str = ".") -> DataFrame:
    """Remove every trailing character of ``chars`` from ``col``."""
    return df.withColumn(col, strip_trailing(col, chars))


def parse_dates(df: DataFrame, col: str) -> DataFrame:
    """Type month/day/year text as a date; unparseable text becomes NULL."""
    return df.withColumn(col, parse_month_day_year(col))


def drop_if_all_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows where every one of ``cols`` is NULL; '' is a value and stays."""
    return df.dropna(how="all", subset=list(cols))


def require_complete(df: DataFrame, cols: Sequence[str], text_cols: Sequence[str]) -> DataFrame:
    """Keep rows with no NULL in ``cols`` and no '' in ``text_cols``."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    for c in text_cols:
        cond = cond & (F.col(c) != F.lit(""))
    return df.where(cond)


def incomplete_condition(cols: Sequence[str], text_cols: Sequence[str]):
    """True for rows that ``require_complete`` removes."""
    cond = None
    for c in cols:
        term = F.col(c).isNull()
        cond = term if cond is None else cond | term
    for c in text_cols:
        cond = cond | (F.col(c) == F.lit(""))
    return cond
