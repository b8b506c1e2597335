"""Finding, numbering and removing copies of the same report.

Copies are rows equal on the chosen key columns, where NULL equals NULL and
'' differs from NULL.  Numbering copies is written so that a single value with
a huge number of copies never lands in one task: copies are only counted, with a
partial count in every task, and counts are expanded back into rows.  The numbers
of a very frequent value are spread over all tasks in ranges first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.schemas import ROW_NUMBER_COLUMN

_COUNT = "_tf_count"
_START = "_tf_start"
# Copies of one value that a task lists at once.
_RANGE = 1_000


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per distinct value of ``keys`` (all columns when omitted).

    Plans as a hash aggregate with a partial aggregate before the shuffle, so a
    value repeated many times is collapsed inside each task first.
    """
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_copies(
    df: DataFrame,
    keys: Sequence[str],
    name: str = ROW_NUMBER_COLUMN,
    first: int = 1,
) -> DataFrame:
    """Number rows within groups of equal ``keys``: a group of n rows gets 1 to n.

    Returns the key columns plus ``name`` (int).  Only numbers ``>= first`` are
    produced, so ``first=2`` lists just the surplus copies.  Since every output
    column except the number is a key, the result is fully determined as a bag.
    """
    keys = list(keys)
    counts = df.select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(_COUNT)).where(F.col(_COUNT) >= first)
    number = F.explode(F.sequence(F.lit(first).cast("bigint"), F.col(_COUNT)))
    few = counts.where(F.col(_COUNT) <= _RANGE).select(*keys, number.alias(name))
    starts = F.sequence(F.lit(first).cast("bigint"), F.col(_COUNT), F.lit(_RANGE).cast("bigint"))
    ranges = counts.where(F.col(_COUNT) > _RANGE).select(*keys, _COUNT, F.explode(starts).alias(_START))
    end = F.least(F.col(_START) + _RANGE - 1, F.col(_COUNT))
    many = ranges.repartition(_shuffle_partitions(df), *keys, _START)
    many = many.select(*keys, F.explode(F.sequence(F.col(_START), end)).alias(name))
    return few.union(many).withColumn(name, F.col(name).cast("int"))


def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The surplus copies: a value occurring n times yields n-1 rows numbered 2 to n."""
    return number_copies(df, keys, first=2)


def delete_matching(df: DataFrame, victims: DataFrame, on: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Remove from ``df`` every row that equals some row of ``victims`` on ``on``.

    With ``null_safe`` a NULL in both rows counts as a match, as a tuple
    ``IN`` test over nullable columns is meant to behave here.  The victim
    columns are renamed first, so ``victims`` may be derived from ``df``.
    """
    return _matching(df, victims, on, null_safe, "left_anti")


def keep_matching(df: DataFrame, wanted: DataFrame, on: Sequence[str], null_safe: bool = True) -> DataFrame:
    """The rows of ``df`` that equal some row of ``wanted`` on ``on``; the opposite of ``delete_matching``."""
    return _matching(df, wanted, on, null_safe, "left_semi")


def _matching(df: DataFrame, other: DataFrame, on: Sequence[str], null_safe: bool, how: str) -> DataFrame:
    on = list(on)
    renamed = other.select(*[F.col(c).alias(f"_tf_v_{c}") for c in on])
    cond = None
    for c in on:
        left, right = F.col(c), F.col(f"_tf_v_{c}")
        term = left.eqNullSafe(right) if null_safe else left == right
        cond = term if cond is None else cond & term
    return df.join(renamed, cond, how)
